"""Text probabilities from a log-bilinear language model.

The vocabulary holds the commonest words and grows with the corpus. All other words
share the ``ENDINGS`` units before it, by their letters: short words by the whole
word, longer ones by their ending. A neural model gives the next unit from the two
units before it; a rare word's share of its unit comes from its count in the corpus.
So probabilities are normalised over all words, new ones included.

The network learns from every training text by noise-contrastive estimation. Tasks
train on their own texts, and their weights are averaged between rounds. Units are
numbered by frequency and dealt to groups of neighbours: the model gives the group,
then the unit within it, so normalising takes two short sums instead of one over the
vocabulary.
"""

from __future__ import annotations

import copy
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import text_blocks
from usagelens.session import fresh_dir

ENDINGS = 64
END = b"\n"  # can't be a word
END_UNIT = 0
SMOOTHING = 0.1
FREQUENT_WORDS = 1 << 18
LEAST_COUNT = 5  # of a word in the vocabulary
WIDTH = 32
BATCH = 1024
SORTED = 1 << 17  # units sorted by group and scored together
IN_CACHE = 256  # contexts whose scores fit the processor's cache
N_NOISE = 128
RATE = 0.1
ROUNDS = 4
LEAST_SEEN = 1 << 21  # tokens; smaller corpora are gone through several times
PART_ROWS = 4096


def word_ending(word: bytes) -> int:
    """The unit of a word outside the vocabulary; unit 0 is kept for the end of a text."""
    if word == END:
        return END_UNIT
    return 1 + zlib.crc32(word if len(word) <= 3 else b"-" + word[-2:]) % (ENDINGS - 1)


@dataclass
class Tokens:
    """The tokens of some texts: the text of each, its number among the distinct words, and their hashes and endings."""

    owner: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    endings: np.ndarray


def tokenize(texts: Sequence[bytes]) -> Tokens:
    """Lower-cased words and an end for each text."""
    numbers: dict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    codes = [np.fromiter(map(numbers.__getitem__, [*text.lower().split(), END]), np.int64) for text in texts]
    return Tokens(np.repeat(np.arange(len(texts)), [len(c) for c in codes]), np.concatenate(codes),
                  np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64),
                  np.fromiter(map(word_ending, numbers), np.int64, len(numbers)))


def word_counts(docs: DataFrame) -> DataFrame:
    """Counts of all words, by hash, with their ending."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                tokens = tokenize(block)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (tokens.hashes, tokens.endings, np.bincount(tokens.codes))],
                                                 names=["item", "ending", "n"])

    return (docs.select("text").mapInArrow(count, "item long, ending long, n long")
            .groupBy("item", "ending").agg(F.sum("n").alias("n")))


def vocabulary_size(n_tokens: int) -> int:
    """Words in the vocabulary at most: new words come with about the root of the text's length."""
    return 4 * int(n_tokens ** 0.5)


def with_contexts(texts: Sequence[bytes]) -> np.ndarray:
    """Rows of units two back, one back and now, for the units of some texts; ends stand before the first."""
    start = np.full(2, END_UNIT, np.int32)
    units = [np.concatenate([start, np.frombuffer(text, np.int32)]) for text in texts]
    return np.concatenate([np.zeros((3, 0), np.int32), *[np.stack([u[:-2], u[1:-1], u[2:]]) for u in units]], axis=1)


class Network:
    """Weights of the model, one row each for a unit two back, one back and next, then for a group of units.

    The score of a unit or group is the product of its row with the sum of the two
    rows before it, whose last place is 1.
    """

    def __init__(self, counts: np.ndarray, seed: int = 1):
        self.n_units = len(counts)
        self.group_size = int(np.ceil(len(counts) ** 0.5))
        of_groups = np.add.reduceat(counts, np.arange(0, len(counts), self.group_size))
        shares = [(n + 1) / (n + 1).sum() for n in (counts, of_groups)]
        self.log_shares = [np.log(share).astype(np.float32) for share in shares]
        self.noise_up_to = [np.cumsum(share) for share in shares]
        self.weights = np.random.default_rng(seed).normal(0, 0.1, (3 * len(counts) + len(of_groups), WIDTH + 1)).astype(np.float32)
        self.weights[2 * len(counts):, -1] = np.concatenate(self.log_shares)
        self.squares = np.full(len(self.weights), 1e-2, np.float32)

    def predicted(self, two: np.ndarray, one: np.ndarray) -> np.ndarray:
        found = self.weights.take(two, 0)
        found += self.weights.take(self.n_units + one, 0)
        found[:, -1] = 1
        return found

    def learn(self, tokens: np.ndarray, rng: np.random.Generator) -> None:
        """One pass over columns of ``with_contexts``, in random order."""
        order = rng.permutation(tokens.shape[1])
        for at in range(0, len(order), BATCH):
            two, one, now = tokens.take(order[at:at + BATCH], 1)
            predicted = self.predicted(two, one)
            back, rows, gradients = np.zeros_like(predicted), [two, self.n_units + one], []
            # Observed units, and then groups, are told from noise drawn by frequency.
            for observed, first, log_share, up_to in zip(
                    (now, now // self.group_size), (2 * self.n_units, 3 * self.n_units), self.log_shares, self.noise_up_to):
                drawn = np.minimum(np.searchsorted(up_to, rng.random(N_NOISE), "right"), len(up_to) - 1)
                noise, times = np.unique(drawn, return_counts=True)  # frequent ones are drawn many times
                own, others = self.weights.take(first + observed, 0), self.weights.take(first + noise, 0)
                log_noise = np.float32(np.log(N_NOISE)) + log_share
                missed = -1 / (1 + np.exp(np.einsum("bd,bd->b", predicted, own) - log_noise.take(observed)))[:, None]
                # The logistic function is (1 + tanh(x / 2)) / 2; the last place of ``predicted``, a 1, takes in the noise's share.
                odds = others / 2
                odds[:, -1] -= log_noise.take(noise) / 2
                taken = predicted @ odds.T
                np.tanh(taken, out=taken)
                taken += 1
                taken *= (times / 2).astype(np.float32)
                own *= missed
                back += own
                back += taken @ others
                rows += [first + observed, first + noise]
                gradients += [missed * predicted, taken.T @ predicted]
            back[:, -1] = 0
            self._step(np.concatenate(rows), np.concatenate([back, back, *gradients]))

    def _step(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        order = np.argsort(rows)
        rows = rows[order]
        ends = np.flatnonzero(np.append(rows[1:] != rows[:-1], True))
        # Differences of running sums are the sums of equal rows, and much faster than ``reduceat`` for short runs.
        rows, sums = rows[ends], np.cumsum(gradients.take(order, 0), axis=0).take(ends, 0)
        gradients = np.diff(sums, axis=0, prepend=np.float32(0))
        squares = self.squares[rows] + np.einsum("bd,bd->b", gradients, gradients) / np.float32(WIDTH + 1)
        self.squares[rows] = squares
        gradients *= (RATE / np.sqrt(squares))[:, None]
        self.weights[rows] = self.weights.take(rows, 0) - gradients

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Log10 probability of each unit after the two before it."""
        found = np.zeros(tokens.shape[1])
        units, groups = self.weights[2 * self.n_units:3 * self.n_units], self.weights[3 * self.n_units:]
        for at in range(0, len(found), SORTED):
            order = np.argsort(tokens[2, at:at + SORTED])
            two, one, now = tokens[:, at:at + SORTED].take(order, 1)
            predicted, group = self.predicted(two, one), now // self.group_size
            logs = _normalised(groups, predicted, group)
            edges = np.searchsorted(group, np.arange(len(groups) + 1))
            for g in np.flatnonzero(np.diff(edges)):
                inside, first = slice(edges[g], edges[g + 1]), g * self.group_size
                logs[inside] += _normalised(units[first:first + self.group_size], predicted[inside], now[inside] - first)
            found[at + order] = logs / np.log(10)
        return found


def _normalised(weights: np.ndarray, predicted: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The log probability of the chosen row of ``weights`` after each row of ``predicted``."""
    found = np.einsum("bd,bd->b", predicted, weights.take(chosen, 0))
    for at in range(0, len(found), IN_CACHE):
        scores = weights @ predicted[at:at + IN_CACHE].T
        most = scores.max(axis=0)
        scores -= most
        found[at:at + IN_CACHE] -= most + np.log(np.exp(scores, out=scores).sum(axis=0))
    return found


def train(texts: DataFrame, counts: np.ndarray) -> Network:
    """A network that has learned from all ``texts``, whose column ``units`` holds the units of each.

    Each round takes other texts. A row's average weighs each task by how much it
    learned about that row. Tasks are large enough that their weights take no more
    room than the texts they learn from.
    """
    network, total = Network(counts), int(counts.sum())
    passes = -(-LEAST_SEEN // max(total, 1))
    tasks = max(1, total // (ROUNDS * network.weights.size))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, rng = copy.deepcopy(network), np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            tokens = with_contexts(batch.column(0).to_pylist())
            for _ in range(passes):
                own.learn(tokens, rng)
        gained = own.squares - network.squares
        for part in range(0, len(gained), PART_ROWS):
            rows = slice(part, part + PART_ROWS)
            sums = np.column_stack([gained[rows], own.weights[rows] * gained[rows, None]])
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([sums.tobytes()])], names=["part", "sums"])

    def add(group: pa.Table) -> pa.Table:
        sums = sum(np.frombuffer(s.as_py(), np.float32) for s in group["sums"])
        return pa.table({"part": group["part"][:1], "sums": pa.array([sums.tobytes()])})

    for number in range(ROUNDS if total else 0):
        learned = (texts.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == number).select("units").coalesce(tasks)
                   .mapInArrow(learn, "part long, sums binary").groupBy("part").applyInArrow(add, "part long, sums binary").collect())
        for part, sums in learned:
            sums = np.frombuffer(sums, np.float32).reshape(-1, WIDTH + 2)
            rows = part + np.flatnonzero(sums[:, 0] > 0)
            sums = sums[rows - part]
            network.weights[rows] = sums[:, 1:] / sums[:, :1]
            network.squares[rows] += sums[:, 0]
    return network


def held_out(key: str = "doc_id") -> Column:
    """A tenth of the documents, by their id, from which the model doesn't learn."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))


def score_texts(docs: DataFrame) -> DataFrame:
    """Per document: the log10 probability of its text, from single words (``base_score``) and from the model.

    ``n_tokens`` counts the words and the end, ``n_known`` those that the training
    texts hold; there are ``train_tokens`` of them. Null and empty texts are an end
    alone. Repeated rows are scored each. Counts of the ``FREQUENT_WORDS`` commonest
    words go to every task; the others are looked up by a join.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "language-model")
    words = word_counts(docs.where(~held_out()))
    words.write.parquet(f"{folder}/counts")
    words = spark.read.schema(words.schema).parquet(f"{folder}/counts")
    by_ending = words.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    n_train, n_distinct = int(by_ending["n"].sum()), int(by_ending["distinct"].sum())
    mass = n_train + SMOOTHING * (n_distinct + 1)

    size = vocabulary_size(n_train)
    common = words.orderBy(F.desc("n"), "item").limit(max(FREQUENT_WORDS, size)).toPandas()
    # The end has a unit of its own already.
    chosen = np.flatnonzero((common["n"] >= LEAST_COUNT) & (common["ending"] != END_UNIT))[:size]
    common_units = common["ending"].to_numpy(np.int32, copy=True)
    unit_counts, unit_words = np.zeros(ENDINGS + len(chosen)), np.zeros(ENDINGS + len(chosen))
    unit_counts[by_ending["ending"]], unit_words[by_ending["ending"]] = by_ending["n"], by_ending["distinct"]
    np.subtract.at(unit_counts, common_units[chosen], common["n"].to_numpy()[chosen])
    np.subtract.at(unit_words, common_units[chosen], 1)
    common_units[chosen] = ENDINGS + np.arange(len(chosen))
    unit_counts[ENDINGS:], unit_words[ENDINGS:] = common["n"].to_numpy()[chosen], 1
    # New words have a share of the endings only.
    log_mass = np.log10(unit_counts + SMOOTHING * (unit_words + (np.arange(len(unit_words)) < ENDINGS)))

    by_item = np.argsort(common["item"].to_numpy(np.int64))
    common_words, common_counts = common["item"].to_numpy(np.int64)[by_item], common["n"].to_numpy(np.int64)[by_item]
    common_units = common_units[by_item]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(2)):
                tokens, size = tokenize(block), len(block)
                found, logs, units = np.zeros(len(tokens.hashes), bool), np.zeros(len(tokens.hashes)), tokens.endings.astype(np.int32)
                if len(common_words):
                    place = np.minimum(np.searchsorted(common_words, tokens.hashes), len(common_words) - 1)
                    found = common_words[place] == tokens.hashes
                    logs = np.where(found, np.log10(common_counts[place] + SMOOTHING), 0)
                    units = np.where(found, common_units[place], units)
                known, of_known, of_units = (np.bincount(tokens.owner, weights[tokens.codes], size) for weights in (found, logs, log_mass[units]))
                rare, lengths = ~found[tokens.codes], np.bincount(tokens.owner, minlength=size)
                ends = np.append(0, np.cumsum(np.bincount(tokens.owner[rare], minlength=size)))
                in_texts = np.split(units[tokens.codes], np.cumsum(lengths)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row + np.arange(size)), batch.column(0).slice(at, size), batch.column(1).slice(at, size),
                     pa.array(lengths), pa.array(known.astype(np.int64)), pa.array(of_known), pa.array(of_units),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens.hashes[tokens.codes[rare]])),
                     pa.array([u.tobytes() for u in in_texts], pa.binary())],
                    names=["row", "doc_id", "held_out", "n_tokens", "known", "log_counts", "log_units", "rare", "units"])
                at, row = at + size, row + size

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(
        encode, f"row long, doc_id {kind}, held_out boolean, n_tokens long, known long, log_counts double, "
                "log_units double, rare array<long>, units binary")
    encoded.write.parquet(f"{folder}/encoded")
    encoded = spark.read.schema(encoded.schema).parquet(f"{folder}/encoded")
    network = train(encoded.where("NOT held_out"), unit_counts)

    def score(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        logs = network.log_probabilities(with_contexts(texts))
        return pa.array(np.bincount(np.repeat(np.arange(len(texts)), [len(t) // 4 for t in texts]), logs, len(texts)))

    looked_up = encoded.select("row", F.explode("rare").alias("item")).join(words.select("item", "n"), "item", "left")
    rare_sums = looked_up.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"))
    all_logs = F.col("log_counts") + F.coalesce("rare_logs", F.lit(0.0))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "known", "log_counts", "log_units",
                            F.arrow_udf(score, "double", F.ArrowUDFType.SCALAR)("units").alias("unit_score"))
    return scored.join(rare_sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * float(np.log10(mass))).alias("base_score"),
        (all_logs - F.col("log_units") + F.col("unit_score")).alias("score"))
