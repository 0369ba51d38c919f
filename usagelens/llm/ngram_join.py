"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

Nothing is estimated: two documents link when their n-gram sets overlap enough.
The search narrows in three steps.

1. Two sets that are similar enough have several n-grams in common among the
   first quarter of each, by hash. Only sets that share so many of these keys
   with other sets go on; a passage that many documents quote is not enough.
2. Sets meet under the key that they share with most others, their home. There a tree over count vectors
   (how many n-grams of a set fall in each of a few groups) finds candidates: two
   sets can't share more than the sum of the smaller counts, and a node of the
   tree is skipped when its largest counts can't reach the overlap needed.
   Candidates are compared exactly unless a chain of links joins them already.
   Sets that share a key with sets they haven't met move to a further home, a few times.
3. The few that still share a key without having met go through the same bound as
   pairs, then an exact comparison. This also makes up for homes split because they were large.

Equal sets are one from the start, so copies cost no comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.graph import component_roots
from usagelens.llm.words import text_blocks
from usagelens.session import fresh_dir

N = 5
FANOUT = 32
HOME_SETS = 20_000
HOMES = 4
HASH_STEP = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def ngram_sets(texts: Sequence[bytes], n: int = N) -> list[np.ndarray]:
    """The distinct word n-grams of each text as sorted 64-bit hashes.

    A-Z count as a-z. A text of fewer words is one n-gram; one without words has none.
    """
    hashes, sets = _WordHashes(), []
    for text in texts:
        words = text.lower().split()
        codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        width = min(n, len(codes))
        grams = np.full(len(codes) - width + 1 if width else 0, width, np.uint64)
        for i in range(width):
            grams = _mix(grams * HASH_STEP + codes[i: len(codes) - width + 1 + i])
        sets.append(np.unique(grams))
    return sets


def enough(overlap, size_a, size_b):
    """Jaccard similarity of 0.8 or more, in whole numbers: 9 * overlap >= 4 * (a + b)."""
    return 9 * overlap >= 4 * (size_a + size_b)


def size_class(size: int) -> int:
    return int(size).bit_length()


def count_vector(ngrams: np.ndarray) -> np.ndarray:
    """How many n-grams fall in each group; larger sets have more groups, a power of two."""
    groups = 1 << max(size_class(len(ngrams)) - 3, 2)
    return np.bincount((ngrams & np.uint64(groups - 1)).astype(np.int64), minlength=groups).astype(np.int32)


class CountTree:
    """An R-tree over count vectors of one length; nodes keep their upper corner."""

    def __init__(self, members: np.ndarray, counts: np.ndarray, sizes: np.ndarray):
        spread = np.argsort(-counts.var(axis=0), kind="stable")[:4]
        order = np.lexsort([counts[:, i] for i in spread])
        self.members, self.sizes = members[order], sizes[order]
        self.levels = [(counts[order], self.sizes)]
        while len(self.levels[-1][0]) > FANOUT:
            corners, least = self.levels[-1]
            starts = np.arange(0, len(corners), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts)))

    def search(self, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Members that may be similar enough, and the bound on their overlap."""
        nodes = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least = self.levels[depth]
            bound = np.minimum(corners[nodes], counts).sum(axis=1)
            fits = enough(bound, least[nodes], size)
            nodes, bound = nodes[fits], bound[fits]
            if depth:
                below = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = below[below < len(self.levels[depth - 1][0])]
        return self.members[nodes], bound


class Candidates:
    """Finds, for each set, the sets before it (by size) that may be similar enough."""

    def __init__(self, vectors: Sequence[np.ndarray], sizes: np.ndarray):
        self.sizes, self.vectors = sizes, vectors
        self.order = np.argsort(sizes, kind="stable")
        self.rank = np.empty(len(sizes), np.int64)
        self.rank[self.order] = np.arange(len(sizes))
        self.classes = np.array([size_class(s) for s in sizes])
        self.trees = {c: CountTree(m := np.flatnonzero(self.classes == c), np.stack([vectors[i] for i in m]), sizes[m])
                      for c in np.unique(self.classes)}

    def before(self, i: int) -> np.ndarray:
        """Candidates for set ``i``, the most promising first."""
        found, bounds = [], []
        for c in (self.classes[i], self.classes[i] - 1):
            if c in self.trees:
                width = self.trees[c].levels[0][0].shape[1]
                members, bound = self.trees[c].search(self.vectors[i].reshape(-1, width).sum(axis=0), int(self.sizes[i]))
                earlier = self.rank[members] < self.rank[i]
                found.append(members[earlier])
                bounds.append(bound[earlier])
        members = np.concatenate(found)
        return members[np.argsort(-np.concatenate(bounds), kind="stable")]


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    return len(np.intersect1d(a, b, assume_unique=True))


def _met(places: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Which of the other sets have been in one place with set ``i`` before."""
    return (places[others] == places[i]).any(axis=1)


def link_sets(sets: Sequence[np.ndarray], labels: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The labels, made equal for sets that a chain of links joins.

    ``places`` has a row per set: where it has been compared before.
    """
    labels = labels.copy()
    near = Candidates([count_vector(s) for s in sets], np.array([len(s) for s in sets]))
    for i in near.order:
        waiting = near.before(i)
        waiting = waiting[labels[waiting] != labels[i]]
        waiting = waiting[~_met(places, i, waiting)]
        while len(waiting):
            j, waiting = waiting[0], waiting[1:]
            if enough(overlap(sets[i], sets[j]), len(sets[i]), len(sets[j])):
                labels[labels == labels[i]] = labels[j]
                waiting = waiting[labels[waiting] != labels[i]]
    return labels


def _as_set(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _signature(ngrams: np.ndarray) -> int:
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(ngrams.tobytes())).astype(np.int64)))


def _batch(names: Sequence[str], *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=list(names))


def n_common_keys(size):
    """How many of its keys a set has in common with any set similar to it and not larger."""
    return 1 + size // 20


def document_keys(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles``, ``signature`` of its set and ``keys``, its least n-grams.

    Sets with an overlap of at least ``a`` have their first ``k`` common n-grams
    among the first ``size - a + k`` of each, whatever the order. Keys are left out
    for sets that the same task has met before.
    """
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            sizes, signatures, keys = [], [], []
            for block in text_blocks(batch.column(1)):
                for ngrams in ngram_sets(block):
                    signature = _signature(ngrams) if len(ngrams) else None
                    sizes.append(len(ngrams))
                    signatures.append(signature)
                    if signature is None or signature in seen:
                        keys.append(None)
                        continue
                    seen.add(signature)
                    least_overlap = -(-4 * len(ngrams) // 5)
                    keys.append(ngrams[:len(ngrams) - least_overlap + n_common_keys(len(ngrams))].view(np.int64))
            yield _batch(["doc_id", "n_shingles", "signature", "keys"], batch.column(0), pa.array(sizes, pa.int64()),
                         pa.array(signatures, pa.int64()), pa.array(keys, pa.list_(pa.int64())))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        keys, f"doc_id {kind}, n_shingles long, signature long, keys array<long>")


def shared_keys(rows: DataFrame) -> DataFrame:
    """The signatures that have keys in common with others, by group of signatures.

    Keys that the very same signatures have are one row each: ``key`` then names
    that group, ``n_sets`` is its size and ``n_keys`` the number of such keys.
    """
    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def several(keys, signatures):
            same, keep = keys[1:] == keys[:-1], np.zeros(len(keys), bool)
            keep[1:] |= same
            keep[:-1] |= same
            _, starts, group, sizes = np.unique(keys[keep], return_index=True, return_inverse=True, return_counts=True)
            if not len(starts):
                return _batch(["key", "signature", "n_sets"], *[np.zeros(0, np.int64)] * 3)
            names = np.add.reduceat(_mix(signatures[keep].view(np.uint64)), starts).view(np.int64)
            return _batch(["key", "signature", "n_sets"], names[group], signatures[keep], sizes[group])

        keys = signatures = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            signatures = np.concatenate([signatures, batch.column(1).to_numpy()])
            new = np.append(True, (keys[1:] != keys[:-1]) | (signatures[1:] != signatures[:-1]))
            keys, signatures = keys[new], signatures[new]
            open_key = int(np.searchsorted(keys, keys[-1]))  # its rows may go on in the next batch
            yield several(keys[:open_key], signatures[:open_key])
            keys, signatures = keys[open_key:], signatures[open_key:]
        yield several(keys, signatures)

    return (rows.repartition("key").sortWithinPartitions("key", "signature")
            .mapInArrow(shared, "key long, signature long, n_sets long")
            .groupBy("key", "signature").agg(F.max("n_sets").alias("n_sets"), F.count("*").alias("n_keys")))


def _rows(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return np.array(lists.to_pylist(), np.int64).reshape(len(lists), -1)


def busiest_key(members: DataFrame) -> DataFrame:
    """Per signature its ``home``, the key that most sets have, and a ``room`` there.

    A key that more than ``HOME_SETS`` sets have gets several rooms.
    """
    busiest = F.max(F.struct("n_sets", "key"))
    rooms = F.ceil(F.col("top.n_sets") / HOME_SETS)
    return (members.groupBy("signature").agg(busiest.alias("top"))
            .select("signature", F.col("top.key").alias("home"), F.pmod("signature", rooms).alias("room")))


def link_homes(sets: DataFrame) -> DataFrame:
    """Links sets (``home``, ``room``, ``signature``, ``label``, ``places``, ``ngrams``) within their room.

    Returns per signature: ``label`` as before, ``joined``, the smallest label that a
    chain of links reaches there, and ``place``, which tells rooms apart.
    """
    def link(group: pa.Table) -> pa.Table:
        signatures, first = np.unique(group["signature"].to_numpy(), return_index=True)
        group = group.take(pa.array(first))
        labels, numbers = np.unique(group["label"].to_numpy(), return_inverse=True)
        joined = numbers
        if len(labels) > 1:
            joined = link_sets([_as_set(s) for s in group["ngrams"].to_pylist()], numbers, _rows(group["places"]))
        least = np.full(len(labels), len(labels))
        np.minimum.at(least, joined, numbers)
        return pa.table({"signature": signatures, "label": labels[numbers], "joined": labels[least[joined]],
                         "place": np.full(len(signatures), signatures[0])})

    return (sets.select("home", "room", "signature", "label", "places", "ngrams").groupBy("home", "room")
            .applyInArrow(link, "signature long, label long, joined long, place long"))


def open_members(shared: DataFrame, labels: DataFrame, n_places: int) -> DataFrame:
    """The rows of ``shared`` under keys that hold several labels and whose sets have never all met."""
    members = shared.select("key", "signature").join(labels, "signature")
    values = {"label": F.col("label")} | {f"place{i}": F.col("places")[i] for i in range(n_places)}
    differ = [f"least_{name} < most_{name}" for name in values]
    bounds = [f(value).alias(f"{end}_{name}") for name, value in values.items() for f, end in ((F.min, "least"), (F.max, "most"))]
    unmet = members.groupBy("key").agg(F.count("*").alias("n_sets"), *bounds).where(" AND ".join(differ)).select("key", "n_sets")
    return members.join(unmet, "key")


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Pairs of signatures with a common key and other labels that never met and whose counts allow a link.

    Grouping, unlike ``repartition``, obliges adaptive execution to keep a key in one task.
    """
    def pairs(group: pa.Table) -> pa.Table:
        signature, label, size = (group[c].to_numpy() for c in ("signature", "label", "size"))
        places, ends = _rows(group["places"]), [np.zeros((2, 0), np.int64)]
        near = Candidates([np.frombuffer(c, np.int32) for c in group["counts"].to_pylist()], size)
        for i in range(len(size)):
            found = near.before(i)
            found = found[label[found] != label[i]]
            found = found[~_met(places, i, found)]
            ends.append(np.stack([signature[found], np.full(len(found), signature[i])]))
        both = np.concatenate(ends, axis=1)
        return pa.table({"a": both.min(axis=0), "b": both.max(axis=0)})

    columns = ("key", "signature", "label", "places", "size", "counts")
    return rows.select(*columns).groupBy("key").applyInArrow(pairs, "a long, b long").dropDuplicates()


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose sets are similar enough."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        both = [(_as_set(x), _as_set(y)) for x, y in zip(a.to_pylist(), b.to_pylist())]
        return pa.array([bool(enough(overlap(x, y), len(x), len(y))) for x, y in both], pa.bool_())

    similar = F.arrow_udf(compare, "boolean", F.ArrowUDFType.SCALAR)
    left, right = (sets.select(F.col("signature").alias(end), F.col("ngrams").alias(f"{end}_ngrams")) for end in "ab")
    return pairs.join(left, "a").join(right, "b").where(similar("a_ngrams", "b_ngrams")).select("a", "b")


def ngram_components(docs: DataFrame) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links reach.

    Null, empty and blank texts have no n-grams and link with nothing. Repeated
    rows are copies of each other. Steps are written to the cluster's shared
    folder, so a lost executor costs its own tasks only.
    """
    spark, folder = docs.sparkSession, fresh_dir(docs.sparkSession, "ngram-join")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    documents = kept(document_keys(docs), "documents")
    shared = kept(shared_keys(documents.select(F.explode("keys").alias("key"), "signature")), "shared")
    homes = busiest_key(shared).join(shared.groupBy("signature").agg(F.sum("n_keys").alias("n_shared")), "signature")
    # A similar set has at least four fifths of the size.
    needed = F.floor(F.ceil(F.col("n_shingles") * 4 / 5) / 20) + 1
    chosen = (documents.where("keys IS NOT NULL").groupBy("signature", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
              .join(homes, "signature").where(F.col("n_shared") >= needed).select("doc_id", "signature", "home", "room"))

    def sets_of(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for block in text_blocks(texts) for s in ngram_sets(block)], pa.binary())

    as_sets = F.arrow_udf(sets_of, "binary", F.ArrowUDFType.SCALAR)
    def counts_of(ngrams: pa.Array) -> pa.Array:
        return pa.array([count_vector(_as_set(s)).tobytes() for s in ngrams.to_pylist()], pa.binary())

    counts = F.arrow_udf(counts_of, "binary", F.ArrowUDFType.SCALAR)
    sets = kept(docs.select("doc_id", "text").join(chosen, "doc_id")
                .select("home", "room", "signature", as_sets("text").alias("ngrams")), "sets")
    met = kept(link_homes(sets.select("*", F.col("signature").alias("label"), F.array().cast("array<long>").alias("places"))), "met-0")
    labels = met.select("signature", F.col("joined").alias("label"), F.array("place").alias("places"))

    def relabelled(edges: DataFrame, step: str) -> DataFrame:
        roots = component_roots(edges, f"{folder}/roots-{step}").toDF("label", "root")
        return labels.join(roots, "label", "left").select("signature", F.coalesce("root", "label").alias("label"), "places")

    ngrams = sets.select("signature", "ngrams")
    for n in range(1, HOMES):
        further = busiest_key(open_members(shared, labels, n))
        met = kept(link_homes(ngrams.join(further, "signature").join(labels, "signature")), f"met-{n}")
        # A set that stayed away was in a place of its own.
        labels = kept(relabelled(met.where("joined < label").select("label", "joined"), str(n))
                      .join(met.select("signature", "place"), "signature", "left")
                      .select("signature", "label", F.concat("places", F.array(F.coalesce("place", "signature"))).alias("places")),
                      f"labels-{n}")
    rows = (open_members(shared, labels, HOMES)
            .join(ngrams.select("signature", (F.length("ngrams") / 8).cast("long").alias("size"), counts("ngrams").alias("counts")),
                  "signature"))
    links = kept(linked(candidate_pairs(rows), ngrams), "links")
    ends = labels.select("signature", "label")
    labels = kept(relabelled(links.join(ends.toDF("a", "from"), "a").join(ends.toDF("b", "to"), "b").select("from", "to"), "last"),
                  "labels")

    least = documents.where("signature IS NOT NULL").groupBy("signature").agg(F.min("doc_id").alias("least"))
    grouped = least.join(labels, "signature").select("signature", "label", "least")
    smallest = grouped.groupBy("label").agg(F.min("least").alias("linked"))
    by_signature = grouped.join(smallest, "label").select("signature", "linked")
    classes = least.join(by_signature, "signature", "left").select("signature", F.coalesce("linked", "least").alias("component"))
    return (documents.join(classes, "signature", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group one row with the smallest id stays.

    Rows are told apart by a number of their own, since ids may repeat or be null. It is
    written with them, so that repeated tasks agree. Texts without words are copies only
    if their ids are equal.
    """
    spark, path = docs.sparkSession, f"{fresh_dir(docs.sparkSession, 'numbered')}/rows"
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(path)
    numbered = spark.read.schema(numbered.schema).parquet(path)
    components = ngram_components(numbered.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    by_id = (F.col("n_shingles") == 0) & F.col("doc_id").isNotNull()
    kept = (numbered.select("_row", "doc_id").join(components, "_row")
            .groupBy(F.when(~by_id, F.col("component_id")).alias("component"), F.when(by_id, F.col("doc_id")).alias("id"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")).select("first._row"))
    return numbered.join(kept, "_row", "left_semi").select(docs.columns)
