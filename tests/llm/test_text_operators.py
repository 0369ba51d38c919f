"""Text operators against brute force, round trips and the tokenizer libraries.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from usagelens.llm import (fingerprints, language_model, mixing, ngram_join, packing, page_text, quality_rules,
                           quotations, token_counts, token_files)
from usagelens.llm.tokenizing import UnitEncoder, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, label string"
WORDS = "the of and river stone bridge water letter garden window paper silver morning winter market harbour".split()


def _sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + (str(draw.randrange(90)) if draw.random() < 0.5 else "") for _ in range(n))


def _texts() -> list[str | None]:
    base = _sentence(1, 120)
    near = base.split()
    near[60] = "changed"
    nearer = near.copy()
    nearer[5] = "again"
    return [None, "", "  \n\t ", "one", "One two three", "one two three", base, base, " ".join(near), " ".join(nearer),
            base.upper(), "shti " * 300, "w$ " * 40, "été ☃ 日本語\x00 <|endoftext|> a b" * 5, "line a b\n" * 30,
            _sentence(3, 9000), *[_sentence(100 + i, 30 + i) for i in range(30)]]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, "en", [None, "a", "b", "c"][i % 4], None, "clash", None) for i, text in enumerate(_texts())]
    return [*made, made[6], made[3]]  # repeated rows


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


def test_quality_measures_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in quality_rules.quality_verdicts(docs).collect()}
    for doc_id, text, *_ in rows:
        words, lines = _words(text), [x for x in (text or "").encode().split(b"\n") if x.strip()]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        r = found[doc_id]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert r.word_chars == sum(len(w.decode()) for w in words)
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text or "")
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_ablations_count_documents_failing_one_rule(docs, rows):
    ledger = quality_rules.build_ledger(docs).cache()
    failed = [r.failed for r in ledger.collect()]
    mask = quality_rules.policy_mask(quality_rules.POLICIES["prose-1"])
    for r in quality_rules.ablations(ledger).where("policy = 'prose-1'").collect():
        bit = quality_rules.policy_mask([r.rule])
        assert r.failed == sum(bool(f & bit) for f in failed)
        assert r.only_this_rule == sum(f & mask == bit for f in failed)


def _components(rows):
    sets, roots = {}, {}
    for doc_id, text, *_ in rows:
        words = [w.lower() for w in _words(text)]
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        roots[doc_id] = doc_id
    for _ in sets:  # until nothing changes
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    roots[a] = roots[b] = min(roots[a], roots[b])
    return {i: (len(s), roots[i]) for i, s in sets.items()}


def test_ngram_groups_equal_all_pairs(docs, rows):
    expected = _components(rows)
    found = ngram_join.ngram_components(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_sets_that_drift_apart_link_as_all_pairs_do():
    grams = np.sort(np.random.default_rng(1).integers(0, 1 << 60, 900, dtype=np.uint64))
    order = np.random.default_rng(2).permutation(900)
    starts = [0, 10, 20, 30, 90, 100, 110, 400, 410]
    sets = [np.sort(grams[order[start:start + 200]]) for start in starts]
    apart = np.zeros((len(sets), 0), np.int64)
    found = ngram_join.link_sets(sets, np.arange(len(sets)), apart)
    assert [len(set(found[part])) for part in (slice(0, 4), slice(4, 7), slice(7, 9))] == [1, 1, 1]
    assert len(set(found)) == 3
    met = np.zeros((len(sets), 1), np.int64)  # all have been compared before
    assert len(set(ngram_join.link_sets(sets, np.arange(len(sets)), met))) == len(sets)


def test_count_tree_misses_no_similar_set():
    draw = np.random.default_rng(0)
    base = draw.integers(0, 1 << 60, 300, dtype=np.uint64)
    sets = [np.unique(np.concatenate([draw.choice(base, 300 - k, replace=False), draw.integers(0, 1 << 60, k, dtype=np.uint64)]))
            for k in draw.integers(0, 90, 150)]
    near = ngram_join.Candidates([ngram_join.count_vector(s) for s in sets], np.array([len(s) for s in sets]))
    for i, a in enumerate(sets):
        similar = {j for j, b in enumerate(sets) if near.rank[j] < near.rank[i] and ngram_join.enough(ngram_join.overlap(a, b), len(a), len(b))}
        assert similar <= set(near.before(i).tolist())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_encode_like_whole_texts(name):
    encode, whole = UnitEncoder(tokenizer_path(name)), Tokenizer.from_file(tokenizer_path(name))
    texts = [t or "" for t in _texts()] + ["a \n\nb", "\nA\nB", "1\nB c", "it's the 's", "x.\n\n", "don't\nDo 12a3  \n  b", "a\x1c b"]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encode.encode(texts)] == [
        whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_pieces_cover_documents_and_fill_sequences(docs, rows):
    path = tokenizer_path("byte_bpe_50k.json")
    whole, found = Tokenizer.from_file(path), packing.pack(docs, path).collect()
    used = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == used[r.sequence_id]
        used[r.sequence_id] += r.length
    assert max(used.values()) <= packing.WINDOW
    by_doc = {i: sorted({(r.start, r.ids) for r in found if r.doc_id == i}) for i in {r.doc_id for r in found}}
    for doc_id, text, *_ in rows:
        ids = np.frombuffer(b"".join(ids for _, ids in by_doc[doc_id]), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID]


def test_least_squares_recovers_a_mix():
    ways = packing.combinations(16)
    counts = np.zeros(ways.shape[1])
    counts[[3, 9]] = 40, 7
    solved = packing.nonnegative_least_squares(ways, ways @ counts)
    assert (solved >= 0).all() and np.allclose(ways @ solved, ways @ counts, atol=1e-5)


def test_token_files_round_trip(docs, rows):
    path = tokenizer_path("word_bpe_49k.json")
    whole, start = Tokenizer.from_file(path), 0
    found = sorted(token_files.token_file_digests(docs, path).collect(), key=lambda r: r.start)
    for r, (doc_id, text, *_) in zip(found, sorted(rows, key=lambda row: row[0]), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_unpack(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    assert (token_files.unpack_ids(token_files.pack_ids(ids, bits), len(ids), bits) == ids).all()


def test_token_counts_equal_the_library(docs, rows):
    path = tokenizer_path("piece_bpe_32k.model")
    library, counter = sentencepiece.SentencePieceProcessor(model_file=path), token_counts.TokenCounter(path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = rows[r.doc_id][1] or ""
        n = len(library.encode(text))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 4096)
        assert (counter.running_counts(text, 7) or [0])[-1] == n


def test_mix_meets_targets_within_caps(docs, rows):
    plan = mixing.mixture_plan(docs).collect()
    assert sorted(map(tuple, plan)) == sorted(map(tuple, mixing.mixture_plan(docs).collect()))
    source = {row[0]: row[3] for row in rows}
    assert abs(sum({source[r.doc_id]: r.target for r in plan}.values()) - 1.5 * sum(r.size for r in plan)) < 1
    for name in set(source.values()):
        own = [r for r in plan if source[r.doc_id] == name]
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    assert all(0 <= r.taken <= 2 * r.size for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r.text)) for r in mixed.collect()) == sum(r.taken for r in plan)


def test_edited_texts_stay_nearer_than_the_next(docs, rows):
    ordered = sorted(rows, key=lambda row: (-row[0], row[1] or ""))
    texts = [row[1] or "" for row in ordered]
    expected = Counter()
    for row, text, following in zip(ordered, texts, texts[1:] + texts[:1]):
        third = len(text) // 3
        expected[row[0], hashlib.sha256((text[:len(text) - third] + following[:third]).encode()).hexdigest()] += 1
    found = fingerprints.edit_sensitivity(docs).collect()
    assert Counter((r.doc_id, r.edited_sha256) for r in found) == expected
    assert len({r.fingerprint for r in found if r.doc_id in (6, 7)}) == 1
    long = [r for r in found if r.n_chars > 300 and r.doc_id > 15]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long])


def test_block_tables_find_all_within_the_radius(spark):
    prints = spark.range(300).selectExpr("xxhash64(id) AS f0", "xxhash64(id, 1) AS f1")
    moved = prints.selectExpr("f0 ^ 5 AS f0", "f1 ^ (1L << 40) AS f1")
    assert fingerprints.within_radius(prints.union(moved), 3).count() == 300
    assert fingerprints.within_radius(prints.union(moved), 2).count() == 0


def test_model_beats_single_words_on_held_out_texts(spark):
    rows = [(i, " ".join(f"{'ab'[i % 2] * 2}{random.Random(i * 99 + k).randrange(40)}{'xy' if i % 2 else 'zw'}" for k in range(80)), None)
            for i in range(400)]
    found = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")).where("held_out").collect()
    assert found and sum(r.score for r in found) > sum(r.base_score for r in found)


def test_model_learns_which_word_follows(spark):
    # All words are of one length and ending, so only the words themselves tell what follows.
    draw, texts = random.Random(5), []
    for _ in range(400):
        at = draw.randrange(30)
        texts.append(" ".join(f"w{(at + k) % 30:02}ing" for k in range(60)))
    found = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("held_out").collect()
    per_token = [sum(getattr(r, c) for r in found) / sum(r.n_tokens for r in found) for c in ("score", "base_score")]
    assert per_token[0] > -0.3 and per_token[1] < -1.4


def test_unit_probabilities_sum_to_one():
    draw = np.random.default_rng(0)
    network = language_model.Network(draw.integers(1, 90, 263))
    network.learn(draw.integers(0, 263, (3, 5000), dtype=np.int32), draw)
    for two, one in ((0, 0), (5, 262), (100, 7)):
        logs = network.log_probabilities(np.stack([np.full(263, two), np.full(263, one), np.arange(263)]))
        assert np.isclose((10 ** logs).sum(), 1, atol=1e-4)


def test_noise_drawn_many_times_is_worked_out_once(monkeypatch):
    draw, steps = np.random.default_rng(1), []
    network = language_model.Network(1e6 / np.arange(1, 901) ** 2)
    monkeypatch.setattr(network, "_step", lambda rows, gradients: steps.append(rows))
    network.learn(draw.integers(0, 900, (3, 500), dtype=np.int32), draw)
    noise = len(steps[0]) - 4 * 500
    assert 2 <= noise < language_model.N_NOISE


def test_a_step_adds_up_the_gradients_of_equal_rows():
    draw = np.random.default_rng(2)
    network = language_model.Network(draw.integers(1, 90, 50))
    rows, gradients = draw.integers(0, 40, 300), draw.normal(size=(300, language_model.WIDTH + 1)).astype(np.float32)
    sums, before, squares = np.zeros_like(network.weights), network.weights.copy(), network.squares.copy()
    np.add.at(sums, rows, gradients)
    squares += (sums ** 2).mean(axis=1)
    network._step(rows, gradients)
    assert np.allclose(network.squares, squares, rtol=1e-3)
    assert np.allclose(network.weights, before - language_model.RATE * sums / np.sqrt(squares)[:, None], atol=1e-4)


def test_units_score_the_same_alone_and_together():
    draw = np.random.default_rng(3)
    network, tokens = language_model.Network(draw.integers(1, 90, 263)), draw.integers(0, 263, (3, 700), dtype=np.int32)
    network.learn(tokens, draw)
    together = network.log_probabilities(tokens)
    assert np.allclose(together, [network.log_probabilities(tokens[:, [i]])[0] for i in range(700)], atol=1e-4)


def test_main_text_leaves_out_the_rest():
    page = """<title>t</title><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies, is that fine?</div>
      <article><h1>A bridge &amp; a river</h1><p>The old   bridge was built of stone<b> long<p>Short.<script>if (a < b) {}</script></article>
      <div id=comments><p>I liked this article about the bridge.</div><footer>All rights reserved</footer>"""
    assert page_text.main_text(page) == "A bridge & a river\nThe old bridge was built of stone long\nShort."
    assert page_text.main_text("") == page_text.main_text("<nav><a>x</a>") == ""


def test_quotations_lead_to_their_messages(spark):
    rows = [(1, "Shall we meet on Monday?\n\nBring the papers."), (2, "> Shall we meet\n> on monday\n\nYes, gladly."),
            (3, "On Friday Ann wrote:\n> > Shall we meet on Monday?\n> Yes, gladly.\nSee you."), (4, "> Nobody said this\nHello"), (5, None)]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert [(r.conversation_id, r.message_id, r.parent_id, r.text) for r in found] == [
        (1, 1, None, "Shall we meet on Monday?\n\nBring the papers."), (1, 2, 1, "Yes, gladly."), (1, 3, 2, "See you."),
        (4, 4, None, "Hello"), (5, 5, None, None)]


def test_empty_tables_give_no_rows(spark, nothing):
    file, model = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    results = [quality_rules.quality_verdicts(nothing), packing.pack(nothing, file), ngram_join.ngram_components(nothing),
               token_files.token_file_digests(nothing, file), token_counts.count_tokens(nothing, model), mixing.mixture_plan(nothing),
               fingerprints.edit_sensitivity(nothing), language_model.score_texts(nothing),
               page_text.extract_pages(nothing.select(F.col("doc_id").alias("page_id"), F.lit("u").alias("url"), F.col("text").alias("html"))),
               quotations.link_quotations(nothing.select(F.col("doc_id").alias("message_id"), "text"))]
    assert [r.count() for r in results] == [0] * len(results)
