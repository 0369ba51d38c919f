"""SimHash fingerprints with Spark's own functions.

Each word of a text is hashed to 128 bits, and every bit votes for or against,
weighted by the word's length: short words say little about a text. The signs
of the sums are the fingerprint. Similar texts differ in few bits, and the share
of equal bits is their likeness.

Two votes are counted in one number, in fields of 32 bits, so a text needs 64
sums. They are added up before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.words import WORD
from usagelens.session import fresh_dir

HALVES = 2
FIELD = 32
BUCKET_ROWS = 2000
QUANTILES = 128


def fingerprint(texts: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``keys``, one row per distinct value, with ``f0`` and ``f1``.

    Texts with equal keys are taken together, so copies don't change the result.
    A text without words, null included, has zeros.
    """
    words = texts.select(*keys, F.explode_outer(F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))).alias("word"))
    hashed = words.select(*keys, F.coalesce(F.length("word"), F.lit(0)).cast("long").alias("weight"),
                          F.xxhash64("word").alias("h0"), F.xxhash64(F.lit(1), "word").alias("h1"))
    field = F.lit((1 << FIELD) | 1)
    votes = [F.sum(F.shiftrightunsigned(f"h{half}", bit).bitwiseAND(field) * F.col("weight")).alias(f"v{half}_{bit}")
             for half in range(HALVES) for bit in range(FIELD)]
    sums = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    return sums.select(*keys, *[_signs(half).alias(f"f{half}") for half in range(HALVES)])


def _signs(half: int) -> Column:
    low = F.lit((1 << FIELD) - 1)
    fields = [(bit + shift, value) for bit in range(FIELD)
              for shift, value in ((0, F.col(f"v{half}_{bit}").bitwiseAND(low)),
                                   (FIELD, F.shiftrightunsigned(f"v{half}_{bit}", FIELD)))]
    # The last bit is the sign of a 64-bit number.
    bits = [F.when(2 * value > F.col("total"), F.lit((1 << bit) - (1 << 64 if bit == 63 else 0))).otherwise(F.lit(0).cast("long"))
            for bit, value in fields]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def as_hex(prefix: str = "f") -> Column:
    """The fingerprint as 32 hexadecimal digits."""
    return F.concat(*[F.lpad(F.lower(F.hex(f"{prefix}{half}")), 16, "0") for half in range(HALVES)])


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints, 0 to 1."""
    return F.lit(1.0) - _distance(a, b) / F.lit(64.0 * HALVES)


def _distance(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(f"{a}{half}").bitwiseXOR(F.col(f"{b}{half}"))) for half in range(HALVES)), F.lit(0))


def within_radius(prints: DataFrame, radius: int = 3) -> DataFrame:
    """All pairs of different fingerprints that differ in at most ``radius`` bits.

    ``prints`` has ``f0`` and ``f1``; equal ones count once. The bits are dealt
    to ``radius`` + 2 blocks. At least two blocks of such a pair are equal, so it
    meets in one of the tables, each of which is keyed by two blocks.
    """
    blocks = radius + 2
    bits = ["".join("1" if position % blocks == block else "0" for position in range(64)) for block in range(blocks)]
    masks = [int(b, 2) - (1 << 64 if b[0] == "1" else 0) for b in bits]
    tables = F.array(*[
        F.struct(F.lit(number).alias("table"),
                 *[F.col(f"f{half}").bitwiseAND(F.lit(masks[x] | masks[y])).alias(f"block{half}") for half in range(HALVES)])
        for number, (x, y) in enumerate(combinations(range(blocks), 2))])
    keyed = prints.select("f0", "f1").dropDuplicates().select("f0", "f1", F.inline(tables))
    other = keyed.withColumnsRenamed({"f0": "g0", "f1": "g1"})
    return (keyed.join(other, ["table", "block0", "block1"])
            .where("f0 < g0 OR f0 = g0 AND f1 < g1").where(_distance("f", "g") <= radius)
            .withColumn("distance", _distance("f", "g"))
            .select("f0", "f1", "g0", "g1", "distance").dropDuplicates())


def rank_bucket(docs: DataFrame, key: str) -> Column:
    """A number that rises with the key, shared by about ``BUCKET_ROWS`` rows.

    Between its quantiles, of which there are ``QUANTILES``, the key is taken to be spread evenly.
    """
    steps = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = docs.agg(F.count("*").alias("n"), F.percentile_approx(F.col(key).cast("double"), steps, 10_000).alias("q")).first()
    edges = sorted(set(found["q"] or [0.0]))
    each = max(1, -(-found["n"] // (BUCKET_ROWS * max(1, len(edges) - 1))))
    ends = F.array(*[F.lit(edge) for edge in [*edges, edges[-1] + 1.0]])
    value = F.col(key).cast("double")
    at = F.least(F.greatest(F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e <= value)), F.lit(1)), F.lit(len(edges)))
    low, high = F.element_at(ends, at), F.element_at(ends, at + 1)
    inside = F.least(F.greatest(F.floor((value - low) / (high - low) * each), F.lit(0)), F.lit(each - 1))
    return F.coalesce(at * F.lit(each) + inside, F.lit(-1)).cast("long")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, the text of the next document by falling id, and ``bucket`` and ``place``, which name the row.

    After the last document comes the first. Null texts are empty. Rows are
    ordered in buckets; only the last of each bucket looks into the next one.
    """
    chosen = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("bucket").orderBy(F.desc("doc_id"), "text")
    ordered = (chosen.withColumn("bucket", rank_bucket(docs, "doc_id"))
               .withColumn("place", F.row_number().over(order)).withColumn("next_text", F.lead("text").over(order)))
    first = ordered.where("place = 1").select(F.col("bucket").alias("next_bucket"), F.col("text").alias("first_text"))
    falling = Window.partitionBy(F.lit(0)).orderBy(F.desc("bucket"))
    all_buckets = falling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = (ordered.where("place = 1").select("bucket")
                 .select("bucket", F.coalesce(F.lead("bucket").over(falling), F.max("bucket").over(all_buckets)).alias("next_bucket")))
    last = (ordered.where("next_text IS NULL").drop("next_text").join(following, "bucket").join(first, "next_bucket")
            .select("doc_id", "text", "bucket", "place", F.col("first_text").alias("next_text")))
    return ordered.where("next_text IS NOT NULL").select(last.columns).union(last)


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the beginning of the next
    document. ``near_edited`` should be well above ``near_next``, the likeness to
    the next document itself.
    """
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - third), F.left("next_text", third))
    texts = (with_next_text(docs).withColumn("n_chars", F.length("text").cast("long")).withColumn("edited", edited)
             .select("bucket", "place", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                     *[F.xxhash64(F.lit(seed), column).alias(f"{column}_key{seed}") for column in ("text", "next_text") for seed in (0, 1)],
                     F.posexplode(F.array("text", "edited")).alias("version", "text")))
    keys = [c for c in texts.columns if c != "text"]
    path = f"{fresh_dir(docs.sparkSession, 'fingerprints')}/prints"
    prints = fingerprint(texts, keys)
    prints.write.parquet(path)
    prints = docs.sparkSession.read.schema(prints.schema).parquet(path)

    own = prints.where("version = 0").drop("version")
    changed = prints.where("version = 1").select("bucket", "place", F.col("f0").alias("e0"), F.col("f1").alias("e1"))
    of_next = own.select(F.col("text_key0").alias("next_text_key0"), F.col("text_key1").alias("next_text_key1"),
                         F.col("f0").alias("n0"), F.col("f1").alias("n1")).dropDuplicates(["next_text_key0", "next_text_key1"])
    return (own.join(changed, ["bucket", "place"]).join(of_next, ["next_text_key0", "next_text_key1"])
            .select("doc_id", "n_chars", "edited_sha256", as_hex("f").alias("fingerprint"), as_hex("e").alias("edited_fingerprint"),
                    likeness("f", "e").alias("near_edited"), likeness("f", "n").alias("near_next")))
