"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to one wide vector and a document's fingerprint is the sum
of its paragraphs' vectors, lane by lane, modulo a power of two. Equal texts have equal
fingerprints, the order of paragraphs does not matter, and a paragraph is inserted into
or deleted from a fingerprint by adding or subtracting its own (``combine``), without the
rest of the text.

The vector has two parts. The four ``exact`` lanes, modulo 2^62, hash the whole paragraph
and tell different documents apart. The 64 ``sketch`` lanes, modulo 2^16, add +1 or -1 for
each pair of neighbouring words of the paragraph; the squared distance of two sketches
estimates how many word pairs two documents do not share, which ``likeness`` turns into a
number from 0 to 1. The hash guards against accidents, not against deliberate forgery.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accrue.llm.shared import checkpointed, read_table, sha256_hex, work_folder

EXACT_LANES, EXACT_MASK = 4, (1 << 62) - 1
SKETCH_LANES, SKETCH_MODULUS = 64, 1 << 16
FIRST_KEY = -(1 << 63)


def _paragraphs(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _exact_lanes(text: Column) -> list[Column]:
    """Sums over the paragraphs of 62-bit hashes, one per lane."""

    def lane(i: int) -> Column:
        return F.aggregate(
            _paragraphs(text),
            F.lit(0).cast("long"),
            lambda total, p: (total + F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(EXACT_MASK))).bitwiseAND(F.lit(EXACT_MASK)),
        )

    return [lane(i) for i in range(EXACT_LANES)]


def _word_pairs(text: Column) -> Column:
    """A hash for each pair of neighbouring words, the last word of a paragraph standing alone."""

    def pairs(words: Column) -> Column:
        return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))

    return F.flatten(F.transform(F.transform(_paragraphs(text), lambda p: F.split(p, " ")), pairs))


def fingerprint(docs: DataFrame, keys: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per ``keys`` and different text, with ``exact`` and ``sketch`` lanes.

    A null text counts as empty. Repeated rows give one row. An empty table gives none.
    """
    # One null element per text counts how often a row repeats; sums ignore it.
    elements = F.concat(F.array(F.lit(None).cast("long")), _word_pairs(F.col(text_col)))
    exact = [f"__e{i}" for i in range(EXACT_LANES)]
    # Spark computes whatever stands beside explode() once per element, so the lanes come first.
    hashed = docs.select(*keys, *[lane.alias(name) for lane, name in zip(_exact_lanes(F.col(text_col)), exact)], elements.alias("__all"))
    exploded = hashed.select(*keys, *exact, F.explode("__all").alias("__h"))
    # Bits j and j + 32 of every hash are counted in the halves of one sum.
    half = SKETCH_LANES // 2
    sums = [
        F.sum(F.shiftrightunsigned("__h", j).bitwiseAND(F.lit((1 << 32) | 1))).alias(f"__s{j}") for j in range(half)
    ]
    counted = exploded.groupBy(*keys, *exact).agg(
        F.count("__h").alias("__n"), (F.count(F.lit(1)) - F.count("__h")).alias("__rows"), *sums
    )
    low = [F.coalesce(F.col(f"__s{j}"), F.lit(0)).bitwiseAND(F.lit((1 << 32) - 1)) for j in range(half)]
    high = [F.shiftrightunsigned(F.coalesce(F.col(f"__s{j}"), F.lit(0)), 32) for j in range(half)]
    lanes = F.transform(
        F.array(*low, *high),
        lambda ones: F.pmod(((ones * 2 - F.col("__n")) / F.col("__rows")).cast("long"), F.lit(SKETCH_MODULUS)),
    )
    return counted.select(*keys, F.array(*exact).alias("exact"), lanes.alias("sketch"))


def combine(left: Column, right: Column, modulus: int, sign: int = 1) -> Column:
    """Lanes of ``left`` with those of ``right`` inserted (``sign`` 1) or deleted (-1)."""
    return F.zip_with(left, right, lambda a, b: F.pmod(a + b * sign, F.lit(modulus)))


def as_text(exact: Column, sketch: Column) -> Column:
    """The fingerprint as hexadecimal digits of fixed length."""
    wide = F.transform(exact, lambda x: F.lpad(F.hex(x), 16, "0"))
    narrow = F.transform(sketch, lambda x: F.lpad(F.hex(x), 4, "0"))
    return F.lower(F.concat(F.array_join(wide, ""), F.array_join(narrow, "")))


def _squares(lanes: Column) -> Column:
    def signed(x: Column) -> Column:
        return F.when(x >= SKETCH_MODULUS // 2, x - SKETCH_MODULUS).otherwise(x).cast("double")

    return F.aggregate(lanes, F.lit(0.0), lambda total, x: total + signed(x) * signed(x))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word pairs that two sketches have in common, 0 to 1."""
    apart = _squares(combine(a, b, SKETCH_MODULUS, -1))
    both = _squares(a) + _squares(b)
    share = F.when(both == 0, F.lit(1.0)).otherwise(1 - apart / both)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))


def next_in_order(keys: DataFrame, key: str) -> DataFrame:
    """``keys`` with the following key in ascending order as ``next_key``; the last one gets the first.

    The keys are sorted over all partitions once and kept, so that the partition
    borders are fixed; only the first key of each partition is compared across them.
    """
    placed = checkpointed(
        keys.repartitionByRange(key).sortWithinPartitions(key).withColumn("__part", F.spark_partition_id())
    )
    firsts = placed.groupBy("__part").agg(F.min(key).alias("__first"))
    borders = firsts.select(
        "__part",
        F.coalesce(
            F.lead("__first").over(Window.orderBy("__part")),
            F.min("__first").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("__border"),
    )
    inside = placed.withColumn("__next", F.lead(key).over(Window.partitionBy("__part").orderBy(key)))
    return inside.join(borders, "__part").select(*keys.columns, F.coalesce("__next", "__border").alias("next_key"))


def edit_sensitivity(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints react when the last quarter of each document is overwritten.

    The last quarter of a text (rounded down) is replaced by the beginning of the next
    document by ``id_col``, the last document taking from the first. Returns ``id_col``,
    ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the
    likeness of the fingerprint to the edited text's and to the next document's. A null
    text is empty; rows without an id come first in the order. Rows that repeat an id
    and text give one row; where an id has several texts, the next document is the one
    whose beginning, or for ``near_next`` whose fingerprint, sorts first.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(FIRST_KEY)).alias("key"),
        F.coalesce(F.col(text_col), F.lit("")).alias("body"),
    )
    n_chars = F.char_length("body").cast("long")
    sizes = texts.groupBy("key").agg(F.floor(F.max(n_chars) / 4).cast("int").alias("take"))
    links = next_in_order(sizes, "key")
    heads = (
        texts.join(links.select(F.col("next_key").alias("key"), F.col("key").alias("for_key"), "take"), "key")
        .select(F.col("for_key").alias("key"), F.substr("body", F.lit(1), F.col("take")).alias("head"))
        .groupBy("key")
        .agg(F.min("head").alias("head"))
    )
    cut = F.floor(n_chars / 4).cast("int")
    own = [f"own{i}" for i in range(EXACT_LANES)]
    edited = texts.join(heads, "key").select(
        "key",
        n_chars.alias("n_chars"),
        *[lane.alias(name) for lane, name in zip(_exact_lanes(F.col("body")), own)],
        F.concat(F.substr("body", F.lit(1), (n_chars - cut).cast("int")), F.substr("head", F.lit(1), cut)).alias("edited"),
    )
    spark = docs.sparkSession
    folder = work_folder(spark, "fingerprints")
    fingerprint(texts, ["key"], "body").write.parquet(folder)
    prints = spark.read.parquet(folder)
    with_digest = edited.withColumn("edited_sha256", sha256_hex(F.col("edited")))
    changed = fingerprint(with_digest, ["key", "n_chars", "edited_sha256", *own], "edited").select(
        "key",
        "n_chars",
        "edited_sha256",
        F.array(*own).alias("exact"),
        F.col("exact").alias("edited_exact"),
        F.col("sketch").alias("edited_sketch"),
    )
    following = links.join(
        prints.groupBy(F.col("key").alias("next_key")).agg(F.min("sketch").alias("next_sketch")), "next_key"
    ).select("key", "next_sketch")
    return (
        changed.join(prints, ["key", "exact"])
        .join(following, "key")
        .select(
            F.when(F.col("key") != FIRST_KEY, F.col("key")).alias(id_col),
            "n_chars",
            "edited_sha256",
            as_text(F.col("exact"), F.col("sketch")).alias("fingerprint"),
            as_text(F.col("edited_exact"), F.col("edited_sketch")).alias("edited_fingerprint"),
            likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )


def fingerprint_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, with both likenesses."""
    return edit_sensitivity(read_table(spark, source_dir, "documents").select("doc_id", "text"))
