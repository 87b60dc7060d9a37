"""From raw documents to token ids: the stages of a training corpus, each over all that the one before kept.

Every stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which ``run`` writes as Parquet
and reads again before the next stage starts, so a lost executor never repeats an earlier stage. All
but the last return the columns of ``documents``, further ones included, and an empty table if they get one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accrue.llm.decontaminate import decontaminate
from accrue.llm.language_id import identify
from accrue.llm.line_runs import dedup_lines
from accrue.llm.set_sketch import near_duplicates
from accrue.llm.shared import read_table, work_folder
from accrue.llm.word_bpe import round_trip


def beside(docs: DataFrame, names: list[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` of ``docs``, with the documents' own columns of these names put aside meanwhile."""
    aside = {name: f"__own_{name}" for name in names if name in docs.columns}
    done = work(docs.withColumnsRenamed(aside)).drop(*names)
    return done.withColumnsRenamed({own: name for name, own in aside.items()}).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without any letters; a missing language is filled in if there are labels to learn from."""

    def known(docs: DataFrame) -> DataFrame:
        found = identify(docs.withColumn("__known", F.col("lang"))).where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}"))
        return found.withColumn("lang", F.coalesce("__known", F.nullif("lang_pred", F.lit("und"))))

    return beside(docs, ["lang_pred", "score"], known)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove the lines that ten or more documents share; every document stays, if only as an empty text."""
    return beside(docs, ["n_lines", "n_dropped"], lambda own: dedup_lines(own).withColumn("n_chars", F.char_length("text").cast("long")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles.

    Documents without an id stay.
    """
    copies = near_duplicates(docs).where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontaminate(docs, read_table(spark, source_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document and the text they decode to, with the vocabulary that TOKENIZER_DIR holds."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip(docs.select("doc_id", "lang", "source", "text"), vocabulary).select(
        "doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_shared_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = read_table(spark, source_dir, "documents")
    folder = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
