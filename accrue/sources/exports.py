"""Landing nested record exports: ``{"id": ..., "fields": {...}}`` per line.

Exports come from a record store whose cells may be lists (linked records) or
blank strings. Landing reads them with a declared schema, flattens ``fields``,
joins list cells with a separator, turns blanks into NULL, casts to the landed
types, assigns a landing order and writes one Parquet table per source.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accrue.session import stage
from accrue.sources.landed import SCHEMAS

# For each exported source: the landed column that holds the record id, and
# the fields that arrive as lists of linked values.
EXPORT_SPECS: dict[str, dict] = {
    "policies": {"id": "policy_id", "lists": []},
    "primary_txns": {"id": None, "lists": []},
    "other_txns": {"id": "record_id", "lists": []},
    "rating": {"id": None, "lists": []},
    "audits": {"id": None, "lists": []},
    "loans": {"id": "loan_number", "lists": []},
    "payments": {"id": "payment_id", "lists": ["labels", "created_at"]},
    "reconciliation": {"id": None, "lists": []},
    "gl": {"id": None, "lists": []},
}


def export_schema(table: str) -> T.StructType:
    """Read schema of an export: every field as text, list fields as arrays of text."""
    spec = EXPORT_SPECS[table]
    fields = []
    for col, _ in SCHEMAS[table]:
        if col == "src_seq" or col == spec["id"]:
            continue
        typ = T.ArrayType(T.StringType()) if col in spec["lists"] else T.StringType()
        fields.append(T.StructField(col, typ))
    # a field literally named "id" would collide with the record id
    fields.append(T.StructField("id", T.StringType()))
    return T.StructType(
        [T.StructField("id", T.StringType()), T.StructField("fields", T.StructType(fields))]
    )


def blank_to_null(col) -> F.Column:
    return F.when(F.trim(col) == "", F.lit(None)).otherwise(col)


def in_source_order(raw: DataFrame, name: str, base: int) -> DataFrame:
    """Number the rows of a file source from ``base`` on: by file name, then by place in the file.

    Spark packs the blocks of the files into tasks by size and reads each block in one go, so a row's place in its
    block is its distance from the block's first row, and each block is moved on by the rows of the blocks before
    it. The rows are read once and kept, so that both steps see the same blocks; only a line per block is shuffled.
    """
    rows = stage(
        raw.select(
            "*",
            F.col("_metadata.file_path").alias("__file"),
            F.col("_metadata.file_block_start").alias("__start"),
            F.monotonically_increasing_id().alias("__at"),
        )
    )
    earlier = Window.orderBy("__f", "__s").rowsBetween(Window.unboundedPreceding, -1)  # a row per block
    blocks = rows.groupBy(F.col("__file").alias("__f"), F.col("__start").alias("__s")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__at").alias("__first")
    )
    blocks = blocks.select("__f", "__s", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    joined = rows.join(F.broadcast(blocks), (F.col("__file") == F.col("__f")) & (F.col("__start") == F.col("__s")))
    place = F.col("__at") - F.col("__first") + 1
    return joined.select(*raw.columns, (F.lit(base) + F.col("__before") + place).alias(name))


def read_record_export(
    spark: SparkSession, path: str, table: str, list_separator: str = "||", seq_base: int = 0
) -> DataFrame:
    """Read one export and return rows shaped like the landed table, numbered in source order."""
    spec = EXPORT_SPECS[table]
    raw = spark.read.schema(export_schema(table)).json(path)
    if "src_seq" in dict(SCHEMAS[table]):
        raw = in_source_order(raw, "src_seq", seq_base)
    cols = []
    for col, typ in SCHEMAS[table]:
        if col == "src_seq":
            continue
        if col == spec["id"]:
            value = F.col("id")
        elif col in spec["lists"]:
            value = F.array_join(F.col(f"fields.{col}"), list_separator)
        else:
            value = F.col(f"fields.{col}")
        value = blank_to_null(value)
        if typ == "boolean":
            value = F.lower(value) == "true"
        cols.append(value.try_cast(typ).alias(col) if typ not in ("string", "boolean") else value.alias(col))
    if "src_seq" in dict(SCHEMAS[table]):
        cols.append(F.col("src_seq"))
    return raw.select(*cols)


def land_record_exports(
    spark: SparkSession,
    export_dir: str,
    landed_dir: str,
    tables: Iterable[str] = tuple(EXPORT_SPECS),
    list_separator: str = "||",
) -> DataFrame:
    """Land every export under ``export_dir`` (``<table>.json``) as ``<landed_dir>/<table>.parquet``.

    Each table gets its own landing-order range of 10^15 numbers. Returns one row per table
    with the number of landed rows, read back from the written tables.
    """
    summaries = None
    for i, table in enumerate(tables):
        df = read_record_export(
            spark, f"{export_dir.rstrip('/')}/{table}.json", table, list_separator, (i + 1) * 10**15
        )
        target = f"{landed_dir.rstrip('/')}/{table}.parquet"
        df.write.mode("overwrite").parquet(target)
        summary = spark.read.parquet(target).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(table).alias("table"), "n_rows"
        )
        summaries = summary if summaries is None else summaries.unionByName(summary)
    return summaries
