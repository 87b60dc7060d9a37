"""Landing CRM deal pages and pipeline definitions.

Deal searches return pages ``{"results": [{"id", "createdAt", "properties":
{...}}], "paging": {"next": {"after"}}}``; pipelines are a JSON array of
``{"id", "label", "stages": [{"id", "label"}]}``. Both are exploded into flat
tables with ``explode`` on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Deal properties kept by default, with their landed names and types.
DEAL_PROPERTIES: list[tuple[str, str, str]] = [
    ("pipeline", "pipeline_id", "string"),
    ("dealstage", "stage_id", "string"),
    ("dealtype", "deal_type", "string"),
    ("hubspot_owner_id", "owner_id", "bigint"),
    ("amount", "amount", "decimal(18,2)"),
    ("effective_date", "effective_date", "date"),
    ("archived", "archived", "boolean"),
]


def page_schema(properties: Sequence[tuple[str, str, str]]) -> T.StructType:
    props = T.StructType([T.StructField(p, T.StringType()) for p, _, _ in properties])
    result = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("createdAt", T.StringType()),
            T.StructField("properties", props),
        ]
    )
    paging = T.StructType(
        [T.StructField("next", T.StructType([T.StructField("after", T.StringType())]))]
    )
    return T.StructType(
        [T.StructField("results", T.ArrayType(result)), T.StructField("paging", paging)]
    )


def read_deal_pages(
    spark: SparkSession, path: str, properties: Sequence[tuple[str, str, str]] = DEAL_PROPERTIES
) -> DataFrame:
    """One row per deal with the chosen properties, cast to their landed types."""
    pages = spark.read.schema(page_schema(properties)).json(path)
    deals = pages.select(F.explode("results").alias("r"))
    cols = [F.col("r.id").cast("bigint").alias("deal_id")]
    for prop, name, typ in properties:
        value = F.when(F.trim(F.col(f"r.properties.{prop}")) == "", None).otherwise(
            F.col(f"r.properties.{prop}")
        )
        if typ == "boolean":
            value = F.lower(value) == "true"
        cols.append(value.try_cast(typ).alias(name) if typ not in ("string", "boolean") else value.alias(name))
    cols.append(F.try_to_timestamp(F.col("r.createdAt")).alias("created_at"))
    return deals.select(*cols)


PIPELINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField(
            "stages",
            T.ArrayType(T.StructType([T.StructField("id", T.StringType()), T.StructField("label", T.StringType())])),
        ),
    ]
)


def read_pipeline_stages(spark: SparkSession, path: str) -> DataFrame:
    """Pipelines unnested to (pipeline_id, pipeline_label, stage_id, stage_label)."""
    pipes = spark.read.schema(PIPELINE_SCHEMA).option("multiLine", True).json(path)
    return pipes.select(
        F.col("id").alias("pipeline_id"),
        F.col("label").alias("pipeline_label"),
        F.explode("stages").alias("s"),
    ).select("pipeline_id", "pipeline_label", F.col("s.id").alias("stage_id"), F.col("s.label").alias("stage_label"))


def land_deal_pages(
    spark: SparkSession, pages_path: str, pipelines_path: str, landed_dir: str
) -> DataFrame:
    """Write ``deals.parquet`` and ``stages.parquet``; return row counts read back."""
    root = landed_dir.rstrip("/")
    read_deal_pages(spark, pages_path).write.mode("overwrite").parquet(f"{root}/deals.parquet")
    read_pipeline_stages(spark, pipelines_path).write.mode("overwrite").parquet(f"{root}/stages.parquet")
    out = None
    for name in ("deals", "stages"):
        part = spark.read.parquet(f"{root}/{name}.parquet").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out
