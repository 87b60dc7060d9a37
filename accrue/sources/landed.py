"""Landed tables: one Parquet dataset per source, with a declared schema.

Jobs read only the columns they use, so Spark prunes the scan; filters on
these DataFrames are pushed into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# Declared schema of every landed source: column name and Spark SQL type.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "policies": [
        ("policy_id", "string"), ("label", "string"), ("contract_id", "string"),
        ("customer_id", "string"), ("carrier", "string"), ("product_line", "string"),
        ("producer", "string"), ("state", "string"), ("class_code", "string"),
        ("effective_date", "date"), ("expiration_date", "date"), ("status", "string"),
        ("contract_type", "string"), ("payment_plan", "string"), ("rider_billable", MONEY),
        ("other_commission", MONEY), ("src_seq", "bigint"),
    ],
    "primary_txns": [
        ("contract_id", "string"), ("txn_type", "string"), ("premium", MONEY),
        ("effective_date", "date"), ("process_date", "date"), ("policy_effective_date", "date"),
        ("policy_id", "string"), ("customer_id", "string"), ("contract_type", "string"),
        ("src_seq", "bigint"),
    ],
    "other_txns": [
        ("record_id", "string"), ("policy_id", "string"), ("txn_type", "string"),
        ("premium", MONEY), ("effective_date", "date"), ("process_date", "date"),
        ("src_seq", "bigint"),
    ],
    "rating": [
        ("contract_id", "string"), ("effective_date", "date"), ("premium", MONEY),
        ("commission_pct", "decimal(5,2)"), ("commission", MONEY), ("src_seq", "bigint"),
    ],
    "audits": [("label", "string"), ("audit_status", "string"), ("src_seq", "bigint")],
    "loans": [("loan_number", "string"), ("label", "string"), ("src_seq", "bigint")],
    "payments": [
        ("payment_id", "string"), ("labels", "string"), ("created_at", "string"),
        ("coverage_start", "date"), ("wc_paid", MONEY), ("rider_paid", MONEY),
        ("paid_to_lender", MONEY),
    ],
    "reconciliation": [
        ("label", "string"), ("policy_effective_date", "date"), ("finance_fees", MONEY),
        ("fees_paid", MONEY), ("owed_customer", MONEY), ("owed_lender", MONEY),
        ("owed_carrier", MONEY), ("owed_agency", MONEY),
    ],
    "deals": [
        ("deal_id", "bigint"), ("pipeline_id", "string"), ("stage_id", "string"),
        ("deal_type", "string"), ("owner_id", "bigint"), ("amount", MONEY),
        ("effective_date", "date"), ("archived", "boolean"), ("created_at", "timestamp"),
    ],
    "leads": [
        ("lead_id", "bigint"), ("stage", "string"), ("effective_date", "date"),
        ("created_at", "timestamp"),
    ],
    "lead_history": [
        ("lead_id", "bigint"), ("previous_stage", "string"), ("changed_at", "timestamp"),
        ("src_seq", "bigint"),
    ],
    "gl": [
        ("posted_date", "date"), ("department", "string"), ("model_line", "string"),
        ("account_type", "string"), ("debit", MONEY), ("credit", MONEY), ("memo", "string"),
        ("src_seq", "bigint"),
    ],
    "remittances": [("effective_date", "date"), ("net_remit", MONEY), ("src_seq", "bigint")],
    "cash": [("txn_date", "date"), ("account", "string"), ("amount", MONEY), ("src_seq", "bigint")],
    "balances": [
        ("account", "string"), ("balance_date", "date"), ("closing_balance", MONEY), ("src_seq", "bigint"),
    ],
    "lead_counts": [
        ("effective_year", "int"), ("effective_month", "int"), ("class_code", "string"), ("total", "bigint"),
        ("src_seq", "bigint"),
    ],
    "processor_txns": [
        ("available_on", "timestamp"), ("type", "string"), ("reporting_category", "string"), ("source", "string"),
        ("amount", MONEY), ("fee", MONEY),
    ],
    "lender_txns": [("txn_date", "date"), ("txn_type", "string"), ("amount", MONEY)],
    "lender_schedule": [("due_date", "date"), ("paid_date", "date"), ("amount", "string")],
    "carrier_statement": [("policy_effective_date", "date"), ("open_amount", MONEY)],
}


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` and cast it to the declared schema."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    present = set(df.columns)
    cols = [
        (F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in schema
    ]
    return df.select(*cols)


def has_table(spark: SparkSession, source_dir: str, name: str) -> bool:
    """Whether ``<source_dir>/<name>.parquet`` exists, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{name}.parquet")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


class Sources:
    """Lazy access to the landed tables of one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def optional(self, name: str) -> DataFrame:
        """The table, or no rows of its schema where the folder has none."""
        if has_table(self.spark, self.source_dir, name):
            return self.table(name)
        return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in SCHEMAS[name]))

    @cached_property
    def policies(self) -> DataFrame:
        return self.table("policies")

    @cached_property
    def primary_txns(self) -> DataFrame:
        return self.table("primary_txns")

    @cached_property
    def other_txns(self) -> DataFrame:
        return self.table("other_txns")

    @cached_property
    def rating(self) -> DataFrame:
        return self.table("rating")

    @cached_property
    def audits(self) -> DataFrame:
        return self.table("audits")

    @cached_property
    def loans(self) -> DataFrame:
        return self.table("loans")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def reconciliation(self) -> DataFrame:
        return self.table("reconciliation")

    @cached_property
    def deals(self) -> DataFrame:
        return self.table("deals")

    @cached_property
    def leads(self) -> DataFrame:
        return self.table("leads")

    @cached_property
    def lead_history(self) -> DataFrame:
        return self.table("lead_history")

    @cached_property
    def gl(self) -> DataFrame:
        return self.table("gl")
