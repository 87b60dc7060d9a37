"""Headed CSV extracts, and tables whose column names repeat.

CRM and lender systems hand over flat CSV files (pre-counted leads,
prospects, deal history, lender schedules). They are read with a declared
schema, never an inferred one, so a column of blanks stays typed and a
malformed row fails the read instead of shifting types.

Joining record exports can leave several columns with the same name (every
export has an ``id``). ``dedupe_columns`` makes such names unique, or drops
the repeats, so later steps can address every column by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_csv_extract(
    spark: SparkSession,
    path: str,
    schema: str,
    sep: str = ",",
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read a headed CSV extract (file or folder) with a declared DDL schema.

    Blank cells are NULL. ``mode`` is Spark's parse mode: ``FAILFAST`` stops
    on a malformed row, ``PERMISSIVE`` turns its fields to NULL.
    """
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("mode", mode)
        .option("nullValue", "")
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
    )


def unique_names(names: Sequence[str]) -> list[str]:
    """The first of each repeated name stays; later ones get ``_1``, ``_2``, ..."""
    seen: dict[str, int] = {}
    taken = set(names)
    out = []
    for name in names:
        n = seen.get(name, 0)
        seen[name] = n + 1
        if n == 0:
            out.append(name)
            continue
        candidate = f"{name}_{n}"
        while candidate in taken:
            n += 1
            candidate = f"{name}_{n}"
        seen[name] = n + 1
        taken.add(candidate)
        out.append(candidate)
    return out


def dedupe_columns(df: DataFrame, drop: bool = False) -> DataFrame:
    """Rename repeated column names to ``name_1``, ``name_2``, ... or drop the repeats.

    Renaming is positional (``toDF``), so it works on columns that cannot be
    told apart by name.
    """
    renamed = df.toDF(*unique_names(df.columns))
    if not drop:
        return renamed
    keep = [new for old, new in zip(df.columns, renamed.columns) if old == new]
    return renamed.select(*keep)
