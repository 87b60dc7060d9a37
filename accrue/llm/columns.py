"""New columns computed in Python from one column, with all other columns passed through as they are."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accrue.llm.word_cache import column_slices

ARROW = {"binary": pa.binary(), "string": pa.string(), "double": pa.float64(), "long": pa.int64()}


def map_column(docs: DataFrame, column: str, added: dict[str, str], compute: Callable[[list], list]) -> DataFrame:
    """``docs`` with the columns ``added`` (name to type) that ``compute`` makes of one column.

    ``compute`` gets the values of a slice of rows and returns a list of values per new column. New
    columns replace those of the same name.
    """
    kept = docs.select(*[c for c in docs.columns if c not in added], F.col(column).alias("__from"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, part in column_slices(batch, "__from"):
                rows = rows.drop_columns(["__from"])
                made = [pa.array(values, ARROW[kind]) for values, kind in zip(compute(part), added.values())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *made], [*rows.schema.names, *added])

    schema = kept.drop("__from").schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return kept.mapInArrow(run, schema)
