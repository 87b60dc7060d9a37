"""Build small landed tables for tests; columns not given are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from accrue.sources.landed import SCHEMAS


def _coerce(value, typ: str):
    if value is None:
        return None
    if typ == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if typ == "timestamp" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    if typ.startswith("decimal") and not isinstance(value, Decimal):
        return Decimal(str(value))
    return value


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    ddl = ", ".join(f"`{c}` {t}" for c, t in schema)
    data = [tuple(_coerce(r.get(c), t) for c, t in schema) for r in rows]
    return spark.createDataFrame(data, ddl)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def money(values) -> list[Decimal]:
    return [Decimal(str(v)).quantize(Decimal("0.01")) for v in values]
