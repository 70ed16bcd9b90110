"""Small hand-built tables written as Parquet under a scratch folder."""

from __future__ import annotations

import datetime as dt
import decimal

from marketlens.schema import SCHEMAS


def _cast(value, dtype):
    name = dtype.simpleString()
    if value is None:
        return None
    if name.startswith("decimal"):
        return decimal.Decimal(str(value))
    if name == "date" and isinstance(value, str):
        return dt.date.fromisoformat(value)
    if name == "timestamp" and isinstance(value, str):
        return dt.datetime.fromisoformat(value)
    return value


def write_tables(spark, root: str, tables: dict[str, list[dict]]) -> str:
    """Write each table's rows (dicts; absent columns are null) as <name>.parquet."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(_cast(r.get(f.name), f.dataType) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
