"""Reduce versioned rows to one row per key.

``latest_by`` keeps, per key, the row with the greatest ordering value using a
``max_by`` aggregate. It is a plain aggregation, so Spark runs a partial
aggregate before the shuffle: a key holding a third of all rows still sends
only one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
              columns: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``, the ``columns`` of the row with the greatest ``order``
    (compared left to right; a null sorts lowest). ``extra`` aggregates are
    computed in the same pass."""
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    packed = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.max_by(packed, ordering).alias("_latest"), *extra)
    extra_names = [c for c in picked.columns if c not in set(keys) | {"_latest"}]
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns], *extra_names)


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                columns: Sequence[str]) -> DataFrame:
    """Per ``keys``, the ``columns`` of the row with the smallest ``order``."""
    ordering = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order])
    packed = F.struct(*[F.col(c) for c in columns])
    picked = df.groupBy(*keys).agg(F.min_by(packed, ordering).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in columns])
