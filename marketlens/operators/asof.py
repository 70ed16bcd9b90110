"""As-of lookups: for each (key, date) probe, the latest dated row on or before it.

Spark has no as-of join. The probes are first reduced to distinct (key, date)
pairs, so a key probed by millions of rows (a hot listing) contributes at most
one probe per calendar day. Probes and dated rows are then merged in one
window per key, ordered by date with dated rows first on a tie; the last dated
row seen so far answers each probe. A window partition therefore holds at most
one row per day per side, bounded by the calendar rather than by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(probes: DataFrame, key: str, probe_date: str, dated: DataFrame, dated_date: str,
                values: Sequence[str]) -> DataFrame:
    """Distinct (key, probe_date) probes with the as-of row's date (as
    ``dated_date``) and ``values``; nulls when no dated row is on or before."""
    keys = probes.select(key, F.col(probe_date).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    left = keys.select(key, "_d", F.lit(1).alias("_kind"), F.lit(None).cast("date").alias("_hit"),
                       *[F.lit(None).alias(f"_v_{v}") for v in values])
    right = dated.select(key, F.col(dated_date).alias("_d"), F.lit(0).alias("_kind"),
                         F.col(dated_date).alias("_hit"), *[F.col(v).alias(f"_v_{v}") for v in values])
    for v in values:
        left = left.withColumn(f"_v_{v}", F.col(f"_v_{v}").cast(right.schema[f"_v_{v}"].dataType))
    merged = left.unionByName(right)
    w = (Window.partitionBy(key).orderBy("_d", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hit = F.struct(F.col("_hit").alias("d"), *[F.col(f"_v_{v}").alias(v) for v in values])
    found = merged.withColumn("_found", F.last(F.when(F.col("_kind") == 0, hit), ignorenulls=True).over(w))
    return found.where(F.col("_kind") == 1).select(
        key, F.col("_d").alias(probe_date), F.col("_found.d").alias(dated_date),
        *[F.col(f"_found.{v}").alias(v) for v in values])
