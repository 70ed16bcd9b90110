"""Ranking operators.

``top_k_per_group`` is a ``row_number`` window under a ``<= k`` filter; Spark
plans it with a partial group limit before the shuffle, so a group never sends
more than k rows per input partition.

``global_row_number`` numbers the rows of each group by a total order without
putting a group into one task: rows are range-partitioned on (group, order),
each partition counts its rows per group, a small table of running offsets is
built from those counts, and each row's number is its partition's offset plus
its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage


def _cols(items: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k_per_group(df: DataFrame, partition: Sequence[str], order: Sequence[Column | str],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k by ``order`` (ties broken by
    the order columns given, so the caller should end ``order`` with a key)."""
    w = Window.partitionBy(*partition).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def _ranged(df: DataFrame, n: int, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` range-partitioned on (group, order), with each row's partition in
    ``_pid``. Written once: a second pass would sample its range boundaries anew."""
    return cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                       .withColumn("_pid", F.spark_partition_id()))


def global_row_number(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                      name: str = "row_number", num_partitions: int | None = None,
                      size_name: str | None = None) -> DataFrame:
    """Number the rows of each ``group`` 1, 2, ... by ``order``; with
    ``size_name``, also give each row its group's number of rows (taken from
    the same per-partition counts, so the input is not aggregated again).

    ``order`` must be a total order within each group (end it with a unique key);
    the numbering is then the same on every recomputation.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = _ranged(df, n, group, order_cols)
    counts = ranged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if size_name:
        whole = Window.partitionBy(*group)
        offsets = counts.select("_pid", *group,
                                F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                                F.sum("_n").over(whole).cast("long").alias(size_name))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *group).orderBy(*order_cols)))
    numbered = local.join(offsets, ["_pid", *group], "inner")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")) \
        .drop("_pid", "_offset", "_local")


def global_running_sum(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], weight: str,
                       name: str = "running", num_partitions: int | None = None,
                       total_name: str | None = None) -> DataFrame:
    """Running sum of ``weight`` within each ``group`` in ``order`` (the row's
    own weight included), numbered across range partitions like
    ``global_row_number``; with ``total_name``, also the group's total.
    ``order`` must be a total order within each group."""
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = _ranged(df, n, group, order_cols)
    sums = ranged.groupBy("_pid", *group).agg(F.sum(weight).alias("_s"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    cols = ["_pid", *group, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_offset")]
    if total_name:
        cols.append(F.sum("_s").over(Window.partitionBy(*group)).alias(total_name))
    offsets = sums.select(*cols)
    local_w = Window.partitionBy("_pid", *group).orderBy(*order_cols) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(weight).over(local_w))
    return (local.join(offsets, ["_pid", *group], "inner")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_offset", "_local"))
