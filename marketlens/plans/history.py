"""Listing history: the daily snapshot job, its backfill, and analyses of the
snapshot log (latest per day, price changes, status days, gaps, as-of prices)
and of the listing version feed.

The snapshot table is Parquet partitioned by ``snapshot_date``. A daily run
reads only the target date's partition, merges the day's rows into it,
stages the result and swaps that one partition in; other dates are never read
or rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import as_date, as_timestamp, utc_now
from marketlens.functions.text import norm_enum
from marketlens.operators.asof import asof_lookup
from marketlens.operators.latest import latest_by
from marketlens.plans.common import completed_sales, current_posts
from marketlens.schema import SCHEMAS
from marketlens.session import cut_lineage, fresh_dir, list_names, path_exists, read_marker, remove_own_dir, write_marker
from marketlens.sinks.storage import (read_partitioned, stage,
                                      swap_in_partitions, write_partitioned)
from marketlens.sinks.versions import VersionedTable
from marketlens.sources.tables import read_table

HISTORY_SCHEMA = SCHEMAS["item_history"]
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]


def daily_snapshots(history: DataFrame) -> DataFrame:
    """One row per (post_id, snapshot_date): the row recorded last."""
    return latest_by(history, ["post_id", "snapshot_date"], ["recorded_at"],
                     ["post_price", "post_status", "recorded_at"])


def history_latest_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot log reduced to one row per listing and day (the latest
    recorded), with the number of distinct times that day was recorded."""
    history = read_table(spark, root, "item_history")
    return latest_by(history, ["post_id", "snapshot_date"], ["recorded_at"],
                     ["post_price", "post_status", "recorded_at"],
                     extra=[F.count_distinct("recorded_at").alias("n_records")])


HISTORY_LATEST_PER_DAY_SQL = """
SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price,
       arg_max(post_status, recorded_at) AS post_status, max(recorded_at) AS recorded_at,
       count(DISTINCT recorded_at) AS n_records
FROM item_history GROUP BY post_id, snapshot_date
"""


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot whose price differs from the listing's previous snapshot.

    The window is per listing over its daily snapshots, so its size is bounded
    by the number of days, whatever the traffic of the listing."""
    return changes_of(read_table(spark, root, "item_history"))


def changes_of(history: DataFrame) -> DataFrame:
    """Price changes between consecutive snapshots of a snapshot log."""
    snaps = daily_snapshots(history)
    w = Window.partitionBy("post_id").orderBy("snapshot_date")
    withprev = snaps.withColumn("previous_price", F.lag("post_price").over(w))
    return (withprev.where(F.col("previous_price").isNotNull()
                           & (F.col("previous_price") != F.col("post_price")))
            .select("post_id", "snapshot_date", "previous_price", "post_price",
                    (F.col("post_price") - F.col("previous_price")).cast("decimal(11,2)").alias("delta")))


PRICE_CHANGES_SQL = """
WITH s AS (SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price
           FROM item_history GROUP BY 1, 2),
l AS (SELECT *, lag(post_price) OVER (PARTITION BY post_id ORDER BY snapshot_date) AS previous_price FROM s)
SELECT post_id, snapshot_date, previous_price, post_price, post_price - previous_price AS delta
FROM l WHERE previous_price IS NOT NULL AND previous_price <> post_price
"""


def post_status_durations(spark: SparkSession, root: str) -> DataFrame:
    """Per listing: first and last snapshot date, snapshot days, and days by status."""
    snaps = daily_snapshots(read_table(spark, root, "item_history"))
    status = norm_enum("post_status")
    return snaps.groupBy("post_id").agg(
        F.min("snapshot_date").alias("first_date"), F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.count(F.when(status == "active", 1)).alias("n_active"),
        F.count(F.when(status == "inactive", 1)).alias("n_inactive"))


POST_STATUS_DURATIONS_SQL = """
WITH s AS (SELECT post_id, snapshot_date, arg_max(post_status, recorded_at) AS post_status
           FROM item_history GROUP BY 1, 2)
SELECT post_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date, count(*) AS n_days,
       count(*) FILTER (WHERE lower(trim(post_status)) = 'active') AS n_active,
       count(*) FILTER (WHERE lower(trim(post_status)) = 'inactive') AS n_inactive
FROM s GROUP BY post_id
"""


def history_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing days strictly inside each listing's snapshot history."""
    days = read_table(spark, root, "item_history").select("post_id", "snapshot_date").distinct()
    w = Window.partitionBy("post_id").orderBy("snapshot_date")
    nxt = days.withColumn("_next", F.lead("snapshot_date").over(w))
    gaps = nxt.where(F.datediff("_next", "snapshot_date") > 1)
    return gaps.select(
        "post_id", F.date_add("snapshot_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "snapshot_date") - 1).cast("int").alias("n_days"))


HISTORY_GAPS_SQL = """
WITH d AS (SELECT DISTINCT post_id, snapshot_date FROM item_history),
n AS (SELECT post_id, snapshot_date, lead(snapshot_date) OVER (PARTITION BY post_id ORDER BY snapshot_date) AS nx FROM d)
SELECT post_id, CAST(snapshot_date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(nx - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(nx - snapshot_date - 1 AS INTEGER) AS n_days
FROM n WHERE nx - snapshot_date > 1
"""


def post_price_asof(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Each listing's price and status from its latest snapshot on or before
    ``as_of`` (today when omitted)."""
    day = as_date(as_of) if as_of is not None else utc_now().date()
    history = read_table(spark, root, "item_history").where(F.col("snapshot_date") <= F.lit(day))
    snaps = daily_snapshots(history)
    return latest_by(snaps, ["post_id"], ["snapshot_date"], ["snapshot_date", "post_price", "post_status"])


POST_PRICE_ASOF_SQL = """
WITH s AS (SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price,
                  arg_max(post_status, recorded_at) AS post_status
           FROM item_history WHERE snapshot_date <= current_date GROUP BY 1, 2)
SELECT post_id, max(snapshot_date) AS snapshot_date, arg_max(post_price, snapshot_date) AS post_price,
       arg_max(post_status, snapshot_date) AS post_status FROM s GROUP BY post_id
"""


def latest_post_state(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's current version from the version feed, with its number of versions."""
    posts = read_table(spark, root, "posts")
    return latest_by(posts, ["post_id"], ["updated_at"],
                     ["product_id", "seller_id", "post_price", "post_status", "created_at", "updated_at"],
                     extra=[F.count_distinct("updated_at").alias("n_versions")])


LATEST_POST_STATE_SQL = """
SELECT post_id, arg_max(product_id, updated_at) AS product_id, arg_max(seller_id, updated_at) AS seller_id,
       arg_max(post_price, updated_at) AS post_price, arg_max(post_status, updated_at) AS post_status,
       arg_max(created_at, updated_at) AS created_at, max(updated_at) AS updated_at,
       count(DISTINCT updated_at) AS n_versions
FROM posts GROUP BY post_id
"""


def sale_price_vs_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each completed sale's unit price against its listing's latest snapshot
    price on or before the sale date."""
    sales = completed_sales(read_table(spark, root, "purchases"), need_fit=False) \
        .select("sale_id", "post_id", "sale_date", "unit_price")
    snaps = daily_snapshots(read_table(spark, root, "item_history")) \
        .select("post_id", "snapshot_date", F.col("post_price").alias("snapshot_price"))
    found = asof_lookup(sales, "post_id", "sale_date", snaps, "snapshot_date", ["snapshot_price"])
    joined = sales.join(found, ["post_id", "sale_date"], "left")
    return joined.select(
        "sale_id", "post_id", "sale_date", "unit_price", "snapshot_date", "snapshot_price",
        (F.col("unit_price") - F.col("snapshot_price")).cast("decimal(11,2)").alias("price_gap"))


SALE_PRICE_VS_SNAPSHOT_SQL = """
WITH s AS (SELECT DISTINCT sale_id, post_id, sale_date, unit_price FROM purchases
           WHERE lower(trim(sale_status)) = 'completed' AND sale_date IS NOT NULL AND quantity > 0 AND unit_price > 0),
h AS (SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price FROM item_history GROUP BY 1, 2),
m AS (SELECT s.sale_id, max(h.snapshot_date) AS snapshot_date FROM s JOIN h ON h.post_id = s.post_id AND h.snapshot_date <= s.sale_date
      GROUP BY s.sale_id)
SELECT s.sale_id, s.post_id, s.sale_date, s.unit_price, m.snapshot_date, h.post_price AS snapshot_price,
       s.unit_price - h.post_price AS price_gap
FROM s LEFT JOIN m USING (sale_id) LEFT JOIN h ON h.post_id = s.post_id AND h.snapshot_date = m.snapshot_date
"""


# ---------------------------------------------------------------------------
# The snapshot job


def day_rows(current: DataFrame, day: dt.date, now: dt.datetime) -> DataFrame:
    """One snapshot row per current listing for ``day``, recorded at ``now``."""
    return current.select("post_id", F.lit(day).alias("snapshot_date"), "post_price", "post_status",
                          F.lit(now).cast("timestamp").alias("recorded_at"))


def read_days(spark: SparkSession, table_path: str, days: list[dt.date]) -> DataFrame:
    """The history rows of ``days``, read from those partition folders only:
    the rest of the table is neither listed nor scanned."""
    paths = [f"{table_path}/snapshot_date={d.isoformat()}" for d in days]
    present = [p for p in paths if path_exists(spark, p)]
    if not present:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return (spark.read.option("basePath", table_path).schema(HISTORY_SCHEMA).parquet(*present)
            .select(*HISTORY_COLUMNS))


def merged_partition(spark: SparkSession, table_path: str, current: DataFrame, days: list[dt.date],
                     now: dt.datetime) -> DataFrame:
    """The rows ``days`` must hold after the run: existing rows of listings that
    are not current stay; every current listing gets one new row per day."""
    existing = read_days(spark, table_path, days)
    kept = existing.join(current.select("post_id"), "post_id", "left_anti")
    # one new row per current listing and day, generated by exploding the
    # (bounded) list of days on each listing row, not by a join
    new = current.select(
        "post_id", F.explode(F.array(*[F.lit(d) for d in days])).alias("snapshot_date"), "post_price",
        "post_status", F.lit(now).cast("timestamp").alias("recorded_at"))
    return kept.unionByName(new.select(*HISTORY_COLUMNS)).select(*HISTORY_COLUMNS)


def snapshot_day(spark: SparkSession, posts: DataFrame, table_path: str, target_date=None,
                 now=None) -> dt.date:
    """Record every listing's current price and status for one date into the
    history table at ``table_path``; safe to rerun. Returns the date written.

    A past date receives today's values for every current listing (the job
    snapshots the present; it is not a reconstruction of the past)."""
    now = as_timestamp(now) if now is not None else utc_now()
    day = as_date(target_date) if target_date is not None else now.date()
    current = current_posts(posts, ["post_price", "post_status"])
    staging = fresh_dir(spark, "item-history-stage")
    stage(merged_partition(spark, table_path, current, [day], now), staging, ["snapshot_date"], ["post_id"])
    swap_in_partitions(spark, staging, table_path, HISTORY_SCHEMA, ["snapshot_date"])
    remove_own_dir(spark, staging)
    return day


def standing_history(spark: SparkSession, root: str, table: str | None = None) -> str:
    """The path of the history table, partitioned by snapshot_date. If there is
    none at ``table`` (or no path is given), the exported snapshot log is landed as one."""
    table = table or fresh_dir(spark, "item-history")
    if path_exists(spark, f"{table}/_SUCCESS"):
        return table
    write_partitioned(read_table(spark, root, "item_history"), table, ["snapshot_date"], ["post_id"])
    return table


def daily_item_history(spark: SparkSession, root: str, target_date=None, now=None, table: str | None = None) -> DataFrame:
    """Snapshot every listing for ``target_date`` (the date of ``now`` when
    omitted) into the history table at ``table`` and return the whole table
    after the run. Only that date's files change. Without a table yet, the
    landed snapshot log becomes one first."""
    table = standing_history(spark, root, table)
    snapshot_day(spark, read_table(spark, root, "posts"), table, target_date, now)
    return read_partitioned(spark, table, HISTORY_SCHEMA)


def backfill_days(spark: SparkSession, posts: DataFrame, table_path: str, first, last, now) -> None:
    """Snapshot every listing for each date from ``first`` to ``last``.

    Progress is kept under the table's ``_backfill`` folder, keyed by the
    arguments: the current listings are frozen once, the merged rows of the
    whole range are staged in one job, and each date is then swapped in and
    marked complete on its own. A restart skips complete dates, redoes the
    rest from the staged rows, and so yields the same table.
    """
    now = as_timestamp(now)
    first, last = as_date(first), as_date(last)
    if first > last:
        raise ValueError("first date after last date")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    state = f"{table_path}/_backfill/{first:%Y%m%d}-{last:%Y%m%d}-{now:%Y%m%d%H%M%S%f}"
    frozen = f"{state}/current"
    if read_marker(spark, f"{state}/current.done") is None:
        current_posts(posts, ["post_price", "post_status"]).write.mode("overwrite").parquet(frozen)
        write_marker(spark, f"{state}/current.done", "ok")
    current = spark.read.parquet(frozen)
    staged = f"{state}/staged"
    if read_marker(spark, f"{state}/staged.done") is None:
        stage(merged_partition(spark, table_path, current, days, now), staged, ["snapshot_date"], ["post_id"])
        write_marker(spark, f"{state}/staged.done", "ok")
    done = set(list_names(spark, f"{state}/done"))
    for d in days:
        name = d.isoformat()
        if name in done:
            continue
        part = f"{staged}/snapshot_date={name}"
        if path_exists(spark, part):
            rows = spark.read.schema(HISTORY_SCHEMA).parquet(staged) \
                .where(F.col("snapshot_date") == F.lit(d)).select(*HISTORY_COLUMNS)
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("snapshot_date").parquet(table_path))
        write_marker(spark, f"{state}/done/{name}", "ok")


def item_history_backfill(spark: SparkSession, root: str, first=None, last=None, now=None,
                          table: str | None = None) -> DataFrame:
    """Snapshot every current listing for each date from ``first`` to ``last``
    (both default to the date of ``now``) into the history table at ``table``
    and return the whole table after the run. Called again with the same
    arguments after a stop, it goes on with the dates that are not complete."""
    now = as_timestamp(now) if now is not None else utc_now()
    first = as_date(first) if first is not None else now.date()
    last = as_date(last) if last is not None else first
    table = standing_history(spark, root, table)
    backfill_days(spark, read_table(spark, root, "posts"), table, first, last, now)
    return read_partitioned(spark, table, HISTORY_SCHEMA)


# ---------------------------------------------------------------------------
# Snapshots of the past


def listing_intervals(posts: DataFrame) -> DataFrame:
    """Each version of a listing with the time until which it holds: post_id,
    post_price, post_status, valid_from and valid_to (null for the current one)."""
    versions = posts.dropDuplicates(["post_id", "updated_at"])
    following = Window.partitionBy("post_id").orderBy("updated_at")
    return versions.select("post_id", "post_price", "post_status", F.col("updated_at").alias("valid_from"),
                           F.lead("updated_at").over(following).alias("valid_to"))


def snapshot_past_day(intervals: DataFrame, table: VersionedTable, day: dt.date) -> None:
    """Record every listing as it stood when ``day`` (UTC) ended. Rows of the same
    listing and day are replaced, other days aren't touched."""
    midnight = F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
    standing = intervals.where((F.col("valid_from") < midnight) & (F.col("valid_to").isNull() | (F.col("valid_to") >= midnight)))
    table.upsert(standing.select("post_id", F.lit(day).alias("snapshot_date"), "post_price", "post_status",
                                 midnight.alias("recorded_at")), ["post_id", "snapshot_date"], [day])


def standing_history_runs(spark: SparkSession, root: str, first="2020-01-01", last="2020-01-31",
                          table: str | None = None) -> DataFrame:
    """One snapshot run for each date from ``first`` to ``last``, each on the table
    that the one before it left, with the listings as they stood that day. Without a
    table at ``table`` yet, the snapshot log reduced to a row per listing and day
    becomes one first. Returns the whole table after the last run."""
    first, last = as_date(first), as_date(last)
    history = VersionedTable(spark, table or fresh_dir(spark, "standing-history"), HISTORY_SCHEMA, "snapshot_date")
    if not history.manifest()[0]:
        history.upsert(daily_snapshots(read_table(spark, root, "item_history")), ["post_id", "snapshot_date"])
    intervals = cut_lineage(listing_intervals(read_table(spark, root, "posts")))
    for i in range((last - first).days + 1):
        snapshot_past_day(intervals, history, first + dt.timedelta(days=i))
    return history.read()


STANDING_HISTORY_RUNS_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2020-01-31', INTERVAL 1 DAY)) AS DATE) AS d),
runs AS (
  SELECT post_id, d AS snapshot_date, arg_max(post_price, updated_at) AS post_price, arg_max(post_status, updated_at) AS post_status,
         timezone('UTC', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)) AS recorded_at
  FROM posts JOIN days ON updated_at < timezone('UTC', CAST(d + INTERVAL 1 DAY AS TIMESTAMP)) GROUP BY post_id, d),
log AS (
  SELECT post_id, snapshot_date, arg_max(post_price, recorded_at) AS post_price, arg_max(post_status, recorded_at) AS post_status,
         max(recorded_at) AS recorded_at
  FROM item_history GROUP BY post_id, snapshot_date)
SELECT * FROM runs UNION ALL SELECT * FROM log ANTI JOIN runs USING (post_id, snapshot_date)
"""
