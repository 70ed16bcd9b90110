import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import history
from marketlens.plans.common import current_posts
from marketlens.sources.tables import read_table
from tests.compare import assert_same, norm_rows, spark_rows


def test_history_latest_per_day_matches_sql(spark, sf001, duck001):
    assert_same(history.history_latest_per_day(spark, sf001), duck001, history.HISTORY_LATEST_PER_DAY_SQL)


def test_price_changes_matches_sql(spark, sf001, duck001):
    assert_same(history.price_changes(spark, sf001), duck001, history.PRICE_CHANGES_SQL)


def test_post_status_durations_matches_sql(spark, sf001, duck001):
    assert_same(history.post_status_durations(spark, sf001), duck001, history.POST_STATUS_DURATIONS_SQL)


def test_history_gaps_matches_sql(spark, sf001, duck001):
    assert_same(history.history_gaps(spark, sf001), duck001, history.HISTORY_GAPS_SQL)


def test_post_price_asof_matches_sql(spark, sf001, duck001):
    assert_same(history.post_price_asof(spark, sf001), duck001, history.POST_PRICE_ASOF_SQL)


def test_latest_post_state_matches_sql(spark, sf001, duck001):
    assert_same(history.latest_post_state(spark, sf001), duck001, history.LATEST_POST_STATE_SQL)


def test_sale_price_vs_snapshot_matches_sql(spark, sf001, duck001):
    assert_same(history.sale_price_vs_snapshot(spark, sf001), duck001, history.SALE_PRICE_VS_SNAPSHOT_SQL)


def test_price_changes_skip_missing_days(spark):
    rows = [(1, dt.date(2021, 1, 1), "10.00", "active", dt.datetime(2021, 1, 1, 1)),
            (1, dt.date(2021, 1, 2), "10.00", "active", dt.datetime(2021, 1, 2, 1)),
            (1, dt.date(2021, 1, 4), "12.50", "active", dt.datetime(2021, 1, 4, 1)),
            # a rerun of 4 January recorded earlier than the kept row
            (1, dt.date(2021, 1, 4), "99.00", "active", dt.datetime(2021, 1, 4, 0)),
            (2, dt.date(2021, 1, 1), "5.00", "active", dt.datetime(2021, 1, 1, 1))]
    df = spark.createDataFrame(rows, "post_id long, snapshot_date date, post_price string, "
                                     "post_status string, recorded_at timestamp") \
        .withColumn("post_price", F.col("post_price").cast("decimal(10,2)"))
    got = [(r.post_id, r.snapshot_date, str(r.previous_price), str(r.post_price), str(r.delta))
           for r in history.changes_of(df).collect()]
    assert got == [(1, dt.date(2021, 1, 4), "10.00", "12.50", "2.50")]


def _expected_after(spark, root, days, now):
    base = read_table(spark, root, "item_history")
    current = current_posts(read_table(spark, root, "posts"), ["post_price", "post_status"])
    kept = base.join(current.select("post_id").withColumn("_c", F.lit(1)), "post_id", "left") \
        .where(F.col("_c").isNull() | ~F.col("snapshot_date").isin([F.lit(d) for d in days])).drop("_c")
    new = None
    for d in days:
        part = history.day_rows(current, d, now)
        new = part if new is None else new.unionByName(part)
    return kept.select(*history.HISTORY_COLUMNS).unionByName(new.select(*history.HISTORY_COLUMNS))


def test_daily_item_history_replaces_only_target_date(spark, sf0001):
    now = dt.datetime(2021, 6, 1, 12, 0, 0)
    day = dt.date(2021, 3, 15)
    got = history.daily_item_history(spark, sf0001, target_date=day, now=now)
    want = _expected_after(spark, sf0001, [day], now)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(want))


def test_daily_item_history_rerun_is_idempotent(spark, sf0001):
    now = dt.datetime(2021, 6, 1, 12, 0, 0)
    table = history.standing_history(spark, sf0001)
    posts = read_table(spark, sf0001, "posts")
    history.snapshot_day(spark, posts, table, "2021-03-15", now)
    first = norm_rows(spark_rows(history.read_partitioned(spark, table, history.HISTORY_SCHEMA)))
    history.snapshot_day(spark, posts, table, "2021-03-15", now)
    second = norm_rows(spark_rows(history.read_partitioned(spark, table, history.HISTORY_SCHEMA)))
    assert first == second


def test_null_target_date_is_date_of_now(spark, sf0001):
    now = dt.datetime(2021, 6, 1, 12, 0, 0)
    table = history.standing_history(spark, sf0001)
    day = history.snapshot_day(spark, read_table(spark, sf0001, "posts"), table, None, now)
    assert day == dt.date(2021, 6, 1)


def test_backfill_equals_daily_runs_and_survives_restart(spark, sf0001):
    import os

    now = dt.datetime(2021, 6, 1, 12, 0, 0)
    days = [dt.date(2021, 2, 26) + dt.timedelta(days=i) for i in range(4)]
    got = history.item_history_backfill(spark, sf0001, days[0], days[-1], now)
    want = _expected_after(spark, sf0001, days, now)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(want))

    # a stop after two dates: later dates have no completion record
    table = history.standing_history(spark, sf0001)
    posts = read_table(spark, sf0001, "posts")
    history.backfill_days(spark, posts, table, days[0], days[-1], now)
    local = table.replace("file:", "")
    state = os.path.join(local, "_backfill", os.listdir(os.path.join(local, "_backfill"))[0])
    for d in days[2:]:
        os.remove(os.path.join(state, "done", d.isoformat()))
    history.backfill_days(spark, posts, table, days[0], days[-1], now)
    again = history.read_partitioned(spark, table, history.HISTORY_SCHEMA)
    assert norm_rows(spark_rows(again)) == norm_rows(spark_rows(want))
