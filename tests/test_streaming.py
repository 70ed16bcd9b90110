import os
import shutil

from pyspark.sql import functions as F

from marketlens.plans import history, sales
from marketlens.session import fresh_dir
from marketlens.sources.tables import read_table
from marketlens.streaming import jobs
from tests.compare import norm_rows, spark_rows


def _split_copy(spark, root, name, scratch, parts=3):
    """Copy ``name`` into a new folder as several files, rows in shuffled order."""
    src = read_table(spark, root, name)
    folder = os.path.join(scratch, "tables")
    out = os.path.join(folder, f"{name}.parquet")
    src.orderBy(F.rand(7)).repartition(parts).write.parquet(out)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    return folder, out, files


def _copy_tables(spark, root, scratch, names):
    folder = os.path.join(scratch, "tables")
    for n in names:
        read_table(spark, root, n).write.parquet(os.path.join(folder, f"{n}.parquet"))
    return folder


def test_stream_seller_revenue_restart_equals_batch(spark, sf0001, scratch):
    folder, table, files = _split_copy(spark, sf0001, "purchases", scratch)
    _copy_tables(spark, sf0001, scratch, ["posts"])
    hold = os.path.join(scratch, "hold")
    os.makedirs(hold)
    for f in files[1:]:
        shutil.move(os.path.join(table, f), os.path.join(hold, f))
    target = fresh_dir(spark, "test-seller-revenue")
    first = jobs.stream_seller_revenue(spark, folder, target=target, max_files_per_trigger=1)
    first.count()
    for f in files[1:]:
        shutil.move(os.path.join(hold, f), os.path.join(table, f))
    # the first file again under a new name: every sale in it is a repeat
    shutil.copy(os.path.join(table, files[0]), os.path.join(table, "again-" + files[0]))
    final = jobs.stream_seller_revenue(spark, folder, target=target, max_files_per_trigger=1)
    want = sales.seller_monthly_revenue(spark, sf0001)
    assert norm_rows(spark_rows(final)) == norm_rows(spark_rows(want))


def test_stream_history_merge_equals_batch(spark, sf0001, scratch):
    folder, _, _ = _split_copy(spark, sf0001, "item_history", scratch)
    got = jobs.stream_history_merge(spark, folder, max_files_per_trigger=1)
    want = history.history_latest_per_day(spark, sf0001)
    assert norm_rows(spark_rows(got)) == norm_rows(spark_rows(want.select(*got.columns)))


def test_stream_payment_state_matches_batch(spark, sf0001, scratch):
    folder, _, _ = _split_copy(spark, sf0001, "payments", scratch)
    got = jobs.stream_payment_state(spark, folder, max_files_per_trigger=1)
    pay = read_table(spark, sf0001, "payments").dropDuplicates(["transaction_id"])
    rows = {}
    for r in pay.collect():
        rows.setdefault(r.sale_id, []).append(r)
    want = []
    for sale_id, ps in rows.items():
        paid = sum((p.transaction_amount for p in ps
                    if p.transaction_status and p.transaction_status.strip().lower() == "completed"), 0)
        last = max(ps, key=lambda p: (p.transaction_date is not None,
                                      p.transaction_date.timestamp() if p.transaction_date else 0,
                                      p.transaction_id))
        want.append((sale_id, len(ps), paid, last.transaction_status.strip().lower() if last.transaction_status else None,
                     last.transaction_date))
    assert norm_rows(spark_rows(got)) == norm_rows(want)


def test_upsert_batch_is_idempotent_and_touches_only_its_partitions(spark, scratch):
    import datetime as dt

    from marketlens.sinks.storage import read_partitioned
    from marketlens.streaming.common import upsert_batch
    from marketlens.streaming.jobs import HISTORY_MERGE_SCHEMA

    target = "file://" + scratch + "/merged"
    first = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), None, "active", dt.datetime(2021, 1, 1), 1),
         (2, dt.date(2021, 1, 2), None, "active", dt.datetime(2021, 1, 2), 1)], HISTORY_MERGE_SCHEMA)
    upsert_batch(first, target, ["post_id", "snapshot_date"], ["snapshot_date"], HISTORY_MERGE_SCHEMA)
    untouched = sorted(os.listdir(scratch + "/merged/snapshot_date=2021-01-02"))
    update = spark.createDataFrame(
        [(1, dt.date(2021, 1, 1), None, "inactive", dt.datetime(2021, 1, 1, 5), 2),
         (3, dt.date(2021, 1, 1), None, "active", dt.datetime(2021, 1, 1, 6), 1)], HISTORY_MERGE_SCHEMA)
    upsert_batch(update, target, ["post_id", "snapshot_date"], ["snapshot_date"], HISTORY_MERGE_SCHEMA)
    once = norm_rows(spark_rows(read_partitioned(spark, target, HISTORY_MERGE_SCHEMA)))
    upsert_batch(update, target, ["post_id", "snapshot_date"], ["snapshot_date"], HISTORY_MERGE_SCHEMA)
    again = norm_rows(spark_rows(read_partitioned(spark, target, HISTORY_MERGE_SCHEMA)))
    assert once == again
    assert len(once) == 3
    assert sorted(os.listdir(scratch + "/merged/snapshot_date=2021-01-02")) == untouched
