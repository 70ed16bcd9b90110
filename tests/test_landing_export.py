import json
import os

import pytest

from marketlens.plans import catalog
from marketlens.sinks.export import export_csv, export_run, export_runs
from marketlens.sources import landing


def fake_fetch(url):
    # made-up service for the test: odd page numbers fail with 429
    if "offset=50" in url:
        return 429, json.dumps({"message": "too many requests"})
    return 200, json.dumps({"results": [{"id": "X1"}], "url": url})


def test_search_pages_are_landed_once_each(spark, sf001, scratch):
    got = landing.search_pages_landing(spark, sf001, fake_fetch, "file://" + scratch + "/pages", waits=())
    grid = catalog.search_request_grid(spark, sf001)
    assert got.count() == grid.count()
    assert {r.status for r in got.collect()} == {200, 429}
    assert all(json.loads(r.body).get("url", r.url) == r.url for r in got.collect())


def test_item_details_fetch_each_hit_once_per_run(spark, sf001, scratch):
    def fetch(url):
        return 200, json.dumps({"id": url.rsplit("/", 1)[1]})

    got = landing.item_details_landing(spark, sf001, fetch, "file://" + scratch + "/items")
    hits = catalog.distinct_search_hits(spark, sf001).select("run_stamp", "item_id").distinct()
    assert got.count() == hits.count()


def test_failed_calls_are_made_again():
    answers = [429, OSError("reset"), 503, 404, 200]
    calls = []

    def fetch(url):
        calls.append(url)
        answer = answers[len(calls) - 1]
        if isinstance(answer, Exception):
            raise answer
        return answer, "body"

    assert landing.fetch_patiently(fetch, "u", waits=[0] * 5) == (404, "body") and len(calls) == 4
    calls.clear()
    assert landing.fetch_patiently(fetch, "u", waits=[0]) == (None, "fetch failed: reset") and len(calls) == 2


def test_csv_export_is_spreadsheet_friendly(spark, scratch):
    df = spark.createDataFrame([("A1", '24" monitor, portátil', "9.90"), ("A2", " spaced ", "")],
                               "id string, title string, price string")
    path = scratch + "/csv"
    export_csv(df, "file://" + path, single_file=True)
    part = [f for f in os.listdir(path) if f.startswith("part-")][0]
    raw = open(os.path.join(path, part), "rb").read()
    assert raw.startswith(b"\xef\xbb\xbfid,title,price")
    text = raw.decode("utf-8-sig")
    assert '"24"" monitor, portátil"' in text
    assert " spaced " in text


def test_empty_run_writes_nothing(spark, scratch):
    df = spark.createDataFrame([], "id string")
    assert export_run(df, "file://" + scratch, "20210101000000") is None
    assert not os.path.exists(os.path.join(scratch, "20210101000000_output"))


def test_catalog_csv_export_round_trip(spark, sf01, scratch):
    out = "file://" + scratch + "/export"
    back = catalog.catalog_csv_export(spark, sf01, out)
    export = catalog.item_catalog_export(spark, sf01)
    as_text = export.select(*[export[f"`{c}`"].cast("string").alias(c) for c in export.columns])
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, as_text.collect()), key=repr)
    runs = sorted(r.run_stamp for r in export.select("run_stamp").distinct().collect())
    assert sorted(os.listdir(scratch + "/export")) == [f"{r}_output" for r in runs]


def test_all_runs_are_exported_by_one_job(spark, scratch):
    df = spark.range(60).selectExpr("concat('run ', id % 20) AS run_stamp", "concat('A', id) AS id", "'x, \"y\"' AS title")
    spark.sparkContext.setJobGroup("export-runs", "all runs")
    try:
        paths = export_runs(df, f"file://{scratch}/out")
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("export-runs"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs < 10 and len(paths) == 20
    assert sorted(os.listdir(f"{scratch}/out")) == sorted(f"run {i}_output" for i in range(20))
    again = export_runs(df.where("run_stamp = 'run 3'").limit(1), f"file://{scratch}/out")
    back = spark.read.option("header", True).option("escape", '"').csv(again)
    assert back.count() == 1 and back.first()[1] == 'x, "y"'


def test_insert_select_appends_named_columns(spark, scratch):
    from marketlens.sinks.storage import insert_select

    path = "file://" + scratch + "/hist"
    df = spark.createDataFrame([(1, "2021-01-01", "9.99", "x")], "post_id long, day string, price string, extra string")
    insert_select(df, path, ["post_id", "price", "day"], ["day"])
    insert_select(df.withColumn("post_id", df.post_id + 1), path, ["post_id", "price", "day"], ["day"])
    rows = sorted((r.post_id, r.price, str(r.day)) for r in spark.read.parquet(path).collect())
    assert rows == [(1, "9.99", "2021-01-01"), (2, "9.99", "2021-01-01")]
    assert "extra" not in spark.read.parquet(path).columns


def test_recorded_calls_are_replayed(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/api_responses.parquet").collect()
    for endpoint, land, keys in (("search", landing.search_pages_landing, ("run_stamp", "term", "page_offset")),
                                 ("item", landing.item_details_landing, ("run_stamp", "item_id"))):
        answers = {}
        for r in sorted((r for r in rows if r.endpoint == endpoint), key=lambda r: (r.fetched_at, r.response_id)):
            key = tuple(r[k] for k in keys)
            if key not in answers or answers[key][0] == 429 or answers[key][0] >= 500:
                answers[key] = r.status, r.body, r.fetched_at
        got = land(spark, sf001).collect()
        assert got and len({tuple(r[k] for k in keys) for r in got}) == len(got)
        assert all((r.status, r.body, r.fetched_at) == answers[tuple(r[k] for k in keys)] for r in got)


def test_a_stopped_landing_goes_on_where_it_was(spark, sf001, scratch):
    calls, stop = f"{scratch}/calls", f"{scratch}/stop"
    open(stop, "w").close()

    def fetch(url):
        # made-up service: it counts calls, and the process dies on one page while ``stop`` holds
        with open(calls, "a") as file:
            file.write(url + "\n")
        if os.path.exists(stop) and url.endswith("offset=100"):
            raise SystemExit("stopped")
        return 200, json.dumps({"results": [], "url": url})

    def land():
        return landing.search_pages_landing(spark, sf001, fetch, f"{scratch}/log", waits=(), batches=6)

    with pytest.raises(Exception, match="stopped"):
        land()
    before = open(calls).read().split()
    os.remove(stop)
    done = {r.url for r in spark.read.parquet(f"{scratch}/log").collect()} if os.path.exists(f"{scratch}/log/_SUCCESS") else set()
    got = land()
    again = open(calls).read().split()[len(before):]
    assert sorted(again) == sorted({r.url for r in got.collect()} - done)
    assert got.count() == catalog.search_request_grid(spark, sf001).count()
    land()
    assert len(open(calls).read().split()) == len(before) + len(again)
