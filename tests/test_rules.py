"""Small hand-built cases of single rules, with results written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.dates import as_date, as_timestamp
from marketlens.functions.text import fold_key, norm_enum
from marketlens.operators.ranking import global_row_number
from marketlens.plans import catalog, history, load
from marketlens.sources.responses import classified
from marketlens.sources.tables import read_table


def responses(spark, rows):
    """Made-up API responses: (id, run, endpoint, term, item_id, status, body)."""
    schema = "response_id long, run_stamp string, endpoint string, term string, item_id string, status int, body string"
    return (spark.createDataFrame(rows, schema).withColumns({
        "request_url": F.lit("u"), "page_offset": F.lit(0), "fetched_at": F.lit(dt.datetime(2021, 1, 1))}))


@pytest.mark.parametrize("body, usable", [
    ('{"id":"A"}', True),
    (' {"id":"A", "tags":["#end"]} \n', True),
    ('{"id":"A"} trailing', False),
    ('{"id":"D"}{"id":"E"}', False),
    ('{"id":"D"},{"id":"E"}', False),
    ('{"id":"D"}]', False),
    ('{"id":"D"}],["x"', False),
    ('{"id":"D"', False),
    ('["id"]', False),
])
def test_only_one_complete_object_is_usable(spark, body, usable):
    row = classified(responses(spark, [(1, "r", "item", None, "A", 200, body)])).first()
    assert row["reason"] == (None if usable else "bad_json")


def test_names_compare_case_folded_and_states_trimmed(spark):
    names = ["Straße", "STRASSE ", "\tstrasse", "Ação", "ACAO", "ΣΟΦΟΣ", "σοφος", "σοφοσ", "ﬁn", "FIN"]
    keys = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(fold_key("n")).collect()]
    assert keys == ["strasse"] * 3 + ["acao"] * 2 + ["σοφοσ"] * 3 + ["fin"] * 2
    assert spark.range(1).select(norm_enum(F.lit("\tCredit_card\r\n"))).first()[0] == "credit_card"


def test_times_with_an_offset_count_in_utc():
    late = dt.datetime(2021, 3, 1, 22, 30, tzinfo=dt.timezone(dt.timedelta(hours=-3)))
    assert as_date(late) == dt.date(2021, 3, 2)
    assert as_timestamp(late) == as_timestamp("2021-03-01T22:30:00-03:00") == dt.datetime(2021, 3, 2, 1, 30)


def write(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")


def test_run_with_only_item_requests_has_a_total(spark, scratch):
    write(responses(spark, [(1, "r1", "item", None, "A", 200, '{"id":"A"}'), (2, "r1", "item", None, "B", 500, None)]),
          scratch, "api_responses")
    got = catalog.catalog_collection_summary(spark, scratch).collect()
    assert [tuple(r) for r in got] == [("r1", None, 0, 1, False)]


def test_a_document_counts_once_for_a_path(spark, scratch):
    write(responses(spark, [(1, "r1", "item", None, "A", 200, '{"seller.id":null,"seller":{"id":7}}'),
                            (2, "r1", "item", None, "B", 200, '{"seller":{"id":8}}')]), scratch, "api_responses")
    assert [tuple(r) for r in catalog.item_field_discovery(spark, scratch).collect()] == [("seller.id", 2, 1)]


def test_numbering_does_not_depend_on_shuffle_reuse(spark):
    rows = spark.range(5000).select((F.col("id") % 3).alias("g"), F.xxhash64("id").alias("v"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    try:
        for reuse in ("true", "false"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            got = global_row_number(rows, ["g"], ["v"], "n").orderBy("g", "v").collect()
            seen = {}
            for r in got:
                seen[r.g] = seen.get(r.g, 0) + 1
                assert r.n == seen[r.g]
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_snapshots_go_on_in_a_standing_table(spark, sf0001, scratch):
    table, now = f"file://{scratch}/history", dt.datetime(2021, 5, 1, 12)
    first = history.daily_item_history(spark, sf0001, "2021-05-01", now, table)
    other_days = F.col("snapshot_date") != dt.date(2021, 5, 2)

    def files():
        return {r[0] for r in spark.read.parquet(table).where(other_days).select(F.input_file_name()).distinct().collect()}

    kept, before = first.where(other_days).count(), files()
    second = history.daily_item_history(spark, sf0001, "2021-05-02", now + dt.timedelta(days=1), table)
    listings = read_table(spark, sf0001, "posts").select("post_id").distinct().count()
    assert second.where(~other_days).count() >= listings
    assert files() == before and second.where(other_days).count() == kept
