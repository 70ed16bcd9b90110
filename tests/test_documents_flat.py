import collections
import json
import os

from pyspark.sql import functions as F

from marketlens.plans import catalog

SCHEMA = ("response_id long, run_stamp string, endpoint string, request_url string, term string, page_offset int, "
          "item_id string, status int, body string, fetched_at timestamp")


def plain_paths(obj, prefix="", depth=0):
    for key, value in obj.items():
        if isinstance(value, dict):
            yield from plain_paths(value, f"{prefix}{key}.", depth + 1)
        else:
            yield f"{prefix}{key}", depth, value


def plain_rows(response_id, body):
    best = {}
    for path, depth, value in plain_paths(json.loads(body)):
        if path not in best or depth > best[path][0]:
            best[path] = depth, value
    for path, (_, v) in best.items():
        if isinstance(v, bool):
            yield response_id, path, "boolean", str(v).lower(), None, None
        elif isinstance(v, (int, float)):
            yield response_id, path, "number", None, float(v), None
        elif isinstance(v, str):
            yield response_id, path, "string", v, None, None
        elif isinstance(v, list):
            yield response_id, path, "array", None, None, len(v)


def landed(spark, scratch, bodies):
    rows = [(i, "20210101000000", "item", f"u{i}", None, None, f"i{i}", 200, b, None) for i, b in enumerate(bodies)]
    spark.createDataFrame(rows, SCHEMA).withColumn("fetched_at", F.lit("2021-01-01").cast("timestamp")) \
        .write.parquet(f"{scratch}/api_responses.parquet")
    return scratch


def test_recorded_documents(spark, sf001):
    usable = {r.response_id for r in catalog.response_rejections(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/api_responses.parquet").where("endpoint = 'item'").collect()
    want = collections.Counter(x for r in rows if r.response_id not in usable for x in plain_rows(r.response_id, r.body))
    got = collections.Counter(map(tuple, catalog.item_documents_flat(spark, sf001).collect()))
    assert got == want


def test_odd_documents(spark, scratch):
    # made-up documents: nested deeply, repeated keys, a dotted key, empty containers
    bodies = ['{"id": "a", "x": {"y": {"z": true, "n": null}}, "e": {}, "l": []}',
              '{"id": "b", "id": "c", "x.y": 1, "x": {"y": 2.5}, "l": [1, {"k": 2}]}',
              '{"id": "d", "ID": "é \\" ", "x": "text", "big": 12345678901234567890}']
    root = landed(spark, scratch, bodies)
    got = {tuple(r) for r in catalog.item_documents_flat(spark, root, os.path.join(scratch, "wide")).collect()}
    assert got == {x for i, b in enumerate(bodies) for x in plain_rows(i, b)}
    wide = {r.response_id: r.asDict() for r in spark.read.parquet(os.path.join(scratch, "wide")).collect()}
    assert len(wide) == 3
    assert wide[0]["x.y.z"] is True and wide[1]["x.y.z"] is None
    assert wide[1]["id"] == "c" and wide[1]["x.y"] == 2.5 and json.loads(wide[1]["l"]) == [1, {"k": 2}]
    assert wide[2]["id"] == "d" and wide[2]["ID_2"] == 'é " '


def test_export_takes_the_last_document_of_an_id(spark, scratch):
    # made-up log: two requests got documents of one id, with different prices
    search = json.dumps({"results": [{"id": "i1"}, {"id": "i2"}]})
    rows = [(0, "r", "search", "s", "t", 0, None, 200, search), (2, "r", "item", "u", None, None, "i1", 200, '{"id": "X", "price": 2}'),
            (1, "r", "item", "u", None, None, "i2", 200, '{"id": "X", "price": 1}')]
    for i, order in enumerate((rows, rows[::-1])):
        df = spark.createDataFrame([(*r, None) for r in order], SCHEMA).withColumn("fetched_at", F.lit("2021-01-01").cast("timestamp"))
        df.coalesce(1).write.parquet(f"{scratch}/{i}/api_responses.parquet")
        assert [(r.id, int(r.price)) for r in catalog.item_catalog_export(spark, f"{scratch}/{i}").collect()] == [("X", 2)]
