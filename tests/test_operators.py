import datetime as dt
import json

from pyspark.sql import functions as F

from marketlens.functions.text import fold_key
from marketlens.operators.asof import asof_lookup
from marketlens.operators.flatten import available_columns, json_flatten
from marketlens.operators.merge import merge_by_key
from marketlens.operators.ranking import global_row_number, top_k_per_group


def test_json_flatten_dotted_columns(spark):
    docs = [json.dumps({"id": "A", "seller": {"id": 5, "nick": "x"}, "tags": [1, 2]}),
            json.dumps({"id": 7, "seller_id": 3, "price": 1.5})]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "n int, body string") \
        .select("n", F.parse_json("body").alias("doc"))
    flat = json_flatten(df, "doc", keep=["n"])
    assert set(flat.columns) == {"n", "id", "price", "seller.id", "seller.nick", "seller_id", "tags"}
    rows = {r["n"]: r.asDict() for r in flat.collect()}
    assert rows[0]["seller.id"] == 5 and rows[1]["seller.id"] is None
    assert rows[0]["id"] == "A" and rows[1]["id"] == "7"
    assert rows[0]["tags"] == [1, 2]
    picked = available_columns(flat, ["id", "title", "seller.id", "price"])
    assert picked.columns == ["id", "seller.id", "price"]


def test_global_row_number_equals_window(spark):
    rows = [(g, v, i) for i, (g, v) in enumerate([(i % 3, (i * 37) % 11) for i in range(500)])]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = {r.id: r.rn for r in global_row_number(df, ["g"], [F.desc("v"), "id"], "rn", 7).collect()}
    want = {}
    for g in range(3):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        for n, r in enumerate(members, start=1):
            want[r[2]] = n
    assert got == want


def test_top_k_keeps_lower_key_on_ties(spark):
    df = spark.createDataFrame([(1, 10, 5), (1, 10, 3), (1, 9, 1), (2, 1, 8)], "m int, total int, seller int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["m"], [F.desc("total"), "seller"], 1).collect())
    assert got == [(1, 10, 3, 1), (2, 1, 8, 1)]


def test_asof_lookup_brute_force(spark):
    snaps = [(1, dt.date(2021, 1, d), d * 1.0) for d in (2, 5, 9)] + [(2, dt.date(2021, 1, 3), 7.0)]
    probes = [(1, dt.date(2021, 1, d)) for d in (1, 2, 4, 5, 10)] + [(2, dt.date(2021, 1, 2)), (3, dt.date(2021, 1, 2))]
    s = spark.createDataFrame(snaps, "k int, d date, p double")
    p = spark.createDataFrame(probes, "k int, pd date")
    got = {(r.k, r.pd): (r.d, r.p) for r in asof_lookup(p, "k", "pd", s, "d", ["p"]).collect()}
    for k, pd in probes:
        best = max((x for x in snaps if x[0] == k and x[1] <= pd), default=None, key=lambda x: x[1])
        assert got[(k, pd)] == ((best[1], best[2]) if best else (None, None))


def test_merge_by_key(spark):
    cur = spark.createDataFrame([(1, "a", None, dt.datetime(2020, 1, 1)), (2, "b", 1, dt.datetime(2020, 1, 1))],
                                "k int, v string, w int, ts timestamp")
    upd = spark.createDataFrame([(1, "a", None, dt.datetime(2021, 1, 1)), (2, "B", 1, dt.datetime(2021, 1, 1)),
                                 (3, "c", 2, dt.datetime(2021, 1, 1))], "k int, v string, w int, ts timestamp")
    now = dt.datetime(2022, 1, 1)
    got = {r.k: (r.v, r.w, r.ts) for r in merge_by_key(cur, upd, ["k"], ["v", "w"], "ts", now).collect()}
    assert got == {1: ("a", None, dt.datetime(2020, 1, 1)), 2: ("B", 1, now), 3: ("c", 2, now)}


def test_fold_key(spark):
    df = spark.createDataFrame([(" Smartphones Andróid ",), ("SMARTPHONES ANDROID",), ("Smartphones  Android",),
                                ("Ação",), ("\tÇÃO\n",)], "s string")
    got = [r[0] for r in df.select(fold_key("s")).collect()]
    assert got == ["smartphones android", "smartphones android", "smartphones  android", "acao", "cao"]


def test_global_row_number_group_sizes(spark):
    df = spark.createDataFrame([(g, i) for g in range(4) for i in range(g * 10 + 1)], "g int, i int")
    rows = global_row_number(df, ["g"], ["i"], "rn", 5, size_name="n").collect()
    assert all(r.n == r.g * 10 + 1 for r in rows)
    assert all(r.rn == r.i + 1 for r in rows)


def test_global_running_sum_brute_force(spark):
    from marketlens.operators.ranking import global_running_sum

    rows = [(g, v, (v * 7) % 5 + 1) for g in range(3) for v in range(40 + g)]
    df = spark.createDataFrame(rows, "g int, v int, w int")
    got = {(r.g, r.v): (r.cum, r.total) for r in global_running_sum(df, ["g"], ["v"], "w", "cum", 6, "total").collect()}
    for g in range(3):
        members = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
        total = sum(r[2] for r in members)
        acc = 0
        for r in members:
            acc += r[2]
            assert got[(g, r[1])] == (acc, total)
