"""Edge cases on small tables built by the tests (all rows are made up)."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.plans import catalog, indicators, sales
from tests.tables import write_tables

D = dt.date


def _sale(i, post, day, status="completed", qty=1, price="10.00", buyer=900):
    return {"sale_id": i, "buyer_id": buyer, "post_id": post, "quantity": qty, "unit_price": price,
            "sale_date": day, "sale_status": status}


def _post(post, seller, product=1, updated="2019-01-01 00:00:00", status="active", price="10.00"):
    return {"post_id": post, "product_id": product, "seller_id": seller, "post_price": price,
            "post_status": status, "created_at": "2019-01-01 00:00:00", "updated_at": updated}


def _member(cid, born, seller=True):
    return {"customer_id": cid, "customer_email": f"m{cid}@example.com", "first_name": "F", "last_name": "L",
            "birth_date": born, "is_seller": seller, "created_at": "2019-01-01 00:00:00",
            "updated_at": "2019-01-01 00:00:00"}


def test_birthday_rules(spark, scratch):
    members = [_member(1, "1990-01-14"), _member(2, "1990-01-14"), _member(3, "1990-01-14"),
               _member(4, "1990-01-14", seller=False), _member(5, "1990-01-14", seller=None),
               _member(6, None), _member(7, "1992-02-29"), _member(1, "1990-01-14")]
    posts = [_post(10 + m, m) for m in range(1, 8)]
    purchases = [
        # seller 1: three completed January sales -> included
        _sale(1, 11, "2020-01-01"), _sale(2, 11, "2020-01-15"), _sale(3, 11, "2020-01-31"), _sale(3, 11, "2020-01-31"),
        # seller 2: two completed, one refunded, one in February -> excluded
        _sale(4, 12, "2020-01-02"), _sale(5, 12, "2020-01-03"), _sale(6, 12, "2020-01-04", status="refunded"),
        _sale(7, 12, "2020-02-01"),
        # seller 3: one sale of ten units -> excluded
        _sale(8, 13, "2020-01-05", qty=10),
    ]
    for sid, post in ((20, 14), (23, 15), (26, 16), (29, 17)):
        purchases += [_sale(sid, post, "2020-01-10"), _sale(sid + 1, post, "2020-01-11"),
                      _sale(sid + 2, post, "2020-01-12")]
    root = write_tables(spark, "file://" + scratch, {"members": members, "posts": posts, "purchases": purchases})
    got = sales.birthday_sellers(spark, root, as_of="2024-01-14", threshold=2)
    assert sorted(r.customer_id for r in got.collect()) == [1]
    for as_of, want in (("2023-02-28", []), ("2023-03-01", []), ("2024-02-29", [7])):
        got = sales.birthday_sellers(spark, root, as_of=as_of, threshold=2)
        assert sorted(r.customer_id for r in got.collect()) == want


def test_top_sellers_ties_months_and_scope(spark, scratch):
    categories = [{"category_id": 1, "category_name": "Smartphones Android", "parent_id": None,
                   "created_at": "2019-01-01 00:00:00"},
                  {"category_id": 2, "category_name": "Child", "parent_id": 1, "created_at": "2019-01-01 00:00:00"}]
    products = [{"product_id": 1, "product_name": "p", "category_id": 1, "product_model": "m",
                 "created_at": "2019-01-01 00:00:00"},
                {"product_id": 2, "product_name": "q", "category_id": 2, "product_model": "m",
                 "created_at": "2019-01-01 00:00:00"}]
    posts = [_post(100 + s, s) for s in range(1, 7)] + [_post(200, 9, product=2), _post(300, 8, status="inactive")]
    purchases = []
    amounts = {1: "60.00", 2: "50.00", 3: "40.00", 4: "30.00", 5: "20.00", 6: "20.00"}
    for s, amount in amounts.items():
        purchases.append(_sale(s, 100 + s, "2020-03-05", price=amount))
    purchases += [_sale(20, 101, "2020-04-01"), _sale(21, 102, "2020-04-02"),
                  _sale(30, 200, "2020-03-01", price="999.00"), _sale(31, 101, "2019-03-01", price="999.00"),
                  _sale(32, 101, None, price="999.00"), _sale(33, 300, "2020-05-01", price="5.00")]
    root = write_tables(spark, "file://" + scratch, {"categories": categories, "products": products,
                                                     "posts": posts, "purchases": purchases})
    rows = [tuple(r) for r in sales.top_sellers_monthly(spark, root).collect()]
    assert rows == [(3, 1, 1, Decimal("60.00")), (3, 2, 2, Decimal("50.00")), (3, 3, 3, Decimal("40.00")),
                    (3, 4, 4, Decimal("30.00")), (3, 5, 5, Decimal("20.00")),
                    (4, 1, 1, Decimal("10.00")), (4, 2, 2, Decimal("10.00")),
                    (5, 1, 8, Decimal("5.00"))]


def _resp(rid, endpoint, status, body, term=None, offset=None, item=None, run="20210101000000"):
    return {"response_id": rid, "run_stamp": run, "endpoint": endpoint, "request_url": f"u{rid}", "term": term,
            "page_offset": offset, "item_id": item, "status": status, "body": body,
            "fetched_at": f"2021-01-01 00:00:{rid:02d}"}


def test_catalog_export_rules(spark, scratch):
    def page(ids):
        return json.dumps({"results": [{"id": i} for i in ids]})

    def item(i, **kw):
        return json.dumps({"id": i, "title": f"t{i}", "price": 1.5, **kw})

    rows = [
        _resp(1, "search", 200, page(["A", "B", "C", "D"]), term="red", offset=0),
        _resp(2, "search", 200, page(["A", "E", "F"]), term="red", offset=50),
        _resp(3, "search", 200, page(["A"]), term="blue", offset=0),
        _resp(4, "item", 200, item("A", seller_id=5), item="A"),
        _resp(5, "item", 200, json.dumps({"title": "no id"}), item="B"),
        _resp(6, "item", 200, json.dumps({"id": None}), item="C"),
        _resp(7, "item", 200, json.dumps({"id": ""}), item="D"),
        _resp(8, "item", 429, json.dumps({"message": "slow down"}), item="E"),
        _resp(9, "item", 404, json.dumps({"message": "not found"}), item="F"),
        _resp(10, "item", 200, '{"id": "G", "title": ', item="G"),
    ]
    root = write_tables(spark, "file://" + scratch, {"api_responses": rows})
    export = catalog.item_catalog_export(spark, root)
    got = sorted((r.id, r.termo_busca) for r in export.collect())
    assert got == [("A", "blue"), ("A", "red")]
    assert "seller.id" not in export.columns and "warranty" not in export.columns
    assert export.columns[:2] == ["run_stamp", "id"]
    rejected = {r.response_id: r.reason for r in catalog.response_rejections(spark, root).collect()}
    assert rejected == {5: "no_id", 6: "no_id", 7: "no_id", 8: "http_status", 9: "http_status", 10: "bad_json"}
    labels = {r.status: r.label for r in catalog.http_error_summary(spark, root).collect()}
    assert labels == {429: "Erro 429 - Muitas requisições, aguarde", 404: "Erro 404 - Erro desconhecido"}
    summary = {r.term: (r.n_items, r.n_errors, r.processed)
               for r in catalog.catalog_collection_summary(spark, root).collect()}
    assert summary == {"red": (1, 5, True), "blue": (1, 0, True), None: (2, 6, True)}


def test_no_valid_item_exports_nothing(spark, scratch):
    rows = [_resp(1, "search", 200, json.dumps({"results": [{"id": "A"}]}), term="red", offset=0),
            _resp(2, "item", 500, "{}", item="A")]
    root = write_tables(spark, "file://" + scratch, {"api_responses": rows})
    assert catalog.item_catalog_export(spark, root).count() == 0


def test_access_ratio_edges(spark, scratch):
    bom = "﻿"
    lines = [("regional_access.csv", 1, bom + "Local;Ano;AcessoInternet - x;PopTotal - y;Percentual"),
             ("regional_access.csv", 2, "Norte;01/01/2019;105;100;1.0500"),
             ("regional_access.csv", 3, "Sul;01/01/2019;5;0;"),
             ("regional_access.csv", 4, "Leste;01/01/2019;1;3;0.3333"),
             ("regional_access.csv", 5, "Oeste;01/01/2019;2;3;0.6666")]
    root = write_tables(spark, "file://" + scratch, {"indicator_lines": [
        {"file_name": f, "line_no": n, "line": text} for f, n, text in lines]})
    got = {r.line_no: (r.computed_ratio, r.stated_ratio, r.matches)
           for r in indicators.access_ratio(spark, root).collect()}
    assert got == {2: (Decimal("1.0500"), Decimal("1.0500"), True), 3: (None, None, None),
                   4: (Decimal("0.3333"), Decimal("0.3333"), True), 5: (Decimal("0.6667"), Decimal("0.6666"), False)}


def test_snapshot_rerun_and_missing_listing(spark, scratch):
    from marketlens.plans import history
    from marketlens.session import fresh_dir
    from marketlens.sinks.storage import read_partitioned
    from tests.tables import write_tables

    root = write_tables(spark, "file://" + scratch, {"item_history": [
        {"post_id": 9, "snapshot_date": "2021-05-01", "post_price": "1.00", "post_status": "active",
         "recorded_at": "2021-05-01 10:00:00"}]})
    table = history.standing_history(spark, root)
    first = spark.createDataFrame([(1, 1, 1, "10.00", "active"), (2, 1, 1, "20.00", "active")],
                                  "post_id long, product_id long, seller_id long, post_price string, post_status string")
    first = first.withColumn("post_price", first.post_price.cast("decimal(10,2)")) \
        .withColumn("created_at", F.lit(dt.datetime(2021, 1, 1))).withColumn("updated_at", F.lit(dt.datetime(2021, 1, 1)))
    history.snapshot_day(spark, first, table, "2021-05-01", dt.datetime(2021, 5, 1, 12))
    # the price of listing 1 changes; listing 2 is missing from the rerun's input
    second = first.where("post_id = 1").withColumn("post_price", F.lit(Decimal("12.50")))
    history.snapshot_day(spark, second, table, "2021-05-01", dt.datetime(2021, 5, 1, 18))
    rows = {(r.post_id, str(r.snapshot_date)): (r.post_price, r.recorded_at)
            for r in read_partitioned(spark, table, history.HISTORY_SCHEMA).collect()}
    assert rows == {(1, "2021-05-01"): (Decimal("12.50"), dt.datetime(2021, 5, 1, 18)),
                    (2, "2021-05-01"): (Decimal("20.00"), dt.datetime(2021, 5, 1, 12)),
                    (9, "2021-05-01"): (Decimal("1.00"), dt.datetime(2021, 5, 1, 10))}
    assert fresh_dir(spark, "x") != fresh_dir(spark, "x")


def test_run_diff_and_retries(spark, scratch):
    def page(ids):
        return json.dumps({"results": [{"id": i} for i in ids]})

    rows = [
        _resp(1, "search", 200, page(["A", "B"]), term="red", offset=0, run="20210101000000"),
        # every page of the second run failed: its set is empty
        _resp(2, "search", 500, "{}", term="red", offset=0, run="20210201000000"),
        _resp(3, "search", 200, page(["A"]), term="red", offset=0, run="20210301000000"),
        # a retried item request: 503, then 200
        _resp(4, "item", 503, "{}", item="A", run="20210301000000"),
        _resp(5, "item", 200, json.dumps({"id": "A"}), item="A", run="20210301000000"),
    ]
    rows[4]["request_url"] = rows[3]["request_url"] = "https://catalog.example/items/A"
    root = write_tables(spark, "file://" + scratch, {"api_responses": rows})
    diff = sorted((r.run_stamp, r.item_id, r.change) for r in catalog.catalog_run_diff(spark, root).collect())
    assert diff == [("20210201000000", "A", "removed"), ("20210201000000", "B", "removed"),
                    ("20210301000000", "A", "added")]
    outcomes = {r.request_url: (r.attempts, r.first_status, r.last_status, r.succeeded, r.recovered)
                for r in catalog.http_retry_outcomes(spark, root).collect()}
    assert outcomes["https://catalog.example/items/A"] == (2, 503, 200, True, True)
    assert outcomes["u2"] == (1, 500, 500, False, False)


def test_history_gaps_and_status_days(spark, scratch):
    from marketlens.plans import history

    def snap(post, day, status, at, price="1.00"):
        return {"post_id": post, "snapshot_date": day, "post_price": price, "post_status": status,
                "recorded_at": at}

    rows = [snap(1, "2021-01-01", "active", "2021-01-01 01:00:00"),
            snap(1, "2021-01-02", " Active", "2021-01-02 01:00:00"),
            snap(1, "2021-01-05", "inactive", "2021-01-05 01:00:00"),
            # a rerun of 5 January recorded later wins
            snap(1, "2021-01-05", "paused", "2021-01-06 01:00:00"),
            snap(1, "2021-01-07", "active", "2021-01-07 01:00:00"),
            snap(2, "2021-01-01", "active", "2021-01-01 01:00:00")]
    root = write_tables(spark, "file://" + scratch, {"item_history": rows})
    gaps = sorted((r.post_id, str(r.gap_start), str(r.gap_end), r.n_days)
                  for r in history.history_gaps(spark, root).collect())
    assert gaps == [(1, "2021-01-03", "2021-01-04", 2), (1, "2021-01-06", "2021-01-06", 1)]
    days = {r.post_id: (str(r.first_date), str(r.last_date), r.n_days, r.n_active, r.n_inactive)
            for r in history.post_status_durations(spark, root).collect()}
    assert days == {1: ("2021-01-01", "2021-01-07", 4, 3, 0), 2: ("2021-01-01", "2021-01-01", 1, 1, 0)}
