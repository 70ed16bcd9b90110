"""The catalog export and field discovery against plain Python over the same rows."""

import json
from collections import defaultdict
from decimal import Decimal

from marketlens.plans import catalog
from marketlens.sources.tables import read_table


def _load(body):
    if body is None or not body.strip():
        return None
    try:
        doc = json.loads(body, parse_float=Decimal)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) and body.lstrip().startswith("{") else None


def _paths(doc, prefix=""):
    for k, v in doc.items():
        if isinstance(v, dict):
            yield from _paths(v, prefix + k + ".")
        else:
            yield prefix + k, v is None


def test_field_discovery_brute_force(spark, sf01):
    rows = read_table(spark, sf01, "api_responses").collect()
    docs, nulls = defaultdict(int), defaultdict(int)
    for r in rows:
        if r.endpoint != "item" or r.status != 200:
            continue
        doc = _load(r.body)
        if doc is None:
            continue
        for path, is_null in _paths(doc):
            docs[path] += 1
            nulls[path] += int(is_null)
    got = {r.path: (r.n_docs, r.n_null) for r in catalog.item_field_discovery(spark, sf01).collect()}
    assert got == {p: (docs[p], nulls[p]) for p in docs}


def test_export_brute_force(spark, sf01):
    rows = read_table(spark, sf01, "api_responses").collect()
    hits = set()
    for r in rows:
        if r.endpoint == "search" and r.status == 200:
            doc = _load(r.body)
            if doc is not None and isinstance(doc.get("results"), list):
                for e in doc["results"]:
                    if isinstance(e, dict) and isinstance(e.get("id"), str) and e["id"]:
                        hits.add((r.run_stamp, r.term, e["id"]))
    best = {}
    for r in rows:
        if r.endpoint != "item" or r.status != 200:
            continue
        doc = _load(r.body)
        if doc is None or not isinstance(doc.get("id"), str) or not doc["id"]:
            continue
        key = (r.run_stamp, r.item_id)
        if key not in best or (r.fetched_at, r.response_id) > best[key][0]:
            best[key] = ((r.fetched_at, r.response_id), doc)
    want = set()
    for run, term, item in hits:
        if (run, item) in best:
            doc = best[(run, item)][1]
            seller = doc.get("seller") if isinstance(doc.get("seller"), dict) else {}
            want.add((run, doc["id"], doc.get("title"), term,
                      None if seller.get("id") is None else str(seller.get("id"))))
    export = catalog.item_catalog_export(spark, sf01)
    got = {(r["run_stamp"], r["id"], r["title"], r["termo_busca"], r["seller.id"]) for r in export.collect()}
    assert got == want
