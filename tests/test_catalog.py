import pytest

from marketlens.plans import catalog
from tests.compare import assert_same

CASES = [
    ("search_result_ids", catalog.SEARCH_RESULT_IDS_SQL),
    ("distinct_search_hits", catalog.DISTINCT_SEARCH_HITS_SQL),
    ("search_hit_ranks", catalog.SEARCH_HIT_RANKS_SQL),
    ("catalog_term_overlap", catalog.CATALOG_TERM_OVERLAP_SQL),
    ("response_rejections", catalog.RESPONSE_REJECTIONS_SQL),
    ("http_error_summary", catalog.HTTP_ERROR_SUMMARY_SQL),
    ("http_retry_outcomes", catalog.HTTP_RETRY_OUTCOMES_SQL),
    ("catalog_discounts", catalog.CATALOG_DISCOUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_catalog_job_matches_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(catalog, name)(spark, sf001), duck001, sql)


@pytest.mark.parametrize("name,sql", [("catalog_run_diff", catalog.CATALOG_RUN_DIFF_SQL),
                                      ("catalog_price_history", catalog.CATALOG_PRICE_HISTORY_SQL),
                                      ("response_rejections", catalog.RESPONSE_REJECTIONS_SQL)])
def test_multi_run_jobs_match_sql(spark, sf01, duck01, name, sql):
    assert_same(getattr(catalog, name)(spark, sf01), duck01, sql)


def test_request_grid_encodes_terms(spark, sf001):
    rows = catalog.search_request_grid(spark, sf001).collect()
    assert rows and all(r.page_number == r.page_offset // 50 + 1 for r in rows)
    for r in rows:
        q = r.url.split("?q=")[1].split("&limit=")[0]
        assert " " not in q and "#" not in q and "&" not in q


def _form_encode(text):
    out = []
    for byte in text.encode("utf-8"):
        ch = chr(byte)
        if ch.isascii() and (ch.isalnum() or ch in ".-*_"):
            out.append(ch)
        elif ch == " ":
            out.append("+")
        else:
            out.append(f"%{byte:02X}")
    return "".join(out)


def test_request_grid_urls_brute_force(spark, sf01):
    rows = catalog.search_request_grid(spark, sf01).collect()
    for r in rows:
        assert r.url == (f"{catalog.DEFAULT_SEARCH_BASE}?q={_form_encode(r.term)}"
                         f"&limit=50&offset={r.page_offset}")
    assert {r.page_offset for r in rows} == {0, 50, 100}


def test_request_grid_escapes_reserved_characters(spark, scratch):
    from tests.tables import write_tables

    # made-up terms for the test
    terms = ["a&b #1", "Ção/ç", "x+y=z", "50% off~"]
    rows = [{"response_id": i, "run_stamp": "r", "endpoint": "search", "request_url": "u", "term": t,
             "page_offset": 0, "status": 200, "body": "{}", "fetched_at": "2021-01-01 00:00:00"}
            for i, t in enumerate(terms)]
    root = write_tables(spark, "file://" + scratch, {"api_responses": rows})
    for r in catalog.search_request_grid(spark, root).collect():
        q = r.url.split("?q=")[1].split("&limit=")[0]
        assert q == _form_encode(r.term)
