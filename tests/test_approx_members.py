import math
from collections import defaultdict

from marketlens.plans import approx, catalog, members


def test_distinct_buyers_within_ten_percent(spark, sf001, duck001):
    exact = {(r[0], r[1], r[2]): r[3] for r in duck001.sql(approx.DISTINCT_BUYERS_EXACT_SQL).fetchall()}
    got = {(r.yr, r.mes, r.seller_id): r.n_buyers for r in approx.approx_distinct_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.1 * n


def test_price_quantiles_within_rank_error(spark, sf001, duck001):
    prices = defaultdict(list)
    for cat, p in duck001.sql(approx.PRICE_RANKS_SQL).fetchall():
        prices[cat].append(p)
    got = approx.approx_price_quantiles(spark, sf001).collect()
    assert {r.category_id for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.category_id])
        n = len(values)
        assert r.n_sales == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= tol


def test_heavy_listings_bounds(spark, sf001, duck001):
    counts = dict(duck001.sql(approx.LISTING_SALES_SQL).fetchall())
    n = sum(counts.values())
    got = {r.post_id: r for r in approx.approx_heavy_listings(spark, sf001).collect()}
    for post, c in counts.items():
        if c >= 0.01 * n:
            assert post in got
        if c < 0.005 * n:
            assert post not in got
    for post, r in got.items():
        assert abs(r.approx_sales - counts[post]) <= 0.005 * n


def test_distinct_items_per_term(spark, sf01):
    hits = catalog.search_result_ids(spark, sf01).collect()
    exact = defaultdict(set)
    runs = defaultdict(set)
    for h in hits:
        exact[h.term].add(h.item_id)
        runs[h.term].add(h.run_stamp)
    got = {r.term: r for r in approx.approx_distinct_items_per_term(spark, sf01).collect()}
    assert set(got) == set(exact)
    for t, items in exact.items():
        assert abs(got[t].n_items - len(items)) <= 0.1 * len(items)
        assert got[t].n_runs == len(runs[t])


def _brute_clusters(rows):
    import unicodedata

    def fold(s):
        s = unicodedata.normalize("NFD", s.strip())
        return "".join(c for c in s if not unicodedata.category(c).startswith("M")).lower()

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = defaultdict(set)
    for cid, email, phone in rows:
        parent.setdefault(cid, cid)
        if email is not None:
            by_key["e" + fold(email)].add(cid)
        if phone is not None:
            d = "".join(c for c in phone if c.isdigit())
            if len(d) >= 8:
                by_key["p" + d].add(cid)
    for ids in by_key.values():
        ids = sorted(ids)
        for x in ids[1:]:
            a, b = find(ids[0]), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for cid in parent:
        groups[find(cid)].append(cid)
    out = {}
    for ids in groups.values():
        if len(ids) >= 2:
            for cid in ids:
                out[cid] = (min(ids), len(ids))
    return out


def test_member_clusters_match_brute_force(spark, sf001):
    from marketlens.sources.tables import read_table

    rows = [(r.customer_id, r.customer_email, r.customer_phone)
            for r in read_table(spark, sf001, "members").collect()]
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in members.member_duplicate_clusters(spark, sf001).collect()}
    assert got == _brute_clusters(rows)


def test_member_clusters_chain_through_links(spark):
    # made-up accounts for the test: 1-2 share an e-mail, 2-3 a phone, 4 stands alone
    rows = [(1, "Zé@Example.com", None), (2, " ze@example.com ", "(11) 9999-0000"),
            (3, "other@example.com", "11 99990000"), (4, "solo@example.com", "123"), (3, "other@example.com", "11 99990000")]
    df = spark.createDataFrame(rows, "customer_id long, customer_email string, customer_phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in members.duplicate_clusters_of(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_long_chain_converges(spark):
    from marketlens.operators.components import connected_components

    # made-up chain 1-2-3-...-60 through shared keys, plus a separate pair
    pairs = [(i, f"k{i}") for i in range(1, 61)] + [(i + 1, f"k{i}") for i in range(1, 60)] + [(100, "z"), (101, "z")]
    df = spark.createDataFrame(pairs, "entity long, key string")
    got = {r.entity: r.component for r in connected_components(df).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_price_quantiles_match_exact_sql(spark, sf001, duck001, odd, duck_odd):
    from tests.compare import assert_same

    assert_same(approx.approx_price_quantiles(spark, sf001), duck001, approx.PRICE_QUANTILES_SQL)
    assert_same(approx.approx_price_quantiles(spark, odd), duck_odd, approx.PRICE_QUANTILES_SQL)
