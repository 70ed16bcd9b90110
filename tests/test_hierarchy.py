import pytest

from marketlens.operators.graph import ancestor_walk
from marketlens.plans import hierarchy
from tests.compare import assert_same


@pytest.mark.parametrize("name,sql", [
    ("category_paths", hierarchy.CATEGORY_PATHS_SQL),
    ("category_product_counts", hierarchy.CATEGORY_PRODUCT_COUNTS_SQL),
    ("category_descendants", hierarchy.CATEGORY_DESCENDANTS_SQL),
    ("category_name_match", hierarchy.CATEGORY_NAME_MATCH_SQL),
    ("category_monthly_revenue", hierarchy.CATEGORY_MONTHLY_REVENUE_SQL),
    ("top_sellers_category_subtree", hierarchy.TOP_SELLERS_CATEGORY_SUBTREE_SQL),
])
def test_tree_job_matches_sql(spark, sf001, duck001, name, sql):
    assert_same(getattr(hierarchy, name)(spark, sf001), duck001, sql)


def test_cycles_in_test_tables(spark, sf001):
    rows = {r.category_id: r for r in hierarchy.category_cycles(spark, sf001).collect()}
    assert rows
    for r in rows.values():
        assert r.cycle_id <= r.category_id
        assert sum(1 for x in rows.values() if x.cycle_id == r.cycle_id) == r.cycle_length


def _tree(spark, rows):
    return spark.createDataFrame(rows, "category_id long, category_name string, parent_id long")


def test_walk_handles_cycles_self_parents_and_unknown_parents(spark):
    cats = _tree(spark, [(1, "A", None), (2, "B", 1), (3, "C", 2), (4, "D", 5), (5, "E", 4), (6, "F", 5),
                         (7, "G", 7), (8, "H", 99)])
    paths = {r.category_id: (r.hierarchy_path, r.depth) for r in hierarchy.paths_of(cats).collect()}
    assert paths == {1: ("A", 0), 2: ("A > B", 1), 3: ("A > B > C", 2)}
    cycles = {r.node: sorted(r.cycle) for r in ancestor_walk(cats).cycles.collect()}
    assert cycles == {4: [4, 5], 5: [4, 5], 7: [7]}
    sub = {(r.root_id, r.category_id, r.distance)
           for r in hierarchy.subtree_of(cats, cats.where("category_id = 4")).collect()}
    assert sub == {(4, 4, 0), (4, 5, 1), (4, 6, 2)}


def _brute_walks(parents):
    walks = {}
    for node in parents:
        met = [node]
        cur = node
        cycle = None
        while True:
            p = parents.get(cur)
            if p is None or p not in parents:
                break
            if p in met:
                if p == node:
                    cycle = list(met)
                break
            met.append(p)
            cur = p
        walks[node] = (met, cycle)
    return walks


def test_walk_matches_brute_force_on_random_forests(spark):
    import random

    rng = random.Random(11)
    parents = {}
    for node in range(1, 121):
        roll = rng.random()
        if roll < 0.15:
            parents[node] = None
        elif roll < 0.2:
            parents[node] = 500 + node  # unknown parent
        else:
            parents[node] = rng.randint(1, 120)
    cats = _tree(spark, [(k, f"n{k}", v) for k, v in parents.items()])
    walk = ancestor_walk(cats)
    want = _brute_walks(parents)
    got_closure = {(r.node, r.ancestor): r.distance for r in walk.closure.collect()}
    want_closure = {(n, a): i for n, (met, _) in want.items() for i, a in enumerate(met)}
    assert got_closure == want_closure
    got_cycles = {r.node: sorted(r.cycle) for r in walk.cycles.collect()}
    assert got_cycles == {n: sorted(c) for n, (_, c) in want.items() if c is not None}
    paths = {r.category_id: (r.hierarchy_path, r.depth) for r in hierarchy.paths_of(cats).collect()}
    want_paths = {n: (" > ".join(f"n{a}" for a in reversed(met)), len(met) - 1)
                  for n, (met, _) in want.items() if parents[met[-1]] is None}
    assert paths == want_paths


def test_deep_chains_take_few_rounds(spark, monkeypatch):
    from marketlens.operators import graph

    # made up: a chain of 1000 nodes, a cycle with a node under it, and an unknown parent
    links = [(i, i - 1 if i else None, f"n{i}") for i in range(1000)] + [(2001, 2002, "x"), (2002, 2001, "y"), (2003, 2001, "z"), (3000, 9999, "u")]
    df = spark.createDataFrame(links, "category_id long, parent_id long, category_name string").repartition(4)
    rounds = []
    monkeypatch.setattr(graph, "cut_lineage", lambda frame, cut=graph.cut_lineage: rounds.append(1) or cut(frame))
    got = {r.node: r.labels for r in graph.root_paths(df).collect()}
    assert got == {i: [f"n{j}" for j in range(i + 1)] for i in range(1000)}
    assert len(rounds) <= 12


def test_subtree_of_a_cycle(spark):
    from marketlens.operators.graph import descendants

    links = [(1, None), (2, 1), (3, 1), (4, 3), (5, 6), (6, 5), (7, 6), (8, 8)]  # made up
    df = spark.createDataFrame(links, "category_id long, parent_id long")
    got = {tuple(r) for r in descendants(df, df.where("category_id IN (1, 5, 8)")).collect()}
    assert got == {(1, 1, 0), (1, 2, 1), (1, 3, 1), (1, 4, 2), (5, 5, 0), (5, 6, 1), (5, 7, 2), (8, 8, 0)}
