"""Laws the jobs must keep whatever the data and the partitioning."""

from pyspark.sql import functions as F

from marketlens.plans import catalog, sales
from marketlens.sources.responses import classified
from marketlens.sources.tables import read_table


def test_rejected_plus_accepted_is_the_input(spark, sf01):
    rows = read_table(spark, sf01, "api_responses")
    rejected = {r.response_id for r in catalog.response_rejections(spark, sf01).collect()}
    accepted = {r.response_id for r in classified(rows).where(F.col("reason").isNull()).collect()}
    everything = {r.response_id for r in rows.collect()}
    assert not rejected & accepted
    assert rejected | accepted == everything


def test_ranks_run_from_one_without_gaps(spark, sf001):
    by_year = {}
    for r in sales.seller_revenue_rank(spark, sf001).collect():
        by_year.setdefault(r.yr, []).append(r)
    for rows in by_year.values():
        assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
        assert all(r.n_sellers == len(rows) for r in rows)
        ordered = sorted(rows, key=lambda r: r.position)
        assert all((a.total_sales, -a.seller_id) >= (b.total_sales, -b.seller_id)
                   for a, b in zip(ordered, ordered[1:]))
