"""Merged accounts, demand around price changes and best offers."""

import datetime as dt
import random

import pytest

from marketlens.plans import members, offers
from tests.compare import assert_same


@pytest.mark.parametrize("job, sql", [
    (members.merge_duplicate_members, members.MERGE_DUPLICATE_MEMBERS_SQL),
    (offers.price_change_effect, offers.PRICE_CHANGE_EFFECT_SQL),
    (offers.product_best_offers, offers.PRODUCT_BEST_OFFERS_SQL)])
def test_matches_sql(spark, sf001, duck001, odd, duck_odd, job, sql):
    assert_same(job(spark, sf001), duck001, sql)
    assert_same(job(spark, odd), duck_odd, sql)


def test_best_offers_of_one_busy_product(spark):
    """Made-up versions of 40 listings of one product, checked minute by minute."""
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    moments = [(post, minute) for post in range(40) for minute in draw.sample(range(600), 12)]
    rows = [(post, start + dt.timedelta(minutes=minute), 7, post % 5, draw.randint(0, 9), draw.choice([" Active", "paused"]))
            for post, minute in moments]
    posts = spark.createDataFrame(rows * 2, "post_id long, updated_at timestamp, product_id long, seller_id long, post_price int, post_status string")
    periods = offers.best_offers_of(posts).collect()
    state = {}
    for minute in range(600):
        now = start + dt.timedelta(minutes=minute)
        state.update({r[0]: r for r in rows if r[1] == now})
        best = min(((r[4], r[0], r[3]) for r in state.values() if r[5] == " Active" and r[4] > 0), default=None)
        found = [(p.post_price, p.post_id, p.seller_id) for p in periods if p.valid_from <= now and (p.valid_to is None or now < p.valid_to)]
        assert found == ([] if best is None else [best])
    ordered = sorted(periods, key=lambda p: p.valid_from)
    assert all(a.valid_to != b.valid_from or a[3:] != b[3:] for a, b in zip(ordered, ordered[1:]))


def test_references_follow_the_account_that_stays(spark, tmp_path, odd):
    members.merge_duplicate_members(spark, odd, str(tmp_path))
    into = {r.customer_id: r.merged_into for r in spark.read.parquet(f"{tmp_path}/merged_accounts").collect()}
    assert any(a != b for a, b in into.items())
    for name, column in members.REFERENCES.items():
        old, new = (sorted(str(r[column] if moved else into.get(r[column], r[column])) for r in spark.read.parquet(path).collect())
                    for path, moved in ((f"{odd}/{name}.parquet", False), (f"{tmp_path}/{name}", True)))
        assert old == new
