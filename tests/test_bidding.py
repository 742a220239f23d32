"""Learnt bid multipliers against a plain replay of every candidate at every multiplier."""

import collections
import datetime as dt
import random

import pytest

from adlens import reports
from adlens.operators import bidding
from adlens.schemas import TABLES

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)


def made_up_auctions(count, seed=5):
    """Invented auctions of one to six ads over six days, with missing values and ties."""
    draw, rows = random.Random(seed), []
    for a in range(count):
        for c in range(draw.randint(1, 6)):
            rows.append(dict(
                auction_id=str(a), item_key=draw.choice("uvwxyz"), placement=draw.choice(("top", None)) if a % 3 == 0 else "top",
                impression_id=f"{a}-{c}" if draw.random() < 0.5 else None, consumer_id=a * 10 + c,
                expected_value=draw.choice((None, 0.0, 1.0, 2.0, 3.0, 5.0, 8.0)), auction_at=START + dt.timedelta(days=a % 6)))
    return rows


def plain_gains(rows, late):
    """Gains per item, placement and step, from comparing every candidate with all its rivals."""
    contests, gains = collections.defaultdict(list), collections.defaultdict(lambda: [0.0] * bidding.STEPS)
    for r in rows:
        contests[r["auction_id"], r["placement"]].append(r)
    for contest in contests.values():
        n = sum(r["impression_id"] is not None for r in contest)
        for r in contest:
            own = gains[r["item_key"], r["placement"]]
            if (r["auction_at"] >= START + dt.timedelta(days=3)) != late:
                continue
            for k in range(1, bidding.STEPS + 1):
                value = r["expected_value"] or 0
                better = sum((o["expected_value"] or 0) * bidding.STEPS > k * value for o in contest if o is not r)
                own[k - 1] += value * (1 - k / bidding.STEPS) if better < n else 0
    return gains


def test_curves_equal_a_plain_replay(spark):
    rows = made_up_auctions(300)
    funnel = spark.createDataFrame(rows + rows[:40], TABLES["ad_funnel"])
    curves = bidding.bid_curves(funnel).collect()
    early, late = plain_gains(rows, False), plain_gains(rows, True)
    assert {(r.item_key, r.placement) for r in curves} == set(early)
    for r in curves:
        assert r.gains == pytest.approx(early[r.item_key, r.placement])
        assert r.held_out_gains == pytest.approx(late[r.item_key, r.placement])
    assert sum(r.candidates + r.held_out_candidates for r in curves) == len(rows)


def test_one_item_takes_its_own_best_multiplier(spark, monkeypatch):
    monkeypatch.setattr(bidding, "PRIOR_CANDIDATES", 0)
    rows = made_up_auctions(300)
    gains = plain_gains(rows, False)
    for r in bidding.bid_optimization_model(bidding.bid_curves(spark.createDataFrame(rows, TABLES["ad_funnel"]))).collect():
        own = gains[r.item_key, r.placement]
        assert own[round(r.multiplier * bidding.STEPS) - 1] == pytest.approx(max(own))


def test_without_learning_days_bids_stay(spark):
    rows = [r for r in made_up_auctions(30) if r["auction_at"] == START]
    found = bidding.bid_optimization_model(bidding.bid_curves(spark.createDataFrame(rows, TABLES["ad_funnel"]))).collect()
    assert found and all(r.multiplier == 1 and r.candidates == 0 for r in found)


def test_report_covers_every_item(spark, data_root):
    found = reports.bid_optimization_model(spark, f"{data_root}/sf0.01")
    items = spark.read.parquet(f"{data_root}/sf0.01/ad_funnel.parquet").select("item_key", "placement").distinct()
    assert found.count() == items.count() and found.where("multiplier not between 0 and 1").count() == 0
