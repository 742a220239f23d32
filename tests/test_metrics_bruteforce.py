"""Slate metrics, summaries, histograms and weight searches against plain-Python statements."""

import math
import random

import pytest

from adlens import reports
from adlens.operators import evaluation as V
from adlens.operators import metrics as M
from adlens.operators.blending import parse_request_lists
from adlens.operators.quantiles import approx_quantiles, exact_quantiles
from adlens.sources.tables import read_table

K = 12


def _entries(ads, organic, placed):
    out = []
    for source, i in placed:
        if source == "ad":
            out.append((ads[i]["revenue"], ads[i]["engagement"]))
        else:
            out.append((0.0, organic[i]["engagement"]))
    return out


def _fixed(ads, organic):
    rows = [((a["position"], a["engagement"], a["revenue"], "ad", a["item_key"], i), (a["revenue"], a["engagement"]))
            for i, a in enumerate(ads)]
    rows += [((o["position"], o["engagement"], 0.0, "organic", o["item_key"], j), (0.0, o["engagement"]))
             for j, o in enumerate(organic)]

    def key(r):
        return tuple((x is not None, x) for x in r[0])

    return [v for _, v in sorted(rows, key=key)]


def _metrics(slate):
    if slate is None:
        return None, None, None
    load = sum(1 for rev, _ in slate[:K] if rev is not None and rev > 0)
    if len(slate) < K or any(v is None for pair in slate[:K] for v in pair):
        eng = rev = None
        if len(slate) >= K:
            eng = None if any(e is None for _, e in slate[:K]) else sum(e / math.log2(i + 2) for i, (_, e) in enumerate(slate[:K]))
            rev = None if any(r is None for r, _ in slate[:K]) else sum(r / math.log2(i + 2) for i, (r, _) in enumerate(slate[:K]))
        return load, eng, rev
    return (load, sum(e / math.log2(i + 2) for i, (_, e) in enumerate(slate[:K])),
            sum(r / math.log2(i + 2) for i, (r, _) in enumerate(slate[:K])))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def parsed(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    raw = read_table(spark, f"{base}/request_lists.parquet", "request_lists")
    rows = parse_request_lists(raw).collect()
    lists = [(r["ad_request_id"], r["day"],
              None if r["ads"] is None else [a.asDict() for a in r["ads"]],
              None if r["organic"] is None else [o.asDict() for o in r["organic"]]) for r in rows]
    return base, lists


def _lower_quantile(values, p):
    values = sorted(values)
    return values[max(math.ceil(p * len(values)), 1) - 1]


def test_exact_quantiles_match_definition(spark):
    rng = random.Random(7)
    rows = []
    for g, n in (("ties", 900), ("smooth", 1500), ("one", 1), ("two", 2)):
        for _ in range(n):
            rows.append((g, float(rng.randint(0, 4)) if g == "ties" else rng.random()))
    df = spark.createDataFrame(rows, "g string, v double")
    probs = (0.25, 0.5, 0.75)
    got = {r["g"]: (r["p0"], r["p1"], r["p2"]) for r in exact_quantiles(df, "g", "v", probs).collect()}
    for g in ("ties", "smooth", "one", "two"):
        vals = [v for gg, v in rows if gg == g]
        assert got[g] == tuple(_lower_quantile(vals, p) for p in probs), g


def test_approx_quantiles_within_rank_bound(spark):
    rng = random.Random(11)
    vals = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([("m", v) for v in vals], "g string, v double")
    got = approx_quantiles(df, "g", "v", (0.25, 0.5, 0.75)).first()
    ordered = sorted(vals)
    for i, p in enumerate((0.25, 0.5, 0.75)):
        rank = ordered.index(got[f"p{i}"]) + 1
        assert abs(rank - math.ceil(p * len(vals))) <= max(0.0001 * len(vals), 1)


def test_daily_blend_metrics(spark, parsed):
    base, _ = parsed
    per_request = V.request_slate_metrics(
        parse_request_lists(read_table(spark, f"{base}/request_lists.parquet", "request_lists")),
        keep=("ad_request_id", "day")).collect()
    got = {r["day"]: r for r in reports.daily_blend_metrics(spark, base).collect()}
    days = {r["day"] for r in per_request}
    assert set(got) == days
    for d in days:
        rows = [r for r in per_request if r["day"] == d]
        assert got[d]["requests"] == len(rows)
        vals = [r["blended_ad_load"] for r in rows if r["blended_ad_load"] is not None]
        if vals:
            assert math.isclose(got[d]["blended_ad_load"], sum(vals) / len(vals), rel_tol=1e-9)


def test_cross_list_duplicates_counts(spark, parsed):
    base, lists = parsed
    got = {r["ad_request_id"]: r for r in reports.cross_list_duplicates(spark, base).collect()}
    for rid, _d, ads, organic in lists:
        row = got[rid]
        if ads is None:
            assert row["repeated_ads"] is None
        else:
            keys = {a["item_key"] for a in ads if a["item_key"] is not None}
            assert row["repeated_ads"] == len(ads) - len(keys)
            if organic is not None:
                assert row["shared_items"] == len(keys & {o["item_key"] for o in organic if o["item_key"] is not None})



def test_approx_summary_rank_bound(spark, parsed):
    base, _ = parsed
    metrics = reports.slate_metrics_report(spark, base).collect()
    approx = {r["metric"]: r for r in reports.metric_summary_approx(spark, base).collect()}
    for name in M.METRIC_NAMES:
        vals = sorted(r[name] for r in metrics if r[name] is not None)
        row = approx[name]
        assert row["non_null"] == len(vals)
        if not vals:
            continue
        assert math.isclose(row["mean"], sum(vals) / len(vals), rel_tol=1e-9)
        for label, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[label]]
            assert ranks, (name, label)
            tolerance = max(0.0001 * len(vals), 1)
            assert min(abs(r - target) for r in ranks) <= tolerance, (name, label)
