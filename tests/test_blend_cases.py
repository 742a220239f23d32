"""Hand-traced blend cases: ad cap, ties, empty lists, stale counters,
duplicate keys, min_organic = 1 and beta = 0, in both modes."""

import math

import pytest
from pyspark.sql import functions as F

from adlens.config import BlendSettings
from adlens.operators.blending import blend_column, fixed_slate_column
from adlens.operators.metrics import ad_load, discounted_sum, slot_histogram
from adlens.schemas import ORGANIC_LIST, STORED_AD_ENTRY
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Symbol -> (revenue, engagement).  Ad utility is revenue + 20 * engagement,
# organic utility is 20 * engagement.
ADS = {"H": (10.0, 0.25), "T": (2.5, 0.125), "L": (1.0, 0.0)}
ORGANIC = {"X": 1.0, "M": 0.25, "Z": 0.0}

CASES = [
    # name, ads, organic, key overrides, settings overrides, as_coded, as_documented
    ("ad cap and dropped tail", "HHHHH", "MMMM", {}, {}, "a1 a2 a3 n1 n2 a4 a5", "a1 a2 a3 n1 n2 a4 a5 n3 n4"),
    ("tie goes to organic", "T", "MM", {}, {}, "n1 n2 a1", "n1 n2 a1"),
    ("no ads", "", "MM", {}, {}, "", "n1 n2"),
    ("no organic items", "HHHHH", "", {}, {}, "a1 a2 a3", "a1 a2 a3"),
    ("stale organic count", "HHHH", "XMMM", {}, {}, "n1 a1 a2 a3 n2 a4", "n1 a1 a2 a3 n2 n3 a4 n4"),
    ("organic head repeats an ad key", "HH", "MM", {"n1": "a1"}, {}, "a1 a2", "a1 a2 n2"),
    ("second organic repeats an ad key", "HHHH", "MMM", {"n2": "a1"}, {}, "a1 a2 a3 n1 n2 a4", "a1 a2 a3 n1 n3 a4"),
    ("fourth ad repeats an organic key", "HHHH", "MMM", {"a4": "n1"}, {}, "a1 a2 a3 n1 n2 a4", "a1 a2 a3 n1 n2 n3"),
    ("organic win opens a block", "HL", "MZZ", {}, {}, "a1 n1 n2 a2", "a1 n1 n2 a2 n3"),
    ("min_organic one", "HL", "MZZ", {}, {"min_organic": 1}, "a1 n1 n2 a2", "a1 n1 a2 n2 n3"),
    ("beta zero", "L", "M", {}, {"beta": 0.0}, "n1 a1", "a1 n1"),
]


def _lists(ads, organic, keys):
    ad_rows = [
        (keys.get(f"a{i + 1}", f"a{i + 1}"), i + 1, ADS[s][1], ADS[s][0]) for i, s in enumerate(ads)
    ]
    org_rows = [(keys.get(f"n{j + 1}", f"n{j + 1}"), j + 1, ORGANIC[s]) for j, s in enumerate(organic)]
    return ad_rows, org_rows


SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("ads", ArrayType(STORED_AD_ENTRY)),
    StructField("organic", ORGANIC_LIST),
])


def _labels(slate):
    return " ".join(("a" if e["source"] == "ad" else "n") + str(e["index"] + 1) for e in slate)


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(name, *_lists(a, o, keys)) for name, a, o, keys, *_ in CASES]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("mode", ["as_coded", "as_documented"])
def test_hand_traced_cases(spark, cases, mode):
    exprs = []
    for idx, (name, _a, _o, _k, overrides, *_expected) in enumerate(CASES):
        settings = BlendSettings(mode=mode, **overrides)
        exprs.append(F.when(F.col("name") == name, blend_column(settings=settings)))
    out = cases.select("name", F.coalesce(*exprs).alias("slate")).collect()
    got = {r["name"]: _labels(r["slate"]) for r in out}
    for name, *_rest, coded, documented in CASES:
        assert got[name] == (coded if mode == "as_coded" else documented), name


def test_case_one_metrics(spark, cases):
    df = cases.where(F.col("name") == "ad cap and dropped tail").select(
        blend_column(settings=BlendSettings(mode="as_coded")).alias("slate")
    )
    row = df.select(
        ad_load("slate", 4).alias("load4"),
        discounted_sum("slate", "revenue", 4).alias("rev4"),
        discounted_sum("slate", "engagement", 4).alias("eng4"),
        ad_load("slate", 12).alias("load12"),
        discounted_sum("slate", "revenue", 12).alias("rev12"),
    ).first()
    assert row["load4"] == 3
    assert math.isclose(row["rev4"], 21.3092975357, rel_tol=1e-9)
    assert math.isclose(row["eng4"], 0.6404015779, rel_tol=1e-9)
    assert row["load12"] == 5
    assert row["rev12"] is None
    hist = slot_histogram(df.withColumn("fixed", F.col("slate")), {"fixed": "slate"}, k=4).collect()
    assert [r["ads"] for r in sorted(hist, key=lambda r: r["slot"])] == [1, 1, 1, 0]


def test_null_score_gives_null_slate(spark):
    df = spark.createDataFrame(
        [("r", [("a", 1, None, 1.0)], [("b", 2, 0.5)])], SCHEMA
    )
    row = df.select(
        blend_column(settings=BlendSettings()).alias("d"),
        blend_column(settings=BlendSettings(mode="as_coded")).alias("c"),
        fixed_slate_column().alias("f"),
    ).first()
    assert row["d"] is None and row["c"] is None
    assert len(row["f"]) == 2


def test_null_list_gives_null_slate(spark):
    df = spark.createDataFrame([("r", None, [("b", 2, 0.5)])], SCHEMA)
    row = df.select(blend_column().alias("d"), fixed_slate_column().alias("f")).first()
    assert row["d"] is None and row["f"] is None
