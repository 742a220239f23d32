"""Check pages against the rules that ads and organic items are merged by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.config import UNSHOWN_POSITION, BlendSettings
from adlens.operators.blending import (
    AD,
    BLENDED_SLATE_AS_CODED_SQL,
    BLENDED_SLATE_SQL,
    FIXED_SLATE_SQL,
    PARSED_REQUESTS_SQL,
    blend_column,
    fixed_slate_column,
)


def _checks(slate: Column, organic: Column, max_ads: int) -> Column:
    """Which rules one slate breaks, and how many organic entries it lost."""
    # Ads and organic items as a text of letters, in which runs and gaps are patterns.
    order = F.array_join(F.transform(slate, lambda e: F.when(e["source"] == AD, "a").otherwise("o")), "")
    keys = F.transform(slate, lambda e: e["item_key"])
    organic_keys = F.transform(organic, lambda e: e["item_key"])
    lost = F.array_except(organic_keys, keys)
    return F.struct(
        order.contains("a" * (max_ads + 1)).alias("long_run"),
        order.contains("aoa").alias("short_gap"),
        (F.size(F.array_distinct(keys)) < F.size(keys)).alias("repeated"),
        F.when(F.size(lost) == 0, 0).otherwise(F.size(F.filter(organic_keys, lambda k: F.exists(lost, lambda x: x.eqNullSafe(k))))).alias("lost"),
    )


def blend_rule_audit(parsed: DataFrame, max_ads: int = 3) -> DataFrame:
    """How often served pages and both blends break the page rules, one row for each kind of slate.

    ``long_ad_runs``, ``short_organic_gaps`` and ``repeated_items`` count slates
    with more than ``max_ads`` ads in a row, with a single organic item between
    two ads, and with an item on several slots.  ``lost_organic`` counts organic
    entries whose item is nowhere on the slate.  Requests without a slate are
    left out.
    """
    served = F.filter(fixed_slate_column(), lambda e: (e["source"] != AD) | ~F.coalesce(e["position"] == UNSHOWN_POSITION, F.lit(False)))
    slates = {
        "served": served,
        "blended": blend_column(settings=BlendSettings(mode="as_documented")),
        "as_coded": blend_column(settings=BlendSettings(mode="as_coded")),
    }
    # Slates are bound before they are checked, so each is built once.
    built = parsed.select("organic", *[slate.alias(name) for name, slate in slates.items()])
    checked = built.select(*[F.when(F.col(name).isNotNull(), _checks(F.col(name), F.col("organic"), max_ads)).alias(name) for name in slates])
    sums = []
    for name in slates:
        sums += [
            F.count(name).alias(f"{name}_requests"),
            *[F.count_if(F.col(f"{name}.{rule}")).alias(f"{name}_{rule}") for rule in ("long_run", "short_gap", "repeated")],
            F.coalesce(F.sum(f"{name}.lost"), F.lit(0)).alias(f"{name}_lost"),
        ]
    return checked.agg(*sums).select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("slate"),
            F.col(f"{name}_requests").alias("requests"),
            F.col(f"{name}_long_run").alias("long_ad_runs"),
            F.col(f"{name}_short_gap").alias("short_organic_gaps"),
            F.col(f"{name}_repeated").alias("repeated_items"),
            F.col(f"{name}_lost").alias("lost_organic"),
        )
        for name in slates
    ])))


def _audit_sql() -> str:
    def slates(name, sql):
        return f"SELECT '{name}' AS slate_name, ad_request_id, slate FROM ({sql})"

    shown = f"SELECT ad_request_id, list_filter(slate, lambda e: NOT (e.source = 'ad' AND e.position IS NOT DISTINCT FROM {UNSHOWN_POSITION})) AS slate FROM ({FIXED_SLATE_SQL})"
    return f"""
WITH p AS ({PARSED_REQUESTS_SQL}),
s AS ({slates('served', shown)} UNION ALL {slates('blended', BLENDED_SLATE_SQL)} UNION ALL {slates('as_coded', BLENDED_SLATE_AS_CODED_SQL)}),
k AS (
  SELECT slate_name, list_transform(slate, lambda e: coalesce(e.item_key, chr(0))) AS keys,
         list_transform(p.organic, lambda e: coalesce(e.item_key, chr(0))) AS organic_keys,
         coalesce(array_to_string(list_transform(slate, lambda e: CASE e.source WHEN 'ad' THEN 'a' ELSE 'o' END), ''), '') AS line
  FROM s JOIN p USING (ad_request_id) WHERE slate IS NOT NULL)
SELECT slate_name, count(k.line), count(*) FILTER (WHERE line LIKE '%aaaa%'), count(*) FILTER (WHERE line LIKE '%aoa%'),
       count(*) FILTER (WHERE len(list_distinct(keys)) < len(keys)),
       coalesce(sum(len(list_filter(organic_keys, lambda x: NOT list_contains(keys, x)))), 0)
FROM (VALUES ('served'), ('blended'), ('as_coded')) n(slate_name) LEFT JOIN k USING (slate_name) GROUP BY slate_name
"""


# Reference statement (DuckDB SQL over ``request_lists``).
BLEND_RULE_AUDIT_SQL = _audit_sql()
