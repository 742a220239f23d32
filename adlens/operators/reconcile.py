"""Log reconciliation: do bids, candidates and card views agree, and where are rows lost?

Auction and impression ids repeat on both sides of these joins (tens of bids
and candidates per auction), so counting operators aggregate each side by key
first and multiply counts, instead of materializing every pair.  Operators
whose result *is* the list of pairs (trace, latency, skew, ratio) join
directly after filtering both sides to the day.  Where one side covers every
date, Spark's runtime filter can cut it to the day's keys before the shuffle;
the README names the settings that allow this for a day's worth of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.config import CATEGORY_PLACEMENTS
from adlens.functions.columns import day_range_filter, epoch_seconds, rounded_mean, safe_ratio, utc_date


def _bids_on(bids: DataFrame, day) -> DataFrame:
    return bids.where(day_range_filter("occurred_at", day))


def _funnel_on(funnel: DataFrame, day) -> DataFrame:
    return funnel.where(day_range_filter("auction_at", day))


def _views_on(views: DataFrame, day) -> DataFrame:
    return views.where(day_range_filter("received_at", day))


def missing_auctions(bids: DataFrame, funnel: DataFrame, day) -> DataFrame:
    """The day's bids whose auction id appears in the funnel on no date.

    The funnel's ids are de-duplicated map-side before the shuffle; the anti
    join reuses that partitioning.
    """
    b = _bids_on(bids, day)
    known = funnel.select("auction_id").distinct()
    return b.join(known, "auction_id", "left_anti").select(
        "auction_id", "bid_status", "bid_price", "elimination_reason", "store_id"
    )


def bid_status_summary(bids: DataFrame, day) -> DataFrame:
    """Per status as stored: rows, distinct auctions, mean price to 2 places (half away from zero)."""
    return _bids_on(bids, day).groupBy("bid_status").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("auction_id").alias("auctions"),
        rounded_mean("bid_price", 2).alias("avg_price"),
    )


def priced_bid_summary(bids: DataFrame, day) -> DataFrame:
    """Per status, priced bids only: rows, unrounded mean price, distinct stores."""
    return _bids_on(bids, day).where(F.col("bid_price").isNotNull()).groupBy("bid_status").agg(
        F.count(F.lit(1)).alias("bids"),
        (F.sum("bid_price").cast("double") / F.count("bid_price")).alias("avg_price"),
        F.count_distinct("store_id").alias("stores"),
    )


def placement_summary(funnel: DataFrame, day) -> DataFrame:
    """Per placement: candidate rows and distinct auctions."""
    return _funnel_on(funnel, day).groupBy("placement").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("auction_id").alias("auctions")
    )


def bid_fanout(funnel: DataFrame, bids: DataFrame, day) -> DataFrame:
    """(auction, request, true bid) groups whose join to the day's bids has more than one pair.

    Each funnel group pairs with every bid of its auction, so pair counts are
    products of per-key counts and the pair-weighted mean price equals the
    auction's mean bid price.  Both sides are aggregated before the join.
    """
    f = _funnel_on(funnel, day).groupBy("auction_id", "ad_request_id", "true_bid").agg(
        F.count(F.lit(1)).alias("f_rows")
    )
    b = _bids_on(bids, day).groupBy("auction_id").agg(
        F.count(F.lit(1)).alias("b_rows"),
        F.count_distinct("bid_price").alias("distinct_prices"),
        (F.sum("bid_price").cast("double") / F.count("bid_price")).alias("avg_price"),
    )
    j = f.join(b, "auction_id")
    return j.select(
        "auction_id",
        "ad_request_id",
        "true_bid",
        (F.col("f_rows") * F.col("b_rows")).alias("joined_rows"),
        "distinct_prices",
        "avg_price",
        F.col("true_bid").alias("max_true_bid"),
    ).where(F.col("joined_rows") > 1)


def bid_view_proximity(bids: DataFrame, views: DataFrame, day, seconds: int = 60) -> DataFrame:
    """Bid and sponsored category view pairs of one store at most ``seconds`` apart.

    A band join: both sides get a time bucket of width ``max(seconds, 1)``;
    views, far fewer than bids, are copied into the neighbouring buckets, so
    the join is an equi-join on (store, bucket) followed by the exact gap
    test.  No store's pairs are compared all-against-all, and a busy store
    is spread over its time buckets.
    """
    width = max(int(seconds), 1)
    b = _bids_on(bids, day).select(
        "auction_id", "store_id", "occurred_at", epoch_seconds("occurred_at").alias("b_sec")
    ).withColumn("bucket", F.floor(F.col("b_sec") / width))
    v = _views_on(views, day).where(
        F.col("is_sponsored") & (F.col("feature") == "category") & (F.col("currency") == "USD")
    ).select(
        "impression_id", "store_id", "received_at", epoch_seconds("received_at").alias("v_sec")
    ).withColumn("bucket", F.explode(F.array(*[
        F.floor(F.col("v_sec") / width) + d for d in (-1, 0, 1)
    ])))
    gap = F.col("v_sec") - F.col("b_sec")
    return b.join(v, ["store_id", "bucket"]).where(F.abs(gap) <= seconds).select(
        "auction_id", "impression_id", "store_id", "occurred_at", "received_at", gap.cast("bigint").alias("gap_seconds")
    )


def impression_link_check(funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Each shown candidate of the day against card views of any date: MATCH or NO_MATCH."""
    f = _funnel_on(funnel, day).where(F.col("impression_id").isNotNull()).select(
        "auction_id", "impression_id", F.col("store_id").alias("funnel_store_id"), "auction_at"
    )
    v = views.select(
        "impression_id", F.col("store_id").alias("view_store_id"), "received_at", F.lit(True).alias("_seen"))
    return f.join(v, "impression_id", "left").select(
        "auction_id",
        "impression_id",
        "funnel_store_id",
        "view_store_id",
        "auction_at",
        "received_at",
        F.when(F.col("_seen"), "MATCH").otherwise("NO_MATCH").alias("link_status"),
    )


def auction_trace(bids: DataFrame, funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Bid-candidate pairs of the day (shown candidates only), each with its card views of any date."""
    b = _bids_on(bids, day).select("auction_id", "bid_price", "occurred_at")
    f = _funnel_on(funnel, day).where(F.col("impression_id").isNotNull()).select(
        "auction_id", "impression_id", "true_bid", "quality_score", "auction_at"
    )
    v = views.select("impression_id", "received_at", "card_position", "is_sponsored")
    return b.join(f, "auction_id").join(v, "impression_id", "left").select(
        "auction_id", "bid_price", "true_bid", "quality_score", "occurred_at", "auction_at",
        "impression_id", "received_at", "card_position", "is_sponsored",
    )


def chain_latency(bids: DataFrame, funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Bid, candidate and view triples all on the day, with whole seconds from bid to view."""
    b = _bids_on(bids, day).select("auction_id", "occurred_at")
    f = _funnel_on(funnel, day).where(F.col("impression_id").isNotNull()).select(
        "auction_id", "impression_id", "auction_at"
    )
    v = _views_on(views, day).select("impression_id", "received_at")
    return b.join(f, "auction_id").join(v, "impression_id").select(
        "auction_id", "impression_id", "occurred_at", "auction_at", "received_at",
        (epoch_seconds("received_at") - epoch_seconds("occurred_at")).cast("bigint").alias("bid_to_view_seconds"),
    )


def timestamp_skew(bids: DataFrame, funnel: DataFrame, day) -> DataFrame:
    """Bid and candidate pairs of one auction on the day, with whole-second skew."""
    b = _bids_on(bids, day).select("auction_id", "occurred_at")
    f = _funnel_on(funnel, day).select("auction_id", "auction_at")
    return b.join(f, "auction_id").select(
        "auction_id", "occurred_at", "auction_at",
        (epoch_seconds("auction_at") - epoch_seconds("occurred_at")).cast("bigint").alias("skew_seconds"),
    )


def bid_ratio(bids: DataFrame, funnel: DataFrame, day) -> DataFrame:
    """True bid over raw bid price for the day's bids and candidates of any date, both positive."""
    b = _bids_on(bids, day).where(F.col("bid_price") > 0).select(
        "auction_id", F.col("bid_price").cast("double").alias("bid_price")
    )
    f = funnel.where(F.col("true_bid") > 0).select("auction_id", "true_bid")
    return b.join(f, "auction_id").select(
        "auction_id", "bid_price", "true_bid", F.round(F.col("true_bid") / F.col("bid_price"), 2).alias("ratio")
    )


def probe_keys(left: DataFrame, right: DataFrame, key: str, n: int = 100) -> DataFrame:
    """The n smallest distinct keys of ``left``, 'Found' once per ``right`` row with the key, else 'Missing'.

    The probe keys are a top-n (bounded by ``n``), so they are broadcast to
    filter the right side before the final join.
    """
    keys = left.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    hits = right.select(key).join(F.broadcast(keys), key, "left_semi")
    return keys.join(hits.select(key, F.lit(True).alias("_hit")), key, "left").select(
        key, F.when(F.col("_hit"), "Found").otherwise("Missing").alias("presence")
    )


def key_presence(bids: DataFrame, funnel: DataFrame, day, n: int = 100) -> DataFrame:
    """Probe the n smallest auction ids of the day's bids in the same day's funnel."""
    return probe_keys(_bids_on(bids, day), _funnel_on(funnel, day), "auction_id", n)


def _pair_count(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Number of (left, right) row pairs with equal non-NULL key, as one-row ``pairs``."""
    lc = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("l"))
    rc = right.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("r"))
    return lc.join(rc, key).agg(F.coalesce(F.sum(F.col("l") * F.col("r")), F.lit(0)).cast("bigint").alias("pairs"))


def link_counts(bids: DataFrame, funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Bid-candidate pairs, candidates with an impression id, and candidate-view pairs (views of any date)."""
    f = _funnel_on(funnel, day)
    bf = _pair_count(_bids_on(bids, day), f, "auction_id")
    shown = f.where(F.col("impression_id").isNotNull())
    fw = shown.agg(F.count(F.lit(1)).cast("bigint").alias("pairs"))
    linked = views.join(shown.select("impression_id"), "impression_id", "left_semi")
    fv = _pair_count(shown, linked, "impression_id")
    def label(df, name):
        return df.select(F.lit(name).alias("metric"), F.col("pairs").alias("count"))

    return label(bf, "bid_funnel_pairs").unionByName(label(fw, "funnel_with_impression")).unionByName(
        label(fv, "funnel_view_pairs"))


def link_rates(bids: DataFrame, funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Bid rows, bid-candidate pairs and same-day candidate-view pairs with percent of their base."""
    b = _bids_on(bids, day)
    f = _funnel_on(funnel, day)
    parts = [
        b.agg(F.count(F.lit(1)).alias("pairs")).withColumn("name", F.lit("bids")),
        f.agg(F.count(F.lit(1)).alias("pairs")).withColumn("name", F.lit("funnel")),
        _pair_count(b, f, "auction_id").withColumn("name", F.lit("bf")),
        _pair_count(f, _views_on(views, day), "impression_id").withColumn("name", F.lit("fv")),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    one = stacked.agg(*[
        F.max(F.when(F.col("name") == n, F.col("pairs"))).cast("bigint").alias(n) for n in ("bids", "funnel", "bf", "fv")
    ])

    def pct(num, den):
        return F.round(F.lit(100.0) * safe_ratio(F.col(num), F.col(den)), 2)

    return one.select(F.inline(F.array(
        F.struct(F.lit("total_bids").alias("metric"), F.col("bids").cast("bigint").alias("count"),
                 F.lit(0.0).alias("percent")),
        F.struct(F.lit("bid_funnel_pairs").alias("metric"), F.col("bf").alias("count"), pct("bf", "bids").alias("percent")),
        F.struct(F.lit("funnel_view_pairs").alias("metric"), F.col("fv").alias("count"), pct("fv", "funnel").alias("percent")),
    )))


def distinct_auctions_by_source(bids: DataFrame, funnel: DataFrame, day) -> DataFrame:
    """Distinct auctions of the day in the bid log and in the funnel (not intersected)."""
    b = _bids_on(bids, day).agg(F.count_distinct("auction_id").alias("auctions"))
    f = _funnel_on(funnel, day).agg(F.count_distinct("auction_id").alias("auctions"))
    return b.select(F.lit("bid_events").alias("source"), "auctions").unionByName(
        f.select(F.lit("ad_funnel").alias("source"), "auctions"))


def daily_reconciliation(bids: DataFrame, funnel: DataFrame, views: DataFrame, start, end) -> DataFrame:
    """Per source and date: rows, distinct impressions and distinct requests (auctions for bids)."""
    f = funnel.where(day_range_filter("auction_at", start, end) & F.col("placement").isin(list(CATEGORY_PLACEMENTS)))
    f = f.groupBy(utc_date("auction_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("impression_id").alias("impressions"),
        F.count_distinct("ad_request_id").alias("requests"),
    ).select(F.lit("ad_funnel").alias("source"), "day", "rows", "impressions", "requests")
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    b = bids.where(F.col("partition_date").between(lo, hi)).groupBy(F.col("partition_date").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("auction_id").alias("requests"),
    ).select(F.lit("bid_events").alias("source"), "day", "rows", F.lit(None).cast("bigint").alias("impressions"), "requests")
    v = views.where(F.col("is_sponsored") & day_range_filter("received_at", start, end)).groupBy(
        utc_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("impression_id").alias("impressions"),
    ).select(F.lit("card_views").alias("source"), "day", "rows", "impressions", F.lit(None).cast("bigint").alias("requests"))
    return f.unionByName(b).unionByName(v)


def source_freshness(bids: DataFrame, funnel: DataFrame, as_of) -> DataFrame:
    """Rows dated ``as_of`` per source and the latest date among them (``as_of`` or NULL)."""
    b = bids.where(F.col("partition_date") == F.lit(as_of).cast("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("partition_date").alias("latest_date"))
    f = funnel.where(day_range_filter("auction_at", as_of)).agg(
        F.count(F.lit(1)).alias("rows"), F.max(utc_date("auction_at")).alias("latest_date"))
    return b.select(F.lit("bid_events").alias("source"), "rows", "latest_date").unionByName(
        f.select(F.lit("ad_funnel").alias("source"), "rows", "latest_date"))


def key_coverage(left: DataFrame, right: DataFrame, key: str, names=("left", "right")) -> DataFrame:
    """Distinct keys of each side, shared, left-only and right-only keys, and coverage of the left side.

    Both key sets are tagged, unioned and grouped once by key (map-side
    partial aggregation first), so no join of raw rows is needed.
    """
    lname, rname = names
    lk = left.select(F.col(key).alias("_k"), F.lit(True).alias("in_l"), F.lit(False).alias("in_r"))
    rk = right.select(F.col(key).alias("_k"), F.lit(False).alias("in_l"), F.lit(True).alias("in_r"))
    keys = lk.unionByName(rk).where(F.col("_k").isNotNull()).groupBy("_k").agg(
        F.bool_or("in_l").alias("l"), F.bool_or("in_r").alias("r"))
    one = keys.agg(
        F.count_if("l").alias(lname),
        F.count_if("r").alias(rname),
        F.count_if(F.col("l") & F.col("r")).alias("shared"),
        F.count_if(F.col("l") & ~F.col("r")).alias(f"{lname}_only"),
        F.count_if(~F.col("l") & F.col("r")).alias(f"{rname}_only"),
    )
    counts = (lname, rname, "shared", f"{lname}_only", f"{rname}_only")
    return one.select(
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        (F.lit(100.0) * safe_ratio(F.col("shared"), F.col(lname))).alias("coverage_pct"),
    )


def auction_coverage(bids: DataFrame, funnel: DataFrame, day) -> DataFrame:
    """Shared, bid-only and funnel-only auctions of the day and the coverage percent."""
    cov = key_coverage(_bids_on(bids, day), _funnel_on(funnel, day), "auction_id", ("bid", "funnel"))
    return cov.select(
        F.col("bid").alias("bid_auctions"), F.col("funnel").alias("funnel_auctions"),
        "shared", "bid_only", "funnel_only", "coverage_pct",
    )


def missing_auction_report(missing: DataFrame) -> DataFrame:
    """Missing bids per (status, elimination reason): rows, auctions, stores, mean price."""
    return missing.groupBy("bid_status", "elimination_reason").agg(
        F.count(F.lit(1)).alias("bids"),
        F.count_distinct("auction_id").alias("auctions"),
        F.count_distinct("store_id").alias("stores"),
        (F.sum("bid_price").cast("double") / F.count("bid_price")).alias("avg_price"),
    )


def store_link_rates(bids: DataFrame, funnel: DataFrame, views: DataFrame, day) -> DataFrame:
    """Per store on the day: bids, candidates, shown candidates and shown candidates with a view.

    Each source is aggregated per store (map-side partial aggregation absorbs
    a store holding a large share of rows), then the per-store rows are
    unioned and summed; no outer join of raw rows.
    """
    f = _funnel_on(funnel, day)
    shown = f.where(F.col("impression_id").isNotNull())
    seen = views.distinct()
    matched = shown.join(seen, "impression_id", "left_semi")
    zero = F.lit(0).cast("bigint")
    parts = [
        _bids_on(bids, day).groupBy("store_id").agg(F.count(F.lit(1)).alias("bids"))
        .select("store_id", "bids", zero.alias("candidates"), zero.alias("shown"), zero.alias("matched")),
        f.groupBy("store_id").agg(F.count(F.lit(1)).alias("candidates"),
                                  F.count("impression_id").alias("shown"))
        .select("store_id", zero.alias("bids"), "candidates", "shown", zero.alias("matched")),
        matched.groupBy("store_id").agg(F.count(F.lit(1)).alias("matched"))
        .select("store_id", zero.alias("bids"), zero.alias("candidates"), zero.alias("shown"), "matched"),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    s = u.groupBy("store_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("bids", "candidates", "shown", "matched")])
    return s.select("store_id", "bids", "candidates", "shown", "matched",
                    (F.lit(100.0) * safe_ratio(F.col("matched"), F.col("shown"))).alias("match_pct"))




# Reference statements (DuckDB SQL over the raw logs, default day 2026-03-09):
# each states what the operator of the same name returns, joining rows directly
# where the operator pre-aggregates.

MISSING_AUCTIONS_SQL = """
SELECT b.auction_id, b.bid_status, b.bid_price, b.elimination_reason, b.store_id
FROM bid_events b
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND NOT EXISTS (SELECT 1 FROM ad_funnel f WHERE f.auction_id = b.auction_id)
"""

BID_STATUS_SUMMARY_SQL = """
SELECT bid_status, count(*) AS bids, count(DISTINCT auction_id) AS auctions,
       CAST(round(avg(bid_price), 2) AS DOUBLE) AS avg_price
FROM bid_events
WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
GROUP BY bid_status
"""

PRICED_BID_SUMMARY_SQL = """
SELECT bid_status, count(*) AS bids, CAST(avg(bid_price) AS DOUBLE) AS avg_price,
       count(DISTINCT store_id) AS stores
FROM bid_events
WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' AND bid_price IS NOT NULL
GROUP BY bid_status
"""

PLACEMENT_SUMMARY_SQL = """
SELECT placement, count(*) AS rows, count(DISTINCT auction_id) AS auctions
FROM ad_funnel
WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
GROUP BY placement
"""

BID_FANOUT_SQL = """
SELECT f.auction_id, f.ad_request_id, f.true_bid, count(*) AS joined_rows,
       count(DISTINCT b.bid_price) AS distinct_prices, CAST(avg(b.bid_price) AS DOUBLE) AS avg_price,
       max(f.true_bid) AS max_true_bid
FROM ad_funnel f
JOIN bid_events b ON b.auction_id = f.auction_id
WHERE (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
GROUP BY f.auction_id, f.ad_request_id, f.true_bid
HAVING count(*) > 1
"""

BID_VIEW_PROXIMITY_SQL = """
SELECT b.auction_id, v.impression_id, b.store_id, b.occurred_at, v.received_at,
       CAST(floor(epoch(v.received_at)) - floor(epoch(b.occurred_at)) AS BIGINT) AS gap_seconds
FROM bid_events b
JOIN card_views v ON v.store_id = b.store_id
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (v.received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND v.is_sponsored AND v.feature = 'category' AND v.currency = 'USD'
  AND abs(floor(epoch(v.received_at)) - floor(epoch(b.occurred_at))) <= 60
"""

IMPRESSION_LINK_CHECK_SQL = """
SELECT f.auction_id, f.impression_id, f.store_id AS funnel_store_id, v.store_id AS view_store_id,
       f.auction_at, v.received_at,
       CASE WHEN v.impression_id IS NOT NULL THEN 'MATCH' ELSE 'NO_MATCH' END AS link_status
FROM ad_funnel f
LEFT JOIN card_views v ON v.impression_id = f.impression_id
WHERE (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' AND f.impression_id IS NOT NULL
"""

AUCTION_TRACE_SQL = """
SELECT b.auction_id, b.bid_price, f.true_bid, f.quality_score, b.occurred_at, f.auction_at,
       f.impression_id, v.received_at, v.card_position, v.is_sponsored
FROM bid_events b
JOIN ad_funnel f ON f.auction_id = b.auction_id
LEFT JOIN card_views v ON v.impression_id = f.impression_id
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND f.impression_id IS NOT NULL
"""

CHAIN_LATENCY_SQL = """
SELECT b.auction_id, f.impression_id, b.occurred_at, f.auction_at, v.received_at,
       CAST(floor(epoch(v.received_at)) - floor(epoch(b.occurred_at)) AS BIGINT) AS bid_to_view_seconds
FROM bid_events b
JOIN ad_funnel f ON f.auction_id = b.auction_id
JOIN card_views v ON v.impression_id = f.impression_id
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (v.received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

TIMESTAMP_SKEW_SQL = """
SELECT b.auction_id, b.occurred_at, f.auction_at,
       CAST(floor(epoch(f.auction_at)) - floor(epoch(b.occurred_at)) AS BIGINT) AS skew_seconds
FROM bid_events b
JOIN ad_funnel f ON f.auction_id = b.auction_id
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

BID_RATIO_SQL = """
SELECT b.auction_id, CAST(b.bid_price AS DOUBLE) AS bid_price, f.true_bid,
       round(f.true_bid / CAST(b.bid_price AS DOUBLE), 2) AS ratio
FROM bid_events b
JOIN ad_funnel f ON f.auction_id = b.auction_id
WHERE (b.occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
  AND b.bid_price > 0 AND f.true_bid > 0
"""

KEY_PRESENCE_SQL = """
WITH keys AS (
  SELECT DISTINCT auction_id FROM bid_events
  WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' AND auction_id IS NOT NULL
  ORDER BY auction_id LIMIT 100
)
SELECT k.auction_id, CASE WHEN f.auction_id IS NOT NULL THEN 'Found' ELSE 'Missing' END AS presence
FROM keys k
LEFT JOIN ad_funnel f ON f.auction_id = k.auction_id
  AND (f.auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

LINK_COUNTS_SQL = """
WITH b AS (SELECT * FROM bid_events WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'),
     f AS (SELECT * FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09')
SELECT 'bid_funnel_pairs' AS metric, (SELECT count(*) FROM b JOIN f ON f.auction_id = b.auction_id) AS count
UNION ALL
SELECT 'funnel_with_impression', (SELECT count(*) FROM f WHERE impression_id IS NOT NULL)
UNION ALL
SELECT 'funnel_view_pairs', (SELECT count(*) FROM f JOIN card_views v ON v.impression_id = f.impression_id)
"""

LINK_RATES_SQL = """
WITH b AS (SELECT * FROM bid_events WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'),
     f AS (SELECT * FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'),
     v AS (SELECT * FROM card_views WHERE (received_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'),
     n AS (SELECT (SELECT count(*) FROM b) AS bids, (SELECT count(*) FROM f) AS funnel,
                  (SELECT count(*) FROM b JOIN f ON f.auction_id = b.auction_id) AS bf,
                  (SELECT count(*) FROM f JOIN v ON v.impression_id = f.impression_id) AS fv)
SELECT 'total_bids' AS metric, bids AS count, 0.0 AS percent FROM n
UNION ALL SELECT 'bid_funnel_pairs', bf, round(100.0 * bf / NULLIF(bids, 0), 2) FROM n
UNION ALL SELECT 'funnel_view_pairs', fv, round(100.0 * fv / NULLIF(funnel, 0), 2) FROM n
"""

DISTINCT_AUCTIONS_BY_SOURCE_SQL = """
SELECT 'bid_events' AS source, count(DISTINCT auction_id) AS auctions FROM bid_events
WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
UNION ALL
SELECT 'ad_funnel', count(DISTINCT auction_id) FROM ad_funnel
WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09'
"""

DAILY_RECONCILIATION_SQL = """
SELECT 'ad_funnel' AS source, (auction_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS rows,
       count(DISTINCT impression_id) AS impressions, count(DISTINCT ad_request_id) AS requests
FROM ad_funnel
WHERE (auction_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
  AND placement IN ('sp_category_l1', 'sp_category_l2')
GROUP BY 2
UNION ALL
SELECT 'bid_events', partition_date, count(*), NULL, count(DISTINCT auction_id)
FROM bid_events WHERE partition_date BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
GROUP BY 2
UNION ALL
SELECT 'card_views', (received_at AT TIME ZONE 'UTC')::DATE, count(*), count(DISTINCT impression_id), NULL
FROM card_views
WHERE is_sponsored AND (received_at AT TIME ZONE 'UTC')::DATE BETWEEN DATE '2026-03-02' AND DATE '2026-03-15'
GROUP BY 2
"""

SOURCE_FRESHNESS_SQL = """
SELECT 'bid_events' AS source, count(*) AS rows, max(partition_date) AS latest_date
FROM bid_events WHERE partition_date = DATE '2026-03-15'
UNION ALL
SELECT 'ad_funnel', count(*), max((auction_at AT TIME ZONE 'UTC')::DATE)
FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-15'
"""

AUCTION_COVERAGE_SQL = """
WITH b AS (SELECT DISTINCT auction_id FROM bid_events
           WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' AND auction_id IS NOT NULL),
     f AS (SELECT DISTINCT auction_id FROM ad_funnel
           WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' AND auction_id IS NOT NULL)
SELECT (SELECT count(*) FROM b) AS bid_auctions,
       (SELECT count(*) FROM f) AS funnel_auctions,
       (SELECT count(*) FROM b JOIN f USING (auction_id)) AS shared,
       (SELECT count(*) FROM b WHERE auction_id NOT IN (SELECT auction_id FROM f)) AS bid_only,
       (SELECT count(*) FROM f WHERE auction_id NOT IN (SELECT auction_id FROM b)) AS funnel_only,
       100.0 * (SELECT count(*) FROM b JOIN f USING (auction_id)) / NULLIF((SELECT count(*) FROM b), 0)
         AS coverage_pct
"""

MISSING_AUCTION_REPORT_SQL = """
WITH m AS (""" + MISSING_AUCTIONS_SQL + """)
SELECT bid_status, elimination_reason, count(*) AS bids, count(DISTINCT auction_id) AS auctions,
       count(DISTINCT store_id) AS stores, CAST(avg(bid_price) AS DOUBLE) AS avg_price
FROM m GROUP BY bid_status, elimination_reason
"""

STORE_LINK_RATES_SQL = """
WITH b AS (SELECT store_id, count(*) AS bids FROM bid_events
           WHERE (occurred_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' GROUP BY store_id),
     f AS (SELECT store_id, count(*) AS candidates, count(impression_id) AS shown,
                  count(*) FILTER (WHERE impression_id IN (SELECT impression_id FROM card_views)) AS matched
           FROM ad_funnel WHERE (auction_at AT TIME ZONE 'UTC')::DATE = DATE '2026-03-09' GROUP BY store_id)
SELECT coalesce(b.store_id, f.store_id) AS store_id, coalesce(b.bids, 0) AS bids,
       coalesce(f.candidates, 0) AS candidates, coalesce(f.shown, 0) AS shown, coalesce(f.matched, 0) AS matched,
       100.0 * f.matched / NULLIF(f.shown, 0) AS match_pct
FROM b FULL OUTER JOIN f ON b.store_id = f.store_id
"""
