"""Page slates: the served (fixed-slot) slate and the utility-blended slate.

Both are computed per request with Spark's higher-order array functions, so
the work stays in the JVM, needs no shuffle and runs wherever the request row
already is.

The blend is a greedy merge of the request's ad list and organic list.  It is
sequential within a request, so it is written as a fold
(``aggregate(sequence(...), state, step, finish)``): the state holds the two
list cursors, the run counters, the placed item keys and the slate built so
far, and every step performs one skip, placement or flag change.  A step
first decides an action code from the state and then applies it; the
decision is bound once per step through a one-element inner ``aggregate``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from adlens.config import BlendSettings
from adlens.functions.columns import is_json
from adlens.schemas import ORGANIC_ENTRY, SLATE, SLATE_ENTRY, STORED_AD_ENTRY

AD, ORGANIC = "ad", "organic"

# ---------------------------------------------------------------- parsing

AD_JSON_COLUMNS = {
    "item_key": ("ad_item_keys", StringType()),
    "position": ("ad_positions", IntegerType()),
    "engagement": ("ad_quality_scores", DoubleType()),
    "revenue": ("ad_expected_values", DoubleType()),
}
ORGANIC_JSON_COLUMNS = {
    "item_key": ("organic_item_keys", StringType()),
    "position": ("organic_positions", IntegerType()),
    "engagement": ("organic_pctrs", DoubleType()),
}


# Element types that Spark finds in a JSON array, for each type that a column can state.
JSON_ELEMENTS = {
    StringType(): "VOID|STRING",
    IntegerType(): "VOID|BIGINT",
    DoubleType(): r"VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)",
}


def _json_array(column: str, dtype) -> Column:
    """A JSON-text array with elements of ``dtype`` or null; NULL for any other text."""
    found = F.schema_of_variant(F.try_parse_json(column))
    typed = found.rlike(f"^ARRAY<({JSON_ELEMENTS[dtype]})>$")
    return F.when(is_json(column) & typed, F.from_json(column, ArrayType(dtype)))


def _zipped(spec: dict, entry_type) -> Column:
    """Zip parsed parallel arrays, held in columns ``_<name>``, into one struct array.

    NULL when any of them is NULL or the lengths differ.
    """
    arrays = {name: F.col(f"_{column}") for name, (column, _) in spec.items()}
    sizes = [F.size(a) for a in arrays.values()]
    same_size = F.array_min(F.array(*sizes)) == F.array_max(F.array(*sizes))
    entry = lambda z: F.struct(*[z[f"_{column}"].alias(name) for name, (column, _) in spec.items()])
    zipped = F.transform(F.arrays_zip(*arrays.values()), entry)
    complete = same_size
    for a in arrays.values():
        complete = complete & a.isNotNull()
    return F.when(complete, zipped.cast(ArrayType(entry_type)))


def parse_request_lists(df: DataFrame) -> DataFrame:
    """Typed ad and organic lists from the JSON-text columns of stored requests.

    White space between elements is ignored; item-key text is kept exactly.
    """
    keys = ["ad_request_id", "day", "ranking_id", "session_id", "store_id", "l1_category_id", "l2_category_id"]
    # Each array is parsed in a step of its own, or every use of it would parse it again.
    texts = {**{c: t for c, t in AD_JSON_COLUMNS.values()}, **{c: t for c, t in ORGANIC_JSON_COLUMNS.values()}}
    parsed = df.select(*keys, *[_json_array(column, dtype).alias(f"_{column}") for column, dtype in texts.items()])
    return parsed.select(
        *keys,
        _zipped(AD_JSON_COLUMNS, STORED_AD_ENTRY).alias("ads"),
        _zipped(ORGANIC_JSON_COLUMNS, ORGANIC_ENTRY).alias("organic"),
    )


# ---------------------------------------------------------------- entries


def _ad_entry(ad: Column, index: Column) -> Column:
    return F.struct(
        F.lit(AD).alias("source"),
        ad["item_key"].alias("item_key"),
        ad["revenue"].cast("double").alias("revenue"),
        ad["engagement"].cast("double").alias("engagement"),
        index.cast("int").alias("index"),
        ad["position"].cast("int").alias("position"),
    )


def _organic_entry(item: Column, index: Column) -> Column:
    return F.struct(
        F.lit(ORGANIC).alias("source"),
        item["item_key"].alias("item_key"),
        F.lit(0.0).alias("revenue"),
        item["engagement"].cast("double").alias("engagement"),
        index.cast("int").alias("index"),
        item["position"].cast("int").alias("position"),
    )


def fixed_slate_column(ads: str | Column = "ads", organic: str | Column = "organic") -> Column:
    """The page as served: all ads and organic items ordered by card position.

    Ties are broken by engagement, revenue, source, item key and list index;
    NULL sorts first.  NULL if either list is NULL.
    """
    ads = F.col(ads) if isinstance(ads, str) else ads
    organic = F.col(organic) if isinstance(organic, str) else organic
    entries = F.concat(
        F.transform(ads, lambda a, i: _ad_entry(a, i)),
        F.transform(organic, lambda o, i: _organic_entry(o, i)),
    )
    keyed = F.transform(
        entries,
        lambda e: F.struct(
            e["position"].alias("k0"),
            e["engagement"].alias("k1"),
            e["revenue"].alias("k2"),
            e["source"].alias("k3"),
            e["item_key"].alias("k4"),
            e["index"].alias("k5"),
            e.alias("v"),
        ),
    )
    return F.transform(F.sort_array(keyed), lambda x: x["v"])


def fixed_slate(requests: DataFrame) -> DataFrame:
    """``(ad_request_id, slate)`` of every request as served."""
    return requests.select("ad_request_id", fixed_slate_column().alias("slate"))


# ---------------------------------------------------------------- blend


def _state(**fields) -> Column:
    order = ("i", "j", "run", "cnt", "forcing", "phase", "done", "bad", "limit", "placed", "out")
    return F.struct(*[fields[k].alias(k) for k in order])


def _initial_state(max_slots: int | Column | None) -> Column:
    limit = max_slots if isinstance(max_slots, Column) else F.lit(max_slots)
    return _state(
        # Kept in the state, so that a computed limit is computed once and not at every step.
        limit=F.coalesce(limit, F.lit((1 << 31) - 1)).cast("int"),
        i=F.lit(0),
        j=F.lit(0),
        run=F.lit(0),
        cnt=F.lit(0),
        forcing=F.lit(False),
        phase=F.lit(0),
        done=F.lit(False),
        bad=F.lit(False),
        placed=F.array().cast(ArrayType(StringType())),
        out=F.array().cast(SLATE),
    )


# Action codes of one fold step.
NOOP, STOP, SKIP_AD, SKIP_ORGANIC, PLACE_AD, PLACE_ORGANIC, NULL_SCORE = 0, 1, 2, 3, 4, 5, 6
# as_coded only: forced organic placement, end of a forced block, start of a
# forced block, discard of a trailing organic item, an empty act.
FORCE_ORGANIC, FORCE_END, FORCE_START, DISCARD_ORGANIC, IDLE = 7, 8, 9, 10, 11


class _Fold:
    """Column expressions over one fold state ``s`` and the request's lists."""

    def __init__(self, s: Column, ads: Column, organic: Column, settings: BlendSettings, alpha: Column,
                 beta: Column):
        self.s, self.ads, self.organic, self.cfg = s, ads, organic, settings
        self.alpha, self.beta = alpha, beta
        self.n, self.m = F.size(ads), F.size(organic)
        self.ad = F.get(ads, s["i"])
        self.org = F.get(organic, s["j"])
        self.has_ad = s["i"] < self.n
        self.has_org = s["j"] < self.m

    def placed(self, key: Column) -> Column:
        return F.exists(self.s["placed"], lambda k: k.eqNullSafe(key))

    def ad_wins(self) -> Column:
        """NULL when a compared score is NULL; a tie goes to the organic item."""
        return (self.ad["revenue"] + self.alpha * self.ad["engagement"]) > (
            self.beta * self.org["engagement"]
        )

    def full(self) -> Column:
        return F.size(self.s["out"]) >= self.s["limit"]

    def with_ad(self) -> dict:
        s = self.s
        return dict(
            out=F.concat(s["out"], F.array(_ad_entry(self.ad, s["i"]))),
            placed=F.concat(s["placed"], F.array(self.ad["item_key"])),
            i=s["i"] + 1,
            run=s["run"] + 1,
        )

    def with_organic(self) -> dict:
        s = self.s
        return dict(
            out=F.concat(s["out"], F.array(_organic_entry(self.org, s["j"]))),
            placed=F.concat(s["placed"], F.array(self.org["item_key"])),
            j=s["j"] + 1,
        )


def _apply(s: Column, act: Column, changes: dict) -> Column:
    """New state: each field takes the value of the first matching action, else stays."""
    fields = {}
    for name in ("i", "j", "run", "cnt", "forcing", "phase", "done", "bad", "limit", "placed", "out"):
        expr = None
        for code, values in changes.items():
            if name in values:
                expr = (F.when(act == code, values[name]) if expr is None
                        else expr.when(act == code, values[name]))
        fields[name] = s[name] if expr is None else expr.otherwise(s[name])
    return _state(**fields)


def _documented_step(f: _Fold):
    s, cfg = f.s, f.cfg
    owed_clear = (s["cnt"] == 0) & (s["run"] < cfg.max_ads)
    wins = f.ad_wins()
    decide = (
        F.when(s["done"], NOOP)
        .when(~(f.has_ad | f.has_org) | f.full(), STOP)
        .when(f.has_ad & f.placed(f.ad["item_key"]), SKIP_AD)
        .when(f.has_org & f.placed(f.org["item_key"]), SKIP_ORGANIC)
        .when(~f.has_ad, PLACE_ORGANIC)
        .when(~f.has_org, F.when(s["run"] >= cfg.max_ads, STOP).otherwise(PLACE_AD))
        .when(owed_clear & wins.isNull(), NULL_SCORE)
        .when(owed_clear & wins, PLACE_AD)
        .otherwise(PLACE_ORGANIC)
    )

    def apply(act: Column) -> Column:
        # ``cnt`` holds the number of organic items still owed after an ad run.
        organic = f.with_organic()
        organic["cnt"] = F.when(s["run"] > 0, F.lit(max(cfg.min_organic - 1, 0))).otherwise(
            F.greatest(s["cnt"] - 1, F.lit(0))
        )
        organic["run"] = F.lit(0)
        return _apply(s, act, {
            STOP: {"done": F.lit(True)},
            SKIP_AD: {"i": s["i"] + 1},
            SKIP_ORGANIC: {"j": s["j"] + 1},
            PLACE_AD: f.with_ad(),
            PLACE_ORGANIC: organic,
            NULL_SCORE: {"done": F.lit(True), "bad": F.lit(True)},
        })

    return decide, apply


def _coded_step(f: _Fold):
    s, cfg = f.s, f.cfg
    wins = f.ad_wins()
    # Steps 3-5 of the routine: act on the heads without a key check.
    act_on_heads = (
        F.when(f.has_ad & f.has_org,
               F.when(s["run"] >= cfg.max_ads, FORCE_START)
               .when(wins.isNull(), NULL_SCORE)
               .when(wins, PLACE_AD)
               .otherwise(PLACE_ORGANIC))
        .when(f.has_ad, F.when(s["run"] >= cfg.max_ads, STOP).otherwise(PLACE_AD))
        .when(f.has_org, DISCARD_ORGANIC)
        .otherwise(IDLE)
    )
    force = F.when(f.has_org, FORCE_ORGANIC).otherwise(FORCE_END)
    decide = (
        F.when(s["done"], NOOP)
        .when(f.full(), STOP)
        .when(s["phase"] == 2, force)
        .when(s["phase"] == 1, act_on_heads)
        .when(~(f.has_ad | f.has_org), STOP)
        .when(f.has_ad & f.placed(f.ad["item_key"]), SKIP_AD)
        .when(f.has_org & f.placed(f.org["item_key"]), SKIP_ORGANIC)
        .when(s["forcing"], force)
        .otherwise(act_on_heads)
    )

    def apply(act: Column) -> Column:
        placed_org = f.with_organic()
        placed_org["cnt"] = s["cnt"] + 1
        placed_org["forcing"] = s["forcing"] | (s["run"] > 0)
        placed_org["run"] = F.when(s["run"] > 0, F.lit(0)).otherwise(s["run"])
        placed_org["phase"] = F.lit(0)
        ad = f.with_ad()
        ad["phase"] = F.lit(0)
        forced = f.with_organic()
        block_done = (s["cnt"] + 1) >= cfg.min_organic
        forced["cnt"] = F.when(block_done, F.lit(0)).otherwise(s["cnt"] + 1)
        forced["forcing"] = ~block_done
        forced["phase"] = F.when(block_done, F.lit(1)).otherwise(F.lit(2))
        return _apply(s, act, {
            STOP: {"done": F.lit(True)},
            SKIP_AD: {"i": s["i"] + 1},
            SKIP_ORGANIC: {"j": s["j"] + 1},
            PLACE_AD: ad,
            PLACE_ORGANIC: placed_org,
            NULL_SCORE: {"done": F.lit(True), "bad": F.lit(True)},
            FORCE_ORGANIC: forced,
            FORCE_END: {"forcing": F.lit(False), "cnt": F.lit(0), "phase": F.lit(1)},
            FORCE_START: {"forcing": F.lit(True), "run": F.lit(0), "phase": F.lit(0)},
            DISCARD_ORGANIC: {"j": s["j"] + 1, "phase": F.lit(0)},
            IDLE: {"phase": F.lit(0)},
        })

    return decide, apply


def blend_column(
    ads: str | Column = "ads",
    organic: str | Column = "organic",
    settings: BlendSettings = BlendSettings(),
    max_slots: int | Column | None = None,
    alpha: Column | None = None,
    beta: Column | None = None,
) -> Column:
    """Blended slate of one request as a column expression.

    ``settings.mode='as_documented'`` follows the stated rules: no item key is
    placed twice, an ad run is followed by at least ``min_organic`` organic
    items, and organic items left after the last ad are kept.
    ``mode='as_coded'`` reproduces the legacy merge routine, with its forced
    organic blocks that skip the key check, a run counter that placing an ad
    does not reset, a dropped organic tail, and beta 0 replaced by alpha.

    A NULL list, or a NULL score that has to be compared, gives a NULL slate.
    ``max_slots`` stops the merge once that many entries are placed; the
    first ``max_slots`` entries are unchanged, which is all slot metrics need
    (see :func:`slots_needed`).  NULL sets no limit.
    ``alpha`` and ``beta`` may be columns (for a grid of weights); they
    override the settings' values.
    """
    ads = F.col(ads) if isinstance(ads, str) else ads
    organic = F.col(organic) if isinstance(organic, str) else organic
    alpha_col = F.lit(float(settings.alpha)) if alpha is None else alpha.cast("double")
    beta_col = F.lit(float(settings.beta)) if beta is None else beta.cast("double")
    if settings.mode == "as_coded":
        # The legacy merge routine treats a beta of 0 (or none) as "use alpha".
        beta_col = F.when(F.coalesce(beta_col, F.lit(0.0)) == 0, alpha_col).otherwise(beta_col)
    n, m = F.size(ads), F.size(organic)
    if settings.mode == "as_documented":
        steps = n + m + 1
    else:
        # Each advancing step moves a cursor; each forced block adds at most
        # three non-advancing steps.
        steps = (n + m) * 4 + 4

    def step(acc: Column, _x: Column) -> Column:
        fold = _Fold(acc, ads, organic, settings, alpha_col, beta_col)
        decide, apply = (_documented_step if settings.mode == "as_documented" else _coded_step)(fold)
        # A finished merge skips the step entirely.
        return F.when(acc["done"], acc).otherwise(F.aggregate(F.array(decide), acc, lambda _s, act: apply(act)))

    result = F.aggregate(
        F.sequence(F.lit(1), steps),
        _initial_state(max_slots),
        step,
        lambda acc: F.when(~acc["bad"], acc["out"]),
    )
    return F.when(ads.isNotNull() & organic.isNotNull(), result).cast(SLATE)


def slots_needed(k: int, ads: str = "ads", organic: str = "organic") -> Column:
    """The slots after which a merge may stop if only the first ``k`` count: ``k``, or NULL if a score is missing.

    A missing score voids the slate wherever it has to be compared, so such
    requests are merged to their end.
    """
    complete = F.forall(ads, lambda a: a["revenue"].isNotNull() & a["engagement"].isNotNull()) & F.forall(organic, lambda o: o["engagement"].isNotNull())
    return F.when(complete, F.lit(k))


def blended_slate(requests: DataFrame, settings: BlendSettings = BlendSettings()) -> DataFrame:
    """``(ad_request_id, slate)`` of every request, merged by utility."""
    return requests.select("ad_request_id", blend_column(settings=settings).alias("slate"))


__all__ = [
    "SLATE_ENTRY",
    "blend_column",
    "blended_slate",
    "fixed_slate",
    "fixed_slate_column",
    "parse_request_lists",
    "slots_needed",
]


# Reference statements (DuckDB SQL over ``request_lists``).

PARSED_REQUESTS_SQL = """
WITH j AS (
  SELECT *,
    TRY_CAST(TRY_CAST(ad_item_keys AS JSON) AS VARCHAR[]) AS a_k,
    TRY_CAST(TRY_CAST(ad_positions AS JSON) AS INTEGER[]) AS a_p,
    TRY_CAST(TRY_CAST(ad_quality_scores AS JSON) AS DOUBLE[]) AS a_q,
    TRY_CAST(TRY_CAST(ad_expected_values AS JSON) AS DOUBLE[]) AS a_e,
    TRY_CAST(TRY_CAST(organic_item_keys AS JSON) AS VARCHAR[]) AS o_k,
    TRY_CAST(TRY_CAST(organic_positions AS JSON) AS INTEGER[]) AS o_p,
    TRY_CAST(TRY_CAST(organic_pctrs AS JSON) AS DOUBLE[]) AS o_c
  FROM request_lists)
SELECT ad_request_id, day, ranking_id, session_id, store_id, l1_category_id, l2_category_id,
  CASE WHEN a_k IS NOT NULL AND a_p IS NOT NULL AND a_q IS NOT NULL AND a_e IS NOT NULL
        AND len(a_p) = len(a_k) AND len(a_q) = len(a_k) AND len(a_e) = len(a_k)
       THEN list_transform(range(len(a_k)), lambda i: {'item_key': a_k[i + 1], 'position': a_p[i + 1],
                                                  'engagement': a_q[i + 1], 'revenue': a_e[i + 1]}) END AS ads,
  CASE WHEN o_k IS NOT NULL AND o_p IS NOT NULL AND o_c IS NOT NULL
        AND len(o_p) = len(o_k) AND len(o_c) = len(o_k)
       THEN list_transform(range(len(o_k)), lambda i: {'item_key': o_k[i + 1], 'position': o_p[i + 1],
                                                  'engagement': o_c[i + 1]}) END AS organic
FROM j
"""


def fixed_slate_sql(requests_sql: str, keys: str = "ad_request_id") -> str:
    """DuckDB statement of the served slate of each request of ``requests_sql``."""
    return f"""
WITH p AS ({requests_sql}),
e AS (
  SELECT {keys}, 'ad' AS source, x.item_key, CAST(x.revenue AS DOUBLE) AS revenue,
         CAST(x.engagement AS DOUBLE) AS engagement, i - 1 AS idx, x.position
  FROM (SELECT {keys}, unnest(ads) AS x, generate_subscripts(ads, 1) AS i FROM p
        WHERE ads IS NOT NULL AND organic IS NOT NULL)
  UNION ALL
  SELECT {keys}, 'organic', x.item_key, 0.0, CAST(x.engagement AS DOUBLE), i - 1, x.position
  FROM (SELECT {keys}, unnest(organic) AS x, generate_subscripts(organic, 1) AS i FROM p
        WHERE ads IS NOT NULL AND organic IS NOT NULL)),
s AS (
  SELECT {keys}, list({{'source': source, 'item_key': item_key, 'revenue': revenue, 'engagement': engagement,
                       'index': idx, 'position': position}}
                      ORDER BY position NULLS FIRST, engagement NULLS FIRST, revenue NULLS FIRST,
                               source NULLS FIRST, item_key NULLS FIRST, idx NULLS FIRST) AS slate
  FROM e GROUP BY {keys})
SELECT {', '.join('p.' + k.strip() for k in keys.split(','))},
       CASE WHEN p.ads IS NULL OR p.organic IS NULL THEN NULL ELSE coalesce(s.slate, []) END AS slate
FROM p LEFT JOIN s USING ({keys})
"""


FIXED_SLATE_SQL = fixed_slate_sql(PARSED_REQUESTS_SQL)


def blended_slate_sql(alphas=(20.0,), beta: str = "20.0", max_ads: int = 3, min_organic: int = 2) -> str:
    """DuckDB statement of the documented blend, one row per (alpha, request).

    A recursive query carries each request's merge state (cursors, run
    counters, placed keys, slate) one step per iteration.  NULL item keys
    are compared as equal by mapping them to a character absent from keys.
    ``beta`` is an SQL expression and may refer to ``alpha``.
    """
    alpha_rows = ", ".join(f"({float(a)})" for a in alphas)
    owed_after_ads = max(min_organic - 1, 0)
    entry_type = ("STRUCT(source VARCHAR, item_key VARCHAR, revenue DOUBLE, engagement DOUBLE, "
                  '"index" INTEGER, position INTEGER)')
    ad = "ads[i + 1]"
    org = "organic[j + 1]"
    return f"""
WITH RECURSIVE p AS ({PARSED_REQUESTS_SQL}),
w AS (SELECT CAST(alpha AS DOUBLE) AS alpha FROM (VALUES {alpha_rows}) AS v(alpha)),
m AS (
  SELECT w.alpha, p.ad_request_id, p.ads, p.organic, 0 AS i, 0 AS j, 0 AS run, 0 AS owed,
         CAST([] AS VARCHAR[]) AS placed, CAST([] AS {entry_type}[]) AS out, false AS done, false AS bad
  FROM p, w WHERE p.ads IS NOT NULL AND p.organic IS NOT NULL
  UNION ALL
  SELECT alpha, ad_request_id, ads, organic,
    CASE WHEN act IN (2, 4) THEN i + 1 ELSE i END,
    CASE WHEN act IN (3, 5) THEN j + 1 ELSE j END,
    CASE WHEN act = 4 THEN run + 1 WHEN act = 5 THEN 0 ELSE run END,
    CASE WHEN act = 5 THEN (CASE WHEN run > 0 THEN {owed_after_ads} ELSE greatest(owed - 1, 0) END) ELSE owed END,
    CASE WHEN act = 4 THEN list_append(placed, coalesce({ad}.item_key, chr(0)))
         WHEN act = 5 THEN list_append(placed, coalesce({org}.item_key, chr(0))) ELSE placed END,
    CASE WHEN act = 4 THEN list_append(out, {{'source': 'ad', 'item_key': {ad}.item_key,
                                              'revenue': {ad}.revenue, 'engagement': {ad}.engagement,
                                              'index': i, 'position': {ad}.position}})
         WHEN act = 5 THEN list_append(out, {{'source': 'organic', 'item_key': {org}.item_key, 'revenue': 0.0,
                                              'engagement': {org}.engagement, 'index': j,
                                              'position': {org}.position}})
         ELSE out END,
    act IN (1, 6),
    act = 6
  FROM (
    SELECT *,
      CASE
        WHEN NOT (i < len(ads) OR j < len(organic)) THEN 1
        WHEN i < len(ads) AND list_contains(placed, coalesce({ad}.item_key, chr(0))) THEN 2
        WHEN j < len(organic) AND list_contains(placed, coalesce({org}.item_key, chr(0))) THEN 3
        WHEN i >= len(ads) THEN 5
        WHEN j >= len(organic) THEN CASE WHEN run >= {max_ads} THEN 1 ELSE 4 END
        WHEN owed = 0 AND run < {max_ads} THEN
          CASE WHEN ({ad}.revenue + alpha * {ad}.engagement > ({beta}) * {org}.engagement) IS NULL THEN 6
               WHEN {ad}.revenue + alpha * {ad}.engagement > ({beta}) * {org}.engagement THEN 4
               ELSE 5 END
        ELSE 5
      END AS act
    FROM m WHERE NOT done)
)
SELECT alpha, ad_request_id, CASE WHEN bad THEN NULL ELSE out END AS slate FROM m WHERE done
UNION ALL
SELECT w.alpha, p.ad_request_id, NULL FROM p, w WHERE p.ads IS NULL OR p.organic IS NULL
"""


BLENDED_SLATE_SQL = f"SELECT ad_request_id, slate FROM ({blended_slate_sql()})"


def blended_slate_as_coded_sql(alpha: float = 20.0, beta: float = 20.0, max_ads: int = 3,
                               min_organic: int = 2) -> str:
    """DuckDB statement of the legacy-mode blend, one row per request.

    The recursive state adds the forced-block flag, its organic counter and
    a phase: 0 at the top of the loop, 2 inside a forced block, 1 right
    after one (no key check before acting).  A beta of 0 means alpha.
    """
    beta = beta or alpha
    entry_type = ("STRUCT(source VARCHAR, item_key VARCHAR, revenue DOUBLE, engagement DOUBLE, "
                  '"index" INTEGER, position INTEGER)')
    ad, org = "ads[i + 1]", "organic[j + 1]"
    ad_entry = (f"{{'source': 'ad', 'item_key': {ad}.item_key, 'revenue': {ad}.revenue, "
                f"'engagement': {ad}.engagement, 'index': i, 'position': {ad}.position}}")
    org_entry = (f"{{'source': 'organic', 'item_key': {org}.item_key, 'revenue': 0.0, "
                 f"'engagement': {org}.engagement, 'index': j, 'position': {org}.position}}")
    wins = f"({ad}.revenue + {float(alpha)} * {ad}.engagement > {float(beta)} * {org}.engagement)"
    act_on_heads = f"""CASE
          WHEN i < len(ads) AND j < len(organic) THEN
            CASE WHEN run >= {max_ads} THEN 9 WHEN {wins} IS NULL THEN 6 WHEN {wins} THEN 4 ELSE 5 END
          WHEN i < len(ads) THEN CASE WHEN run >= {max_ads} THEN 1 ELSE 4 END
          WHEN j < len(organic) THEN 10
          ELSE 11 END"""
    return f"""
WITH RECURSIVE p AS ({PARSED_REQUESTS_SQL}),
m AS (
  SELECT ad_request_id, ads, organic, 0 AS i, 0 AS j, 0 AS run, 0 AS cnt, false AS forcing, 0 AS phase,
         CAST([] AS VARCHAR[]) AS placed, CAST([] AS {entry_type}[]) AS out, false AS done, false AS bad
  FROM p WHERE ads IS NOT NULL AND organic IS NOT NULL
  UNION ALL
  SELECT ad_request_id, ads, organic,
    CASE WHEN act IN (2, 4) THEN i + 1 ELSE i END,
    CASE WHEN act IN (3, 5, 7, 10) THEN j + 1 ELSE j END,
    CASE WHEN act = 4 THEN run + 1 WHEN act = 5 AND run > 0 THEN 0 WHEN act = 9 THEN 0 ELSE run END,
    CASE WHEN act = 5 THEN cnt + 1
         WHEN act = 7 THEN CASE WHEN cnt + 1 >= {min_organic} THEN 0 ELSE cnt + 1 END
         WHEN act = 8 THEN 0 ELSE cnt END,
    CASE WHEN act = 5 THEN forcing OR run > 0
         WHEN act = 7 THEN cnt + 1 < {min_organic}
         WHEN act = 8 THEN false WHEN act = 9 THEN true ELSE forcing END,
    CASE WHEN act IN (4, 5, 9, 10, 11) THEN 0
         WHEN act = 7 THEN CASE WHEN cnt + 1 >= {min_organic} THEN 1 ELSE 2 END
         WHEN act = 8 THEN 1 ELSE phase END,
    CASE WHEN act = 4 THEN list_append(placed, coalesce({ad}.item_key, chr(0)))
         WHEN act IN (5, 7) THEN list_append(placed, coalesce({org}.item_key, chr(0))) ELSE placed END,
    CASE WHEN act = 4 THEN list_append(out, {ad_entry})
         WHEN act IN (5, 7) THEN list_append(out, {org_entry}) ELSE out END,
    act IN (1, 6),
    act = 6
  FROM (
    SELECT *,
      CASE
        WHEN phase = 2 THEN CASE WHEN j < len(organic) THEN 7 ELSE 8 END
        WHEN phase = 1 THEN {act_on_heads}
        WHEN NOT (i < len(ads) OR j < len(organic)) THEN 1
        WHEN i < len(ads) AND list_contains(placed, coalesce({ad}.item_key, chr(0))) THEN 2
        WHEN j < len(organic) AND list_contains(placed, coalesce({org}.item_key, chr(0))) THEN 3
        WHEN forcing THEN CASE WHEN j < len(organic) THEN 7 ELSE 8 END
        ELSE {act_on_heads}
      END AS act
    FROM m WHERE NOT done)
)
SELECT ad_request_id, CASE WHEN bad THEN NULL ELSE out END AS slate FROM m WHERE done
UNION ALL
SELECT ad_request_id, NULL FROM p WHERE ads IS NULL OR organic IS NULL
"""


BLENDED_SLATE_AS_CODED_SQL = blended_slate_as_coded_sql()
