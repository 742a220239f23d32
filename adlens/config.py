"""Shared settings: the page-context key, default placements, models and blend settings."""

from __future__ import annotations

from dataclasses import dataclass

# The five columns on which an ad list and an organic list of one page view meet.
CONTEXT_KEY = ("session_id", "view_minute", "store_id", "l1_category_id", "l2_category_id")

# Text stored in a context column when the attribute is absent, so that two
# pages without a level-2 category still match each other.
NULL_TEXT = "null"

# Position given to ad candidates that were scored but never shown.
UNSHOWN_POSITION = 99999

# Ad placements of category pages.
CATEGORY_PLACEMENTS = ("sp_category_l1", "sp_category_l2")

# The two organic click models whose scores feed the organic lists, as
# (predictor, model_id).
CLICK_MODELS = (
    ("item_ranker_ctr_a", "ranker_ctr_a_1771200000"),
    ("item_ranker_ctr_b", "ranker_ctr_b_1772400000"),
)

CATEGORY_PAGE_SOURCE = "category_page"

# Arms of the blending experiment, control first.
BLEND_ARMS = ("blend_v2_control", "blend_v2_treatment")


@dataclass(frozen=True)
class BlendSettings:
    """Utility weights and spacing limits of the ad/organic merge.

    An ad wins a slot when ``revenue + alpha * engagement > beta * organic
    engagement``.  At most ``max_ads`` ads are placed in a row and at least
    ``min_organic`` organic items follow a run of ads.
    """

    alpha: float = 20.0
    beta: float = 20.0
    max_ads: int = 3
    min_organic: int = 2
    mode: str = "as_documented"

    def __post_init__(self):
        if self.mode not in ("as_documented", "as_coded"):
            raise ValueError(f"unknown blend mode {self.mode!r}")
        if self.max_ads < 0 or self.min_organic < 0:
            raise ValueError("max_ads and min_organic must be >= 0")


# Number of leading slots scored by the slate metrics.
TOP_K = 12
