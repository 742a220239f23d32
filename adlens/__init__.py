"""adlens: ad-auction and page-blending analytics on Spark.

The package turns raw marketplace logs (bids, scored ad candidates, card views,
organic-ranker predictions, experiment exposures and store tags) into matched
page requests, served and blended page slates, slate metrics, experiment
readouts and log-reconciliation reports.  Every operator takes and returns
Spark DataFrames; jobs in :mod:`adlens.plans` add reading and writing.
"""

__all__ = ["config", "schemas"]
