"""reelrank: prepare member-title ratings and tune collaborative-filtering models on Spark.

The package turns raw list entries, member profiles and a title catalog into a member
dimension, a title dimension and a rating fact table; selects popular titles and active
members; makes repeatable samples and per-member train/test splits; profiles the data; and
tunes, evaluates and applies non-negative ALS models. Every step is a DataFrame transformation
(or an MLlib stage), so Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
