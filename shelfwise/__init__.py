"""shelfwise: collaborative-filtering analytics for reader-book shelving data on Spark.

Every operator takes and returns Spark DataFrames. Subpackages:

- ``sources``: declared-schema readers for the shelving tables, CSV export lines and
  exported factor lines.
- ``functions``: column expressions (keyed hashing, vector arithmetic).
- ``operators``: shelf state, cleaning, splitting, encoding, scoring, metrics,
  data-quality checks and catalogue analytics.
- ``models``: matrix factorisation (ALS), WARP ranking factors and t-SNE layouts.
- ``plans``: end-to-end jobs that read tables, write outputs and report metrics.
- ``streaming``: Structured Streaming jobs over the shelf event log.
"""

__version__ = "0.1.0"
