"""hoopcast: probabilistic player-scoring forecasts on Apache Spark.

The package loads raw scoreboard and box-score fetches into keyed Parquet
tables, builds leak-free rolling form features with window functions, trains
and applies a network that predicts the mean and spread of a player's points,
and turns those predictions into threshold probabilities, confidence scores
and a ranked daily export.

Layout:

- ``schemas``: declared Spark schemas of every feed and stored table.
- ``functions``: ``Column`` builders (minutes text, dates, Gaussian tails).
- ``sources``: feed readers, the keyed table store, bundles, CSV export.
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: end-to-end jobs composed from operators.
- ``streaming``: Structured Streaming versions of the ingest and refresh jobs.
- ``queries``: one ``(spark, feed_dir) -> DataFrame`` function per report.
"""

__version__ = "0.1.0"
