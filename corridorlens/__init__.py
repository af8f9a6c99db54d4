"""corridorlens: remittance transfer analytics on Spark.

The package turns a raw log of money-transfer snapshots into one clean fact row
per transfer, then computes drop-off, failure, average transaction value (ATV),
30-day trends and revenue-risk rankings of payment lanes, over the whole table
or over saved dashboard selections.

Layout:

- ``functions``: column expressions shared by every job (parsing, rounding,
  exact means, status ranks).
- ``sources``: readers and writers for the raw log, the landed CSV lines and
  fact tables.
- ``operators``: lazy ``DataFrame -> DataFrame`` building blocks.
- ``plans``: whole jobs and the named queries that run them over a folder of
  tables.
- ``streaming``: Structured Streaming versions of the cleaning and monitoring
  jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
