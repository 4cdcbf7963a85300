"""chainlake: ledger ingestion, daily network metrics and repeat-incident risk on Spark.

The package is a set of DataFrame -> DataFrame jobs in four layers:

* ``sources``   read landed tables, page through REST interfaces, write partitioned sinks;
* ``functions`` column expressions (nanosecond timestamps, paging tokens, calendars, JSON);
* ``operators`` reusable relational building blocks (as-of and interval joins, ranking,
  nested-record explosion, data-quality rules, exact statistics);
* ``plans``     the chain-specific jobs (Hedera, Stellar, XRP, incident risk);
* ``streaming`` Structured Streaming followers that land partitions as the chain grows.
"""

__all__ = ["session"]
