"""tonegap: find the days on which news tone and market behaviour diverge, on Spark.

The package is organised as:

* ``functions`` - column expressions (rounding, tone parsing, theme rules, scoring rules).
* ``sources`` - typed readers for the raw tables and landed payloads.
* ``operators`` - DataFrame-to-DataFrame building blocks (as-of joins, daily
  aggregates, window features, labels, splits, model, evaluation).
* ``sinks`` - bronze, silver and gold writers with keyed, rerun-safe semantics.
* ``plans`` - the jobs: each takes a SparkSession and the folder that holds the
  input tables and returns a DataFrame.
* ``streaming`` - the same operators run on Structured Streaming sources.
"""

__version__ = "0.1.0"
