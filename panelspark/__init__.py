"""panelspark: Spark-native workforce estimates from sparse, irregular panel data.

The package is organised by role:

* ``functions`` - column expressions (parsing raw text, banding, labels);
* ``sources``   - typed readers and ingest cleaners, one module per source;
* ``operators`` - reusable DataFrame -> DataFrame building blocks (as-of
  alignment, delta-to-snapshot, gap filling, outlier nulling, quality rules);
* ``plans``     - the jobs that compose operators into published tables;
* ``streaming`` - Structured Streaming forms of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
