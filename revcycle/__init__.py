"""Hospital billing and collections analytics on Spark.

Layers, each a set of DataFrame functions:

* ``sources``   - readers and writers: files, JDBC, JSON documents, versioned tables.
* ``functions`` - column expressions: keys, dates, money, exact half-up ratios.
* ``operators`` - reusable relational steps: quarantine flags, latest-version
  selection, type-2 history merges, in-place upserts, tree walks.
* ``plans``     - the jobs composed from them: ingestion, silver, gold, reports,
  data checks, analytics and whole-chain refreshes.
* ``streaming`` - incremental (Structured Streaming) versions of the merges.
* ``models``    - learned estimates built with Spark ML.
* ``jobs``      - entry points of the form ``job(spark, data_dir)`` that read the
  raw tables from one folder and run a plan over them.
"""

__version__ = "0.1.0"
