"""dimsmith: build and maintain a dimensional warehouse on Spark.

Layers:

* ``functions``  column expressions (title case, date keys, bands, money).
* ``operators``  generic DataFrame operators: survivorship, de-duplication,
  surrogate keys, dimension merges (insert-only, type 1, soft delete,
  type 2, change lists) and the fact sync.
* ``sources``    CSV, Parquet and JDBC readers and writers, and the
  versioned table store that publishes several tables atomically.
* ``plans``      the retail star schema: staging builders, fact resolution,
  whole loads, and reports over the warehouse.
* ``streaming``  Structured Streaming versions of the staging and counters.
"""

__version__ = "0.1.0"
