"""kvartal: apartment-listing analytics on Apache Spark.

The library reads listing snapshots landed by a collector, conforms and
deduplicates them, keeps a keyed raw table and a keyed training table up to
date, trains and compares price models with MLlib, and validates and scores
price requests in batch or as a stream.

Layout:

* ``functions``  column expressions (listing keys, file-name parsing,
  request parsing and validation, price text);
* ``operators``  DataFrame -> DataFrame building blocks (dedup, top-k,
  keyed merges, split, scaling, nearest neighbours, metrics, models);
* ``sources``    readers and writers (landed rows, snapshot CSV folders,
  versioned keyed tables, the model registry);
* ``plans``      the jobs, each ``job(spark, tables_dir, ...) -> DataFrame``;
* ``streaming``  Structured Streaming versions of the ingest, refresh and
  scoring jobs.
"""

__version__ = "0.1.0"
