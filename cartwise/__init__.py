"""cartwise: retail basket analytics on Apache Spark.

The package loads a grocery purchase feed into a star schema, checks its
quality, answers OLAP questions, mines pair association rules, turns them into
recommendations for whole tables of carts, segments customers and scores carts.
Every operator is a function from DataFrames to a DataFrame; the jobs in
``cartwise.plans`` wire operators to tables and sinks.

Layout:

* ``sources``   - table readers with declared schemas, the feed parser, sinks
* ``functions`` - reusable column expressions (text, dates, rounding, bins)
* ``operators`` - the relational building blocks
* ``plans``     - end-to-end jobs taking ``(spark, data_dir)``
* ``streaming`` - Structured Streaming jobs for arriving files and cart events
"""

__version__ = "0.1.0"
