"""tiffin: a Spark-native batch warehouse for food-delivery orders.

The library turns operational order and restaurant tables into a checked,
day-partitioned Parquet warehouse, enriches and reports on it, audits its
quality, and processes the order status stream.  Every job is expressed with
the public DataFrame / SQL / Structured Streaming API so that Catalyst plans
it and the cluster executes it.

Subpackages:

* ``functions``  -- column expressions (casts, day keys, cooking bins).
* ``sources``    -- readers and writers: source tables, CSV, text landing,
                    Parquet tables, JDBC, the table catalog, report export.
* ``operators``  -- reusable DataFrame operators (joins, aggregates, quality
                    checks, de-duplication, ordered scans, graphs, sketches).
* ``plans``      -- the named jobs, each a function of ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming jobs over the status event stream.
"""

__version__ = "0.1.0"
