"""dimweave: warehouse modelling and web-activity jobs on Apache Spark.

Every job is a function from DataFrames to DataFrames built from Spark SQL
built-ins, so Catalyst plans the scans, shuffles and joins.  Jobs that keep
state (cumulative tables, type-2 history, monthly arrays) read the stored
table, merge a new batch into it and write the next version.

Packages:

* ``functions``  column expressions (time parsing, date lists, rating classes)
* ``sources``    table readers, declared schemas, sinks and versioned storage
* ``operators``  generic relational building blocks (upsert, dedupe, date-list
  merge, monthly arrays, sessionization, constraint checks)
* ``plans``      the jobs themselves, one module per subject area
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
