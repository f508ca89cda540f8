"""wardline: precinct-level election analytics on Apache Spark.

The package turns a delivery log of raw result CSV lines, a keyed metadata
document, stored result pages and precinct boundary features into one tall
results table, boundary tables valid by year, and the summaries, audits and
map layers built on them. Every step is a DataFrame function; only
``sources`` touch storage.

Layout:

* ``functions``  column expressions (CSV fields, cleaning rules, keys, WKT)
* ``sources``    readers of the input tables and writers of the outputs
* ``operators``  DataFrame-to-DataFrame steps (classify, unpivot, number, ...)
* ``plans``      whole jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  the incremental results ingest
"""

__version__ = "0.1.0"
