"""storeline: a retail sales warehouse and shopper event stream on Spark.

The package turns raw CSV feeds of sales transactions, branches and sales agents
into a star-schema warehouse, produces daily revenue and marketing reports, and
archives a topic of JSON shopper events as partitioned Parquet.  Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst can push filters into scans, prune columns and plan joins.

Layout:

* ``functions``  -- column expressions (parsing, pricing, event fields)
* ``sources``    -- scans of feeds, delivery folders, CSV files and the event topic
* ``operators``  -- cleaning, star-schema builders, joins, reports, analytics
* ``plans``      -- end-to-end batch jobs (ingest, warehouse load, report export)
* ``streaming``  -- Structured Streaming jobs over the event topic and landed files
* ``queries``    -- named queries over a folder of input tables
"""

__version__ = "0.1.0"
