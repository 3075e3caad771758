"""tickerlake: a Spark-native data lake for listed-company filings and daily prices.

The package turns landed regulator filings (zipped CSV statements, securities and
share-capital forms) and landed daily price payloads (JSON) into a layered Parquet
lake and a ticker-by-quarter panel of accounting indicators, share counts and
median prices.  Every operator is a plain ``DataFrame -> DataFrame`` function that
Catalyst plans as a whole; only archive unzipping runs in Python workers.

Layout:

* ``functions``  column expressions (calendar, text normalisation, scaling)
* ``operators``  generic relational building blocks (latest-per-key, fills,
  exact pivots, rule tagging, tree roll-up, graph components, sketches)
* ``sources``    listing pages, landed archives, CSV members, price payloads,
  lake reads and writes, CSV export
* ``plans``      the domain transforms: filings, prices, panel, analytics, models,
  and the zone-by-zone lake loads
* ``streaming``  Structured Streaming versions of the merges
* ``jobs``       one ``(spark, tables_dir)`` entry point per published query
"""

__version__ = "0.1.0"
