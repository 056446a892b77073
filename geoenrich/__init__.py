"""Spark-native cleaning, nearest-postcode enrichment and profiling of coordinate tables.

The package is a set of plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``:

* ``geoenrich.operators`` -- cleaning, the spatial nearest-postcode join, ordering and
  chunking, lookup-reply classification, quality statistics and column profiles;
* ``geoenrich.sources`` -- CSV, Parquet and JDBC readers and writers, chunk files, the
  results table and the lookup error log;
* ``geoenrich.functions`` -- column expressions shared by the operators;
* ``geoenrich.plans`` -- the end-to-end jobs and one ready-made query per report;
* ``geoenrich.streaming`` -- Structured Streaming versions of the enrichment and reports.
"""

__version__ = "0.1.0"
