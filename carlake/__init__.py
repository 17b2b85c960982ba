"""carlake: Spark jobs that clean and analyse used-car listings.

The package turns raw dealer exports (Parquet landings or CSV files) into a
de-duplicated, year-partitioned listings table and builds the reports that
run over it: statistics per make and model, engine groups on a ten-percent
logarithmic grid, similar-engine neighbourhoods and clusters, data-quality
checks, samples and profiles.  Every function takes and returns Spark
DataFrames (or writes with Spark writers), so the same code runs on
``local[*]`` and on a cluster.

Layout:

* ``carlake.functions`` - Column expressions (name forms, number extraction,
  integer/decimal text parsing, logarithmic bins, keyed sampling draws).
* ``carlake.sources`` - CSV dialects, Parquet tables, catalog tables, file sizes.
* ``carlake.operators`` - transformations and reports over DataFrames.
* ``carlake.plans`` - load jobs that write tables, and job entry points that
  read a folder of tables by name.
* ``carlake.streaming`` - Structured Streaming versions of the loads and reports.
"""

__version__ = "0.1.0"
