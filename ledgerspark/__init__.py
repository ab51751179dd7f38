"""ledgerspark: clean, check and enrich insurance claim records with Spark.

The package turns raw claim rows and policyholder extracts into a clean claim
table, a current policyholder dimension, a quality report with a gate, and an
enriched gold table, in batch or incrementally.  Everything is expressed with
the DataFrame API so Catalyst plans it and the work is spread over a cluster.

Layout:

* ``functions``  - column expressions (parsing, normalising, formatting, digests)
* ``sources``    - readers for the raw tables, CSV files and landed text lines
* ``operators``  - DataFrame -> DataFrame building blocks (dedup, joins, rules, rollups)
* ``sinks``      - partitioned writes, compaction and single-file export
* ``streaming``  - incremental ingest and streaming monitors
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
