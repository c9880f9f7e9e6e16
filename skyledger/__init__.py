"""skyledger: weather-feed ELT and analytics on Apache Spark.

Landed API documents (day-of-history and current readings), CSV exports and
raw tables are validated, flattened and loaded with DataFrame operations, then
modelled into a country/district/fact star schema with deterministic MD5
surrogate keys and dense fact ids that scale past a single partition.

Subpackages:
    functions  column expressions (keys, JSON paths, local times, URLs)
    sources    readers: parquet tables, CSV text, JDBC, HTTP fetch
    operators  DataFrame -> DataFrame building blocks
    plans      the weather models, loads and reports composed from operators
    streaming  Structured Streaming jobs over landed current readings
    jobs       one callable per published query: (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
