"""quarry: Spark-native ETL building blocks.

Plain functions over Spark ``DataFrame`` and ``Column`` objects that read files,
databases and streams; clean, reshape, join, aggregate and rank records; audit
what each step did; and write results to partitioned files, catalog tables,
databases and checkpointed streams.

Subpackages:

- ``quarry.sources``   readers (CSV, Parquet, JSON, Avro, ORC, JDBC, Kafka)
- ``quarry.sinks``     writers (files, partitioned data sets, catalog, JDBC)
- ``quarry.functions`` ``Column -> Column`` helpers (text, dates, tiers)
- ``quarry.operators`` ``DataFrame -> DataFrame`` operators
- ``quarry.streaming`` Structured Streaming jobs over topic messages
- ``quarry.plans``     ready-made jobs over the company's record tables
"""

__version__ = "0.1.0"
