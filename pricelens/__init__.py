"""pricelens: competitor-price monitoring on Apache Spark.

Ingests competitor-price messages and shopper events, cleans and normalises
prices, summarises them per product and platform in event time (batch and
Structured Streaming), keeps the latest price per key, loads and checks the
relational price history, and answers the dashboard's recent-price, trend and
competitor-comparison queries.

Layout:
  functions/  column expressions (decoding, rounding, platform names, times)
  operators/  DataFrame -> DataFrame transforms
  sources/    readers for tables, topics, CSV feeds and JDBC
  sinks/      writers: topics, append/upsert tables, date-partitioned files, JDBC
  streaming/  Structured Streaming jobs
  plans/      named jobs taking (spark, folder) and returning a DataFrame
"""

__version__ = "0.1.0"
