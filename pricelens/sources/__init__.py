"""Readers: stored tables, topics (Kafka or a folder of delivered messages),
CSV feeds and JDBC."""
