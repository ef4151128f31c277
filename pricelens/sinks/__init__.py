"""Writers: topics, append and upsert tables, date-partitioned files, CSV, JDBC."""
