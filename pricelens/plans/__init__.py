"""Named jobs.  Each takes (spark, folder) where ``folder`` holds the stored
tables as ``<name>.parquet``, and returns the job's result DataFrame."""
