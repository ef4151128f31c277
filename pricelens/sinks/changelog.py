"""The last published row of every key, kept as an append-only log.

Each batch adds a file set with its changed rows alone.  Now and then the log is
compacted into one table, dealt out by a hash of the key, so that a small batch
reads few of its parts.  What a batch compares with depends on earlier batches
only; a batch that is written again finds the same changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.sinks import files

PARTS = 64


class KeyedLog:
    """A log below ``root`` of rows with the columns ``key``, compacted after
    every ``compact_every`` batches.  Batch numbers must rise."""

    def __init__(self, root: str, key: tuple[str, ...], compact_every: int = 100):
        self.root, self.key, self.compact_every = root.rstrip("/"), list(key), compact_every
        self._own: dict[int, str] = {}  # batch -> change files written by this object
        self._replaced: list[str] = []

    def _part(self):
        return F.pmod(F.xxhash64(*self.key), F.lit(PARTS))

    def _stored(self, spark: SparkSession, before: float) -> tuple[int, list[int]]:
        """The last compaction before a batch (-1 if none), and the batches since then."""
        done = {kind: [int(name.partition("=")[2]) for name in files.complete(spark, f"{self.root}/{kind}")] for kind in ("compact", "changes")}
        last = max((n for n in done["compact"] if n < before), default=-1)
        return last, sorted(n for n in done["changes"] if last < n < before)

    def read(self, spark: SparkSession, before: float = float("inf"), parts: list[int] | None = None) -> DataFrame | None:
        """The last row of each key before a batch, if there is any; ``parts``
        leaves out the other parts of the compacted table."""
        last, batches = self._stored(spark, before)
        rows = []
        if last >= 0:
            compact = spark.read.parquet(f"{self.root}/compact/batch={last}")
            rows.append((compact.where(F.col("part").isin(parts)) if parts is not None else compact).drop("part").withColumn("_batch", F.lit(last)))
        if batches:
            rows.append(spark.read.option("basePath", f"{self.root}/changes").parquet(*[f"{self.root}/changes/batch={n}" for n in batches])
                        .withColumnRenamed("batch", "_batch"))
        if not rows:
            return None
        found = rows[0] if len(rows) == 1 else rows[0].unionByName(rows[1])
        columns = [c for c in found.columns if c != "_batch"]
        return found.groupBy(*self.key).agg(F.max_by(F.struct(*columns), "_batch").alias("_row")).select("_row.*")

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows of ``batch`` that are new or differ from the last row of
        their key, and return them.  A batch has one row per key."""
        spark = batch.sparkSession
        last, since = self._stored(spark, batch_id)
        if len(since) >= self.compact_every:
            self._compact(spark, since[-1])
        batch = batch.persist()
        try:
            parts = [r[0] for r in batch.select(self._part()).distinct().collect()]  # PARTS at most
            current, changed = self.read(spark, batch_id, parts), batch
            if current is not None:
                named = current.select([F.col(c).alias(f"_old_{c}") for c in batch.columns])
                same = " and ".join(f"{c} <=> _old_{c}" for c in batch.columns)
                changed = batch.join(named, F.expr(" and ".join(f"{c} <=> _old_{c}" for c in self.key)), "left").where(
                    F.expr(f"not ({same})")).select(*batch.columns)
            path = f"{self.root}/changes/batch={batch_id}"
            changed.write.mode("overwrite").parquet(path)
            self._own[batch_id] = path
            return spark.read.schema(batch.schema).parquet(path)
        finally:
            batch.unpersist()

    def _compact(self, spark: SparkSession, last: int) -> None:
        """Write the table as of batch ``last``.  Change files that an earlier
        compaction replaced are deleted if this object wrote them; readers of
        the log had until now to finish."""
        rows = self.read(spark, last + 1).withColumn("part", self._part())
        rows.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/compact/batch={last}")
        for path in self._replaced:
            files.delete(spark, path)
        self._replaced = [self._own.pop(n) for n in sorted(self._own) if n <= last]
