"""Idempotent per-micro-batch output for ``foreachBatch`` sinks.

Structured Streaming replays a micro-batch with the same id and the same data
after a failure, so a ``foreachBatch`` sink is exactly-once when each batch id
is written at most once.  An :class:`EpochLog` keeps, under one folder:

* ``<table>/epoch=E/attempt=A/``: the rows a batch wrote for each table;
* ``_commits/epoch=E/attempt=A/``: a marker written after all of them.

A batch whose marker exists is skipped on replay.  Readers only see rows of
committed attempts (the first committed attempt per epoch), so a batch that
died half-way leaves nothing visible.  Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class EpochLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return (self.spark.read.option("basePath", f"{self.root}/_commits")
                    .schema("tables STRING, epoch BIGINT, attempt STRING")
                    .json(f"{self.root}/_commits/*/*"))
        except AnalysisException:
            return None

    def committed(self) -> DataFrame:
        """epoch, attempt of the first committed attempt of every epoch."""
        commits = self._commits()
        if commits is None:
            return self.spark.createDataFrame([], "epoch BIGINT, attempt STRING")
        return commits.groupBy("epoch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, epoch: int) -> bool:
        """Whether a marker of ``epoch`` exists; looks at that epoch's folder only."""
        try:
            return not self.spark.read.schema("tables STRING").json(f"{self.root}/_commits/epoch={epoch}/*").isEmpty()
        except AnalysisException:
            return False

    def write(self, epoch: int, tables: dict[str, DataFrame]) -> bool:
        """Write one batch's tables, then its marker; False when the epoch was already committed."""
        if self.is_committed(epoch):
            return False
        attempt = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/epoch={epoch}/attempt={attempt}")
        marker = self.spark.createDataFrame([(",".join(sorted(tables)),)], "tables STRING")
        marker.coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_commits/epoch={epoch}/attempt={attempt}")
        return True

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """All committed rows of ``name`` with their ``epoch``; empty (with ``schema``) if none."""
        try:
            rows = (self.spark.read.option("basePath", f"{self.root}/{name}")
                    .schema(T.StructType([*schema.fields, T.StructField("epoch", T.LongType()),
                                          T.StructField("attempt", T.StringType())]))
                    .parquet(f"{self.root}/{name}/*/*"))
        except AnalysisException:
            return self.spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("bigint"))
        return rows.join(self.committed(), ["epoch", "attempt"], "left_semi").drop("attempt")

    def of_epoch(self, epoch: int, name: str, schema: T.StructType) -> DataFrame | None:
        """Rows of ``name`` that ``epoch`` committed, or None; looks at that epoch's folders only."""
        try:
            first = (self.spark.read.option("basePath", f"{self.root}/_commits").schema("tables STRING, attempt STRING")
                     .json(f"{self.root}/_commits/epoch={epoch}/*").agg(F.min("attempt")).first()[0])
        except AnalysisException:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={epoch}/attempt={first}")

    def latest(self, name: str, schema: T.StructType) -> DataFrame | None:
        """Rows of ``name`` from the newest committed epoch that wrote it, or None; reads no other epoch's rows."""
        commits = self._commits()
        if commits is None:
            return None
        newest = (commits.where(F.array_contains(F.split("tables", ","), name))
                  .orderBy(F.desc("epoch"), "attempt").first())
        if newest is None:
            return None
        return self.spark.read.schema(schema).parquet(
            f"{self.root}/{name}/epoch={newest.epoch}/attempt={newest.attempt}")
