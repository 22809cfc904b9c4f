"""A small stored table that every micro-batch of a stream replaces."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binsight.session import path_exists


class VersionedTable:
    """The state that a stream keeps, as plain rows that any reader can use.

    Two copies alternate. A batch starts from the newest copy of an earlier
    batch and overwrites the other one, so reading costs the state's own size
    however long the stream runs, and a batch that is run again starts from the
    same rows and ends with the same rows. A copy that was only half written
    has no success mark and does not count.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark, self.folder, self.schema = spark, folder, schema

    def _newest(self, before: int | None) -> tuple[int, DataFrame] | None:
        """(copy, rows) of the last whole version, or of the last one older than ``before``."""
        versions = []
        for copy in (0, 1):
            path = os.path.join(self.folder, f"copy={copy}")
            if path_exists(self.spark, os.path.join(path, "_SUCCESS")):
                rows = self.spark.read.schema(f"{self.schema}, version bigint").parquet(path)
                version = rows.agg(F.max("version")).first()[0]
                if version is not None and (before is None or version < before):
                    versions.append((version, copy, rows.drop("version")))
        return max(versions, key=lambda v: v[0])[1:] if versions else None

    def read(self) -> DataFrame:
        """The rows after the last batch."""
        newest = self._newest(None)
        return newest[1] if newest else self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int) -> DataFrame:
        """The rows that batch ``batch_id`` starts from."""
        newest = self._newest(batch_id)
        return newest[1] if newest else self.spark.createDataFrame([], self.schema)

    def replace(self, batch_id: int, rows_after: Callable[[DataFrame], DataFrame]) -> None:
        """Store what ``rows_after`` makes of the rows before batch ``batch_id``."""
        copy, before = self._newest(batch_id) or (1, self.spark.createDataFrame([], self.schema))
        (rows_after(before).select(*before.columns, F.lit(batch_id).cast("bigint").alias("version"))
            .write.mode("overwrite").parquet(os.path.join(self.folder, f"copy={1 - copy}")))
