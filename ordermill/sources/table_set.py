"""Tables that are replaced together.

Jobs that rewrite whole tables (repairs, merged suppliers) publish all of their
outputs at once: every table is written into a new folder, and only then a
record file with the next number names that folder.  Readers follow the latest
record, so they see all tables of one job or none of them, also when the job is
stopped half way and run again.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.store import claim_file


class TableSet:
    """A folder holding successive versions of a set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _found(self, pattern: str) -> list[str]:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{pattern}")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return sorted(f.getPath().toString() for f in found)

    def _records(self) -> list[str]:
        return self._found("_versions/*.txt")

    def publish(self, tables: Mapping[str, DataFrame], split_by: str | None = None) -> None:
        """Write every table, then make them the current version together.

        ``split_by`` names a column whose values get files of their own.
        """
        version = uuid.uuid4().hex
        for name, df in tables.items():
            df.write.partitionBy(*([split_by] if split_by else [])).parquet(f"{self.root}/{version}/{name}")
        draft = f"_drafts/{version}"
        self.spark.createDataFrame([(version,)], "version string").coalesce(1).write.text(f"{self.root}/{draft}")
        number = len(self._records())
        while not claim_file(self.spark, self._found(f"{draft}/part-*")[0], f"{self.root}/_versions/{number:012d}.txt"):
            number += 1

    def read(self, name: str) -> DataFrame:
        """A table of the current version."""
        records = self._records()
        if not records:
            raise FileNotFoundError(f"nothing is published in {self.root}")
        version = self.spark.read.text(records[-1]).first()[0]
        return self.spark.read.parquet(f"{self.root}/{version}/{name}")
