"""A table of running sums kept current from a stream, as layers of sums.

Each micro-batch writes its own sums per key as a small layer sorted by key,
whatever the table already holds; nothing is kept in streaming state.  Readers
add up the layers.  Once ``LAYERS_PER_LEVEL`` layers of one level exist, they
are merged in the background into one of the next level, so a row is rewritten
once per level and readers meet few layers, however many batches there were.

A layer counts from the moment it is recorded: a batch that stops half way is
never seen, a replayed batch is added once, and a merged layer takes the place
of those it was made from in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYER = "layer"
LAYERS_PER_LEVEL = 8
RECORDS = T.StructType(
    [
        T.StructField(LAYER, T.StringType(), True),
        T.StructField("level", T.IntegerType(), True),
        T.StructField("epoch", T.LongType(), True),
        T.StructField("replaced", T.StringType(), True),
    ]
)


class LayeredSums:
    """Sums of every column but the keys, added to by one stream.  Close it when the stream has ended."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | str, keys: Sequence[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._background = ThreadPoolExecutor(max_workers=1)
        self._merging: Future | None = None
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    def __enter__(self) -> LayeredSums:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def _records(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(RECORDS).option("recursiveFileLookup", "true").json(f"{self.root}/_records")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _record(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, RECORDS).coalesce(1).write.json(f"{self.root}/_records/{uuid.uuid4().hex}")

    def layers(self) -> DataFrame:
        """Name and level of every layer that counts now; merging keeps them few."""
        records = self._records()
        if records is None:
            return self.spark.createDataFrame([], f"{LAYER} string, level int")
        return records.where(F.col(LAYER).isNotNull()).join(
            records.select(F.col("replaced").alias(LAYER)), LAYER, "left_anti"
        ).select(LAYER, "level")

    def _sum(self, layers: DataFrame) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(LAYER, T.StringType())])
        rows = self.spark.read.schema(full).parquet(f"{self.root}/layers").join(F.broadcast(layers), LAYER, "left_semi")
        values = [f for f in self.schema.fields if f.name not in self.keys]
        return rows.groupBy(*self.keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])

    def _write(self, sums: DataFrame) -> str:
        layer = uuid.uuid4().hex
        self._written.add(layer)
        sums.select(*self.schema.fieldNames()).sortWithinPartitions(*self.keys).write.parquet(f"{self.root}/layers/{LAYER}={layer}")
        return layer

    def read(self) -> DataFrame:
        """The sums of all batches added so far, one row per key."""
        if self._records() is None:
            return self.spark.createDataFrame([], self.schema)
        return self._sum(self.layers())

    def add(self, sums: DataFrame, epoch: int) -> None:
        """Add a batch's sums, one row per key; a batch already added is skipped."""
        records = self._records()
        last = None if records is None else records.agg(F.max("epoch")).first()[0]
        if last is not None and last >= epoch:
            return
        self._record([(self._write(sums), 0, epoch, None)])
        if self._merging is None or self._merging.done():
            self._merging = self._background.submit(self._merge)

    def _merge(self) -> None:
        """Merge each level that is full into one layer of the next."""
        level = 0
        while True:
            # Only this thread replaces layers, and a level holds few.
            full = [r[LAYER] for r in self.layers().where(F.col("level") == level).collect()]
            if len(full) < LAYERS_PER_LEVEL:
                return
            merged = self._write(self._sum(self.spark.createDataFrame([(name,) for name in full], f"{LAYER} string")))
            self._record([(merged, level + 1, None, None), *[(None, None, None, name) for name in full]])
            self._replaced.update(full)
            level += 1

    def close(self) -> None:
        """Wait for the background and delete the replaced layers that this object wrote."""
        self._background.shutdown()
        for layer in self._replaced & self._written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/layers/{LAYER}={layer}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced.clear()
        if self._merging is not None:
            self._merging.result()
