"""A folder of tables that loads append to, each seen whole or not at all.

Parquet has no multi-table transaction, so a load writes its rows into a fresh
folder of every table (``batch=<id>``) and only then records them, by giving a
finished record file the next number in ``_commits``.  That number must not be
taken yet: of two writers that finish together one wins, and the other learns
that the tables have moved on, numbers its rows after the winner's and tries
again (:class:`LoadConflict`).  Readers see exactly the recorded folders, so a
load that stopped part way leaves files that nobody reads.

Every stored row carries ``load_no``, the number of the load that brought it.
One write may bring many loads, for instance one per landing file.  The tables
can be read as they stood after any load, and rewriting them into fewer files
(:meth:`LoadStore.compact`) keeps that.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schema import LINKED_TABLES, PRIMARY_KEYS, TABLES
from ordermill.sources.tables import Tables

BATCH = "batch"
LOAD_NO = "load_no"
# Output tables written at the same time by one publish.
PARALLEL_WRITES = 4
# Recorded folders up to which their names are broadcast to the readers' scans.
MAX_BROADCAST_BATCHES = 100_000
# Bytes of one file that compaction aims at.
FILE_BYTES = 128 * 1024 * 1024

# A record is one line per load and one per folder added or replaced.
COMMITS = T.StructType(
    [
        T.StructField(LOAD_NO, T.LongType(), True),
        T.StructField("tag", T.StringType(), True),
        T.StructField("committed_at", T.StringType(), False),
        T.StructField("max_ids", T.MapType(T.StringType(), T.LongType()), True),
        T.StructField("added", T.StringType(), True),
        T.StructField("replaced", T.StringType(), True),
    ]
)


class LoadConflict(RuntimeError):
    """Another load was recorded since this one read the tables, so its ids are taken."""


@dataclass(frozen=True)
class StoreState:
    """How far a store has come: its last record, its last load and the largest key of each linked table."""

    commit: int = 0
    load_no: int = 0
    max_ids: Mapping[str, int] = field(default_factory=dict)


def claim_file(spark: SparkSession, finished: str, name: str) -> bool:
    """Give a finished file its final name unless that name is taken; False when it is.

    A hard link (local and network folders) and a rename (HDFS) both fail on a
    taken name in one step, so of several writers exactly one succeeds.
    """
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (finished, name))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if files.getUri().getScheme() != "file":
        return files.rename(source, target)
    try:
        os.link(source.toUri().getPath(), target.toUri().getPath())
    except FileExistsError:
        return False
    return True


class LoadStore:
    """Published loads of the suppliers, orders, items, invoices, rejects and errors tables.

    ``base`` optionally holds the tables of an earlier load kept elsewhere;
    reads return them together with the published loads.
    """

    def __init__(self, spark: SparkSession, root: str, base: Tables | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base.as_dict() if base is not None else {}
        self._base_max: dict[str, int] = {}
        # Folders written through this object: all, those being written, and those no record names (any more).
        self._written: set[str] = set()
        self._running: set[str] = set()
        self._unrecorded: set[str] = set()

    # ------------------------------------------------------------ records

    def _record_numbers(self) -> list[int]:
        """Numbers of the record files, one per publish or rewrite, from their names."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits/*.json")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        return [int(f.getPath().getName().removesuffix(".json")) for f in found]

    def commits(self) -> DataFrame | None:
        """Every record line; None before the first."""
        try:
            return self.spark.read.schema(COMMITS).json(f"{self.root}/_commits")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def loads(self) -> DataFrame | None:
        """One row per recorded load: its number, tag and the largest keys after it; None before the first."""
        commits = self.commits()
        return None if commits is None else commits.where(F.col(LOAD_NO).isNotNull()).drop("added", "replaced")

    def state(self) -> StoreState:
        """The store's last record and largest keys, from the records alone; the base tables are scanned once."""
        for table, df in self.base.items():
            if table not in self._base_max:
                top = df.agg(F.max(PRIMARY_KEYS[table])).first()[0]
                self._base_max[table] = int(top) if top is not None else 0
        # A record that arrives between these two lines makes the next number taken, which publish notices.
        last = max(self._record_numbers(), default=0)
        commits = self.commits()
        if commits is None:
            return StoreState(max_ids={t: self._base_max.get(t, 0) for t in LINKED_TABLES})
        row = commits.agg(
            F.max(LOAD_NO).alias(LOAD_NO), *[F.max(F.col("max_ids")[t]).alias(t) for t in LINKED_TABLES]
        ).first()
        return StoreState(
            last, row[LOAD_NO] or 0, {t: max(row[t] or 0, self._base_max.get(t, 0)) for t in LINKED_TABLES}
        )

    def is_empty(self) -> bool:
        """True before anything is published and without base tables."""
        return not self.base and self.commits() is None

    def has_tag(self, tag: str) -> bool:
        commits = self.commits()
        return commits is not None and not commits.where(F.col("tag") == tag).isEmpty()

    def _live(self) -> DataFrame | None:
        """Names of the folders that hold the tables' rows now."""
        commits = self.commits()
        if commits is None:
            return None
        added = commits.where(F.col("added").isNotNull()).select(F.col("added").alias(BATCH))
        return added.join(commits.select(F.col("replaced").alias(BATCH)), BATCH, "left_anti")

    def _draft(self, lines: DataFrame) -> str:
        """Write the lines of a record into a file that is not a record yet; returns its path."""
        draft = f"{self.root}/_drafts/{uuid.uuid4().hex}"
        dated = lines.withColumn("committed_at", F.lit(dt.datetime.now(dt.UTC).isoformat()))
        shaped = dated.select(*[(F.col(f.name) if f.name in dated.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in COMMITS.fields])
        shaped.coalesce(1).write.json(draft)
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{draft}/part-*")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)[0].getPath().toString()

    def _record(self, number: int, draft: str) -> bool:
        """Make a draft the record of the given number; False when another writer has taken it."""
        return claim_file(self.spark, draft, f"{self.root}/_commits/{number:020d}.json")

    # ------------------------------------------------------------ reading

    def _stored(self, table: str, batches: DataFrame | None = None) -> DataFrame | None:
        """The table's recorded rows, or those of some folders, with their load numbers."""
        live = self._live() if batches is None else batches
        if live is None:
            return None
        full = T.StructType([*TABLES[table].fields, T.StructField(LOAD_NO, T.LongType()), T.StructField(BATCH, T.StringType())])
        # Every load writes every table, so a missing folder is an error.
        rows = self.spark.read.schema(full).parquet(f"{self.root}/{table}")
        # A record adds one folder at most.
        if len(self._record_numbers()) <= MAX_BROADCAST_BATCHES:
            live = F.broadcast(live)
        return rows.join(live, BATCH, "left_semi").drop(BATCH)

    def read(self, table: str, as_of: int | None = None) -> DataFrame:
        """A table as it is now, or as it stood after load ``as_of``."""
        names = TABLES[table].fieldNames()
        stored = self._stored(table)
        if stored is None:
            published = self.spark.createDataFrame([], TABLES[table])
        else:
            published = (stored if as_of is None else stored.where(F.col(LOAD_NO) <= as_of)).select(*names)
        return self.base[table].select(*names).unionByName(published) if table in self.base else published

    def read_by_load(self, table: str) -> DataFrame:
        """The published rows of a table with ``load_no``, the number of the load that brought each."""
        stored = self._stored(table)
        if stored is None:
            return self.spark.createDataFrame([], T.StructType([*TABLES[table].fields, T.StructField(LOAD_NO, T.LongType())]))
        return stored

    def tables(self, as_of: int | None = None) -> Tables:
        return Tables(**{t: self.read(t, as_of) for t in LINKED_TABLES})

    # ------------------------------------------------------------ writing

    def _write(
        self, outputs: Mapping[str, DataFrame], lines: DataFrame, on_written: Callable[[str], None] | None = None
    ) -> tuple[str, str]:
        """Write every frame into a new folder of its table and draft its record, side by side.

        Returns the folders' name and the path of the draft.
        """
        batch = f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        for known in (self._running, self._written, self._unrecorded):
            known.add(batch)
        added = self.spark.createDataFrame([(batch,)], "added string")

        def write(table: str, df: DataFrame) -> None:
            df.select(*TABLES[table].fieldNames(), LOAD_NO).write.parquet(f"{self.root}/{table}/{BATCH}={batch}")
            if on_written is not None:
                on_written(table)

        try:
            with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
                record = pool.submit(self._draft, lines.unionByName(added, allowMissingColumns=True))
                try:
                    for future in [pool.submit(write, table, df) for table, df in outputs.items()]:
                        future.result()
                except BaseException:
                    # Nobody will read this load, so tables not begun yet are left out.
                    pool.shutdown(wait=False, cancel_futures=True)
                    raise
                return batch, record.result()
        finally:
            self._running.discard(batch)

    def publish(
        self,
        outputs: Mapping[str, DataFrame],
        loads: DataFrame,
        state: StoreState,
        on_written: Callable[[str], None] | None = None,
    ) -> None:
        """Write every output and record its loads, all together or not at all.

        Outputs carry ``load_no``; ``loads`` has one row per load with
        ``load_no``, ``tag`` and ``max_ids``.  Both were numbered after
        ``state``.  Raises :class:`LoadConflict`, with nothing recorded, when
        other loads have been recorded since; mere rewrites of the tables in
        between do no harm.
        """
        batch, draft = self._write(outputs, loads, on_written)
        number = state.commit + 1
        while not self._record(number, draft):
            now = self.state()
            if now.load_no != state.load_no:
                raise LoadConflict(f"load {now.load_no} was recorded in the meantime")
            number = now.commit + 1
        self._unrecorded.discard(batch)

    # ------------------------------------------------------------ upkeep

    def _files(self, table: str, pattern: str = f"{BATCH}=*") -> list:
        """Status of the table's stored data files, recorded or not."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/{pattern}/part-*")
        return list(path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or [])

    def file_count(self, table: str) -> int:
        """Data files stored for a table, those of stopped loads included."""
        return len(self._files(table))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite the tables into files of about ``file_bytes`` each, without changing any row.

        Rows are ordered by the table's first column, so later reads can skip
        files.  Loads recorded while this runs are left as they are.  The
        replaced files stay until :meth:`remove_leftovers`, for readers that
        have already planned their scans.
        """
        live = self._live()
        if live is None:
            return
        old = [r[BATCH] for r in live.limit(MAX_BROADCAST_BATCHES).collect()]
        replaced = self.spark.createDataFrame([(b,) for b in old], f"{BATCH} string")
        outputs = {}
        for table in TABLES:
            size = sum(f.getLen() for b in old for f in self._files(table, f"{BATCH}={b}"))
            key = TABLES[table].fieldNames()[0]
            rows = self._stored(table, replaced)
            outputs[table] = rows.repartitionByRange(max(1, -(-size // file_bytes)), key).sortWithinPartitions(key)
        batch, draft = self._write(outputs, replaced.select(F.col(BATCH).alias("replaced")))
        while not self._record(max(self._record_numbers()) + 1, draft):
            pass
        self._unrecorded.discard(batch)
        self._unrecorded.update(set(old) & self._written)

    def leftovers(self) -> list[str]:
        """Folders that this object wrote and no record names: of stopped loads, or replaced since.

        Folders of loads still being written are not among them.
        """
        return sorted(self._unrecorded - self._running)

    def remove_leftovers(self) -> None:
        """Delete the leftovers, once no reader is using the tables as they were before."""
        for batch in self.leftovers():
            for table in TABLES:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}/{BATCH}={batch}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._unrecorded.discard(batch)
