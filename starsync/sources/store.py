"""The warehouse on storage: immutable table snapshots and a commit log.

Parquet has no in-place update, and overwriting a path that the writing plan reads destroys it.
So every load writes each table it changes to a new folder, and a load becomes visible only when
its row in the commit log is written. A failed load leaves no commit, so readers keep seeing the
state before it; a restarted run reads the latest committed folders and continues from there.

A load can be withdrawn: one more row in the log makes its commit and all later ones void, and every
table is again what it was before. Nothing is rewritten or deleted.

Layout under the warehouse root::

    <table>/<folder>/part-*.parquet     one folder per committed (or abandoned) write
    _commits/part-*.parquet             one row per committed table version
    load_report/part-*.parquet          one row per load and object
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsync.schema import INT, STRING, struct

COMMIT_SCHEMA = struct(
    ("seq", INT), ("load_date", INT), ("table_name", STRING), ("folder", STRING), ("run_id", STRING)
)

WITHDRAWN = "_withdrawn"  # in place of a table: the folder is then the number of the first void commit
SKIPPED = "_skipped"  # in place of a table: the extract of this date is not to be loaded


@dataclass(frozen=True)
class Commit:
    seq: int
    load_date: int
    table_name: str
    folder: str
    run_id: str


class WarehouseStore:
    """Reads and writes table snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str, fresh: bool = False):
        """``fresh`` says the root folder is new (nothing to read back)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._log: list[Commit] = [] if fresh else self._read_commits()
        self._commits = _valid_commits(self._log)
        self._begun = 0

    # -- commit log -------------------------------------------------------------------------
    def _read_commits(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").collect()
        except AnalysisException:
            return []
        return sorted((Commit(**r.asDict()) for r in rows), key=lambda c: (c.seq, c.table_name))

    @property
    def commits(self) -> list[Commit]:
        return list(self._commits)

    def latest_load_date(self) -> int | None:
        return max((c.load_date for c in self._commits), default=None)

    def dates_left_out(self) -> set[int]:
        """Load dates that were withdrawn as faulty or skipped, and not loaded since."""
        return {c.load_date for c in self._log if c.table_name in (WITHDRAWN, SKIPPED)} - {c.load_date for c in self._commits}

    def skip(self, load_date: int) -> int:
        """Leave out a date that is not loaded; returns the number of the log entry."""
        if load_date in {c.load_date for c in self._commits}:
            raise ValueError(f"load date {load_date} is stored; withdraw it instead")
        seq = self.next_seq()
        self._append([Commit(seq, load_date, SKIPPED, "", self.run_id)])
        return seq

    def withdraw(self, load_date: int) -> list[int]:
        """Make the loads of ``load_date`` and all later ones void; returns the later load dates."""
        void = [c for c in self._commits if c.load_date >= load_date]
        if load_date not in {c.load_date for c in void}:
            raise ValueError(f"load date {load_date} is not stored")
        self._append([Commit(self.next_seq(), load_date, WITHDRAWN, str(min(c.seq for c in void)), self.run_id)])
        return sorted({c.load_date for c in void} - {load_date})

    def next_seq(self) -> int:
        """A number above every committed one, new for each attempt of this run."""
        self._begun = max(self._begun, *(c.seq for c in self._log), 0) + 1
        return self._begun

    def commit(self, seq: int, load_date: int, folders: dict[str, str | list[str]]) -> None:
        """Make the written folders of one load visible, all together.

        A table may consist of several folders (read together), given as a list.
        """
        new = [
            Commit(seq, load_date, t, f, self.run_id)
            for t, fs in sorted(folders.items())
            for f in ([fs] if isinstance(fs, str) else fs)
        ]
        if new:
            self._append(new)

    def _append(self, new: list[Commit]) -> None:
        self.spark.createDataFrame([tuple(c.__dict__.values()) for c in new], COMMIT_SCHEMA).coalesce(
            1
        ).write.mode("append").parquet(f"{self.root}/_commits")
        self._log.extend(new)
        self._commits = _valid_commits(self._log)

    # -- tables -----------------------------------------------------------------------------
    def write(self, table: str, df: DataFrame, label: str) -> str:
        """Write a new snapshot folder of ``table``; returns the folder name (not yet committed)."""
        folder = f"{uuid.uuid4().hex[:8]}-{label}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{table}/{folder}")
        return folder

    def write_buckets(self, table: str, df: DataFrame, label: str, key: str, buckets: int) -> str:
        """As ``write``, with the rows of each value of ``key`` in one of ``buckets`` files.

        ``df`` should be partitioned by ``key`` into that many partitions, so that each task writes one file.
        """
        folder = f"{uuid.uuid4().hex[:8]}-{label}-{key}-{buckets}"
        name = _catalog_name(table, folder)
        df.write.format("parquet").bucketBy(buckets, key).sortBy(key).option("path", f"{self.root}/{table}/{folder}").saveAsTable(name)
        self.spark.sql(f"DROP TABLE {name}")  # the catalog entry only: files of a table with a path stay
        return folder

    @contextmanager
    def buckets(self, table: str, folder: str, schema: StructType) -> Iterator[DataFrame]:
        """A folder written by ``write_buckets``, read so that joins on its key need no shuffle.

        Only tables in the catalog know their buckets, so the folder has an entry there meanwhile.
        """
        name, (key, buckets) = _catalog_name(table, folder), folder.rsplit("-", 2)[1:]
        location = f"{self.root}/{table}/{folder}".replace("\\", "\\\\").replace("'", "\\'")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield self.spark.table(name)
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def folders_of(self, table: str, as_of_seq: int | None = None) -> list[str]:
        """The folders of the committed snapshot of ``table`` (latest, or as of a commit)."""
        cands = [c for c in self._commits if c.table_name == table and (as_of_seq is None or c.seq <= as_of_seq)]
        if not cands:
            return []
        seq = max(c.seq for c in cands)
        return sorted(c.folder for c in cands if c.seq == seq)

    def last_seq(self, table: str) -> int | None:
        """The last commit that wrote ``table``."""
        return max((c.seq for c in self._commits if c.table_name == table), default=None)

    def folder_of(self, table: str, as_of_seq: int | None = None) -> str | None:
        folders = self.folders_of(table, as_of_seq)
        return folders[-1] if folders else None

    def read(self, table: str, schema: StructType, as_of_seq: int | None = None) -> DataFrame:
        """The committed snapshot of ``table`` (latest, or as of a commit); empty if none."""
        folders = self.folders_of(table, as_of_seq)
        if not folders:
            return self.empty(schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{f}" for f in folders])

    def empty(self, schema: StructType) -> DataFrame:
        """A table without rows, as Spark's optimizer knows: a first merge then shuffles nothing to meet it."""
        return self.spark.createDataFrame([], schema).limit(0)

    def read_uncommitted(self, table: str, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{folder}")

    def append_report(self, rows: DataFrame) -> None:
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/load_report")

    def read_report(self, schema: StructType, run_id: str | None = None) -> DataFrame:
        """The report rows of one attempt per load date: the last committed one, or else the last that failed.

        Loads that were withdrawn are not reported. Rows are written before the commit. An attempt that was stopped between the two left only
        successes but no commit, and is not reported.
        """
        try:
            df = self.spark.read.parquet(f"{self.root}/load_report")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        if run_id is not None:
            df = df.filter(F.col("run_id") == run_id)
        attempts = df.groupBy("load_date", "seq", "run_id").agg(F.count("error").alias("failures")).collect()
        committed = {(c.seq, c.run_id) for c in self._commits}
        chosen: dict[int, tuple[int, str]] = {}
        for a in sorted(attempts, key=lambda a: ((a["seq"], a["run_id"]) in committed, a["seq"])):
            if a["failures"] or (a["seq"], a["run_id"]) in committed:
                chosen[a["load_date"]] = (a["seq"], a["run_id"])
        keep = self.spark.createDataFrame(sorted(set(chosen.values())), "seq INT, run_id STRING")
        return df.join(keep, ["seq", "run_id"], "left_semi").select(*schema.fieldNames())

    def attempts(self) -> DataFrame:
        """How often the load of each date was begun in this run."""
        rows = self.spark.read.parquet(f"{self.root}/load_report").filter(F.col("run_id") == self.run_id)
        return rows.groupBy("load_date").agg(F.count_distinct("seq").cast("int").alias("attempts"))


def _catalog_name(table: str, folder: str) -> str:
    return f"{table}_{folder}".replace("-", "_").replace("/", "_").lower()


def buckets_of(folder: str | None, key: str) -> int | None:
    """In how many buckets by ``key`` a folder is stored, if it is."""
    *_, stored_by, buckets = ["", "", *(folder or "").split("-")]
    return int(buckets) if stored_by == key else None


def _valid_commits(log: list[Commit]) -> list[Commit]:
    """The commits that no later withdrawal has made void."""
    valid: list[Commit] = []
    for c in log:
        if c.table_name == SKIPPED:
            continue
        valid = [v for v in valid if v.seq < int(c.folder)] if c.table_name == WITHDRAWN else [*valid, c]
    return valid
