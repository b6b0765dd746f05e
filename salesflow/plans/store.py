"""Table locations with safe publishing on plain Parquet folders.

Parquet folders have no transactions: overwriting a folder that a query is
reading fails and can destroy it, and a job that dies part-way leaves partial
files behind. Two small layouts avoid both:

* :class:`VersionedTable` (replace-style tables such as the sales table): each
  write goes to a new version folder; only after the rows read back match the
  rows written is a one-row manifest entry written, and readers follow the
  newest manifest entry. A failed or stopped write leaves an unlisted folder
  and the previous version readable and unchanged.
* :class:`AppendTable` (rejects, run log): each append is a new part folder,
  listed by a manifest entry once complete; existing parts are never rewritten.

A manifest entry is a Parquet folder ``_manifest/n=<seq>`` written by one small
Spark job, so its presence (with its ``_SUCCESS`` marker) is the commit point.
An existing dataset can be registered as the first version or part without
copying it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.session import exists

_MANIFEST_FIELDS = [
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), True),
    T.StructField("execution_id", T.StringType(), True),
    T.StructField("written_at", T.TimestampType(), True),
]
_MANIFEST_SCHEMA = T.StructType(_MANIFEST_FIELDS)
# Read schema: the entry's sequence number comes from its folder name.
_MANIFEST_READ_SCHEMA = T.StructType(_MANIFEST_FIELDS + [T.StructField("n", T.IntegerType(), True)])


class PublishError(RuntimeError):
    """A write whose read-back did not match what was written; nothing was published."""


class _Manifest:
    """The committed entries of one table, read once and then kept current by ``add``.

    One writer per table is assumed; a second writer would fail on the
    existing ``n=<seq>`` folder rather than overwrite an entry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folder = f"{self.root}/_manifest"
        self._entries: list | None = None

    def entries(self) -> list:
        """Committed entries in sequence order (a small listing, read on the driver)."""
        if self._entries is None:
            if not exists(self.spark, self.folder):
                self._entries = []
            else:
                rows = self.spark.read.schema(_MANIFEST_READ_SCHEMA).parquet(self.folder).orderBy("n").collect()
                self._entries = [r.asDict() for r in rows]
        return self._entries

    def add(self, path: str, rows: int | None, execution_id: str | None) -> int:
        seq = len(self.entries()) + 1
        now = dt.datetime.now(dt.timezone.utc)
        entry = self.spark.createDataFrame([(path, rows, execution_id, now)], _MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("errorifexists").parquet(f"{self.folder}/n={seq:06d}")
        self._entries.append({"path": path, "rows": rows, "execution_id": execution_id, "written_at": now, "n": seq})
        return seq


def _write_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` to a new folder and return the rows written, counted in the write job."""
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


class VersionedTable:
    """A table whose every write is a new version published atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._manifest = _Manifest(spark, self.root)
        self._view: str | None = None

    def follow(self, view: str) -> None:
        """Keep the session view ``view`` on the newest version, now and after every publish."""
        self._view = view
        self.read().createOrReplaceTempView(view)

    def _add(self, path: str, rows: int | None, execution_id: str | None) -> None:
        self._manifest.add(path, rows, execution_id)
        if self._view:
            self.follow(self._view)

    def current_path(self) -> str | None:
        entries = self._manifest.entries()
        return entries[-1]["path"] if entries else None

    def version(self) -> int:
        return len(self._manifest.entries())

    def read(self) -> DataFrame:
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"table at {self.root} has no published version")
        return self.spark.read.parquet(path)

    def register(self, path: str, execution_id: str | None = None) -> None:
        """Publish an existing dataset as the next version, without copying it."""
        self._add(path, None, execution_id)

    def new_version_path(self) -> str:
        return f"{self.root}/v{self.version() + 1:06d}_{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write a candidate version; it is not visible until :meth:`publish`."""
        path = self.new_version_path()
        return path, _write_counted(df, path, partition_by)

    def publish(self, path: str, written: int, execution_id: str | None = None) -> int:
        """Publish a written version after its read-back count equals ``written``."""
        read_back = self.spark.read.parquet(path).count()
        if read_back != written:
            raise PublishError(f"read back {read_back} rows from {path}, wrote {written}; not published")
        self._add(path, read_back, execution_id)
        return read_back

    def replace(self, df: DataFrame, execution_id: str | None = None,
                partition_by: list[str] | None = None) -> int:
        """Write and publish a new version; returns the rows now in the table."""
        path, written = self.write_version(df, partition_by)
        return self.publish(path, written, execution_id)


class AppendTable:
    """An append-only table made of immutable parts."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._manifest = _Manifest(spark, self.root)

    def parts(self) -> list[str]:
        """Folders of the parts appended since the table was last emptied."""
        paths = [e["path"] for e in self._manifest.entries()]
        emptied = max((k for k, path in enumerate(paths) if not path), default=-1)
        return paths[emptied + 1:]

    def clear(self) -> None:
        """Start anew without any part; the files of earlier parts stay where they are."""
        self._manifest.add("", 0, None)

    def read(self) -> DataFrame:
        parts = self.parts()
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*parts)

    def register(self, path: str) -> None:
        """List an existing dataset as a part, without copying it."""
        self._manifest.add(path, None, None)

    def max_id(self) -> int:
        parts = self.parts()
        if not parts:
            return 0
        value = self.read().agg(F.max("id")).first()[0]
        return int(value or 0)

    def append(self, df: DataFrame, execution_id: str | None = None, known_rows: int | None = None) -> int:
        """Append rows as a new part; returns the rows appended (0 writes nothing).

        The part is listed only after the rows read back equal the rows
        written. ``known_rows`` is for small frames built on the driver (such
        as one run-log event), whose size is known, to skip those checks.
        """
        ordered = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema])
        path = f"{self.root}/part{len(self.parts()) + 1:06d}_{uuid.uuid4().hex[:8]}"
        if known_rows is not None:
            if known_rows == 0:
                return 0
            ordered.coalesce(1).write.mode("errorifexists").parquet(path)
            self._manifest.add(path, known_rows, execution_id)
            return known_rows
        if ordered.isEmpty():
            return 0
        written = _write_counted(ordered, path)
        read_back = self.spark.read.parquet(path).count()
        if read_back != written:
            raise PublishError(f"read back {read_back} rows from {path}, wrote {written}; not appended")
        self._manifest.add(path, written, execution_id)
        return written
