"""Table folders on shared storage: create-if-absent, append and atomic replace.

Parquet files cannot be changed in place, so a table that is replaced in full
keeps each state in its own numbered folder (``v=000001`` ...). A state becomes
visible only when Spark's ``_SUCCESS`` marker is in it, so a failed write leaves
the previous state readable, and a new state may be computed from the current
one. Appends use Spark's own job commit. All file access goes through Hadoop's
FileSystem API, so the same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_PREFIX = "v="


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a note) in one create call."""
    fs, hpath = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def move_in_order(spark: SparkSession, folder: str, target: str, first_number: int = 0) -> int:
    """Move the Parquet files of ``folder`` to ``target`` by name, each a second newer than the one before.

    File streams read the oldest files first. Returns the number that follows the last file's.
    """
    fs, to = _fs_path(spark, target)
    fs.mkdirs(to)
    files = sorted(name for name in list_children(spark, folder) if name.endswith(".parquet"))
    for number, name in enumerate(files, first_number):
        moved = _fs_path(spark, f"{target}/{number:09d}.parquet")[1]
        fs.rename(_fs_path(spark, f"{folder}/{name}")[1], moved)
        fs.setTimes(moved, 1_000_000_000_000 + 1000 * number, -1)
    return first_number + len(files)


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Make the Parquet files at ``path`` readable as ``name`` in the session's catalog.

    A name that is there already moves on to ``path`` in one step and keeps its
    columns; what it pointed to before stays on disk. With a shared metastore
    the name holds for other sessions too.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is taken by a table or view that owns its data")
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
    else:
        spark.catalog.createTable(name, path=path, source="parquet", schema=spark.read.parquet(path).schema)
    spark.catalog.refreshTable(name)


class VersionedTable:
    """A Parquet table at ``root`` whose full replacements are atomic."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _versions(self) -> list[int]:
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith(_VERSION_PREFIX) and name[len(_VERSION_PREFIX):].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[len(_VERSION_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_VERSION_PREFIX}{version:06d}"

    def current_version(self) -> int | None:
        versions = self._versions()
        return versions[-1] if versions else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def ensure(self, schema: T.StructType | None = None) -> "VersionedTable":
        """Create the table empty with ``schema`` when absent; an existing table is left as it is."""
        schema = schema or self.schema
        if not self.exists():
            if schema is None:
                raise ValueError("a schema is needed to create an absent table")
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.version_path(1))
        return self

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"no table at {self.root}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.version_path(version))

    def as_view(self, name: str) -> DataFrame:
        """Make the current state readable as ``name`` in SQL and by ``spark.table``; call again after a replacement."""
        self.read().createOrReplaceTempView(name)
        return self.spark.table(name)

    def replace(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next state and return its number.

        Passing ``version`` rewrites that state number, which makes a retried
        step (such as a replayed micro-batch) land on the same state.
        """
        if version is None:
            current = self.current_version() or 0
            version = current + 1
        df.write.mode("overwrite").parquet(self.version_path(version))
        return version

    def append(self, df: DataFrame) -> int:
        """Write the current rows plus ``df`` as the next state."""
        return self.replace(self.read().unionByName(df))


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` when nothing is there; keep existing rows and schema."""
    if not path_exists(spark, f"{path}/_SUCCESS") and not list_children(spark, path):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append every row of ``df`` to the Parquet table at ``path`` (one job commit)."""
    df.write.mode("append").parquet(path)
