"""CSV bar files: the sink that writes a batch and the typed load that reads landed files.

Files carry a header row and the 11 bar columns by position. Fields holding a
comma or a double quote are quoted with doubled inner quotes, and times keep
all six fractional digits in UTC. Line breaks in a symbol are written as ``%0A``
and ``%0D``, and ``%`` as ``%25``. So a written batch reads back unchanged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.schema import BAR_COLUMNS, BAR_SCHEMA

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_CORRUPT = "_corrupt_record"
# Written files hold NULL as an empty field and empty text as "". On read an unquoted empty field
# is mapped to this marker and then to NULL, so a quoted "" stays empty text.
NULL_MARKER = "\u0001null\u0001"


def to_one_line(text: Column) -> Column:
    """``text`` without line breaks, so that a file can be split at every line."""
    return F.replace(F.replace(F.replace(text, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("\r"), F.lit("%0D"))


def from_one_line(text: Column) -> Column:
    """The text that ``to_one_line`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("%0A"), F.lit("\n")), F.lit("%0D"), F.lit("\r")), F.lit("%25"), F.lit("%"))


def write_csv_bars(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write bars as CSV with a header, replacing whatever batch was at ``path``."""
    writer = (
        df.select(*BAR_COLUMNS)
        .withColumn("asset_pair", to_one_line(F.col("asset_pair")))
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("quote", '"')
        .option("timestampFormat", TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv_bars(spark: SparkSession, path: str, schema: T.StructType = BAR_SCHEMA, fail_fast: bool = True) -> DataFrame:
    """Typed positional load of the files that ``write_csv_bars`` wrote (gzip files are read too); a bad value fails the read."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "FAILFAST" if fail_fast else "PERMISSIVE")
        .option("nullValue", NULL_MARKER)
        .csv(path)
        .withColumn("asset_pair", from_one_line(F.col("asset_pair")))
    )


def load_csv_files_rejecting_bad(spark: SparkSession, path: str, schema: T.StructType = BAR_SCHEMA) -> DataFrame:
    """Load CSV files by position, dropping every file that holds a line failing its types.

    A line with a value that does not fit its column, or with another field
    count, marks its whole file as rejected; the other files load normally.
    Partition columns of the folder layout (such as ``payload_id=...``) are kept.
    """
    full = T.StructType(schema.fields + [T.StructField(_CORRUPT, T.StringType(), True)])
    raw = (
        spark.read.schema(full)
        .option("header", True)
        .option("enforceSchema", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
        .withColumn("_file", F.input_file_name())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    # The parsed rows are kept once (memory, spilling to disk) so the scan is not repeated and
    # Spark can query the corrupt-record column, which it refuses on a raw file scan.
    bad_files = raw.filter(F.col(_CORRUPT).isNotNull()).select("_file").distinct()
    return raw.join(bad_files, "_file", "left_anti").drop(_CORRUPT, "_file")


def land_bodies(payloads: DataFrame, path: str, compression: str | None = "gzip") -> None:
    """Land each response body as its own file under ``path/payload_id=<id>/``."""
    writer = payloads.select("payload_id", "body").write.mode("overwrite").partitionBy("payload_id")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
