"""CSV sinks and scans: stored ad history and per-tenant exports.

Options are set so that text round-trips: quotes escape quotes, edge spaces
are not trimmed, multi-line fields are read whole, an empty string is
written quoted (and so differs from NULL, written as an empty field).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from syncweave.sources.tables import clustered

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# On read, an unquoted empty field is reported as ``nullValue`` and a quoted
# one as ``emptyValue``; Spark then turns values equal to ``nullValue`` into
# NULL. A marker that text never holds keeps ``""`` apart from NULL.
NULL_MARKER = "\u0000null\u0000"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "PERMISSIVE",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, sep: str = ",",
              max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` as CSV with a header, replacing what was at ``path``.

    With ``partition_by`` each partition value gets its own folder; a
    partition with no rows gets no folder, so nothing stale stays behind.
    """
    if partition_by:
        df = clustered(df, *partition_by)
    writer = df.write.mode("overwrite").options(**WRITE_OPTIONS).option("sep", sep).option(
        "maxRecordsPerFile", max_records_per_file
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def place_partitions(spark: SparkSession, path: str, column: str, targets: dict[str, str]) -> None:
    """Move the one file of each partition of ``path`` (by ``column``) to the path that
    ``targets`` gives for its value. The folder that was written is left empty."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    system = hadoop.Path(path).getFileSystem(conf)
    for status in system.globStatus(hadoop.Path(f"{path}/{column}=*/part-*")) or []:
        value = status.getPath().getParent().getName().partition("=")[2]
        target = hadoop.Path(targets[value])
        system.mkdirs(target.getParent())
        if system.exists(target) or not system.rename(status.getPath(), target):
            raise FileExistsError(f"{target} can't be written: it must not exist yet")


def written_schema(df: DataFrame, partition_by: list[str] | None = None) -> StructType:
    """Schema to read back what :func:`write_csv` wrote from ``df``.

    CSV columns are matched by position, and partition columns move from the
    file to the folder names, so data columns come first, in file order.
    """
    parts = partition_by or []
    data = [f for f in df.schema.fields if f.name not in parts]
    return StructType([*data, *[df.schema[p] for p in parts]])


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType, sep: str = ",") -> DataFrame:
    """Read CSV as written by :func:`write_csv` with the declared schema.

    A field that does not convert gives NULL. A missing root means no
    history yet and gives an empty DataFrame.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("sep", sep)
    try:
        return reader.csv(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
