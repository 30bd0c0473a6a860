"""CSV history I/O: files with headers in ``date=yyyyMMdd`` partitions, or a single manually merged file.

Fields are read as strings and cast individually, so a malformed value never affects the rest of its row. Every
reader returns a typed history DataFrame, as described in :mod:`dockpulse.operators.history`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.columns import HISTORY_COLUMNS
from dockpulse.functions.times import utc_date
from dockpulse.operators.history import cast_csv_history
from dockpulse.operators.reuse import with_column_evaluated_once
from dockpulse.sources.file_trees import as_packed, read_files, relative_path
from dockpulse.sources.tables import batch_limit_options
from dockpulse.storage import require_no_stream_output

_RAW_CSV_SCHEMA = ", ".join(f"`{name}` string" for name in HISTORY_COLUMNS)

# Shrink the parser's input buffer, since the default 2 MB is reallocated for every small file.
_READ_OPTIONS = {"escape": '"', "inputBufferSize": "65536"}
_LENIENT_READ_OPTIONS = _READ_OPTIONS | {
    "ignoreLeadingWhiteSpace": "true",
    "nullValue": "NULL",
    "emptyValue": "NULL",
}
_VERBATIM_READ_OPTIONS = _READ_OPTIONS | {"multiLine": "true", "lineSep": "\n"}
_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
    "maxRecordsPerFile": "100000",
}


def _is_header() -> Column:
    return F.col("timestamp").eqNullSafe("timestamp")


def _split_lines(lines: DataFrame) -> DataFrame:
    non_blank_lines = lines.filter(F.col("line_text").rlike(r"[^\x00-\x20]"))
    parsed_df = with_column_evaluated_once(
        non_blank_lines,
        "cells",
        F.from_csv("line_text", _RAW_CSV_SCHEMA, _LENIENT_READ_OPTIONS),
    )
    return parsed_df.select("*", "cells.*").drop("cells")


def parse_history_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed history rows, skipping all blank lines and header rows."""
    return cast_csv_history(_split_lines(lines).filter(~_is_header()).drop("line_text"))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually merged history file, skipping all blank lines and header rows."""
    return cast_csv_history(
        spark.read.options(**_LENIENT_READ_OPTIONS)
        .csv(path, schema=_RAW_CSV_SCHEMA)
        .filter(~_is_header())
    )


def filter_to_date_folders(files: DataFrame) -> DataFrame:
    """Keep rows whose ``file_path`` starts with a valid date partition, and add that date as ``folder_date``."""
    year, month, day = (
        F.regexp_extract("file_path", r"\Adate=(?!0000)(\d{4})(\d\d)(\d\d)/", n)
        for n in (1, 2, 3)
    )
    files_with_date = files.withColumn(
        "folder_date", F.concat_ws("-", year, month, day).try_cast("date")
    )
    return files_with_date.filter(F.col("folder_date").isNotNull())


def parse_daily_files(files: DataFrame) -> DataFrame:
    """Parse packed daily files into history rows, skipping blank lines and the first line of each file."""
    lines = filter_to_date_folders(files).select(
        "file_path",
        "folder_date",
        F.posexplode(F.split("file_text", r"\r\n?|\n")).alias("line", "line_text"),
    )
    return cast_csv_history(
        _split_lines(lines.filter(F.col("line") > 0)).drop("line_text")
    )


def read_daily_history(
    spark: SparkSession, root: str, verbatim: bool = False
) -> DataFrame:
    """Read all date partitions under ``root``. Filtering on ``folder_date`` prunes the files of other dates.

    By default each file is read whole and parsed by :func:`parse_daily_files`: leading spaces are ignored,
    ``NULL`` is read as null, and ``file_path`` and ``line`` identify each row's source. Use ``verbatim`` for files
    written by this library; it preserves city names exactly as written.
    """
    if not verbatim:
        return parse_daily_files(read_files(spark, root))
    raw_df = spark.read.options(**_VERBATIM_READ_OPTIONS).csv(
        root, schema=_RAW_CSV_SCHEMA, header=True, recursiveFileLookup=True
    )
    return cast_csv_history(
        filter_to_date_folders(
            raw_df.withColumn("file_path", relative_path(spark, root))
        )
    )


def stream_daily_history(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream history rows from the date partitions under ``root``, reading each new file once."""
    reader = spark.readStream.options(**batch_limit_options(spark, files_per_batch))
    return parse_daily_files(
        as_packed(reader.text(root, wholetext=True, recursiveFileLookup=True), root)
    )


def write_daily_history(df: DataFrame, root: str) -> None:
    """Append history rows, partitioned by UTC date. Rows with a null timestamp are dropped.

    Rows are rebalanced first, so a small partition becomes one file and a large one is split across tasks.
    """
    require_no_stream_output(df.sparkSession, root)
    partition_date = F.replace(utc_date("timestamp").cast("string"), F.lit("-"))
    output_df = df.filter(F.col("timestamp").isNotNull()).select(
        *HISTORY_COLUMNS, partition_date.alias("date")
    )
    output_df.hint("rebalance", "date").write.options(**_WRITE_OPTIONS).partitionBy(
        "date"
    ).csv(root, mode="append")
