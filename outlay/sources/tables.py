"""Read the input tables in a data folder, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from outlay import schemas

TABLE_SCHEMAS = {
    "expenses": schemas.EXPENSES_SCHEMA,
    "late_filings": schemas.LATE_FILINGS_SCHEMA,
    "report_archives": schemas.REPORT_ARCHIVES_SCHEMA,
    "report_files": schemas.REPORT_FILES_SCHEMA,
    "report_lines": schemas.REPORT_LINES_SCHEMA,
    "view_requests": schemas.VIEW_REQUESTS_SCHEMA,
}

_BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_stream(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that limits micro-batch size and never skips files based on age."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's existing and newly arriving files."""
    reader = file_stream(spark, files_per_batch).schema(TABLE_SCHEMAS[name])
    # File streams require a folder or a glob. The braces form a glob that also matches a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
