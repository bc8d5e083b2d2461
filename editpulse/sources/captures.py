"""Read and write feed captures as line-delimited text files."""

from pyspark.sql import DataFrame, SparkSession

_COLUMNS = ("_metadata.file_path AS capture_file", "value AS line_text")


def write_captures(lines: DataFrame, capture_dir: str) -> None:
    """Write non-null feed lines as UTF-8 text files to a new directory."""
    lines.select("line_text").filter("line_text IS NOT NULL").write.text(capture_dir)


def read_captures(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read capture files recursively, returning each ``line_text`` with its ``capture_file``."""
    return spark.read.text(capture_dir, recursiveFileLookup=True).selectExpr(*_COLUMNS)


def stream_captures(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Stream completed capture files as they arrive, with the schema of :func:`read_captures`."""
    return spark.readStream.text(capture_dir, recursiveFileLookup=True).selectExpr(
        *_COLUMNS
    )
