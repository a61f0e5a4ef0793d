"""Extract file metadata from paths relative to the download root."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_folder(path: Column | str = "file_path") -> Column:
    """Return the top-level folder of the path; null for a file in the root."""
    return F.when(F.contains(path, F.lit("/")), F.substring_index(path, "/", 1))


def folder_year(path: Column | str = "file_path") -> Column:
    """Extract the year from a ``<yyyy>/<name>`` path; null for any other path."""
    return F.regexp_extract(path, r"\A([0-9]{4})/[^/]*\z", 1).try_cast("int")


def is_archive(path: Column | str = "file_path") -> Column:
    """Check whether the path is ``<folder>/<name>.zip``: one folder deep, lowercase extension."""
    return F.rlike(path, F.lit(r"\A[^/]+/[^/]*\.zip\z"))


def is_report(path: Column | str = "file_path") -> Column:
    """Check whether the path ends in ``.csv`` (case-insensitive)."""
    return F.rlike(path, F.lit(r"(?i)\.csv\z"))
