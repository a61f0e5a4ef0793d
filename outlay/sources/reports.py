"""Parse report files: ``;``-delimited Latin-1 text with three metadata lines and a header.

Spark's CSV reader can neither skip a preamble nor resolve columns from each file's own header, and
it reads a file with quoted line breaks in a single task. This module splits files into blocks on
record boundaries, distributes them across the cluster and parses them with built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.numbers import with_parsed_numbers
from outlay.functions.paths import folder_year, is_report
from outlay.schemas import LINE_COLUMNS
from outlay.sources.grammar import (
    CELL_PATTERN,
    ENCODING,
    HEADER_PATTERN,
    PREAMBLE_PATTERN,
    QUOTED_TEXT_PATTERN,
    RECORD_PATTERN,
)
from outlay.vocabulary import OPTIONAL_HEADERS, REQUIRED_HEADERS

BLOCK_RECORDS = 5000
KNOWN_HEADERS = REQUIRED_HEADERS | OPTIONAL_HEADERS

_RECORDS_EXPR = f"regexp_extract_all(body, r'{RECORD_PATTERN}', 0)"
# Lower bound on record size, used to avoid splitting files small enough to fit in one block.
_BYTES_PER_RECORD = 100


def _cells(record_column: str) -> str:
    """Build SQL that splits a record into unquoted cells. Only embedded quotes take the slow path."""
    quoted_cell_pattern = f'"({QUOTED_TEXT_PATTERN})"?([^;]*)'
    quoted_text, trailing_text = (
        f"regexp_extract(cell, r'{quoted_cell_pattern}', {group})" for group in (1, 2)
    )
    unquote_expr = f"""CASE
        WHEN NOT startswith(cell, '"') THEN cell
        WHEN cell RLIKE r'\\A"[^"]*"\\z' THEN substr(cell, 2, length(cell) - 2)
        ELSE replace({quoted_text}, '""', '"') || {trailing_text}
    END"""
    quoted_split_expr = f"transform(regexp_extract_all(';' || {record_column}, r';({CELL_PATTERN})', 1), cell -> {unquote_expr})"
    return f"""if(contains({record_column}, '"'), {quoted_split_expr}, split({record_column}, ';'))"""


_HEADER_NAMES = _cells("header")


def _repartition_blocks(blocks_df: DataFrame) -> DataFrame:
    """Rebalance blocks across tasks to avoid skew from very large files."""
    keys = [
        key
        for key in ("file_path", "member_no", "block_no")
        if key in blocks_df.columns
    ]
    return blocks_df.hint("rebalance", *keys)


def _split_sections(files_df: DataFrame) -> DataFrame:
    """Split each CSV file into its ``title`` (the first line), ``header`` and ``body``."""
    decoded_df = files_df.filter(is_report()).withColumn(
        "text", F.decode("file_bytes", ENCODING)
    )
    return decoded_df.selectExpr(
        "file_path",
        r"substring_index(text, '\n', 1) AS title",
        f"regexp_extract(text, r'{PREAMBLE_PATTERN}{HEADER_PATTERN}', 1) AS header",
        f"regexp_replace(text, r'{PREAMBLE_PATTERN}{HEADER_PATTERN}', '') AS body",
    )


def _blocks(sections_df: DataFrame, block_records: int) -> DataFrame:
    """Split each ``body`` into one or more blocks on record boundaries."""
    split_expr = rf"regexp_extract_all(body, r'(?:{RECORD_PATTERN}|\r?\n){{1,{2 * block_records}}}+', 0)"
    blocks_expr = f"if(octet_length(body) > {block_records * _BYTES_PER_RECORD}, {split_expr}, array(body))"
    return sections_df.selectExpr(
        "* EXCEPT (body)", f"posexplode({blocks_expr}) AS (block_no, body)"
    )


def parse_blocks(blocks_df: DataFrame, keep_extras: bool = False) -> DataFrame:
    """Return a row per record, with its folder's ``fiscal_year`` and required columns as strings.

    A block without records yields a placeholder row with ``is_record`` false, so every file appears
    in the output. Cells that are empty, or missing from the header or a short record, are null. With
    ``keep_extras``, optional headers also become columns and all others go into the ``extras`` map.
    """
    headers = KNOWN_HEADERS if keep_extras else REQUIRED_HEADERS
    passthrough_columns = [
        name for name in blocks_df.columns if name not in ("block_no", "header", "body")
    ]
    indexed_df = (
        blocks_df.withColumn("names", F.expr(_HEADER_NAMES))
        .withColumn("others", F.array_except("names", F.lit(["", *headers])))
        .withColumns(
            {"places": _places(F.lit(list(headers))), "other_places": _places("others")}
        )
    )
    records_df = (
        _repartition_blocks(indexed_df)
        .withColumns(
            {
                "fiscal_year": folder_year(),
                "record": F.explode_outer(F.expr(_RECORDS_EXPR)),
            }
        )
        .withColumn("cells", F.expr(_cells("record")))
    )
    column_exprs = [
        f"nullif(get(cells, places[{index}]), '') AS {column}"
        for index, column in enumerate(headers.values())
    ]
    if keep_extras:
        extra_values_expr = "transform(other_places, at -> nullif(get(cells, at), ''))"
        column_exprs.append(f"map_from_arrays(others, {extra_values_expr}) AS extras")
    return records_df.selectExpr(
        *passthrough_columns,
        "fiscal_year",
        "record IS NOT NULL AS is_record",
        *column_exprs,
    )


def _places(headers: Column | str) -> Column:
    """Return the zero-based index of each header's first match in ``names``, or -1 if absent."""
    return F.transform(
        headers, lambda name: F.array_position("names", name).cast("int") - 1
    )


def scan_reports(
    files_df: DataFrame, keep_extras: bool = False, block_records: int = BLOCK_RECORDS
) -> DataFrame:
    """Split every CSV file in ``files_df`` into blocks and parse them with ``parse_blocks``."""
    return parse_blocks(
        _blocks(_split_sections(files_df).drop("title"), block_records), keep_extras
    )


def filter_year_folders(files_df: DataFrame, year: int | None = None) -> DataFrame:
    """Keep the files located directly in a year folder, optionally restricted to ``year``."""
    return files_df.filter(
        F.isnotnull(folder_year()) if year is None else folder_year() == year
    )


def read_typed_reports(files_df: DataFrame) -> DataFrame:
    """Read the records of all CSV files, in any folder, and parse their numeric columns."""
    return with_parsed_numbers(scan_reports(files_df).filter("is_record")).select(
        "file_path", *LINE_COLUMNS
    )


def union_years(files_df: DataFrame, widen: bool = True) -> DataFrame:
    """Union all yearly reports by header name, as strings, keeping all columns and duplicate rows.

    Any number of unknown headers is preserved. With ``widen``, ``extra_columns`` flattens them,
    which takes an extra pass to discover their names. Otherwise they stay in the ``extras`` map.
    """
    parsed_df = scan_reports(filter_year_folders(files_df), keep_extras=True)
    records_df = parsed_df.filter("is_record").drop("file_path", "is_record")
    return (
        records_df.select("*", *extra_columns(parsed_df)).drop("extras")
        if widen
        else records_df
    )


def extra_columns(parsed_df: DataFrame) -> list[Column]:
    """Return a string column ``extra_<header>`` for each distinct key in the ``extras`` map."""
    header_rows = parsed_df.select(F.explode(F.map_keys("extras"))).distinct().collect()
    columns = {}
    for (header,) in sorted(header_rows):
        name = f"extra_{header}"
        # Headers are case-sensitive but Spark column names are not, so add a suffix on collision.
        while name.lower() in columns:
            name += "_"
        columns[name.lower()] = F.col("extras")[header].alias(name)
    return list(columns.values())


def audit_layouts(files_df: DataFrame, block_records: int = BLOCK_RECORDS) -> DataFrame:
    """Validate each CSV file's stated year, its header and the field count of its records."""
    sections_df = _split_sections(files_df).selectExpr(
        "file_path",
        "regexp_substr(title, '[0-9]{4}') AS year_text",
        f"{_HEADER_NAMES} AS names",
        "body",
    )
    blocks_df = _repartition_blocks(_blocks(sections_df, block_records)).withColumn(
        "records", F.expr(_RECORDS_EXPR)
    )
    ragged_count = F.expr(
        f"size(filter(records, record -> size({_cells('record')}) != size(names)))"
    )
    layouts_df = (
        blocks_df.withColumns(
            {"record_count": F.size("records"), "ragged_count": ragged_count}
        )
        .groupBy("file_path")
        .agg(
            F.max("year_text").alias("year_text"),
            F.max(F.array_remove("names", "")).alias("names"),
            F.sum("record_count").alias("record_count"),
            F.sum("ragged_count").alias("ragged_count"),
        )
    )
    required = F.lit(list(REQUIRED_HEADERS))
    actual = F.col("names")
    return layouts_df.select(
        "file_path",
        F.col("year_text").cast("int").alias("stated_year"),
        F.expr("startswith(file_path, year_text || '/') IS TRUE").alias("year_matches"),
        F.array_join(F.sort_array(F.array_except(required, actual)), ";").alias(
            "missing_columns"
        ),
        F.array_join(F.sort_array(F.array_except(actual, required)), ";").alias(
            "extra_columns"
        ),
        "record_count",
        "ragged_count",
    )
