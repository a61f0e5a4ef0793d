"""Build, write and read the input tables without Spark. All names and amounts are synthetic."""

import io
import zipfile
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from outlay.operators.ledger import clean_ledger
from outlay.vocabulary import COMMITTED, PAID

_TEXT, _TIME = pa.string(), pa.timestamp("us")
_EXPENSE_FIELDS = {
    "entity": _TEXT,
    "entity_code": pa.int64(),
    "state_code": _TEXT,
    "population": pa.int64(),
    "stage": _TEXT,
    "account": _TEXT,
    "amount": pa.decimal128(18, 2),
    "fiscal_year": pa.int32(),
}
_FILING_FIELDS = {
    "filing_id": pa.int64(),
    "line_no": pa.int32(),
    "filed_at": _TIME,
    "received_at": _TIME,
}
_RAW_TEXT_COLUMNS = (
    "entity",
    "state_code",
    "population_text",
    "stage",
    "account",
    "amount_text",
)

SCHEMAS = {
    "expenses": pa.schema(_EXPENSE_FIELDS),
    "late_filings": pa.schema(_FILING_FIELDS | _EXPENSE_FIELDS),
    "report_archives": pa.schema(
        {"file_path": _TEXT, "modified_at": _TIME, "file_bytes": pa.binary()}
    ),
    "report_files": pa.schema({"file_path": _TEXT, "file_bytes": pa.binary()}),
    "report_lines": pa.schema(
        {"line_id": pa.int64(), "source_file": _TEXT, "fiscal_year": pa.int32()}
        | dict.fromkeys(_RAW_TEXT_COLUMNS, _TEXT)
    ),
    "view_requests": pa.schema(
        {
            "request_id": pa.int64(),
            "focus_entity": _TEXT,
            "compare_entity": _TEXT,
            "fiscal_year": pa.int32(),
            "function_codes": pa.list_(_TEXT),
            "share_code": _TEXT,
            "min_committed": pa.int64(),
        }
    ),
}

CSV_HEADER = "Instituição;UF;População;Coluna;Conta;Valor"


def make_expense(entity, account, stage=PAID, amount=1, year=2024, **overrides) -> dict:
    """Build an ``expenses`` row."""
    return {
        "entity": entity,
        "entity_code": None,
        "state_code": "AA",
        "population": 100,
        "stage": stage,
        "account": account,
        "amount": None if amount is None else Decimal(str(amount)),
        "fiscal_year": year,
    } | overrides


def make_execution_rows(entity, account, committed, paid, **overrides) -> list[dict]:
    """Build an account's committed and paid rows, omitting any stage whose amount is None."""
    amounts_by_stage = {COMMITTED: committed, PAID: paid}
    return [
        make_expense(entity, account, stage, amount, **overrides)
        for stage, amount in amounts_by_stage.items()
        if amount is not None
    ]


def make_filing_rows(
    filing_id: int, day_offset: int, lines: Iterable[dict], delay=timedelta(hours=1)
) -> list[dict]:
    """Build the ``late_filings`` rows for a filing dated ``day_offset`` days after 2026-01-01."""
    filed_at = datetime(2026, 1, 1) + timedelta(days=day_offset)
    metadata = {
        "filing_id": filing_id,
        "filed_at": filed_at,
        "received_at": filed_at + delay,
    }
    return [
        metadata | {"line_no": line_no} | line
        for line_no, line in enumerate(lines, start=1)
    ]


def report(
    *records: str, header: str = CSV_HEADER, year: int = 2024, end: str = "\n"
) -> bytes:
    """Build a Latin-1 CSV report with a preamble, header and records."""
    lines = [f"Exercício: {year}", "Escopo: teste", "Tabela: teste", header, *records]
    return "".join(line + end for line in lines).encode("latin-1")


def make_csv_record(
    entity="Alfa", account="10 - Saúde", stage=PAID, amount="1,00"
) -> str:
    """Build a CSV record matching ``CSV_HEADER``."""
    return f"{entity};AA;1.000;{stage};{account};{amount}"


def make_zip_archive(
    *members: tuple[str, bytes], method: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", method) as archive:
        for name, data in members:
            archive.writestr(zipfile.ZipInfo(name), data, method)
    return buffer.getvalue()


def make_file_row(path: str, content: bytes, year: int = 2025) -> dict:
    """Build a ``report_archives`` or ``report_files`` row."""
    return {
        "file_path": path,
        "modified_at": datetime(year, 6, 1),
        "file_bytes": content,
    }


def make_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_dataframe(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_ledger(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return clean_ledger(make_dataframe(spark, "expenses", rows))


def write_input_tables(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(root: Path, files: Iterable[dict]) -> str:
    """Write each row's ``file_bytes`` to its ``file_path`` under ``root``."""
    for file in files:
        path = root / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["file_bytes"])
    return str(root)


def count_rows_written(root: Path, job: Callable[[], object]) -> int:
    """Run ``job`` and count the rows in the Parquet files it adds under ``root``."""
    existing_files = set(root.rglob("*.parquet"))
    job()
    return sum(
        pq.read_metadata(path).num_rows
        for path in set(root.rglob("*.parquet")) - existing_files
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()
