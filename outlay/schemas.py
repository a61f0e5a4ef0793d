"""DDL schema strings for the input tables and stored ledgers."""

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"

COLUMN_TYPES = {
    "entity": "string",
    "entity_code": "bigint",
    "state_code": "string",
    "population": "bigint",
    "stage": "string",
    "account": "string",
    "amount": AMOUNT_TYPE,
    "fiscal_year": "int",
    "account_level": "string",
    "function_code": "string",
    "function_label": "string",
    "subfunction_label": "string",
    "filing_id": "bigint",
    "line_no": "int",
    "filed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}


def schema_of(*columns: str) -> str:
    """Return the DDL schema string for the given ledger columns."""
    return ", ".join(f"{column} {COLUMN_TYPES[column]}" for column in columns)


# Composite key identifying an entity's report for a fiscal year.
REPORT_KEY = ("entity", "fiscal_year")

LINE_COLUMNS = ("entity", "state_code", "population", "stage", "account", "amount")
RAW_COLUMNS = (*LINE_COLUMNS, "fiscal_year")
EXPENSE_COLUMNS = ("entity", "entity_code", *RAW_COLUMNS[1:])
HIERARCHY_COLUMNS = (
    "account_level",
    "function_code",
    "function_label",
    "subfunction_label",
)
LEDGER_COLUMNS = (*RAW_COLUMNS, *HIERARCHY_COLUMNS)

EXPENSES_SCHEMA = schema_of(*EXPENSE_COLUMNS)
LEDGER_SCHEMA = schema_of(*EXPENSE_COLUMNS, *HIERARCHY_COLUMNS)
LATE_FILINGS_SCHEMA = schema_of(
    "filing_id", "line_no", "filed_at", "received_at", *EXPENSE_COLUMNS
)
REPORT_ARCHIVES_SCHEMA = (
    "file_path string, modified_at timestamp_ntz, file_bytes binary"
)
REPORT_FILES_SCHEMA = "file_path string, file_bytes binary"
REPORT_LINES_SCHEMA = (
    "line_id bigint, source_file string, fiscal_year int, entity string, state_code string, "
    "population_text string, stage string, account string, amount_text string"
)
VIEW_REQUESTS_SCHEMA = (
    "request_id bigint, focus_entity string, compare_entity string, fiscal_year int, "
    "function_codes array<string>, share_code string, min_committed bigint"
)
