"""Ledger catalog reports: account hierarchy, entity names, dimension values and row counts."""

from pyspark.sql import DataFrame, SparkSession

from outlay.functions.names import entity_tag
from outlay.operators import catalog, ledger, requests
from outlay.queries.defaults import FOCUS_TOWN, YEARS, load_cleaned_expenses
from outlay.queries.sql_parts import IN_YEARS, IS_EXECUTION, WITH_LEDGER
from outlay.schemas import RAW_COLUMNS
from outlay.sources.tables import read_table
from outlay.vocabulary import (
    COMMITTED,
    EDUCATION,
    FUNCTION,
    HEALTH,
    HOUSING,
    PAID,
    SUBFUNCTION,
)


def classify_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each account as function, subfunction, aggregate or unknown, and count its rows."""
    return catalog.account_catalog(read_table(spark, data_dir, "expenses"))


CLASSIFY_ACCOUNTS_SQL = f"""{WITH_LEDGER}
SELECT account, account_level, function_code, subfunction_label, count(*) AS row_count
FROM ledger GROUP BY ALL
"""


def function_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses enriched with account level, parent function label and subfunction label."""
    return load_cleaned_expenses(spark, data_dir)


FUNCTION_CASCADE_SQL = f"""{WITH_LEDGER}
SELECT * EXCLUDE (code, subfunction_label), subfunction_label FROM ledger
"""


def slice_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus entity's committed and paid rows for health, education and housing."""
    filtered_df = ledger.filter_ledger(
        load_cleaned_expenses(spark, data_dir),
        years=YEARS,
        stages=[COMMITTED, PAID],
        levels=[FUNCTION, SUBFUNCTION],
        functions=[HEALTH, EDUCATION, HOUSING],
        entity=FOCUS_TOWN,
        match="contains",
    )
    return filtered_df.select(*RAW_COLUMNS, "account_level", "function_code")


SLICE_LEDGER_SQL = f"""{WITH_LEDGER}
SELECT entity, state_code, population, stage, account, amount, fiscal_year, account_level,
    function_code
FROM ledger
WHERE function_code IN ('10', '12', '16') AND {IN_YEARS} AND {IS_EXECUTION}
    AND contains(entity, '{FOCUS_TOWN}')
"""


def tag_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag entities as focus, comparison or other, by the latest request and separately by town name."""
    tagged_df = requests.tag_latest_comparison(
        read_table(spark, data_dir, "expenses"),
        read_table(spark, data_dir, "view_requests"),
    )
    return tagged_df.withColumn("name_tag", entity_tag(FOCUS_TOWN, match="contains"))


TAG_ENTITIES_SQL = f"""
WITH selection AS (
    SELECT * FROM view_requests WHERE compare_entity IS NOT NULL ORDER BY request_id DESC LIMIT 1
)
SELECT DISTINCT entity,
    CASE entity WHEN (SELECT focus_entity FROM selection) THEN 'focus'
                WHEN (SELECT compare_entity FROM selection) THEN 'comparison'
                ELSE 'other' END AS tag,
    CASE WHEN contains(entity, '{FOCUS_TOWN}') THEN 'focus' ELSE 'other' END AS name_tag
FROM expenses
"""


def short_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the short display names for each entity."""
    return catalog.display_names(read_table(spark, data_dir, "expenses"))


SHORT_NAMES_SQL = """
SELECT DISTINCT entity, replace(entity, 'Prefeitura Municipal de ', '') AS plain_name,
    replace(plain_name, ' - ', '/') AS short_name
FROM expenses WHERE entity IS NOT NULL
"""


def dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct years, entities, functions and stages used as filter options."""
    return catalog.dimension_values(load_cleaned_expenses(spark, data_dir), YEARS)


DIMENSION_VALUES_SQL = f"""{WITH_LEDGER},
choices AS (
    SELECT 'year' AS dimension, fiscal_year::VARCHAR AS value FROM ledger WHERE {IN_YEARS}
    UNION SELECT 'entity', entity FROM ledger
    UNION SELECT 'stage', stage FROM ledger
    UNION SELECT 'function', function_label FROM labels
)
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY value) AS position, value
FROM choices
"""


def hierarchy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (subfunction, function) pairs."""
    return catalog.hierarchy_pairs(load_cleaned_expenses(spark, data_dir))


HIERARCHY_PAIRS_SQL = f"""{WITH_LEDGER}
SELECT DISTINCT subfunction_label, function_label FROM subfunctions
"""


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ledger's rows and distinct fiscal years."""
    return catalog.ledger_summary(read_table(spark, data_dir, "expenses"))


LEDGER_SUMMARY_SQL = """
SELECT count(*) AS row_count, count(DISTINCT fiscal_year) AS year_count FROM expenses
"""


def default_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default years for load validation and for the dashboard."""
    return catalog.default_years(read_table(spark, data_dir, "expenses"), YEARS)


DEFAULT_YEARS_SQL = f"""
SELECT max(fiscal_year) - 1 AS check_year,
    max(fiscal_year) FILTER (WHERE {IN_YEARS}) AS dashboard_year
FROM expenses
"""


def aggregate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the aggregate-level accounts, which are excluded from function totals."""
    return catalog.aggregate_accounts(load_cleaned_expenses(spark, data_dir))


AGGREGATE_ACCOUNTS_SQL = f"""{WITH_LEDGER}
SELECT account, count(*) OVER () AS account_count
FROM ledger WHERE account_level = 'aggregate' GROUP BY account
"""


def function_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each function's label variants across years and flag the canonical label."""
    return catalog.function_label_history(load_cleaned_expenses(spark, data_dir))


FUNCTION_LABEL_HISTORY_SQL = f"""{WITH_LEDGER}
SELECT account, function_code, min(fiscal_year) AS first_year, max(fiscal_year) AS last_year,
    count(DISTINCT entity) AS entity_count, bool_and(account = function_label) AS adopted
FROM functions GROUP BY account, function_code
"""


def approx_ledger_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and estimate distinct entities and accounts by year and state, year, and overall."""
    return catalog.approximate_profile(read_table(spark, data_dir, "expenses"))
