"""Data quality queries for report completeness and consistency."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import audits, coverage, filings, identity, matching
from outlay.queries.defaults import OPEN_YEAR, YEAR, YEARS, load_cleaned_expenses
from outlay.queries.sql_parts import (
    IN_YEAR,
    IN_YEARS,
    IS_FUNCTION,
    IS_PAID,
    IS_REMAINDER,
    IS_SUBFUNCTION,
    LATEST_FILING_LINES,
    WITH_LEDGER,
    sum_amount_sql,
    rounded_percent_sql,
)
from outlay.sources.tables import read_table
from outlay.vocabulary import FUNCTIONS_TOTAL, INTRA_BUDGET_TOTAL


def completeness_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of known entities that reported in each year."""
    return coverage.completeness_by_year(read_table(spark, data_dir, "expenses"))


COMPLETENESS_BY_YEAR_SQL = f"""
SELECT *, {rounded_percent_sql("reported_entities", "expected_entities")}::DOUBLE AS completeness_pct
FROM (
    SELECT fiscal_year, count(DISTINCT entity) AS reported_entities,
        (SELECT count(DISTINCT entity) FROM expenses) AS expected_entities
    FROM expenses GROUP BY fiscal_year
)
"""


def missing_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entities that appear in any year but have no report for the open year."""
    return coverage.missing_entities(read_table(spark, data_dir, "expenses"), OPEN_YEAR)


MISSING_ENTITIES_SQL = """
SELECT DISTINCT entity, state_code FROM expenses seen
WHERE NOT EXISTS (SELECT * FROM expenses WHERE entity = seen.entity AND fiscal_year = 2025)
"""


def partial_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest year-over-year growth for entities present in both years.

    Also returns naive growth across all entities, which is misleading for an incomplete year.
    """
    return coverage.partial_year_comparison(load_cleaned_expenses(spark, data_dir))


PARTIAL_YEAR_COMPARISON_SQL = f"""{WITH_LEDGER},
aged AS (SELECT *, (SELECT max(fiscal_year) FROM expenses) - fiscal_year AS age FROM functions),
pairs AS (
    SELECT entity, function_code, {sum_amount_sql("age = 1")} AS earlier, {sum_amount_sql("age = 0")} AS later
    FROM aged WHERE {IS_PAID} AND entity IS NOT NULL AND age <= 1 GROUP BY entity, function_code
)
SELECT function_code, count(earlier + later) AS panel_entities,
    {sum_amount_sql("later IS NOT NULL", "earlier")} AS previous_paid,
    {sum_amount_sql("earlier IS NOT NULL", "later")} AS latest_paid,
    100 * (latest_paid - previous_paid)::DOUBLE / nullif(previous_paid, 0) AS panel_growth_pct,
    100 * (sum(later) - sum(earlier))::DOUBLE / nullif(sum(earlier), 0) AS naive_growth_pct
FROM pairs GROUP BY function_code
"""


def intra_budget_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each entity's payments into intra-budget (between its own agencies) and other."""
    return audits.intra_budget_split(read_table(spark, data_dir, "expenses"), YEAR)


INTRA_BUDGET_SPLIT_SQL = f"""
SELECT entity, account, {sum_amount_sql()} AS paid FROM expenses
WHERE {IN_YEAR} AND {IS_PAID} AND entity IS NOT NULL
    AND account IN ('{INTRA_BUDGET_TOTAL}', '{FUNCTIONS_TOTAL}')
GROUP BY entity, account
"""


def intra_budget_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intra-budget payments as a percentage of other payments per entity and year."""
    return audits.intra_budget_weight(read_table(spark, data_dir, "expenses"), YEARS)


INTRA_BUDGET_WEIGHT_SQL = f"""
SELECT entity, fiscal_year,
    {sum_amount_sql(f"account = '{INTRA_BUDGET_TOTAL}'")} AS intra_paid,
    {sum_amount_sql(f"account = '{FUNCTIONS_TOTAL}'")} AS other_paid,
    {rounded_percent_sql("intra_paid", "other_paid")}::DOUBLE AS intra_pct
FROM expenses
WHERE {IN_YEARS} AND {IS_PAID} AND entity IS NOT NULL
    AND account IN ('{INTRA_BUDGET_TOTAL}', '{FUNCTIONS_TOTAL}')
GROUP BY entity, fiscal_year
"""


def top_intra_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 entities by intra-budget payments."""
    return audits.top_intra_budget(read_table(spark, data_dir, "expenses"), YEAR)


TOP_INTRA_BUDGET_SQL = f"""
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, entity))::INT AS position,
    entity, fiscal_year, stage, {sum_amount_sql()} AS paid
FROM expenses WHERE {IN_YEAR} AND {IS_PAID} AND account = '{INTRA_BUDGET_TOTAL}'
GROUP BY entity, fiscal_year, stage QUALIFY position <= 10
"""


def double_counting_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit double counting across account levels and check function sums against report totals."""
    return audits.double_counting_audit(load_cleaned_expenses(spark, data_dir))


DOUBLE_COUNTING_AUDIT_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year, stage,
    coalesce({sum_amount_sql(f"account = '{FUNCTIONS_TOTAL}'")}, 0) AS reported_total,
    coalesce({sum_amount_sql(f"account = '{INTRA_BUDGET_TOTAL}'")}, 0) AS intra_total,
    coalesce({sum_amount_sql(IS_FUNCTION)}, 0) AS function_sum,
    coalesce({sum_amount_sql(IS_SUBFUNCTION)}, 0) AS subfunction_sum,
    coalesce({sum_amount_sql(IS_REMAINDER)}, 0) AS remainder_sum,
    (coalesce(sum(amount), 0) - reported_total - intra_total - function_sum - subfunction_sum
        - remainder_sum)::DECIMAL(28,2) AS other_sum,
    function_sum = reported_total AS balanced
FROM ledger WHERE entity IS NOT NULL AND stage IS NOT NULL GROUP BY entity, fiscal_year, stage
"""


def hierarchy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions whose amount differs from the sum of their subfunctions and remainder."""
    return audits.hierarchy_reconciliation(load_cleaned_expenses(spark, data_dir))


HIERARCHY_RECONCILIATION_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year, stage, left(replace(code, 'FU', ''), 2) AS function_code,
    coalesce({sum_amount_sql(IS_FUNCTION)}, 0) AS function_amount,
    coalesce({sum_amount_sql(f"NOT {IS_FUNCTION}")}, 0) AS detail_amount,
    (function_amount - detail_amount)::DECIMAL(28,2) AS difference,
    CASE count(*) FILTER (WHERE {IS_FUNCTION})
        WHEN 0 THEN 'no_function' WHEN count(*) THEN 'no_detail' ELSE 'mismatch' END AS problem
FROM coded
WHERE entity IS NOT NULL AND stage IS NOT NULL
    AND ({IS_FUNCTION} OR {IS_SUBFUNCTION} OR {IS_REMAINDER})
GROUP BY 1, 2, 3, 4 HAVING difference != 0
"""


def repeated_ledger_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ledger keys and the amount that exact duplicates add to the totals."""
    return audits.duplicate_ledger_keys(read_table(spark, data_dir, "expenses"))


REPEATED_LEDGER_KEYS_SQL = f"""
SELECT entity, fiscal_year, stage, account, count(*) AS row_count,
    count(DISTINCT amount) AS distinct_amounts, {sum_amount_sql()} AS amount_sum,
    (sum(amount) - sum(DISTINCT amount))::DECIMAL(28,2) AS repeated_amount
FROM expenses GROUP BY entity, fiscal_year, stage, account HAVING count(*) > 1
"""


def malformed_account_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intended account for each label excluded from totals by a malformed code."""
    return matching.match_malformed_accounts(read_table(spark, data_dir, "expenses"))


def population_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing, non-positive or conflicting populations and compute year-over-year change."""
    return audits.population_audit(read_table(spark, data_dir, "expenses"))


POPULATION_AUDIT_SQL = """
WITH reports AS (
    SELECT entity, fiscal_year, min(population) AS least_population, max(population) AS population
    FROM expenses WHERE entity IS NOT NULL GROUP BY entity, fiscal_year
)
SELECT r.*,
    CASE WHEN r.population IS NULL THEN 'missing' WHEN r.population <= 0 THEN 'not_positive'
         WHEN r.population != r.least_population THEN 'conflicting' ELSE 'ok' END AS status,
    100 * (r.population::DOUBLE - p.population) / nullif(p.population, 0) AS change_pct
FROM reports r LEFT JOIN reports p ON p.entity = r.entity AND p.fiscal_year = r.fiscal_year - 1
"""


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return function amounts added, removed or changed by each report's latest restatement."""
    return filings.restatement_impact(
        read_table(spark, data_dir, "expenses"),
        read_table(spark, data_dir, "late_filings"),
    )


RESTATEMENT_IMPACT_SQL = f"""{WITH_LEDGER},
newest AS {LATEST_FILING_LINES},
stored AS (
    SELECT entity, fiscal_year, code, stage, {sum_amount_sql()} AS old_amount
    FROM coded SEMI JOIN newest USING (entity, fiscal_year)
    WHERE {IS_FUNCTION} AND stage IS NOT NULL GROUP BY 1, 2, 3, 4
),
refiled AS (
    SELECT entity, fiscal_year, code, stage, {sum_amount_sql()} AS new_amount
    FROM newest SEMI JOIN expenses USING (entity, fiscal_year)
    WHERE {IS_FUNCTION} AND stage IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT entity, fiscal_year, code AS function_code, stage, old_amount, new_amount,
    (coalesce(new_amount, 0) - coalesce(old_amount, 0))::DECIMAL(28,2) AS difference,
    CASE WHEN old_amount IS NULL THEN 'added' WHEN new_amount IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind
FROM stored FULL JOIN refiled USING (entity, fiscal_year, code, stage)
WHERE old_amount IS DISTINCT FROM new_amount
"""


def entity_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entity name to its current name across renames and code changes."""
    return identity.resolve_entity_identities(read_table(spark, data_dir, "expenses"))


ENTITY_IDENTITY_SQL = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT entity, entity_code, fiscal_year FROM expenses WHERE entity IS NOT NULL
),
links AS (
    SELECT DISTINCT a.entity AS one, b.entity AS other FROM seen a JOIN seen b USING (entity_code)
),
reached(origin, name) AS (
    SELECT entity, entity FROM seen
    UNION SELECT origin, other FROM reached JOIN links ON one = name
)
SELECT origin AS entity, first(name ORDER BY fiscal_year DESC, name) AS current_name,
    count(DISTINCT name) AS name_count, count(DISTINCT fiscal_year) AS year_count
FROM reached JOIN seen ON seen.entity = name GROUP BY origin
"""
