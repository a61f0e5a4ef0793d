"""DuckDB SQL fragments shared by the query modules."""

from outlay.vocabulary import COMMITTED, PAID, UNPROCESSED

# Account code: the text before the first " - ", trimmed of Unicode whitespace.
CODE = (
    "regexp_replace(split_part(account, ' - ', 1), "
    r"'^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g')"
)
IS_FUNCTION = "regexp_full_match(code, '[0-9]{2}')"
IS_SUBFUNCTION = r"regexp_full_match(code, '[0-9]{2}\.[0-9]{3}')"
IS_REMAINDER = "regexp_full_match(code, 'FU[0-9]{2}')"
IS_MALFORMED = (
    f"(regexp_matches(code, '^[0-9]') AND NOT {IS_FUNCTION} AND NOT {IS_SUBFUNCTION})"
)

IS_PAID = f"stage = '{PAID}'"
IS_EXECUTION = f"stage IN ('{COMMITTED}', '{PAID}')"
IN_YEAR = "fiscal_year = 2024"
IN_YEARS = "fiscal_year BETWEEN 2020 AND 2024"

# Opens a WITH clause with CTEs for the cleaned "ledger" and its "functions" and "subfunctions".
WITH_LEDGER = f"""
WITH coded AS (SELECT *, {CODE} AS code FROM expenses),
labels AS (
    SELECT code AS label_code, account AS function_label
    FROM coded WHERE {IS_FUNCTION} GROUP BY code, account
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY min(fiscal_year) DESC, account DESC) = 1
),
classified AS (
    SELECT *,
        CASE WHEN account IS NULL THEN 'unknown' WHEN {IS_FUNCTION} THEN 'function'
             WHEN {IS_SUBFUNCTION} THEN 'subfunction' ELSE 'aggregate' END AS account_level,
        CASE WHEN {IS_FUNCTION} OR {IS_SUBFUNCTION} THEN left(code, 2) END AS function_code,
        CASE WHEN {IS_SUBFUNCTION} THEN account END AS subfunction_label
    FROM coded
),
ledger AS (
    SELECT classified.*, function_label
    FROM classified LEFT JOIN labels ON function_code = label_code
),
functions AS (SELECT * FROM ledger WHERE account_level = 'function'),
subfunctions AS (SELECT * FROM ledger WHERE account_level = 'subfunction')"""

# Deduplicated lines of the latest filing per entity and year, excluding null entities.
LATEST_FILING_LINES = f"""(
    SELECT DISTINCT *, {CODE} AS code FROM late_filings WHERE entity IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY entity, fiscal_year ORDER BY filed_at DESC, filing_id DESC
    ) = 1
)"""


def sum_amount_sql(condition: str = "true", value: str = "amount") -> str:
    """Build SQL for the exact decimal sum of ``value`` over rows matching ``condition``."""
    return f"(sum({value}) FILTER (WHERE {condition}))::DECIMAL(28,2)"


def rounded_percent_sql(numerator: str, denominator: str, scale: int = 1) -> str:
    """Build SQL for a decimal percentage, rounded half away from zero to ``scale`` places.

    Uses integer arithmetic on cents to keep the rounding exact.
    """
    num_cents = f"(({numerator}) * 100)::HUGEINT"
    denom_cents = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    unscaled_pct = f"({200 * 10**scale} * abs({num_cents}) + abs({denom_cents})) // (2 * abs({denom_cents}))"
    return f"((sign({num_cents}) * sign({denom_cents}) * ({unscaled_pct}))::DECIMAL(30,0) * {10.0**-scale})"


def stage_totals_sql(keys: str, condition: str, source: str = "functions") -> str:
    """Build a subquery of stage totals and paid and unprocessed percentages by ``keys``."""
    return f"""(
        SELECT {keys},
            {sum_amount_sql(f"stage = '{COMMITTED}'")} AS committed,
            {sum_amount_sql(IS_PAID)} AS paid,
            {sum_amount_sql(f"stage = '{UNPROCESSED}'")} AS unprocessed,
            100 * paid::DOUBLE / nullif(committed, 0) AS exact_rate,
            {rounded_percent_sql("paid", "committed")} AS rate,
            {rounded_percent_sql("unprocessed", "committed")} AS stalled
        FROM {source} WHERE {condition} GROUP BY {keys}
    )"""


def per_capita_sql(keys: str, condition: str) -> str:
    """Build a subquery of population, total payments and per capita payments by ``keys``."""
    return f"""(
        SELECT *, (paid * 100)::DOUBLE / nullif(population::DOUBLE * 100, 0) AS per_capita
        FROM (
            SELECT {keys}, max(population) AS population, {sum_amount_sql()} AS paid
            FROM functions WHERE {IS_PAID} AND {condition} GROUP BY {keys}
        )
    )"""


# Payments per report and function, with their rounded share of the total. Excludes null entities.
SHARES = f"""(
    SELECT *, {rounded_percent_sql("paid", "total_paid", 2)} AS share
    FROM (
        SELECT entity, fiscal_year, function_code, function_label, {sum_amount_sql()} AS paid,
            (sum(sum(amount)) OVER (PARTITION BY entity, fiscal_year))::DECIMAL(28,2) AS total_paid
        FROM functions WHERE {IS_PAID} AND entity IS NOT NULL
        GROUP BY entity, fiscal_year, function_code, function_label
    )
)"""

# Report lines with amount and population parsed from text.
PARSED_LINES = f"""(
    SELECT *, {CODE} AS code,
        replace(trim(amount_text, ' '), '.', '') AS amount_digits,
        replace(trim(population_text, ' '), '.', '') AS population_digits,
        CASE WHEN regexp_full_match(amount_digits, '[+-]?[0-9]+(,[0-9]+)?')
             THEN try_cast(replace(amount_digits, ',', '.') AS DECIMAL(18,2)) END AS amount,
        CASE WHEN regexp_full_match(population_digits, '[+-]?[0-9]+')
             THEN try_cast(population_digits AS BIGINT) END AS population
    FROM report_lines
)"""
