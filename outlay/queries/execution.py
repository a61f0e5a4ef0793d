"""Execution rate reports: paid amounts as a percentage of committed amounts."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import execution, groups
from outlay.plans.selection import Selection
from outlay.queries.defaults import (
    FOCUS_TOWN,
    YEAR,
    YEARS,
    compute_function_indicator,
    load_cleaned_expenses,
)
from outlay.queries.sql_parts import (
    IN_YEAR,
    IN_YEARS,
    IS_EXECUTION,
    IS_PAID,
    WITH_LEDGER,
    sum_amount_sql,
    stage_totals_sql,
)
from outlay.vocabulary import HOUSING

_OF_YEAR = f"{IN_YEAR} AND {IS_EXECUTION}"


def stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed and paid totals per entity and function in long format."""
    return compute_function_indicator(spark, data_dir, execution.stage_totals, YEAR)


STAGE_TOTALS_SQL = f"""{WITH_LEDGER}
SELECT entity, function_label, stage, {sum_amount_sql()} AS amount
FROM functions WHERE {_OF_YEAR} AND entity IS NOT NULL GROUP BY entity, function_label, stage
"""


def execution_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main indicator: paid as a percentage of committed, per entity and function."""
    return compute_function_indicator(spark, data_dir, execution.execution_rates, YEAR)


EXECUTION_RATE_SQL = f"""{WITH_LEDGER}
SELECT entity, state_code, function_label, committed, paid, rate::DOUBLE AS rate_pct
FROM {stage_totals_sql("entity, state_code, function_label", _OF_YEAR)}
"""


def entity_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed and paid totals and the overall execution rate per entity and available year."""
    return execution.entity_overview(load_cleaned_expenses(spark, data_dir), YEARS)


ENTITY_OVERVIEW_SQL = f"""{WITH_LEDGER},
reports AS (
    SELECT entity,
        unnest((SELECT list(DISTINCT fiscal_year) FROM expenses WHERE {IN_YEARS})) AS fiscal_year
    FROM (SELECT DISTINCT entity FROM expenses WHERE entity IS NOT NULL)
),
filled AS (
    SELECT entity, fiscal_year, coalesce(committed, 0) AS committed, coalesce(paid, 0) AS paid
    FROM reports LEFT JOIN {stage_totals_sql("entity, fiscal_year", "true")} USING (entity, fiscal_year)
)
SELECT *, CASE WHEN committed = 0 THEN 0 ELSE 100 * paid::DOUBLE / committed END AS rate_pct,
    committed / 1e9 AS committed_billions, paid / 1e9 AS paid_billions
FROM filled
"""


def subfunction_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return committed and paid totals and the execution rate per entity and subfunction."""
    rates_df = execution.subfunction_execution(
        load_cleaned_expenses(spark, data_dir), YEAR
    )
    return rates_df.drop("fiscal_year")


SUBFUNCTION_EXECUTION_SQL = f"""{WITH_LEDGER}
SELECT entity, subfunction_label, function_label, committed, paid,
    CASE WHEN EXISTS (
            SELECT * FROM subfunctions
            WHERE entity = t.entity AND function_label = t.function_label
                AND {IN_YEAR} AND {IS_PAID}
         ) THEN rate::DOUBLE
         WHEN committed != 0 THEN 0 END AS rate_pct
FROM {stage_totals_sql("entity, subfunction_label, function_label", _OF_YEAR, "subfunctions")} t
WHERE entity IS NOT NULL AND function_label IS NOT NULL
"""


def function_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return housing amounts by entity, subfunction and stage, including function-level totals."""
    return execution.function_drilldown(
        load_cleaned_expenses(spark, data_dir), YEAR, HOUSING
    )


FUNCTION_DRILLDOWN_SQL = f"""{WITH_LEDGER}
SELECT entity, subfunction_label, stage, {sum_amount_sql()} AS amount
FROM ledger WHERE {_OF_YEAR} AND function_code = '16' AND entity IS NOT NULL
GROUP BY entity, subfunction_label, stage
"""


def execution_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and dispersion of execution rates across entities for each function."""
    return compute_function_indicator(
        spark, data_dir, execution.execution_dispersion, YEAR
    )


EXECUTION_DISPERSION_SQL = f"""{WITH_LEDGER}
SELECT function_label, count(exact_rate) AS entity_count, round(avg(exact_rate), 1) AS mean_pct,
    min(rate)::DOUBLE AS min_pct, max(rate)::DOUBLE AS max_pct,
    round(stddev_samp(exact_rate), 1) AS stddev_pct
FROM {stage_totals_sql("entity, function_label", _OF_YEAR)}
GROUP BY function_label HAVING entity_count >= 15
"""


def execution_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly committed and paid totals and execution rates per entity and function."""
    return compute_function_indicator(
        spark, data_dir, execution.execution_by_year, YEARS
    )


EXECUTION_BY_YEAR_SQL = f"""{WITH_LEDGER}
SELECT entity, function_label, fiscal_year, committed, paid, rate::DOUBLE AS rate_pct
FROM {stage_totals_sql("entity, function_label, fiscal_year", f"{IN_YEARS} AND {IS_EXECUTION}")}
WHERE entity IS NOT NULL
"""


def execution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 lowest execution rates across all entities and functions."""
    return execution.worst_execution(load_cleaned_expenses(spark, data_dir), YEAR)


EXECUTION_RANKING_SQL = f"""{WITH_LEDGER}
SELECT (row_number() OVER (ORDER BY rate, entity, function_label))::INT AS position,
    entity, function_label, committed, paid, rate::DOUBLE AS rate_pct
FROM {stage_totals_sql("entity, function_label", _OF_YEAR)}
WHERE rate IS NOT NULL QUALIFY position <= 15
"""


def execution_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's execution rate per function with the mean across all entities."""
    return compute_function_indicator(
        spark, data_dir, execution.execution_vs_peers, YEAR
    )


EXECUTION_VS_PEERS_SQL = f"""{WITH_LEDGER}
SELECT entity, function_label, rate::DOUBLE AS rate_pct,
    avg(rate) OVER (PARTITION BY function_label) AS peer_mean_pct,
    rate_pct - peer_mean_pct AS difference_pp
FROM {stage_totals_sql("entity, function_label", _OF_YEAR)}
WHERE rate IS NOT NULL QUALIFY entity IS NOT NULL
"""


def execution_vs_peers_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all functions by how far the focus entity's execution rate falls below the peer mean."""
    ledger = load_cleaned_expenses(spark, data_dir)
    return execution.focus_lag_ranking(ledger, YEAR, FOCUS_TOWN, "contains")


EXECUTION_VS_PEERS_ALL_SQL = f"""{WITH_LEDGER},
rates AS {stage_totals_sql("entity, state_code, function_label", _OF_YEAR)},
compared AS (
    SELECT function_label, entity, state_code, rate::DOUBLE AS rate_pct, peer_mean_pct,
        rate_pct - peer_mean_pct AS difference_pp
    FROM (SELECT function_label, avg(rate) AS peer_mean_pct FROM rates GROUP BY function_label)
    LEFT JOIN (SELECT * FROM rates WHERE contains(entity, '{FOCUS_TOWN}')) USING (function_label)
)
SELECT (row_number() OVER (ORDER BY round(difference_pp, 9), function_label, entity, state_code))
    ::INT AS position, *
FROM compared
"""


def relative_execution_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's execution index (peer mean = 100) for the five monitored functions."""
    ledger = load_cleaned_expenses(spark, data_dir)
    return execution.relative_execution_index(ledger, YEAR, Selection.watched_functions)


RELATIVE_EXECUTION_INDEX_SQL = f"""{WITH_LEDGER},
rates AS {stage_totals_sql("entity, function_code", _OF_YEAR)},
means AS (SELECT function_code, avg(exact_rate) AS mean_rate FROM rates GROUP BY function_code),
axes AS (
    SELECT entity, unnest(['16', '06', '14', '15', '12']) AS function_code,
        unnest([1, 2, 3, 4, 5]) AS list_position
    FROM (SELECT DISTINCT entity FROM expenses WHERE entity IS NOT NULL)
)
SELECT entity, function_code, list_position,
    100 * coalesce(exact_rate, 0) / nullif(coalesce(mean_rate, 1), 0) AS entity_index,
    100::DOUBLE AS peer_index
FROM axes LEFT JOIN rates USING (entity, function_code) LEFT JOIN means USING (function_code)
"""


def execution_index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relative execution index in long format, with two radar chart series per entity."""
    ledger = load_cleaned_expenses(spark, data_dir)
    return execution.execution_index_series(ledger, YEAR, Selection.watched_functions)


EXECUTION_INDEX_SERIES_SQL = f"""
SELECT entity, function_code, list_position, unnest(['focus', 'peer_mean']) AS series,
    unnest([entity_index, peer_index]) AS execution_index
FROM ({RELATIVE_EXECUTION_INDEX_SQL})
"""


def execution_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year execution rate volatility per entity and function."""
    return execution.execution_volatility(load_cleaned_expenses(spark, data_dir), YEARS)


EXECUTION_VOLATILITY_SQL = f"""{WITH_LEDGER},
rates AS {stage_totals_sql("entity, function_code, fiscal_year", f"{IN_YEARS} AND entity IS NOT NULL")}
SELECT r.entity, r.function_code, count(r.rate) AS year_count,
    min(r.rate)::DOUBLE AS min_pct, max(r.rate)::DOUBLE AS max_pct,
    max(abs(r.rate - p.rate))::DOUBLE AS largest_swing_pp,
    avg(abs(r.rate - p.rate)) AS mean_swing_pp
FROM rates r LEFT JOIN rates p
    ON p.entity = r.entity AND p.function_code = r.function_code
    AND p.fiscal_year = r.fiscal_year - 1
GROUP BY r.entity, r.function_code HAVING year_count >= 2
"""


def execution_vs_group_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's execution rates with the means for its state and its population band."""
    return groups.execution_vs_group_peers(load_cleaned_expenses(spark, data_dir), YEAR)


EXECUTION_VS_GROUP_PEERS_SQL = f"""{WITH_LEDGER},
states AS (
    SELECT entity, state_code FROM expenses WHERE {IN_YEAR} GROUP BY entity, state_code
    QUALIFY row_number() OVER (PARTITION BY entity ORDER BY count(state_code) DESC, state_code) = 1
),
memberships AS (
    SELECT entity, 'state' AS group_kind, state_code AS peer_group FROM states
    UNION ALL
    SELECT entity, 'population',
        CASE WHEN max(population) >= 1000000 THEN 'from_1m'
             WHEN max(population) >= 100000 THEN '100k_to_1m'
             WHEN max(population) >= 10000 THEN '10k_to_100k'
             WHEN max(population) > 0 THEN 'under_10k' END
    FROM expenses WHERE {IN_YEAR} GROUP BY entity
)
SELECT entity, function_code, group_kind, peer_group, rate::DOUBLE AS rate_pct,
    CASE WHEN peer_group IS NOT NULL THEN count(*) OVER peers END AS peer_count,
    CASE WHEN peer_group IS NOT NULL THEN avg(rate) OVER peers END AS peer_mean_pct,
    rate_pct - peer_mean_pct AS difference_pp
FROM {stage_totals_sql("entity, function_code", IN_YEAR)} JOIN memberships USING (entity)
WHERE rate IS NOT NULL
WINDOW peers AS (PARTITION BY function_code, group_kind, peer_group)
"""
