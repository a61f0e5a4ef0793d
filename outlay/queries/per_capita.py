"""Per capita spending reports."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import per_capita as indicators
from outlay.operators import requests
from outlay.queries.defaults import (
    FOCUS,
    YEAR,
    YEARS,
    compute_function_indicator,
    load_cleaned_expenses,
)
from outlay.queries.sql_parts import IN_YEAR, IN_YEARS, WITH_LEDGER, per_capita_sql
from outlay.sources.tables import read_table
from outlay.vocabulary import EDUCATION, HEALTH

_FUNCTIONS = (HEALTH, EDUCATION)
_IS_LISTED = "function_code IN ('10', '12')"
_YEARLY_VALUES = per_capita_sql(
    "entity, fiscal_year, function_label", f"{IN_YEARS} AND {_IS_LISTED}"
)


def per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount paid per capita for health and for education."""
    return compute_function_indicator(
        spark, data_dir, indicators.per_capita, YEAR, _FUNCTIONS
    )


PER_CAPITA_SQL = f"""{WITH_LEDGER}
SELECT * FROM {per_capita_sql("entity, state_code, function_label", f"{IN_YEAR} AND {_IS_LISTED}")}
"""


def per_capita_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly per capita health and education spending using each year's population."""
    group_keys = indicators.BY_YEAR_AND_LABEL
    return compute_function_indicator(
        spark, data_dir, indicators.per_capita, YEARS, _FUNCTIONS, group_keys
    )


PER_CAPITA_BY_YEAR_SQL = f"{WITH_LEDGER} SELECT * FROM {_YEARLY_VALUES}"


def per_capita_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities by per capita spending on health and on education, in ascending order."""
    return compute_function_indicator(
        spark, data_dir, indicators.per_capita_rank, YEAR, _FUNCTIONS
    )


PER_CAPITA_RANK_SQL = f"""{WITH_LEDGER}
SELECT function_label, entity, per_capita,
    row_number() OVER (PARTITION BY function_label ORDER BY per_capita, entity) AS position,
    count(*) OVER (PARTITION BY function_label) AS entity_count
FROM {per_capita_sql("entity, function_label", f"{IN_YEAR} AND {_IS_LISTED}")}
"""


def requested_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus entity's rank in each selected function for every dashboard request."""
    return requests.compute_requested_positions(
        load_cleaned_expenses(spark, data_dir),
        read_table(spark, data_dir, "view_requests"),
    )


REQUESTED_POSITIONS_SQL = f"""{WITH_LEDGER},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY fiscal_year, function_code ORDER BY per_capita, entity
    ) AS position
    FROM {per_capita_sql("entity, fiscal_year, function_code", "true")}
),
sizes AS (SELECT fiscal_year, function_code, count(*) AS size FROM ranked GROUP BY ALL),
asked AS (
    SELECT DISTINCT request_id, focus_entity AS entity, fiscal_year,
        unnest(function_codes) AS function_code
    FROM view_requests
)
SELECT request_id, function_code, per_capita, position, coalesce(size, 0) AS entity_count
FROM asked
LEFT JOIN ranked USING (entity, fiscal_year, function_code)
LEFT JOIN sizes USING (fiscal_year, function_code)
WHERE function_code IS NOT NULL
"""


def peer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peer mean of per capita spending by function, by year, by both and overall."""
    return indicators.compute_per_capita_means(
        load_cleaned_expenses(spark, data_dir), YEARS
    )


PEER_MEAN_SQL = f"""{WITH_LEDGER}
SELECT CASE grouping(function_code, fiscal_year)
           WHEN 0 THEN 'function_year' WHEN 1 THEN 'function' WHEN 2 THEN 'year' ELSE 'overall'
       END AS grain,
    function_code, fiscal_year, count(per_capita) AS value_count, avg(per_capita) AS mean_per_capita
FROM {per_capita_sql("entity, fiscal_year, function_code", IN_YEARS)}
GROUP BY CUBE (function_code, fiscal_year)
"""


def per_capita_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly per capita health and education spending for the focus entity and the peer mean."""
    return compute_function_indicator(
        spark, data_dir, indicators.per_capita_series, YEARS, _FUNCTIONS, FOCUS
    )


PER_CAPITA_SERIES_SQL = f"""{WITH_LEDGER},
yearly AS {_YEARLY_VALUES}
SELECT 'peer_mean' AS series, function_label, fiscal_year, avg(per_capita) AS per_capita
FROM yearly GROUP BY function_label, fiscal_year
UNION ALL
SELECT 'focus', function_label, fiscal_year, per_capita FROM yearly WHERE entity = '{FOCUS}'
"""


def per_capita_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's yearly percentage difference from the peer mean in health and education."""
    return compute_function_indicator(
        spark, data_dir, indicators.per_capita_gap, YEARS, _FUNCTIONS
    )


PER_CAPITA_GAP_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year, function_label, per_capita,
    avg(per_capita) OVER (PARTITION BY fiscal_year, function_label) AS peer_per_capita,
    100 * (per_capita - peer_per_capita) / nullif(peer_per_capita, 0) AS gap_pct
FROM {_YEARLY_VALUES} QUALIFY entity IS NOT NULL
"""


def per_capita_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear trend in per capita spending per entity and function, and the mean peer slope."""
    return indicators.per_capita_trend(load_cleaned_expenses(spark, data_dir), YEARS)


PER_CAPITA_TREND_SQL = f"""{WITH_LEDGER},
slopes AS (
    SELECT entity, function_code, count(per_capita) AS year_count,
        regr_slope(per_capita, fiscal_year) AS slope
    FROM {per_capita_sql("entity, fiscal_year, function_code", f"{IN_YEARS} AND entity IS NOT NULL")}
    GROUP BY entity, function_code HAVING year_count >= 3
)
SELECT *, avg(slope) OVER (PARTITION BY function_code) AS peer_slope FROM slopes
"""


def approx_per_capita_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper quantiles of per capita spending by year and function."""
    return indicators.compute_per_capita_quantiles(
        load_cleaned_expenses(spark, data_dir)
    )
