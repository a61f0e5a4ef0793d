"""Queries for each budget function's share of an entity's payments."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import requests, shares
from outlay.queries.defaults import (
    FOCUS,
    FOCUS_TOWN,
    YEAR,
    YEARS,
    compute_function_indicator,
    load_cleaned_expenses,
)
from outlay.queries.sql_parts import (
    IN_YEAR,
    IN_YEARS,
    IS_FUNCTION,
    IS_PAID,
    IS_SUBFUNCTION,
    SHARES,
    WITH_LEDGER,
    sum_amount_sql,
)
from outlay.sources.tables import read_table
from outlay.vocabulary import ADMINISTRATION, HEALTH


def spend_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each entity's payments by function."""
    return compute_function_indicator(spark, data_dir, shares.spend_composition, YEAR)


SPEND_COMPOSITION_SQL = f"""{WITH_LEDGER}
SELECT entity, function_label, paid, 100 * paid::DOUBLE / nullif(total_paid, 0) AS share_pct
FROM {SHARES} WHERE {IN_YEAR}
"""


def budget_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's administration share of payments and the mean across entities."""
    return shares.budget_share(
        load_cleaned_expenses(spark, data_dir), YEAR, ADMINISTRATION
    )


BUDGET_SHARE_SQL = f"""{WITH_LEDGER}
SELECT entity, total_paid, paid AS function_paid, share::DOUBLE AS share_pct,
    avg(share) OVER () AS mean_share_pct
FROM {SHARES} WHERE {IN_YEAR} AND function_code = '04'
"""


def budget_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the administration share of payments per entity and year."""
    return shares.compute_function_share(
        load_cleaned_expenses(spark, data_dir), YEARS, ADMINISTRATION
    )


BUDGET_SHARE_BY_YEAR_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year, total_paid, paid AS function_paid, share::DOUBLE AS share_pct
FROM {SHARES} WHERE {IN_YEARS} AND function_code = '04'
"""


def adjusted_administration_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the administration share, including management costs booked under other functions."""
    return shares.compute_adjusted_administration_share(
        load_cleaned_expenses(spark, data_dir), YEARS
    )


ADJUSTED_ADMINISTRATION_SHARE_SQL = f"""{WITH_LEDGER}
SELECT entity, fiscal_year,
    coalesce({sum_amount_sql(IS_FUNCTION)}, 0) AS total_paid,
    coalesce({sum_amount_sql("code = '04'")}, 0) AS direct_paid,
    coalesce({sum_amount_sql(f"{IS_SUBFUNCTION} AND code LIKE '%.122' AND code != '04.122'")}, 0)
        AS spread_paid,
    100 * direct_paid::DOUBLE / nullif(total_paid, 0) AS direct_pct,
    100 * (direct_paid + spread_paid)::DOUBLE / nullif(total_paid, 0) AS adjusted_pct
FROM coded WHERE {IS_PAID} AND {IN_YEARS} AND entity IS NOT NULL
GROUP BY entity, fiscal_year HAVING bool_or({IS_FUNCTION})
"""


def share_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the selected function's budget share for each requested pair of entities."""
    return requests.compare_requested_shares(
        load_cleaned_expenses(spark, data_dir),
        read_table(spark, data_dir, "view_requests"),
    )


SHARE_HEAD_TO_HEAD_SQL = f"""{WITH_LEDGER},
shares AS (SELECT entity, fiscal_year, function_code AS share_code, share FROM {SHARES})
SELECT request_id, a.share::DOUBLE AS focus_share_pct, b.share::DOUBLE AS compare_share_pct,
    abs(a.share - b.share)::DOUBLE AS difference_pp,
    CASE sign(a.share - b.share) WHEN 1 THEN 'more' WHEN -1 THEN 'less' ELSE 'same' END AS direction
FROM view_requests r
JOIN shares a
    ON a.entity = focus_entity AND a.fiscal_year = r.fiscal_year AND a.share_code = r.share_code
JOIN shares b
    ON b.entity = compare_entity AND b.fiscal_year = r.fiscal_year AND b.share_code = r.share_code
WHERE a.share IS NOT NULL AND b.share IS NOT NULL
"""


def share_vs_peers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the focus entity's administration share with the peer mean for each year."""
    ledger = load_cleaned_expenses(spark, data_dir)
    return shares.compare_share_to_peers_by_year(
        ledger, YEARS, ADMINISTRATION, FOCUS_TOWN, "contains"
    )


SHARE_VS_PEERS_BY_YEAR_SQL = f"""{WITH_LEDGER}
SELECT fiscal_year, avg(share) FILTER (WHERE contains(entity, '{FOCUS_TOWN}')) AS focus_pct,
    avg(share) AS peer_mean_pct
FROM {SHARES} WHERE {IN_YEARS} AND function_code = '04' GROUP BY fiscal_year
"""


def budget_share_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the focus entity's yearly health share and the yearly peer mean in long format."""
    return shares.build_budget_share_series(
        load_cleaned_expenses(spark, data_dir), YEARS, HEALTH, FOCUS
    )


BUDGET_SHARE_SERIES_SQL = f"""{WITH_LEDGER},
health AS (SELECT * FROM {SHARES} WHERE {IN_YEARS} AND function_code = '10')
SELECT 'peer_mean' AS series, fiscal_year, avg(share) AS share_pct FROM health GROUP BY fiscal_year
UNION ALL
SELECT 'focus', fiscal_year, share::DOUBLE FROM health WHERE entity = '{FOCUS}'
"""


def unpivot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each entity's administration share and the peer mean, keeping gaps as nulls."""
    return shares.build_share_series_per_entity(
        load_cleaned_expenses(spark, data_dir), YEARS, ADMINISTRATION
    )


UNPIVOT_SERIES_SQL = f"""{WITH_LEDGER},
administration AS (SELECT * FROM {SHARES} WHERE {IN_YEARS} AND function_code = '04'),
means AS (SELECT fiscal_year, avg(share) AS mean_share FROM administration GROUP BY fiscal_year),
points AS (
    SELECT entity, unnest((SELECT list(fiscal_year) FROM means)) AS fiscal_year
    FROM (SELECT DISTINCT entity FROM expenses WHERE entity IS NOT NULL)
)
SELECT entity, fiscal_year, 'focus' AS series, share::DOUBLE AS share_pct
FROM points LEFT JOIN administration USING (entity, fiscal_year)
UNION ALL
SELECT entity, fiscal_year, 'peer_mean', mean_share FROM points JOIN means USING (fiscal_year)
"""


def persistent_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find functions whose share stays above or stays below the peer mean in all five years."""
    return shares.persistent_share_gap(load_cleaned_expenses(spark, data_dir), YEARS)


PERSISTENT_SHARE_GAP_SQL = f"""{WITH_LEDGER},
gaps AS (
    SELECT entity, function_code,
        (share * count(*) OVER peers - sum(share) OVER peers)::DOUBLE / count(*) OVER peers AS gap
    FROM {SHARES} WHERE {IN_YEARS} AND share IS NOT NULL
    WINDOW peers AS (PARTITION BY fiscal_year, function_code)
)
SELECT entity, function_code, if(min(gap) > 0, 'above', 'below') AS direction,
    min(gap) AS min_gap_pp, max(gap) AS max_gap_pp, avg(gap) AS mean_gap_pp
FROM gaps GROUP BY entity, function_code HAVING count(*) = 5 AND (min(gap) > 0 OR max(gap) < 0)
"""
