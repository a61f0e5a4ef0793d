"""Queries for spending at the subfunction level."""

from pyspark.sql import DataFrame, SparkSession

from outlay.operators import subfunctions
from outlay.queries.defaults import YEAR, load_cleaned_expenses
from outlay.queries.sql_parts import IN_YEAR, IS_PAID, WITH_LEDGER, sum_amount_sql
from outlay.vocabulary import COMMITTED


def hierarchy_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each entity's spending hierarchy, with each node's share of its parent."""
    return subfunctions.build_spending_hierarchy(
        load_cleaned_expenses(spark, data_dir), YEAR
    )


HIERARCHY_COMPOSITION_SQL = f"""{WITH_LEDGER},
leaves AS (
    SELECT entity, function_label, subfunction_label, {sum_amount_sql()} AS paid
    FROM subfunctions WHERE {IN_YEAR} AND {IS_PAID} AND entity IS NOT NULL
    GROUP BY 1, 2, 3 HAVING sum(amount) > 0
),
branches AS (SELECT entity, function_label, {sum_amount_sql(value="paid")} AS paid FROM leaves GROUP BY 1, 2)
SELECT entity, 'subfunction' AS node_level, function_label, subfunction_label, paid,
    100 * paid::DOUBLE / sum(paid) OVER (PARTITION BY entity, function_label) AS parent_pct
FROM leaves
UNION ALL
SELECT entity, 'function', function_label, NULL, paid,
    100 * paid::DOUBLE / sum(paid) OVER (PARTITION BY entity)
FROM branches
UNION ALL
SELECT entity, 'root', NULL, NULL, {sum_amount_sql(value="paid")}, NULL FROM leaves GROUP BY entity
"""


def subfunction_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest subfunction's share of commitments per entity and function."""
    return subfunctions.compute_subfunction_concentration(
        load_cleaned_expenses(spark, data_dir), YEAR
    )


SUBFUNCTION_CONCENTRATION_SQL = f"""{WITH_LEDGER},
parts AS (
    SELECT entity, function_code, code, sum(amount) AS part
    FROM subfunctions WHERE {IN_YEAR} AND stage = '{COMMITTED}' AND entity IS NOT NULL
    GROUP BY 1, 2, 3 HAVING part > 0
)
SELECT entity, function_code, count(*) AS subfunction_count, {sum_amount_sql(value="part")} AS committed,
    first(code ORDER BY part DESC, code) AS top_code, 100 * max(part)::DOUBLE / committed AS top_pct
FROM parts GROUP BY entity, function_code
"""


def shared_subfunctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly payments for subfunctions that appear under multiple functions."""
    return subfunctions.aggregate_shared_subfunctions(
        load_cleaned_expenses(spark, data_dir)
    )


SHARED_SUBFUNCTIONS_SQL = f"""{WITH_LEDGER}
SELECT fiscal_year, right(code, 3) AS subfunction_code,
    count(DISTINCT function_code) AS function_count, count(DISTINCT entity) AS entity_count,
    {sum_amount_sql()} AS paid,
    100 * paid::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY fiscal_year), 0) AS share_pct
FROM subfunctions WHERE {IS_PAID} GROUP BY 1, 2 QUALIFY function_count >= 2
"""
