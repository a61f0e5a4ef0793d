"""Build the cleaned ledger from raw report rows, and filter and aggregate it."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.accounts import account_level, function_code
from outlay.functions.names import Match, matches_entity
from outlay.functions.ratios import total
from outlay.schemas import HIERARCHY_COLUMNS
from outlay.vocabulary import (
    COMMITTED,
    FUNCTION,
    PAID,
    SUBFUNCTION,
    UNPROCESSED,
    VERIFIED,
    VERIFIED_UNPAID,
)

# A filter accepts one value, several values, or None for no restriction.
Years = int | Iterable[int] | None
Texts = str | Iterable[str] | None

MEASURE_STAGES = {
    "committed": COMMITTED,
    "verified": VERIFIED,
    "paid": PAID,
    "unprocessed": UNPROCESSED,
    "processed": VERIFIED_UNPAID,
}


def classify_accounts(raw: DataFrame) -> DataFrame:
    """Add the account level, function code and subfunction label derived from ``account``."""
    classified = raw.withColumns(
        {"account_level": account_level(), "function_code": function_code()}
    )
    label = F.expr(f"if(account_level = '{SUBFUNCTION}', account, NULL)")
    return classified.withColumn("subfunction_label", label)


def aggregate_by_account(ledger: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per distinct ``account``, with the given aggregates.

    The account is wrapped in an aggregate expression to block predicate pushdown. Otherwise Spark
    would evaluate downstream pattern filters once per input row instead of once per account.
    """
    account = F.expr("if(count(*) > 0, account, NULL) AS account")
    return (
        ledger.groupBy(F.expr("account AS _key")).agg(account, *aggregates).drop("_key")
    )


def function_labels(ledger: DataFrame) -> DataFrame:
    """Build the lookup from ``function_code`` to ``function_label`` (at most 100 rows).

    Each function uses one label for all years, so that a rename does not split its time series.
    The most recently introduced label is used, with ties broken by label in descending order.
    """
    return (
        aggregate_by_account(ledger, F.expr("min(fiscal_year) AS first_year"))
        .filter(account_level() == FUNCTION)
        .groupBy(function_code().alias("function_code"))
        .agg(F.expr("max_by(account, struct(first_year, account)) AS function_label"))
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Build the cleaned ledger by adding the spending hierarchy columns to every raw row.

    Spark prunes the label join from plans that never read the label.
    """
    labelled = classify_accounts(raw).join(
        F.broadcast(function_labels(raw)), "function_code", "left"
    )
    return labelled.selectExpr(
        *(f"`{name}`" for name in (*raw.columns, *HIERARCHY_COLUMNS))
    )


def run_with_deferred_labels(
    raw: DataFrame, indicator: Callable[..., DataFrame], *args
) -> DataFrame:
    """Compute ``indicator(clean_ledger(raw), *args)``, joining labels to the result only.

    The indicator receives codes in place of labels, so it must use only function-level rows. It
    may group by label but must not sort by it.
    """
    ledger = classify_accounts(raw).withColumn("function_label", F.col("function_code"))
    result = indicator(ledger, *args)
    unlabelled = result.withColumnRenamed("function_label", "function_code")
    labelled = unlabelled.join(
        F.broadcast(function_labels(raw)), "function_code", "left"
    )
    return labelled.select(*result.columns)


def filter_ledger(
    ledger: DataFrame,
    *,
    years: Years = None,
    stages: Texts = None,
    accounts: Texts = None,
    levels: Texts = None,
    functions: Texts = None,
    entity: str | None = None,
    match: Match = "exact",
) -> DataFrame:
    """Return the rows that match all given filters. An empty collection matches no rows."""
    if entity is not None:
        ledger = ledger.filter(matches_entity(entity, match))
    filters = {
        "fiscal_year": years,
        "stage": stages,
        "account": accounts,
        "account_level": levels,
        "function_code": functions,
    }
    for column, allowed in filters.items():
        if allowed is not None:
            values = [allowed] if isinstance(allowed, (int, str)) else list(allowed)
            ledger = ledger.filter(F.col(column).isin(values))
    return ledger


def filter_named_entities(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``entity``."""
    return df.filter("entity IS NOT NULL")


def stage_total(measure: str) -> Column:
    """Sum the amounts for a measure in ``MEASURE_STAGES``; null if there are no amounts."""
    return total(where=f"stage = '{MEASURE_STAGES[measure]}'").alias(measure)


def aggregate_function_totals(
    ledger: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    years: Years = None,
    functions: Texts = None,
) -> DataFrame:
    """Sum function-level amounts by ``keys``, with one column per measure.

    A group appears if it has a row in any of the measures' stages. The stages are pivoted in a
    single partial aggregation, which keeps the shuffle small even for entities with many rows.
    """
    stages = [MEASURE_STAGES[measure] for measure in measures]
    filtered = filter_ledger(
        ledger, years=years, stages=stages, levels=FUNCTION, functions=functions
    )
    return filtered.groupBy(*keys).agg(*map(stage_total, measures))


def build_entity_year_grid(ledger: DataFrame, years: DataFrame) -> DataFrame:
    """Return the cross product of named entities and the distinct fiscal years in ``years``."""
    fiscal_years = (
        years.select("fiscal_year")
        .distinct()
        .agg(F.collect_list("fiscal_year"))
        .scalar()
    )
    entities = (
        filter_named_entities(ledger)
        .select("entity")
        .distinct()
        .withColumn("calendar", fiscal_years)
    )
    return entities.select("entity", F.explode("calendar").alias("fiscal_year"))
