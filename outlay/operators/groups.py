"""Compare each entity with peers in the same state or population band."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import mean_of_rounded
from outlay.operators.execution import execution_rates
from outlay.operators.ledger import filter_named_entities, filter_ledger
from outlay.workspace import checkpointed, materialize_lookup

# Minimum population of each band, in descending order.
POPULATION_BANDS = {
    "from_1m": 10**6,
    "100k_to_1m": 10**5,
    "10k_to_100k": 10**4,
    "under_10k": 1,
}


def population_band(population: Column) -> Column:
    """Return the population band name, or null if the population is null or not positive."""
    band_cases = (
        F.when(population >= minimum, name)
        for name, minimum in POPULATION_BANDS.items()
    )
    return F.coalesce(*band_cases)


def entity_groups(ledger: DataFrame, year: int) -> DataFrame:
    """Return each named entity's most frequent ``state`` and its ``population`` band in a year."""
    state_counts = (
        filter_ledger(filter_named_entities(ledger), years=year)
        .groupBy("entity", "state_code")
        .agg(
            F.count("state_code").alias("mentions"),
            F.max("population").alias("population"),
        )
    )
    return state_counts.groupBy("entity").agg(
        F.expr("min_by(state_code, struct(-mentions, state_code))").alias("state"),
        population_band(F.max("population")).alias("population"),
    )


def execution_vs_group_peers(ledger: DataFrame, year: int) -> DataFrame:
    """Compare each rate with its state mean and its population band mean, one row for each.

    An entity with a missing state or population has no peers for that ``group_kind``.
    """
    keys = ["entity", "function_code"]
    peer_keys = ["function_code", "group_kind", "peer_group"]
    rates = execution_rates(filter_named_entities(ledger), year, keys).filter(
        "rate_pct IS NOT NULL"
    )
    rates_with_groups = rates.select(*keys, "rate_pct").join(
        entity_groups(ledger, year), "entity"
    )
    members = checkpointed(rates_with_groups).unpivot(
        [*keys, "rate_pct"], ["state", "population"], "group_kind", "peer_group"
    )
    peer_stats = members.groupBy(*peer_keys).agg(
        F.count("*").alias("peer_count"),
        mean_of_rounded("rate_pct").alias("peer_mean_pct"),
    )
    return members.join(materialize_lookup(peer_stats), peer_keys, "left").selectExpr(
        "entity",
        *peer_keys,
        "rate_pct",
        "peer_count",
        "peer_mean_pct",
        "rate_pct - peer_mean_pct AS difference_pp",
    )
