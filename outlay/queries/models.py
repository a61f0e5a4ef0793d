"""Reports from statistical models fitted to the full ledger."""

from pyspark.sql import DataFrame, SparkSession

from outlay.models import (
    anomalies,
    clipping,
    clusters,
    effects,
    estimate,
    forecast,
    neighbours,
)
from outlay.models.profiles import spending_profiles
from outlay.queries.defaults import OPEN_YEAR, YEAR, YEARS, load_cleaned_expenses
from outlay.workspace import new_scratch_path


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five nearest neighbours by spending profile."""
    return neighbours.find_similar_entities(
        spending_profiles(load_cleaned_expenses(spark, data_dir), YEAR)
    )


def spending_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster entities into five peer groups by spending profile."""
    profiles = spending_profiles(load_cleaned_expenses(spark, data_dir), YEAR)
    return clusters.peer_groups(profiles, new_scratch_path(spark, "peer-groups"))


def entity_function_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose execution rates into entity and function effects."""
    return effects.entity_function_effects(
        load_cleaned_expenses(spark, data_dir), YEARS
    )


def clipped_peer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean execution rate per year and function, with and without outliers."""
    return clipping.clipped_peer_mean(load_cleaned_expenses(spark, data_dir))


def execution_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast execution rates for the latest complete year from the preceding years."""
    ledger = load_cleaned_expenses(spark, data_dir)
    return forecast.forecast_execution(
        ledger, YEAR, new_scratch_path(spark, "forecast")
    )["forecasts"]


def partial_year_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's payments for the open year."""
    ledger = load_cleaned_expenses(spark, data_dir)
    tables = estimate.estimate_partial_year(
        ledger, OPEN_YEAR, new_scratch_path(spark, "estimate")
    )
    return tables["estimates"]


def report_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each yearly report's anomaly score relative to the entity's history and its peers."""
    return anomalies.report_anomaly_scores(load_cleaned_expenses(spark, data_dir))
