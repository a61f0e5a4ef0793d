"""Process dashboard requests in batch, computing each metric only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.names import entity_tag
from outlay.operators.per_capita import rank_per_capita
from outlay.operators.ranking import descending, with_running_count, top_n_per_group
from outlay.operators.shares import compute_all_shares, with_share_difference
from outlay.operators.unprocessed import compute_unprocessed_shares
from outlay.workspace import Materializer, as_is, checkpointed


def _filter_requested_years(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    years = requests.select("fiscal_year").distinct()
    return ledger.join(F.broadcast(years), "fiscal_year", "left_semi")


def tag_latest_comparison(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign each entity a ``tag`` based on the latest request that compares two entities."""
    comparisons = requests.filter("compare_entity IS NOT NULL")
    focus_entity, compare_entity = (
        comparisons.agg(F.max_by(column, "request_id")).scalar()
        for column in ("focus_entity", "compare_entity")
    )
    return (
        ledger.select("entity")
        .distinct()
        .withColumn("tag", entity_tag(focus_entity, compare_entity))
    )


def compute_requested_positions(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the focus entity's ascending per capita spending rank for each requested function."""
    rankings = rank_per_capita(_filter_requested_years(ledger, requests))
    return lookup_positions(rankings, requests).drop("list_position")


def lookup_positions(rankings: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request's distinct functions, with their ``list_position``, to ``rankings``."""
    join_keys = ["fiscal_year", "function_code"]
    entity_counts = rankings.filter("position = 1").select(*join_keys, "entity_count")
    exploded_codes = F.posexplode(F.array_distinct(F.array_compact("function_codes")))
    requested_functions = requests.select(
        "request_id",
        F.col("focus_entity").alias("entity"),
        "fiscal_year",
        exploded_codes.alias("list_position", "function_code"),
    )
    output_columns = [
        "function_code",
        "per_capita",
        "position",
        "entity_count",
        "list_position",
    ]
    return (
        requested_functions.join(
            rankings.drop("entity_count"), ["entity", *join_keys], "left"
        )
        .join(F.broadcast(entity_counts), join_keys, "left")
        .select("request_id", *output_columns)
        .fillna(0, "entity_count")
    )


def compare_requested_shares(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare the selected function's budget share between the two entities in each request."""
    return compare_precomputed_shares(
        compute_all_shares(_filter_requested_years(ledger, requests)), requests
    )


def compare_precomputed_shares(shares: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare shares as in ``compare_requested_shares``, given ``compute_all_shares`` output."""
    requested_entities = requests.filter("compare_entity IS NOT NULL").selectExpr(
        "request_id",
        "fiscal_year",
        "share_code AS function_code",
        "stack(2, true, focus_entity, false, compare_entity) AS (is_focus, entity)",
    )
    share_pairs = (
        requested_entities.join(shares, ["entity", "fiscal_year", "function_code"])
        .groupBy("request_id")
        .agg(
            F.expr("max(share_pct) FILTER (WHERE is_focus)").alias("focus_share_pct"),
            F.expr("max(share_pct) FILTER (WHERE NOT is_focus)").alias(
                "compare_share_pct"
            ),
        )
    )
    return with_share_difference(share_pairs)


def rank_unprocessed_for_requests(
    ledger: DataFrame,
    requests: DataFrame,
    n: int = 20,
    keep: Materializer = checkpointed,
    hold: Materializer = as_is,
) -> DataFrame:
    """Return the top ``n`` unprocessed shares per requested year and ``min_committed`` threshold.

    To avoid cross joining candidates with thresholds, each year's thresholds are numbered in
    descending order and split its candidates into bands. Threshold ``k`` ranks the top rows of
    bands 1 to ``k``. These prefixes are assembled from Fenwick tree blocks, so each band feeds,
    and each threshold reads, only a logarithmic number of blocks. ``hold`` materializes the
    aggregated shares before the sort, as in ``rank_per_capita``.
    """
    candidate_keys = ["entity", "function_code"]
    order_by = descending("unprocessed_pct", *candidate_keys)
    filtered_ledger = _filter_requested_years(ledger, requests)
    shares = compute_unprocessed_shares(
        filtered_ledger, years=None, keys=["fiscal_year", *candidate_keys]
    )
    non_null_shares = hold(shares.filter("unprocessed_pct IS NOT NULL"))
    candidates, thresholds = _assign_threshold_bands(non_null_shares, requests, keep)

    # Block (level, index) contains the bands where (band - 1) >> level equals index.
    # A prefix of k bands is the union of one even-indexed block for each set bit of k.
    level = F.explode(F.expr("sequence(0, length(bin(floor_count)) - 1)"))
    block_keys = ["fiscal_year", "level", "index"]
    block_candidates = (
        top_n_per_group(candidates, ["fiscal_year", "band"], order_by, n)
        .withColumn("level", level)
        .withColumn("index", F.expr("(band - 1) >> level"))
        .filter("index % 2 = 0")
    )
    prefix_blocks = (
        thresholds.withColumn("level", level)
        .filter("bit_get(band, level) = 1")
        .selectExpr(
            "fiscal_year", "min_committed", "level", "(band >> level) - 1 AS index"
        )
    )
    top_candidates = prefix_blocks.join(
        top_n_per_group(block_candidates, block_keys, order_by, n), block_keys
    )
    group_keys = ["fiscal_year", "min_committed"]
    return top_n_per_group(top_candidates, group_keys, order_by, n).select(
        *group_keys,
        "position",
        *candidate_keys,
        "committed",
        "unprocessed",
        "unprocessed_pct"
    )


def _assign_threshold_bands(
    shares: DataFrame, requests: DataFrame, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return candidates and distinct thresholds, each with ``band`` and the year's threshold count.

    A threshold's band is its rank in descending order. A candidate takes the band of the highest
    threshold it meets. All bands are assigned with a single sort of their union by amount.
    """
    thresholds = requests.select("fiscal_year", "min_committed").distinct()
    combined = shares.unionByName(thresholds, allowMissingColumns=True).withColumn(
        "is_floor", F.isnotnull("min_committed")
    )
    order_by = descending(F.coalesce("committed", "min_committed"), "is_floor")
    banded = (
        with_running_count(
            combined, "is_floor", order_by, within=["fiscal_year"], keep=keep
        )
        .withColumn("band", F.expr("if(is_floor, count_so_far, count_so_far + 1)"))
        .withColumnRenamed("group_count", "floor_count")
    )
    candidates = banded.filter("NOT is_floor AND band <= floor_count").drop(
        "min_committed"
    )
    return candidates, banded.filter("is_floor")
