"""Temperature-based source mixing that fills each source's token budget from shuffled blocks.

Uses only Spark built-in functions. The document text avoids a Spark shuffle as long as the
per-source table is small enough to broadcast.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outlay.workspace import (
    checkpointed,
    materialize_lookup,
    broadcast_if_small,
    working_tables,
)

# Each pass over the sources evaluates every midpoint that six bisection steps could visit.
_STEPS_PER_PASS = 2**6
_PASSES = 4


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for temperature-based source mixing.

    A source's weight is its share of all tokens raised to an exponent, then normalised. The
    exponent decreases from 1 (proportional) towards 0 (uniform) until the weights reach
    ``target_entropy``, in bits, or until the smallest source would be read more than ``max_epochs``
    times. The default target is three quarters of the way from the proportional entropy to the
    uniform entropy. ``budget`` is the mixture size as a multiple of the corpus token count.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("budget must be above 0 and at most max_epochs")


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def compute_source_weights(
    sources: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns to per-source ``tokens`` counts.

    Sources without tokens are dropped. Only aggregates are collected to the driver, so this scales
    to any number of sources.
    """
    sources = checkpointed(sources.filter("tokens > 0"))
    total_tokens, num_sources = sources.agg(F.sum("tokens"), F.count("*")).first()
    log_share = F.log(F.col("tokens") / (total_tokens or 1))
    exponent, scale = _bisect_exponent(
        sources.select(log_share.alias("log_share")), num_sources, config
    )
    weight = F.exp(exponent * log_share) / scale
    target_tokens = F.round(weight * config.budget * (total_tokens or 0)).cast("long")
    budget = F.least(target_tokens, F.floor(F.col("tokens") * config.max_epochs))
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled copy, with the input row as ``document`` and its read position.

    A source of n documents is split into about sqrt(n) blocks. Each zero-based ``epoch`` reads the
    blocks in a new seeded permutation until the budget is exhausted. The last block is truncated at
    a document boundary, so a source falls short of its budget by less than one document and never
    exceeds it. Sort by (``epoch``, ``block_order``, ``order_in_block``) to get the read order.
    ``weight`` and ``exponent`` are per-source values.

    ``tokens`` is the token count of a row and defaults to the word count of ``text``; null and
    negative values count as 0. A null ``source`` is treated as a separate source, and sources
    without tokens are dropped. Rows with the same ``doc_id`` (including null) within a source are
    sampled together as one document. Empty input produces empty output.
    """
    size = F.greatest(
        word_count("text") if tokens is None else tokens.cast("long"), F.lit(0)
    )
    keys = (
        F.to_json(F.array("source")).alias("source_key"),
        F.xxhash64(F.lit(config.seed), "doc_id").alias("order_in_block"),
    )
    with working_tables(docs.sparkSession) as materialize:
        doc_sizes = materialize(docs.select(*keys, size.alias("size")))
        sources = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
        )
        plans = materialize(
            compute_source_weights(sources, config).selectExpr(
                "*",
                "int(budget div tokens) AS last_epoch",
                "budget % tokens AS remainder",
            )
        )
        plans = materialize_lookup(
            plans.join(
                _find_budget_cutoffs(doc_sizes, plans, config.seed),
                "source_key",
                "left",
            )
        )

    copies = (
        docs.select(F.struct("*").alias("document"), *keys)
        .join(plans, "source_key")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
        .withColumn("block_order", _block_order("epoch", config.seed))
    )
    before_cutoff = "block_order < cut_block OR block_order = cut_block AND order_in_block < cut_order"
    sampled = copies.filter(f"epoch < last_epoch OR {before_cutoff}")
    return sampled.select(
        "document", "epoch", "block_order", "order_in_block", "weight", "exponent"
    )


def _bisect_exponent(
    shares: DataFrame, num_sources: int, config: MixtureConfig
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and epoch limits, and its normalising sum."""
    low = 0.0
    high = 1.0
    scale = 1.0
    target = config.target_entropy
    for _ in range(_PASSES if num_sources > 1 else 0):
        step_size = (high - low) / _STEPS_PER_PASS
        step = F.explode(F.sequence(F.lit(0), F.lit(_STEPS_PER_PASS - 1)))
        candidates = (
            shares.withColumn("step", step)
            .withColumn("exponent", high - F.col("step") * step_size)
            .withColumn("power", F.expr("exp(exponent * log_share)"))
            .groupBy("exponent")
            .agg(
                F.sum("power").alias("scale"),
                F.expr("sum(power * log2(power)) / sum(power)").alias("mean_log"),
                F.expr("max(power / exp(log_share)) / sum(power)").alias("boost"),
            )
            .selectExpr(
                "exponent", "scale", "log2(scale) - mean_log AS entropy", "boost"
            )
        )
        for candidate in sorted(candidates.collect(), reverse=True):
            if target is None:
                target = candidate.entropy + 0.75 * (
                    math.log2(num_sources) - candidate.entropy
                )
            if (
                candidate.entropy > target
                or candidate.boost * config.budget > config.max_epochs
            ):
                break
            high, scale = candidate.exponent, candidate.scale
        low = high - step_size
    return high, scale


def _block_order(epoch_col: str, seed: int) -> Column:
    return F.xxhash64(
        F.lit(seed), "source_key", epoch_col, F.pmod("order_in_block", "blocks")
    )


def _find_budget_cutoffs(
    doc_sizes: DataFrame, plans: DataFrame, seed: int
) -> DataFrame:
    """Find the first block and document that exceed the budget in each source's last epoch.

    For a source of n documents, each of the two running sums covers only about sqrt(n) rows.
    """
    partial_epochs = broadcast_if_small(plans.filter("remainder > 0"))
    rows = doc_sizes.join(partial_epochs, "source_key").withColumn(
        "cut_block", _block_order("last_epoch", seed)
    )
    cutoff_blocks = materialize_lookup(_find_first_over_budget(rows, "cut_block"))
    last_block = rows.drop("remainder").join(cutoff_blocks, ["source_key", "cut_block"])
    cutoff_docs = _find_first_over_budget(last_block, "cut_block", "order_in_block")
    return cutoff_docs.select(
        "source_key", "cut_block", F.col("order_in_block").alias("cut_order")
    )


def _find_first_over_budget(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return each source's first group to exceed ``remainder``, with the budget left before it."""
    groups = df.groupBy("source_key", "remainder", *order_cols).agg(
        F.sum("size").alias("size")
    )
    prior_tokens = F.sum("size").over(
        Window.partitionBy("source_key").orderBy(*order_cols)
    ) - F.col("size")
    remaining = groups.withColumn("remainder", F.col("remainder") - prior_tokens)
    return remaining.filter("remainder >= 0 AND remainder < size").drop("size")
