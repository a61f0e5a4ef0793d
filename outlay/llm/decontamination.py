"""Detect benchmark contamination with spaced seeds, which tolerate word substitutions.

Uses only built-in Spark functions.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.workspace import checkpointed, materialize_lookup, broadcast_if_small

# Maximum number of 64-bit blocks in the Bloom filter, enough for about ten million seeds.
_FILTER_BLOCKS = 1 << 21


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria and the spaced-seed masks used to generate candidates.

    A document overlaps a benchmark item if some ``window`` of aligned words has at most
    ``substitutions`` mismatches; positions past the end of either text count as mismatches. Items
    too short for that must match in full, and items under ``min_item_words`` words are ignored as
    too common. A mask hashes the words at its 1 positions and skips its 0 positions. The masks must
    be lossless: for any set of substitutions, some mask avoids them all, so the join misses nothing.
    """

    window: int = 13
    substitutions: int = 3
    min_item_words: int = 8
    masks: tuple[str, ...] = ("111011", "110111", "1101000011")

    def __post_init__(self) -> None:
        if not all(
            mask.strip("01") == "" and mask[:1] == mask[-1:] == "1"
            for mask in self.masks
        ):
            raise ValueError("A mask is made of 0 and 1, and starts and ends with 1")
        if min(map(len, self.masks)) > self.min_item_words:
            raise ValueError("No mask fits into the shortest item")
        seed_positions = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(mismatches) for seed in seed_positions):
                raise ValueError(f"The masks miss substitutions at {mismatches}")


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return one row per verified alignment of a document with an item (``item_id``, ``text``).

    Words are lowercased runs of letters, marks and digits, indexed from 0. The output has
    ``doc_id``, ``item_id``, the overlap's ``first_word`` and ``last_word`` in the document,
    ``matched_words`` and ``item_words``. Null or empty texts on either side never match, duplicate
    rows count once, null ids are reported as null, and empty input produces no rows.
    """
    return (
        _compute_overlaps(docs, benchmark, rule or OverlapRule())
        .drop("text_hash")
        .distinct()
    )


def mark_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and overlap statistics for each input row.

    ``n_items`` counts the overlapping items. ``matched_words`` and ``item_coverage`` are the maxima
    over the row's overlaps, or 0. Each row is evaluated on its own text, regardless of its id. Edge
    cases are handled as in ``find_overlaps``.
    """
    overlaps = _compute_overlaps(docs, benchmark, rule or OverlapRule())
    overlap_stats = overlaps.groupBy("doc_id", "text_hash").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("matched_words").alias("matched_words"),
        F.max(F.col("matched_words") / F.col("item_words")).alias("item_coverage"),
    )
    marked = _join_findings(
        docs.select("doc_id", "text"), overlap_stats, "left"
    ).select(
        "row.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *overlap_stats.columns[2:],
    )
    return marked.fillna(0, overlap_stats.columns[2:])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Return the rows of ``docs`` that ``mark_contaminated`` does not flag, unchanged."""
    overlaps = _compute_overlaps(docs, benchmark, rule or OverlapRule())
    contaminated_keys = overlaps.select("doc_id", "text_hash").distinct()
    return _join_findings(docs, contaminated_keys, "anti").select("row.*")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Pack ``docs`` into a ``row`` struct and join ``findings`` on ``doc_id`` and ``text_hash``."""
    condition = F.expr("row.doc_id <=> doc_id AND xxhash64(row.text) = text_hash")
    return docs.select(F.struct("*").alias("row")).join(
        materialize_lookup(findings), condition, how
    )


def _explode_seeds(tokenized: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Explode ``words`` into one ``seed`` row for each ``position`` and mask that fits there."""

    def build_seed_expr(mask_index: int, mask: str) -> str:
        word_exprs = ", ".join(
            f"words[position + {offset}]" for offset in _mask_offsets(mask)
        )
        return f"if(position + {len(mask)} <= size(words), xxhash64({mask_index}, {word_exprs}), NULL)"

    seed_exprs = ", ".join(build_seed_expr(i, mask) for i, mask in enumerate(masks))
    return (
        tokenized.selectExpr(
            "*", "explode(sequence(0, greatest(size(words) - 1, 0))) AS position"
        )
        .selectExpr("* EXCEPT (words)", f"stack({len(masks)}, {seed_exprs}) AS seed")
        .filter("seed IS NOT NULL")
    )


def _apply_bloom_filter(seeds: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Prefilter ``seeds`` with a Bloom filter built from ``seed_index`` (no false negatives).

    The filter size is bounded, so few seeds are shuffled even if the benchmark cannot be broadcast.
    """
    block_expr = f"pmod(seed >> 18, {min(seed_index.count() + 1, _FILTER_BLOCKS)})"
    bits_expr = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    blocks = seed_index.groupBy(F.expr(f"{block_expr} AS block")).agg(
        F.expr(f"bit_or({bits_expr}) AS bits")
    )
    might_contain = F.expr(f"{block_expr} = block AND (bits | {bits_expr}) = bits")
    return seeds.join(F.broadcast(blocks), might_contain, "semi")


def _compute_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = checkpointed(
        benchmark.select("item_id", _tokenize("text").alias("words"))
        .filter(F.size("words") >= rule.min_item_words)
        .withColumn("wording", F.unhex(F.md5(F.array_join("words", " "))))
    )
    # Deduplicate items so that each word sequence is searched for only once.
    unique_items = checkpointed(
        items.select("wording", "words").dropDuplicates(["wording"])
    )
    item_seeds = _explode_seeds(
        unique_items.withColumn("length", F.size("words")), rule.masks
    )
    seed_index = checkpointed(item_seeds.withColumnRenamed("position", "item_position"))

    tokenized = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        _tokenize("text").alias("words"),
    )
    alignment = F.struct(
        "wording", "length", F.expr("position - item_position AS shift")
    )
    hits = _apply_bloom_filter(_explode_seeds(tokenized, rule.masks), seed_index).join(
        broadcast_if_small(seed_index), "seed"
    )
    candidates = hits.groupBy("doc_id", "text_hash").agg(
        F.collect_set(alignment).alias("alignments")
    )

    # Re-tokenize only the candidates, and pass only the aligned passage into the item join.
    passages = (
        _join_findings(docs.select("doc_id", "text"), candidates, "inner")
        .select(
            "doc_id", "text_hash", "alignments", _tokenize("row.text").alias("words")
        )
        .selectExpr("doc_id", "text_hash", "words", "inline(alignments)")
        .withColumn("passage", F.expr("slice(words, greatest(shift, 0) + 1, length)"))
        .drop("words")
    )
    verified = _verified(
        passages.join(broadcast_if_small(unique_items), "wording"), rule
    )
    return verified.join(
        items.select("wording", "item_id").distinct(), "wording"
    ).select(
        "doc_id",
        "text_hash",
        "item_id",
        "first_word",
        "last_word",
        "matched_words",
        "item_words",
    )


def _verified(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep rows where ``passage`` matches enough of the item's ``words`` within one window."""
    positions = "sequence(0, size(words) - 1)"
    matches = f"filter({positions}, i -> words[i] = get(passage, i + least(shift, 0)))"
    min_matches = f"least({rule.window - rule.substitutions}, size(words))"
    # Find the matching positions that start a window with enough matches.
    window_start = (
        f"(place, k) -> if(get(equal, k + needed - 1) - place < {rule.window}, k, NULL)"
    )
    return (
        aligned.selectExpr(
            "*", f"inline(array(struct({matches} AS equal, {min_matches} AS needed)))"
        )
        .selectExpr("*", f"transform(equal, {window_start}) AS dense")
        .selectExpr(
            "*", "array_min(dense) AS first", "array_max(dense) + needed - 1 AS last"
        )
        .filter("first IS NOT NULL")
        .withColumns(
            {
                "first_word": F.expr("bigint(shift + equal[first])"),
                "last_word": F.expr("bigint(shift + equal[last])"),
                "matched_words": F.expr("bigint(last - first + 1)"),
                "item_words": F.expr("bigint(size(words))"),
            }
        )
    )
