"""Suggest corrections for accounts with malformed codes using edit-distance matching.

The search is exact but compares few candidate pairs. Each edit affects at most one chunk of a
string, so a match within ``d`` edits must contain at least one of any ``d + 1`` chunks near its
original position. Each malformed account probes an inverted index with its rarest chunks first.
Frequent chunks are probed only if they could still yield an equal or better match.

Labels that share a prefix and suffix, such as ``10.301 - Unit <number>``, are grouped into a
family, so a frequent chunk joins once per family rather than once per label. The word that varies
within the family is then matched by wildcard patterns, each of which maps to a single label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.functions.accounts import function_code, is_malformed
from outlay.operators.ranking import ascending, top_n_per_group
from outlay.workspace import checkpointed, materialize_lookup

# Label count above which a chunk is frequent, or a shared prefix and suffix define a family.
FEW_HOLDERS = 64

_CHUNK = 4
_CHUNK_KEY = ["slot", "chunk"]
_LABEL = ["candidate", "candidate_rows"]
_FAMILY = ["prefix", "suffix"]

# Longer alphanumeric runs are split into several words to bound the number of patterns per word.
_WORD_LENGTH = 10
_LETTER = r"[\p{L}\p{N}]"


def match_malformed_accounts(
    ledger: DataFrame, max_edits: int = 3, few_holders: int = FEW_HOLDERS
) -> DataFrame:
    """Match each malformed account to the nearest well-formed one within ``max_edits``, if any.

    Ties are broken by highest row count, then by account in ascending order.
    """
    accounts = checkpointed(
        ledger.groupBy("account").agg(F.count("*").alias("row_count"))
    )
    malformed = accounts.filter(is_malformed())
    well_formed = accounts.filter(F.isnotnull(function_code())).toDF(*_LABEL)
    labels = checkpointed(_with_label_families(well_formed, few_holders))
    index = _chunks(labels, "candidate", max_edits, shift=max_edits)
    probes = checkpointed(_select_rarest_chunks(malformed, index, max_edits))

    is_rare = F.col("holders") <= few_holders
    best_matches = checkpointed(
        _select_best_matches(
            _compared(probes.filter(is_rare).join(index, _CHUNK_KEY), max_edits)
        )
    )
    # The best match so far bounds the edit distance, and a tighter bound needs fewer chunk probes.
    remaining_probes = checkpointed(
        probes.filter(~is_rare)
        .join(best_matches, "account", "left")
        .withColumn("edits", F.coalesce("match.edit_distance", F.lit(max_edits)))
        .filter("position <= edits + 1")
        .select("account", "edits", *_CHUNK_KEY)
    )
    standalone_pairs = _join_by_length(remaining_probes, index.filter("word IS NULL"))
    family_index = (
        index.filter("word IS NOT NULL").select(*_CHUNK_KEY, *_FAMILY).distinct()
    )
    family_probes = (
        remaining_probes.join(family_index, _CHUNK_KEY)
        .select("account", "edits", *_FAMILY)
        .distinct()
    )
    family_pairs = _join_by_pattern(
        family_probes, labels.filter("word IS NOT NULL"), max_edits
    )
    best_matches = _select_best_matches(
        _compared(standalone_pairs, max_edits)
        .union(_compared(family_pairs, max_edits))
        .union(best_matches)
    )

    return malformed.join(best_matches, "account", "left").selectExpr(
        "account",
        "row_count",
        "match.candidate AS suggested_account",
        "match.edit_distance",
    )


def _with_label_families(labels: DataFrame, few_holders: int) -> DataFrame:
    """Split each label into ``prefix``, ``word`` and ``suffix`` by its largest family, if any."""
    tokens = f"regexp_extract_all(candidate, r'(?s){_LETTER}{{1,{_WORD_LENGTH}}}|.', 0) AS pieces"
    splits = (
        labels.selectExpr("candidate", tokens)
        .selectExpr("*", "posexplode_outer(pieces) AS (place, word)")
        .filter(F.col("word").rlike(_LETTER))
        .withColumn("prefix", F.expr("array_join(slice(pieces, 1, place), '')"))
        .withColumn(
            "suffix", F.expr("substr(candidate, length(prefix) + length(word) + 1)")
        )
        .select(
            "candidate",
            "prefix",
            "word",
            "suffix",
            F.xxhash64(*_FAMILY).alias("family"),
        )
    )
    family_sizes = splits.groupBy("family").count().filter(F.col("count") > few_holders)
    largest_family_split = F.max_by(
        F.struct("prefix", "word", "suffix"), F.struct("count", "family")
    )
    best_splits = (
        splits.join(materialize_lookup(family_sizes), "family")
        .groupBy("candidate")
        .agg(largest_family_split.alias("cut"))
    )
    return labels.join(best_splits, "candidate", "left").select(*_LABEL, "cut.*")


def _chunks(df: DataFrame, column: str, max_edits: int, shift: int) -> DataFrame:
    """Return one row per ``slot`` and ``chunk`` starting within ``shift`` characters of that slot.

    Short strings are padded with empty chunks so there are always at least ``max_edits + 1`` slots.
    """
    last_slot = f"greatest({max_edits}, int((length({column}) + {shift}) / {_CHUNK}))"
    start = f"slot * {_CHUNK} + 1"
    starts = f"sequence(greatest(1, {start} - {shift}), {start} + {shift})"
    chunks = (
        f"array_distinct(transform({starts}, at -> substring({column}, at, {_CHUNK})))"
    )
    slots = df.withColumn("slot", F.explode(F.expr(f"sequence(0, {last_slot})")))
    return slots.withColumn("chunk", F.explode(F.expr(chunks)))


def _select_rarest_chunks(
    malformed: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    """Select each account's rarest chunks, with frequency (``holders``) and rank (``position``)."""
    frequencies = index.groupBy(*_CHUNK_KEY).agg(F.count("*").alias("holders"))
    chunks = _chunks(malformed.select("account"), "account", max_edits, shift=0)
    chunks_with_frequency = chunks.join(
        materialize_lookup(frequencies), _CHUNK_KEY, "left"
    ).fillna(0, "holders")
    return top_n_per_group(
        chunks_with_frequency, ["account"], ascending("holders", "slot"), max_edits + 1
    )


def _join_by_length(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Join on frequent chunks and similar length, salting skewed keys across all cores."""
    num_shards = probes.sparkSession.sparkContext.defaultParallelism
    join_keys = [*_CHUNK_KEY, "length", "shard"]
    lengths = F.explode(
        F.expr("sequence(length(account) - edits, length(account) + edits)")
    )
    replicated_probes = probes.withColumn("length", lengths).withColumn(
        "shard", F.explode(F.expr(f"sequence(0, {num_shards - 1})"))
    )
    salted_index = index.withColumns(
        {
            "length": F.length("candidate"),
            "shard": F.pmod(F.hash("candidate"), F.lit(num_shards)),
        }
    )
    return replicated_probes.repartition(num_shards, *join_keys).join(
        salted_index.repartition(num_shards, *join_keys), join_keys
    )


def _join_by_pattern(
    family_probes: DataFrame, family_labels: DataFrame, max_edits: int
) -> DataFrame:
    """Join each account to candidate labels in its probed families by wildcard pattern.

    A pattern is a word with ``?`` where a character was substituted or inserted. All labels that
    match a pattern require the same edits, so only the one that wins the tie-break is kept.
    """
    family_hash = F.xxhash64(*_FAMILY).alias("family")
    mask_step = "array(left(p, at) || '?' || substr(p, at + 2))"
    label_patterns = _generate_edit_patterns(
        "word", [mask_step] * max_edits, last="length(p) - 1"
    )
    best_label = F.min_by(
        F.struct(*_LABEL), F.expr("struct(-candidate_rows, candidate)")
    )
    pattern_index = (
        family_labels.select("*", label_patterns)
        .groupBy(*_FAMILY, "pattern")
        .agg(best_label.alias("winner"))
        .select(family_hash, "pattern", "winner.*")
    )

    edited_suffixes = (
        "array('?' || substr(p, at + 2), '?' || substr(p, at + 1), substr(p, at + 2))"
    )
    edit_steps = [
        f"if(spare > {edits_used}, transform({edited_suffixes}, rest -> left(p, at) || rest), array())"
        for edits_used in range(max_edits)
    ]
    middles = _extract_middles(family_probes).repartition(
        family_probes.sparkSession.sparkContext.defaultParallelism
    )
    pattern_probes = middles.select(
        "account",
        family_hash,
        _generate_edit_patterns("middle", edit_steps, last="length(p)"),
    )
    return pattern_probes.join(materialize_lookup(pattern_index), ["family", "pattern"])


def _extract_middles(family_probes: DataFrame) -> DataFrame:
    """Extract each possible ``middle`` substring after matching the family's prefix and suffix.

    ``spare`` holds the remaining edit budget.
    """

    def explode_affix_lengths(affix: str) -> Column:
        bounds = f"greatest(length({affix}) - edits, 0), length({affix}) + edits"
        return F.explode(F.expr(f"sequence({bounds})"))

    return (
        family_probes.withColumn("head", explode_affix_lengths("prefix"))
        .withColumn("spare", F.expr("edits - levenshtein(left(account, head), prefix)"))
        .filter("spare >= 0")
        .withColumn("tail", explode_affix_lengths("suffix"))
        .withColumn(
            "spare", F.expr("spare - levenshtein(right(account, tail), suffix)")
        )
        .withColumn("size", F.expr("length(account) - head - tail"))
        .filter(f"spare >= 0 AND size BETWEEN 0 AND {_WORD_LENGTH} + spare")
        .selectExpr(
            "account", *_FAMILY, "spare", "substr(account, head + 1, size) AS middle"
        )
    )


def _generate_edit_patterns(word: str, steps: list[str], last: str) -> Column:
    """Generate one row per ``pattern`` produced by applying any subset of ``steps`` to ``word``.

    Each step is a SQL expression for the variants of pattern ``p`` at offset ``at``, which ranges
    from 0 to ``last``.
    """
    patterns = f"array({word})"
    for step in steps:
        variants = f"array(p) || flatten(transform(sequence(0, {last}), at -> {step}))"
        patterns = f"array_distinct(flatten(transform({patterns}, p -> {variants})))"
    return F.explode(F.expr(patterns)).alias("pattern")


def _compared(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return the pairs within ``max_edits``, each with a ``match`` struct that sorts best first."""
    distance = F.levenshtein("account", "candidate", max_edits)
    matches = pairs.withColumn("edit_distance", distance).filter("edit_distance >= 0")
    return matches.selectExpr(
        "account", "struct(edit_distance, -candidate_rows, candidate) AS match"
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return matches.groupBy("account").agg(F.min("match").alias("match"))
