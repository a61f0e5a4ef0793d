"""Fix the issues found by the audits and store the repaired ledger with an audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.identity import resolve_entity_identities
from outlay.operators.ledger import filter_named_entities
from outlay.operators.matching import match_malformed_accounts
from outlay.schemas import EXPENSE_COLUMNS, REPORT_KEY
from outlay.sources.store import write_table
from outlay.workspace import materialize_lookup, staged

_REPAIRED_COLUMNS = ("entity", "stage", "account")
_COPIES_PER_ROW = 10_000


def repair_ledger(raw: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the tables ``ledger``, ``removed`` and ``repairs``.

    A report in which every distinct row occurs an even number of times is treated as loaded twice,
    and half of each row's copies move to ``removed``. In the remaining rows, entities are mapped to
    their current name, malformed accounts to the closest valid account, and stages to their most
    frequent spelling. The ``filed_`` columns preserve the original values, and ``repairs`` counts
    the affected rows per repair type.
    """
    raw = raw.select(*EXPENSE_COLUMNS)
    candidates = raw.join(
        _find_candidate_doubled_reports(raw), list(REPORT_KEY), "left_semi"
    )
    with staged(
        candidates.groupBy(*EXPENSE_COLUMNS).agg(F.count("*").alias("copies"))
    ) as row_counts:
        doubled_reports = _find_doubled_reports(row_counts)
        halved_rows = _halve_duplicate_rows(
            row_counts.join(doubled_reports, list(REPORT_KEY), "left_semi")
        )
        removed = write_table(halved_rows, f"{output_dir}/removed")
    deduplicated = raw.join(doubled_reports, list(REPORT_KEY), "left_anti").unionByName(
        removed
    )
    ledger = write_table(
        _apply_repairs(deduplicated, raw),
        f"{output_dir}/ledger",
        partition_by=["fiscal_year"],
    )

    count_exprs = [
        F.count_if(F.col(name) != F.col(f"filed_{name}")).alias(name)
        for name in _REPAIRED_COLUMNS
    ]
    counts = ledger.agg(*count_exprs).withColumn(
        "doubled_report", removed.agg(F.count("*")).scalar()
    )
    repairs = write_table(
        counts.unpivot([], None, "repair", "row_count"), f"{output_dir}/repairs"
    )
    return {"ledger": ledger, "removed": removed, "repairs": repairs}


def _find_candidate_doubled_reports(raw: DataFrame) -> DataFrame:
    """Find reports whose row hashes XOR to zero, as they must if the report was loaded twice.

    This prefilter needs one checksum per report and task; only its matches are compared row by row.
    """
    checksum = F.bit_xor(F.xxhash64(*EXPENSE_COLUMNS)).alias("checksum")
    reports = filter_named_entities(raw).groupBy(*REPORT_KEY).agg(checksum)
    return materialize_lookup(reports.filter("checksum = 0").select(*REPORT_KEY))


def _find_doubled_reports(row_counts: DataFrame) -> DataFrame:
    reports = (
        filter_named_entities(row_counts)
        .groupBy(*REPORT_KEY)
        .agg(F.expr("every(copies % 2 = 0) AS is_even"))
    )
    return materialize_lookup(reports.filter("is_even").select(*REPORT_KEY))


def _halve_duplicate_rows(row_counts: DataFrame) -> DataFrame:
    """Emit half of each row's copies, exploding in two steps to spread large counts over tasks."""
    batch_start = F.explode(F.expr(f"sequence(1, copies div 2, {_COPIES_PER_ROW})"))
    copy_index = F.explode(
        F.expr(f"sequence(first, least(first + {_COPIES_PER_ROW - 1}, copies div 2))")
    )
    batches = row_counts.withColumn("first", batch_start).hint("rebalance")
    return batches.withColumn("copy", copy_index).select(*EXPENSE_COLUMNS)


def _apply_repairs(rows: DataFrame, raw: DataFrame) -> DataFrame:
    """Derive replacement values from the full ``raw`` ledger and apply them to ``rows``."""
    replacements = {
        "entity": resolve_entity_identities(raw).select("entity", "current_name"),
        "stage": _get_canonical_stages(raw),
        "account": match_malformed_accounts(raw).select("account", "suggested_account"),
    }
    for name in _REPAIRED_COLUMNS:
        lookup = materialize_lookup(
            replacements[name].toDF(name, "mended").filter(f"mended != {name}")
        )
        column_updates = {
            f"filed_{name}": F.col(name),
            name: F.coalesce("mended", name),
        }
        rows = (
            rows.join(lookup, name, "left").withColumns(column_updates).drop("mended")
        )
    return rows.select(
        *EXPENSE_COLUMNS, *(f"filed_{name}" for name in _REPAIRED_COLUMNS)
    )


def _get_canonical_stages(raw: DataFrame) -> DataFrame:
    """Map each ``stage`` to its most frequent variant, ignoring case and surrounding whitespace."""
    trim_pattern = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
    normalized = F.lower(F.regexp_replace("stage", trim_pattern, ""))
    spellings = raw.groupBy("stage").count().withColumn("plain", normalized)
    canonical = spellings.groupBy("plain").agg(
        F.expr("min_by(stage, struct(-count, stage)) AS usual")
    )
    return spellings.join(canonical, "plain").select("stage", "usual")
