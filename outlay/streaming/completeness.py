"""Update each year's reporting completeness as late reports arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import rounded_percent
from outlay.operators.coverage import reports_with_first_year_flag
from outlay.operators.ledger import filter_named_entities
from outlay.schemas import REPORT_KEY, schema_of
from outlay.sources.filesystem import HadoopPath
from outlay.sources.partitioned import PartitionedTable
from outlay.sources.store import write_table
from outlay.sources.versioned import VersionedTable
from outlay.streaming.live import StreamingTable, start
from outlay.workspace import checkpointed, materialize_lookup

_SEEN_REPORTS_SCHEMA = f"{schema_of(*REPORT_KEY)}, batch_id bigint"
_COUNT_COLUMNS = ("stored_entities", "late_entities", "debuts")
_LEDGER_BATCH_ID = -1


def track_completeness(
    filings: DataFrame, ledger: DataFrame, root: str, interval: str | None = None
) -> StreamingTable:
    """Maintain yearly counts of ``ledger`` entities and late filers, and their share of all entities.

    A state table holds one row per seen report and is seeded from the ledger on the first run. Each
    micro-batch inserts its unseen reports and adds their counts to the previous batch's totals.
    The totals alternate between two tables, so a replayed batch reads the same starting totals.
    """
    spark = filings.sparkSession
    seen_table = PartitionedTable(
        spark, f"{root}/roster", _SEEN_REPORTS_SCHEMA, ["fiscal_year"]
    )
    versioned_seen_table = VersionedTable(seen_table, "entity")

    def register_reports(reports_df: DataFrame, batch_id: int) -> None:
        reports_df = checkpointed(
            reports_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        counts_df = _count_entities_by_year(reports_df)
        if batch_id != _LEDGER_BATCH_ID:
            counts_df = counts_df.union(
                spark.read.parquet(f"{root}/counts/{(batch_id - 1) % 2}")
            )
        totals_df = counts_df.groupBy("fiscal_year").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        stored_totals_df = write_table(totals_df, f"{root}/counts/{batch_id % 2}")
        versioned_seen_table.upsert(
            filter_named_entities(reports_df).drop("is_debut"),
            filter_named_entities(reports_df),
        )
        write_table(_compute_completeness(stored_totals_df), f"{root}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        versioned_seen_table.recover()
        reports_df = checkpointed(reports_with_first_year_flag(batch_df))
        register_reports(
            _find_new_reports(
                reports_df, seen_table.read().filter(F.col("batch_id") < batch_id)
            ),
            batch_id,
        )

    seeded_marker = HadoopPath(spark, f"{root}/_SEEDED")
    if not seeded_marker.exists():
        register_reports(reports_with_first_year_flag(ledger), _LEDGER_BATCH_ID)
        seeded_marker.touch()
    query = start(filings.select(*REPORT_KEY), root, process_batch, interval)
    return StreamingTable(query, lambda: spark.read.parquet(f"{root}/table"))


def _find_new_reports(reports_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the reports not in ``seen_df``, keeping ``is_debut`` true only for unseen entities."""
    seen_years_df = (
        seen_df.join(
            materialize_lookup(reports_df.select("entity").distinct()),
            "entity",
            "left_semi",
        )
        .groupBy("entity")
        .agg(F.collect_list("fiscal_year").alias("years"))
    )
    return (
        reports_df.join(seen_years_df, "entity", "left")
        .filter("years IS NULL OR NOT array_contains(years, fiscal_year)")
        .selectExpr(*REPORT_KEY, "is_debut AND years IS NULL AS is_debut")
    )


def _count_entities_by_year(reports_df: DataFrame) -> DataFrame:
    return reports_df.groupBy("fiscal_year").agg(
        F.expr(f"count(entity) FILTER (WHERE batch_id = {_LEDGER_BATCH_ID})").alias(
            "stored_entities"
        ),
        F.expr(f"count(entity) FILTER (WHERE batch_id > {_LEDGER_BATCH_ID})").alias(
            "late_entities"
        ),
        F.count_if("is_debut").alias("debuts"),
    )


def _compute_completeness(counts_df: DataFrame) -> DataFrame:
    total_entities = counts_df.agg(F.sum("debuts")).scalar()
    with_expected_df = counts_df.drop("debuts").withColumn(
        "expected_entities", total_entities
    )
    completeness_pct = rounded_percent(
        "stored_entities + late_entities", "expected_entities"
    )
    return with_expected_df.withColumn("completeness_pct", completeness_pct)
