"""Entity resolution across changes of name and register code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.operators.components import connected_components
from outlay.operators.ledger import filter_named_entities
from outlay.schemas import REPORT_KEY
from outlay.workspace import checkpointed, materialize_lookup, broadcast_if_small


def resolve_entity_identities(ledger: DataFrame) -> DataFrame:
    """Map each name to its resolved entity's ``current_name`` and distinct name and year counts.

    Names that share a register code are linked transitively. The current name is the most recently
    reported one, with ties broken by name in ascending order.
    """
    report_codes = checkpointed(
        filter_named_entities(ledger).select(*REPORT_KEY, "entity_code").distinct()
    )
    # Link each name to one anchor per code to avoid generating every pair of names sharing a code.
    coded_reports = report_codes.filter("entity_code IS NOT NULL")
    anchors = materialize_lookup(
        coded_reports.groupBy("entity_code").agg(F.min("entity").alias("anchor"))
    )
    edges = coded_reports.join(anchors, "entity_code").select("entity", "anchor")
    components = broadcast_if_small(
        connected_components(edges).toDF("entity", "identity")
    )

    members = report_codes.join(components, "entity", "left").withColumn(
        "identity", F.coalesce("identity", "entity")
    )
    identities = members.groupBy("identity").agg(
        F.expr("min_by(entity, struct(-bigint(fiscal_year), entity))").alias(
            "current_name"
        ),
        F.count_distinct("entity").alias("name_count"),
        F.size(F.collect_set("fiscal_year")).cast("bigint").alias("year_count"),
    )
    names = members.select("entity", "identity").distinct()
    return names.join(materialize_lookup(identities), "identity").drop("identity")


def linked_reports(ledger: DataFrame) -> DataFrame:
    """Count rows, register codes and remarks per entity and year, and add the resolved identity."""
    reports = ledger.groupBy(*REPORT_KEY).agg(
        F.count("*").alias("row_count"),
        F.count("entity_code").alias("coded_rows"),
        F.count("remark").alias("remark_rows"),
        F.max("entity_code").alias("entity_code"),
    )
    return reports.join(resolve_entity_identities(ledger), "entity", "left")
