"""Spending breakdowns by subfunction.

Remainder lines have no subfunction, so these totals may be lower than the function totals.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.accounts import subfunction_code
from outlay.functions.ratios import percent, total
from outlay.operators.ledger import Years, filter_named_entities, filter_ledger
from outlay.schemas import TOTAL_TYPE
from outlay.vocabulary import COMMITTED, PAID, SUBFUNCTION


def build_spending_hierarchy(
    ledger: DataFrame, years: Years, owner: Sequence[str] = ("entity",)
) -> DataFrame:
    """Roll up payments per ``owner`` into subfunction, function and root nodes with ``parent_pct``.

    Only subfunctions with a positive sum become leaves, as an area chart cannot draw the others.
    """
    hierarchy_keys = [*owner, "function_label", "subfunction_label"]
    payments = filter_ledger(
        filter_named_entities(ledger), years=years, stages=PAID, levels=SUBFUNCTION
    )
    leaves = (
        payments.groupBy(*hierarchy_keys).agg(total().alias("paid")).filter("paid > 0")
    )
    # Unlike grouping sets, this avoids a shuffle when the input is already partitioned by owner.
    label_columns = {
        "function_label": F.expr("if(node_level = 'root', NULL, function_label)"),
        "subfunction_label": F.expr(
            "if(node_level = 'subfunction', subfunction_label, NULL)"
        ),
    }
    nodes = (
        leaves.withColumn(
            "node_level", F.explode(F.lit(["subfunction", "function", "root"]))
        )
        .withColumns(label_columns)
        .groupBy(*hierarchy_keys, "node_level")
        .agg(total("paid").alias("paid"))
    )
    # Siblings sum to their parent's total. Each window holds one entity's functions or one
    # function's accounts, so its size is bounded by the chart of accounts, not the input size.
    parent_label = F.expr("if(node_level = 'subfunction', function_label, NULL)")
    sibling_window = Window.partitionBy(*owner, "node_level", parent_label)
    with_parent_total = nodes.withColumn(
        "parent_paid", F.sum("paid").over(sibling_window).cast(TOTAL_TYPE)
    )
    parent_pct = F.when(F.col("node_level") != "root", percent("paid", "parent_paid"))
    return with_parent_total.select(
        *owner,
        "node_level",
        *hierarchy_keys[-2:],
        "paid",
        parent_pct.alias("parent_pct")
    )


def compute_subfunction_concentration(ledger: DataFrame, year: int) -> DataFrame:
    """Find the top subfunction by committed amount, and its share, per entity and function."""
    commitments = filter_ledger(
        filter_named_entities(ledger), years=year, stages=COMMITTED, levels=SUBFUNCTION
    )
    keys = ["entity", "function_code"]
    subfunction_totals = commitments.groupBy(
        *keys, subfunction_code().alias("code")
    ).agg(total().alias("part"))
    function_totals = (
        subfunction_totals.filter("part > 0")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("subfunction_count"),
            total("part").alias("committed"),
            F.expr("function_code || '.' || min_by(code, struct(-part, code))").alias(
                "top_code"
            ),
            F.max("part").alias("top_part"),
        )
    )
    return function_totals.withColumn("top_pct", percent("top_part", "committed")).drop(
        "top_part"
    )


def aggregate_shared_subfunctions(ledger: DataFrame) -> DataFrame:
    """Aggregate yearly payments for subfunctions that appear under multiple functions."""
    payments = filter_ledger(ledger, stages=PAID, levels=SUBFUNCTION)
    totals = payments.groupBy(
        "fiscal_year", subfunction_code().alias("subfunction_code")
    ).agg(
        F.count_distinct("function_code").alias("function_count"),
        F.count_distinct("entity").alias("entity_count"),
        total().alias("paid"),
    )
    # Subfunction codes have three digits, so each window partition has at most 1,000 rows.
    year_paid = F.sum("paid").over(Window.partitionBy("fiscal_year")).cast(TOTAL_TYPE)
    return (
        totals.withColumn("year_paid", year_paid)
        .filter("function_count > 1")
        .withColumn("share_pct", percent("paid", "year_paid"))
        .drop("year_paid")
    )
