"""Executive summary: three headline indicators per entity, compared with its peers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.ratios import (
    SHARE_PLACES,
    mean_of_rounded,
    ratio,
    rounded_percent,
    total,
)
from outlay.operators.ledger import filter_ledger
from outlay.operators.peers import with_peer_statistics
from outlay.operators.ranking import descending, with_row_number
from outlay.schemas import REPORT_KEY
from outlay.vocabulary import (
    ADMINISTRATION,
    COMMITTED,
    EDUCATION,
    FUNCTION,
    HOUSING,
    PAID,
)


def _headline_indicators(ledger: DataFrame, year: int) -> DataFrame:
    """Compute all three indicators per entity in a single aggregation."""
    filtered = filter_ledger(
        ledger, years=year, stages=[COMMITTED, PAID], levels=FUNCTION
    )
    is_housing, is_education, is_administration = (
        f"function_code = '{code}'" for code in (HOUSING, EDUCATION, ADMINISTRATION)
    )
    totals = (
        filtered.withColumn("is_paid", F.col("stage") == PAID)
        .groupBy(*REPORT_KEY)
        .agg(
            total(where=f"NOT is_paid AND {is_housing}").alias("housing_committed"),
            total(where=f"is_paid AND {is_housing}").alias("housing_paid"),
            total(where=f"is_paid AND {is_education}").alias("education_paid"),
            F.expr(f"max(population) FILTER (WHERE is_paid AND {is_education})").alias(
                "population"
            ),
            total(where=f"is_paid AND {is_administration}").alias("admin_paid"),
            # Rows with a null entity span many cities, so their sum is not a valid denominator.
            total(where="is_paid AND entity IS NOT NULL").alias("total_paid"),
        )
    )
    return totals.select(
        *REPORT_KEY,
        rounded_percent("housing_paid", "housing_committed").alias("housing_rate_pct"),
        ratio("education_paid", "population").alias("education_per_capita"),
        rounded_percent("admin_paid", "total_paid", SHARE_PLACES).alias(
            "admin_share_pct"
        ),
    )


def findings_summary(ledger: DataFrame, year: int) -> DataFrame:
    """Return housing execution, education spend per capita with rank, and administration share."""
    ranked = with_row_number(
        _headline_indicators(ledger, year),
        descending("education_per_capita", "entity"),
        within=["fiscal_year"],
    )
    comparison = with_peer_statistics(
        ranked,
        ["fiscal_year"],
        housing_mean=mean_of_rounded("housing_rate_pct"),
        education_count=F.count("education_per_capita"),
        admin_mean=mean_of_rounded("admin_share_pct", SHARE_PLACES),
    )
    return comparison.selectExpr(
        "entity",
        "housing_rate_pct",
        "housing_rate_pct - housing_mean AS housing_gap",
        "education_per_capita",
        "if(education_per_capita IS NULL, NULL, position) AS education_position",
        "education_count",
        "admin_share_pct",
        "admin_share_pct - admin_mean AS admin_gap",
    )
