"""Data quality checks for inconsistent or double-counted amounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from outlay.functions.accounts import remainder_code
from outlay.functions.ratios import percent, rounded_percent, total, total_or_zero
from outlay.operators.ledger import (
    MEASURE_STAGES,
    Years,
    filter_named_entities,
    filter_ledger,
)
from outlay.operators.ranking import descending, top_n
from outlay.schemas import REPORT_KEY, TOTAL_TYPE
from outlay.vocabulary import (
    FUNCTION,
    FUNCTIONS_TOTAL,
    INTRA_BUDGET_TOTAL,
    PAID,
    SUBFUNCTION,
)
from outlay.workspace import materialize_lookup

_STAGE_KEY = [*REPORT_KEY, "stage"]


def intra_budget_split(ledger: DataFrame, year: int) -> DataFrame:
    """Split each entity's payments into intra-budget (between its own bodies) and other totals."""
    total_accounts = [INTRA_BUDGET_TOTAL, FUNCTIONS_TOTAL]
    payments = filter_ledger(
        filter_named_entities(ledger), years=year, stages=PAID, accounts=total_accounts
    )
    return payments.groupBy("entity", "account").agg(total().alias("paid"))


def intra_budget_weight(ledger: DataFrame, years: Years) -> DataFrame:
    """Compute each report's intra-budget payments as a percentage of all its other payments.

    Function amounts exclude intra-budget payments, so this measures what the indicators omit.
    """
    total_accounts = {"intra_paid": INTRA_BUDGET_TOTAL, "other_paid": FUNCTIONS_TOTAL}
    payments = filter_ledger(
        filter_named_entities(ledger),
        years=years,
        stages=PAID,
        accounts=total_accounts.values(),
    )
    sums = (
        total(where=f"account = '{account}'").alias(name)
        for name, account in total_accounts.items()
    )
    reports = payments.groupBy(*REPORT_KEY).agg(*sums)
    return reports.withColumn("intra_pct", rounded_percent("intra_paid", "other_paid"))


def top_intra_budget(ledger: DataFrame, year: int, n: int = 10) -> DataFrame:
    """Return the top ``n`` entities by intra-budget payments."""
    payments = filter_ledger(
        ledger, years=year, stages=PAID, accounts=INTRA_BUDGET_TOTAL
    )
    totals = payments.groupBy(*_STAGE_KEY).agg(total().alias("paid"))
    return top_n(totals, descending("paid", "entity"), n)


def double_counting_audit(ledger: DataFrame) -> DataFrame:
    """Sum amounts by level per report and stage; ``balanced`` means functions match the total."""
    account = F.col("account")
    level = F.col("account_level")
    conditions = {
        "reported_total": account == FUNCTIONS_TOTAL,
        "intra_total": account == INTRA_BUDGET_TOTAL,
        "function_sum": level == FUNCTION,
        "subfunction_sum": level == SUBFUNCTION,
        "remainder_sum": F.isnotnull(remainder_code()),
        "other_sum": F.lit(True),
    }
    category = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return (
        ledger.dropna(subset=_STAGE_KEY)
        .withColumn("part", category)
        .groupBy(*_STAGE_KEY)
        .agg(
            *(
                total_or_zero(where=f"part = '{name}'").alias(name)
                for name in conditions
            )
        )
        .withColumn("balanced", F.expr("function_sum = reported_total"))
    )


def hierarchy_reconciliation(ledger: DataFrame) -> DataFrame:
    """Find functions whose subfunctions and remainder line do not sum to the reported amount.

    A function has few rows per stage, so many partial sums are shuffled and row width matters.
    Function codes and standard stages are encoded as integers; other stages stay strings. Detail
    amounts are shuffled as a difference from the function amount, which is zero when they reconcile.
    """
    stages = F.lit(list(MEASURE_STAGES.values()))
    # Grand totals are cheap to filter. Other rows with no function form a zero-difference group
    # that is dropped after aggregation, which is cheaper than matching every account again.
    encoded = (
        ledger.dropna(subset=_STAGE_KEY)
        .filter(~F.col("account").isin(FUNCTIONS_TOTAL, INTRA_BUDGET_TOTAL))
        .withColumn(
            "function_no", F.coalesce("function_code", remainder_code()).cast("int")
        )
        .withColumn(
            "is_own", F.expr(f"nvl2(function_no, account_level = '{FUNCTION}', NULL)")
        )
        .withColumn("stage_no", F.array_position(stages, F.col("stage")))
        .withColumn("other_stage", F.expr("if(stage_no = 0, stage, NULL)"))
    )
    totals = encoded.groupBy("function_no", "stage_no", "other_stage", *REPORT_KEY).agg(
        total_or_zero("if(is_own, amount, -amount)", "is_own IS NOT NULL").alias(
            "difference"
        ),
        F.when(~F.bool_or("is_own"), "no_function")
        .when(F.bool_and("is_own"), "no_detail")
        .otherwise("mismatch")
        .alias("problem"),
        total_or_zero(where="is_own").alias("function_amount"),
    )
    return totals.filter("difference != 0").select(
        *REPORT_KEY,
        F.coalesce("other_stage", F.get(stages, F.col("stage_no") - 1)).alias("stage"),
        F.lpad(F.col("function_no").cast("string"), 2, "0").alias("function_code"),
        "function_amount",
        F.expr("function_amount - difference").cast(TOTAL_TYPE).alias("detail_amount"),
        "difference",
        "problem",
    )


def duplicate_ledger_keys(ledger: DataFrame) -> DataFrame:
    """Find duplicate ledger keys; ``repeated_amount`` is the excess added by exact duplicates.

    Most keys are unique. Counting key hashes filters those out at a tenth of the shuffle size, and
    grouping by the full key afterwards removes false positives from hash collisions.
    """
    key_columns = [*_STAGE_KEY, "account"]
    hashed = ledger.withColumn("cell_hash", F.xxhash64(*key_columns))
    duplicate_hashes = (
        hashed.groupBy("cell_hash").count().filter("count > 1").select("cell_hash")
    )
    return (
        hashed.join(materialize_lookup(duplicate_hashes), "cell_hash", "left_semi")
        .groupBy(*key_columns, "amount")
        .agg(F.count("*").alias("copies"))
        .groupBy(*key_columns)
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("amount").alias("distinct_amounts"),
            total("amount * copies").alias("amount_sum"),
            total("amount * (copies - 1)").alias("repeated_amount"),
        )
        .filter("row_count > 1")
    )


def population_audit(ledger: DataFrame) -> DataFrame:
    """Return each report's population with its validation status and year-over-year change."""
    reports = (
        filter_named_entities(ledger)
        .groupBy(*REPORT_KEY)
        .agg(
            F.min("population").alias("least_population"),
            F.max("population").alias("population"),
        )
    )
    status = (
        F.when(F.isnull("population"), "missing")
        .when(F.expr("population <= 0"), "not_positive")
        .when(F.expr("population != least_population"), "conflicting")
        .otherwise("ok")
    )
    previous_year_window = (
        Window.partitionBy("entity").orderBy("fiscal_year").rangeBetween(-1, -1)
    )
    previous_population = (
        F.max("population").over(previous_year_window).cast(TOTAL_TYPE)
    )
    return (
        reports.withColumns({"status": status, "previous": previous_population})
        .withColumn("change_pct", percent("population - previous", "previous"))
        .drop("previous")
    )
