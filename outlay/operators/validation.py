"""Row-level data quality checks for report lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.functions.accounts import is_malformed
from outlay.functions.numbers import with_parsed_numbers
from outlay.operators.ledger import classify_accounts, filter_ledger
from outlay.vocabulary import FUNCTION, SUBFUNCTION


def with_rejection_reasons(lines: DataFrame) -> DataFrame:
    """Add parsed numeric columns and an array of rejection ``reasons``, empty for valid lines.

    Negative amounts, unknown stages and duplicate lines are allowed, as valid reports contain them.
    """
    classified = classify_accounts(with_parsed_numbers(lines))
    parent_codes = (
        filter_ledger(classified, levels=FUNCTION).select("function_code").distinct()
    )
    # Safe to broadcast: function codes have two digits, so there are at most 100 rows.
    joined = classified.join(
        F.broadcast(parent_codes.withColumn("has_parent", F.lit(True))),
        "function_code",
        "left",
    )
    rejection_rules = {
        "missing_entity": F.expr("coalesce(entity, '') = ''"),
        "missing_stage": F.expr("coalesce(stage, '') = ''"),
        "missing_account": F.expr("coalesce(account, '') = ''"),
        "bad_amount": F.isnull("amount"),
        "bad_population": F.expr("coalesce(population, 0) <= 0"),
        "malformed_code": is_malformed(),
        "orphan_subfunction": F.isnull("has_parent")
        & (F.col("account_level") == SUBFUNCTION),
    }
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, reason)
                for reason, condition in rejection_rules.items()
            )
        )
    )
    return joined.select(
        *lines.columns, "population", "amount", reasons.alias("reasons")
    )
