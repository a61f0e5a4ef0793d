"""Format numbers as dashboard display strings. Arguments are column names.

Ties round away from zero, and a negative value keeps its sign even if it rounds to zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.functions.ratios import rounded_percent

NOT_AVAILABLE = "N/D"


def format_billions(amount_col: str) -> Column:
    """Format an amount in billions, e.g. ``R$ 4.70 bi``."""
    billions = F.expr(f"string(round(abs({amount_col}) * 0.000000001BD, 2))")
    return _or_not_available(
        F.concat(F.lit("R$ "), _sign_prefix(amount_col), billions, F.lit(" bi"))
    )


def format_percent(numerator: str, denominator: str) -> Column:
    """Format a ratio as a percentage, e.g. ``85.2%``; a zero denominator gives ``0.0%``."""
    abs_percent = F.when(F.col(denominator) == 0, 0.0).otherwise(
        F.abs(rounded_percent(numerator, denominator))
    )
    text = F.concat(
        _sign_prefix(f"sign({numerator}) * sign({denominator})"),
        F.format_string("%.1f%%", abs_percent),
    )
    return _or_not_available(F.when(F.isnotnull(abs_percent), text))


def format_rank(rank: str = "position", count: str = "entity_count") -> Column:
    """Format a rank out of a total, e.g. ``2º de 26``."""
    return _or_not_available(F.expr(f"string({rank}) || 'º de ' || string({count})"))


def format_comparison() -> Column:
    """Build a caption from ``focus_name``, ``compare_name``, ``direction``, ``difference_pp``."""
    direction_word = F.expr("if(direction = 'more', 'mais', 'menos')")
    difference_text = F.format_string(
        "%.2f p.p. a %s do que", "difference_pp", direction_word
    )
    comparison_text = F.when(F.col("direction") == "same", "o mesmo que").otherwise(
        difference_text
    )
    template = "Nos pagamentos de %s, a função pesa %s nos de %s."
    sentence = F.format_string(template, "focus_name", comparison_text, "compare_name")
    return F.when(F.isnotnull("direction"), sentence)


def _sign_prefix(value: str) -> Column:
    return F.expr(f"if({value} < 0, '-', '')")


def _or_not_available(text: Column) -> Column:
    return F.coalesce(text, F.lit(NOT_AVAILABLE))
