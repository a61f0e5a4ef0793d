"""Parse numbers with a decimal comma and dots as thousands separators, such as ``1.234,56``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.schemas import AMOUNT_TYPE


def _normalize_number_text(text: Column | str) -> Column:
    """Trim spaces, remove thousands separators and replace the decimal comma with a point."""
    return F.replace(F.replace(F.trim(text), F.lit(".")), F.lit(","), F.lit("."))


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast only text that matches ``pattern``; a plain cast also accepts exponents and tabs."""
    return F.regexp_extract(
        _normalize_number_text(text), rf"\A{pattern}\z", 0
    ).try_cast(data_type)


def parse_amount(text: Column | str) -> Column:
    """Parse an amount, rounded to cents with ties away from zero; null if invalid or too large."""
    return _cast_if_matches(text, r"[+-]?[0-9]++(?:\.[0-9]++)?", AMOUNT_TYPE)


def parse_count(text: Column | str) -> Column:
    """Parse an integer; null if invalid or too large."""
    return _cast_if_matches(text, "[+-]?[0-9]++", "bigint")


def with_parsed_numbers(df: DataFrame) -> DataFrame:
    """Add ``amount`` and ``population``, parsing each value of their text columns independently."""
    return df.withColumns(
        {
            "amount": parse_amount("amount_text"),
            "population": parse_count("population_text"),
        }
    )
