"""Tests for column expressions: account codes, number parsing, ratios, names and paths."""

import math
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from outlay.functions import accounts, captions, names, numbers, paths, ratios
from outlay.functions.robust import QuantizationGrid
from tests.support import plain
from tests.support.dirty_tables import NUMBER_TEXTS

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate(spark, inputs: dict[str, list], *columns, kind=pa.string()) -> list[tuple]:
    table = pa.table({name: pa.array(values, kind) for name, values in inputs.items()})
    return [
        tuple(row) for row in spark.createDataFrame(table).select(*columns).collect()
    ]


def test_accounts_are_classified_by_trimmed_code(spark):
    expected = {
        "10 - Saúde": ("function", "10", None, None, False),
        "04": ("function", "04", None, None, False),
        "\t10\xa0 - a - b": ("function", "10", None, None, False),
        "10\n": ("function", "10", None, None, False),
        " 10.301 - x": ("subfunction", "10", "301", None, False),
        "FU10 - Demais Subfunções": ("aggregate", None, None, "10", False),
        "10-x": ("aggregate", None, None, None, True),
        "4 - x": ("aggregate", None, None, None, True),
        "10.30 - x": ("aggregate", None, None, None, True),
        "10x301 - x": ("aggregate", None, None, None, True),
        "1\n0": ("aggregate", None, None, None, True),
        "١٠ - x": ("aggregate", None, None, None, False),
        " - 10": ("aggregate", None, None, None, False),
        "": ("aggregate", None, None, None, False),
        None: ("unknown", None, None, None, None),
    }
    actual = evaluate(
        spark,
        {"account": list(expected)},
        accounts.account_level(),
        accounts.function_code(),
        accounts.subfunction_code(),
        accounts.remainder_code(),
        accounts.is_malformed(),
    )
    assert dict(zip(expected, actual)) == expected


def test_malformed_number_parses_to_null_without_affecting_other_rows(spark):
    texts = ["1.234,56", "-7,5", "0,125", "R$ 1,00", "", "12.500"]
    actual = evaluate(
        spark, {"t": texts}, numbers.parse_amount("t"), numbers.parse_count("t")
    )
    assert actual == [
        (Decimal("1234.56"), None),
        (Decimal("-7.50"), None),
        (Decimal("0.13"), None),
        (None, None),
        (None, None),
        (12500, 12500),
    ]


@few_examples
@given(st.lists(st.text("0159.,+- e", max_size=24), min_size=50, max_size=200))
def test_number_parsing_matches_python_reference(spark, texts):
    texts = [*texts, *NUMBER_TEXTS, "0" * 60 + "1,5", "0,00" + "4" + "9" * 60, "-0,001"]
    actual = evaluate(
        spark, {"t": texts}, numbers.parse_amount("t"), numbers.parse_count("t")
    )
    assert actual == [(plain.parse_amount(text), plain.count(text)) for text in texts]


def reference_percent(numerator: int, denominator: int, places: int) -> float | None:
    if not denominator:
        return None
    scaled = Fraction(100 * 10**places * numerator, denominator)
    return (
        math.floor(abs(scaled) + Fraction(1, 2))
        * (1 if scaled > 0 else -1)
        / 10**places
    )


@pytest.mark.parametrize("places", [1, 2])
def test_percentages_round_half_up_exactly_at_and_near_ties(spark, places):
    tie_denominator = 200 * 10**places
    cent_pairs = [
        (odd * scale + offset, sign * tie_denominator * scale)
        for odd in range(-41, 400, 2)
        for scale in (1, 7, 10**17 + 3)
        for offset in (-1, 0, 1)
        for sign in (-1, 0, 1)
    ]
    numerators, denominators = (
        [Decimal(value).scaleb(-2) for value in cents] for cents in zip(*cent_pairs)
    )
    percent = ratios.rounded_percent("part", "whole", places)
    actual = evaluate(
        spark,
        {"part": numerators, "whole": denominators},
        percent,
        kind=pa.decimal128(28, 2),
    )
    assert [value for (value,) in actual] == [
        reference_percent(*pair, places) for pair in cent_pairs
    ]
    assert "-0.0" not in {str(value) for (value,) in actual}


def test_extreme_ratio_does_not_overflow(spark):
    amounts = {"part": [Decimal(10**25)], "whole": [Decimal("0.01")]}
    columns = ratios.rounded_percent("part", "whole"), ratios.percent("part", "whole")
    actual = evaluate(spark, amounts, *columns, kind=pa.decimal128(28, 2))
    assert actual == [pytest.approx((1e29, 1e29))]


def test_mean_of_identical_rounded_values_is_exact(spark):
    actual = evaluate(
        spark, {"v": [0.1] * 3}, ratios.mean_of_rounded("v"), kind=pa.float64()
    )
    assert actual == [(0.1,)]


def test_quantized_median_ignores_nulls_and_is_robust_to_outliers(spark):
    grid = QuantizationGrid(step=0.5)
    values = {"v": [None, -1e9, 1.1, 2.4, 3.9, 1e9]}
    actual = evaluate(
        spark, values, grid.median("v"), grid.spread("v"), kind=pa.float64()
    )
    assert actual == [pytest.approx((2.5, 3 / 1.349))]


@pytest.mark.parametrize("middle", [0.0, -450.3, 12_345.6, 7.5e30])
def test_quantized_median_has_unbounded_range(spark, middle):
    values = {"v": [-1e99, middle, 1e99]}
    actual = evaluate(
        spark, values, QuantizationGrid(step=0.1).median("v"), kind=pa.float64()
    )
    assert actual == [pytest.approx((middle,), rel=1e-4)]


def test_entity_names_are_shortened_and_tagged(spark):
    alfa = "Prefeitura Municipal de Alfa-Mirim - AA"
    beta = "Beta"
    actual = evaluate(
        spark,
        {"entity": [alfa, beta, None]},
        names.short_name(),
        names.entity_tag("Alfa", beta),
        names.entity_tag("Alfa", "a", match="contains"),
    )
    assert actual == [
        ("Alfa-Mirim/AA", "other", "focus"),
        ("Beta", "comparison", "comparison"),
        (None, "other", "other"),
    ]


def test_captions_format_values_and_use_placeholder_for_nulls(spark):
    df = spark.sql(
        """VALUES (1005000000.00, 8040000000.00, 2), (-1.00, 4000.00, 26), (1.00, 16.00, 1),
        (7.00, 0.00, 1), (NULL, NULL, NULL) AS t(part, whole, position)"""
    )
    columns = [
        captions.format_billions("part"),
        captions.format_percent("part", "whole"),
        captions.format_rank(count="26"),
    ]
    assert df.select(*columns).collect() == [
        ("R$ 1.01 bi", "12.5%", "2º de 26"),
        ("R$ -0.00 bi", "-0.0%", "26º de 26"),
        ("R$ 0.00 bi", "6.3%", "1º de 26"),
        ("R$ 0.00 bi", "0.0%", "1º de 26"),
        ("N/D",) * 3,
    ]


def test_unknown_match_mode_is_rejected():
    with pytest.raises(ValueError, match="match must be"):
        names.matches_entity("Alfa", "similar")


def test_year_is_parsed_only_for_files_directly_in_year_folder(spark):
    expected = {
        "2024/a.zip": ("2024", 2024, True, False),
        "2024/A.ZIP": ("2024", 2024, False, False),
        "2024/old/a.CSV": ("2024", None, False, True),
        "drafts/a.zip": ("drafts", None, True, False),
        "2024/a.zip\n": ("2024", 2024, False, False),
        "a.zip": (None, None, False, False),
    }
    columns = (
        paths.top_folder(),
        paths.folder_year(),
        paths.is_archive(),
        paths.is_report(),
    )
    assert evaluate(spark, {"file_path": list(expected)}, *columns) == list(
        expected.values()
    )
