"""Deterministic median and spread aggregates that are robust to outliers.

Quantile sketches vary slightly with partitioning, and an exact percentile holds every distinct
value in memory. Quantizing values to a grid first reduces the exact percentile's state to a
small, mergeable histogram.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

_SIGNIFICANT_BITS = 14


@dataclass(frozen=True)
class QuantizationGrid:
    """A grid spaced by ``step`` near zero that widens further out, keeping four significant digits.

    The grid is unbounded, but each doubling of the range adds only a few thousand points.
    """

    step: float

    def snap(self, value: str) -> Column:
        """Round a column or SQL expression to the nearest grid point, preserving nulls."""
        exponent = f"ceil(log2(abs({value}) / {self.step}D)) - {_SIGNIFICANT_BITS}"
        step = f"({self.step}D * pow(2, greatest({exponent}, 0)))"
        return F.expr(f"rint(({value}) / {step}) * {step} + 0D")

    def median(self, value: str) -> Column:
        """Return an aggregate expression for the median of the quantized values."""
        return F.percentile(self.snap(value), 0.5)

    def spread(self, value: str) -> Column:
        """Return an aggregate expression for a robust standard deviation based on the IQR."""
        quartiles = F.percentile(self.snap(value), [0.25, 0.75])
        return (quartiles[1] - quartiles[0]) / _IQR_PER_STDDEV
