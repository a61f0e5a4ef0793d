"""Selection parameters for studies and dashboard views."""

from collections.abc import Sequence
from dataclasses import dataclass

from outlay.functions.names import Match
from outlay.operators.unprocessed import MATERIAL_COMMITMENT
from outlay.vocabulary import (
    ADMINISTRATION,
    CITIZENS_RIGHTS,
    EDUCATION,
    HEALTH,
    HOUSING,
    SECURITY,
    URBAN_WORKS,
)


@dataclass(frozen=True)
class Selection:
    """The entity, years, functions and thresholds of a study or a dashboard view.

    ``year`` applies to single-year indicators and ``years`` to time series. Exclude any year that
    is still being filed from both, because its peer means cover only the early filers.
    """

    focus: str
    year: int
    years: Sequence[int]
    match: Match = "exact"
    comparison: str | None = None
    per_capita_functions: Sequence[str] = (HEALTH, EDUCATION)
    share_function: str = ADMINISTRATION
    drilldown_function: str = HOUSING
    series_function: str = HEALTH
    watched_functions: Sequence[str] = (
        HOUSING,
        SECURITY,
        CITIZENS_RIGHTS,
        URBAN_WORKS,
        EDUCATION,
    )
    min_committed: int = MATERIAL_COMMITMENT
    min_entities: int = 15
    ranking_size: int = 15
