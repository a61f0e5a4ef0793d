"""Match, tag and shorten entity names."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.vocabulary import ENTITY_PREFIX

Match = Literal["exact", "contains"]


def matches_entity(name: Column | str | None, match: Match = "exact") -> Column:
    """Check whether ``entity`` equals or contains ``name`` (case- and accent-sensitive)."""
    if match == "exact":
        return F.col("entity") == F.lit(name)
    if match == "contains":
        return F.contains("entity", F.lit(name))
    raise ValueError(f"match must be 'exact' or 'contains', not {match!r}")


def entity_tag(
    focus: Column | str, comparison: Column | str | None = None, match: Match = "exact"
) -> Column:
    """Tag each entity as ``focus``, ``comparison`` or ``other``; ``focus`` takes precedence."""
    return (
        F.when(matches_entity(focus, match), "focus")
        .when(matches_entity(comparison, match), "comparison")
        .otherwise("other")
    )


def plain_name(entity: Column | str = "entity") -> Column:
    """Strip the official prefix from the entity name, leaving ``Town - ST``."""
    return F.replace(entity, F.lit(ENTITY_PREFIX))


def short_name(entity: Column | str = "entity") -> Column:
    """Format the entity name for chart titles: ``Town/ST``."""
    return F.replace(plain_name(entity), F.lit(" - "), F.lit("/"))
