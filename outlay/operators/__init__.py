"""Indicators and data quality checks, implemented as DataFrame transformations.

A ``ledger`` argument must be a cleaned ledger: either ``ledger.clean_ledger(raw)`` or a stored one.
Results cover all entities and are unsorted; rankings include a ``position`` column.
"""
