"""Parse the spending hierarchy from an account label such as ``10.301 - Primary care``.

The code is the text before the first `` - ``, trimmed of Unicode whitespace. ``NN`` is a budget
function, ``NN.NNN`` is one of its subfunctions and ``FUNN`` is the remainder not covered by any
listed subfunction. Each helper takes the name of the account column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from outlay.vocabulary import AGGREGATE, FUNCTION, SUBFUNCTION, UNKNOWN

_PADDING = r"\p{IsWhite_Space}*+"


def _extract_group_sql(account_col: str, code_pattern: str) -> str:
    """Build SQL to extract the group in ``code_pattern``; empty unless the full code matches."""
    pattern = rf"\A{_PADDING}{code_pattern}{_PADDING}\z"
    return f"regexp_extract(substring_index({account_col}, ' - ', 1), r'{pattern}', 1)"


def _valid_code_sql(account_col: str) -> str:
    """Build SQL to extract ``NN`` or ``NN.NNN``. Derived columns share one regex match per row."""
    return _extract_group_sql(account_col, r"([0-9]{2}(?:\.[0-9]{3})?+)")


def account_level(account_col: str = "account") -> Column:
    """Classify as ``function``, ``subfunction``, ``aggregate`` (other) or ``unknown`` (null)."""
    level_by_length = f"map(2, '{FUNCTION}', 6, '{SUBFUNCTION}', 0, '{AGGREGATE}')"
    return F.expr(
        f"coalesce({level_by_length}[octet_length({_valid_code_sql(account_col)})], '{UNKNOWN}')"
    )


def function_code(account_col: str = "account") -> Column:
    """Extract ``NN`` from a function or subfunction code; null otherwise."""
    return F.expr(f"nullif(substr({_valid_code_sql(account_col)}, 1, 2), '')")


def subfunction_code(account_col: str = "account") -> Column:
    """Extract a subfunction's ``NNN`` suffix; null otherwise. It is not unique across functions."""
    return F.expr(f"nullif(substr({_valid_code_sql(account_col)}, 4), '')")


def remainder_code(account_col: str = "account") -> Column:
    """Extract ``NN`` from a function's remainder code ``FUNN``; null otherwise."""
    return F.expr(f"nullif({_extract_group_sql(account_col, 'FU([0-9]{2})')}, '')")


def is_malformed(account_col: str = "account") -> Column:
    """Check whether the code starts with a digit but is not a valid function or subfunction."""
    first_digit = _extract_group_sql(account_col, "([0-9])(?s:.*)")
    return F.expr(f"{_valid_code_sql(account_col)} = '' AND {first_digit} != ''")
