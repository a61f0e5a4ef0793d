"""Standard reports and their SQL statements, where defined."""

import sys

from outlay.queries.index import standard_reports

REPORTS = standard_reports()
SQL_STATEMENTS = {
    name: statement
    for name, report in REPORTS.items()
    if (
        statement := getattr(
            sys.modules[report.__module__], f"{name.upper()}_SQL", None
        )
    )
}
