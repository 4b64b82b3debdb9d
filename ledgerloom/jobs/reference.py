"""Reference SQL (DuckDB dialect) stating what several jobs return, in the plain form:
literal joins, global windows and max-and-match merges.  Each ``<job>.sql`` file sits in
this package beside the job's code; tests run it over the same tables, registered as views
under their names, and compare the rows with the job's."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text."""
    out = {}
    for item in resources.files("ledgerloom.jobs").iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
