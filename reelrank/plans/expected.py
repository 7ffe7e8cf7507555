"""SQL statements of the expected results of the jobs whose results plain SQL can state.

Each ``sql/<job>.sql`` file is a single DuckDB-compatible statement over the raw tables
registered as views under their own names (``profiles``, ``titles``, ``title_listing``,
``list_entries``). Tests run it and compare its rows with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(package: str = "reelrank.plans") -> dict[str, str]:
    """``{job name: SQL text}`` for every job with an expected-result statement, from the
    ``sql`` folder of ``package``."""
    folder = resources.files(package) / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
