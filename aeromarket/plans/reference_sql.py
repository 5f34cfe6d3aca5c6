"""Reference SQL of the reports, for checking the Spark jobs against another engine.

Each report with a fully determined result has a ``sql/<report>.sql`` file written
in portable SQL (DuckDB dialect) over views named after the tables. The SQL is
written independently of the Spark plans: joins and explicit relabelling where the
jobs use single-scan algebra, correlated counts where they use window ranks.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("aeromarket.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(report: str) -> str:
    return (resources.files("aeromarket.plans") / "sql" / f"{report}.sql").read_text()
