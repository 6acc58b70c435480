"""Job registry and the reference SQL for each job's output."""

import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from barwise.plans import (
    audits,
    correlations,
    dashboard,
    editions,
    history,
    ingest,
    learning,
    market,
    performance,
    report,
    signals,
    stores,
    watchlists,
)
from barwise.streaming import bars, feed

MODULES = (
    report,
    editions,
    ingest,
    stores,
    audits,
    history,
    correlations,
    performance,
    signals,
    watchlists,
    market,
    dashboard,
    learning,
    bars,
    feed,
)
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name) for module in MODULES for name in module.__all__
}
# The jobs above read the input tables. These read a directory of downloads or a report instead.
FILE_JOBS: dict[str, Callable[..., DataFrame]] = {
    "load_wide_files": stores.load_wide_files,
    "report_changes": editions.report_changes,
}


def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in ("barwise.plans", "barwise.streaming")
        for file in (resources.files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def sql_statements() -> dict[str, str]:
    """Return an equivalent DuckDB query over the input tables for each job with a SQL file.

    A file's ``-- uses:`` line lists the files it depends on, which are prepended as common table
    expressions.
    """
    sql_files = _load_sql_files()

    def resolve_deps(name: str) -> list[str]:
        direct_deps = " ".join(
            re.findall(r"^-- uses: (.*)$", sql_files[name], re.MULTILINE)
        ).split()
        return [
            *dict.fromkeys(cte for dep in direct_deps for cte in resolve_deps(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_files[cte]})" for cte in resolve_deps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in JOBS if name in sql_files}
