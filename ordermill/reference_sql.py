"""DuckDB statements of what the named jobs compute, kept beside their code.

Each ``<name>.sql`` file in the package states the result of the job of the
same name over tables registered as views under their own names
(``po_staging``, ``po_orders``, ...).  The test suite runs them in DuckDB and
compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("ordermill.operators", "ordermill.plans")


def reference_sql() -> dict[str, str]:
    """Every statement, by job name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def statement(name: str) -> str:
    return reference_sql()[name]
