"""Reference SQL kept beside the operators, as an independent statement of what
a query returns.  It is plain SQL over the input tables registered as views
under their own names (``stg_sales``, ``dim_products``, ...), written for an
embedded SQL engine, and is used by the test suite to check the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("shelfstar.operators.sql", "shelfstar.plans.sql")


def available() -> dict[str, str]:
    """Every reference statement, by query name."""
    out: dict[str, str] = {}
    for package in _FOLDERS:
        try:
            root = resources.files(package)
        except ModuleNotFoundError:
            continue
        for entry in root.iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text()
    return out


def statement(name: str) -> str:
    return available()[name]
