"""Finding the entry points by name, and the plain SQL that states what each of them returns."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

AIRLINE_PACKAGES = (
    "plans.upkeep",
    "plans.flights",
    "plans.bookings",
    "plans.seats",
    "plans.crews",
    "plans.travellers",
    "plans.traffic",
    "plans.forecasts",
    "streaming",
)

_USES_PREFIX = "-- Uses:"


def entry_points(
    packages: Sequence[str] = AIRLINE_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Every function in the packages' ``queries`` that takes a session and an input folder, by name."""
    modules = [import_module(f"tarmac.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def build_duckdb_sql(name: str) -> str:
    """DuckDB SQL for a result, over views that are named like the input tables.

    A file may read other files as if they were views. It lists them in a ``-- Uses:`` line.
    """
    files = find_sql_files()
    views: dict[str, str] = {}

    def include(view: str) -> None:
        text = files[view].read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_PREFIX):
                for used in line.removeprefix(_USES_PREFIX).split(","):
                    include(used.strip())
        views.setdefault(view, text)

    include(name)
    return (
        "WITH "
        + ",\n".join(f"{view} AS (\n{text})" for view, text in views.items())
        + f"\nSELECT * FROM {name}"
    )
