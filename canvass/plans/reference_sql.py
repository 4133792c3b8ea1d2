"""DuckDB statements that state independently what some reports return.

``sql/survey_pipeline.sql`` spells out validation, the survey table, cleaning
and the default segment as a WITH list; each ``sql/<report>.sql`` continues
it with the report's own SELECT.  The statements read the warehouse tables as
views named after them (``responses``, ``scale_levels``, ``option_labels``,
``collectors``).  Tests run them next to the Spark plans and compare results.
"""

from __future__ import annotations

from importlib import resources

_PIPELINE = "survey_pipeline"


def _read(name: str) -> str:
    return resources.files("canvass.plans").joinpath("sql", f"{name}.sql").read_text()


def names() -> list[str]:
    folder = resources.files("canvass.plans").joinpath("sql")
    out = [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in out if n != _PIPELINE)


def statement(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    return _read(_PIPELINE) + _read(name)


def all_sql() -> dict[str, str]:
    return {n: statement(n) for n in names()}
