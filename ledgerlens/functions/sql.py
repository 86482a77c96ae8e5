"""Reference SQL statements kept beside the queries they state (DuckDB dialect, input
tables registered as views under their names). Report statements also read the segment table,
as a view named ``segments``, and statements about one date take it as the parameter ``as_of``."""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text()
