"""Access to the reference SQL files kept beside the code they check.

Each ``.sql`` file states, in DuckDB SQL over the raw tables, what one job returns. They
are written independently of the Spark plans (flat joins instead of pre-aggregation) and
serve as test oracles.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """The text of ``<name>.sql`` inside ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
