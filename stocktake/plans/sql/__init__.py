"""Reference results of the jobs as DuckDB SQL, one ``<job>.sql`` file each.

The statements read the four source tables registered as views under their
own names. The tests run them next to the Spark jobs and compare results.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
