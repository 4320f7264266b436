"""Reference SQL: what some queries return, stated relationally.

Each ``sql/<query>.sql`` file computes one query's result over the raw input
tables (registered as views under their own names) with joins, unnests and
window functions instead of the array expressions the Spark jobs use, so the
two can be compared as independent statements of the same result. Queries
whose result cannot be stated this way (classification by styles, document
parsing, loads) have no file.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).with_name("sql")


def names() -> list[str]:
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def text(name: str) -> str:
    return (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
