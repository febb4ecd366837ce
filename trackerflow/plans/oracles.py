"""SQL statements of what some queries return, written against the input
tables registered as views under their own names.

Each statement sits in ``sql/<query>.sql`` beside this module, named for the
query whose result it states.  Files whose names start with ``_`` hold shared
common-table expressions; a statement whose first line reads
``-- with: _a, _b`` is run with those expressions in front of it (a statement
that adds expressions of its own continues the list with a leading comma;
``-- with recursive:`` allows a recursive one).
The statements are independent checks of the DataFrame plans: the tests run
them in DuckDB over the same Parquet tables and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def compose(name: str) -> str:
    """The full statement of query ``name``, with the shared expressions it names."""
    text = _read(f"{name}.sql")
    first = text.splitlines()[0] if text else ""
    recursive = first.startswith("-- with recursive:")
    if not (first.startswith("-- with:") or recursive):
        return text
    parts = [p.strip() for p in first.split(":", 1)[1].split(",") if p.strip()]
    shared = ",\n".join(_strip_comments(_read(f"{p}.sql")) for p in parts)
    head = "WITH RECURSIVE " if recursive else "WITH "
    return head + shared + "\n" + _strip_comments(text)


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every statement in the sql folder."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = compose(name[:-4])
    return out
