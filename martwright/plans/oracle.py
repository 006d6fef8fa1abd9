"""Independent SQL statements of what the named queries return.

Each ``sql/<query>.sql`` file is reference SQL (DuckDB dialect) for the query
of the same name.  It reads the landed tables as views named after them and
computes the result with plain SQL, without any of the Spark code paths, so
tests can compare the two.  ``{loaded_fact}`` in a statement stands for the
common table expressions of ``sql/loaded_fact.sql``: the fact after loading
every landing batch in order; ``{quote_entries}`` and ``{indicator_records}``
likewise stand for the parsed feed payloads.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {"loaded_fact", "quote_entries", "indicator_records"}


def _read(name: str) -> str:
    return resources.files("martwright.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def statements() -> dict[str, str]:
    """Reference SQL per query name."""
    folder = resources.files("martwright.plans").joinpath("sql")
    shared = {name: _read(name).strip() for name in _SHARED}
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        name = entry.name.removesuffix(".sql")
        if not entry.name.endswith(".sql") or name in _SHARED:
            continue
        text = entry.read_text(encoding="utf-8")
        for key, body in shared.items():
            text = text.replace("{" + key + "}", body)
        out[name] = text.strip()
    return out


ORACLE_SQL: dict[str, str] = statements()
