"""Reference SQL kept beside the plans.

Each ``<query>.sql`` file in this folder states, in plain SQL over the
landed tables (``song_files``, ``listen_events``, ``csv_event_rows``,
``shop_behavior``, ``shop_electronics``, ``shop_jewelry``), what the query
of the same name returns.  The tests run it with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))
