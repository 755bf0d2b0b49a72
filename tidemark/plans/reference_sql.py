"""DuckDB statements that state what the jobs return, for tests.

Each ``sql/<job>.sql`` file holds one statement over the landed tables as
views named after them.  ``{clean_bars}``, ``{valid_ticks}``,
``{forecasts}`` and ``{headline_scores}`` expand to shared definitions kept
in ``sql/_*.sql``.  A first line ``-- round: a, b`` reports those raw double
columns to 9 decimals, the same rule the jobs apply.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")
_PARTS = ("clean_bars", "valid_ticks", "forecasts", "headline_scores", "latest_titles",
          "confusion", "champions", "scaled_bars", "tick_fields", "tick_sentiment", "close_samples",
          "text_scores")


def _read(name: str) -> str:
    with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
        return fh.read()


def statement(job: str) -> str | None:
    """The reference statement for ``job``, or None when it has none."""
    path = os.path.join(_DIR, f"{job}.sql")
    if not os.path.exists(path):
        return None
    text = _read(f"{job}.sql")
    for part in _PARTS:
        key = "{" + part + "}"
        if key in text:
            text = text.replace(key, _read(f"_{part}.sql").strip())
    first = text.splitlines()[0] if text else ""
    m = re.match(r"--\s*round:\s*(.*)$", first)
    if m:
        cols = [c.strip() for c in m.group(1).split(",") if c.strip()]
        body = "\n".join(text.splitlines()[1:]).strip().rstrip(";")
        repl = ", ".join(f"floor({c} * 1e9 + 0.501) / 1e9 AS {c}" for c in cols)
        text = f"SELECT * REPLACE ({repl}) FROM (\n{body}\n) AS reported"
    return text.strip().rstrip(";")
