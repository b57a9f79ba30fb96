"""Reference SQL for the reports, for checking them against an independent engine.

Each ``sql/<report>.sql`` file states in plain SQL (DuckDB dialect, over the input
tables registered as views under their own names) what the report returns. Files
whose names start with ``_`` are shared common table expressions, included with
``{{name}}``. The SQL favours the most direct formulation (for example a ``lag``
window per user for visit flags) over the scalable one used by the jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _fragment(name: str) -> str:
    text = (SQL_DIR / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def oracle(name: str) -> str:
    """The reference SQL of one report, with shared fragments expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: _fragment(m.group(1)), text)


def all_oracles() -> dict[str, str]:
    return {p.stem: oracle(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
