"""Plain-SQL statements of some job results, for cross-checking in another engine.

Each ``<job>.sql`` file sits beside the module that computes the job (operators, or sinks for exports)
and reads the recorded tables registered as views under their table names.
Only jobs whose rules SQL can state without a JSON or HTML parser have one.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = [Path(__file__).with_name("operators"), Path(__file__).with_name("sinks")]


def statements() -> dict[str, str]:
    """Job name -> SQL text."""
    return {p.stem: p.read_text() for folder in _FOLDERS for p in sorted(folder.glob("*.sql"))}
