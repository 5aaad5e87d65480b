"""DuckDB SQL that states what each job returns, over the lake tables
registered as views under their names.  The tests run it to check the Spark
jobs against an independent engine.

Files named ``_<fragment>.sql`` hold shared subqueries (the typed reading
layers, hourly features).  A job's SQL pastes one in with ``@fragment@``; a
fragment may take one argument, written ``@fragment(arg)@`` and used as
``$1`` inside the fragment.  Times are naive UTC timestamps.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"@([a-z_]+)(?:\(([^)@]*)\))?@")


def expand(text: str) -> str:
    """Paste the fragments named in ``text`` into it."""
    return _expand(text)


def _expand(text: str) -> str:
    def repl(m: re.Match) -> str:
        body = (_HERE / f"_{m.group(1)}.sql").read_text(encoding="utf-8").strip().rstrip(";")
        if m.group(2) is not None:
            body = body.replace("$1", m.group(2))
        return _expand(body)
    return _REF.sub(repl, text)


def load(name: str) -> str:
    """The SQL of one job with its fragments pasted in."""
    return _expand((_HERE / f"{name}.sql").read_text(encoding="utf-8"))


def load_all() -> dict[str, str]:
    return {p.stem: load(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
