"""DuckDB statements of what the jobs return, used as independent checks.

Each statement reads the input tables as views named after them (such as
``feed_confirmed`` or ``roster_drops``).  Statements live in ``tallymart/sql``
as one ``.sql`` file per job; a line ``@include <part>`` pulls in a shared
block of common table expressions from ``tallymart/sql/parts``.
"""

from __future__ import annotations

from importlib import resources

_SQL = "tallymart.sql"


def _expand(text: str) -> str:
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith("@include "):
            part, _, tail = stripped[len("@include "):].partition(",")
            body = resources.files(_SQL).joinpath("parts", f"{part.strip()}.sql").read_text(encoding="utf-8")
            body = "\n".join(b for b in body.splitlines() if not b.lstrip().startswith("--")).rstrip()
            lines.append(body + ("," if stripped.endswith(",") else ""))
        else:
            lines.append(line)
    return "\n".join(lines)


def statement(name: str) -> str:
    """The complete DuckDB statement checking job ``name``."""
    return _expand(resources.files(_SQL).joinpath(f"{name}.sql").read_text(encoding="utf-8"))


def by_job() -> dict[str, str]:
    names = sorted(p.name[:-4] for p in resources.files(_SQL).iterdir() if p.name.endswith(".sql"))
    return {n: statement(n) for n in names}
