"""DuckDB statements that state what many jobs return, used to test them.

Each ``<job>.sql`` file reads the stored tables as views under their own names. Most start
from ``entries``, the cleaned log, whose definition (``_entries.sql``) is prepended as a
common table expression. ``{WS}`` stands for a string literal of the white-space characters
stripped from form text, and another statement's name in braces for that statement.
"""

from __future__ import annotations

import re
from pathlib import Path

from usagelens.functions.text import WHITE_SPACE

_DIR = Path(__file__).parent


def _ws_literal() -> str:
    return "'" + WHITE_SPACE.replace("'", "''") + "'"


def _expand(text: str) -> str:
    """Fill in other statements named in braces, then the white space literal."""
    text = re.sub(r"\{([a-z_]+)\}", lambda m: _body(m[1]), text)
    return text.replace("{WS}", _ws_literal())


def _body(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def statement(name: str) -> str:
    """The full DuckDB statement for job ``name``."""
    body, entries = _body(name), _body("_entries")
    prefix = f"WITH entries AS (\n{entries}\n)"
    if body.upper().startswith("WITH RECURSIVE "):
        body = f"WITH RECURSIVE entries AS (\n{entries}\n),\n{body[15:]}"
    elif body.upper().startswith("WITH "):
        body = f"{prefix},\n{body[5:]}"
    else:
        body = f"{prefix}\n{body}"
    return _expand(body)


def oracle_statements() -> dict[str, str]:
    return {p.stem: statement(p.stem) for p in sorted(_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
