"""Reference SQL for DuckDB, used to test the Spark jobs against an independent formulation.

Each ``.sql`` file beside an operator module computes one query over the raw
tables registered as views under their own names. A file whose first line is
``-- uses: bars, analytics`` reads shared derived views; they are prepended as
common table expressions built from the files that define them.
"""

from __future__ import annotations

import os
import re

_PACKAGE = os.path.dirname(__file__)
# Folders holding reference SQL, beside the modules whose queries they check.
_FOLDERS = ("operators", "sources", "plans")

# Derived views the reference queries share, and the file defining each.
SHARED_VIEWS = {
    "bars": "current_bars",
    "analytics": "price_analytics",
    "crosses": "cross_events",
    "study": "event_study",
}


def _locate(name: str) -> str:
    for folder in _FOLDERS:
        path = os.path.join(_PACKAGE, folder, f"{name}.sql")
        if os.path.exists(path):
            return path
    raise FileNotFoundError(name)


def _read(name: str) -> str:
    with open(_locate(name), encoding="utf-8") as fh:
        return fh.read()


def _uses(text: str) -> list[str]:
    m = re.match(r"\s*--\s*uses:\s*(.*)", text)
    return [v.strip() for v in m.group(1).split(",")] if m else []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def compose(name: str) -> str:
    """The full DuckDB statement for one reference query."""
    text = _read(name)
    views = _uses(text)
    body = _body(text)
    if not views:
        return body
    ctes = [f"{v} AS (\n{_body(_read(SHARED_VIEWS[v]))}\n)" for v in views]
    if re.match(r"(?is)^with\s", body):
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body


def available() -> list[str]:
    return sorted(f[:-4] for folder in _FOLDERS
                  for f in os.listdir(os.path.join(_PACKAGE, folder)) if f.endswith(".sql"))


ALL = {name: compose(name) for name in available()}
