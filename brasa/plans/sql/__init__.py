"""Expected-result SQL (DuckDB dialect) stating what the queries return.

Each ``<query>.sql`` file holds the final SELECT of one query and may refer
to the shared common table expressions of ``detections_base.sql``:
``raw`` (tokens and NaN as NULL), ``current_rows`` (current versions),
``imputed`` (nulls filled) and ``clean`` (the clean detection table).  The
input tables are visible under their own names.  Tests run these statements
in DuckDB over the same Parquet files and compare the results with Spark's.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

from brasa.sources.detections import MISSING_TOKENS


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def base_ctes() -> str:
    return _text("detections_base").replace("{TOKENS}", _tokens())


def _expand(text: str) -> str:
    while "{include:" in text:
        i = text.index("{include:")
        j = text.index("}", i)
        text = text[:i] + _text(text[i + 9:j]).strip() + text[j + 1:]
    return text.replace("{TOKENS}", _tokens())


def statement(name: str) -> str:
    """The complete statement of query ``name`` with the shared CTEs in front.

    ``{include:NAME}`` inside a file is replaced by the text of ``NAME.sql``;
    files whose name starts with an underscore are such shared fragments.
    """
    body = _expand(_text(name))
    if body.lstrip().upper().startswith("WITH"):
        body = ", " + body.lstrip()[4:]
        return base_ctes() + body
    return base_ctes() + "\n" + body


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "detections_base.sql"
                  and not p.name.startswith("_"))
