"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each job with a reference query keeps it in a ``.sql`` file beside its code,
named after the job.  Queries over the loaded film model are written against
the table names ``movie``, ``performance``, ``distribution``, ``user_reviews``
and ``expert_reviews``; :func:`reference_sql` prefixes the definitions of
those tables from ``film_model.sql`` so the query runs over the raw exports.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_MODEL_TABLES = ("movie", "performance", "distribution", "user_reviews", "expert_reviews",
                 "movie_candidates", "performance_rows", "distribution_rows", "user_review_rows",
                 "expert_review_rows")


def _read(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _reads(body: str, table: str) -> bool:
    return re.search(rf"\b(FROM|JOIN)\s+{table}\b", body, re.IGNORECASE) is not None


def _dependencies(name: str, seen: list[str]) -> list[str]:
    """Other reference queries that ``name`` reads, innermost first."""
    for other in available():
        if other != name and other not in seen and _reads(_read(name), other):
            _dependencies(other, seen)
            seen.append(other)
    return seen


def reference_sql(name: str) -> str:
    """The complete reference query of job ``name``.

    Other reference queries it reads from (such as a dataset) and the film
    model tables are prefixed as common table expressions.
    """
    body = _read(name)
    ctes = [f"{dep} AS (\n{_read(dep)}\n)" for dep in _dependencies(name, [])]
    if any(_reads(b, t) for b in [body, *ctes] for t in _MODEL_TABLES):
        ctes.insert(0, _read("film_model"))
    if not ctes:
        return body
    prefix = ",\n".join(ctes)
    if body[:4].upper() == "WITH":
        return f"WITH {prefix},\n{body[4:].lstrip()}"
    return f"WITH {prefix}\n{body}"


def available() -> list[str]:
    """Names of the jobs that have a reference query."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "film_model")
