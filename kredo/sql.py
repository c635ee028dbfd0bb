"""Expected SQL that states what a query returns, for tests.

Some queries ship with a SQL text beside their code (``<query>.sql``) that
computes the same result in plain SQL over the stored tables registered as
views under their own names. The SQL is written for DuckDB and is only used
to check the Spark plans; the jobs never execute it.

Relations a text may use besides the stored tables:

* ``payments`` / ``incoming_payments``: the cleaned payments of the two
  deliveries (``cleaned_payments.sql``);
* ``q_<query>``: the result of another query's expected SQL.

A first line ``-- payments from: q_<query>`` makes ``payments`` (for the
text and every text it refers to) the result of that query instead.
"""

from __future__ import annotations

import re
from importlib import resources

_PACKAGES = ["kredo.sources", "kredo.plans", "kredo.operators", "kredo.streaming"]
_DIRECTIVE = re.compile(r"^\s*--\s*payments from:\s*(q_[a-z_]+)\s*$", re.M)


def _read(name: str) -> str | None:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def _cleaned(table: str) -> str:
    return _read("cleaned_payments").replace("{table}", table)


def _uses(body: str, rel: str) -> bool:
    return re.search(r"\b" + rel + r"\b", body) is not None


def expected_sql(name: str, payments_source: str | None = None) -> str | None:
    """The expected SQL of a query, with every relation it uses defined."""
    text = _read(name)
    if text is None:
        return None
    m = _DIRECTIVE.search(text)
    if m and payments_source is None:
        payments_source = m.group(1)
    body = "\n".join(line for line in text.strip().splitlines() if not line.lstrip().startswith("--"))
    body = body.rstrip().rstrip(";")
    ctes = []
    if _uses(body, "payments") and payments_source is not None:
        src = expected_sql(payments_source[len("q_"):])
        ctes.append(f"payments AS ({src})")
    elif _uses(body, "payments"):
        ctes.append(f"payments AS ({_cleaned('transactions')})")
    if _uses(body, "incoming_payments"):
        ctes.append(f"incoming_payments AS ({_cleaned('transactions_incoming')})")
    for other in sorted(set(re.findall(r"\bq_([a-z_]+)\b", body))):
        sub = expected_sql(other, payments_source)
        if sub is None:
            raise KeyError(f"no expected SQL for {other}")
        ctes.append(f"q_{other} AS ({sub})")
    if not ctes:
        return body
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def expected_queries(names: list[str]) -> dict[str, str]:
    """Expected SQL of each named query that has one."""
    out = {}
    for n in names:
        s = expected_sql(n)
        if s is not None:
            out[n] = s
    return out
