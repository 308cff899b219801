"""Named row rules: a validity flag and the reasons a row breaks them.

A rule is a boolean Column; a NULL result breaks the rule.  The flag is a
plain conjunction and the reasons a ``concat_ws`` of the broken rules'
messages, both generated code.  (Array helpers such as ``array_compact``
take a lambda, which is interpreted, and Catalyst may copy a flag into
every filter that uses it.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_hold(rules: list[tuple[Column, str]]) -> Column:
    ok = F.lit(True)
    for rule, _ in rules:
        ok = ok & F.coalesce(rule, F.lit(False))
    return ok


def broken_reasons(rules: list[tuple[Column, str]], sep: str = "; ") -> Column:
    """Messages of the broken rules joined by ``sep``; NULL when none."""
    parts = [F.when(~F.coalesce(rule, F.lit(False)), F.lit(msg)) for rule, msg in rules]
    text = F.concat_ws(sep, *parts)
    return F.when(F.length(text) > 0, text)
