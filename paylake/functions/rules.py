"""Validation rules of the Silver stage.

Rules run after normalisation and UTC conversion, in a fixed order; the first
rule a row fails names its ``validation_reason``. A row that passes all of
them has a NULL reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylake.config import DEFAULT_ALLOWED_CURRENCIES


@dataclass(frozen=True)
class Rule:
    reason: str
    fails: Column


def parse_allow_list(text: str | Sequence[str] | None) -> list[str]:
    """Split a comma-separated allow-list; trim, upper-case, skip blanks."""
    if text is None:
        text = DEFAULT_ALLOWED_CURRENCIES
    items = text.split(",") if isinstance(text, str) else list(text)
    out: list[str] = []
    for item in items:
        code = item.strip().upper()
        if code and code not in out:
            out.append(code)
    return out


def currency_allowed(currency: Column, allowed: Sequence[str]) -> Column:
    """True when the (already normalised) currency is on the list.

    NULL and empty values are not allowed; an empty list allows nothing.
    """
    if not allowed:
        return F.lit(False)
    return F.coalesce(currency.isin(list(allowed)), F.lit(False))


def default_rules(allowed: Sequence[str]) -> list[Rule]:
    """The six rules, in the order they are checked."""
    tid, uid, amount = F.col("transaction_id"), F.col("user_id"), F.col("amount")
    currency, ts = F.col("currency"), F.col("event_ts_utc")
    return [
        Rule("MISSING_TRANSACTION_ID", F.coalesce(tid, F.lit("")) == ""),
        Rule("MISSING_USER_ID", F.coalesce(uid, F.lit("")) == ""),
        Rule("AMOUNT_NULL", amount.isNull()),
        Rule("AMOUNT_NON_POSITIVE", amount <= 0),
        Rule("CURRENCY_INVALID", ~currency_allowed(currency, allowed)),
        Rule("TIMESTAMP_INVALID", ts.isNull()),
    ]


# Reason codes in the order the rules are checked.
REASONS = [
    "MISSING_TRANSACTION_ID",
    "MISSING_USER_ID",
    "AMOUNT_NULL",
    "AMOUNT_NON_POSITIVE",
    "CURRENCY_INVALID",
    "TIMESTAMP_INVALID",
]


def first_failing(rules: Sequence[Rule]) -> Column:
    """Searched CASE giving the reason of the first failing rule, else NULL."""
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.fails, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(
            cond, F.lit(rule.reason)
        )
    return expr if expr is not None else F.lit(None).cast("string")
