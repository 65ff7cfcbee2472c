"""Data-quality rules as ordered (reason, predicate) pairs.

The first rule whose predicate is true names the row's rejection reason; a row that
breaks no rule gets NULL. Rules are plain Spark columns, so the whole rule chain is one
``CASE WHEN`` evaluated inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order statuses accepted by the cleaning rules, matched exactly (no trimming or case folding).
VALID_ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
)


@dataclass(frozen=True)
class Rule:
    reason: str
    broken: Column


def first_broken_rule(rules: list[Rule]) -> Column:
    """Reason of the first broken rule, or NULL when every rule holds."""
    if not rules:
        return F.lit(None).cast("string")
    expr = None
    for rule in rules:
        cond = F.coalesce(rule.broken, F.lit(False))
        expr = F.when(cond, F.lit(rule.reason)) if expr is None else expr.when(cond, F.lit(rule.reason))
    return expr


def order_rules(status: str = "order_status", delivered_at: str = "order_delivered_customer_date") -> list[Rule]:
    """The order cleaning rules, in order.

    1. invalid_status: status NULL or not exactly one of the seven known values.
    2. delivered_missing_date: status 'delivered' with no (parsed) customer delivery time.
    """
    s = F.col(status)
    return [
        Rule("invalid_status", s.isNull() | ~s.isin(*VALID_ORDER_STATUSES)),
        Rule("delivered_missing_date", (s == "delivered") & F.col(delivered_at).isNull()),
    ]
