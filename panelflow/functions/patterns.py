"""URL rules that mark a checkout page view as a confirmed purchase.

A rule is a list of tests on page columns; every test of a rule must hold
and a row is confirmed when any rule holds.  ``=`` tests are exact and
case-sensitive, ``~`` tests are case-insensitive SQL LIKE patterns where
``%`` matches any run of characters, ``_`` exactly one, and every other
character (dots included) only itself.  A NULL value fails its test, so the
row falls through to the other rules.

Everything here compiles to native Catalyst predicates (``EqualTo`` and
``ILike``), which Spark simplifies into prefix, suffix and contains checks
and evaluates inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Test:
    column: str
    op: str  # "=" exact, "~" case-insensitive LIKE
    value: str

    def to_column(self) -> Column:
        col = F.col(self.column)
        if self.op == "=":
            return col == F.lit(self.value)
        if self.op == "~":
            return col.ilike(self.value)
        raise ValueError(f"unknown test operator {self.op!r}")


@dataclass(frozen=True)
class Rule:
    number: int
    tests: tuple[Test, ...]

    def to_column(self) -> Column:
        # NULL fails a test: coalesce the conjunction so "unknown" is "false".
        cond = reduce(lambda a, b: a & b, (t.to_column() for t in self.tests))
        return F.coalesce(cond, F.lit(False))


def _rule(number: int, *tests: tuple[str, str, str]) -> Rule:
    return Rule(number, tuple(Test(c, o, v) for c, o, v in tests))


# The six purchase-confirmation rules of the checkout cleanse, in their
# original order: (column, operator, value) tests ANDed within a rule.
CHECKOUT_RULES: tuple[Rule, ...] = (
    _rule(1, ("path", "=", "/xo/view"), ("params", "=", "success")),
    _rule(2, ("domain", "~", "%checkout.payments.%ebay.%"), ("path", "~", "/ws/eBayISAPI.dll"),
          ("params", "=", "success")),
    _rule(3, ("domain", "~", "%mbuy%"), ("params", "=", "success")),
    _rule(4, ("domain", "~", "pay.ebay%"), ("params", "=", "success")),
    _rule(5, ("domain", "~", "%ebay.vn"), ("path", "~", "/frontend/payment/success")),
    _rule(6, ("domain", "=", "order2.ebay.in"), ("path", "~", "/_sparkrop/OrderConfirm")),
)


def any_rule(rules: tuple[Rule, ...] = CHECKOUT_RULES) -> Column:
    """True when at least one rule holds; never NULL."""
    return reduce(lambda a, b: a | b, (r.to_column() for r in rules))


def rule_columns(rules: tuple[Rule, ...] = CHECKOUT_RULES) -> list[Column]:
    """One boolean column ``rule_<n>`` per rule."""
    return [r.to_column().alias(f"rule_{r.number}") for r in rules]


def domain_patterns(rules: tuple[Rule, ...] = CHECKOUT_RULES) -> list[str]:
    """The distinct LIKE patterns the rules apply to ``domain``, in rule order."""
    seen: list[str] = []
    for r in rules:
        for t in r.tests:
            if t.column == "domain" and t.op == "~" and t.value not in seen:
                seen.append(t.value)
    return seen


def like_ci(col: Column, pattern: Column | str) -> Column:
    """Case-insensitive whole-value LIKE match (``%`` any run, ``_`` one char)."""
    return F.ilike(col, F.lit(pattern) if isinstance(pattern, str) else pattern)
