"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import rules

# White space as the shop's JavaScript trims it: ASCII white space, Unicode space
# separators and the byte-order mark.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"

MONEY = T.DecimalType(38, 2)
MONEY12 = T.DecimalType(12, 2)
STOCK = T.DecimalType(12, 3)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim white space (tabs and Unicode spaces included) at both ends."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def week_start(ts: str | Column) -> Column:
    """The Monday on or before the date of a timestamp."""
    return F.trunc(F.to_date(col(ts)), "week")


def half_up(c: str | Column, scale: int = 2) -> Column:
    """Round a decimal half-up (Spark rounds decimals HALF_UP)."""
    return F.round(col(c), scale)


def tax_of(amount: str | Column, rate: Decimal = rules.TAX_RATE) -> Column:
    """Tax on an amount at a decimal rate, rounded half-up to cents."""
    return half_up(col(amount) * F.lit(rate), 2)


def money(c: str | Column, precision: int = 38) -> Column:
    return col(c).cast(T.DecimalType(precision, 2))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    d = col(den)
    return F.when(d != 0, col(num).cast("double") / d.cast("double"))


def category_of(name: str | Column, rule_set: Sequence = rules.CATEGORY_RULES,
                default: str = rules.DEFAULT_CATEGORY) -> Column:
    """Menu category of an item name: the first rule that matches the lower-cased,
    trimmed name wins."""
    key = F.lower(strip_ws(name))
    expr = None
    for kind, words, category in rule_set:
        if kind == "equals":
            cond = key.isin(*words)
        else:
            cond = None
            for w in words:
                c = key.contains(w)
                cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def any_text_contains(texts: Column, words: Sequence[str]) -> Column:
    """Whether some text of an array contains one of the words, ignoring case."""
    def hit(x: Column) -> Column:
        low = F.lower(x)
        cond = None
        for w in words:
            c = low.contains(w)
            cond = c if cond is None else (cond | c)
        return F.coalesce(cond, F.lit(False))
    return F.exists(texts, hit)


def payment_kind(method: str | Column) -> Column:
    """'card', 'cash' or 'other' for a raw payment method."""
    m = F.upper(strip_ws(method))
    return (F.when(m.isin(*rules.CARD_METHODS), F.lit("card"))
            .when(m == rules.CASH_METHOD, F.lit("cash"))
            .otherwise(F.lit("other")))


def entry_payment_method(method: str | Column) -> Column:
    """Payment method as an order records it: trimmed, upper-cased, CASH if blank."""
    m = F.upper(strip_ws(method))
    return F.when(m.isNull() | (m == ""), F.lit(rules.CASH_METHOD)).otherwise(m)


def entry_order_source(source: str | Column) -> Column:
    """Order source as an order records it: 'kiosk' only on an exact match."""
    return F.when(col(source) == "kiosk", F.lit("kiosk")).otherwise(F.lit("cashier"))


def exactly_once(df):
    """Rows counted once however often an identical row repeats."""
    return df.dropDuplicates()
