"""Register reports: payments by kind, end-of-day totals, hourly sales, and the
close / reopen state machine behind X- and Z-reports.

An X-report is a day's running totals; a Z-report closes the day. The shop asks
only for "today"; these operators answer for every business date at once, one
row per date, so a year of closes is one job.

Note on tax: the report's tax is 8.25% of sales that already include tax, as the
shop computes it; it is kept so that stored reports reconcile.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.columns import MONEY, MONEY12, payment_kind, strip_ws, tax_of
from ..sources.tables import Tables
from .common import active_orders



def _zero() -> F.Column:
    return F.lit(Decimal("0.00")).cast(MONEY12)


def report_dates(t: Tables) -> DataFrame:
    """Every date that is an order date, a payment business date or a void's date."""
    return (t.pos_orders.select(F.to_date("order_time").alias("business_date"))
            .union(t.order_payments.select("business_date"))
            .union(t.order_voids.select("business_date"))
            .where(F.col("business_date").isNotNull())
            .distinct())


REPORT_DATES_SQL = """
SELECT CAST(order_time AS DATE) AS business_date FROM pos_orders
UNION SELECT business_date FROM order_payments UNION SELECT business_date FROM order_voids
"""


def _net_payments(t: Tables) -> DataFrame:
    """Per payment business date, net payments split into cash, card and other."""
    voided = t.order_voids.select("order_id")
    kind = payment_kind("method")
    amt = F.col("amount")
    return (t.order_payments.join(voided, "order_id", "left_anti").dropDuplicates()
            .groupBy("business_date")
            .agg(F.sum(F.when(kind == "cash", amt)).alias("cash_payments"),
                 F.sum(F.when(kind == "card", amt)).alias("card_payments"),
                 F.sum(F.when(kind == "other", amt)).alias("other_payments")))


def payment_breakdown(t: Tables, dates: DataFrame | None = None) -> DataFrame:
    """Net payments per business date (the payment's own date) by kind; 0 if none."""
    dates = report_dates(t) if dates is None else dates
    pays = _net_payments(t)
    return (dates.join(pays, "business_date", "left")
            .select("business_date",
                    *[F.coalesce(F.col(c).cast(MONEY12), _zero()).alias(c)
                      for c in ("cash_payments", "card_payments", "other_payments")])
            .orderBy("business_date"))


_KIND_SQL = ("CASE WHEN upper(regexp_replace(method, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g'))"
             " IN ('CARD', 'CREDIT', 'DEBIT') THEN 'card'"
             " WHEN upper(regexp_replace(method, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g')) = 'CASH'"
             " THEN 'cash' ELSE 'other' END")

PAYMENT_BREAKDOWN_SQL = f"""
WITH d AS ({REPORT_DATES_SQL}),
p AS (SELECT DISTINCT * FROM order_payments WHERE order_id NOT IN (SELECT order_id FROM order_voids)),
k AS (SELECT business_date, {_KIND_SQL} AS kind, amount FROM p),
s AS (SELECT business_date, sum(amount) FILTER (WHERE kind = 'cash') AS cash,
             sum(amount) FILTER (WHERE kind = 'card') AS card, sum(amount) FILTER (WHERE kind = 'other') AS other
      FROM k GROUP BY 1)
SELECT d.business_date, CAST(coalesce(s.cash, 0) AS DECIMAL(12,2)) AS cash_payments,
       CAST(coalesce(s.card, 0) AS DECIMAL(12,2)) AS card_payments,
       CAST(coalesce(s.other, 0) AS DECIMAL(12,2)) AS other_payments
FROM d LEFT JOIN s USING (business_date) ORDER BY 1
"""


def daily_totals(t: Tables, dates: DataFrame | None = None, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """End-of-day totals per business date.

    sales: net header sales of the date; voids: void rows dated that day; payments by
    kind, with any shortfall against sales added to cash (overpayment left alone);
    tax: sales times the rate, rounded half-up; total_cash: the cash figure.
    """
    dates = report_dates(t) if dates is None else dates
    sales = (active_orders(t).groupBy(F.to_date("order_time").alias("business_date"))
             .agg(F.sum("total_amount").alias("sales")))
    voids = t.order_voids.groupBy("business_date").agg(F.count(F.lit(1)).alias("voids"))
    pays = _net_payments(t)
    joined = (dates.join(sales, "business_date", "left").join(voids, "business_date", "left")
              .join(pays, "business_date", "left"))
    return finish_totals(joined, tax_rate).orderBy("business_date")


def finish_totals(measures: DataFrame, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """Daily totals from per-date measures (sales, voids, cash_payments,
    card_payments, other_payments; NULL read as 0): cash top-up, tax, total cash."""
    s = F.coalesce(F.col("sales").cast(MONEY12), _zero())
    cash = F.coalesce(F.col("cash_payments").cast(MONEY12), _zero())
    card = F.coalesce(F.col("card_payments").cast(MONEY12), _zero())
    other = F.coalesce(F.col("other_payments").cast(MONEY12), _zero())
    shortfall = F.greatest(s - (cash + card + other), _zero())
    cash_total = (cash + shortfall).cast(MONEY12)
    return measures.select("business_date", s.alias("sales"),
                           F.coalesce(F.col("voids"), F.lit(0)).cast("bigint").alias("voids"),
                           cash_total.alias("cash_payments"), card.alias("card_payments"),
                           other.alias("other_payments"),
                           tax_of(s, tax_rate).cast(MONEY12).alias("tax"),
                           cash_total.alias("total_cash"))


DAILY_TOTALS_SQL = f"""
WITH d AS ({REPORT_DATES_SQL}),
a AS (SELECT * FROM pos_orders WHERE id NOT IN (SELECT order_id FROM order_voids)),
s AS (SELECT CAST(order_time AS DATE) AS business_date, sum(total_amount) AS sales FROM a GROUP BY 1),
v AS (SELECT business_date, count(*) AS voids FROM order_voids GROUP BY 1),
pb AS ({PAYMENT_BREAKDOWN_SQL.replace('ORDER BY 1', '')}),
j AS (SELECT d.business_date, CAST(coalesce(s.sales, 0) AS DECIMAL(12,2)) AS sales, coalesce(v.voids, 0) AS voids,
             pb.cash_payments AS cash, pb.card_payments AS card, pb.other_payments AS other
      FROM d LEFT JOIN s USING (business_date) LEFT JOIN v USING (business_date) LEFT JOIN pb USING (business_date))
SELECT business_date, sales, CAST(voids AS BIGINT) AS voids,
       CAST(cash + greatest(sales - (cash + card + other), 0) AS DECIMAL(12,2)) AS cash_payments,
       card AS card_payments, other AS other_payments,
       CAST(round(sales * 0.0825, 2) AS DECIMAL(12,2)) AS tax,
       CAST(cash + greatest(sales - (cash + card + other), 0) AS DECIMAL(12,2)) AS total_cash
FROM j ORDER BY 1
"""


def daily_hourly_sales(t: Tables) -> DataFrame:
    """Net header count and sales per business date and hour having orders."""
    return (active_orders(t)
            .groupBy(F.to_date("order_time").alias("business_date"), F.hour("order_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").cast(MONEY).alias("sales"))
            .orderBy("business_date", "hour"))


DAILY_HOURLY_SALES_SQL = """
SELECT CAST(order_time AS DATE) AS business_date, CAST(hour(order_time) AS INTEGER) AS hour,
       count(*) AS order_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS sales
FROM pos_orders WHERE id NOT IN (SELECT order_id FROM order_voids) GROUP BY 1, 2 ORDER BY 1, 2
"""


def close_actions(actions: DataFrame) -> DataFrame:
    """The register's close and reopen actions (exact kinds), each exact repeat once,
    with ``accepted`` resolved.

    Per date the state after an action is the action's own kind: a close leaves the
    day closed whether it was accepted or refused (already closed), and likewise a
    reopen leaves it open. So an action is accepted exactly when the previous
    action of its date (by seq) had the other kind, the first one when it is a
    close. That needs only the previous row per date, a window over one date.
    """
    acts = (actions.where(F.col("kind").isin("close_day", "reopen_day")).dropDuplicates()
            .where(F.col("business_date").isNotNull()))
    by_date = Window.partitionBy("business_date").orderBy("seq")
    prev = F.lag("kind").over(by_date)
    return acts.withColumn("accepted", F.coalesce(prev, F.lit("reopen_day")) != F.col("kind"))


def close_signature(signature: str | F.Column = "signature", manager_id: str | F.Column = "manager_id") -> F.Column:
    """Signature stored at a close: the given one, else 'Manager #<id>' (or '#unknown'),
    trimmed; blank becomes 'Manager'."""
    sig = F.col(signature) if isinstance(signature, str) else signature
    mid = F.col(manager_id) if isinstance(manager_id, str) else manager_id
    fallback = F.concat(F.lit("Manager #"), F.coalesce(mid.cast("string"), F.lit("unknown")))
    chosen = F.when(sig.isNull() | (sig == ""), fallback).otherwise(sig)
    trimmed = strip_ws(chosen)
    return F.when(trimmed == "", F.lit(rules.DEFAULT_SIGNATURE)).otherwise(trimmed)


def _close_state(t: Tables) -> DataFrame:
    return close_state(t.manager_actions)


def close_state(actions: DataFrame) -> DataFrame:
    """Final close state per date ever acted on: closed flag, close time, signature."""
    acts = close_actions(actions)
    last = (acts.groupBy("business_date")
            .agg(F.max(F.struct("seq", "kind")).alias("_last"),
                 F.max(F.when(F.col("accepted") & (F.col("kind") == "close_day"),
                              F.struct("seq", "action_time",
                                       close_signature().alias("signature")))).alias("_close"),
                 F.max(F.when(F.col("accepted") & (F.col("kind") == "close_day"), 1)).alias("_ever")))
    closed = F.col("_last.kind") == "close_day"
    return last.select("business_date", closed.alias("closed"),
                       F.when(closed, F.col("_close.action_time")).alias("closed_at"),
                       F.when(closed, F.col("_close.signature")).alias("signature"),
                       F.col("_ever").isNotNull().alias("ever_closed"))


def apply_day_closes(t: Tables, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """Close and reopen actions applied in seq order from an empty register.

    One row per date ever closed, in its final state, with the date's daily totals
    over the whole input (a reopen keeps them).
    """
    state = _close_state(t).where("ever_closed").drop("ever_closed")
    totals = daily_totals(t, dates=state.select("business_date"), tax_rate=tax_rate)
    return (state.join(totals, "business_date")
            .select("business_date", "closed", "closed_at", "signature", "sales", "voids",
                    "cash_payments", "card_payments", "other_payments", "tax", "total_cash")
            .orderBy("business_date"))


def close_archive(t: Tables, start_id: int = 0, tax_rate: Decimal = rules.TAX_RATE,
                  totals: DataFrame | None = None) -> DataFrame:
    """The close archive after all actions: one row per accepted close with an id
    in seq order, less the rows of dates reopened after them. ``totals`` are the daily
    totals of every date ever closed, if they are known already."""
    from ..functions.ids import assign_dense_ids

    acts = close_actions(t.manager_actions).where("accepted")
    later_reopen = Window.partitionBy("business_date").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    acts = acts.withColumn("_reopened", F.max(F.when(F.col("kind") == "reopen_day", 1)).over(later_reopen))
    closes = acts.where(F.col("kind") == "close_day")
    numbered = assign_dense_ids(closes, ["seq"], start_id)
    kept = numbered.where(F.col("_reopened").isNull())
    if totals is None:
        totals = daily_totals(t, dates=kept.select("business_date").distinct(), tax_rate=tax_rate)
    totals = totals.select("business_date", "sales", "voids", "cash_payments", "card_payments", "other_payments", "tax", "total_cash")
    zero = _zero()
    return (kept.join(totals, "business_date")
            .select("id", "business_date", F.col("action_time").alias("generated_at"),
                    close_signature().alias("signature"), "sales", zero.alias("returns_amount"),
                    F.lit(0).cast("bigint").alias("returns_count"), "voids",
                    F.lit(0).cast("bigint").alias("discards"), "cash_payments", "card_payments",
                    "other_payments", "tax", "total_cash", zero.alias("discounts"),
                    zero.alias("service_charges")))


def close_rejects(t: Tables) -> DataFrame:
    """Refused close and reopen actions with their reason; those without a date are refused too."""
    refused = (close_actions(t.manager_actions).where(~F.col("accepted"))
               .select("seq", "kind", "business_date",
                       F.when(F.col("kind") == "close_day", F.lit("already_closed"))
                       .otherwise(F.lit("not_closed")).alias("reason")))
    undated = t.manager_actions.where(F.col("kind").isin("close_day", "reopen_day") & F.col("business_date").isNull())
    return refused.unionByName(undated.dropDuplicates().select("seq", "kind", "business_date",
                                                               F.lit("missing_date").alias("reason")))


def close_status(t: Tables) -> DataFrame:
    """Whether each date (report dates and dates of close actions) is closed, since
    when, and by whose signature."""
    state = _close_state(t)
    dates = report_dates(t).union(state.select("business_date")).distinct()
    return (dates.join(state, "business_date", "left")
            .select("business_date", F.coalesce("closed", F.lit(False)).alias("closed"),
                    "closed_at", "signature")
            .orderBy("business_date"))


_HOURLY_TYPE = "array<struct<hour:int,order_count:bigint,sales:decimal(38,2)>>"


def _x_report(t: Tables, tax_rate: Decimal) -> DataFrame:
    status = close_status(t)
    totals = daily_totals(t, dates=status.select("business_date"), tax_rate=tax_rate)
    return assemble_x_report(status, totals, daily_hourly_sales(t))


def assemble_x_report(status: DataFrame, totals: DataFrame, hourly_rows: DataFrame) -> DataFrame:
    """x_report rows (plus ``closed``) from close status per date, daily totals and
    hourly rows (business_date, hour, order_count, sales)."""
    hourly = (hourly_rows.groupBy("business_date")
              .agg(F.sort_array(F.collect_list(F.struct("hour", "order_count", "sales"))).alias("hourly")))
    j = status.join(totals, "business_date", "left").join(hourly, "business_date", "left")
    closed = F.col("closed")

    def measure(c: str, zero) -> F.Column:
        return F.when(closed, zero).otherwise(F.coalesce(F.col(c), zero)).alias(c)

    zero_n = F.lit(0).cast("bigint")
    empty = F.array().cast(_HOURLY_TYPE)
    sig = F.when(closed, F.when(F.coalesce(F.col("signature"), F.lit("")) == "", F.lit(rules.DEFAULT_SIGNATURE))
                 .otherwise(F.col("signature")))
    return j.select("business_date", measure("sales", _zero()), measure("voids", zero_n),
                    measure("cash_payments", _zero()), measure("card_payments", _zero()),
                    measure("other_payments", _zero()), measure("tax", _zero()),
                    F.when(closed, empty).otherwise(F.coalesce(F.col("hourly"), empty)).alias("hourly"),
                    sig.alias("signature"), F.when(closed, F.col("closed_at")).alias("closed_at"), "closed")


def x_report(t: Tables, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """Running register report per date of close_status: open dates show their
    totals and hourly sales; closed dates show zeros, their close time and the
    stored signature ('Manager' if empty)."""
    return _x_report(t, tax_rate).drop("closed").orderBy("business_date")


def z_preview(t: Tables, signature: str = rules.DEFAULT_SIGNATURE, tax_rate: Decimal = rules.TAX_RATE) -> DataFrame:
    """x_report with the close status: 'closed' keeps the stored signature,
    'ready-to-close' shows the given one."""
    return z_preview_of(_x_report(t, tax_rate), signature)


def z_preview_of(x_with_flag: DataFrame, signature: str = rules.DEFAULT_SIGNATURE) -> DataFrame:
    closed = F.col("closed")
    return x_with_flag.orderBy("business_date").select(
        "business_date", "sales", "voids", "cash_payments", "card_payments", "other_payments", "tax", "hourly",
        F.when(closed, F.col("signature")).otherwise(F.lit(signature)).alias("signature"), "closed_at",
        F.when(closed, F.lit("closed")).otherwise(F.lit("ready-to-close")).alias("status"))


CLOSE_STATE_SQL = """
WITH a AS (SELECT DISTINCT * FROM manager_actions WHERE kind IN ('close_day', 'reopen_day') AND business_date IS NOT NULL),
r AS (SELECT *, coalesce(lag(kind) OVER (PARTITION BY business_date ORDER BY seq), 'reopen_day') <> kind AS accepted FROM a),
s AS (SELECT *, CASE WHEN signature IS NULL OR signature = ''
                     THEN 'Manager #' || coalesce(CAST(manager_id AS VARCHAR), 'unknown') ELSE signature END AS sig0 FROM r),
s2 AS (SELECT *, regexp_replace(sig0, '^[\\s\\p{Z}\\x{FEFF}]+|[\\s\\p{Z}\\x{FEFF}]+$', '', 'g') AS sig1 FROM s),
last AS (SELECT business_date, arg_max(kind, seq) AS last_kind,
                arg_max(action_time, seq) FILTER (WHERE accepted AND kind = 'close_day') AS closed_at,
                arg_max(CASE WHEN sig1 = '' THEN 'Manager' ELSE sig1 END, seq) FILTER (WHERE accepted AND kind = 'close_day') AS signature,
                count(*) FILTER (WHERE accepted AND kind = 'close_day') AS n_closes
         FROM s2 GROUP BY 1)
SELECT business_date, last_kind = 'close_day' AS closed,
       CASE WHEN last_kind = 'close_day' THEN closed_at END AS closed_at,
       CASE WHEN last_kind = 'close_day' THEN signature END AS signature, n_closes
FROM last
"""

APPLY_DAY_CLOSES_SQL = f"""
WITH st AS ({CLOSE_STATE_SQL}), dt AS ({DAILY_TOTALS_SQL.replace('FROM j ORDER BY 1', 'FROM j')})
SELECT st.business_date, st.closed, st.closed_at, st.signature,
       coalesce(dt.sales, 0)::DECIMAL(12,2) AS sales, coalesce(dt.voids, 0)::BIGINT AS voids,
       coalesce(dt.cash_payments, 0)::DECIMAL(12,2) AS cash_payments,
       coalesce(dt.card_payments, 0)::DECIMAL(12,2) AS card_payments,
       coalesce(dt.other_payments, 0)::DECIMAL(12,2) AS other_payments,
       coalesce(dt.tax, 0)::DECIMAL(12,2) AS tax, coalesce(dt.total_cash, 0)::DECIMAL(12,2) AS total_cash
FROM st LEFT JOIN dt USING (business_date) WHERE st.n_closes > 0 ORDER BY 1
"""

CLOSE_STATUS_SQL = f"""
WITH st AS ({CLOSE_STATE_SQL}),
d AS ({REPORT_DATES_SQL} UNION SELECT business_date FROM st)
SELECT d.business_date, coalesce(st.closed, false) AS closed, st.closed_at, st.signature
FROM d LEFT JOIN st USING (business_date) ORDER BY 1
"""

_X_ROWS_SQL = f"""
WITH st AS ({CLOSE_STATUS_SQL.replace('ORDER BY 1', '')}),
dt AS ({DAILY_TOTALS_SQL.replace('FROM j ORDER BY 1', 'FROM j')}),
h AS (SELECT business_date, list(struct_pack(hour := hour, order_count := order_count, sales := sales) ORDER BY hour) AS hourly
      FROM ({DAILY_HOURLY_SALES_SQL.replace('ORDER BY 1, 2', '')}) GROUP BY 1)
SELECT st.business_date, st.closed,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.sales, 0) END AS DECIMAL(12,2)) AS sales,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.voids, 0) END AS BIGINT) AS voids,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.cash_payments, 0) END AS DECIMAL(12,2)) AS cash_payments,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.card_payments, 0) END AS DECIMAL(12,2)) AS card_payments,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.other_payments, 0) END AS DECIMAL(12,2)) AS other_payments,
       CAST(CASE WHEN st.closed THEN 0 ELSE coalesce(dt.tax, 0) END AS DECIMAL(12,2)) AS tax,
       CASE WHEN st.closed THEN CAST([] AS STRUCT(hour INTEGER, order_count BIGINT, sales DECIMAL(38,2))[])
            ELSE coalesce(h.hourly, CAST([] AS STRUCT(hour INTEGER, order_count BIGINT, sales DECIMAL(38,2))[])) END
         AS hourly,
       CASE WHEN st.closed THEN CASE WHEN coalesce(st.signature, '') = '' THEN 'Manager' ELSE st.signature END END
         AS signature,
       CASE WHEN st.closed THEN st.closed_at END AS closed_at
FROM st LEFT JOIN dt USING (business_date) LEFT JOIN h USING (business_date)
"""

X_REPORT_SQL = f"""
SELECT business_date, sales, voids, cash_payments, card_payments, other_payments, tax, hourly, signature, closed_at
FROM ({_X_ROWS_SQL}) ORDER BY 1
"""

Z_PREVIEW_SQL = f"""
SELECT business_date, sales, voids, cash_payments, card_payments, other_payments, tax, hourly,
       CASE WHEN closed THEN signature ELSE 'Manager' END AS signature, closed_at,
       CASE WHEN closed THEN 'closed' ELSE 'ready-to-close' END AS status
FROM ({_X_ROWS_SQL}) ORDER BY 1
"""
