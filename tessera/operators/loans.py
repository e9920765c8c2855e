"""Loan-book cleaning: client table, repayment table, account status and the joined book.

The book is the shared input of every loan report.  It is one lazy plan:
Catalyst prunes it down to the columns each report reads, and the join on
``client_uuid`` is left to Spark (AQE turns it into a broadcast when the
measured client side is small, and splits skewed partitions when a few large
clients hold many loans).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import (
    annual_rate,
    case_when,
    loan_duration_days,
    month_start,
    parse_date_text,
)
from tessera.sources.tables import BORROWERS, REPAYMENTS, conform

# Ordered company-size levels; "NA" is the level for a missing size.
SIZE_LEVELS = ("1 - 10", "10 - 49", "50 - 99", "100 - 199", "more than 200", "NA")
# Raw size spellings mapped onto a level (exact text, case and spaces matter).
SIZE_ALIASES = {"1-10": "1 - 10", "less than 10": "1 - 10", "21-30": "10 - 49"}
# Label given to a missing company type.
MISSING_TYPE = "NA"
# Account status labels.
LATE, ON_TIME, EARLY = "Late", "On time", "Early"
# Report date used by the loan reports unless a caller passes another.
DEFAULT_AS_OF = _dt.date(2020, 5, 23)

DATE_COLUMNS = ("start_date", "original_due_date", "current_due_date", "deleted_date", "paid_date")
MONEY = "decimal(18,2)"


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def size_rank(c: Column) -> Column:
    """1-based position of a cleaned size in the level order; null for null."""
    pos = F.array_position(F.array(*[F.lit(v) for v in SIZE_LEVELS]), c)
    return F.when(c.isNull(), F.lit(None)).otherwise(pos).cast("int")


def normalize_size(c: Column) -> Column:
    """Map raw size text onto the six levels; null becomes 'NA', unknown text null."""
    branches = [(c.isNull(), "NA")]
    branches += [(c == raw, level) for raw, level in SIZE_ALIASES.items()]
    branches += [(c.isin(*SIZE_LEVELS), c)]
    return case_when(branches, F.lit(None).cast("string"))


def borrower_clean(borrowers: DataFrame) -> DataFrame:
    """Client table with company type filled and size mapped onto ordered levels."""
    b = conform(borrowers, BORROWERS, "borrowers")
    size = normalize_size(F.col("company_size"))
    return b.select(
        "client_uuid",
        F.coalesce(F.col("company_type"), F.lit(MISSING_TYPE)).alias("company_type"),
        size.alias("company_size"),
        size_rank(size).alias("size_rank"),
        "industry",
    )


def repayment_clean(repayments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Parse dates, zero payments of missing or deleted loans, derive balances and flags.

    Deleted loans stay in.  ``is_late`` compares against the paid date as
    given, before payments of deleted loans are zeroed.  Both flags are false
    when a date they compare is missing.
    """
    r = conform(repayments, REPAYMENTS, "repayments")
    as_of_c = _as_date(as_of)
    parsed = r.select(
        "loan_id", "client_uuid",
        *[parse_date_text(F.col(c)).alias(c) for c in DATE_COLUMNS],
        "current_principal", "current_interest", "paid_principal", "paid_interest",
        "times_rescheduled",
    )
    zero = F.lit(0).cast(MONEY)
    deleted = F.col("deleted_date").isNotNull()

    def paid(c: str) -> Column:
        return F.when(F.col(c).isNull() | deleted, zero).otherwise(F.col(c)).cast(MONEY)

    out_p = (F.col("current_principal") - F.col("paid_principal")).cast(MONEY)
    out_i = (F.col("current_interest") - F.col("paid_interest")).cast(MONEY)
    return (
        parsed.withColumns({"paid_principal": paid("paid_principal"), "paid_interest": paid("paid_interest")})
        .withColumns({"outstanding_principal": out_p, "outstanding_interest": out_i})
        .withColumns({
            "total_outstanding": (F.col("outstanding_principal") + F.col("outstanding_interest")).cast(MONEY),
            "is_due": F.coalesce(F.col("current_due_date") <= as_of_c, F.lit(False)),
            "is_late": F.coalesce(F.col("current_due_date") < F.col("paid_date"), F.lit(False)),
        })
        .select(
            "loan_id", "client_uuid", *DATE_COLUMNS,
            "current_principal", "current_interest", "paid_principal", "paid_interest",
            "outstanding_principal", "outstanding_interest", "total_outstanding",
            "is_due", "is_late", "times_rescheduled",
        )
    )


def status_expr(rule: str = "default") -> Column:
    """Account status from ``is_due``, ``is_late`` and ``total_outstanding``.

    ``default`` keeps the historical report rule: a loan that is not due is
    Early only when its balance is exactly 0 (or unknown), so an overpaid loan
    is On time.  ``intended`` treats any non-positive balance as Early and an
    unknown balance as On time.
    """
    t, due, late = F.col("total_outstanding"), F.col("is_due"), F.col("is_late")
    settled = t <= 0
    due_branches = [
        (due & settled & late, LATE),
        (due & settled, ON_TIME),
        (due & (t > 0), LATE),
    ]
    if rule == "default":
        return case_when([(t.isNull(), EARLY), *due_branches, (~due & (t == 0), EARLY)], ON_TIME)
    if rule == "intended":
        return case_when([(t.isNull(), ON_TIME), *due_branches, (~due & settled, EARLY)], ON_TIME)
    raise ValueError(f"unknown status rule {rule!r}; use 'default' or 'intended'")


def account_status(clean_repayments: DataFrame) -> DataFrame:
    """Every loan with its status under the default and the intended rule."""
    return clean_repayments.select(
        "loan_id", "is_due", "is_late", "total_outstanding",
        status_expr("default").alias("account_status"),
        status_expr("intended").alias("status_intended"),
    )


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``duration_days``, ``duration_years`` and ``annual_rate`` to a cleaned loan table."""
    days = loan_duration_days(F.col("start_date"), F.col("current_due_date"))
    return df.withColumn("duration_days", days).withColumns({
        "duration_years": F.col("duration_days").cast("double") / F.lit(365.0),
        "annual_rate": annual_rate(F.col("current_interest"), F.col("current_principal"), F.col("duration_days")),
    })


def loan_terms(clean_repayments: DataFrame) -> DataFrame:
    """Per loan: duration in days and years and the annual interest rate."""
    return with_terms(clean_repayments).select(
        "loan_id", "start_date", "current_due_date", "current_principal", "current_interest",
        "duration_days", "duration_years", "annual_rate",
    )


BOOK_COLUMNS = (
    "loan_id", "client_uuid", *DATE_COLUMNS,
    "current_principal", "current_interest", "paid_principal", "paid_interest",
    "outstanding_principal", "outstanding_interest", "total_outstanding",
    "is_due", "is_late", "times_rescheduled",
    "company_type", "company_size", "industry", "account_status", "start_month",
)


def loan_book(repayments: DataFrame, borrowers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inner join of cleaned loans and clients, with status and start month.

    One row per matching pair: repeated loan rows stay, a client listed twice
    yields two rows, loans without a client drop out, and null keys never match.
    """
    loans = repayment_clean(repayments, as_of)
    clients = borrower_clean(borrowers).drop("size_rank")
    return (
        loans.join(clients, "client_uuid", "inner")
        .withColumns({
            "account_status": status_expr("default"),
            "start_month": month_start(F.col("start_date")),
        })
        .select(*BOOK_COLUMNS)
    )


def orphaned_repayments(repayments: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Exported loan rows whose client is not in the client table; a null client never is."""
    return repayments.join(borrowers.select("client_uuid"), "client_uuid", "left_anti").select(*repayments.columns)


def book_reconciliation(repayments: DataFrame, borrowers: DataFrame) -> DataFrame:
    """Rows, distinct loans and principal on the way from the export to the book: five items.

    exported - orphaned + fan-out = book; ``clean`` holds each loan with a
    client once.  Everything is summed per loan first, so loans are counted
    without a second shuffle.
    """
    clients = borrowers.where(F.col("client_uuid").isNotNull()).groupBy("client_uuid").agg(F.count(F.lit(1)).alias("matches"))
    rows = repayments.join(clients, "client_uuid", "left").select(
        "loan_id", F.col("current_principal").alias("amount"), F.coalesce("matches", F.lit(0)).alias("matches"))
    matched = F.col("matches") > 0
    weights = {
        "exported": F.lit(1), "orphaned": F.when(matched, 0).otherwise(1),
        "fan-out": F.greatest(F.col("matches") - 1, F.lit(0)), "book": F.col("matches"),
    }
    per_loan = rows.groupBy("loan_id").agg(
        *[F.struct(F.sum(w.cast("long")).alias("rows"), F.sum(w.cast("decimal(10,0)") * F.col("amount")).cast(MONEY).alias("principal")).alias(item)
          for item, w in weights.items()],
        F.struct(F.max(matched.cast("long")).alias("rows"), F.max(F.when(matched, F.col("amount"))).alias("principal")).alias("clean"))
    totals = per_loan.agg(*[
        F.struct(F.lit(item).alias("item"), F.coalesce(F.sum(F.col(f"`{item}`.rows")), F.lit(0)).alias("rows"),
                 F.count(F.when(F.col(f"`{item}`.rows") > 0, F.col("loan_id"))).alias("loans"),
                 F.coalesce(F.sum(F.col(f"`{item}`.principal")), F.lit(0)).cast(MONEY).alias("principal")).alias(item)
        for item in (*weights, "clean")])
    return totals.select(F.inline(F.array(*[F.col(f"`{item}`") for item in totals.columns])))
