"""Arrears through time: what was owed at every month's end, by how long it was overdue.

A loan owes one amount until it is paid and another from then on, so each row
gives at most two spans of report dates with a fixed amount.  Spans with equal
ends and due month are summed first.  Only their totals, whose number depends
on the months and not on the loans, are laid out over the report dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def arrears_by_month_end(book: DataFrame, as_of: _dt.date) -> DataFrame:
    """Number of loans and balance per report date and months overdue.

    book: rows of the loan book.  Report dates are the ends of all months
    before that of ``as_of``, and ``as_of`` itself.  Payments without a date
    never count, and rows that owe nothing on a date are left out of it.
    ``months_overdue`` is 0 until the due date, 1 in its month and so on.
    """
    last = F.lit(as_of)

    def reported(date: str) -> Column:  # the first report date that sees an event; null if none does
        return F.when(F.col(date) <= last, F.least(F.last_day(date), last))

    money = lambda kind: (F.col(f"{kind}_principal") + F.col(f"{kind}_interest")).cast("decimal(20,2)")
    rows = book.select(
        reported("start_date").alias("start"), reported("paid_date").alias("paid"), reported("current_due_date").alias("due"),
        money("current").alias("lent"), (money("current") - money("paid")).alias("rest")).where("start IS NOT NULL")
    span = lambda first, end, owed: F.struct(F.col(first) if isinstance(first, str) else first, end, F.col(owed)).cast("struct<first:date,end:date,owed:decimal(20,2)>")
    spans = rows.select("due", F.inline(F.array(
        span("start", F.col("paid"), "lent"),
        span(F.when(F.col("paid").isNotNull(), F.greatest("start", "paid")), F.lit(None), "rest"))))
    totals = spans.where("owed > 0 AND first IS NOT NULL AND (end IS NULL OR end > first)").groupBy("first", "end", "due").agg(
        F.count("*").alias("loans"), F.sum("owed").alias("owed"))

    month = lambda date: F.trunc(date, "month")
    until = F.coalesce(F.add_months(month("end"), -1), F.trunc(last, "month"))
    dated = totals.select("due", "loans", "owed", F.explode(F.sequence(month("first"), until, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    overdue = F.months_between("month", month("due")).cast("int") + 1
    by_age = dated.groupBy(
        F.least(F.last_day("month"), last).alias("report_date"), F.greatest(F.coalesce(overdue, F.lit(0)), F.lit(0)).alias("months_overdue"),
    ).agg(F.sum("loans").alias("loans"), F.sum("owed").alias("owed"))
    whole = F.sum("owed").over(Window.partitionBy("report_date"))
    return by_age.select("report_date", "months_overdue", "loans", F.col("owed").cast("decimal(18,2)").alias("owed"),
                         (F.col("owed").cast("double") * 100 / whole.cast("double")).alias("owed_percent"))
