"""Loan reports over the joined book: origination, rates, durations, client mix and status.

Every report is a grouped aggregate with Spark's partial (map-side)
aggregation, so a handful of very large clients or months never lands whole
in one task.  Shares are computed on the aggregated rows (one per group),
which are small, with a window over the group they are a share of.

A report asks for the totals that it needs: ``BookTotals`` computes them from
the book, and ``StoredTotals`` reads them from two tables that hold the totals
of all reports, which takes two passes over the book however many charts are
drawn from them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import percent, ratio
from tessera.operators.loans import DEFAULT_AS_OF, MONEY, SIZE_LEVELS, size_rank, with_terms
from tessera.operators.scan import running_totals
from tessera.session import stored

DIMENSIONS = ("company_type", "industry", "company_size", "times_rescheduled")
NEW, EXISTING = "New", "Existing"


def _sum_money(c: str) -> Column:
    """Sum of a money column, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _check_dim(dim: str) -> None:
    if dim not in DIMENSIONS:
        raise ValueError(f"unknown dimension {dim!r}; choose one of {', '.join(DIMENSIONS)}")


def complete_levels(agg: DataFrame, keys: list[str], col: str, levels=SIZE_LEVELS) -> DataFrame:
    """Add a zero row for every level of ``col`` missing under each distinct ``keys`` value.

    Every row of ``agg`` brings the added rows of its own keys along, and all
    are summed per group, so ``agg`` is computed only once.  Rows whose ``col``
    is null just name their keys and are left out.
    """
    measures = [c for c in agg.columns if c not in (*keys, col)]
    added = [
        F.struct(F.lit(level).cast(agg.schema[col].dataType).alias(col), *[F.lit(0).cast(agg.schema[m].dataType).alias(m) for m in measures])
        for level in levels
    ]
    if keys:
        own = F.struct(col, *measures)
        rows = agg.select(*keys, F.explode(F.array(own, *added)).alias("_row")).select(*keys, "_row.*")
    else:
        rows = agg.unionByName(agg.sparkSession.range(1).select(F.explode(F.array(*added)).alias("_row")).select("_row.*"))
    return (
        rows.where(F.col(col).isNotNull())
        .groupBy(*keys, col)
        .agg(*[F.sum(m).cast(agg.schema[m].dataType).alias(m) for m in measures])
    )


def _loan_sums() -> list[Column]:
    """What loan reports add up; those that a report doesn't use are never computed.

    Numerators and denominators are separate sums: loans with no rate add
    nothing above the line but keep their weight below it.
    """
    weight, days = F.col("current_principal").cast("double"), F.col("duration_days").cast("double")
    return [
        _sum_money("current_principal").alias("total_amount"), F.count(F.lit(1)).alias("loan_count"), F.sum(weight).alias("weight"),
        F.sum("annual_rate").alias("rates"), F.sum(weight * F.col("annual_rate")).alias("weighted_rates"),
        F.sum(days).alias("days"), F.sum(weight * days).alias("weighted_days"),
    ]


def _by_client(book: DataFrame) -> DataFrame:
    """Principal, loans and highest reschedule count per start month and client."""
    return book.groupBy("start_month", "client_uuid").agg(
        F.coalesce(F.sum("current_principal"), F.lit(0)).alias("amount"),
        F.count(F.lit(1)).alias("loans"),
        F.max("times_rescheduled").alias("max_rescheduled"),
        F.collect_set(F.struct("company_type", "industry", "company_size")).alias("kinds"),
    )


def _client_averages(by_client: DataFrame) -> DataFrame:
    return by_client.groupBy("start_month").agg(
        F.count(F.lit(1)).alias("active_clients"),
        F.avg(F.col("amount").cast("double")).alias("avg_amount"),
        F.avg(F.col("loans").cast("double")).alias("avg_loans"),
    )


def _client_type() -> Column:
    first = F.min("start_month").over(Window.partitionBy("client_uuid"))
    return F.when(F.col("start_month") == first, NEW).otherwise(EXISTING).alias("client_type")


class BookTotals:
    """Totals that reports are made of, computed from the book."""

    def __init__(self, book: DataFrame):
        self.book = book

    def loans(self, *keys: str) -> DataFrame:
        """Sums over the loans of each group."""
        return with_terms(self.book).groupBy(*keys).agg(*_loan_sums())

    def client_averages(self) -> DataFrame:
        """Active clients of each start month with their average principal and loans."""
        return _client_averages(_by_client(self.book))

    def clients(self, kind: str) -> DataFrame:
        """Distinct clients per start month and ``kind``: a dimension, ``max_rescheduled`` or ``client_type``."""
        if kind == "max_rescheduled":
            pairs = _by_client(self.book)
        else:
            pairs = self.book.select("start_month", *([kind] if kind in DIMENSIONS else []), "client_uuid").distinct()
        if kind == "client_type":
            pairs = pairs.select("start_month", _client_type())
        return pairs.groupBy("start_month", kind).agg(F.count(F.lit(1)).alias("clients"))


class StoredTotals:
    """The same totals from stored tables: one pass over the book for all groups of loans and one for all kinds of clients."""

    KEYS = ("start_month", "account_status", *DIMENSIONS)

    def __init__(self, book: DataFrame):
        groups = [["start_month"], ["account_status"], [], *[[d] for d in DIMENSIONS], *[["account_status", d] for d in DIMENSIONS]]
        self.sums = stored(with_terms(book).groupingSets(groups, *self.KEYS).agg(F.grouping_id().alias("grouping"), *_loan_sums()), "loan-totals")
        by_client = stored(_by_client(book).withColumn("client_type", _client_type()), "client-months")
        self.averages = _client_averages(by_client)
        one = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"))
        of_kind = lambda kind: F.transform(F.array_distinct(F.col("kinds")[kind]), lambda v: one(kind, v))
        kinds = F.concat(*map(of_kind, ("company_type", "industry", "company_size")),
                         F.array(*[one(kind, F.col(kind)) for kind in ("max_rescheduled", "client_type")]))
        self.kinds = {kind: by_client.schema[kind].dataType for kind in ("max_rescheduled", "client_type")}
        self.counts = stored(
            by_client.select("start_month", F.explode(kinds).alias("k")).groupBy("start_month", "k.kind", "k.value").agg(F.count(F.lit(1)).alias("clients")),
            "client-totals")

    def loans(self, *keys: str) -> DataFrame:
        gone = sum(1 << i for i, k in enumerate(reversed(self.KEYS)) if k not in keys)
        return self.sums.where(F.col("grouping") == gone).drop("grouping", *[k for k in self.KEYS if k not in keys])

    def client_averages(self) -> DataFrame:
        return self.averages

    def clients(self, kind: str) -> DataFrame:
        value = F.col("value").cast(self.kinds.get(kind, "string"))
        return self.counts.where(F.col("kind") == kind).select("start_month", value.alias(kind), "clients")


def _totals(book: DataFrame | StoredTotals) -> BookTotals | StoredTotals:
    return BookTotals(book) if isinstance(book, DataFrame) else book


def total_origination(book) -> DataFrame:
    """Principal lent and number of loans per start month."""
    return _totals(book).loans("start_month").select("start_month", "total_amount", "loan_count")


def origination_per_client(book) -> DataFrame:
    """Average principal and loans per active client in each start month."""
    return _totals(book).client_averages()


def _rates() -> list[Column]:
    return [
        percent(F.coalesce("rates", F.lit(0.0)), F.col("loan_count")).alias("standard_rate"),
        percent(F.coalesce("weighted_rates", F.lit(0.0)), F.col("weight")).alias("weighted_rate"),
    ]


def monthly_interest_rate(book) -> DataFrame:
    """Standard and principal-weighted mean annual rate (percent) per start month."""
    return _totals(book).loans("start_month").select("start_month", *_rates())


def monthly_duration(book) -> DataFrame:
    """Standard and principal-weighted mean duration in days per start month."""
    return _totals(book).loans("start_month").select(
        "start_month",
        ratio(F.coalesce("days", F.lit(0.0)), F.col("loan_count")).alias("standard_days"),
        ratio(F.coalesce("weighted_days", F.lit(0.0)), F.col("weight")).alias("weighted_days"),
    )


def client_first_month(book: DataFrame) -> DataFrame:
    """Each client's first and last borrowing month, months borrowed in and loans."""
    per_month = book.groupBy("client_uuid", "start_month").agg(F.count(F.lit(1)).alias("n"))
    return per_month.groupBy("client_uuid").agg(
        F.min("start_month").alias("first_month"),
        F.max("start_month").alias("last_month"),
        F.count("start_month").alias("active_months"),
        F.sum("n").alias("loans"),
    )


def _share_within(df: DataFrame, value: str, by: list[str], name: str = "percent") -> DataFrame:
    w = Window.partitionBy(*by)
    return df.withColumn(name, percent(F.col(value), F.sum(value).over(w)))


def client_mix(book, dim: str) -> DataFrame:
    """Distinct clients per (start month, dim value) and their share of the month.

    Rows whose value is null are left out, also from the month's total.  Sizes
    get a zero row for every level missing in a month.
    """
    _check_dim(dim)
    agg = _totals(book).clients(dim)
    agg = complete_levels(agg, ["start_month"], dim) if dim == "company_size" else agg.where(F.col(dim).isNotNull())
    return _share_within(agg, "clients", ["start_month"]).select("start_month", dim, "clients", "percent")


def reschedule_mix(book) -> DataFrame:
    """Clients per monthly maximum reschedule count, with shares of the month's clients."""
    return _share_within(_totals(book).clients("max_rescheduled"), "clients", ["start_month"]).select(
        "start_month", "max_rescheduled", "clients", "percent"
    )


def new_vs_existing(book) -> DataFrame:
    """New and returning borrowers per start month: always two rows per month."""
    both = complete_levels(_totals(book).clients("client_type"), ["start_month"], "client_type", (NEW, EXISTING))
    return _share_within(both, "clients", ["start_month"]).select("start_month", "client_type", "clients", "percent")


def _status_shares(agg: DataFrame, keys: list[str], within: Window) -> DataFrame:
    return agg.select(
        "account_status", *keys, "total_amount", "loan_count",
        percent(F.col("total_amount"), F.sum("total_amount").over(within)).alias("amount_percent"),
        percent(F.col("loan_count"), F.sum("loan_count").over(within)).alias("count_percent"),
    )


def status_overall(book) -> DataFrame:
    """Principal and loans per account status, with shares of the whole book."""
    # One row per status value: the window below spans at most a few rows.
    return _status_shares(_totals(book).loans("account_status"), [], Window.partitionBy(F.lit(0)))


def status_by(book, dim: str) -> DataFrame:
    """Principal and loans per (status, dim value); shares are within the dim value."""
    _check_dim(dim)
    agg = _totals(book).loans("account_status", dim).select("account_status", dim, "total_amount", "loan_count")
    agg = complete_levels(agg, ["account_status"], dim) if dim == "company_size" else agg.where(F.col(dim).isNotNull())
    return _status_shares(agg, [dim], Window.partitionBy(dim))


def interest_rate_overall(book) -> DataFrame:
    """Standard and weighted mean annual rate over the whole book: one row."""
    return _totals(book).loans().select(F.col("loan_count").alias("loans"), *_rates())


def interest_rate_by(book, dim: str) -> DataFrame:
    """Standard and weighted mean annual rate per dim value.

    Sizes list all six levels; a level without loans has 0 loans and null rates.
    """
    _check_dim(dim)
    sums = _totals(book).loans(dim).select(dim, "loan_count", "weight", "rates", "weighted_rates").where(F.col(dim).isNotNull())
    if dim == "company_size":
        sums = complete_levels(sums, [], dim)
    return sums.select(dim, F.col("loan_count").alias("loans"), *_rates())


# Report menu: view -> graph -> allowed value choices, as labelled in the report screens.
MENU = {
    "Sales Manager Metrics": {
        "Total Origination": ("Amount", "Count"),
        "Origination per Client": ("Amount", "Count"),
        "Average Annual Interest Rate": ("Standard Average", "Weighted Average"),
        "Average Duration": ("Standard Average", "Weighted Average"),
    },
    "Sales Manager Clients": {
        g: ("Percent", "Actual")
        for g in ("Company Type", "Industry", "Company Size", "Times Rescheduled", "New and Existing")
    },
    "Risk Manager Stat": {
        g: ("Amount (Percent)", "Count (Percent)", "Amount (Actual)", "Count (Actual)")
        for g in ("Overall", "Company Type", "Industry", "Company Size", "Times Rescheduled")
    },
    "Risk Manager Int": {
        g: ("Standard Average", "Weighted Average")
        for g in ("Overall", "Company Type", "Industry", "Company Size", "Times Rescheduled")
    },
}

CLIENT_VIEW = "Sales Manager Clients"

_GRAPH_DIM = {"Company Type": "company_type", "Industry": "industry",
              "Company Size": "company_size", "Times Rescheduled": "times_rescheduled"}


def menu_choices() -> list[tuple[str, str, str]]:
    """Every valid (view, graph, value) triple, in menu order."""
    return [(v, g, x) for v, graphs in MENU.items() for g, values in graphs.items() for x in values]


_VALUE_COLUMN = {
    "Amount": "total_amount", "Count": "loan_count",
    "Standard Average": "standard_rate", "Weighted Average": "weighted_rate",
    "Percent": "percent", "Actual": "clients",
    "Amount (Percent)": "amount_percent", "Count (Percent)": "count_percent",
    "Amount (Actual)": "total_amount", "Count (Actual)": "loan_count",
}


def _graph_table(book, view: str, graph: str) -> tuple[DataFrame, list[str], dict[str, str]]:
    """The report behind one (view, graph): its table, key columns and the column of each value choice."""
    values = MENU[view][graph]
    cols = {v: _VALUE_COLUMN[v] for v in values}
    if view == "Sales Manager Metrics":
        if graph == "Total Origination":
            return total_origination(book), ["start_month"], cols
        if graph == "Origination per Client":
            return origination_per_client(book), ["start_month"], {"Amount": "avg_amount", "Count": "avg_loans"}
        if graph == "Average Annual Interest Rate":
            return monthly_interest_rate(book), ["start_month"], cols
        return monthly_duration(book), ["start_month"], {"Standard Average": "standard_days",
                                                         "Weighted Average": "weighted_days"}
    if view == CLIENT_VIEW:
        if graph == "New and Existing":
            return new_vs_existing(book), ["start_month", "client_type"], cols
        if graph == "Times Rescheduled":
            return reschedule_mix(book), ["start_month", "max_rescheduled"], cols
        dim = _GRAPH_DIM[graph]
        return client_mix(book, dim), ["start_month", dim], cols
    if view == "Risk Manager Stat":
        if graph == "Overall":
            return status_overall(book), ["account_status"], cols
        dim = _GRAPH_DIM[graph]
        return status_by(book, dim), ["account_status", dim], cols
    if graph == "Overall":
        return interest_rate_overall(book), [], cols
    dim = _GRAPH_DIM[graph]
    return interest_rate_by(book, dim), [dim], cols


def _sort_keys(column: str | None) -> list[Column]:
    """What the groups of ``column`` sort by, as a number and a text: sizes by level, new clients first, others by value."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    if column == "company_size":
        number = size_rank(F.col(column)).cast("double")
    elif column == "client_type":
        number = (F.col(column) == EXISTING).cast("double")
    elif column in ("times_rescheduled", "max_rescheduled"):
        number = F.col(column).cast("double")
    elif column:
        text = F.col(column)
    return [number, text]


def _chart_order(clients: bool, month: Column, status: Column, measure: Column, category: list[Column]) -> list[Column]:
    """Order of a chart's points: client charts by group, then month; others by month or status, then measure."""
    by = [*category, month] if clients else [month, status, measure, *category]
    return [c.asc_nulls_last() for c in by]


def _parts(keys: list[str]) -> tuple[Column, Column, str | None]:
    """Month, status and the name of the group column of a report with these key columns."""
    month = F.col("start_month") if "start_month" in keys else F.lit(None).cast("date")
    status = F.col("account_status") if "account_status" in keys else F.lit(None).cast("string")
    return month, status, next((k for k in keys if k not in ("start_month", "account_status")), None)


def report(book: DataFrame, view: str, graph: str, value: str) -> DataFrame:
    """The table behind one menu choice, in chart order: its key columns and the chosen measure.

    Raises ``ValueError`` for a choice the menu does not offer.
    """
    if value not in MENU.get(view, {}).get(graph, ()):
        raise ValueError(f"no report for view={view!r}, graph={graph!r}, value={value!r}")
    table, keys, cols = _graph_table(book, view, graph)
    month, status, group = _parts(keys)
    order = _chart_order(view == CLIENT_VIEW, month, status, F.col(cols[value]), _sort_keys(group))
    return table.orderBy(*order).select(*keys, cols[value])


def charts(book: DataFrame) -> DataFrame:
    """The points of every menu chart, numbered in the order in which the chart shows them.

    The charts are drawn from stored totals.  One window numbers the points of
    all charts; they are finished reports, with a row per month, status or
    group and no longer one per loan.
    """
    totals, parts = StoredTotals(book), []
    for view, graphs in MENU.items():
        for graph in graphs:
            table, keys, cols = _graph_table(totals, view, graph)
            month, status, group = _parts(keys)
            number, text = _sort_keys(group)
            points = F.explode(F.array(*[F.struct(F.lit(v).alias("value"), F.col(c).cast("double").alias("y")) for v, c in cols.items()]))
            parts.append(table.select(
                F.lit(view).alias("view"), F.lit(graph).alias("graph"), points.alias("p"), month.alias("start_month"), status.alias("account_status"),
                (F.col(group) if group else F.lit(None)).cast("string").alias("category"), number.alias("_number"), text.alias("_text")))
    points = reduce(DataFrame.unionByName, parts).select("*", "p.*")
    of_clients = F.col("view") == CLIENT_VIEW
    category = [F.col("_number"), F.col("_text")]
    # client charts don't sort by measure, and their first two keys are those of the other charts' last two
    first = [F.when(of_clients, c) for c in category]
    rest = _chart_order(False, F.col("start_month"), F.col("account_status"), F.when(~of_clients, F.col("y")), category)
    place = F.row_number().over(Window.partitionBy("view", "graph", "value").orderBy(*[c.asc_nulls_last() for c in first], *rest))
    return points.withColumn("position", place).select("view", "graph", "value", "position", "start_month", "account_status", "category", "y")


def borrower_exposure(book: DataFrame) -> DataFrame:
    """Debt of each borrower, how much of it is overdue, and the share of all debt up to its position.

    A loan owes what is outstanding, or nothing if that is null or negative: an
    overpaid loan doesn't lower the borrower's other debts.
    """
    owes = F.greatest(F.coalesce("total_outstanding", F.lit(0)), F.lit(0)).cast(MONEY)
    borrowers = book.groupBy("client_uuid").agg(
        F.count(F.lit(1)).alias("loans"), F.sum(owes).cast(MONEY).alias("owed"), F.sum(F.when(F.col("is_due"), owes).otherwise(0)).cast(MONEY).alias("overdue"))
    ranked, whole = running_totals(borrowers.withColumn("_less", -F.col("owed")), ["_less", "client_uuid"], "owed")
    share = lambda amount: percent(amount, F.lit(whole))
    return ranked.select("client_uuid", "loans", "owed", "overdue", "position", share(F.col("owed")).alias("owed_percent"), share(F.col("running")).alias("running_percent"))


def _months(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date)


def repayment_vintages(book: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each start month's principal that was repaid by each month of age, up to ``as_of``.

    Payments before the start month count from age 0, those after ``as_of`` and
    those without a date not at all.  One aggregate over the book leaves a row
    per month and payment age; ages without payments are filled in from there.
    """
    counts = F.col("paid_date") <= F.lit(as_of)
    age = F.when(counts, F.greatest(F.lit(0), _months(F.col("paid_date")) - _months(F.col("start_month"))))
    per_age = book.where(F.col("start_month") <= F.lit(as_of)).groupBy("start_month", age.alias("age")).agg(
        _sum_money("current_principal").alias("lent"), _sum_money("paid_principal").alias("repaid"))
    # at most one entry per month between the first loan and as_of
    paid = F.collect_list(F.when(F.col("age").isNotNull(), F.struct("age", "repaid")))
    months = per_age.groupBy("start_month").agg(_sum_money("lent").alias("lent"), paid.alias("paid"))
    ages = F.explode(F.sequence(F.lit(0), _months(F.lit(as_of)) - _months(F.col("start_month"))))
    so_far = F.aggregate(F.filter("paid", lambda p: p["age"] <= F.col("age_months")), F.lit(0).cast(MONEY),
                         lambda total, p: (total + p["repaid"]).cast(MONEY))
    return months.withColumn("age_months", ages).withColumn("repaid", so_far).select(
        "start_month", "age_months", "lent", "repaid", percent(F.col("repaid"), F.col("lent")).alias("repaid_percent"))
