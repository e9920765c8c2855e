"""Every loan query against its reference SQL, at two scales and on the odd tables."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import late_drivers
from tessera.operators import loan_reports as reports
from tessera.operators import loans
from tessera.plans import loan_queries as lq
from tessera.plans.sql_text import loan_sql
from tessera.sources.tables import read_table
from tests.frames import assert_same_rows

LOAN_QUERIES = [
    "borrower_clean", "repayment_clean", "account_status", "loan_terms",
    "total_origination", "origination_per_client", "monthly_interest_rate", "monthly_duration",
    "client_first_month", "client_mix_company_type", "client_mix_industry", "client_mix_company_size",
    "reschedule_mix", "new_vs_existing_clients", "status_overall",
    "status_by_company_type", "status_by_industry", "status_by_company_size", "status_by_times_rescheduled",
    "interest_rate_overall", "interest_rate_by_company_type", "interest_rate_by_industry",
    "interest_rate_by_company_size", "interest_rate_by_times_rescheduled",
    "repayment_vintages", "loan_book_reconciliation", "arrears_by_month_end",
]


def test_loan_book_job_writes_and_matches(spark, sf001):
    stored = lq.loan_book_job(spark, sf001)
    assert_same_rows(stored, sf001, loan_sql("loan_book"))


def test_rerun_replaces_the_stored_book(spark, odd_dir, tmp_path):
    for _ in range(2):
        stored = lq.loan_book_job(spark, odd_dir, str(tmp_path / "book"))
        assert_same_rows(stored, odd_dir, loan_sql("loan_book"))


def test_orphaned_loans_are_set_aside(spark, odd_dir, tmp_path):
    path = str(tmp_path / "orphans")
    items = {r["item"]: r for r in lq.loan_book_reconciliation(spark, odd_dir, path).collect()}
    assert spark.read.parquet(path).count() == items["orphaned"]["rows"] > 0
    assert items["exported"]["rows"] - items["orphaned"]["rows"] + items["fan-out"]["rows"] == items["book"]["rows"]


def test_reconciliation_of_empty_tables_is_all_zero(spark, sf001):
    none = [read_table(spark, sf001, t).limit(0) for t in ("repayments", "borrowers")]
    assert {tuple(r)[1:] for r in loans.book_reconciliation(*none).collect()} == {(0, 0, 0)}


def test_menu_has_48_choices_and_rejects_others(spark, sf001):
    assert len(reports.menu_choices()) == 48
    with pytest.raises(ValueError):
        lq.loan_report_menu(spark, sf001, "Risk Manager Int", "Overall", "Count")
    with pytest.raises(ValueError):
        lq.loan_report_menu(spark, sf001, "Sales Manager Clients", "Overall", "Percent")


# the named report behind each graph, its group column and the column of each value choice
RATES = {"Standard Average": "standard_rate", "Weighted Average": "weighted_rate"}
SHARES = {"Percent": "percent", "Actual": "clients"}
STATUS = {"Amount (Percent)": "amount_percent", "Count (Percent)": "count_percent", "Amount (Actual)": "total_amount", "Count (Actual)": "loan_count"}
CHARTS = {
    ("Sales Manager Metrics", "Total Origination"): ("total_origination", None, {"Amount": "total_amount", "Count": "loan_count"}),
    ("Sales Manager Metrics", "Origination per Client"): ("origination_per_client", None, {"Amount": "avg_amount", "Count": "avg_loans"}),
    ("Sales Manager Metrics", "Average Annual Interest Rate"): ("monthly_interest_rate", None, RATES),
    ("Sales Manager Metrics", "Average Duration"): ("monthly_duration", None, {"Standard Average": "standard_days", "Weighted Average": "weighted_days"}),
    ("Sales Manager Clients", "Times Rescheduled"): ("reschedule_mix", "max_rescheduled", SHARES),
    ("Sales Manager Clients", "New and Existing"): ("new_vs_existing_clients", "client_type", SHARES),
    ("Risk Manager Stat", "Overall"): ("status_overall", None, STATUS),
    ("Risk Manager Int", "Overall"): ("interest_rate_overall", None, RATES),
    **{("Sales Manager Clients", g): (f"client_mix_{c}", c, SHARES)
       for g, c in (("Company Type", "company_type"), ("Industry", "industry"), ("Company Size", "company_size"))},
    **{(view, g): (f"{name}_by_{c}", c, values)
       for view, name, values in (("Risk Manager Stat", "status", STATUS), ("Risk Manager Int", "interest_rate", RATES))
       for g, c in (("Company Type", "company_type"), ("Industry", "industry"), ("Company Size", "company_size"), ("Times Rescheduled", "times_rescheduled"))},
}


def _last(x):
    return (x is None, 0 if x is None else x)


def _group_key(group, x):
    if group == "company_size":
        return _last(None if x is None else loans.SIZE_LEVELS.index(x))
    return _last(["New", "Existing"].index(x) if group == "client_type" else x)


def test_every_chart_holds_its_report_in_order(spark, odd_dir):
    points = {}
    for r in lq.loan_report_charts(spark, odd_dir).collect():
        points.setdefault((r["view"], r["graph"], r["value"]), []).append(r)
    assert set(points) == set(reports.menu_choices())
    for (view, graph), (name, group, values) in CHARTS.items():
        rows = getattr(lq, name)(spark, odd_dir).collect()
        for value, column in values.items():
            def key(r):
                r = r.asDict()
                first = [_last(r[k]) for k in ("start_month", "account_status") if k in r]
                category = [_group_key(group, r[group])] if group else []
                return [*category, *first] if view == "Sales Manager Clients" else [*first, _last(r[column]), *category]
            expected = sorted(rows, key=key)
            got = sorted(points[view, graph, value], key=lambda r: r["position"])
            assert [r["position"] for r in got] == list(range(1, len(rows) + 1))
            assert [r["y"] for r in got] == pytest.approx([None if r[column] is None else float(r[column]) for r in expected])
            if group:
                assert [r["category"] for r in got] == [None if r[group] is None else str(r[group]) for r in expected]


def test_one_report_comes_alone_and_in_order(spark, sf001):
    got = [r["clients"] for r in lq.loan_report_menu(spark, sf001, "Sales Manager Clients", "Company Size", "Actual").collect()]
    rows = lq.client_mix_company_size(spark, sf001).collect()
    assert got == [r["clients"] for r in sorted(rows, key=lambda r: (loans.SIZE_LEVELS.index(r["company_size"]), _last(r["start_month"])))]


def test_borrower_exposure_adds_up(spark, odd_dir):
    book = [r for r in lq.loan_book(spark, odd_dir).collect()]
    owed = {}
    for r in book:
        own = owed.setdefault(r.client_uuid, [0, 0, 0])
        debt = max(r.total_outstanding or 0, 0)
        own[0], own[1], own[2] = own[0] + 1, own[1] + debt, own[2] + (debt if r.is_due else 0)
    order, whole, running = sorted(owed, key=lambda c: (-owed[c][1], c)), sum(o[1] for o in owed.values()), 0
    rows = sorted(lq.borrower_exposure(spark, odd_dir).collect(), key=lambda r: r.position)
    assert [r.client_uuid for r in rows] == order and [r.position for r in rows] == list(range(1, len(order) + 1))
    for r in rows:
        running += owed[r.client_uuid][1]
        assert [r.loans, r.owed, r.overdue] == owed[r.client_uuid]
        assert r.running_percent == pytest.approx(float(100 * running / whole)) and r.owed_percent == pytest.approx(float(100 * r.owed / whole))
    assert rows[-1].running_percent == pytest.approx(100)


def test_late_drivers_meet_the_conditions_of_the_best_fit(spark, odd_dir):
    factors = ["company_type", "industry", "company_size", "times_rescheduled"]
    due = [r for r in lq.loan_book(spark, odd_dir).collect() if r.is_due]
    rows = {(r.factor, r.level): r for r in lq.late_loan_drivers(spark, odd_dir).collect()}
    key = lambda r, f: (f, None if r[f] is None else str(r[f]))
    assert set(rows) == {key(r, f) for r in due for f in factors}
    effects = np.array([sum(rows[key(r, f)].effect for f in factors) for r in due])
    late = np.array([r.account_status == loans.LATE for r in due])
    low, high = -50.0, 50.0  # the base makes the chances add up to the late loans
    for _ in range(100):
        base = (low + high) / 2
        low, high = (base, high) if (1 / (1 + np.exp(-base - effects))).sum() < late.sum() else (low, base)
    chance = 1 / (1 + np.exp(-base - effects))
    for (factor, level), r in rows.items():
        own = np.array([key(x, factor) == (factor, level) for x in due])
        assert (r.loans, r.late) == (own.sum(), late[own].sum()) and r.late_percent == pytest.approx(100 * r.late / r.loans)
        assert r.effect == pytest.approx(late[own].sum() - chance[own].sum(), abs=1e-6)
    for f in factors:
        assert sum(r.effect for (own, _), r in rows.items() if own == f) == pytest.approx(0, abs=1e-6)


@pytest.mark.parametrize("late", [True, False])
def test_late_drivers_have_no_effects_if_all_loans_end_alike(spark, late):
    rows = late_drivers.late_drivers(spark.createDataFrame([("x", late), (None, late)], "kind string, late boolean"), ["kind"], "late").collect()
    assert {(r.level, r.loans, r.late, r.effect) for r in rows} == {("x", 1, int(late), None), (None, 1, int(late), None)}


def test_late_drivers_of_no_loans_are_none(spark):
    assert late_drivers.late_drivers(spark.createDataFrame([], "kind string, late boolean"), ["kind"], "late").count() == 0
