"""Named loan queries and the loan-book job.

Each query takes ``(spark, data_dir)``, reads ``borrowers`` and
``repayments`` from that folder, and returns a lazy DataFrame.  Reports build
the book in the same plan, so Catalyst prunes it to the columns they need.
The book job instead writes the book once as a Parquet table, partitioned by
start month, which later reports can read directly.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import normalize_label
from tessera.operators import arrears, late_drivers
from tessera.operators import loan_reports as reports
from tessera.operators import loans
from tessera.session import scratch_path
from tessera.sources.tables import read_export, read_table


def _book(spark: SparkSession, data_dir: str, as_of=loans.DEFAULT_AS_OF) -> DataFrame:
    return loans.loan_book(read_table(spark, data_dir, "repayments"),
                           read_table(spark, data_dir, "borrowers"), as_of)


def write_loan_book(book: DataFrame, path: str) -> DataFrame:
    """Store the book below ``path`` divided by start month and return the stored table.

    Every run adds a version of its own, and readers take the newest one, so a
    rerun replaces the rows without touching files that somebody may be reading.
    Rows of one month are brought together before the write; large months are
    split again by size, so a month has few files however many tasks there are.
    """
    dealt = book.sparkSession.sql("SELECT /*+ REBALANCE(start_month) */ * FROM {book}", book=book)
    dealt.withColumn("version", F.lit(time.time_ns())).write.mode("append").partitionBy("version", "start_month").parquet(path)
    return stored_loan_book(book.sparkSession, path)


def stored_loan_book(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the book that ``write_loan_book`` stored below ``path``."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version")).first()[0]
    return table.where(F.col("version") == newest).withColumn("start_month", F.col("start_month").cast("date")).select(*loans.BOOK_COLUMNS)


def loan_book_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                  as_of=loans.DEFAULT_AS_OF) -> DataFrame:
    """Read raw tables with declared types, clean, join and write the shared loan book."""
    path = output_path or scratch_path(spark, "loan_book")
    return write_loan_book(_book(spark, data_dir, as_of), path)


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored loan book, written under the session's checkpoint folder."""
    return loan_book_job(spark, data_dir)


def borrower_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.borrower_clean(read_table(spark, data_dir, "borrowers"))


def repayment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.repayment_clean(read_table(spark, data_dir, "repayments"))


def account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.account_status(repayment_clean(spark, data_dir))


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return loans.loan_terms(repayment_clean(spark, data_dir))


def total_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.total_origination(_book(spark, data_dir))


def origination_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.origination_per_client(_book(spark, data_dir))


def monthly_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_interest_rate(_book(spark, data_dir))


def monthly_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_duration(_book(spark, data_dir))


def client_first_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_first_month(_book(spark, data_dir))


def client_mix_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_mix(_book(spark, data_dir), "company_type")


def client_mix_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_mix(_book(spark, data_dir), "industry")


def client_mix_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_mix(_book(spark, data_dir), "company_size")


def reschedule_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reschedule_mix(_book(spark, data_dir))


def new_vs_existing_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_vs_existing(_book(spark, data_dir))


def status_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_overall(_book(spark, data_dir))


def status_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by(_book(spark, data_dir), "company_type")


def status_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by(_book(spark, data_dir), "industry")


def status_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by(_book(spark, data_dir), "company_size")


def status_by_times_rescheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.status_by(_book(spark, data_dir), "times_rescheduled")


def interest_rate_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_rate_overall(_book(spark, data_dir))


def interest_rate_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_rate_by(_book(spark, data_dir), "company_type")


def interest_rate_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_rate_by(_book(spark, data_dir), "industry")


def interest_rate_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_rate_by(_book(spark, data_dir), "company_size")


def interest_rate_by_times_rescheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interest_rate_by(_book(spark, data_dir), "times_rescheduled")


def loan_report_menu(spark: SparkSession, data_dir: str, view: str = "Risk Manager Stat",
                     graph: str = "Industry", value: str = "Amount (Percent)") -> DataFrame:
    """The table behind one menu choice, in the order of its chart; other choices are an error."""
    return reports.report(_book(spark, data_dir), view, graph, value)


def loan_report_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ordered points of all 48 menu charts, each read from one stored copy of the loan book."""
    return reports.charts(loan_book_job(spark, data_dir))


def loan_reports_from_csv(spark: SparkSession, repayments_path: str, borrowers_path: str) -> DataFrame:
    """All 48 menu charts from two exported CSV files, each under a label that fits a file or column name.

    Empty cells and ``NA`` are missing values in these exports.
    """
    repayments, borrowers = (read_export(spark, path, name, missing=("NA",))
                             for path, name in ((repayments_path, "repayments"), (borrowers_path, "borrowers")))
    book = write_loan_book(loans.loan_book(repayments, borrowers), scratch_path(spark, "loan_book"))
    label = F.concat_ws("/", *map(normalize_label, (F.col("view"), F.col("graph"), F.col("value"))))
    return reports.charts(book).select(label.alias("report"), "position", "start_month", "account_status", "category", "y")


def borrower_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every borrower owes, largest first, with the running share of everything owed."""
    return reports.borrower_exposure(_book(spark, data_dir))


def arrears_by_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was owed at every month's end, by months overdue."""
    return arrears.arrears_by_month_end(_book(spark, data_dir), loans.DEFAULT_AS_OF)


def late_loan_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of each borrower trait and reschedule count on the odds that a due loan is late."""
    due = _book(spark, data_dir).where("is_due").withColumn("late", F.col("account_status") == loans.LATE)
    return late_drivers.late_drivers(due, ["company_type", "industry", "company_size", "times_rescheduled"], "late")


def repayment_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repayment_vintages(_book(spark, data_dir))


def loan_book_reconciliation(spark: SparkSession, data_dir: str, orphans_path: str | None = None) -> DataFrame:
    """Account for every exported loan row; loans without a client go to a table of their own."""
    repayments, borrowers = read_table(spark, data_dir, "repayments"), read_table(spark, data_dir, "borrowers")
    path = orphans_path or scratch_path(spark, "orphaned_repayments")
    loans.orphaned_repayments(repayments, borrowers).write.parquet(path)
    return loans.book_reconciliation(repayments, borrowers)
