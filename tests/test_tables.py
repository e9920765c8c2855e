"""CSV reading and writing."""

from __future__ import annotations

import pytest

from tessera.plans import indicator_queries, loan_queries
from tessera.session import scratch_path
from tessera.sources.tables import read_csv, read_export, read_table, write_matrix


def test_labels_survive_a_round_trip(spark):
    rows = [(" Côte, d'Or ", 1.5), ('the "old" town', -2.0), ("plain", None)]
    path = scratch_path(spark, "labels")
    write_matrix(spark.createDataFrame(rows, "value_label string, x double").select("x", "value_label"), path, ["value_label"])
    back = read_csv(spark, path, schema="value_label string, x double", null_tokens=())
    assert back.columns == ["value_label", "x"]
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_numbers_with_missing_marks_stay_numbers(spark):
    path = scratch_path(spark, "numbers")
    spark.createDataFrame([("a,n",), ("x,1.5",), ("NA,NA",), ("y,",)], "value string").coalesce(1).write.text(path)
    df = read_csv(spark, path)
    assert dict(df.dtypes) == {"a": "string", "n": "double"}
    assert {tuple(r) for r in df.collect()} == {("x", 1.5), (None, None), ("y", None)}


def export(spark, df, name):
    """Write a table as a CSV export, its columns in reverse order."""
    path = scratch_path(spark, name)
    df.select(df.columns[::-1]).write.option("header", True).option("quoteAll", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    return path


def test_exports_keep_their_text(spark):
    texts = [" Côte, d'Or ", 'the "old" town', "two\nlines", "back\\slash\\", "na", "NA", None, ""]
    rows = [(f"c{k}", t, None, "1") for k, t in enumerate(texts)]
    path = export(spark, spark.createDataFrame(rows, "client_uuid string, industry string, company_type string, company_size string"), "borrowers")
    got = {r.client_uuid: r.industry for r in read_export(spark, path, "borrowers", missing=("NA",)).collect()}
    assert got == {f"c{k}": None if t in ("NA", "") else t for k, t in enumerate(texts)}
    assert {r.industry for r in read_export(spark, path, "borrowers").collect()} == {t or None for t in texts}
    with pytest.raises(ValueError, match="loan_id"):
        read_export(spark, path, "repayments")


def test_loan_charts_from_exports_equal_those_from_tables(spark, sf001):
    paths = [export(spark, read_table(spark, sf001, name), name) for name in ("repayments", "borrowers")]
    got = loan_queries.loan_reports_from_csv(spark, *paths).collect()
    label = lambda *parts: "/".join(p.lower().replace(" ", "_") for p in parts)
    expected = [(label(r.view, r.graph, r.value), *r[3:]) for r in loan_queries.loan_report_charts(spark, sf001).collect()]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected)) and len({r.report for r in got}) == 48


def test_indicator_report_from_exports(spark, sf01):
    names = ("indicator_panel", "panel_areas", "indicator_series")
    out = scratch_path(spark, "matrix")
    rows = indicator_queries.indicator_report_from_csv(spark, *[export(spark, read_table(spark, sf01, n), n) for n in names], out).collect()
    filled = indicator_queries.indicator_impute_em(spark, sf01).toPandas()
    full = {r.indicator_code: r.indicator_name for r in read_table(spark, sf01, "indicator_series").collect()}
    assert spark.read.option("header", True).csv(out).columns[0] == "area_name" and len(rows) == 9
    for r in rows:
        assert r.areas == len(filled) and r.indicator_name in full.values() and r.indicator_name.startswith(r.variable)
        assert r["mean"] == pytest.approx(filled[r.variable].mean(), abs=0.006, rel=1e-6) and r.variance == pytest.approx(filled[r.variable].var(), abs=0.006, rel=1e-6)
