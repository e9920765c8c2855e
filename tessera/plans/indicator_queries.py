"""Named indicator queries and the matrix and PCA jobs.

The standard analysis keeps one region, nine indicators and one year of the
panel, pivots them into an area-by-indicator matrix, completes its gaps by
iterative PCA imputation (rank 2 unless estimated), and fits a centred,
scaled PCA with its scree, variable and observation diagnostics.  Queries
take ``(spark, data_dir)`` and read ``indicator_panel`` and ``panel_areas``
(and ``indicator_series`` for the whole jobs) from that folder.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import round_report
from tessera.operators import holdout
from tessera.operators import indicators as ind
from tessera.operators import pca
from tessera.session import scratch_path
from tessera.sources.tables import PANEL_YEARS, read_csv, read_export, read_table, write_matrix

EM_RANK = 2
RETAIN_THRESHOLD = 80.0
RANKED_COMPONENTS = 3
BIPLOT_AXES = ((1, 2), (1, 3), (2, 3))


@dataclass
class Matrix:
    """A wide matrix with its id columns and variable names."""

    df: DataFrame
    variables: list


def _tables(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "indicator_panel"), read_table(spark, data_dir, "panel_areas")


def selection(spark: SparkSession, data_dir: str, region: str = ind.STANDARD_REGION) -> DataFrame:
    panel, areas = _tables(spark, data_dir)
    return ind.select_indicators(panel, areas, region)


def wide(spark: SparkSession, data_dir: str, region: str = ind.STANDARD_REGION) -> Matrix:
    return wide_of(*_tables(spark, data_dir), region)


def wide_of(panel: DataFrame, areas: DataFrame, region: str = ind.STANDARD_REGION) -> Matrix:
    names = ind.short_names(panel, ind.STANDARD_INDICATORS)
    sel = ind.select_indicators(panel, areas, region)
    return Matrix(ind.wide_matrix(sel, ind.STANDARD_INDICATORS, names), names)


def completed(spark: SparkSession, data_dir: str, ncp: int = EM_RANK) -> tuple[Matrix, pca.ImputationModel]:
    m = wide(spark, data_dir)
    filled, model = pca.impute(m.df, m.variables, ncp)
    return Matrix(filled, m.variables), model


def _fit(spark: SparkSession, data_dir: str) -> tuple[Matrix, pca.PcaModel]:
    m, imputation = completed(spark, data_dir)
    return m, pca.pca_from_imputation(imputation, m.variables)


# -- shaping and imputation ----------------------------------------------------

def indicator_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection(spark, data_dir)


def indicator_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide(spark, data_dir).df


def indicator_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    m = wide(spark, data_dir)
    return pca.impute_mean(m.df, m.variables)


def indicator_impute_em(spark: SparkSession, data_dir: str) -> DataFrame:
    return completed(spark, data_dir)[0].df


def indicator_estimate_ncp(spark: SparkSession, data_dir: str, ncp_max: int = 5) -> DataFrame:
    """GCV criterion for ranks 0..``ncp_max`` and the chosen rank."""
    m = wide(spark, data_dir)
    table = pca.choose_rank(m.df, m.variables, ncp_max)
    table["ncp"] = table["ncp"].astype(np.int32)
    table["rounds"] = table["rounds"].astype(np.int32)
    return spark.createDataFrame(table[["ncp", "rss", "gcv", "rounds", "converged", "chosen"]])


# -- column statistics --------------------------------------------------------

def indicator_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = completed(spark, data_dir)
    return ind.column_summary(m.df, "area_code", m.variables)


def indicator_mean_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    m, _ = completed(spark, data_dir)
    return ind.mean_variance(m.df, m.variables)


def indicator_panel_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, areas = _tables(spark, data_dir)
    return ind.panel_summary_approx(panel, areas)


def indicator_choice_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indicators of every region, year and topic, best covered first."""
    return ind.coverage_by_topic(*_tables(spark, data_dir), read_table(spark, data_dir, "indicator_series"))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely any two indicators move together over the areas, year by year."""
    return ind.indicator_correlations(*_tables(spark, data_dir))


def indicator_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    return pca.standardize(m.df, model, "area_code")


# -- PCA fit and diagnostics -------------------------------------------------

def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fit(spark, data_dir)
    return pca.model_tables(spark, model)["variables"].select("component", "variable", "loading")


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    return pca.scores(m.df, model, ["area_code", "area_name"]).select("area_code", "area_name", "component", "score")


def component_scores_by_year(spark: SparkSession, data_dir: str, components: int = 3) -> DataFrame:
    """Scores of the region's areas in every year on the components fitted to the standard year.

    A missing value counts as the mean.  Each panel row adds its share to its
    area's scores, so one grouped sum over the long panel gives them all.
    """
    _, model = _fit(spark, data_dir)
    panel, areas = _tables(spark, data_dir)
    fit = F.create_map(*[x for j, code in enumerate(ind.STANDARD_INDICATORS) for x in (
        F.lit(code), F.array(*[F.lit(float(v)) for v in (model.mean[j], model.sd[j], *model.loadings[j, :components])]))])
    rows = ind.distinct_panel(panel).where(F.col("indicator_code").isin(*ind.STANDARD_INDICATORS)).join(
        areas.where(F.col("region") == ind.STANDARD_REGION), "area_code", "left_semi")
    by_year = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"y{y}").alias("value")) for y in PANEL_YEARS]))
    cells = rows.select("area_code", fit[F.col("indicator_code")].alias("fit"), by_year.alias("cell")).where("cell.value is not null")
    z = (F.col("cell.value") - F.col("fit")[0]) / F.col("fit")[1]
    numbers = range(1, min(components, model.k) + 1)
    sums = cells.groupBy("area_code", F.col("cell.year").alias("year")).agg(
        F.count(F.lit(1)).cast("int").alias("observed"), *[F.sum(z * F.col("fit")[k + 1]).alias(f"_{k}") for k in numbers])
    scores = F.inline(F.array(*[F.struct(F.lit(k).alias("component"), F.col(f"_{k}").alias("score")) for k in numbers]))
    return sums.select("area_code", "year", "observed", scores).select("area_code", "year", "component", "observed", "score")


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fit(spark, data_dir)
    return pca.model_tables(spark, model)["scree"]


def retain_components(spark: SparkSession, data_dir: str, threshold: float = RETAIN_THRESHOLD) -> DataFrame:
    """The first component whose cumulative share of variance reaches ``threshold`` percent."""
    scree = explained_variance(spark, data_dir)
    reached = scree.where(F.col("cumulative_percent") >= F.lit(threshold - 1e-9))
    first = reached.agg(F.min_by("component", "component").alias("components"),
                        F.min_by("cumulative_percent", "component").alias("cumulative_percent"))
    return first.select(F.lit(float(threshold)).alias("threshold"), "components", "cumulative_percent")


def variable_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fit(spark, data_dir)
    return pca.model_tables(spark, model)["variables"].select("variable", "component", "coord")


def variable_cos2(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fit(spark, data_dir)
    return pca.model_tables(spark, model)["variables"].select("variable", "component", "cos2")


def variable_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    _, model = _fit(spark, data_dir)
    return pca.model_tables(spark, model)["variables"].select("variable", "component", "contribution")


def observation_cos2(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    return pca.scores(m.df, model, ["area_code"]).select("area_code", "component", "cos2")


def observation_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    return pca.scores(m.df, model, ["area_code"]).select("area_code", "component", "contribution")


def biplot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area scores and variable coordinates on the component pairs (1,2), (1,3), (2,3).

    Area points come from one pass over the completed matrix (one exploded
    row per area and pair); variable points from the small fit tables.
    """
    m, model = _fit(spark, data_dir)
    pairs = [(x, y) for x, y in BIPLOT_AXES if y <= model.k]
    score = pca.score_columns(model)
    areas = m.df.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("x_axis"), F.lit(y).alias("y_axis"), F.lit("area").alias("kind"),
                 F.col("area_code").alias("name"), score[x - 1].alias("x"), score[y - 1].alias("y"))
        for x, y in pairs
    ])).alias("p")).select("p.*")
    w = model.eigenvalues
    rows = [(x, y, "variable", v, float(model.loadings[j, x - 1] * np.sqrt(w[x - 1])),
             float(model.loadings[j, y - 1] * np.sqrt(w[y - 1])))
            for x, y in pairs for j, v in enumerate(model.variables)]
    variables = spark.createDataFrame(rows, "x_axis int, y_axis int, kind string, name string, x double, y double")
    return areas.unionByName(variables)


def observation_ranking_by_cos2(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    sc = pca.scores(m.df, model, ["area_code"]).where(F.col("component") <= RANKED_COMPONENTS)
    return pca.rank_within(sc.select("component", "area_code", "cos2"), "component", "cos2", "area_code").select(
        "component", "area_code", "cos2", "rank"
    )


def observation_ranking_by_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    m, model = _fit(spark, data_dir)
    sc = pca.scores(m.df, model, ["area_code"]).where(F.col("component") <= RANKED_COMPONENTS)
    ranked = pca.rank_within(sc.select("component", "area_code", "contribution"), "component", "contribution",
                             "area_code")
    return ranked.select(
        "component", "area_code", "contribution", "rank",
        (F.col("contribution") > F.lit(100.0 / model.n)).alias("above_average"),
    )


def imputation_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each imputation rank on known cells that were hidden from it, to check the chosen rank."""
    m = wide(spark, data_dir)
    return holdout.holdout_errors(m.df, m.variables, "area_code")


# -- every region at once ------------------------------------------------------

REGION_SCREE_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()), T.StructField("component", T.IntegerType()),
    T.StructField("areas", T.LongType()), T.StructField("eigenvalue", T.DoubleType()),
    T.StructField("percent", T.DoubleType()), T.StructField("cumulative_percent", T.DoubleType()),
])


def _region_scree(p: int, ncp: int, min_areas: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        region = pdf["region"].iloc[0]
        st = pca.pattern_stats(pdf, p)
        n = int(st.n.sum())
        empty = pd.DataFrame({f.name: pd.Series(dtype=object) for f in REGION_SCREE_SCHEMA.fields})
        if n < min_areas:
            return empty
        try:
            model = pca.impute_model(st, ncp)
        except pca.DegenerateColumnError:
            return empty
        w, _ = pca.eigen_from_correlation(model.corr, n)
        pct = 100.0 * w / w.sum()
        return pd.DataFrame({
            "region": region, "component": np.arange(1, len(w) + 1, dtype=np.int32), "areas": n,
            "eigenvalue": w, "percent": pct, "cumulative_percent": np.cumsum(pct),
        })

    return run


def explained_variance_by_region(spark: SparkSession, data_dir: str, ncp: int = EM_RANK,
                                 min_areas: int = 3) -> DataFrame:
    """Scree table of a separate imputation and PCA for every region.

    All regions share one pass: the pattern summary is grouped by (region,
    pattern), and each region's summary (at most ``2 ** p`` rows) is solved
    in its own task.
    """
    panel, areas = _tables(spark, data_dir)
    names = ind.short_names(panel, ind.STANDARD_INDICATORS)
    rows = ind.distinct_panel(panel).where(F.col("indicator_code").isin(*ind.STANDARD_INDICATORS))
    regional = ind.attach_region(rows, areas).where(F.col("region").isNotNull())
    cells = [
        F.max(F.when(F.col("indicator_code") == F.lit(code), F.col(f"y{ind.STANDARD_YEAR}"))).cast("double").alias(nm)
        for code, nm in zip(ind.STANDARD_INDICATORS, names)
    ]
    matrix = regional.groupBy("region", "area_code").agg(*cells)
    summary = pca.pattern_summary(matrix, names, keys=["region"])
    return summary.groupBy("region").applyInPandas(_region_scree(len(names), ncp, min_areas), REGION_SCREE_SCHEMA)


# -- whole jobs ----------------------------------------------------------------

@dataclass
class JobResult:
    table: DataFrame
    facts: dict


def indicator_matrix_job(spark: SparkSession, data_dir: str, output_path: str | None = None,
                         ncp_max: int = 5) -> JobResult:
    """Read the three tables, select, pivot, shorten names, impute at the GCV rank and write CSV."""
    panel, areas = _tables(spark, data_dir)
    series = read_table(spark, data_dir, "indicator_series")
    known = {r["indicator_code"] for r in series.where(F.col("indicator_code").isin(*ind.STANDARD_INDICATORS))
             .select("indicator_code").collect()}
    missing = [c for c in ind.STANDARD_INDICATORS if c not in known]
    if missing:
        raise ValueError(f"indicators not in the series table: {', '.join(missing)}")
    names = ind.short_names(panel, ind.STANDARD_INDICATORS)
    matrix = ind.wide_matrix(ind.select_indicators(panel, areas), ind.STANDARD_INDICATORS, names)
    choice = pca.choose_rank(matrix, names, ncp_max)
    ncp = int(choice.loc[choice["chosen"], "ncp"].iloc[0])
    filled, model = pca.impute(matrix, names, ncp, regularized=True)
    path = output_path or scratch_path(spark, "indicator_matrix")
    write_matrix(filled.select("area_name", "area_code", *names), path, ["area_name"])
    schema = T.StructType([T.StructField("area_name", T.StringType()), T.StructField("area_code", T.StringType())]
                          + [T.StructField(v, T.DoubleType()) for v in names])
    stored = read_csv(spark, path, schema=schema, null_tokens=())
    return JobResult(stored, {"ncp": ncp, "rounds": model.rounds, "converged": True, "path": path})


def indicator_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_matrix_job(spark, data_dir).table


def indicator_report_from_csv(spark: SparkSession, panel_path: str, areas_path: str, series_path: str, output_path: str | None = None) -> DataFrame:
    """Mean and variance of each variable of the completed matrix, all from three exported CSV files.

    Only empty cells are missing values in these exports.  The matrix is
    written as CSV, area name first, and described as it reads back.
    """
    panel, areas, series = (read_export(spark, path, name) for path, name in (
        (panel_path, "indicator_panel"), (areas_path, "panel_areas"), (series_path, "indicator_series")))
    m = wide_of(panel, areas)
    path = output_path or scratch_path(spark, "indicator_matrix")
    write_matrix(pca.impute(m.df, m.variables, EM_RANK)[0], path, ["area_name"])
    types = ", ".join(["area_name string", "area_code string", *[f"`{v}` double" for v in m.variables]])
    matrix = read_csv(spark, path, schema=types, null_tokens=())
    named = spark.createDataFrame(list(zip(m.variables, ind.STANDARD_INDICATORS)), "variable string, indicator_code string").join(
        series.select("indicator_code", "indicator_name"), "indicator_code", "left")
    rounded = [round_report(F.col(c)).alias(c) for c in ("mean", "variance")]
    return ind.mean_variance(matrix, m.variables).join(named, "variable").select("variable", "indicator_name", F.lit(matrix.count()).cast("long").alias("areas"), *rounded)


def indicator_pca_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> JobResult:
    """Fit the PCA on the completed matrix and store scree, variable and observation diagnostics.

    Variables carry the full name and topic that the series table gives them.
    """
    m, model = _fit(spark, data_dir)
    out = (output_dir or scratch_path(spark, "indicator_pca")).rstrip("/")
    small = pca.model_tables(spark, model)
    small["scree"].write.mode("errorifexists").parquet(f"{out}/scree")
    series = read_table(spark, data_dir, "indicator_series").select("indicator_code", "indicator_name", "topic")
    codes = spark.createDataFrame(list(zip(m.variables, ind.STANDARD_INDICATORS)), "variable string, indicator_code string")
    small["variables"].join(codes.join(series, "indicator_code", "left"), "variable").write.mode("errorifexists").parquet(f"{out}/variables")
    pca.scores(m.df, model, ["area_code", "area_name"]).write.mode("errorifexists").parquet(f"{out}/observations")
    stored = spark.read.parquet(f"{out}/scree")
    retained = int(np.argmax(np.cumsum(model.eigenvalues) / model.eigenvalues.sum() * 100 >= RETAIN_THRESHOLD - 1e-9)) + 1
    return JobResult(stored, {"areas": model.n, "components": model.k, "retained": retained, "path": out})


def indicator_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicator_pca_job(spark, data_dir).table
