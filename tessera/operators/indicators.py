"""Indicator panels: selection, wide matrices and per-variable summaries.

The panel is long: one row per (area, indicator) with one column per year.
Selection keeps one region, a list of indicators and one year; the region
comes from the area table by an equi-join (the filtered area side is small,
so AQE broadcasts it).  The wide matrix is one grouped aggregate with one
conditional column per indicator, which is what ``pivot`` does, with the
output names fixed up front.

Summaries never gather a whole column into one task: exact quartiles
narrow the range of values that can hold them, approximate quartiles use
Spark's bounded-memory quantile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import first_word
from tessera.session import stored
from tessera.sources.tables import INDICATOR_PANEL, PANEL_AREAS, PANEL_YEARS, conform

# The nine indicators of the standard regional analysis, in output order.
STANDARD_INDICATORS = (
    "PWR.RUR.HH", "OUT.PC.K15", "TRD.GOODS.SH", "HLT.UNDR.PCT", "EDU.SEC.ENR",
    "NET.SRV.PM", "GOV.DATA.USE", "LAB.SELF.PCT", "GEN.LAW.IDX",
)
STANDARD_REGION = "Borean Highlands"
STANDARD_YEAR = 2019
QUARTILES = (0.25, 0.5, 0.75)
#: Exact quantiles: values that are put in order for one group, and steps into which a wider range is cut.
RANKED, QUANTILE_STEPS = 1_000_000, 100


class NameCollisionError(ValueError):
    """Two indicators would get the same short column name."""


def distinct_panel(panel: DataFrame) -> DataFrame:
    """One row per (area_code, indicator_code); repeated rows are exact copies."""
    return conform(panel, INDICATOR_PANEL, "indicator_panel").dropDuplicates(["area_code", "indicator_code"])


def attach_region(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join of panel rows to their area's region; null keys never match."""
    a = conform(areas, PANEL_AREAS, "panel_areas").select("area_code", "region")
    return panel.join(a, "area_code", "left")


def select_indicators(panel: DataFrame, areas: DataFrame, region: str = STANDARD_REGION,
                      indicators=STANDARD_INDICATORS, year: int = STANDARD_YEAR) -> DataFrame:
    """Distinct panel rows of one region and the given indicators, with that year's value.

    Filtering on the region makes the join an inner one, so Catalyst pushes
    the indicator filter into the panel scan and the region filter into the
    area scan.
    """
    if year not in PANEL_YEARS:
        raise ValueError(f"year {year} is not a panel column")
    rows = distinct_panel(panel).where(F.col("indicator_code").isin(*indicators))
    return (
        attach_region(rows, areas)
        .where(F.col("region") == F.lit(region))
        .select(
            "area_code", "area_name", "region", "indicator_code",
            first_word(F.col("indicator_name")).alias("short_name"),
            F.col(f"y{year}").alias("value"),
        )
    )


def short_names(panel: DataFrame, indicators=STANDARD_INDICATORS) -> list[str]:
    """First word of each indicator's name, in the order given; fails on a collision.

    Reads one name per requested indicator (a bounded, parameter-sized
    result); an indicator absent from the panel keeps its code as its name.
    """
    found = (
        panel.where(F.col("indicator_code").isin(*indicators))
        .groupBy("indicator_code").agg(F.min(first_word(F.col("indicator_name"))).alias("short"))
        .collect()
    )
    by_code = {r["indicator_code"]: r["short"] for r in found}
    names = [by_code.get(code) or code for code in indicators]
    seen: dict[str, str] = {}
    for code, name in zip(indicators, names):
        if name in seen:
            raise NameCollisionError(f"{seen[name]} and {code} both shorten to {name!r}")
        seen[name] = code
    return names


def wide_matrix(selection: DataFrame, indicators, names) -> DataFrame:
    """One row per area, one double column per indicator named by ``names``; gaps stay null."""
    cells = [
        F.max(F.when(F.col("indicator_code") == F.lit(code), F.col("value"))).cast("double").alias(name)
        for code, name in zip(indicators, names)
    ]
    return selection.groupBy("area_code").agg(F.min("area_name").alias("area_name"), *cells)


def long_values(matrix: DataFrame, id_col: str, variables) -> DataFrame:
    """``(id, variable, value)`` rows from a wide matrix."""
    return matrix.unpivot([id_col], list(variables), "variable", "value")


def mean_variance(matrix: DataFrame, variables) -> DataFrame:
    """Mean and sample variance per variable (null variance for a single row)."""
    aggs = []
    for v in variables:
        aggs += [F.avg(v).alias(f"{v}__mean"), F.var_samp(v).alias(f"{v}__var")]
    wide = matrix.agg(*aggs)
    stack = F.explode(F.array(*[
        F.struct(F.lit(v).alias("variable"), F.col(f"{v}__mean").alias("mean"), F.col(f"{v}__var").alias("variance"))
        for v in variables
    ]))
    return wide.select(stack.alias("s")).select("s.*")


def _narrowed(values: DataFrame, keys: list[str], value: str, wanted: DataFrame) -> DataFrame:
    """Narrow each range ``low`` to ``high`` around position ``k`` (and the next one) of its group to a few percent of the values in it.

    Values in the range are cut at about equal steps of rank, and values below
    it are counted, which tells the steps that enclose the position.
    """
    grid = [i / QUANTILE_STEPS for i in range(QUANTILE_STEPS + 1)]
    inside = F.col(value).between(F.col("low"), F.col("high"))
    found = values.join(wanted, keys).groupBy(*keys, "q", "n", "k", "low", "high").agg(
        F.count_if(F.col(value) < F.col("low")).alias("below"), F.count_if(inside).alias("inside"),
        F.percentile_approx(F.when(inside, F.col(value)), grid, 10 * QUANTILE_STEPS).alias("cuts"))
    step = F.floor((F.col("k") - F.col("below")) * QUANTILE_STEPS / F.col("inside")).cast("int")
    few = F.col("inside") <= QUANTILE_STEPS
    return found.select(
        *keys, "q", "n", "k",
        F.when(few | (step < 2), F.col("low")).otherwise(F.get("cuts", step - 1)).alias("low"),
        F.when(few | (step + 3 >= QUANTILE_STEPS), F.col("high")).otherwise(F.get("cuts", step + 3)).alias("high"))


def exact_quartiles(values: DataFrame, keys: list[str], value: str, probs=QUARTILES) -> DataFrame:
    """Linear-interpolation quantiles per group, without ranking or gathering a group.

    For probability q the position is h = (n - 1) q over the ascending values
    (0-based); the result interpolates between positions floor(h) and ceil(h).
    The range of values that can hold these positions is narrowed until it has
    at most ``RANKED`` different values; only those are counted and put in
    order.  Many equal values are one count.
    """
    clean = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_value"))
    sizes = clean.groupBy(*keys).agg(F.count("*").alias("n"), F.min("_value").alias("low"), F.max("_value").alias("high"))
    position = (F.col("n") - 1) * F.col("q")
    wanted = stored(sizes.withColumn("q", F.explode(F.lit([float(q) for q in probs]))).select(*keys, "q", "n", F.floor(position).alias("k"), "low", "high"), "quantile-ranges")
    left = wanted.agg(F.max("n")).first()[0] or 0
    while left > RANKED:  # each round leaves at most six steps between the ends, which may be common values
        wanted, left = stored(_narrowed(clean, keys, "_value", wanted), "quantile-ranges"), left * 6 // QUANTILE_STEPS
    near = clean.join(wanted, keys).where(F.col("_value") <= F.col("high"))
    # all values below the range count as one
    counts = near.groupBy(*keys, "q", "n", "k", F.when(F.col("_value") >= F.col("low"), F.col("_value")).alias("_value")).count()
    through = F.sum("count").over(Window.partitionBy(*keys, "q").orderBy(F.col("_value").asc_nulls_first()))
    at = lambda place: F.min(F.when(F.col("through") > place, F.col("_value")))
    ends = counts.withColumn("through", through).where("_value IS NOT NULL").groupBy(*keys, "q", "n", "k").agg(
        at(F.col("k")).alias("lower"), at(F.least(F.col("k") + 1, F.col("n") - 1)).alias("upper"))
    between = F.col("lower") + (position - F.col("k")) * (F.col("upper") - F.col("lower"))
    return ends.groupBy(*keys).pivot("q", [float(q) for q in probs]).agg(F.first(between))


def column_summary(matrix: DataFrame, id_col: str, variables) -> DataFrame:
    """Min, quartiles (linear interpolation), mean and max of each variable."""
    long = long_values(matrix, id_col, variables)
    basic = long.groupBy("variable").agg(
        F.min("value").alias("min"), F.avg("value").alias("mean"), F.max("value").alias("max")
    )
    quart = exact_quartiles(long, ["variable"], "value")
    q1, q2, q3 = (F.col(f"`{float(q)}`") for q in QUARTILES)
    return basic.join(quart, "variable").select(
        "variable", "min", q1.alias("q1"), q2.alias("median"), "mean", q3.alias("q3"), "max",
    )


def panel_summary_approx(panel: DataFrame, areas: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean and range with approximate quartiles per (indicator, year).

    Only areas with a region take part (aggregate areas have none).  The
    quantile sketch has relative rank error 1 / ``accuracy`` and bounded
    memory per group, so a hot indicator costs no more than any other.
    """
    regional = conform(areas, PANEL_AREAS, "panel_areas").where(F.col("region").isNotNull()).select("area_code")
    rows = distinct_panel(panel).join(regional, "area_code", "left_semi")
    long = rows.unpivot(["indicator_code"], [f"y{y}" for y in PANEL_YEARS], "year_col", "value")
    long = long.where(F.col("value").isNotNull()).withColumn(
        "year", F.substring(F.col("year_col"), 2, 4).cast("int")
    )
    # the sketch returns rank ceil(p * n) - 1; where n / 4 is whole, the next rank is nearer to (n - 1) / 4
    q = F.percentile_approx("value", [p + 1e-6 if p < 0.5 else p for p in QUARTILES], accuracy)
    return (
        long.groupBy("indicator_code", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), q.alias("_q"),
             F.avg("value").alias("mean"), F.max("value").alias("max"))
        .select("indicator_code", "year", "n", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                "mean", F.col("_q")[2].alias("q3"), "max")
    )


def coverage_by_topic(panel: DataFrame, areas: DataFrame, series: DataFrame) -> DataFrame:
    """Rank the indicators of every region, year and topic by the number of areas without a value.

    One aggregate per panel row's key and one per region; the list of
    indicators is a fixed table, so every region carries it whole.
    """
    years = [f"y{y}" for y in PANEL_YEARS]
    regional = conform(areas, PANEL_AREAS, "panel_areas").where(F.col("region").isNotNull()).select("area_code", "region")
    present = conform(panel, INDICATOR_PANEL, "indicator_panel").groupBy("area_code", "indicator_code").agg(
        *[F.max(F.col(y).isNotNull().cast("int")).alias(y) for y in years])
    observed = present.join(regional, "area_code").groupBy("region", "indicator_code").agg(*[F.sum(y).alias(y) for y in years])
    codes = series.agg(F.collect_set(F.struct("indicator_code", "topic")).alias("codes")).scalar()
    wanted = regional.groupBy("region").agg(F.count(F.lit(1)).alias("areas")).withColumn("codes", codes).select(
        "region", "areas", F.explode("codes").alias("s")).select("region", "areas", "s.*")
    by_year = F.explode(F.array(*[F.struct(F.lit(y).alias("year"), F.coalesce(F.col(c), F.lit(0)).alias("observed")) for y, c in zip(PANEL_YEARS, years)]))
    counted = wanted.join(observed, ["region", "indicator_code"], "left").select(
        "region", "topic", "indicator_code", "areas", by_year.alias("o")).select("*", "o.*").withColumn("missing", F.col("areas") - F.col("observed"))
    rank = F.row_number().over(Window.partitionBy("region", "year", "topic").orderBy("missing", "indicator_code"))
    return counted.withColumn("rank", rank).select(
        "region", "year", "topic", "indicator_code", "areas", "observed", "missing", "rank",
        ((F.col("rank") == 1) & (F.col("observed") > 0)).alias("chosen"))


def indicator_correlations(panel: DataFrame, areas: DataFrame) -> DataFrame:
    """Correlation of every two indicators in every year over the regional areas that have both.

    Panel rows meet by area, with all years side by side, so an area gives at
    most one row per pair of indicators; these are summed before the shuffle.
    The correlation is null with fewer than two areas, or if either indicator
    has the same value in all of them.
    """
    regional = conform(areas, PANEL_AREAS, "panel_areas").where(F.col("region").isNotNull()).select("area_code")
    years = F.array(*[F.col(f"y{y}") for y in PANEL_YEARS])
    rows = distinct_panel(panel).join(regional, "area_code", "left_semi").select("area_code", F.col("indicator_code").alias("code"), years.alias("values"))
    side = lambda s: rows.select("area_code", F.col("code").alias(f"indicator_{s}"), F.col("values").alias(s))
    both = F.arrays_zip(F.lit(list(PANEL_YEARS)).alias("year"), F.col("a"), F.col("b"))
    pairs = side("a").join(side("b"), "area_code").where("indicator_a < indicator_b").select("indicator_a", "indicator_b", F.inline(both).alias("year", "a", "b"))
    equal = lambda c: F.min(c) == F.max(c)
    bounded = F.greatest(F.least(F.corr("a", "b"), F.lit(1.0)), F.lit(-1.0))
    return pairs.where("a IS NOT NULL AND b IS NOT NULL").groupBy("year", "indicator_a", "indicator_b").agg(
        F.count("*").alias("areas"), F.when(~equal("a") & ~equal("b"), bounded).alias("correlation"))
