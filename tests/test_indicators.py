"""Indicator shaping, imputation and PCA against brute-force pandas/NumPy versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import indicators as ind
from tessera.operators import pca, row_imputation
from tessera.plans import indicator_queries as iq

CODES = list(ind.STANDARD_INDICATORS)
NAMES = ["Rural", "Output", "Goods", "Undernourished", "Enrolment", "Certified", "Official", "Informal", "Equal"]


def _pd_wide(data_dir, region=ind.STANDARD_REGION):
    p = pd.read_parquet(os.path.join(data_dir, "indicator_panel.parquet")).drop_duplicates(["area_code", "indicator_code"])
    a = pd.read_parquet(os.path.join(data_dir, "panel_areas.parquet"))
    sel = p[p.indicator_code.isin(CODES)].merge(a[["area_code", "region"]], on="area_code", how="left")
    sel = sel[sel.region == region]
    wide = sel.pivot(index="area_code", columns="indicator_code", values="y2019").reindex(columns=CODES)
    wide.columns = NAMES
    return sel, wide.sort_index()


def _pd_em(wide: pd.DataFrame, ncp: int) -> pd.DataFrame:
    """Row-wise iterative PCA imputation, exactly as specified, to 1e-13 relative."""
    X = wide.to_numpy(dtype=float)
    miss = np.isnan(X)
    Y = np.where(miss, np.nanmean(X, 0), X)
    for _ in range(200_000):
        m, s = Y.mean(0), Y.std(0, ddof=1)
        Z = (Y - m) / s
        w, V = np.linalg.eigh(Z.T @ Z)
        V = V[:, np.argsort(w)[::-1][:ncp]]
        new = np.where(miss, m + s * (Z @ V @ V.T), Y)
        change = np.max(np.abs(new - Y) / np.maximum(np.abs(Y), 1e-300))
        Y = new
        if change <= 1e-13:
            break
    return pd.DataFrame(Y, index=wide.index, columns=wide.columns)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_selection_and_wide_matrix_match_pandas(spark, data_dir):
    sel, wide = _pd_wide(data_dir)
    got = iq.indicator_selection(spark, data_dir).toPandas()
    assert len(got) == len(sel)
    assert set(got.short_name) <= set(NAMES)
    gw = iq.indicator_wide_matrix(spark, data_dir).toPandas().set_index("area_code").sort_index()
    assert list(gw.columns) == ["area_name", *NAMES]
    assert list(gw.index) == list(wide.index)
    np.testing.assert_array_equal(np.isnan(gw[NAMES].to_numpy(float)), np.isnan(wide.to_numpy(float)))
    np.testing.assert_allclose(np.nan_to_num(gw[NAMES].to_numpy(float)), np.nan_to_num(wide.to_numpy(float)))


def test_mean_imputation_matches_pandas(spark, data_dir):
    _, wide = _pd_wide(data_dir)
    got = iq.indicator_impute_mean(spark, data_dir).toPandas().set_index("area_code").sort_index()[NAMES]
    np.testing.assert_allclose(got.to_numpy(float), wide.fillna(wide.mean()).to_numpy(float), rtol=1e-12)


def test_em_imputation_matches_row_wise_rounds(spark, data_dir):
    _, wide = _pd_wide(data_dir)
    exp = _pd_em(wide, 2)
    got = iq.indicator_impute_em(spark, data_dir).toPandas().set_index("area_code").sort_index()[NAMES]
    miss = wide.isna().to_numpy()
    g, e = got.to_numpy(float), exp.to_numpy(float)
    np.testing.assert_array_equal(g[~miss], wide.to_numpy(float)[~miss])
    np.testing.assert_allclose(g[miss], e[miss], rtol=1e-6, atol=1e-9)


def test_pattern_summary_rounds_equal_row_rounds_on_made_up_low_rank_matrix(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 2)) @ rng.normal(size=(2, 5)) + rng.normal(scale=0.05, size=(60, 5))
    X = base * np.array([1, 10, 100, 1e6, 0.01]) + np.array([0, 5, -3, 1e7, 2])
    mask = rng.random(X.shape) < 0.15
    mask[0] = True                      # a row with every cell missing
    mask[:, 4][:3] = False
    Xm = np.where(mask, np.nan, X)
    cols = [f"v{j}" for j in range(5)]
    pdf = pd.DataFrame(Xm, columns=cols)
    pdf.insert(0, "id", np.arange(60))
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None), "id long, " + ", ".join(f"{c} double" for c in cols))
    filled, model = pca.impute(df.repartition(4), cols, 2)
    got = filled.toPandas().set_index("id").sort_index()[cols].to_numpy(float)
    exp = _pd_em(pd.DataFrame(Xm, columns=cols), 2).to_numpy(float)
    np.testing.assert_allclose(got[mask], exp[mask], rtol=1e-6, atol=1e-6)
    assert model.converged
    assert np.sqrt(np.mean((got[mask] - X[mask]) ** 2)) < np.sqrt(np.mean((np.nanmean(Xm, 0)[np.where(mask)[1]] - X[mask]) ** 2))


def test_zero_spread_column_fails(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0), (2, 1.0, None), (3, 1.0, 5.0), (4, None, 3.0)], "id long, a double, b double")
    with pytest.raises(pca.DegenerateColumnError):
        pca.impute(df, ["a", "b"], 1)


def test_column_summary_and_mean_variance_match_numpy(spark, data_dir):
    done = iq.indicator_impute_em(spark, data_dir).toPandas().set_index("area_code")[NAMES]
    summ = iq.indicator_column_summary(spark, data_dir).toPandas().set_index("variable")
    mv = iq.indicator_mean_variance(spark, data_dir).toPandas().set_index("variable")
    for v in NAMES:
        x = done[v].to_numpy(float)
        q = np.quantile(x, [0.25, 0.5, 0.75])
        assert summ.loc[v, ["q1", "median", "q3"]].to_numpy(float) == pytest.approx(q, rel=1e-9)
        assert summ.loc[v, "min"] == pytest.approx(x.min()) and summ.loc[v, "max"] == pytest.approx(x.max())
        assert mv.loc[v, "mean"] == pytest.approx(x.mean(), rel=1e-9)
        assert mv.loc[v, "variance"] == pytest.approx(x.var(ddof=1), rel=1e-9)


def test_panel_summary_approx_quartiles_are_near_rank(spark, data_dir):
    p = pd.read_parquet(os.path.join(data_dir, "indicator_panel.parquet")).drop_duplicates(["area_code", "indicator_code"])
    a = pd.read_parquet(os.path.join(data_dir, "panel_areas.parquet"))
    p = p[p.area_code.isin(a.loc[a.region.notna(), "area_code"])]
    got = iq.indicator_panel_summary_approx(spark, data_dir).toPandas()
    long = p.melt(id_vars=["indicator_code"], value_vars=[f"y{y}" for y in range(2010, 2021)]).dropna()
    long["year"] = long.variable.str[1:].astype(int)
    groups = dict(list(long.groupby(["indicator_code", "year"])))
    assert len(got) == len(groups)
    for r in got.itertuples():
        vals = np.sort(groups[(r.indicator_code, r.year)]["value"].to_numpy(float))
        n = len(vals)
        assert r.n == n and r.min == vals[0] and r.max == vals[-1]
        assert r.mean == pytest.approx(vals.mean())
        for q, got_q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            ranks = np.where(vals == got_q)[0]
            target = q * (n - 1)
            nearest = min(target - np.floor(target), np.ceil(target) - target)
            # a whole rank on either side will do only where none is within the bound
            assert len(ranks) and np.min(np.abs(ranks - target)) <= (0.01 * n if nearest <= 0.01 * n else 1.0) + 1e-9


def test_pca_fit_and_diagnostics_follow_their_laws(spark, data_dir):
    done = iq.indicator_impute_em(spark, data_dir).toPandas().set_index("area_code").sort_index()[NAMES]
    X = done.to_numpy(float)
    n = len(X)
    Z = (X - X.mean(0)) / X.std(0, ddof=1)
    w, V = np.linalg.eigh(np.corrcoef(X, rowvar=False))
    w = w[::-1][: min(n - 1, 9)]
    scree = iq.explained_variance(spark, data_dir).toPandas().sort_values("component")
    assert scree.eigenvalue.to_numpy() == pytest.approx(w, rel=1e-7, abs=1e-9)
    assert scree.percent.sum() == pytest.approx(100.0)
    assert scree.cumulative_percent.iloc[-1] == pytest.approx(100.0)
    load = iq.pca_loadings(spark, data_dir).toPandas().pivot(index="variable", columns="component", values="loading").loc[NAMES]
    L = load.to_numpy(float)
    assert L.T @ L == pytest.approx(np.eye(L.shape[1]), abs=1e-9)
    assert all(L[np.argmax(np.abs(L[:, k])), k] > 0 for k in range(L.shape[1]))
    sc = iq.pca_scores(spark, data_dir).toPandas().pivot(index="area_code", columns="component", values="score").sort_index()
    S = sc.to_numpy(float)
    np.testing.assert_allclose(S, Z @ L, atol=1e-8)
    np.testing.assert_allclose(S.var(0, ddof=1), w, rtol=1e-7, atol=1e-9)
    oc = iq.observation_cos2(spark, data_dir).toPandas()
    if n - 1 >= 9:
        assert oc.groupby("area_code").cos2.sum().to_numpy() == pytest.approx(1.0)
    ctr = iq.observation_contributions(spark, data_dir).toPandas()
    assert ctr.groupby("component").contribution.sum().to_numpy() == pytest.approx(100.0 * (n - 1) / n)
    vc = iq.variable_contributions(spark, data_dir).toPandas()
    assert vc.groupby("component").contribution.sum().to_numpy() == pytest.approx(100.0)
    cos2 = iq.variable_cos2(spark, data_dir).toPandas()
    coord = iq.variable_coordinates(spark, data_dir).toPandas().merge(cos2, on=["variable", "component"])
    assert (coord.coord ** 2).to_numpy() == pytest.approx(coord.cos2.to_numpy())
    std = iq.indicator_standardize(spark, data_dir).toPandas()
    zz = std.pivot(index="area_code", columns="variable", values="z").sort_index()[NAMES].to_numpy(float)
    np.testing.assert_allclose(zz, Z, atol=1e-9)


def test_rankings_match_pandas_sort(spark, data_dir):
    oc = iq.observation_cos2(spark, data_dir).toPandas()
    oc = oc[oc.component <= 3].sort_values(["component", "cos2", "area_code"], ascending=[True, False, True])
    oc["rank"] = oc.groupby("component").cumcount() + 1
    got = iq.observation_ranking_by_cos2(spark, data_dir).toPandas().merge(oc, on=["component", "area_code"])
    assert len(got) == len(oc) and (got.rank_x == got.rank_y).all()
    ctr = iq.observation_ranking_by_contribution(spark, data_dir).toPandas()
    n = ctr.area_code.nunique()
    assert ((ctr.contribution > 100.0 / n) == ctr.above_average).all()
    assert sorted(ctr[ctr.component == 1]["rank"]) == list(range(1, n + 1))


def test_biplot_and_retained_components(spark, data_dir):
    bp = iq.biplot_table(spark, data_dir).toPandas()
    n = iq.indicator_wide_matrix(spark, data_dir).count()
    assert len(bp) == 3 * (n + 9)
    ret = iq.retain_components(spark, data_dir).collect()
    scree = iq.explained_variance(spark, data_dir).toPandas()
    k = scree[scree.cumulative_percent >= 80].component.min()
    assert len(ret) == 1 and ret[0]["components"] == k


def test_region_scree_matches_separate_runs(spark, data_dir):
    got = iq.explained_variance_by_region(spark, data_dir).toPandas()
    a = pd.read_parquet(os.path.join(data_dir, "panel_areas.parquet"))
    for region in a.region.dropna().unique():
        _, wide = _pd_wide(data_dir, region)
        rows = got[got.region == region].sort_values("component")
        if len(wide) < 3 or (wide.nunique() < 2).any():
            assert rows.empty
            continue
        X = _pd_em(wide, 2).to_numpy(float)
        w = np.sort(np.linalg.eigvalsh(np.corrcoef(X, rowvar=False)))[::-1][: min(len(X) - 1, 9)]
        assert rows.eigenvalue.to_numpy() == pytest.approx(w, rel=1e-5, abs=1e-7)
        assert (rows.areas == len(wide)).all()


def test_estimate_ncp_and_matrix_job_round_trip(spark, data_dir):
    table = iq.indicator_estimate_ncp(spark, data_dir).toPandas()
    assert table.chosen.sum() == 1 and list(table.ncp) == list(range(6))
    job = iq.indicator_matrix_job(spark, data_dir)
    stored = job.table.toPandas().set_index("area_code").sort_index()
    m = iq.wide(spark, data_dir)
    direct, _ = pca.impute(m.df, m.variables, job.facts["ncp"], regularized=True)
    exp = direct.toPandas().set_index("area_code").sort_index()
    assert list(stored.area_name) == list(exp.area_name)
    np.testing.assert_allclose(stored[NAMES].to_numpy(float), exp[NAMES].to_numpy(float), rtol=1e-12)


def test_short_names_reject_collisions(spark):
    df = spark.createDataFrame([("A", "Rural power"), ("B", "Rural roads")], "indicator_code string, indicator_name string")
    with pytest.raises(ind.NameCollisionError):
        ind.short_names(df, ["A", "B"])


def test_rank_search_runs_every_rank_to_the_end(spark):
    """Made-up data of rank 3 with gaps: the slowest ranks finish too, and the least criterion wins."""
    rng = np.random.default_rng(11)
    X = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 9)) + 0.05 * rng.normal(size=(400, 9))
    X[rng.random(X.shape) < 0.1] = np.nan
    names = [f"v{j}" for j in range(9)]
    df = spark.createDataFrame([tuple(None if np.isnan(x) else float(x) for x in row) for row in X], ", ".join(f"{n} double" for n in names))
    table = pca.estimate_ncp(pca.collect_patterns(pca.pattern_summary(df, names), 9), 0, 5, names=names)
    assert table["converged"].all() and list(table["ncp"]) == list(range(6))
    assert list(table.loc[table["chosen"], "ncp"]) == [3] == [table.loc[table["gcv"].idxmin(), "ncp"]]


def test_scores_by_year_agree_with_a_plain_loop(spark, sf001):
    loadings = {(r["variable"], r["component"]): r["loading"] for r in iq.pca_loadings(spark, sf001).collect()}
    fitted = iq.indicator_standardize(spark, sf001).toPandas()
    names = dict(zip(ind.STANDARD_INDICATORS, iq.wide(spark, sf001).variables))
    # two cells of a variable give back its mean and deviation
    scale = {}
    for name, rows in fitted.groupby("variable"):
        a, b = rows.loc[rows["z"].idxmax()], rows.loc[rows["z"].idxmin()]
        sd = (a["value"] - b["value"]) / (a["z"] - b["z"])
        scale[name] = a["value"] - a["z"] * sd, sd
    panel = pd.read_parquet(f"{sf001}/indicator_panel.parquet").drop_duplicates()
    areas = pd.read_parquet(f"{sf001}/panel_areas.parquet")
    panel = panel[panel["area_code"].isin(areas.loc[areas["region"] == ind.STANDARD_REGION, "area_code"]) & panel["indicator_code"].isin(list(names))]
    expected = {}
    for row in panel.to_dict("records"):
        name = names[row["indicator_code"]]
        for year in range(2010, 2021):
            if not pd.isna(row[f"y{year}"]):
                z = (row[f"y{year}"] - scale[name][0]) / scale[name][1]
                for k in (1, 2, 3):
                    n, score = expected.get((row["area_code"], year, k), (0, 0.0))
                    expected[row["area_code"], year, k] = n + 1, score + z * loadings[name, k]
    got = {(r["area_code"], r["year"], r["component"]): (r["observed"], r["score"]) for r in iq.component_scores_by_year(spark, sf001).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(v, abs=1e-6) for k, v in expected.items())


def _pd_holdout(X: np.ndarray, rank: int) -> float:
    """Hide, fit row by row and compare, one fold after the other."""
    n, p = X.shape
    fold = (np.arange(n)[:, None] + np.arange(p)) % 20
    deviation, errors = np.nanstd(X, 0, ddof=1), []
    for f in range(20):
        hidden = (fold == f) & ~np.isnan(X)
        known = ~np.isnan(X) & ~hidden
        Y, last = np.where(known, X, np.nanmean(np.where(known, X, np.nan), 0)), None
        for _ in range(1000 if rank else 0):
            m, s = Y.mean(0), Y.std(0, ddof=1)
            Z = (Y - m) / s
            w, V = np.linalg.eigh(np.corrcoef(Z, rowvar=False))
            w, V = w[::-1], V[:, ::-1]
            noise = min(w[rank], n * w[rank:].sum() / ((n - 1 - rank) * (p - rank)))
            R = sum((w[j] - noise) / w[j] * np.outer(Z @ V[:, j], V[:, j]) for j in range(rank))
            rss = ((Z - R)[known] ** 2).sum()
            Y = np.where(known, X, m + s * R)
            if last is not None and abs(rss - last) < 1e-6 * last:
                break
            last = rss
        errors.append(((Y - X) / deviation)[hidden])
    return float(np.sqrt((np.concatenate(errors) ** 2).mean()))


def test_holdout_errors_match_row_wise_fits(spark, data_dir):
    _, wide = _pd_wide(data_dir)
    X = wide.to_numpy(float)
    got = iq.imputation_holdout_error(spark, data_dir).toPandas().sort_values("rank")
    assert list(got["rank"]) == list(range(min(5, len(X) - 2) + 1))
    assert (got.hidden_cells == (~np.isnan(X)).sum()).all()
    assert got.rmse.to_numpy() == pytest.approx([_pd_holdout(X, k) for k in got["rank"]], rel=1e-5)
    assert list(got["rank"][got.best]) == [got["rank"][got.rmse.idxmin()]]


def test_pca_job_stores_the_diagnostics_of_the_queries(spark, sf001):
    job = iq.indicator_pca_job(spark, sf001)
    scree = job.table.toPandas().sort_values("component")
    direct = iq.explained_variance(spark, sf001).toPandas().sort_values("component")
    np.testing.assert_allclose(scree.eigenvalue, direct.eigenvalue, atol=1e-9)
    assert job.facts["retained"] == iq.retain_components(spark, sf001).first()["components"]
    read = lambda name: spark.read.parquet(f"{job.facts['path']}/{name}").toPandas()
    both = read("observations").merge(iq.pca_scores(spark, sf001).toPandas(), on=["area_code", "component"])
    assert len(both) == job.facts["areas"] * job.facts["components"]
    np.testing.assert_allclose(both.score_x, both.score_y, atol=1e-9)
    variables = read("variables")
    assert (variables.indicator_name.str.split().str[0] == variables.variable).all() and set(variables.variable) == set(NAMES)


@pytest.mark.parametrize("ranked", [1_000_000, 10])
def test_exact_quartiles_equal_numpy_with_many_ties(spark, monkeypatch, ranked):
    monkeypatch.setattr(ind, "RANKED", ranked)
    rng = np.random.default_rng(3)
    groups = {
        "spread": rng.lognormal(0, 4, 5001), "ties": rng.choice([1.0, 2.0, 2.0, 2.0, 7.5], 4000), "one": np.array([3.0]), "two": np.array([5.0, 1.0]),
        "half": np.concatenate([np.full(2500, -1.0), rng.normal(size=2501)]), "equal": np.full(300, 4.0), "few": rng.normal(size=130),
    }
    rows = [(g, float(x)) for g, own in groups.items() for x in own] + [("spread", None), ("empty", None)]
    got = ind.exact_quartiles(spark.createDataFrame(rows, "g string, x double").repartition(4), ["g"], "x", (0.0, 0.25, 0.5, 0.75, 0.999, 1.0)).collect()
    assert {r["g"] for r in got} == set(groups)
    for r in got:
        assert list(r)[1:] == pytest.approx(np.quantile(groups[r["g"]], [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]).tolist(), rel=1e-12), r["g"]


def plain_imputation(x, ncp):
    """Rounds of standardising, reconstructing and overwriting the gaps, run to their end."""
    gaps = np.isnan(x)
    full = np.where(gaps, np.nanmean(x, axis=0), x)
    for _ in range(3000):
        m, s = full.mean(axis=0), full.std(axis=0, ddof=1)
        z = (full - m) / s
        top = np.linalg.eigh(np.corrcoef(full.T))[1][:, ::-1][:, :ncp]
        new = np.where(gaps, m + s * (z @ top @ top.T), x)
        change, full = np.abs(new - full).max(), new
        if change < 1e-12:
            break
    return full


def test_scattered_gaps_in_many_columns_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(pca, "MAX_PATTERNS", 100)
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 2)) @ rng.normal(size=(2, 20)) * rng.uniform(1, 1e5, 20) + rng.normal(size=(400, 20))
    x[rng.random(x.shape) < 0.1] = np.nan
    names = [f"v {j}" for j in range(20)]
    rows = [(k, *[None if np.isnan(v) else float(v) for v in row]) for k, row in enumerate(x)]
    table = spark.createDataFrame(rows, ", ".join(["id long", *[f"`{n}` double" for n in names]])).repartition(4)
    assert not pca.few_patterns(table, names)
    filled, model = pca.impute(table, names, 2)
    got = filled.toPandas().set_index("id").sort_index().to_numpy()
    expected = plain_imputation(x, 2)
    assert (np.abs(got - expected) / expected.std(axis=0)).max() < 1e-6
    assert np.allclose(model.mean, expected.mean(axis=0)) and np.allclose(model.corr, np.corrcoef(expected.T)) and model.n_rows == 400


def test_rank_choice_is_the_same_for_both_ways(spark, sf01, monkeypatch):
    m = iq.wide(spark, sf01)
    by_pattern = pca.choose_rank(m.df, m.variables, 3)
    monkeypatch.setattr(pca, "MAX_PATTERNS", 2)
    by_row = pca.choose_rank(m.df, m.variables, 3)
    assert np.allclose(by_row[["rss", "gcv"]], by_pattern[["rss", "gcv"]], rtol=1e-5) and (by_row["chosen"] == by_pattern["chosen"]).all()


def test_a_row_without_values_gets_the_means(spark):
    model = row_imputation.RowModel(np.array([1.0, 2.0]), np.ones(2), np.eye(2), np.full((2, 2), 0.5), 1, 9)
    assert np.allclose(row_imputation.completed_rows(np.array([[np.nan, np.nan], [3.0, np.nan]]), model), [[1, 2], [3, 4]])


def test_rows_known_only_in_variables_that_nearly_move_together_are_completed(spark):
    rng = np.random.default_rng(3)
    weights = np.array([[1, 0], [1, 0.02], [0, 1], [0.6, 0.8], [-0.7, 0.7]])
    x = rng.normal(size=(400, 2)) @ weights.T + rng.normal(size=(400, 5)) * 0.02
    x[:12, 2:] = np.nan
    x[12:40, 4] = np.nan
    names = [f"v{j}" for j in range(5)]
    rows = [(k, *[None if np.isnan(v) else float(v) for v in row]) for k, row in enumerate(x)]
    filled, model = pca.impute(spark.createDataFrame(rows, ", ".join(["id long", *[f"{n} double" for n in names]])), names, 2)
    got = filled.toPandas().set_index("id").sort_index().to_numpy()
    gaps, m, s = np.isnan(x), got.mean(axis=0), got.std(axis=0, ddof=1)
    top = np.linalg.eigh(np.corrcoef(got.T))[1][:, ::-1][:, :2]
    again = m + s * ((got - m) / s @ top @ top.T)
    assert (got[~gaps] == x[~gaps]).all() and np.allclose(got[gaps], again[gaps], rtol=1e-8, atol=1e-8)
    assert model.converged and model.rounds < 10_000


def test_regions_settle_where_rows_with_few_known_cells_grow_far(spark, tmp_path):
    """Made-up areas; plain rounds take more than 100,000 to carry the emptiest ones to their place."""
    rng = np.random.default_rng(104)
    x = rng.normal(size=(120, 9)) @ rng.normal(size=(9, 9))
    x[rng.random(x.shape) < np.where(np.arange(120) < 8, 0.7, 0.03)[:, None]] = np.nan
    cells = [(f"A{i}", f"A{i}", f"{name} of areas", code, None if np.isnan(x[i, j]) else float(x[i, j]))
             for i in range(120) for j, (name, code) in enumerate(zip(NAMES, CODES))]
    panel = spark.createDataFrame(cells, "area_name string, area_code string, indicator_name string, indicator_code string, y2019 double")
    other_years = {f"y{y}": F.lit(None).cast("double") for y in range(2010, 2021) if y != 2019}
    panel.withColumns(other_years).write.parquet(f"{tmp_path}/indicator_panel.parquet")
    areas = [(f"A{i}", f"A{i}", ind.STANDARD_REGION, None) for i in range(120)]
    spark.createDataFrame(areas, "area_code string, area_name string, region string, income_group string").write.parquet(f"{tmp_path}/panel_areas.parquet")

    filled = iq.indicator_impute_em(spark, str(tmp_path)).toPandas().set_index("area_code").loc[[f"A{i}" for i in range(120)], NAMES].to_numpy(float)
    gaps, m, s = np.isnan(x), filled.mean(0), filled.std(0, ddof=1)
    w, top = np.linalg.eigh(np.corrcoef(filled.T))
    again = m + s * ((filled - m) / s @ top[:, -2:] @ top[:, -2:].T)
    assert (filled[~gaps] == x[~gaps]).all() and np.allclose(filled[gaps], again[gaps], rtol=1e-8, atol=1e-8)
    scree = iq.explained_variance_by_region(spark, str(tmp_path)).toPandas().sort_values("component")
    assert scree.eigenvalue.to_numpy() == pytest.approx(w[::-1], rel=1e-7)


def test_cells_without_a_limit_end_once_they_hardly_change(spark):
    """Made-up rows, some known in two of nine variables, whose best low-rank fit lies infinitely far away."""
    rng = np.random.default_rng(116)
    x = rng.normal(size=(120, 9)) @ rng.normal(size=(9, 9))
    x[rng.random(x.shape) < np.where(np.arange(120) < 8, 0.7, 0.03)[:, None]] = np.nan
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in x]
    summary = pca.pattern_summary(spark.createDataFrame(rows, ", ".join(f"{n} double" for n in NAMES)), NAMES)
    model = pca.impute_model(pca.collect_patterns(summary, 9), 2)
    assert model.converged and model.rounds < 10_000 and np.isfinite(model.A).all()
    assert np.linalg.eigvalsh(model.corr)[-2:].sum() > 8.8
