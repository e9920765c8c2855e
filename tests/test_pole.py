"""Frame-log queries against pandas versions over the whole log."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.operators import cell_values
from tessera.operators import steps as st
from tessera.plans import pole_queries as pq
from tessera.session import scratch_path


def _frames(data_dir):
    f = pd.read_parquet(os.path.join(data_dir, "pole_frames.parquet")).drop_duplicates("frame_id")
    f = f.sort_values(["actor_id", "ts", "frame_id"]).copy()
    f["episode_no"] = f.groupby("actor_id")["done"].transform(lambda d: d.astype(int).cumsum().shift(fill_value=0)) + 1
    return f


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_episode_stats_match_pandas(spark, data_dir):
    f = _frames(data_dir)
    exp = f.groupby(["actor_id", "episode_no"]).agg(
        run_name=("run_name", "first"), frames=("frame_id", "size"), max_step_count=("step_count", "max"),
        total_reward=("reward", "sum"), completed=("done", "last"))
    got = pq.pole_episode_stats(spark, data_dir).toPandas().set_index(["actor_id", "episode_no"])
    assert len(got) == len(exp)
    j = got.join(exp, rsuffix="_x")
    for c in ("run_name", "frames", "max_step_count", "completed"):
        assert (j[c] == j[f"{c}_x"]).all(), c
    assert np.allclose(j.total_reward, j.total_reward_x)


def _curve(f, width=1000, target=475):
    per = f.groupby(["actor_id", "batch_no"]).agg(run_name=("run_name", "first"), best=("step_count", "max"),
                                                 n=("frame_id", "size"), d=("done", "sum")).reset_index()
    out = []
    for actor, g in per.groupby("actor_id"):
        b, v = g.batch_no.to_numpy(), g.best.to_numpy()
        best = [v[(b >= x - width + 1) & (b <= x)].max() for x in b]
        out.append(g.assign(best_steps=best))
    c = pd.concat(out)
    c["solved"] = c.best_steps > target
    return c


def test_success_curve_and_time_to_target_match_pandas(spark, data_dir):
    c = _curve(_frames(data_dir)).set_index(["actor_id", "batch_no"])
    got = pq.pole_success_curve(spark, data_dir).toPandas().set_index(["actor_id", "batch_no"])
    assert len(got) == len(c)
    j = got.join(c, rsuffix="_x")
    assert (j.best_steps == j.best_steps_x).all() and (j.solved == j.solved_x).all()
    tt = pq.pole_time_to_target(spark, data_dir).toPandas().set_index("actor_id")
    for actor, g in c.reset_index().groupby("actor_id"):
        solved = g[g.solved]
        target = solved.batch_no.min() if len(solved) else None
        used = g if target is None else g[g.batch_no <= target]
        row = tt.loc[actor]
        assert (pd.isna(row.target_batch) and target is None) or row.target_batch == target
        assert row.frames == used.n.sum() and row.episodes == used.d.sum()


def test_trailing_max_with_a_small_window_and_sparse_positions(spark):
    rows = [(1, p, float(v)) for p, v in [(0, 5), (1, 1), (3, 9), (4, 2), (7, 4), (8, 1), (12, 3)]] + [(2, 2, 7.0)]
    df = spark.createDataFrame(rows, "k long, pos long, v double")
    got = {(r.k, r.pos): r.m for r in st.trailing_max(df, ["k"], "pos", "v", 3, "m").collect()}
    for k, p, _ in rows:
        exp = max(v for kk, pp, v in rows if kk == k and p - 2 <= pp <= p)
        assert got[(k, p)] == exp


def _made_up_frames(n=3000, seed=6):
    """Made-up frames of long episodes; the first ones lack an observation or one of its values."""
    rng = np.random.default_rng(seed)
    obs, act = rng.normal(size=(n, 4)).astype(np.float32), rng.integers(0, 2, size=n)
    nxt = (0.5 * obs + 0.1 * act[:, None] + 0.1 * rng.normal(size=(n, 4))).astype(np.float32)
    reward, done = obs[:, 0] * (2.0 * act - 1) + 1.0, rng.random(n) < 0.05
    act[obs[:, 0] > 0.3] = 1  # cells in which an action is never tried
    rows = [(k, o.tolist(), m.tolist(), int(a), float(r), bool(d)) for k, (o, m, a, r, d) in enumerate(zip(obs, nxt, act, reward, done))]
    return [(0, None, *rows[0][2:]), (1, [None, *rows[1][1][1:]], *rows[1][2:]), *rows[2:]]


def test_cell_values_match_rounds_over_single_frames(spark):
    rows, gamma = _made_up_frames(), 0.9
    df = spark.createDataFrame(rows, "frame_id long, obs array<float>, next_obs array<float>, action int, reward double, done boolean").repartition(3)
    model = cell_values.fit(df, gamma=gamma, bins=3)
    cell = lambda o: tuple(int(np.searchsorted(own, x)) for own, x in zip(model.cuts, o))
    known = [(cell(o), cell(m), a, r, d) for _, o, m, a, r, d in rows[2:]]
    value = {}
    for _ in range(300):
        best = lambda c: max(value.get((c, a), value.get(a, 0.0)) for a in (0, 1))
        targets = {}
        for c, after, a, r, d in known:
            target = r + (0.0 if d else gamma * best(after))
            for key in ((c, a), a):
                targets.setdefault(key, []).append(target)
        value = {key: np.mean(own) for key, own in targets.items()}
    got = {r.frame_id: r for r in pq.action_choice(df, model, gamma).collect()}
    assert len(got) == len(rows) and got[0].q0 is got[0].best_action is got[1].q1 is None
    assert any((c, 0) not in value for c, *_ in known)
    for frame, (c, after, a, r, d) in enumerate(known, 2):
        q = [value.get((c, a), value[a]) for a in (0, 1)]
        assert [got[frame].q0, got[frame].q1] == pytest.approx(q, abs=1e-4)
        assert got[frame].target == pytest.approx(r + (0.0 if d else gamma * best(after)), abs=1e-4)


def test_a_stored_model_scores_like_the_learned_one(spark):
    df = spark.createDataFrame(_made_up_frames(500), "frame_id long, obs array<float>, next_obs array<float>, action int, reward double, done boolean")
    model, path = cell_values.fit(df, gamma=0.5), scratch_path(spark, "test-model")
    cell_values.save(spark, model, path)
    loaded = cell_values.load(spark, path)
    assert loaded.cuts == model.cuts and (loaded.values == model.values).all() and loaded.history == model.history
    inside = F.transform(F.arrays_zip("above", "up_to"), lambda x: F.coalesce(x["up_to"], x["above"] + 1))
    assert spark.read.parquet(f"{path}/values").where(cell_values.cell_of(inside, model.cuts) != F.col("cell")).count() == 0


def test_values_that_do_not_settle_are_an_error(spark):
    df = spark.createDataFrame(_made_up_frames(300), "frame_id long, obs array<float>, next_obs array<float>, action int, reward double, done boolean")
    with pytest.raises(cell_values.NotSettledError):
        cell_values.fit(df, rounds=3)
    assert not cell_values.fit(df.where("frame_id < 0")).values.any()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_action_choice_keeps_its_laws(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = pq.pole_action_choice(spark, data_dir).toPandas()
    raw = pd.read_parquet(os.path.join(data_dir, "pole_frames.parquet")).drop_duplicates("frame_id").set_index("frame_id")
    assert len(got) == len(raw)
    seen = got[got.q0.notna()]
    assert set(got[got.q0.isna()].frame_id) == set(raw.index[raw.obs.isna()])
    for a, q in ((0, "q0"), (1, "q1")):
        own = seen[seen.action == a]
        assert own[q].mean() == pytest.approx(own.target.mean(), rel=0.01)
