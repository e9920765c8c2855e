"""Decision-process queries against brute-force NumPy/pandas versions and hand-worked grids."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.plans import decision_queries as dq


def _pdf(data_dir, name):
    return pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))


def _cliff_grid(spark):
    """The 5 by 5 cliff grid: walls, two positive exits and a row of -10 exits, slip 0.1 each side."""
    blocked = {(1, 3), (1, 2), (3, 2)}
    exits = {(2, 2): 1.0, (4, 2): 10.0, **{(x, 0): -10.0 for x in range(5)}}
    moves = {0: (0, 1), 1: (1, 0), 2: (0, -1), 3: (-1, 0)}
    sides = {0: (3, 1), 1: (0, 2), 2: (1, 3), 3: (2, 0)}
    rows = []
    for x in range(5):
        for y in range(5):
            if (x, y) in blocked:
                continue
            sid = 5 * y + x
            for a in range(4):
                if (x, y) in exits:
                    rows.append((7, sid, a, sid + 25, 1.0, exits[(x, y)]))
                    continue
                for move, p in ((a, 0.8), (sides[a][0], 0.1), (sides[a][1], 0.1)):
                    dx, dy = moves[move]
                    nx, ny = x + dx, y + dy
                    if not (0 <= nx < 5 and 0 <= ny < 5) or (nx, ny) in blocked:
                        nx, ny = x, y
                    rows.append((7, sid, a, 5 * ny + nx, p, 0.0))
    return spark.createDataFrame(rows, "env_id long, state long, action int, next_state long, prob double, reward double")


def _exact(tr: pd.DataFrame, gamma: float, policy: str):
    """Brute force per state: dense matrices solved to 1e-13 by plain loops over dicts."""
    q_rows = {}
    for r in tr.itertuples():
        q_rows.setdefault((r.state, r.action), []).append((r.next_state, r.prob, r.reward))
    states = set(tr.state) | set(tr.next_state)
    v = {s: 0.0 for s in states}
    for _ in range(100_000):
        q = {k: sum(p * (rw + gamma * v[n]) for n, p, rw in lst) for k, lst in q_rows.items()}
        per = {}
        for (s, a), val in q.items():
            per.setdefault(s, []).append(val)
        new = {s: (max(per[s]) if policy == "max" else float(np.mean(per[s]))) if s in per else 0.0 for s in states}
        change = max(abs(new[s] - v[s]) for s in states)
        v = new
        if change < 1e-13:
            break
    return v, q


def test_value_iteration_matches_brute_force_values_and_ties(spark, sf001):
    tr = _pdf(sf001, "transitions")
    v, q = _exact(tr, 0.9, "max")
    got = {r["state"]: r for r in dq.grid_value_iteration(spark, sf001).collect()}
    assert set(got) == set(v)
    for s, val in v.items():
        assert got[s]["value"] == pytest.approx(val, abs=1e-4)
        acts = sorted(a for (st, a), qq in q.items() if st == s and qq >= max(x for (t2, _), x in q.items() if t2 == s) - 1e-9)
        assert list(got[s]["best_actions"]) == acts
        assert got[s]["best_action"] == (acts[0] if acts else None)


def test_policy_iteration_agrees_with_value_iteration(spark, sf001):
    vi = {r["state"]: r for r in dq.grid_value_iteration(spark, sf001).collect()}
    pi = {r["state"]: r for r in dq.grid_policy_iteration(spark, sf001).collect()}
    assert set(vi) == set(pi)
    for s in vi:
        assert pi[s]["value"] == pytest.approx(vi[s]["value"], abs=1e-3)
        assert list(pi[s]["best_actions"]) == list(vi[s]["best_actions"])


def test_uniform_evaluation_and_q_values_match_brute_force(spark, sf001):
    tr = _pdf(sf001, "transitions")
    v, _ = _exact(tr, 0.9, "mean")
    got = {r["state"]: r["value"] for r in dq.uniform_policy_evaluation(spark, sf001).collect()}
    assert got == pytest.approx(v, abs=1e-6)
    vstar, qstar = _exact(tr, 0.9, "max")
    qs = {(r["state"], r["action"]): r for r in dq.q_values(spark, sf001).collect()}
    assert set(qs) == set(qstar)
    for k, val in qstar.items():
        assert qs[k]["q"] == pytest.approx(val, abs=1e-6)
    counts = tr.groupby(["state", "action"]).size()
    assert all(qs[k]["rows"] == counts[k] for k in qs)


def test_transition_model_matches_pandas_on_odd_rows(spark, odd_dir):
    s = _pdf(odd_dir, "grid_steps").drop_duplicates("step_id")
    g = s.groupby(["state", "action", "next_state"]).agg(visits=("step_id", "size"), mean_reward=("reward", "mean"))
    g["prob"] = g["visits"] / g.groupby(level=[0, 1])["visits"].transform("sum")
    got = dq.transition_model(spark, odd_dir).toPandas().set_index(["state", "action", "next_state"])
    assert len(got) == len(g)
    joined = got.join(g, rsuffix="_x")
    assert (joined["visits"] == joined["visits_x"]).all()
    assert np.allclose(joined["prob"], joined["prob_x"]) and np.allclose(joined["mean_reward"], joined["mean_reward_x"])
    sums = got.groupby(level=[0, 1])["prob"].sum()
    assert np.allclose(sums, 1.0)


def _episodes_pandas(s: pd.DataFrame, id_col: str) -> pd.DataFrame:
    s = s.drop_duplicates(id_col).sort_values(["actor_id", "ts", id_col]).copy()
    done_before = s.groupby("actor_id")["done"].transform(lambda d: d.astype(int).cumsum().shift(fill_value=0))
    s["episode_no"] = done_before + 1
    s["step_no"] = s.groupby(["actor_id", "episode_no"]).cumcount() + 1
    return s


def test_episode_returns_match_pandas(spark, odd_dir):
    exp = _episodes_pandas(_pdf(odd_dir, "grid_steps"), "step_id")
    agg = exp.groupby(["actor_id", "episode_no"]).agg(
        steps=("step_id", "size"), total_reward=("reward", "sum"), completed=("done", "last"),
        env_id=("env_id", "first"))
    got = dq.episode_returns(spark, odd_dir).toPandas().set_index(["actor_id", "episode_no"])
    assert len(got) == len(agg)
    j = got.join(agg, rsuffix="_x")
    assert (j["steps"] == j["steps_x"]).all() and (j["completed"] == j["completed_x"]).all()
    assert (j["env_id"] == j["env_id_x"]).all() and np.allclose(j["total_reward"], j["total_reward_x"])


def test_training_sample_is_repeatable_and_partition_free(spark, odd_dir):
    a = {r["step_id"] for r in dq.training_sample(spark, odd_dir).collect()}
    from tessera.operators import steps as st
    shuffled = dq.read_table(spark, odd_dir, "grid_steps").repartition(5)
    b = {r["step_id"] for r in st.training_sample(shuffled, 128, 42).collect()}
    assert a == b and len(a) == 128
    assert len({r["step_id"] for r in st.training_sample(shuffled, 128, 7).collect()} ^ a) > 0


@pytest.mark.parametrize("n", [1, 500, 5000, 12499, 12500, 20000])
def test_recent_transitions_match_pandas(spark, odd_dir, n):
    s = _pdf(odd_dir, "grid_steps").drop_duplicates("step_id").sort_values(["ts", "step_id"])
    from tessera.operators import steps as st
    got = [r["step_id"] for r in st.recent_steps(dq.read_table(spark, odd_dir, "grid_steps"), n).collect()]
    assert len(got) == len(set(got)) and set(got) == set(s.tail(n)["step_id"])


def test_policies_are_distributions(spark, sf001):
    b = dq.boltzmann_policy(spark, sf001).groupBy("state").agg(F.sum("prob").alias("p"), F.min("prob").alias("m"))
    assert all(abs(r["p"] - 1) < 1e-9 and r["m"] > 0 for r in b.collect())
    e = dq.epsilon_greedy_policy(spark, sf001).groupBy("state").agg(F.sum("prob").alias("p"))
    assert all(abs(r["p"] - 1) < 1e-9 for r in e.collect())
    assert dq.epsilon_at(50_000) == pytest.approx(0.3)
    assert dq.epsilon_at(10**9) == pytest.approx(0.1)


def test_offline_q_is_a_fixed_point_of_its_update(spark, odd_dir):
    s = _pdf(odd_dir, "grid_steps").drop_duplicates("step_id")
    got = dq.grid_offline_q_learning(spark, odd_dir).toPandas()
    q = {(r.state, r.action): r.q for r in got.itertuples()}
    best = got.groupby("state")["q"].max().to_dict()
    target = s["reward"] + np.where(s["done"], 0.0, 0.99 * s["next_state"].map(best).fillna(0.0))
    upd = target.groupby([s["state"], s["action"]]).mean()
    for k, val in upd.items():
        assert q[k] == pytest.approx(val, rel=1e-3, abs=1e-6)
    assert got.groupby("state")["greedy"].any().all()


def test_learning_curve_matches_a_loop_over_steps(spark, odd_dir):
    steps = _pdf(odd_dir, "grid_steps").drop_duplicates("step_id")
    pair = pd.MultiIndex.from_frame(steps[["state", "action"]])
    q = target = pd.Series(0.0, index=pair.unique())
    got = dq.grid_learning_curve(spark, odd_dir, updates=5).orderBy("update").collect()
    for r in got:
        best = steps["next_state"].map(target.groupby(level=0).max()).fillna(0.0)
        y = steps["reward"] + np.where(steps["done"], 0.0, 0.99 * best)
        error = y.to_numpy() - q.loc[pair].to_numpy()
        q = pd.Series(y.to_numpy(), index=pair).groupby(level=[0, 1]).mean().reindex(q.index)
        change = 0.01 * (q - target)
        target = target + change
        assert (r["mse"], r["mae"], r["largest_change"]) == pytest.approx(((error**2).mean(), np.abs(error).mean(), change.abs().max()))
    assert [r["update"] for r in got] == [1, 2, 3, 4, 5]


def test_td_errors_match_pandas(spark, sf001):
    q = dq.q_values(spark, sf001).toPandas().set_index(["state", "action"])["q"]
    steps = _pdf(sf001, "grid_steps").drop_duplicates("step_id").set_index("step_id")
    target = steps["reward"] + np.where(steps["done"], 0.0, 0.99 * steps["next_state"].map(q.groupby(level=0).max()).fillna(0.0))
    error = target - q.reindex(pd.MultiIndex.from_frame(steps[["state", "action"]])).to_numpy()
    got = dq.td_errors(spark, sf001).toPandas().set_index("step_id")["td_error"]
    assert len(got) == len(error) and np.allclose(got, error.loc[got.index], equal_nan=True, atol=1e-6)
    by_env = error.dropna().groupby(steps["env_id"])
    summary = dq.td_error_summary(spark, sf001).toPandas().set_index("env_id")
    assert np.allclose(summary["mse"], by_env.apply(lambda e: (e**2).mean()).loc[summary.index])
    assert np.allclose(summary["mae"], by_env.apply(lambda e: e.abs().mean()).loc[summary.index])


def test_exploration_policies_match_their_formulas(spark, sf001):
    rows = dq.boltzmann_policy(spark, sf001, tau=0.5).toPandas()
    weight = np.exp((rows["q"] - rows.groupby("state")["q"].transform("max")) / 0.5)
    assert np.allclose(rows["prob"], weight / weight.groupby(rows["state"]).transform("sum"))
    best = {r["state"]: r["best_action"] for r in dq.grid_value_iteration(spark, sf001).collect()}
    greedy = dq.epsilon_greedy_policy(spark, sf001).toPandas()
    share = 0.3 / greedy.groupby("state")["action"].transform("size")
    assert np.allclose(greedy["prob"], share + 0.7 * (greedy["action"] == greedy["state"].map(best)))


def test_behaviour_values_match_a_loop_over_rows(spark, sf001):
    tr, steps = _pdf(sf001, "transitions"), _pdf(sf001, "grid_steps").drop_duplicates("step_id")
    pairs = tr.groupby(["state", "action"]).size()
    taken = steps.groupby(["state", "action"]).size().reindex(pairs.index).fillna(0.0)
    logged = taken.groupby(level=0).transform("sum")
    policy = (taken / logged).where(logged > 0, 1.0 / pairs.groupby(level=0).transform("size"))
    v = pd.Series(dtype=float)
    for _ in range(300):
        gain = tr["prob"] * (tr["reward"] + 0.9 * tr["next_state"].map(v).fillna(0.0))
        v = (gain.groupby([tr["state"], tr["action"]]).sum() * policy).groupby(level=0).sum()
    got = dq.behaviour_policy_values(spark, sf001).toPandas().set_index("state")
    assert set(got.index) == set(tr["state"]) | set(tr["next_state"])
    assert np.allclose(got["value"], v.reindex(got.index).fillna(0.0), atol=1e-6)
    assert (got["logged_steps"] == steps.groupby("state").size().reindex(got.index).fillna(0)).all()


def test_estimated_values_and_their_agreement_match_brute_force(spark, sf001):
    steps = _pdf(sf001, "grid_steps").drop_duplicates("step_id")
    model = steps.groupby(["state", "action", "next_state"]).agg(visits=("step_id", "size"), reward=("reward", "mean"))
    model["prob"] = model["visits"] / model.groupby(level=[0, 1])["visits"].transform("sum")
    v, q = _exact(model.reset_index(), 0.9, "max")
    got = dq.estimated_model_values(spark, sf001).toPandas().set_index("state")
    assert got["value"].to_dict() == pytest.approx(v, abs=1e-4)
    chosen = got.dropna(subset="best_action")
    assert set(chosen.index) == {s for s, _ in q}
    assert all(q[s, int(a)] == pytest.approx(v[s], abs=1e-3) for s, a in chosen["best_action"].items())
    both = chosen.join(dq.grid_value_iteration(spark, sf001).toPandas().dropna(subset="best_action").set_index("state"), rsuffix="_true", how="inner")
    both["agrees"] = [a in best for a, best in zip(both["best_action"], both["best_actions_true"])]
    both["gap"] = both["value_true"] - both["value"]
    expected = both.groupby("env_id_true").agg(states=("agrees", "size"), agreeing=("agrees", "sum"), share=("agrees", "mean"), value_gap=("gap", "mean"))
    table = dq.model_policy_agreement(spark, sf001).toPandas().set_index("env_id").sort_index()
    assert list(table.index) == list(expected.index) and np.allclose(table[expected.columns].astype(float), expected.astype(float), atol=1e-6)
