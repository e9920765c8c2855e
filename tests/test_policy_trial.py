"""Expected results of a policy against episodes laid out by hand and by plain recursion."""

from __future__ import annotations

from functools import cache

import pytest

from tessera.operators import policy_trial
from tessera.plans import decision_queries as dq
from tessera.sources.tables import read_table

KIND = "env_id long, state long, action int, next_state long, prob double, reward double"
# state 1 tries for state 9, which has no rows; action 1 stays for a small reward; a row without chance is no way out
ROWS = [(1, 1, 0, 9, 0.25, 8.0), (1, 1, 0, 9, 0.25, 8.0), (1, 1, 0, 1, 0.5, 0.0), (1, 1, 1, 1, 2.0, 1.0),
        (1, 2, 1, 1, 1.0, 0.0), (1, 2, 3, 9, 1.0, 2.0), (1, 3, 0, 9, 0.0, 5.0), (2, 20, 0, 20, 1.0, -1.0)]


def expected(rows, policy, limit):
    """Score, steps and chance of an end from every state of every environment, by recursion over the steps that are left."""
    table = {}
    for env, state, action, after, prob, reward in rows:
        if prob > 0:
            table.setdefault((env, state), {}).setdefault(action, []).append(((env, after), prob, reward))

    @cache
    def play(state, left):
        if state not in table:
            return 0.0, 0.0, 1.0
        if not left:
            return 0.0, 0.0, 0.0
        own = [a for a in table[state] if (state[1], a) in policy] or list(table[state])
        total = [0.0, 1.0, 0.0]
        for action in own:
            whole = sum(p for _, p, _ in table[state][action]) * len(own)
            for after, prob, reward in table[state][action]:
                score, steps, finished = play(after, left - 1)
                total = [t + prob / whole * x for t, x in zip(total, (reward + score, steps, finished))]
        return tuple(total)

    return {s: play(s, limit) for s in table}


@pytest.mark.parametrize("most", [100, 0])
def test_expected_results_equal_a_plain_recursion(spark, most):
    chosen = {(1, 0), (2, 7), (20, 0)}
    policy = spark.createDataFrame(sorted(chosen), "state long, action int")
    got = policy_trial.play(spark.createDataFrame(ROWS, KIND), policy, limit=6, max_local_rows=most).collect()
    want = expected(ROWS, chosen, 6)
    assert len(got) == len(want) == 3
    for r in got:
        assert (r.score, r.steps, r.finished) == pytest.approx(want[r.env_id, r.state])


def test_learned_policy_is_played_from_every_start(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "transitions").collect()]
    learned = {(r.state, r.action) for r in dq.grid_offline_q_learning_job(spark, odd_dir, tol=1e-12).table.where("greedy").collect()}
    short = policy_trial.play(read_table(spark, odd_dir, "transitions"), spark.createDataFrame(sorted(learned), "state long, action int"), limit=40)
    want = expected(rows, learned, 40)
    got = {(r.env_id, r.state): (r.score, r.steps, r.finished) for r in short.collect()}
    assert set(got) == set(want)
    for state, values in got.items():
        assert values == pytest.approx(want[state])
    whole = dq.learned_policy_test(spark, odd_dir).collect()
    assert {(r.env_id, r.state) for r in whole} == set(want)
    assert all(0 <= r.finished <= 1 and 1 <= r.steps <= 1000 and r.finished >= got[r.env_id, r.state][2] - 1e-9 for r in whole)


def test_empty_tables_give_no_results(spark):
    none = spark.createDataFrame([], KIND)
    assert policy_trial.play(none, none.select("state", "action")).count() == 0
