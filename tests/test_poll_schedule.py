"""The closed-form poll schedule against a pass-by-pass simulation."""

import math
import random

from framepress.operators.batches import poll_phases


def simulate(settles, window):
    remaining = list(range(1, len(settles) + 1))
    passes, k = {}, 0
    while True:
        k += 1
        settled = [i for i in remaining[:window] if settles[i - 1]]
        if not settled:
            return passes
        for i in settled:
            passes[i] = k
            remaining.remove(i)


def closed_form(settles, window):
    n = len(settles)
    heads = [i for i in range(1, n + 1) if not settles[i - 1]][:window]
    phases = poll_phases(n, heads, window)
    out = {}
    for i in range(1, n + 1):
        if settles[i - 1]:
            for start, end, first, step in phases:
                if start < i <= end:
                    out[i] = first + math.ceil((i - start) / step)
    return out


def test_matches_simulation():
    rng = random.Random(7)
    for _ in range(2000):
        n, window, share = rng.randint(0, 90), rng.randint(1, 12), rng.random()
        settles = [rng.random() < share for _ in range(n)]
        assert closed_form(settles, window) == simulate(settles, window)


def test_blocked_head():
    # Ten pending batches at the head block everything behind them.
    settles = [False] * 10 + [True] * 5
    assert closed_form(settles, 10) == {}
    settles = [False] * 9 + [True] * 5
    assert closed_form(settles, 10) == {10: 1, 11: 2, 12: 3, 13: 4, 14: 5}


def test_schedule_on_tables_matches_simulation(spark, data_root):
    from framepress.plans import batch_jobs
    from tests.sqlcheck import duck

    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        con = duck(folder)
        status = dict(con.sql(
            "SELECT batch_id, min(new_batch_status) FROM (" + batch_jobs.COLLECT_BATCH_RESULTS_SQL + ") GROUP BY 1"
        ).fetchall())
        order = [r[0] for r in con.sql(
            "SELECT batch_id FROM stt_batches WHERE status = 'submitted' ORDER BY submitted_at, batch_id").fetchall()]
        settles = [status.get(b) in ("done", "failed") for b in order]
        passes = simulate(settles, 10)
        want = {b: (passes.get(i + 1), status.get(b) if (i + 1) in passes else "submitted") for i, b in enumerate(order)}
        got = {r.batch_id: (r.settled_pass, r.final_status) for r in batch_jobs.poll_loop_schedule(spark, folder).collect()}
        assert got == want
