"""The block decomposition of heartbeats equals the greedy definition."""

import random

import pytest

from carewatch.operators.heartbeats import heartbeat_rows


def greedy(times, interval):
    """Heartbeat positions of one incident whose first reading is the opening."""
    fired, last = [], times[0]
    for i, t in enumerate(times[1:], start=1):
        if t - last >= interval:
            fired.append(i)
            last = t
    return fired


@pytest.mark.parametrize("block_seconds", [1, 7, 60, 61, 600])
def test_block_decomposition_matches_greedy(spark, block_seconds):
    rng = random.Random(block_seconds)
    rows, expected = [], set()
    seq = 0
    for incident in range(6):
        t = rng.randrange(0, 10_000_000)
        times = []
        for _ in range(rng.choice([1, 5, 300, 2000])):
            t += rng.choice([0, 100_000, 1_000_000, 2_500_000, 59_999_999, 60_000_000, 90_000_000])
            times.append(t)
        seqs = list(range(seq, seq + len(times)))
        seq += len(times)
        rows += [(incident % 3, 1 + incident % 2, incident, tt, s) for tt, s in zip(times, seqs)]
        expected |= {(incident % 3, 1 + incident % 2, incident, seqs[i]) for i in greedy(times, 60_000_000)}
    df = spark.createDataFrame(rows, "patient_id int, rule_order int, run long, t_us long, seq long")
    got = {tuple(r) for r in heartbeat_rows(df, 60, block_seconds).collect()}
    assert got == expected
