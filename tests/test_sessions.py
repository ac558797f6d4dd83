"""Hour-bucketed sessions against a brute-force scan on random small inputs."""

import datetime as dt
import random

import pytest

from tillroll.operators.sessions import session_fragments
from pyspark.sql import functions as F

GAP = dt.timedelta(minutes=30)
BASE = dt.datetime(2025, 7, 21, 22, 0)


def brute_force(events):
    by_key = {}
    for key, store, ts in events:
        by_key.setdefault((key, store), []).append(ts)
    sessions = set()
    for (key, store), times in by_key.items():
        times.sort()
        start, last, count = times[0], times[0], 0
        for ts in times:
            if ts - last > GAP:
                sessions.add((key, store, start, last, count))
                start, count = ts, 0
            last, count = ts, count + 1
        sessions.add((key, store, start, last, count))
    return sessions


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_sessions_match_a_sequential_scan(spark, seed):
    rng = random.Random(seed)
    events = []
    for _ in range(400):
        key = rng.choice(["a", "b", "c"])
        store = rng.choice(["s1", "s2", None])
        # Minutes over about a day and a half, so sessions cross hours and midnight, with repeats.
        ts = BASE + dt.timedelta(minutes=rng.choice([rng.randint(0, 2000), rng.randint(0, 60) * 29, 59, 60, 61]))
        events.append((key, store, ts))
    df = spark.createDataFrame(events, "customer_id string, store_id string, created_at timestamp_ntz")
    fragments = session_fragments(df, ["customer_id", "store_id"], "created_at", GAP)
    got = {
        (r[0], r[1], r[2], r[3], r[4])
        for r in fragments.groupBy("customer_id", "store_id", "session_start")
        .agg(F.max("_fragment_end"), F.sum("events"))
        .collect()
    }
    assert got == brute_force(events)
