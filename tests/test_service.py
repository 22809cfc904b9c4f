"""Service reports against plain Python over small readings made up for the tests."""

import datetime as dt
import random

from binsight.operators import service_quality as sq

T0 = dt.datetime(2026, 3, 2, 0, 0)
CONTAINERS = "container_id string, circuit_id string, status string, collection_days array<string>"


def _readings(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        at = T0 + dt.timedelta(minutes=rng.randrange(0, 60 * 30, 10))
        fill = float(rng.choice([95, 95, 95, 91, 90, 20, 255]))
        rows.append((rng.choice("ab"), k, at, at + dt.timedelta(minutes=rng.randrange(3)), fill))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "container_id string, message_id bigint, event_ts timestamp, received_at timestamp, fill_level double")


def test_overflow_episodes_equal_a_plain_scan(spark):
    rows = _readings(1)
    containers = spark.createDataFrame([("a", "C1", "active", []), ("b", None, "active", [])], CONTAINERS)
    expected = set()
    for c in "ab":
        run = []
        for _, m, at, _, fill in [*sorted((r for r in rows if r[0] == c), key=lambda r: (r[2], r[3], r[1])), (c, None, None, None, 0.0)]:
            if fill > 90:
                run.append((m, at, fill))
            elif run:
                expected.add((c, run[0][0], run[0][1], at, len(run), max(r[2] for r in run)))
                run = []
    got = sq.overflow_episodes(_frame(spark, rows), containers).collect()
    assert {(r.container_id, r.first_message_id, r.started_at, r.ended_at, r.readings, r.peak_fill) for r in got} == expected
    assert len(got) == len(expected) > 20
    assert all((r.hours is None) == (r.ended_at is None) for r in got)


def test_emptying_takes_the_nearest_readings(spark):
    rows = _readings(2, 60)
    rng = random.Random(3)
    actions = [(k, rng.choice("abc"), "T1", T0 + dt.timedelta(minutes=10 * rng.randrange(-20, 200)), "applied") for k in range(50)]
    outcomes = spark.createDataFrame([*actions, (99, "a", "T1", None, "rejected_action")],
                                     "action_id bigint, container_id string, truck_id string, emptied_at timestamp, status string")
    expected = {}
    for k, c, _, at, _ in actions:
        mine = sorted((r for r in rows if r[0] == c), key=lambda r: (r[2], r[3], r[1]))
        before, after = [r for r in mine if r[2] <= at], [r for r in mine if r[2] > at]
        expected[k] = (before[-1][2], before[-1][4]) if before else (None, None), (after[0][2], after[0][4]) if after else (None, None)
    got = sq.emptying_fill_check(outcomes, _frame(spark, rows)).collect()
    assert {r.action_id: ((r.before_at, r.fill_before), (r.after_at, r.fill_after)) for r in got} == expected
    assert len(got) == 50


def test_compliance_counts_each_due_container_once(spark):
    containers = spark.createDataFrame([
        ("a", "C1", "active", ["LUNES"]), ("b", "C1", "active", ["LUNES", "MARTES"]), ("c", "C1", "active", []),
        ("d", "C1", "inactive", ["LUNES"]), ("e", "C2", "active", ["MARTES"]), ("f", "", "active", ["LUNES"])], CONTAINERS)
    # 2026-03-03 01:00 UTC is still Monday evening at UTC-3.
    times = [("a", T0 + dt.timedelta(hours=9)), ("a", T0 + dt.timedelta(hours=25)), ("c", T0 + dt.timedelta(hours=10)), ("d", T0 + dt.timedelta(hours=40))]
    actions = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(times)], "action_id bigint, received_at timestamp")
    outcomes = spark.createDataFrame([(k, c, "applied") for k, (c, _) in enumerate(times)], "action_id bigint, container_id string, status string")
    got = {(str(r.date), r.circuit_id): tuple(r)[2:] for r in sq.schedule_compliance_daily(actions, outcomes, containers).collect()}
    assert got == {("2026-03-02", "C1"): (2, 1, 1, 1, 50.0), ("2026-03-03", "C1"): (1, 0, 1, 0, 0.0), ("2026-03-03", "C2"): (1, 0, 1, 0, 0.0)}
