"""Ordered stages, time-limited conversions and monthly revenue against walks over hand-made rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from driftline.contracts import contract
from driftline.operators import journeys
from driftline.plans import silver as S
from tests.feeds import assignment, feed_frame

START = dt.datetime(2026, 1, 30, 22)
NAMES = [name for name, _ in journeys.ACTIVATION_PATH]


def made_events(seed: int, count: int) -> list[tuple]:
    """Events of few users at few distinct hours, so that instants, days and stages often coincide."""
    r = random.Random(seed)
    return [(f"W{r.randint(1, 9)}", f"U{r.randint(1, 3)}", r.choice([*NAMES, "login", " publish"]), START + dt.timedelta(hours=r.randint(0, 120)))
            for _ in range(count)]


def as_frame(spark, events):
    return spark.createDataFrame(events, "workspace_id string, user_id string, event_name string, event_ts timestamp")


def first(events, workspace, name, since, user_id=None):
    times = [t for w, u, n, t in events if w == workspace and n == name and t >= since and user_id in (None, u)]
    return min(times, default=None)


@pytest.mark.parametrize("count", [12, 60, 400])
def test_activation_path_equals_a_walk(spark, count):
    events = made_events(count, count)
    expected = {}
    for workspace in {w for w, _, n, _ in events if n == "signup"}:
        times, at = [], dt.datetime.min
        for name in NAMES:
            at = at and first(events, workspace, name, at)
            times.append(at)
        waited = times[-1] and int((times[-1] - times[0]).total_seconds())
        expected[workspace] = (*times, sum(t is not None for t in times), waited)
    got = {r[0]: tuple(r[1:]) for r in journeys.activation_path(as_frame(spark, events)).collect()}
    assert got == expected
    assert all(a <= b for r in got.values() for a, b in zip(r[:4], r[1:5]) if b)


def test_nobody_signed_up(spark):
    assert journeys.activation_path(as_frame(spark, [("W1", "U1", "publish", START)])).isEmpty()


def silver(spark, entity, rows):
    return S.build_silver(S.stamp_drop(feed_frame(spark, entity, rows), contract(entity)), entity)[0]


def test_conversions_within_a_window_equal_a_walk(spark):
    events = made_events(5, 150)
    r = random.Random(6)
    drawn = [(f"EXP{x}", f"U{u}", f"W{r.randint(1, 9)}", r.choice(["control", "variant_a"]), START + dt.timedelta(hours=r.randint(0, 100)))
             for x in (1, 2) for u in range(1, 7)]
    xs = silver(spark, "experiments", [assignment(x, u, w, v, t.isoformat()) for x, u, w, v, t in drawn])
    before = None
    for days in (0, 1, 3, 30):
        expected = defaultdict(lambda: [0, 0, 0])
        for x, u, w, v, t in drawn:
            expected[x, v][0] += 1
            for i, name in ((1, "generate_asset"), (2, "publish")):
                reached = first(events, w, name, t, u)
                expected[x, v][i] += reached is not None and reached <= t + dt.timedelta(days=days)
        out = journeys.experiment_readout_windowed(as_frame(spark, events), xs, days).collect()
        got = {(o.experiment_id, o.variant): [o.assigned_users, o.generated_users, o.published_users] for o in out}
        assert got == expected
        assert before is None or all(a <= b for k in got for a, b in zip(before[k], got[k]))
        before = got


def test_window_holds_both_ends_and_ignores_later_goals(spark):
    xs = silver(spark, "experiments", [assignment("EXP1", "U1", "W1", assigned="2026-03-01T00:00:00Z")])
    at = lambda *ts: as_frame(spark, [("W1", "U1", "publish", dt.datetime.fromisoformat(t)) for t in ts])
    published = lambda e: journeys.experiment_readout_windowed(e, xs).first().published_users
    assert published(at("2026-03-01T00:00:00")) == published(at("2026-03-08T00:00:00")) == 1
    assert published(at("2026-03-08T00:00:00.000001")) == published(at("2026-02-28T23:59:59")) == 0
    assert published(at("2026-03-02T00:00:00", "2026-05-01T00:00:00")) == 1
