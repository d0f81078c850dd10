"""Reports across calls, callers, agents, surveys and bookings: against reference SQL and hand-worked rows."""

import datetime as dt
import itertools
import random

import pytest

from callscope.functions import date_lit
from callscope.operators import callers, explain, forecast, levels, paths, staffing
from callscope.operators.hierarchy import label_counts
from callscope.plans import insights
from callscope.plans.insights_sql import INSIGHTS_SQL
from callscope.plans.line import LineReport
from callscope.profile import SERVICE
from tests.builders import at, calls
from tests.compare import compare, duckdb_rows

TODAY = dt.date(2026, 7, 14)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INSIGHTS_SQL))
def test_matches_reference_sql(spark, data_root, folder, name):
    data = f"{data_root}/{folder}"
    cols, expected = duckdb_rows(data, INSIGHTS_SQL[name])
    got = [tuple(r[c] for c in cols) for r in getattr(insights, name)(spark, data).collect()]
    problems = compare(got, expected, cols)
    assert not problems, "\n".join(problems)


def test_an_episode_ends_after_a_day_of_silence(spark):
    times = [at(TODAY - dt.timedelta(days=5), 12), at(TODAY - dt.timedelta(days=4), 12), at(TODAY - dt.timedelta(days=3), 12, 0, 1), at(TODAY, 0)]
    rows = calls(spark, [{"call_time": t, "phone": p} for t, p in zip(times, ["6000000001", "+91 6000000001", "06000000001", "6000000001"])])
    report = LineReport(rows, SERVICE, TODAY)
    found = callers.caller_episodes(label_counts(report.line_calls, SERVICE, "class", "code"), TODAY).orderBy("episode_start").collect()
    assert [(r["episode_start"], r["episode_end"], r["contacts"], r["is_open"]) for r in found] == [
        (times[0], times[1], 2, False), (times[2], times[2], 1, False), (times[3], times[3], 1, True)
    ]


def test_episodes_equal_a_walk_through_each_callers_calls(spark):
    chance, start = random.Random(10), at(TODAY - dt.timedelta(days=40), 0)
    # Few ids and times, so that ids repeat within a date, on the next date and in another episode.
    rows = [
        (chance.choice(["6000000001", "+91 6000000002", "06000000002", "123", None]), start + dt.timedelta(hours=8 * chance.randint(0, 120)),
         chance.choice("abcdefgh"), chance.choice("xyz"), chance.choice(["00:00:00", "00:01:00", "bad", None]))
        for _ in range(90)
    ]
    rows += rows[:9]
    expected = []
    for caller in ("6000000001", "6000000002"):
        episodes = []
        for row in sorted((r[1:] for r in rows if (r[0] or "")[-10:] == caller), key=lambda r: r[:3]):
            if not episodes or row[0] - episodes[-1][-1][0] > dt.timedelta(hours=24):
                episodes.append([])
            episodes[-1].append(row)
        expected += [
            (caller, e[0][0], e[-1][0], len({r[1] for r in e}), min(r[2] for r in e if r[0] == e[0][0]), len({r[2] for r in e}), any(r[3] == "00:01:00" for r in e), e[-1][0].date() == TODAY)
            for e in episodes
        ]
    assert len(expected) > 9
    columns = "phone string, call_date date, call_time timestamp_ntz, call_id string, l1 string, user_talk_time string, acw_duration string, ivr_time string"
    table = spark.createDataFrame([(p, t.date(), t, i, c, talk, None, None) for p, t, i, c, talk in rows], columns)
    found = callers.caller_episodes(table, TODAY)
    names = ("phone_key", "episode_start", "episode_end", "contacts", "first_class", "classes", "answered", "is_open")
    assert sorted(tuple(r[c] for c in names) for r in found.collect()) == sorted(expected)
    # The calls are read and dealt out once, not joined to themselves.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()


def test_a_later_call_within_seven_days_counts_whatever_its_date(spark):
    chance, start = random.Random(9), at(TODAY - dt.timedelta(days=30), 12)
    # Few callers, ids and times, so that ids repeat on other dates and calls lie exactly seven days apart.
    rows = [(chance.choice(["1", "2", "3", "4", None]), start + dt.timedelta(hours=12 * chance.randint(0, 50)), chance.choice("abcdefgh")) for _ in range(50)]
    rows += rows[:9] + [("5", start, "a"), ("5", start + dt.timedelta(days=7), "b"), ("5", start + dt.timedelta(days=14, microseconds=1), "c"), ("6", start, "a")]
    table = spark.createDataFrame([(k, t.date(), t, c) for k, t, c in rows], "phone_key string, call_date date, call_time timestamp_ntz, call_id string")
    found, again = callers.called_again(table)
    got = sorted((r["phone_key"] or "", r["call_time"], r["call_id"], bool(r["again"])) for r in found.withColumn("again", again).collect())
    week = dt.timedelta(days=7)
    assert got == sorted(
        (k or "", t, c, k is not None and any(k == k2 and c != c2 and t < t2 <= t + week for k2, t2, c2 in rows)) for k, t, c in rows
    )
    assert {r[3] for r in got} == {True, False}
    # A call isn't copied to each date on which it may follow another.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_agents_calls_without_a_number_count_but_not_as_repeats(spark):
    day = TODAY - dt.timedelta(days=3)
    rows = [
        {"call_time": at(day, 9), "phone": None}, {"call_time": at(day, 10), "phone": "123"}, {"call_time": at(day, 11)}, {"call_time": at(day, 12)},
        {"call_time": at(day, 13), "user_id": "ag0002", "phone": None}, {"call_time": at(day, 14), "user_id": None},
    ]
    outcomes = spark.createDataFrame([(1, day, True, True, "000000000000")], "survey_id long, month date, answered boolean, satisfied boolean, call_id string")
    found = staffing.agent_scorecard(LineReport(calls(spark, rows), SERVICE, TODAY).line_calls, outcomes, SERVICE, day).orderBy("user_id").collect()
    assert [(r["user_id"], r["answered_calls"], r["repeat_pct"], r["csat_pct"]) for r in found] == [("ag0001", 4, 100.0, 100.0), ("ag0002", 1, None, None)]


def test_calls_that_only_touch_are_not_in_progress_together(spark):
    def call(hour, minute, talk, day=TODAY, **more):
        return {"call_time": at(day, hour, minute), "user_talk_time": talk, "acw_duration": None, "ivr_time": None, **more}

    yesterday = TODAY - dt.timedelta(days=1)
    rows = [
        call(9, 0, "00:30:00"), call(9, 30, "00:30:00"), call(11, 59, "00:00:59"),
        call(23, 30, "01:00:00", yesterday), call(23, 50, "02:00:00"),
        call(14, 0, "00:10:00", call_id="a"), call(14, 0, "00:20:00", call_id="a", ivr_time="00:10:00"),
    ]
    spans = staffing.busy_spans(LineReport(calls(spark, rows), SERVICE, TODAY).line_calls)
    found = {(r["call_date"], r["call_hour"]): (r["peak_calls"], round(r["mean_calls"], 6)) for r in staffing.calls_in_progress(spans, TODAY).collect()}
    assert found == {
        (TODAY, 9): (1, 1.0), (TODAY, 11): (1, round(59 / 3600, 6)), (yesterday, 23): (1, 0.5), (TODAY, 0): (1, 0.5),
        (TODAY, 23): (1, round(1 / 6, 6)), (TODAY, 14): (1, 0.5),
    }


def plain_cuts(series, stretch):
    """All ways to cut, by cost, number of cuts and dates."""
    import math

    def spread(part):
        mean = sum(part) / len(part)
        return sum((x - mean) ** 2 for x in part)

    n, choices = len(series), []
    price = 2 * spread(series) / n * math.log(n)
    for k in range(n // stretch):
        for cuts in itertools.combinations(range(stretch, n - stretch + 1), k):
            ends = [0, *cuts, n]
            if all(b - a >= stretch for a, b in zip(ends[:-1], ends[1:])):
                choices.append((round(sum(spread(series[a:b]) for a, b in zip(ends[:-1], ends[1:])) + price * k, 9), k, list(cuts)))
    return min(choices)[2]


@pytest.mark.parametrize(
    "series",
    [[5] * 12, [1, 2] * 3 + [9, 8] * 3, [0] * 4 + [50] * 4 + [0] * 4, [1, 1, 1, 7, 7, 7, 3, 3, 3, 3, 9, 9, 9], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8], [0, 0, 0, 4, 0, 0, 0, 4, 4, 4, 0, 4]],
)
def test_levels_equal_a_search_of_all_cuts(series):
    assert levels.best_cuts(series, 3) == plain_cuts(series, 3)
    assert levels.best_cuts(series[:5], 3) == []


def test_shifts_carry_the_levels_around_them(spark):
    days = [dt.date(2026, 5, 1) + dt.timedelta(days=k) for k in range(40)]
    rows = [(0, None, d, 10 + 30 * (k >= 20)) for k, d in enumerate(days)] + [(1, "Rare", d, int(k == 3)) for k, d in enumerate(days)]
    grid = spark.createDataFrame(rows, "level int, l1 string, call_date date, call_count long")
    assert [tuple(r) for r in levels.level_shifts(grid, days[-1]).collect()] == [(0, None, days[20], 10.0, 40.0)]


# With a few calls an hour, chance makes up most of the error of any forecast.
@pytest.mark.parametrize("folder, share", [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_the_forecast_beats_last_weeks_mean_and_knows_no_later_calls(spark, data_root, folder, share):
    report = LineReport.from_dir(spark, f"{data_root}/{folder}", SERVICE)
    hourly = report.line_calls.groupBy("call_date", "call_hour").count().withColumnRenamed("count", "n").persist()
    day = insights.FORECAST_FROM
    expected = forecast.hourly_forecast(hourly, day)
    assert forecast.forecast_error(expected, hourly) < share * forecast.forecast_error(forecast.plain_forecast(hourly, day), hourly)
    known = forecast.hourly_forecast(hourly.filter(hourly.call_date <= date_lit(day)), day)
    slots = {(r["call_date"], r["call_hour"]): r["forecast"] for r in expected.collect()}
    assert len(slots) == 336 and min(slots.values()) >= 0
    assert {(r["call_date"], r["call_hour"]): r["forecast"] for r in known.collect()} == pytest.approx(slots, rel=1e-9)
    hourly.unpersist()


def test_paths_equal_a_search_of_all_call_sequences(spark):
    chance, hours, rows = random.Random(6), 50, []
    start = at(TODAY - dt.timedelta(days=9), 0)
    for caller in range(40):
        for _ in range(chance.choice([1, 2, 3, 5, 9])):
            rows.append((str(caller), start + dt.timedelta(hours=chance.randint(0, 150)), chance.choice("abcd")))
    rows += rows[:20] + [("0", start, "a"), ("0", start, "b"), ("0", start + dt.timedelta(hours=50), "c"), ("0", start + dt.timedelta(hours=50, microseconds=1), "d")]
    followed = {}
    for caller in {r[0] for r in rows}:
        own = sorted({r[1:] for r in rows if r[0] == caller})
        for size in (2, 3, 4):
            for some in itertools.combinations(own, size):
                times = [t for t, _ in some]
                if all(a < b for a, b in zip(times, times[1:])) and times[-1] - times[0] <= dt.timedelta(hours=hours):
                    followed.setdefault(tuple(c for _, c in some), set()).add(caller)
    table = spark.createDataFrame([(k, t.date(), t, c) for k, t, c in rows], "phone_key string, call_date date, call_time timestamp_ntz, l1 string")
    for one_in in (5, 40):
        found = {tuple(r["path"]): r["callers"] for r in paths.reason_paths(table, 4, hours, one_in).collect()}
        assert found == {path: len(who) for path, who in followed.items() if len(who) * one_in >= 40}
    assert any(len(path) == 4 for path in found)


def test_busy_callers_follow_the_same_paths_with_fewer_calls(spark):
    chance = random.Random(7)
    start = at(TODAY - dt.timedelta(days=3), 0)
    rows = [(str(k % 4), start + dt.timedelta(minutes=chance.randint(0, 4000)), chance.choice("aaaabbc")) for k in range(240)]
    table = spark.createDataFrame([(k, t.date(), t, c) for k, t, c in rows], "phone_key string, call_date date, call_time timestamp_ntz, l1 string")
    plain, reduced = ({tuple(r["path"]): r["callers"] for r in paths.reason_paths(table, 3, 24, 4, busy).collect()} for busy in (1000, 10))
    assert plain == reduced and len(plain) > 9
    # The calls kept of a date depend on the reasons, not on the number of calls.
    sizes = [len(paths.deciding_calls({(k, k % 3) for k in range(n)}, 4)) for n in (100, 10_000)]
    assert sizes[0] == sizes[1] < 30


def plain_reasons(rises, share):
    """The best of all sets of separate nodes, as (number of nodes, sum of levels, rise)."""
    nodes, found = [path for path in rises if path], []
    for size in range(1, len(nodes) + 1):
        for some in itertools.combinations(nodes, size):
            apart = all(a[: len(b)] != b and b[: len(a)] != a for a, b in itertools.combinations(some, 2))
            total = sum(rises[path] for path in some)
            if apart and 100 * total >= share * rises[()]:
                found.append((-size, sum(map(len, some)), total))
        if found:
            return max(found)
    return None


def test_fewest_reasons_equal_a_search_of_all_sets():
    chance = random.Random(8)
    for _ in range(150):
        rises = {}
        for a in "abc":
            for b in "xyz"[: chance.randint(0, 3)]:
                leaves = "pq"[: chance.randint(0, 2)]
                rises |= {(a, b, c): chance.randint(-9, 9) for c in leaves}
                rises[a, b] = sum(rises[a, b, c] for c in leaves) if leaves else chance.randint(-9, 9)
            below = [rise for path, rise in rises.items() if len(path) == 2 and path[0] == a]
            rises[a,] = sum(below) if below else chance.randint(-9, 9)
        rises[()] = sum(rise for path, rise in rises.items() if len(path) == 1)
        share = chance.choice([50, 80, 100])
        chosen = explain.fewest_reasons(rises, share)
        if rises[()] <= 0:
            assert chosen == ()
        else:
            assert (-len(chosen), sum(map(len, chosen)), sum(rises[path] for path in chosen)) == plain_reasons(rises, share)


def test_a_spike_is_explained_by_the_code_behind_it(spark):
    days = [dt.date(2026, 6, 1) + dt.timedelta(days=k) for k in range(10)]
    usual = [{"call_time": at(day, 10, k), "disposition_class": c, "disposition_code": "Status Check"} for day in days for k, c in enumerate(["Refund", "Plan Change"])]
    burst = [{"call_time": at(days[4], 12, k), "disposition_code": "Delay" if k else "Status Check"} for k in range(20)]
    found = LineReport(calls(spark, usual + burst), SERVICE, TODAY).rise_reasons().collect()
    assert [(r["call_date"], r["reason_rank"], r["level"], r["l1"], r["l2"], r["n"], r["mtd_avg"]) for r in found] == [(days[4], 1, 2, "Refund", "Delay", 19, 1.9)]
    assert found[0]["share"] == pytest.approx((19 - 1.9) / (22 - 4))
