"""Weekly listeners and cohort retention on built log rows, checked against
brute-force counts."""

from __future__ import annotations

import datetime as dt

from starloom.plans import listening

COLS = "userId string, page string, ts long, sessionId long, itemInSession int, source_file string, " \
       "firstName string, lastName string, gender string, level string"


def ms(*parts) -> int:
    return int(dt.datetime(*parts, tzinfo=dt.timezone.utc).timestamp() * 1000)


def row(user, when, page="NextSong", item=0):
    return (user, page, when, 1, item, "f", "A", "B", "F", "free")


def listener_weeks(rows):
    weeks = {}
    for user, page, ts, *_ in rows:
        if page != "NextSong" or not user.strip().lstrip("+-").isdigit():
            continue
        day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()
        weeks.setdefault(int(user), set()).add(day - dt.timedelta(days=day.weekday()))
    return weeks


def brute_force(rows):
    weeks = listener_weeks(rows)
    out = {}
    for ws in weeks.values():
        for w in ws:
            listeners, new = out.get(w, (0, 0))
            out[w] = (listeners + 1, new + (w == min(ws)))
    return out


ROWS = [
    row("1", ms(2018, 11, 4, 23, 59, 59)),  # Sunday: the week of Oct 29
    row("1", ms(2018, 11, 5, 0, 0, 0)),  # Monday: a new week
    row("1", ms(2018, 11, 5, 0, 0, 0)),  # a repeated copy
    row("2", ms(2018, 11, 6, 12, 0, 0)),
    row("2", ms(2018, 11, 20, 12, 0, 0)),
    row("3", ms(2018, 11, 7, 1, 0, 0), page="Home"),  # not a play
    row("", ms(2018, 11, 7, 1, 0, 0)),  # logged out
    row("x7", ms(2018, 11, 7, 1, 0, 0)),  # not an integer id
    row("4", ms(2018, 11, 20, 1, 0, 0)),
]


def test_weekly_listeners_match_a_brute_force_count(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = listening.weekly_listeners(spark.createDataFrame(ROWS, COLS))
    assert {r.week_start: (r.listeners, r.new_listeners) for r in got.collect()} == brute_force(ROWS)
    assert brute_force(ROWS)[dt.date(2018, 11, 19)] == (2, 1)


def test_cohort_retention_matches_a_brute_force_count(spark):
    cohorts = {}
    for ws in listener_weeks(ROWS).values():
        for w in ws:
            key = (min(ws), w)
            cohorts[key] = cohorts.get(key, 0) + 1
    want = {(c, w): ((w - c).days // 7, n, cohorts[(c, c)]) for (c, w), n in cohorts.items()}
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = listening.listener_cohort_retention(spark.createDataFrame(ROWS, COLS))
    assert {(r.cohort_week, r.week_start): (r.weeks_since, r.listeners, r.cohort_size) for r in got.collect()} == want
    assert want[(dt.date(2018, 10, 29), dt.date(2018, 11, 5))] == (1, 1, 1)
