"""Race analyses against plain Python over the same lap times."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from math import exp, log
from statistics import mean, median

import numpy as np
import pytest

from chequer import jobs
from chequer.operators.effects import unit_effects
from chequer.plans import races
from chequer.plans.catalog import Tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raced(spark):
    """Race laps and all tables of the smallest scale, as plain rows."""
    t = Tables(spark, data_dir("sf0.001"))
    laps = t.lap_times.collect()
    types = {s.session_key: s for s in t.sessions.collect()}
    race = {(r.session_key, r.driver_number, r.lap_number): r for r in laps if (s := types.get(r.session_key)) and s.session_type == "Race"}
    return {"root": t.root, "laps": laps, "sessions": types, "race": race, "raw": t.raw("laps").collect(), "drivers": t.raw("drivers").collect()}


def clean_medians(race: dict) -> dict:
    times = defaultdict(list)
    for (session, car, _), r in race.items():
        if not (r.is_pit_out_lap or r.under_safety_car or r.under_vsc) and r.pit_duration is None and (r.lap_duration or 0) > 0:
            times[session, car].append(float(r.lap_duration))
    return {key: median(values) for key, values in times.items()}


def plain_chart(race: dict, raw: list) -> dict:
    start: dict = {}
    for r in raw:
        key = (r.session_key, r.driver_number, r.lap_number)
        if r.date_start is not None:
            start[key] = min(start.get(key, r.date_start), r.date_start)
    ends = defaultdict(dict)
    for (session, car, lap), r in race.items():
        end = start.get((session, car, lap + 1))
        if end is None and (session, car, lap) in start and (r.lap_duration or 0) > 0:
            end = start[session, car, lap] + timedelta(microseconds=int(r.lap_duration * 1_000_000))
        if end is not None:
            ends[session, lap][car] = end
    return {
        (session, car, lap): (
            1 + sum(other < end for other in cars.values()),
            (end - min(cars.values())).total_seconds(),
            min(((end - other).total_seconds() for other in cars.values() if other < end), default=None),
        )
        for (session, lap), cars in ends.items()
        for car, end in cars.items()
    }


def test_lap_chart_of_all_races(spark, raced):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.race_lap_chart(spark, raced["root"]).collect()}
    assert found == plain_chart(raced["race"], raced["raw"]) and found


def test_lap_chart_with_ties_and_lapped_cars(spark):
    """Made-up race: two cars end lap 1 together, the third one has no next start."""
    at = lambda s: datetime(2024, 5, 5, 13, tzinfo=timezone.utc) + timedelta(seconds=s)
    raw = [(1, 1, 1, at(0)), (1, 1, 2, at(90)), (1, 2, 1, at(1)), (1, 2, 2, at(90)), (1, 3, 1, at(2)), (1, 3, 1, at(5)), (1, 4, 1, None)]
    raw = spark.createDataFrame(raw, "session_key long, driver_number long, lap_number long, date_start timestamp")
    laps = [(1, 1, 1, None), (1, 2, 1, 1.0), (1, 3, 1, 95.5), (1, 4, 1, 90.0), (1, 1, 2, None)]
    laps = spark.createDataFrame(laps, "session_key int, driver_number int, lap_number int, lap_duration double")
    rows = {tuple(r)[:3]: tuple(r)[3:] for r in races.race_lap_chart(laps, raw).collect()}
    assert rows == {(1, 1, 1): (1, 0.0, None), (1, 2, 1): (1, 0.0, None), (1, 3, 1): (3, 7.5, 7.5)}


def test_tyre_strategies(spark, raced):
    chart, cars = plain_chart(raced["race"], raced["raw"]), defaultdict(list)
    for (session, car, _), r in sorted(raced["race"].items()):
        cars[session, car].append(r)
    want = {}
    for key, laps in cars.items():
        stints: list[list] = []
        for before, r in zip([None, *laps], laps):
            if before is None or r.is_pit_out_lap or r.compound != before.compound:
                stints.append([r.compound, r.lap_number, 0])
            stints[-1][2] += 1
        last = max((lap for session, car, lap in chart if (session, car) == key), default=None)
        want[key] = (*(list(part) for part in zip(*stints)), last, last and chart[(*key, last)][0])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.race_tyre_strategies(spark, raced["root"]).collect()}
    assert found == want


def test_pit_loss(spark, raced):
    usual, losses = clean_medians(raced["race"]), defaultdict(list)
    for (session, car, lap), r in raced["race"].items():
        out = raced["race"].get((session, car, lap + 1))
        if r.pit_duration is not None and (r.lap_duration or 0) > 0 and out and (out.lap_duration or 0) > 0 and (session, car) in usual:
            where = raced["sessions"][session]
            losses[where.circuit_short_name, where.year].append(float(r.lap_duration + out.lap_duration) - 2 * usual[session, car])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.pit_loss_by_circuit(spark, raced["root"]).collect()}
    assert found.keys() == losses.keys() and found
    for key, values in losses.items():
        assert found[key] == pytest.approx((len(values), mean(values), median(values)))


def dense_effects(rows: list[tuple]) -> dict:
    """The model solved as one matrix; each linked set of units is centred."""
    groups, units = (sorted({r[i] for r in rows}) for i in (0, 1))
    matrix = np.zeros((len(rows), len(groups) + len(units)))
    for i, (group, unit, _) in enumerate(rows):
        matrix[i, groups.index(group)] = matrix[i, len(groups) + units.index(unit)] = 1
    terms = np.linalg.lstsq(matrix, np.array([r[2] for r in rows]), rcond=None)[0][len(groups) :]
    linked = {unit: {unit} for unit in units}
    for group in groups:
        together = set().union(*(linked[unit] for g, unit, _ in rows if g == group))
        linked.update(dict.fromkeys(together, together))
    return {unit: terms[i] - mean(terms[units.index(u)] for u in linked[unit]) for i, unit in enumerate(units)}


def test_effects_equal_a_dense_solution(spark):
    draw = np.random.default_rng(3)
    rows = [(g, f"{g % 3}-{u}", float(draw.normal())) for g in range(9) for u in draw.choice(8, 4, replace=False).tolist()]
    rows += [(90, "alone", 5.0), (91, "chain-1", 1.0), (91, "chain-2", 2.0), (92, "chain-2", 4.0), (92, "chain-3", 1.0)]
    table = spark.createDataFrame(rows, "group int, unit string, value double")
    assert {r.unit: r.effect for r in unit_effects(table).collect()} == pytest.approx(dense_effects(rows), abs=1e-8)
    assert unit_effects(table.limit(0)).count() == 0


def test_pace_index(spark, raced):
    rows = [
        (session, f"{car}/{raced['sessions'][session].year}", log(value))
        for (session, car), value in clean_medians(raced["race"]).items()
    ]
    found = {f"{r.driver_number}/{r.year}": r.pace_index for r in jobs.driver_pace_index(spark, raced["root"]).collect()}
    assert found == pytest.approx({unit: exp(effect) for unit, effect in dense_effects(rows).items()}, abs=1e-8)


def test_statistics_by_team(spark, raced):
    teams, years = {}, {key: s.year for key, s in raced["sessions"].items()}
    for r in raced["drivers"]:
        if r.session_key in years and r.team_name and r.team_name.strip(" "):
            teams.setdefault((r.session_key, r.driver_number), set()).add(r.team_name.strip(" "))
    want = defaultdict(int)
    for r in raced["laps"]:
        if r.session_key in years:
            year = years[r.session_key]
            known = [s for s, car in teams if car == r.driver_number and years[s] == year]
            near = max((s for s in known if s <= r.session_key), default=None) or min(known, default=None)
            want[r.driver_number, year, min(teams[near, r.driver_number]) if near else None] += 1
    found = jobs.driver_team_season_stats(spark, raced["root"]).collect()
    assert {(r.driver_number, r.year, r.team_name): r.total_laps for r in found} == want
    whole = {(r.driver_number, r.year): r for r in jobs.build_driver_season_stats(spark, raced["root"]).collect()}
    for r in found:
        all_teams = [x for x in found if (x.driver_number, x.year) == (r.driver_number, r.year)]
        if len(all_teams) == 1 and (r.driver_number, r.year) in whole:
            assert tuple(r)[3:] == tuple(whole[r.driver_number, r.year])[4:]
