"""Therapy starts, persistence, adherence pairs, rejected starts and prescriber groups, recounted row by row.

All fills, patients and journeys are made up for the tests.
"""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from claimpath.config import JourneyConfig
from claimpath.functions.running import with_total_before
from claimpath.operators import outcomes, quality, therapy
from claimpath.operators.journey import journey_all_ties
from claimpath.operators.prescribers import prescriber_deciles, prescriber_influence
from pyspark.sql import functions as F
from tests.fixture import D, sources
from tests.test_therapy import fills_df, made_up_fills, walk

CFG = JourneyConfig(basket=("A", "B", "C"))
DAY = dt.timedelta(days=1)


def claims_until(spark, day):
    return spark.createDataFrame([(day,), (None,), (day - 400 * DAY,)], "svc_dt date")


def episodes_with_fills(rows):
    """``patient, product, number, start, end, fill dates`` of each episode."""
    _, episodes = walk(rows)
    for patient, product, number, start, end, _ in episodes:
        later = [e[3] for e in episodes if (e[0], e[1], e[2]) == (patient, product, number + 1)]
        yield patient, product, number, start, end, [
            f[2] for f in rows if f[:2] == (patient, product) and start <= f[2] < (later or [dt.date.max])[0]]


@pytest.mark.parametrize("seed,data_end", [(7, D(2020, 6, 1)), (8, D(2019, 12, 1)), (9, D(2019, 12, 5))])
def test_start_types_match_their_definition(spark, seed, data_end):
    rows = made_up_fills(seed)
    episodes = list(episodes_with_fills(rows))
    expected = {}
    for patient, product, number, start, _, _ in episodes:
        if number == 1:
            earlier = [e for e in episodes if e[0] == patient and e[1] != product and e[3] < start]
            current = [e for e in earlier if e[4] >= start - 60 * DAY]
            expected[patient, product] = start, (
                "FIRST" if not earlier else "RETURN" if not current
                else "ADD_ON" if any(max(e[5]) >= start for e in current)
                else "OPEN" if any(e[4] + 60 * DAY >= data_end for e in current) else "SWITCH")
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = outcomes.therapy_start_types(days, claims_until(spark, data_end), CFG).collect()
    assert {(r.patient_id, r.product_group): (r.start_dt, r.start_type) for r in got} == expected
    assert len(got) == len(expected)


def test_every_start_type_by_hand(spark):
    rows = [(1, "A", D(2019, 1, 1), "1", 30), (1, "B", D(2019, 3, 1), "2", 30), (1, "C", D(2020, 1, 1), "3", 30),
            (2, "A", D(2019, 1, 1), "4", 30), (2, "B", D(2019, 1, 20), "5", 30), (2, "A", D(2019, 1, 20), "6", 30),
            (3, "A", D(2020, 1, 1), "7", 30), (3, "B", D(2020, 1, 1), "8", 1), (3, "C", D(2020, 1, 20), "9", 30)]
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = outcomes.therapy_start_types(days, claims_until(spark, D(2020, 2, 1)), CFG).collect()
    assert {(r.patient_id, r.product_group): r.start_type for r in got} == {
        (1, "A"): "FIRST", (1, "B"): "SWITCH", (1, "C"): "RETURN", (2, "A"): "FIRST", (2, "B"): "ADD_ON",
        (3, "A"): "FIRST", (3, "B"): "FIRST", (3, "C"): "OPEN"}


@pytest.mark.parametrize("data_end", [D(2019, 11, 20), D(2019, 6, 1), D(2022, 1, 1)])
def test_persistence_follows_from_counts_at_risk(spark, data_end):
    rows = [r for r in made_up_fills(5, patients=40) if r[2] <= data_end]
    lengths = defaultdict(list)
    for _, product, number, start, end, _ in walk(rows)[1]:
        if number == 1:
            lengths[product].append(((min(end, data_end) - start).days + 1, end + 60 * DAY < data_end))
    expected = {}
    for product, all_lengths in lengths.items():
        left = 1.0
        for day in sorted({n for n, stopped in all_lengths if stopped}):
            at_risk = sum(n >= day for n, _ in all_lengths)
            stopped = sum(n == day and s for n, s in all_lengths)
            left *= 1 - stopped / at_risk
            expected[product, day] = (at_risk, stopped, pytest.approx(left, abs=1e-12))
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = outcomes.persistence_curve(days, claims_until(spark, data_end), CFG).collect()
    assert {(r.product_group, r.day_no): tuple(r)[2:] for r in got} == expected


def test_adherence_is_compared_within_strata(spark):
    starts = [(1, "A", D(2018, 1, 1)), (2, "A", D(2018, 5, 1)), (3, "B", D(2018, 2, 1)), (4, "B", D(2019, 2, 1)),
              (5, "A", D(2018, 3, 1)), (6, "B", D(2018, 3, 1)), (7, "C", D(2018, 3, 1)), (1, "B", D(2018, 7, 1)),
              (8, "A", None)]
    covered = {(1, "A"): 73, (2, "A"): 146, (3, "B"): 219, (4, "B"): 365, (5, "A"): 292, (6, "B"): 0,
               (7, "C"): 10, (1, "B"): 73}
    journey = spark.createDataFrame(starts, "patient_id long, product_group string, first_fill_date date")
    days = spark.createDataFrame(
        [(p, g, d, d + (covered[p, g] - 1) * DAY) for p, g, d in starts if covered.get((p, g))],
        "patient_id long, product_group string, cov_start date, cov_end date")
    people = spark.createDataFrame(
        [(1, "F", 1951), (1, "F", 1951), (2, "F", 1959), (3, "F", 1950), (4, "F", 1950), (7, "M", None), (None, "F", 1950)],
        "patient_id long, gender_cd string, birth_year int")
    got = outcomes.matched_adherence_comparison(journey, days, people, CFG).collect()
    # 2018: women of the fifties (two rows each) and patients without a record (one row each).
    assert [tuple(r) for r in got] == [
        ("A", "B", 3, 3, pytest.approx((4 * 0.3 + 2 * 0.8) / 6), pytest.approx((4 * 0.4 + 2 * 0.0) / 6))]


def test_starts_with_reversed_fills_alone_are_not_covered(spark):
    journey = spark.createDataFrame([(1, "A", D(2018, 1, 1)), (2, "A", D(2018, 1, 1))],
                                    "patient_id long, product_group string, first_fill_date date")
    days = therapy.coverage_days(fills_df(spark, [(1, "A", D(2018, 1, 1), "1", 30)]), CFG)
    got = therapy.adherence_pdc(journey, days, CFG).collect()
    assert {r.patient_id: (r.covered_days, r.adherent) for r in got} == {1: (30, False), 2: (0, False)}


def test_rejected_starts_are_followed_to_the_first_fill(spark):
    rows = [(1, "A", 10, "RJ", D(2018, 1, 1), "Y", None, None), (1, "B", 10, "PD", D(2018, 2, 1), "N", D(2018, 2, 1), "Y"),
            (2, "A", 10, "RJ", D(2018, 1, 1), "Y", D(2018, 1, 11), "Y"), (3, "A", 10, "RJ", D(2018, 1, 1), "Y", None, None),
            (4, "A", 99, "RJ", D(2018, 1, 1), "Y", None, None), (5, "A", None, "PD", D(2018, 1, 1), "Y", D(2018, 1, 1), "Y"),
            (6, "A", 11, "RJ", D(2018, 1, 1), "Y", D(2018, 1, 6), "Y"), (6, "C", 11, "RJ", D(2018, 1, 2), "N", None, None)]
    journey = spark.createDataFrame(
        rows, "patient_id long, product_group string, first_rx_prim_plan_key long, first_rx_status string, "
              "first_rx_date date, new_to_class_rx_flag string, first_fill_date date, new_to_class_fill_flag string")
    plans = spark.createDataFrame([(10, "P"), (11, "P"), (11, "P")], "plan_key long, pbm_nm string")
    got = outcomes.rejected_start_outcomes(journey, plans, CFG).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == {
        ("A", "P", "B"): (1, 0.25, 31.0), ("A", "P", "A"): (2, 0.5, 7.5), ("A", "P", None): (1, 0.25, None),
        ("A", None, None): (1, 1.0, None)}


def test_running_totals_over_ranges(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([1, 1, 1, 5, 9])) for i in rng.sample(range(3000), 900)]
    got = with_total_before(spark.createDataFrame(rows, "id long, n long"), "n", [F.desc("n"), F.asc("id")], "before")
    before, expected = 0, {}
    for i, n in sorted(rows, key=lambda r: (-r[1], r[0])):
        expected[i] = before
        before += n
    assert {r.id: r.before for r in got.collect()} == expected


def test_prescribers_are_graded_by_volume(spark):
    rng = random.Random(6)
    rows = [(p, g, day, key, s, rng.choice([None, 1, 1, 1, 2, 2, *range(3, 30)]))
            for p, g, day, key, s in made_up_fills(6, patients=30)]
    fills = spark.createDataFrame(rows, "patient_id long, product_group string, svc_dt date, claim_key string, "
                                        "s int, provider_id long")
    groups = defaultdict(list)
    for row in rows:
        groups[row[5]].append(row)
    first = {}
    for row in sorted(rows, key=lambda r: (r[2], r[3])):
        first.setdefault(row[:2], row[5])
    del groups[None]
    total, before, expected = sum(map(len, groups.values())), 0, {}
    for provider, own in sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])):
        expected[provider] = (len(own), len({r[0] for r in own}), list(first.values()).count(provider),
                              10 - 10 * before // total)
        before += len(own)
    assert {r.provider_id: tuple(r)[1:] for r in prescriber_deciles(fills, CFG).collect()} == expected
    assert prescriber_deciles(fills.limit(0), CFG).count() == 0


def test_influence_solves_its_equations(spark):
    """Made-up fills; prescriber 99 sees one patient only and hands nobody over."""
    rng = random.Random(5)
    rows = [(p % 12, g, day, key, s, rng.choice([None, 1, 1, 1, 2, *range(3, 12)]))
            for p, g, day, key, s in made_up_fills(5, patients=30)]
    rows += [(50, "A", D(2019, 1, 1), "1", 30, 99), (50, "B", D(2019, 1, 1), "2", 30, 99),
             (51, "A", D(2019, 1, 1), "10", 30, 98), (51, "A", D(2019, 1, 1), "9", 30, 97)]
    schema = "patient_id long, product_group string, svc_dt date, claim_key string, s int, provider_id long"
    own = sorted((r for r in rows if r[0] and r[5]), key=lambda r: (r[0], r[2], r[3]))
    people = sorted({r[5] for r in own})
    moves = np.zeros((len(people), len(people)))
    for a, b in zip(own, own[1:]):
        if a[0] == b[0] and a[5] != b[5]:
            moves[people.index(a[5]), people.index(b[5])] += 1
    given = moves.sum(axis=1)
    share = np.where(given[:, None] > 0, moves / np.maximum(given, 1)[:, None], 1 / len(people))
    exact = np.linalg.solve(np.eye(len(people)) - 0.85 * share.T, np.full(len(people), 0.15 / len(people)))
    fills = spark.createDataFrame(rows, schema)
    got = {r.provider_id: r for r in prescriber_influence(fills).collect()}
    assert sorted(got) == people and moves[people.index(98), people.index(97)] == 1
    for i, provider in enumerate(people):
        assert (got[provider].handed_over, got[provider].taken_over) == (given[i], moves[:, i].sum())
        assert got[provider].influence == pytest.approx(exact[i], rel=0.01)
    assert prescriber_influence(fills.limit(0)).count() == 0


def test_tie_counts_equal_the_rows_that_joins_make(spark):
    cfg = JourneyConfig(basket=("ALPHA", "BETA"))
    day = D(2018, 3, 1)
    claims = [(1, 1, "N1", day, "PD", "Y", None, None, None)] * 3 + [
        (1, 1, "NX", day, "PD", "Y", None, None, None), (1, 1, "N3", day, "PD", "Y", None, None, None),
        (2, 2, "N1", day, "RJ", "Y", None, None, None), (3, 2, "N1", day + DAY, "PD", "Y", None, None, None),
        (3, 2, "N1", day + DAY, "PD", "Y", None, None, None), (4, None, "N1", day, "PD", "Y", None, None, None),
        (5, 3, "N1", None, "PD", "Y", None, None, None), (6, 4, "N3", day, "RJ", "N", None, None, None)]
    src = sources(spark, claims)
    got = {r.step: (r.row_count, r.extra_rows) for r in quality.ties_step_counts(src, cfg).collect()}
    # Patient 1: five claims with one key, shared by two products.
    assert got == {"1A": (6, 0), "1B": (12, 8), "2A": (5, 0), "2B": (12, 9), "3A": (5, 0), "3B": (12, 9),
                   "4A": (6, 0), "4B": (5, 0), "4C": (5, 0), "5": (2 * 5 ** 3 * 2 ** 3 + 1 * 2 * 2 + 1, 2001)}
    assert got["5"][0] == journey_all_ties(src, cfg).count()
    none = quality.ties_step_counts(sources(spark, []), cfg).collect()
    assert len(none) == 10 and all((r.row_count, r.extra_rows) == (0, 0) for r in none)
