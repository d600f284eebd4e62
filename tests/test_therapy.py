"""Carried-over coverage against a plain sequential walk over the fills."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pandas as pd

from claimpath.config import JourneyConfig
from claimpath.operators import therapy

CFG = JourneyConfig(basket=("A", "B", "C"))
D0 = dt.date(2018, 1, 1)


def made_up_fills(seed: int = 7, patients: int = 12):
    """Random fills, with same-day fills, long gaps and a dominant patient."""
    rnd = random.Random(seed)
    rows = []
    for p in range(patients):
        n = 120 if p == 0 else rnd.randint(1, 12)
        for _ in range(n):
            rows.append((p, rnd.choice("ABC"), D0 + dt.timedelta(days=rnd.randint(0, 700)),
                         str(rnd.randint(1, 10**rnd.randint(1, 6))), rnd.choice([1, 7, 30, 30, 90])))
    return sorted(set(rows))


def walk(rows):
    """Sequential walk: coverage spans and episodes per patient and product."""
    groups = defaultdict(list)
    for p, prod, day, key, s in rows:
        groups[(p, prod)].append((day, key, s))
    spans, episodes = [], []
    for (p, prod), fills in groups.items():
        fills.sort(key=lambda f: (f[0], f[1]))
        end, ep = None, 0
        for day, key, s in fills:
            if end is None or (day - end).days - 1 > 60:
                ep += 1
                episodes.append([p, prod, ep, day, None, 0])
            start = day if end is None else max(day, end + dt.timedelta(days=1))
            end = start + dt.timedelta(days=s - 1)
            spans.append((p, prod, start, end))
            episodes[-1][4] = end
            episodes[-1][5] += 1
    return spans, episodes


def fills_df(spark, rows):
    return spark.createDataFrame(rows, "patient_id long, product_group string, svc_dt date, "
                                       "claim_key string, s int")


def test_episodes_match_sequential_walk(spark):
    rows = made_up_fills()
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = sorted(tuple(r) for r in therapy.therapy_episodes(days, CFG).collect())
    _, episodes = walk(rows)
    assert got == sorted(tuple(e) for e in episodes)


def test_coverage_spans_match(spark):
    rows = made_up_fills(seed=11)
    days = therapy.coverage_days(fills_df(spark, rows), CFG).toPandas()
    spans, _ = walk(rows)
    covered = defaultdict(set)
    for p, prod, a, b in spans:
        covered[(p, prod)].update(pd.date_range(a, b).date)
    got = defaultdict(set)
    for r in days.itertuples():
        got[(r.patient_id, r.product_group)].update(pd.date_range(r.cov_start, r.cov_end).date)
    assert got == covered
    assert days.groupby(["patient_id", "product_group"]).fills.sum().sum() == len(rows)


def test_refill_gaps_match(spark):
    rows = made_up_fills(seed=3)
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = {(r.product_group, r.bucket): r.pairs
           for r in therapy.refill_gap_distribution(days, CFG).collect()}
    groups = defaultdict(list)
    for p, prod, day, key, s in rows:
        groups[(p, prod)].append((day, key, s))
    want = defaultdict(int)
    for (p, prod), fills in groups.items():
        fills.sort(key=lambda f: (f[0], f[1]))
        for (d0, _, s0), (d1, _, _) in zip(fills, fills[1:]):
            gap = (d1 - d0).days - s0
            b = "<0" if gap < 0 else "0-7" if gap <= 7 else "8-30" if gap <= 30 \
                else "31-60" if gap <= 60 else ">60"
            want[(prod, b)] += 1
    assert got == dict(want)


def test_concomitant_use_takes_any_number_of_products(spark):
    days = therapy.coverage_days(fills_df(spark, made_up_fills(seed=5, patients=20)), CFG)
    expected = sorted(therapy.concomitant_use(days, CFG.basket, CFG).collect())
    many = [*CFG.basket, *(f"A{i:03d}" for i in range(130))]
    assert sorted(therapy.concomitant_use(days, many, CFG).collect()) == expected
    assert therapy.concomitant_use(days, CFG.basket[:1], CFG).count() == 0


def test_concomitant_use_matches(spark):
    rows = made_up_fills(seed=5, patients=20)
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    got = {(r.product_a, r.product_b): r.patients
           for r in therapy.concomitant_use(days, CFG.basket, CFG).collect()}
    spans, _ = walk(rows)
    covered = defaultdict(set)
    for p, prod, a, b in spans:
        covered[(p, prod)].update(pd.date_range(a, b).date)
    want = defaultdict(set)
    for pa in ("A", "B", "C"):
        for pb in ("A", "B", "C"):
            if pa < pb:
                for p in {k[0] for k in covered}:
                    if len(covered[(p, pa)] & covered[(p, pb)]) >= 30:
                        want[(pa, pb)].add(p)
    assert got == {k: len(v) for k, v in want.items()}


def test_adherence_pdc_matches(spark):
    rows = made_up_fills(seed=9)
    days = therapy.coverage_days(fills_df(spark, rows), CFG)
    firsts = {}
    for p, prod, day, _, _ in rows:
        firsts[(p, prod)] = min(firsts.get((p, prod), day), day)
    journey = spark.createDataFrame([(p, prod, d) for (p, prod), d in firsts.items()],
                                    "patient_id long, product_group string, first_fill_date date")
    got = {(r.patient_id, r.product_group): r.covered_days
           for r in therapy.adherence_pdc(journey, days, CFG).collect()}
    spans, _ = walk(rows)
    covered = defaultdict(set)
    for p, prod, a, b in spans:
        covered[(p, prod)].update(pd.date_range(a, b).date)
    for key, first in firsts.items():
        window = set(pd.date_range(first, first + dt.timedelta(days=364)).date)
        assert got[key] == len(covered[key] & window)
