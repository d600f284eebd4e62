"""Rejections, coverage changes, cohorts and drug sequences against a recount claim by claim (made-up claims)."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from claimpath.config import JourneyConfig
from claimpath.operators.access import plan_coverage_shifts, rejection_episodes
from tests.fixture import D, sources

CFG = JourneyConfig(basket=("ALPHA", "BETA"))
GROUPS = {"N1": "ALPHA", "N2": "ALPHA", "N3": "BETA", "N4": "GAMMA"}
DAY = dt.timedelta(days=1)
RANKS = {"RJ": "1", "RV": "2", "PD": "3"}


def made_up_claims(seed, count=260, span=400):
    rng = random.Random(seed)
    rows = []
    for n in range(count):
        day = rng.choice([None] + [D(2018, 1, 1) + rng.randrange(span) * DAY] * 20)
        row = (50 + n, rng.choice([None, 0, 0, 0, 1, 2, 3, 4, 5, 6]), rng.choice(["N1", "N2", "N3", "N4", "NX"]), day,
               rng.choice(["RJ", "RJ", "RV", "PD", "XX"]), rng.choice(["Y", "N", "Y", None]),
               rng.choice(["75", "69", None]), "70", None)
        rows.append((*row, dt.datetime(2020, 1, 1) + n * DAY))
        if rng.random() < 0.2:      # delivered again, later, as reversed
            rows.append((*row[:4], "RV", *row[5:], dt.datetime(2021, 1, 1) + n * DAY))
    return rows + rows[:12]


def current_claims(rows):
    """Newest version of each claim, where it belongs to the basket, by patient and product in order."""
    newest = {}
    for row in rows:
        if row[0] not in newest or newest[row[0]][-1] < row[-1]:
            newest[row[0]] = row
    return sorted((r for r in newest.values() if GROUPS.get(r[2]) in CFG.basket and r[4] in RANKS and r[5] and r[3]),
                  key=lambda r: (r[3], RANKS[r[4]], {"Y": "1", "N": "2"}[r[5]], str(r[0])))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rejections_are_followed_to_their_end(spark, seed):
    rows = made_up_claims(seed)
    data_end = max(r[3] for r in rows if r[3])
    pairs, first_paid = defaultdict(list), {}
    for row in current_claims(rows):
        if row[1] is not None:
            pairs[row[1], GROUPS[row[2]]].append(row)
            if row[4] == "PD":
                first_paid.setdefault((row[1], GROUPS[row[2]]), row[3])
    expected = set()
    for (patient, product), claims in pairs.items():
        episodes = []
        for i, row in enumerate(claims):
            if row[4] == "RJ":
                last = episodes[-1][-1] if episodes else None
                if last is None or (row[3] - claims[last][3]).days > 60 or any(c[4] == "PD" for c in claims[last:i]):
                    episodes.append([])
                episodes[-1].append(i)
        for episode in episodes:
            start, last = claims[episode[0]][3], claims[episode[-1]]
            until = last[3] + 60 * DAY
            after = [c for c in claims[episode[-1] + 1:] if c[3] <= until]
            paid = [c[3] for c in after if c[4] == "PD"]
            outcome = ("PAID" if paid else "REVERSED" if any(c[4] == "RV" for c in after)
                       else "SWITCHED" if any(p == patient and g != product and start <= d <= until
                                              for (p, g), d in first_paid.items())
                       else "OPEN" if until >= data_end else "GIVEN_UP")
            code = "70" if last[6] == "69" else last[6]
            expected.add((patient, product, start, last[3], len(episode), code, outcome,
                          (min(paid) - start).days if paid else None))
    got = [tuple(r) for r in rejection_episodes(sources(spark, rows), CFG).collect()]
    assert set(got) == expected and len(got) == len(expected)
    assert {r[6] for r in expected} >= {"PAID", "REVERSED", "OPEN"}


@pytest.mark.parametrize("seed", [4, 5])
def test_coverage_shift_is_the_strongest_split(spark, seed):
    rows = made_up_claims(seed)
    src = sources(spark, rows)
    src = src.with_claims(src.claims.withColumn("prim_plan_key", F.expr("nullif(prim_claim_id % 4, 3)")))
    plans = defaultdict(list)
    for row in current_claims(rows):
        if row[0] % 4 != 3:
            plans[row[0] % 4, GROUPS[row[2]]].append((row[3].replace(day=1), row[4] == "RJ"))
    expected = {}
    for pair, claims in plans.items():
        splits = []
        for month in sorted({m for m, _ in claims})[1:]:
            sides = [[r for m, r in claims if m < month], [r for m, r in claims if m >= month]]
            share = sum(r for _, r in claims) / len(claims)
            if 0 < share < 1:
                chi = sum((sum(s) - len(s) * share) ** 2 / (len(s) * share * (1 - share)) for s in sides)
                splits.append((chi, month, *map(len, sides), *(sum(s) / len(s) for s in sides)))
        if splits:
            expected[pair] = max(splits, key=lambda s: (round(s[0], 9), -s[1].toordinal()))
    got = {tuple(r)[:2]: r for r in plan_coverage_shifts(src, CFG).collect()}
    assert set(got) == set(expected)
    for pair, (chi, *rest) in expected.items():
        assert list(got[pair])[2:5] == rest[:3]
        assert list(got[pair])[5:] == pytest.approx([*rest[3:], chi])
