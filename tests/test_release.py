"""Releases for outsiders and the cost curve, on made-up journeys and patients."""

import hashlib
import hmac
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from claimpath.config import JourneyConfig
from claimpath.operators.costs import abandonment_cost_curve
from claimpath.operators.release import COPIED, journey_release, write_release
from tests.fixture import D

CFG = JourneyConfig(basket=("A", "B"))
SECRET = b"made up for the test" * 4


def made_up(seed, people=420):
    rng = random.Random(seed)
    journeys, patients = [], {}
    for p in range(people):
        for product in rng.choice(["A", "B", "AB"]):
            journeys.append((p, product, D(rng.choice([2016, 2017, 2017, 2018]), rng.randrange(1, 13), 5),
                             3, None, None, "Y", "N", None))
        if rng.random() < 0.9:
            patients[p] = (rng.choice(["F", "M", "F", "M", "U", None]), rng.choice([1951, 1958, 1964, 1983, None]),
                           rng.choice(["PA", "PA", "PA", "NY", "OH", None]))
    journeys += [(9000, "A", D(2011, 1, 5), 3, None, None, "Y", "N", None)]
    return journeys, patients


def tables(spark, journeys, patients):
    flags = ", ".join(f"{c} {'int' if c.startswith('days') else 'string'}" for c in COPIED)
    return (spark.createDataFrame(journeys, f"patient_id long, product_group string, first_rx_date date, {flags}"),
            spark.createDataFrame([(p, *t) for p, t in patients.items() for _ in range(1 + p % 2)],
                                  "patient_id long, gender_cd string, birth_year int, state_cd string"))


def test_traits_are_given_up_until_enough_patients_share_them(spark, scratch):
    journeys, patients = made_up(1)
    starts = {}
    for p, _, day, *_ in journeys:
        starts[p] = min(day, starts.get(p, day))

    def traits(p):
        gender, year, state = patients.get(p, (None, None, None))
        return starts[p].year, gender, None if year is None else year // 10 * 10, state

    left, published = {p: traits(p) for p in starts}, {}
    for keep in (4, 3, 2, 1):
        cut = {p: (*t[:keep], *[None] * (4 - keep)) for p, t in left.items()}
        sizes = Counter(cut.values())
        published |= {p: t for p, t in cut.items() if sizes[t] >= 11}
        left = {p: t for p, t in left.items() if p not in published}
    assert left and len({sum(x is None for x in t) for t in published.values()}) > 2
    token = {p: hmac.new(SECRET, str(p).encode(), hashlib.sha256).hexdigest() for p in starts}
    expected = sorted(((token[p], product, published[p][0], (day - starts[p]).days, *rest, *published[p][1:])
                       for p, product, day, *rest in journeys if p in published), key=str)
    release = journey_release(*tables(spark, journeys, patients), CFG, SECRET)
    stored = write_release(spark, release, f"{scratch}/release")
    assert sorted((tuple(r) for r in stored.collect()), key=str) == expected
    assert "made up" not in release._jdf.queryExecution().toString()
    with pytest.raises(ValueError, match="under 500 patients"):
        write_release(spark, release, f"{scratch}/rare", 500)


def isotonic(counts):
    """The curve from its definition: the greatest, over starts, of the least mean up to any end."""
    n, a = np.array([c[1] for c in counts], float), np.array([c[2] for c in counts], float)
    return [max(min(a[j:k + 1].sum() / n[j:k + 1].sum() for k in range(i, len(n))) for j in range(i + 1))
            for i in range(len(n))]


def test_cost_curve_is_the_isotonic_regression(spark):
    rng = random.Random(3)
    rows = [(rng.choice("AB"), rng.choice([1, 1, -1]) * round(rng.expovariate(0.02), 1), rng.choice([None, 0, 10, 30, 31, 80]))
            for _ in range(900)]
    rows += [("A", None, 3), ("A", float("nan"), 3), ("A", -0.0, 3), ("A", 0.0, None), ("C", 5.0, None)]
    rows = [(p, c, d if c is None or rng.random() > abs(c) / 150 else None) for p, c, d in rows]
    journey = spark.createDataFrame(rows, "product_group string, first_appr_prim_copay double, days_appr_to_fill int")
    counts = defaultdict(lambda: [0, 0])
    for product, cost, days in rows:
        if cost is not None and cost == cost:
            counts[product, abs(cost)][0] += 1
            counts[product, abs(cost)][1] += days is None or days > 30
    got = {tuple(r)[:2]: r for r in abandonment_cost_curve(journey, CFG).collect()}
    assert set(got) == set(counts)
    for product in "ABC":
        own = sorted((c, *counts[p, c]) for p, c in counts if p == product)
        assert [tuple(got[product, c])[2:4] for c, _, _ in own] == [(n, a) for _, n, a in own]
        assert [got[product, c].fitted_rate for c, _, _ in own] == pytest.approx(isotonic(own))
    assert abandonment_cost_curve(journey.limit(0), CFG).count() == 0
