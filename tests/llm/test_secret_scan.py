"""Secret scans against Python's own regular expressions, and the models on unseen strings.

All credentials and texts here are made up for the tests.
"""

import base64
import random
import re

import pytest

from claimpath.llm.secret_scan import SecretConfig, fit, labelled_strings, likelihood_ratio, secret_spans
from pyspark.sql import functions as F

NAMED = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
HEX = "0123456789abcdef" * 3
SYLLABLES = ["con", "fig", "ura", "tion", "man", "age", "ment", "inter", "nal", "set", "ting", "over", "view",
             "trans", "form", "time", "out", "user", "count", "re", "spon", "sib", "ili", "ties", "for", "ward"]


def identifiers(count, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices(SYLLABLES, k=4)) for _ in range(2 * count)]
    return [f"{a}_{b.capitalize()}{rng.choice(['', rng.randrange(99)])}"
            for a, b in zip(words[::2], words[1::2], strict=True)]


def plain_spans(text):
    text = text or ""
    found = [(m.start(), m.end(), "assign") for m in NAMED.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return found + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def strings(count, seed):
    rng = random.Random(seed)
    return [base64.b64encode(rng.randbytes(24)).decode() for _ in range(count)]


@pytest.fixture(scope="module")
def ratios(spark):
    texts = [(i, " ".join(identifiers(30, i))) for i in range(20)]
    return fit(labelled_strings(spark.createDataFrame(texts, "doc_id long, text string")))


def test_patterns_match_as_in_a_plain_search(spark, ratios):
    texts = [None, "", " ", "é😀 token = 'abcdefgh' é password:\"short\" SECRET=x.y-z+1/2=",
             "secret=token:abcdefgh1 api_key = apikey=12345678 ſecret=12345678",
             f"AKIA{'Q7' * 8} AKIAQ xAKIAAKIA{'Z' * 12} {HEX} g{HEX}g {HEX[:31]} token={HEX}",
             f"passwd: {HEX}\n" * 400, "token=" * 50, "passwordpassword = abcdefghi"]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "y"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted((r.doc_id is None, r.doc_id or 0, [(s.start, s.end, s.kind) for s in r.spans if s.kind != "random"])
                 for r in secret_spans(docs, ratios).collect())
    order = ("assign", "access", "hex")
    assert got == sorted((i is None, i or 0, sorted(plain_spans(t), key=lambda s: (s[0], order.index(s[2]))))
                         for i, t, _ in rows)


def test_models_tell_unseen_random_strings_from_identifiers(spark, ratios):
    secrets, names = strings(200, 99), identifiers(200, 99)
    rows = spark.createDataFrame([(s,) for s in secrets + names], "s string") \
        .select("s", likelihood_ratio(F.col("s"), ratios).alias("ratio")).collect()
    right = [(r.ratio > SecretConfig.margin) == (r.s in secrets) for r in rows]
    assert sum(right) >= 0.99 * len(right)


def test_random_strings_are_added_beside_pattern_matches(spark, ratios):
    loose, named = (s.replace("/", "a").replace("+", "b") + "7x" for s in strings(2, 5))
    text = f"see {loose} and token={named} in configuration_manager_settings2"
    spans = secret_spans(spark.createDataFrame([(1, text)], "doc_id long, text string"), ratios).first().spans
    assert [(s.kind, s.text) for s in spans] == [("random", loose), ("assign", f"token={named}")]
    assert all(text[s.start:s.end] == s.text for s in spans)


def test_no_rows_and_no_samples(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert secret_spans(none, fit(labelled_strings(none))).count() == 0
    one = spark.createDataFrame([(1, f"{HEX} {strings(1, 3)[0]}x1")], "doc_id long, text string")
    assert [s.kind for s in secret_spans(one, fit(labelled_strings(none))).first().spans] == ["hex"]
