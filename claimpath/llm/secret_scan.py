"""Secrets in texts: fixed patterns, and strings that look random to character Markov models.

Two models hold how often one character follows another, in random strings and
in ordinary identifiers.  A long string is taken for a secret when the random
model explains it far better: the sum of its log-likelihood ratios over all
neighbouring characters is above a limit.

Everything is one projection over the texts, without a shuffle.  The spans of a
text are put together one by one, so a text that holds many thousands of secrets
takes time with the square of their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed patterns, in the order in which spans with the same start are listed.
ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")

# Characters of identifiers and encoded bytes, from '+' to 'z' in ASCII.
_LOW, _WIDTH = 43, 80
_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"

# How many sightings of a character its followers' general frequency weighs as much as.
PRIOR = 20.0

SPAN = "struct<start: int, kind: int, end: int, text: string>"


@dataclass(frozen=True)
class SecretConfig:
    """When a string that fits no pattern is a secret.

    It has ``shortest`` characters or more, a letter and a digit among them, and
    is more than ``exp(margin)`` times likelier under the random model.
    ``shortest_value`` is the least length of a value assigned to a secret's name.
    """

    shortest: int = 20
    margin: float = 12.0
    shortest_value: int = 8


def labelled_strings(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Samples ``string, random`` to learn from, made from the texts of ``docs``.

    Ordinary identifiers are the long words of the texts that consist of letter
    groups, each with up to four digits after it.  Random strings are the digests
    of those words, written in hexadecimal and in base 64.
    """
    ordinary = r"^[A-Za-z]+[0-9]{0,4}([_/-][A-Za-z]+[0-9]{0,4})*$"
    words = (docs.select(F.explode(F.regexp_extract_all("text", F.lit(_STRING % shortest), F.lit(0)))
                         .alias("word"))
             .where(F.col("word").rlike(ordinary)))
    digest = F.sha2("word", 256)
    return words.select(F.inline(F.array(
        F.struct(F.col("word").alias("string"), F.lit(False).alias("random")),
        F.struct(digest.alias("string"), F.lit(True).alias("random")),
        F.struct(F.base64(F.unhex(digest)).alias("string"), F.lit(True).alias("random")))))


def fit(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of every character pair, random against ordinary.

    All samples ``string, random`` are counted; the counts, at most one row for a
    pair and label, are combined before the shuffle.  Characters outside the
    alphabet are skipped.  Rare pairs lean on how common their second character
    is, so a label without samples makes every follower equally likely.
    """
    at = F.explode(F.sequence(F.lit(1), F.length("string") - 1))
    pairs = (samples.where(F.length("string") > 1).select("string", "random", at.alias("at"))
             .groupBy("random", F.substring("string", F.col("at"), F.lit(2)).alias("pair"))
             .agg(F.count(F.lit(1)).alias("n")).where("random is not null"))
    counts = {True: np.zeros((_WIDTH, _WIDTH)), False: np.zeros((_WIDTH, _WIDTH))}
    for row in pairs.collect():
        first, second = (ord(c) - _LOW for c in row.pair)
        if 0 <= first < _WIDTH and 0 <= second < _WIDTH:
            counts[row.random][first, second] += row.n

    def log_likelihood(n: np.ndarray) -> np.ndarray:
        single = (n.sum(axis=0) + 1) / (n.sum() + _WIDTH)
        return np.log((n + PRIOR * single) / (n.sum(axis=1, keepdims=True) + PRIOR))

    return (log_likelihood(counts[True]) - log_likelihood(counts[False])).ravel().tolist()


def likelihood_ratio(string: Column, ratios: list[float]) -> Column:
    """The logarithm of how much likelier the random model makes ``string``."""
    # A constant that Catalyst folds once, in place of thousands of literals.
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")

    def code(at: Column) -> Column:
        return F.ascii(F.substring(string, at, F.lit(1))) - _LOW

    return F.aggregate(
        F.sequence(F.lit(1), F.length(string) - 1), F.lit(0.0),
        lambda total, at: total + F.element_at(table, code(at) * _WIDTH + code(at + 1) + 1))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost, non-overlapping matches as spans in code points, end exclusive.

    A match's place follows from the lengths of all matches and of the text
    between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.filter(F.arrays_zip(F.split(text, pattern).alias("before"), found.alias("text")),
                     lambda s: s["text"].isNotNull())

    def step(state: Column, s: Column) -> Column:
        start = state["at"] + F.length(s["before"])
        end = start + F.length(s["text"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
            s["text"].alias("text")))).alias("spans"))

    nothing = F.array().cast(f"array<{SPAN}>")
    placed = F.aggregate(steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step,
                         lambda state: state["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(nothing)


def secret_spans(docs: DataFrame, ratios: list[float], cfg: SecretConfig = SecretConfig()) -> DataFrame:
    """``doc_id, spans``: the secrets of every text, by start, then kind.

    A span is ``start, end, kind, text``, its place counted in code points and its
    kind one of ``KINDS``.  Strings that only the models find are left out where
    they overlap a pattern's match.  Null and empty texts have no spans, and
    repeated rows are answered each on its own.
    """
    text = F.coalesce("text", F.lit(""))
    assigned = F.filter(_spans(text, ASSIGNED, "assign"), lambda s: F.length(
        F.regexp_extract(s["text"], ASSIGNED, 2)) >= cfg.shortest_value)
    found = docs.select(
        "doc_id", F.concat(assigned, _spans(text, ACCESS_KEY, "access"), _spans(text, HEX_RUN, "hex"))
        .alias("fixed"), _spans(text, _STRING % cfg.shortest, "random").alias("strings"))

    def added(s: Column) -> Column:
        free = ~F.exists("fixed", lambda f: (f["start"] < s["end"]) & (s["start"] < f["end"]))
        return (s["text"].rlike("[0-9]") & s["text"].rlike("[A-Za-z]") & free
                & (likelihood_ratio(s["text"], ratios) > cfg.margin))

    spans = F.sort_array(F.concat("fixed", F.filter("strings", added)))
    return found.select("doc_id", F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"),
        F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1).alias("kind"),
        s["text"].alias("text"))).alias("spans"))
