"""Duplicate classes against a brute-force comparison of all small documents."""

import random
import re

from claimpath.llm.near_duplicates import NearDuplicateConfig, duplicate_classes

SCHEMA = "doc_id long, text string, band string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingles(t) for i, t, _ in rows}
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]) and label[a] < label[b]:
                    label[b], changed = label[a], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def made_up_documents():
    """Texts made up for the test: copies, edited copies, boundary cases and odd rows."""
    rng = random.Random(3)
    base = [[f"w{rng.randrange(900)}" for _ in range(90)] for _ in range(6)]
    texts = [" ".join(b) for b in base]
    for b in base[:3]:
        for _ in range(25):
            copy = list(b)
            for _ in range(rng.randrange(1, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [None, "", " \t\n", "one two", "ONE  two", "one two three", "Été a b c d",
              "été a b c d", "same " * 4000, "same " * 7, texts[0].upper(), "a b c"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k], "clash") for i, k in enumerate(order)]


def test_classes_match_brute_force(spark):
    rows = made_up_documents()
    expected = brute_force(rows)
    for cfg in (NearDuplicateConfig(), NearDuplicateConfig(block_bytes=4000)):
        found = duplicate_classes(spark.createDataFrame(rows, SCHEMA), cfg).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
        assert len(found) == len(rows)


def test_empty_table(spark):
    assert duplicate_classes(spark.createDataFrame([], SCHEMA)).count() == 0
