"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, chats and pages here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimpath.llm import quality, webpages
from claimpath.llm.chat import read_back, training_examples
from claimpath.llm.decontamination import contaminated
from claimpath.llm.language import dictionaries, identified
from claimpath.llm.neighbours import NeighbourConfig, _compared, _in_cells, nearest_neighbours
from claimpath.llm.packing import default_ranks_file, packing_runs, placed, token_pieces
from claimpath.llm.passages import without_repeats
from claimpath.llm.substrings import without_repeated_strings
from claimpath.llm.suffixes import repeats_before, suffix_array

DOCS = "doc_id long, text string, length string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_documents():
    rng = random.Random(8)
    words = [f"w{i}é" for i in range(300)]
    passage = " ".join(rng.choice(words) for _ in range(40))
    rows = [(i, f"{' '.join(rng.choices(words, k=30))}\n{passage[rng.randrange(60):]} "
                f"{' '.join(rng.choices(words, k=20))}", "x") for i in range(12)]
    texts = [None, "", " \t ", "a", passage, passage, "same " * 3000, "same " * 40, " x" * 30,
             "<|endoftext|> </s>", passage.upper()]
    rows += [(20 + i, t, None) for i, t in enumerate(texts)]
    return rows + [(3, rows[3][1], "x"), (None, passage, "x"), (None, None, "x")]


def test_packing_holds_every_token_once(spark):
    rows = odd_documents()
    pieces = placed(token_pieces(spark.createDataFrame(rows, DOCS), capacity=64), 64).collect()
    tokenizer = Tokenizer.from_file(default_ranks_file().replace(".tiktoken", ".json"))
    expected = sorted((i is None, i or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [0])
                      for i, t, _ in rows)
    whole = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.piece)):
        whole.setdefault((p.doc_id is None, p.doc_id or 0), []).extend(
            np.frombuffer(p.ids, "<u4").tolist())
    single = [k for k in whole if k not in ((False, 3), (True, 0))]
    assert {k: whole[k] for k in single} == {(a, b): ids for a, b, ids in expected if (a, b) in single}
    assert sum(map(len, whole.values())) == sum(len(ids) for _, _, ids in expected)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and p.length == len(p.ids) // 4
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64


def test_packing_takes_very_long_white_space(spark):
    rows = [(i, f"x{space * 1_050_000}y<|endoftext|>", None) for i, space in enumerate(" \t\n")]
    pieces = token_pieces(spark.createDataFrame(rows, DOCS)).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(default_ranks_file().replace(".tiktoken", ".json"))
    for i, text, _ in rows:
        ids = np.frombuffer(b"".join(p.ids for p in pieces if p.doc_id == i), "<u4")
        assert np.array_equal(ids, tokenizer.encode(text, add_special_tokens=False).ids + [0])


@pytest.mark.parametrize("seed", range(5))
def test_packing_runs_are_close_to_the_bound(seed):
    lengths = np.minimum(np.random.default_rng(seed).geometric(1 / 500, 20_000), 2048)
    histogram = np.bincount(lengths, minlength=2049)
    runs = packing_runs(histogram, 2048)
    assert (np.bincount(runs[:, 0], runs[:, 1], 2049) == histogram).all()
    assert (runs[:, 2] + runs[:, 1]).max() <= 1.001 * -(-lengths.sum() // 2048) + 1


def test_languages_are_told_apart_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    content = dictionaries(docs.where("doc_id % 5 <> 0"))
    found = identified(docs.where("doc_id % 5 = 0"), content).toPandas()
    assert (found.lang == found.lang_pred).mean() > 0.95
    assert found.accepted.mean() > 0.98
    odd = {r.doc_id: r for r in identified(spark.createDataFrame(odd_documents(), DOCS), content).collect()}
    assert [odd[i].lang_pred for i in (20, 21, 22)] == ["und"] * 3 and not odd[20].accepted
    assert identified(spark.createDataFrame([], DOCS), content).count() == 0


def test_every_drawn_text_is_in_the_dictionary(spark):
    texts = [f"{chr(97 + i % 26)}{i} starts here {'and goes on ' * 300}" for i in range(300)]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    content = dictionaries(rows)["en"]
    assert 90_000 < len(content) <= 100_000
    assert all(t[:20].encode() in content for t in texts)


def test_random_letters_have_no_language(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    rng = random.Random(6)
    # Made up for the test: words of random letters.
    junk = [(i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9)))
                         for _ in range(300 if i % 2 else 3000)), None) for i in range(60)]
    clean = [(100, "The weather was good and they went to the house by the river.", None),
             (101, "Das Wetter war gut und sie gingen zu dem Haus an dem Fluss.", None)]
    found = identified(spark.createDataFrame(junk + clean, DOCS), dictionaries(docs)).collect()
    assert {r.doc_id for r in found if r.accepted} == {100, 101}


def test_benchmark_items_are_found_by_containment(spark):
    rows = odd_documents()
    passage = rows[16][1]
    items = [(1, passage), (1, passage), (2, "not in any of the documents at all"), (3, None), (4, "a"),
             (6, " ".join(passage.split()[7:10]).upper()), (7, " "), (8, "same  same"), (9, "w1é nowhere"),
             (5, " ".join(passage.split()[5:25]) + " but then ends another way")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text, size):
        w = (text or "").lower().split()
        return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}

    expected = set()
    for i, item in items:
        size = min(len((item or "").split()), 5)
        own = shingles(item, size) if size else set()
        expected |= {(d, i) for d, t, _ in rows
                     if d is not None and own and len(own & shingles(t, size)) >= 0.75 * len(own)}
    assert {4, 6, 8} <= {i for _, i in expected}
    found = contaminated(spark.createDataFrame(rows, DOCS), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.doc_id is not None} == expected and expected
    long = contaminated(spark.createDataFrame(rows, DOCS), benchmark, shortest=5).collect()
    assert {(r.doc_id, r.item_id) for r in long if r.doc_id is not None} == {
        (d, i) for d, i in expected if i not in (4, 6, 8)}
    assert contaminated(spark.createDataFrame([], DOCS), benchmark).count() == 0


def test_neighbours_reach_recall_and_skip_unsound_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 24)).astype(np.float32)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [None, [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24]
    rows += [(5000 + i, v) for i, v in enumerate(bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 100 = 0"),
                               NeighbourConfig(cell=64, part=500)).toPandas()
    hits, exact = 0, vectors.astype(float)
    for query in range(0, 3000, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        own = found[found.query_id == query].sort_values("rank")
        hits += len(set(best) & set(own.vec_id))
        assert np.array_equal(own.score, distance[own.vec_id])
    assert hits >= 0.9 * 300 and len(found) == 300
    few = spark.createDataFrame(rows[:4], table.schema)
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 3


def test_neighbours_never_send_vectors_to_every_executor(spark):
    vectors = spark.range(300).select(F.array("id").alias("ids"), F.array(
        F.lit(1.0).cast("float"), F.col("id").cast("float")).alias("vector"))
    # So small a table is below Spark's own limit for a broadcast.
    compared = _compared(*[_in_cells(vectors, 1, 2, 1).limit(50) for _ in range(2)], NeighbourConfig())
    plan = spark._jvm.PythonSQLUtils.explainString(compared._jdf.queryExecution(), "simple")
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan


def test_neighbours_are_found_in_many_small_cells(spark):
    vectors = np.random.default_rng(3).normal(size=(4000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, table.where("vec_id % 40 = 0"), NeighbourConfig(tables=4, cell=16)) \
        .toPandas()
    hits = 0
    for query in range(0, 4000, 40):
        distance = ((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1)
        hits += len(set(np.argsort(distance)[1:11]) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 1000


def test_chats_are_read_back_whole(spark):
    rows = [(1, 0, "system", "be <s> kind"), (1, 1, "user", "hi </s>"), (1, 2, "assistant", "[INST] ok"),
            (1, 3, "user", r"a <\/s> b <\\s>"), (1, 4, "assistant", None), (1, 5, "assistant", r"[\\/INST]"),
            (1, 6, "user", "bye\n"), (2, 0, "user", "alone"), (3, None, None, "?"), (3, 0, "</s>", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = training_examples(table)
    assert examples.where("conv_id = 1").count() == 4
    back = {r.conv_id: r for r in read_back(examples).collect()}
    for conv in (1, 2, 3):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        assert [tuple(t) for t in back[conv].turns] == own
        assert back[conv].loss == "".join(t for r, t in own if r == "assistant")
    assert read_back(training_examples(table.limit(0))).count() == 0


def test_quality_is_told_apart_on_held_out_texts(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").selectExpr("doc_id", "quality as label")
    model = quality.fit(docs, labels.where("doc_id % 3 <> 1"))
    found = quality.scored(docs, model).join(labels.where("doc_id % 3 = 1"), "doc_id").toPandas()
    assert ((found.score >= 0.5) == found.label).mean() > 0.95
    odd = quality.scored(spark.createDataFrame(odd_documents(), DOCS), model).toPandas()
    assert len(odd) == len(odd_documents()) and odd.score.between(0, 1).all()
    blank = quality.fit(docs.limit(0), labels.limit(0))
    assert quality.scored(docs.limit(0), blank).count() == 0
    assert quality.scored(docs.limit(3), blank).toPandas().score.eq(0.5).all()


def test_quality_labels_are_drawn_by_hash(spark):
    labels = spark.range(5000).selectExpr("id as doc_id", "if(id % 7 = 0, null, id % 3) as label", "'x' as text")
    drawn = quality.drawn_labels(labels, 100).collect()
    assert len(drawn) == len({r.doc_id for r in drawn}) == 100
    assert all(r.label == r.doc_id % 3 < 2 and r.doc_id % 7 for r in drawn)
    assert quality.drawn_labels(labels, 9000).count() == labels.where("label < 2").count()


def repeated(rows, size):
    """Marks of the units that a window of an earlier document covers."""
    first = {}
    for doc, own in rows:
        for k in range(len(own) - size + 1 if doc is not None else 0):
            first[own[k:k + size]] = min(doc, first.get(own[k:k + size], doc))
    for doc, own in rows:
        gone = [False] * len(own)
        for k in range(len(own) - size + 1 if doc is not None else 0):
            if first[own[k:k + size]] < doc:
                gone[k:k + size] = [True] * size
        yield doc, own, gone


def test_repeated_passages_match_brute_force(spark):
    rows = odd_documents()
    table = spark.createDataFrame(rows, DOCS)
    for window in (13, 40):
        expected = [(d is None, d or 0, [w for w, g in zip(own, gone) if not g]) for d, own, gone in
                    repeated([(d, tuple(WORD.findall(t or ""))) for d, t, _ in rows], window)]
        found = [(r.doc_id is None, r.doc_id or 0, WORD.findall(r.text))
                 for r in without_repeats(table, window).collect()]
        assert sorted(found) == sorted(expected)
    assert without_repeats(table.limit(0)).count() == 0


def test_repeated_strings_match_brute_force(spark):
    rows = odd_documents()
    table = spark.createDataFrame(rows, DOCS)
    expected = [(d is None, d or 0, bytes(b for b, g in zip(own, gone) if not g)) for d, own, gone in
                repeated([(d, (t or "").encode()) for d, t, _ in rows], 50)]
    found = [(r.doc_id is None, r.doc_id or 0, bytes(r.kept))
             for r in without_repeated_strings(table).collect()]
    assert sorted(found) == sorted(expected)
    assert without_repeated_strings(table.limit(0)).count() == 0


def test_suffix_arrays_are_sorted():
    rng = random.Random(1)
    for _ in range(400):
        text = bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(1, 40)))
        array = suffix_array(np.frombuffer(text, np.uint8))
        assert array.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        marks = repeats_before(np.frombuffer(text, np.uint8), array, 9)
        for a, b in zip(array, array[1:]):
            assert marks[b] == (len(text) - max(a, b) >= 9 and text[a:a + 9] == text[b:b + 9])


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<img src=a>", "", "<noscript><style></style><body>"])
def test_a_head_may_lack_its_closing_tag(start):
    html = f"<html><head>\n<meta charset=utf-8><title>Name</title> <script>x()</script>{start}One.<p>Two."
    assert [n.text for n in webpages.page_nodes(html) if n.text] == ["One.", "Two."]


@pytest.mark.parametrize("html,blocks", [
    ("<p>See <svg><path/></svg>the docs</p>", ["See the docs"]),
    ("<p>One<svg><g><text>axis label</text></g><title>t</title></svg> line</p><p>Two</p>", ["One line", "Two"]),
    ("<p>A <x-tip>custom</x-tip> <nobr>tag</nobr></p>", ["A custom tag"]),
    ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math> holds</p>", ["So x=1 holds"]),
    ("<div>a<svg><foreignObject><div>in</div></foreignObject></svg>b</div>c", ["ab", "c"]),
    ("<div>a<svg><g>in</div><p>after an open part</p>", ["a", "after an open part"]),
    ("<p>k<button><img>press</button>l<br>m</p>", ["kl m"]),
    ("<ul><li>one<li>two <b>bold</b></ul><table><tr><td>x<td>y</table>", ["one", "two bold", "x", "y"])])
def test_lines_are_only_ended_by_blocks(html, blocks):
    assert [n.text for n in webpages.page_nodes(f"<body>{html}") if n.text] == blocks


def test_main_text_leaves_the_rest_of_the_page(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    model = webpages.fit(pages, layouts=600)
    found = {r.page_id: r.text for r in webpages.extracted(pages, model).collect()}
    right = 0
    for page in pages.collect():
        article = re.search(r"<article>(.*?)(</article>|$)", page.html, re.S)[1]
        first = re.search(r"<h1>(.*?)</h1>", article)[1].split()[0]
        right += found[page.page_id].startswith(first) and "example" not in found[page.page_id]
    assert right >= 0.98 * len(found)
    odd = [(1, None, None), (2, "u", ""), (3, "u", "<script>x()</script>"), (4, "u", "<p>One &amp;\n two.")]
    texts = webpages.extracted(spark.createDataFrame(odd, "page_id long, url string, html string"), model)
    assert [r.text for r in texts.orderBy("page_id").collect()] == ["", "", "", "One & two."]
