"""Every stage of the corpus pipeline, and the corpus queries, on a small folder of made-up tables."""

import hashlib
import random
import re

import pytest

import corpus_pipeline as pipeline
from claimpath.llm import queries
from tests.llm.test_text_operators import WORD, repeated

LANGS = {"aa": "the and of which under river stone letter winter morning".split(),
         "bb": "und der nicht zwischen strasse fenster wasser abend garten".split()}
COLUMNS = "id string, doc_id long, kept int, text string, lang string, score double, `a b` array<int>, n_chars int"


def prose(rng, lang, words):
    return " ".join(rng.choice(LANGS[lang]) + rng.choice(["", "s", "en", "ly"]) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    texts = [(i, prose(rng, lang, 90), lang) for i in range(40) for lang in [rng.choice(["aa", "bb"])]]
    passage, item = prose(rng, "aa", 30), prose(rng, "bb", 20)
    texts += [(100, texts[3][1], texts[3][2]), (101, f"{texts[4][1]} end", texts[4][2]),
              (102, f"{prose(rng, 'aa', 50)} {passage}", "aa"), (103, f"{passage} {prose(rng, 'aa', 50)}", "aa"),
              (104, f"{prose(rng, 'bb', 30)} {item} {prose(rng, 'bb', 30)}", "bb"), (105, None, None), (106, "", "aa"),
              (107, "12 34 !", None), (108, passage, "aa")]
    rows = [(f"x{i}", i, i % 3, text, lang, 0.25, [i], 5) for i, text, lang in texts]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, "river stones"), (3, None)], "item_id long, text string") \
        .write.parquet(f"{path}/benchmark.parquet")
    return path


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_stages_keep_clean_documents_and_their_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = by_id(docs)
    gone = {"language": {105, 106, 107}, "near duplicates": {100, 101}, "repeated passages": {108},
            "benchmark leaks": {104}}
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and dict(kept.dtypes) == dict(docs.dtypes)
        rows = by_id(kept)
        assert set(by_id(docs)) - set(rows) == gone[name], name
        for doc_id, row in rows.items():
            old = before[doc_id]
            assert (row.id, row.kept, row.score, row.lang, row["a b"]) == (old.id, old.kept, old.score, old.lang, old["a b"])
            assert row.text == old.text or name != "language" and doc_id == 103 and row.n_chars == len(row.text)
        docs = spark.createDataFrame(kept.collect(), kept.schema)
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(rows)


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_query_digests_describe_what_is_left(spark, folder):
    rows = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect())

    def sha(text):
        return hashlib.sha256(text).hexdigest()

    words = {i: (len(own), sum(gone), sha(" ".join(w for w, g in zip(own, gone) if not g).encode()))
             for i, own, gone in repeated([(i, tuple(WORD.findall(t))) for i, t in rows], 13)}
    assert {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeated_passages(spark, folder).collect()} == words
    strings = {i: (len(own), sum(gone), len(re.findall("1+", "".join("01"[g] for g in gone))),
                   sha(bytes(b for b, g in zip(own, gone) if not g)))
               for i, own, gone in repeated([(i, t.encode()) for i, t in rows], 50)}
    assert {r.doc_id: tuple(r)[1:] for r in queries.documents_without_repeated_strings(spark, folder).collect()} == strings
    classes = {r.doc_id: (r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert classes == {i: {100: (3, False), 101: (4, False)}.get(i, (i, True)) for i, _ in rows}
    secrets = queries.document_secrets(spark, folder).collect()
    assert len(secrets) == len(rows) and {r.base_sha256 for r in secrets} == {sha(b"")}
    leaks = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert (104, 1) in leaks and not any(item == 1 and doc != 104 for doc, item in leaks)
    languages = queries.document_languages(spark, folder).collect()
    assert len(languages) == len(rows) and {r.lang_pred for r in languages} == {"aa", "bb", "und"}
