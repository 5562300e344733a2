"""The corpus pipeline on small made-up documents, odd ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from dockyard.llm import near_duplicates

GOOD = ["the", "river", "carries", "cold", "water", "past", "old", "mills", "and", "stone", "bridges", "every", "spring"]
JUNK = ["xx", "zz9", "##", "buy", "!!", "qq", "$$"]
SCHEMA = "doc_id long, text string, lang string, source string, token_ids string, decoded string, score int"


def text(seed: int, n: int, words: list[str] = GOOD) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + str(rng.randrange(40)) * (words is GOOD) for _ in range(n))


def write(spark, folder: str, docs: list[tuple], labels: list[tuple], benchmark: list[tuple]) -> str:
    spark.createDataFrame([(i, t, "en", "web", "old", "own", 1) for i, t in docs], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory):
    question = text(900, 15)
    docs = [(i, text(i, 80)) for i in range(60)] + [(100 + i, text(i, 60, JUNK)) for i in range(60)]
    labels = [(i, int(i < 100), 0) for i, _ in docs]
    near = text(7, 80).split()
    near[40] = "changed"
    docs += [(200, text(3, 80)), (201, text(3, 80).replace(" ", "\n")), (6, " ".join(near)), (202, question + " " + text(8, 90)),
             (203, text(901, 400_000)), (204, None), (205, ""), (None, text(902, 80)), (206, "<|endoftext|> " + text(903, 80))]
    folder = write(spark, str(tmp_path_factory.mktemp("pipeline")), docs, labels, [(1, question), (2, None)])
    return docs, corpus_pipeline.run(spark, folder).collect()


def test_each_stage_removes_its_documents(found):
    docs, rows = found
    kept = {r.doc_id for r in rows}
    assert kept & set(range(100, 160)) == set()  # junk
    assert not kept & {200, 201, 202} and 3 in kept  # exact copies, a benchmark passage
    assert 6 in kept and 7 not in kept  # of near copies the one with the smallest id stays
    assert {*range(60), 203, None, 206} - kept == {7}


def test_rows_stay_whole_and_encoding_is_exact(found):
    docs, rows = found
    texts = {(i, t) for i, t in docs}
    assert all((r.doc_id, r.text) in texts and r.intact for r in rows)
    assert {(r.lang, r.source, r.decoded, r.score) for r in rows} == {("en", "web", "own", 1)}
    assert all(isinstance(r.token_ids, list) and r.token_ids for r in rows if r.text)


def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write(spark, str(tmp_path), [], [], []))
    assert result.count() == 0 and result.columns[-2:] == ["token_ids", "intact"]


def test_near_copies_keep_the_same_document_in_any_order(spark):
    docs = [(i, text(i // 3, 60)) for i in range(30)] + [(None, text(2, 60))]
    for shuffled in (docs, docs[::-1]):
        kept = near_duplicates.drop_near_copies(spark.createDataFrame(shuffled, "doc_id long, text string").repartition(3))
        assert {r.doc_id for r in kept.collect()} == set(range(0, 30, 3))
