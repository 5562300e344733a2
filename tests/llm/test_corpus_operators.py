"""The corpus operators on small made-up rows, odd ones among them, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockyard.llm import (bpe_codec, decontamination, exact_dedup, line_dedup, near_duplicates,
                          personal_data, quality, secrets, substring_dedup, tables, token_counts)

WORDS = [f"{a}{b}{c}" for a in "bdgk" for b in "aeiou" for c in ("n", "r", "st", "é")]
SCHEMA = "doc_id long, text string, lang string, score double, row_id long, doc string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def texts() -> list[str | None]:
    base, passage = prose(1, 120), prose(2, 40)
    edited = base.split()
    edited[60] = "changed"
    return [base, base, base.replace(" ", "\n\t"), " ".join(edited), None, "", " \n ", "word", "two words",
            prose(3, 50) + " " + passage, passage + " " + prose(4, 50), passage + " " + passage,
            prose(5, 6000), "<|endoftext|> İstanbul ½ 中文 it's", "\n".join(["one", "two", "three"] * 4)]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with clashing column names; one row is repeated and one has no id."""
    rows = [(i, t, "en", 0.5, 7, "x") for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def data_dir(docs, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("7", prose(2, 40)), ("a", "TWO, words"), ("b", ""), (None, None)],
                          "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (5, 0, 0), (9, 1, None), (12, None, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}


def test_personal_data_spans():
    card = "4111 1111 1111 1111"  # a public test number, not a real card
    text = f"é a.b@c.de, 10.0.0.256 10.0.0.25, {card} +49 (30) 1234-567 IBAN GB82WEST12345698765432"
    found = {kind: text[a:b] for kind, a, b, _ in personal_data.find_spans(text)}
    assert found == {"email": "a.b@c.de", "ip": "10.0.0.25", "card": card,
                     "phone": "+49 (30) 1234-567", "iban": "GB82WEST12345698765432"}
    assert personal_data.find_spans(None) == [] == personal_data.find_spans("@ a@b @c.d " + "9" * 50_000)


def test_token_counts_and_codec_equal_the_library(spark, data_dir):
    counts = by_id(token_counts.document_token_counts(spark, data_dir))
    path = bpe_codec.tokenizer_path(bpe_codec.TOKENIZER)
    encoded = bpe_codec.encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path, 20)
    again = bpe_codec.decode_documents(encoded.withColumnRenamed("decoded", "before"), path)
    assert again.where("decoded = before").count() == encoded.count()
    nulls = bpe_codec.decode_documents(encoded.select(F.lit(None).cast("array<int>").alias("token_ids")), path)
    assert nulls.where("decoded is null").count() == encoded.count()
    words = Tokenizer.from_file(bpe_codec.tokenizer_path(token_counts.TOKENIZER))
    units = Tokenizer.from_file(path)
    for row in encoded.collect():
        ids = units.encode(row.text or "", add_special_tokens=False).ids
        assert row.token_ids == ids and row.decoded == units.decode(ids, skip_special_tokens=False)
        if row.doc_id is not None:
            assert counts[row.doc_id].n_tokens == len(words.encode(row.text or "", add_special_tokens=False).ids)


def test_exact_copies(spark, data_dir, docs):
    rows = by_id(exact_dedup.exact_copies(spark, data_dir))
    assert [rows[i].keep_id for i in range(3)] == [2, 2, 2]
    assert rows[0].group_size == 3 and rows[4].group_size == 3  # null, empty and blank text
    assert rows[7].text_sha256 == hashlib.sha256(b"word").hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2 - 2 - 1


def test_near_copies(docs):
    rows = by_id(near_duplicates.near_copy_groups(docs, words=3, percent=90))
    assert [rows[i].component_id for i in (0, 1, 2, 3)] == [0, 0, 0, 0]
    assert (rows[4].component_id, rows[5].component_id, rows[4].n_shingles) == (4, 5, 0)
    assert rows[8].n_shingles == 1 and rows[9].component_id == 9
    assert near_duplicates.drop_near_copies(docs).columns == docs.columns


def test_near_copies_with_common_shingles_only(docs, monkeypatch):
    groups = {r.doc_id: r.component_id for r in near_duplicates.near_copy_groups(docs, 3, 90).collect()}
    monkeypatch.setattr(near_duplicates, "COMMON_SHARE", 1.0)
    monkeypatch.setattr(near_duplicates, "COMMON_COUNT", 1)
    again = {r.doc_id: r.component_id for r in near_duplicates.near_copy_groups(docs, 3, 90).collect()}
    assert again == groups


def test_most_frequent(spark):
    counts = spark.createDataFrame([("a", 900), ("b", 50), ("c", 50), ("d", 1)], "word string, n long")
    found = {size: {r.word for r in tables.most_frequent(counts, size).collect()} for size in (0, 1, 2, 3, 9)}
    assert found == {0: set(), 1: {"a"}, 2: {"a"}, 3: {"a", "b", "c"}, 9: {"a", "b", "c", "d"}}


def test_blocks_find_the_links_of_one_search():
    sets = [near_duplicates.shingles(t, 3) for t in texts() if t and t.split()]
    whole = near_duplicates.search(sets, 90)
    halves = [i % 2 for i in range(len(sets))]
    assert {i for link in whole for i in link} >= {
        i for link in near_duplicates.search(sets, 90, halves) for i in link}


def test_repeated_passages(spark, data_dir):
    rows = by_id(substring_dedup.repeated_passages(spark, data_dir))
    all_texts = [*texts(), texts()[3], "no id"]
    split = [(t or "").split() for t in all_texts]
    seen: dict[tuple, int] = {}
    for words in split:
        for k in range(len(words) - 34):
            seen[tuple(words[k:k + 35])] = seen.get(tuple(words[k:k + 35]), 0) + 1
    for i, words in enumerate(split[:-2]):
        gone = {j for k in range(len(words) - 34) if seen[tuple(words[k:k + 35])] > 1 for j in range(k, k + 35)}
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(words), len(gone))
        assert rows[i].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_benchmark_passages(spark, data_dir, docs):
    """Against a search for every window at every place, with one block and with many."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet").union(spark.createDataFrame(
        [("long", prose(5, 6000)[9000:20000]), ("one", "word"), ("c", f"{prose(2, 12)} x"), ("7", "One")],
        "item_id string, text string"))
    items = [(r.item_id or "", words) for r in benchmark.collect() if (words := decontamination.words_of(r.text))]
    windows = [(i, w[k:k + 10]) for i, w in items for k in range(max(1, len(w) - 9))]
    hits = {}
    for row in docs.where("doc_id is not null").distinct().collect():
        words, hit, ids = decontamination.words_of(row.text), set(), set()
        places = {}
        for k, word in enumerate(words):
            places.setdefault(word, []).append(k)
        for item, window in windows:
            for k in places.get(window[0], []):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
        hits[row.doc_id] = (len(words), len(hit), sorted(ids))
    for nodes in (decontamination.BLOCK_NODES, 15_000):
        found = decontamination.benchmark_hits(docs, benchmark, block_nodes=nodes)
        assert found.columns == [*docs.columns, "benchmark_hits"] and found.count() == docs.count()
        for row in found.where("doc_id is not null").collect():
            h = row.benchmark_hits
            assert (h.n_words, h.n_hit, h["items"]) == hits[row.doc_id]
            inside = [w for s in h.spans for w in decontamination.words_of(row.text[s.start:s.end])]
            assert len(inside) == h.n_hit
    assert hits[12][1] > 1000 and hits[7][2] == ["one"]
    rows = by_id(decontamination.benchmark_contamination(spark, data_dir))
    assert [(rows[i].n_hit, rows[i].n_items) for i in (4, 8, 9, 11)] == [(0, 0), (2, 1), (40, 1), (80, 1)]


def test_secrets(spark):
    # All made up for this test.
    text = "é Password = 'hunter22' token: ab secret: token: abcdef1 AKIA" + "B7" * 8 + " " + "0f" * 12
    frame = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    rows = by_id(secrets.find_secrets(frame))
    found = [(s.kind, text[s.start:s.end]) for s in rows[1].spans if s.kind != secrets.RANDOM]
    assert found == [("assign", "Password = 'hunter22"), ("access", "AKIA" + "B7" * 8), ("hex", "0f" * 12)]
    assert rows[2].spans == [] == rows[3].spans


def test_random_strings_of_no_fixed_form(spark, data_root):
    """Keys of 12 to 19 characters or of letters only are found, words that the models never saw aren't."""
    # All made up for this test.
    keys = ["q7Zk2Xv9Lw4T", "xK3vQz8RjW1mYp5B", "zqXvKjWpRgTbYhNcMd", "wqzxkvjpgfqzbnxcvkqjhw"]
    folder = os.path.join(data_root, "sf0.1")
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    seen, held_out = texts.where("doc_id % 4 > 0"), texts.where("doc_id % 4 = 0")
    ratios = secrets.log_ratios(secrets.labelled_strings(
        seen.withColumn("spans", secrets.rule_spans(F.col("text")))))
    words = held_out.select(F.explode(F.regexp_extract_all("text", F.lit(secrets.WORD), F.lit(0))).alias("word"))
    assert words.count() > 100_000 and words.where(secrets.is_random(F.col("word"), ratios)).count() < 5
    made = spark.createDataFrame([(-1, "é " + " and ".join(keys) + " 4111 2024-01-10")], "doc_id long, text string")
    found = secrets.find_secrets(seen.unionByName(made)).where("doc_id = -1").first().spans
    assert [(s.kind, s.value) for s in found] == [(secrets.RANDOM, key) for key in keys]


def test_quality(spark, data_dir, data_root, docs):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    scored = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() > 0.97 * scored.count()
    kept = quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    assert kept.columns == docs.columns


def test_empty_tables(docs, spark, tmp_path):
    none = docs.limit(0)
    for name, columns in (("documents", none), ("labels", none.selectExpr("doc_id", "1 quality")),
                          ("benchmark", none.selectExpr("lang item_id", "text"))):
        columns.write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (personal_data.personal_data_report, quality.document_quality, line_dedup.repeated_line_chunks,
                exact_dedup.exact_copies, token_counts.document_token_counts, bpe_codec.encoding_round_trip,
                substring_dedup.repeated_passages, decontamination.benchmark_contamination,
                secrets.secret_report, near_duplicates.near_copies):
        assert job(spark, str(tmp_path)).count() == 0
