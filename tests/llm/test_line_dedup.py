"""Repeated chunks of lines, against a search for earlier copies in plain Python."""

from __future__ import annotations

import random

import pytest

from dockyard.llm import line_dedup


def lines(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice("abcdefgh") * 3 for _ in range(5)) for _ in range(n)]


def run(spark, texts: list[tuple]) -> list:
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], "doc_id long, text string, place int, chunk string")
    return line_dedup.drop_repeated_chunks(frame).collect()


@pytest.fixture(scope="module")
def corpus():
    """Documents of new lines with passages of 2 to 60 lines from a common stock between them."""
    rng, stock, docs = random.Random(1), [lines(1000 + i, n) for i, n in enumerate((2, 3, 5, 8, 16, 40, 60))], []
    for i in range(150):
        docs.append([*lines(i, rng.randrange(6)), *rng.choice(stock), *lines(500 + i, rng.randrange(1, 6))])
    return docs


def test_all_that_goes_stands_in_full_before(spark, corpus):
    before, removed, repeated = "\n", 0, 0
    rows = {r.doc_id: r for r in run(spark, list(enumerate("\n".join(d) for d in corpus)))}
    for i, doc in enumerate(corpus):
        kept, place = rows[i].text.split("\n") if rows[i].text else [], 0
        runs = [[]]
        for line in doc:  # lines don't repeat inside a document here
            if place < len(kept) and kept[place] == line:
                place += 1
                runs.append([])
            else:
                runs[-1].append(line)
        assert place == len(kept) and rows[i].n_removed == sum(map(len, runs)) == len(doc) - len(kept)
        for gone in filter(None, runs):
            assert len(gone) >= 2 and "\n".join(["", *gone, ""]) in before
        removed += rows[i].n_removed
        repeated += sum(f"\n{a}\n{b}\n" in before for a, b in zip(doc, doc[1:]))
        before += "\n".join(doc) + "\n"
    assert removed > 0.8 * repeated


def test_a_passage_that_occurs_once_stays(spark):
    """Each two neighbours of the last text stand elsewhere, the text as a whole doesn't."""
    x, a, b, y = lines(7, 4)
    rows = run(spark, [(1, f"{x}\n{a}"), (2, f"{a}\n{b}"), (3, f"{b}\n{y}"), (4, "\n".join([x, a, b, y]))])
    text = next(r.text for r in rows if r.doc_id == 4)
    assert text in ("\n".join([x, a, b, y]), f"{b}\n{y}", f"{x}\n{a}", "")
    for two in (f"{x}\n{a}", f"{b}\n{y}"):
        assert two in text or any(two == r.text for r in rows)


def test_odd_rows(spark):
    block = "\n".join(lines(3, 40))
    long = "\n".join(lines(4, 60_000))
    texts = [(1, block), (1, block), (2, block), (None, block), (3, None), (4, ""), (5, "one line"), (6, "one line"),
             (7, "-\n+\n\n-a"), (8, long), (9, long + "\nend")]
    rows = run(spark, texts)
    found = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts)
    assert [r.text for r in rows if r.doc_id == 1] == [block, block]
    assert found[2].n_removed >= 38 and found[None].n_removed == found[2].n_removed
    assert (found[3].text, found[3].n_lines, found[4].text, found[4].n_lines) == (None, 0, "", 1)
    assert found[5].text == found[6].text == "one line" and found[7].text == "-\n+\n\n-a"
    assert found[8].text == long and found[9].n_removed >= 59_984 and found[9].text.endswith("end")
    assert run(spark, []) == []
