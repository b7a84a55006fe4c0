"""Fill-in-the-middle texts: pieces against plain slicing, exact restoration, odd rows. All texts are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest

from reckon.llm import middle

ROWS = [(i, text) for i, text in enumerate(
    ["one two three"] * 30 + ["", None, "x", "has a <S> mark", "é🙂한字 " * 40, "long " * 40_000, "<", "<P", "S>M>"])]
ROWS += [(None, "no id"), (None, None), (3, "one two three"), (3, "another text of the same id"), (-5, "below zero")]


def expected(doc_id, text):
    """The output text by slicing."""
    text = text or ""
    cut = middle.choose(doc_id, text, middle.Plan())
    parts = {"<P>": text[:cut.middle], "<M>": text[cut.middle:cut.suffix], "<S>": text[cut.suffix:]}
    return text if cut.form == "plain" else "".join(mark + parts[mark] for mark in middle.ORDERS[cut.form])


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, "own") for row in ROWS], "doc_id long, text string, form string")


def test_every_text_is_restored(documents):
    rows = middle.digest(documents).collect()
    sha = lambda text: sha256((text or "").encode()).hexdigest()
    assert sorted((str(r["doc_id"]), r["output_sha256"], r["restored_sha256"]) for r in rows) == \
        sorted((str(i), sha(expected(i, text)), sha(text)) for i, text in ROWS)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert (r["prefix_chars"] is None) == (r["form"] == "plain") == (r["middle_chars"] is None)


def test_pieces_make_the_output_text(documents):
    texts: dict = {}
    for r in middle.transform(documents).dropDuplicates(["doc_id", "text_hash", "place"]).orderBy("place").collect():
        assert len(r["piece"]) <= middle.PIECE + 3
        key = r["doc_id"], r["text_hash"]
        texts[key] = texts.get(key, "") + r["piece"]
    assert sorted(texts.values()) == sorted(expected(i, text) for i, text in set(ROWS))


def test_no_documents(documents):
    assert middle.digest(documents.limit(0)).count() == middle.transform(documents.limit(0)).count() == 0
