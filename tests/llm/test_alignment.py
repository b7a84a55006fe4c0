"""Token alignment against a walk over all tokens with the tokenizers' own libraries. All texts are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reckon.llm import alignment, bpe
from reckon.llm.frames import stored


def _texts():
    draw = random.Random(7)
    pools = ["aehlotn 's", " \t\n\x0b\x1c\x85\xa0a1.", "".join(map(chr, range(32, 0x250))), "é🙂👩‍👧한字ไ a", "=-_*/. \n", "▁ ab"]
    return [None, "", " ", "<s> a</s><|endoftext|> <0x41>", "ab" * 5000, "x ▁ y"] + \
        ["".join(draw.choices(draw.choice(pools), k=draw.randint(0, 40))) for _ in range(400)] + ["the river and the mill"] * 9


def _tokens(text):
    """Each side's (id, begin, end), found one by one; nothing if they don't spell the text."""
    folder, letters = os.environ["TOKENIZER_DIR"], bpe.byte_letters()
    if not hasattr(_tokens, "own"):
        a = Tokenizer.from_file(os.path.join(folder, bpe.VOCABULARY))
        a.encode_special_tokens = True
        _tokens.own = a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))
    a, b = _tokens.own
    if not text:
        return [], []
    spelled = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids],
               [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                for i in b.encode(text)]]
    sides = []
    for tokens in spelled:
        if b"".join(part for _, part in tokens) != (" " + text).encode():
            return [], []
        sides.append([(i, sum(len(p) for _, p in tokens[:k]), sum(len(p) for _, p in tokens[:k + 1])) for k, (i, _) in enumerate(tokens)]
                     if len(tokens) < 500 else None)
    return sides


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [(i, text, "own") for i, text in enumerate(_texts())]
    documents = spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(4)
    return stored(alignment.align(documents, alignment.vocabularies(spark)))


def test_links_and_groups_equal_brute_force(aligned):
    found = {r["doc_id"]: r for r in aligned.collect()}
    assert len(found) == len(_texts()) and found[5]["a_ids"] == []  # a sign that one side reads as a space
    for i, text in enumerate(_texts()):
        a, b = _tokens(text)
        if a is None:
            continue
        row = found[i]
        assert (row["a_ids"], row["b_ids"]) == ([t[0] for t in a], [t[0] for t in b])
        assert row["a_links"] == [sum(y[1] < x[2] and x[1] < y[2] for y in b) for x in a]
        assert row["b_links"] == [sum(y[1] < x[2] and x[1] < y[2] for y in a) for x in b]
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        inside = lambda side, start, end: ",".join(str(t[0]) for t in side if start < t[2] <= end)
        assert row["groups"] == ";".join(f"{inside(a, s, e)}|{inside(b, s, e)}" for s, e in zip([0, *ends], ends))
        assert row["n_groups"] == len(ends)


@pytest.mark.parametrize("common_pairs", [alignment.COMMON_PAIRS, 20, 0])
def test_scores_equal_brute_force(aligned, common_pairs):
    rows = {r["doc_id"]: r for r in aligned.collect()}
    repeat = lambda ids, links: [i for i, n in zip(ids, links) for _ in range(n)]
    links = {i: list(zip(repeat(r["a_ids"], r["a_links"]), repeat(r["b_ids"], r["b_links"]))) for i, r in rows.items()}
    count = Counter(pair for pairs in links.values() for pair in pairs)
    most: dict = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    scored = alignment.score_links(aligned, stored(alignment.count_pairs(aligned)), common_pairs).collect()
    assert {r["doc_id"]: (r["n_best"], r["count_sum"]) for r in scored} == {
        i: (sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs)) for i, pairs in links.items()}


def test_no_documents(aligned):
    none = stored(aligned.where(F.lit(False)))
    assert alignment.score_links(none, alignment.count_pairs(none)).count() == 0
    assert alignment.align(none.withColumn("text", F.lit("a")), alignment.vocabularies(none.sparkSession)).count() == 0


def test_long_runs_of_one_character_end_soon():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, bpe.VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, alignment.PIECES), "rb") as b:
        sides = alignment.byte_level(a.read()), alignment.piece_level(b.read())
    for text in ("_" * 1_000_000, "字" * 300_000):
        assert len(alignment.align_texts([text, "b"], *sides)["a_ids"]) == 2
