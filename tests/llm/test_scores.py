"""Scores by masked words: held-out text, unknown words, and a plain computation of the same probabilities.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from reckon.llm import pseudolikelihood as scores

USUAL = [f"{a}{b}o" for a in "bdfgklmnpr" for b in "aeiouyhlrw"]
LINES = ["the mill was old", "a river is deep", "of stone and wood"]


def _prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(LINES) for _ in range(n))


@pytest.fixture(scope="module")
def trained(spark):
    words = USUAL * 80 + ["millstone"] * 60 + ["gemstone"] * 3
    random.Random(9).shuffle(words)
    rows = [(i, _prose(i, 300)) for i in range(20)] + [(50, " ".join(words)), (51, None), (52, "")]
    return scores.train(spark.createDataFrame(rows, "doc_id long, text string"))


def _score(spark, trained, texts):
    rows = scores.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), *trained).collect()
    return [r["pseudo_log_likelihood"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_order_of_words_matters_on_held_out_text(spark, trained):
    text = _prose(99, 200)
    words = text.split()
    random.Random(1).shuffle(words)
    right, shuffled = _score(spark, trained, [text, " ".join(words)])
    known, network = trained
    total = known.counts.sum() + known.endings.sum()
    share = dict(zip(known.known, np.log(known.counts / total)))
    frequencies = sum(share[word] for word in words)
    assert right > frequencies / 2 and right > shuffled / 2


def test_unknown_words_score_lower_than_known_ones(spark, trained):
    known, rare, unseen = _score(spark, trained, ["bao millstone dao", "bao gemstone dao", "bao xqvzpne dao"])  # the last is no word
    assert known > rare + 1 and unseen == rare


def test_vocabulary_grows_with_the_corpus(spark, trained):
    assert set(trained[0].known) == {*USUAL, "millstone", *" ".join(LINES).split()}
    few = scores.count_words(spark.createDataFrame([("a " * 900 + "b " * 300 + "c " * 60,)], "text string"), most_words=2)
    assert few.known == ["a", "b"] and few.endings.sum() == scores.ENDINGS + 60


def test_probabilities_equal_a_plain_computation(trained):
    known, network = trained
    reader, tree = scores.Reader(known), network.tree
    text = "The mill, was xqvz old"  # one made-up word
    tokens, sizes = reader.tokens([text, None, "river"])
    assert sizes.tolist() == [5, 0, 1]
    found = network.log_probabilities(tokens)
    own = [scores.EDGE] * 3 + [reader[w.encode()] for w in text.split()] + [scores.EDGE] * 3
    for i in range(5):
        near = own[i:i + 3] + own[i + 4:i + 7]
        hidden = np.tanh(sum(network.weights[t] * network.weights[network.places + k] for k, t in enumerate(near)))
        hidden[-1] = 1
        chance = np.zeros(network.size)
        for token in range(1, network.size):
            way = slice(tree.start[token], tree.start[token] + tree.length[token])
            right = 1 / (1 + np.exp(-network.weights[network.size + tree.nodes[way]] @ hidden))
            chance[token] = np.prod(np.where(tree.turns[way] == -1, right, 1 - right))
        assert abs(chance.sum() - 1) < 1e-4 and abs(np.log(chance[own[i + 3]]) - found[i]) < 1e-3


def test_long_texts_are_scored_whole(spark, trained):
    part = _prose(3, 30)
    once, twice = _score(spark, trained, [" ".join([part] * 400), " ".join([part] * 800)])
    assert abs(twice / once - 2) < 0.01
