"""Very long texts without spaces or with many numbers take time in proportion to their length."""

from __future__ import annotations

import os
import time

import pytest

from reckon.llm import bpe, pseudonyms

ODD = {"underscores": "_" * 10**6, "plus signs": "+" * 10**6, "one digit": "1" * 10**6, "brackets": "(" * 10**6 + "1"}


@pytest.mark.parametrize("name", ODD)
def test_pseudonyms_pass_over_long_odd_texts(name):
    start = time.monotonic()
    assert pseudonyms.Pseudonyms(b"k").rewrite(ODD[name]) == (ODD[name], 0)
    assert time.monotonic() - start < 20


def test_every_card_on_a_long_line_is_replaced_and_restored():
    # Made-up numbers with a valid check digit.
    numbers = [f"{i * 7919 + 4 * 10**14:015}" for i in range(10_000)]
    line = " ".join(number + pseudonyms.check_digit(number) for number in numbers)
    start = time.monotonic()
    changed, n = pseudonyms.Pseudonyms(b"k").rewrite(line)
    assert n == len(numbers) and not set(changed.split()) & set(line.split())
    assert pseudonyms.Pseudonyms(b"k", back=True).rewrite(changed) == (line, n)
    assert time.monotonic() - start < 60


def test_a_telephone_number_has_one_pseudonym_however_it_is_spaced():
    # Made-up numbers of ranges kept free for fiction.
    names, back = pseudonyms.Pseudonyms(b"k"), pseudonyms.Pseudonyms(b"k", back=True)
    for forms in (["+442079460000", "+44 20 7946 0000", "+44 (20) 7946 0000"], ["+12125550100", "+1 212 555 0100"]):
        changed = [names.rewrite(form)[0] for form in forms]
        assert len({"".join(filter(str.isdigit, form)) for form in changed}) == 1
        assert [back.rewrite(form)[0] for form in changed] == forms


def test_tokens_of_long_words_are_right_and_not_remembered():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    with open(path, encoding="utf-8") as file:
        automaton = bpe.Automaton(file.read())
    start = time.monotonic()
    for text in ["_" * 10**6, "中文字" * 1000, "ab" * 500 + " short"]:
        ids = automaton.encode(text)
        assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert automaton.decode(ids) == text
    assert max(map(len, [*automaton, *automaton.words])) <= bpe.LONGEST_REMEMBERED
    assert time.monotonic() - start < 60
