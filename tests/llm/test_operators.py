"""Each text operator against a brute-force version, a round trip or held-out text, and on odd rows.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reckon.llm import (bpe, chunkdedup, components, decontaminate, hosts, linededup, pseudolikelihood, pseudonyms,
                        quality, rollups, simhash)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, Key int, row string"
PASSAGE = " ".join(f"passage{i}" for i in range(60))
ITEM = "which of the seven old bridges over the river was built first and who paid for all of its stones"


def _odd_rows():
    words = random.Random(5)
    prose = lambda n: " ".join(words.choice(["the", "of", "river", "stone", "and", "was", "old", "Mill."]) for _ in range(n))
    rows = [(1, prose(90)), (2, None), (3, ""), (4, " \n\t "), (None, prose(30)), (None, None), (5, PASSAGE + "\n" + prose(20)),
            (6, prose(25) + "\n" + PASSAGE), (6, prose(25) + "\n" + PASSAGE), (7, "word " * 40_000), (8, "é" * 3000 + " ñ"),
            (9, "ONE"), (9, "another text of the same id"), (10, prose(40) + " " + ITEM.upper() + " " + prose(40))]
    return [(i, text, "en" if (i or 0) % 2 else None, None, 7, "mine", 1, "own") for i, text in rows]


@pytest.fixture(scope="module")
def odd_documents(spark):
    return spark.createDataFrame(_odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return spark.createDataFrame([(1, ITEM), (2, None), (None, ITEM), (3, "tiny"), (1, ITEM)], "item_id long, text string")


def _all_operators(spark, documents, benchmark_items):
    measured = quality.measure(documents)
    common, network = pseudolikelihood.train(documents)
    shared = bpe.vocabulary(spark)
    return {
        "quality": quality.judge(measured, quality.references(measured)),
        "simhash": simhash.near_duplicates(simhash.with_simhash(documents)),
        "pseudonyms": pseudonyms.pseudonymize(documents, b"key"),
        "chunks": chunkdedup.delete_repeats(documents),
        "scores": pseudolikelihood.score(documents, common, network),
        "tokens": bpe.decode(bpe.encode(documents, shared), shared),
        "lines": linededup.delete_repeated_lines(documents),
        "benchmark": decontaminate.mark_contaminated(documents, benchmark_items),
    }


def test_odd_rows_all_come_back_once(spark, odd_documents, benchmark_items):
    results = _all_operators(spark, odd_documents, benchmark_items)
    for name, result in results.items():
        rows = result.collect()
        assert sorted(map(str, (r["doc_id"] for r in rows))) == sorted(str(r[0]) for r in _odd_rows()), name
        assert {r["Key"] for r in rows} == {1} and {r["row"] for r in rows} == {"own"}, name
    kept = {r["text"]: r["kept"] for r in results["quality"].collect()}
    assert kept[None] is False and kept[""] is False
    marked = {r["doc_id"]: r["benchmark_items"] for r in results["benchmark"].collect()}
    assert marked.pop(10) == [1] and not any(marked.values())
    for row in results["tokens"].collect():
        assert row["decoded"] == (row["text"] or "")
    for name in ("lines", "chunks"):
        texts = [r["text"] for r in results[name].orderBy("doc_id").collect() if r["doc_id"] in (5, 6)]
        assert [PASSAGE in text for text in texts] == [True, False, False], name


def test_empty_tables_give_empty_results(spark, odd_documents, benchmark_items):
    for name, result in _all_operators(spark, odd_documents.limit(0), benchmark_items.limit(0)).items():
        assert result.count() == 0, name


def test_repetition_counts(spark):
    texts = {1: "a b c d e a b c d e x", 2: "p q r s t u v w", 3: "x x x x x x x\nx x\n\nx x", 4: "#a <b> 100%\t|c\x0bd\x0ce"}
    rows = {r["doc_id"]: r for r in quality.measure(spark.createDataFrame(
        [(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string"))
        .select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if line.split()]
        assert tuple(rows[i])[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                      len(lines) - len(set(lines)), len(covered))


def test_noise_is_far_from_the_language(spark):
    draw = random.Random(2)
    prose = lambda end: " ".join(draw.choice(["the", "of", "and", "river", "stone", "bridge", "mill", "a", "is"]) + end
                                 for _ in range(120))
    rows = [(i, prose("") + f" {i}.", "en") for i in range(20)] + [(99, prose("$$$"), "en"), (98, prose("!!").upper(), "en")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    limits = quality.Limits(max_repeat_percent=100)
    judged = quality.judge(measured, quality.references(measured, limits), limits).collect()
    assert {r["doc_id"] for r in judged if not r["kept"]} == {98, 99}


def test_linked_fingerprints_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    near = draw.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = set(near.tolist()) | {0}
    for value in near:
        for _ in range(12):
            value = value ^ np.uint64(1 << int(draw.integers(64))) ^ np.uint64(1 << int(draw.integers(64)))
            prints.add(int(value))
    prints = sorted(prints)
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    label = {p: p for p in signed}
    links = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    for _ in signed:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    for node_rows in (50_000, 5):  # in one piece, and with every larger node cut by further bands
        found = {r["node"]: r["root"] for r in components.connected(simhash.similar_prints(table, 3, node_rows)).collect()}
        assert {p: found.get(p, p) for p in signed} == label


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ["One two THREE four", "a b", "É é A", "", None, "x " * 70_000]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_a_long_chain(spark):
    chain = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {tuple(r) for r in components.connected(chain).collect()} == {(i, 0) for i in range(201)}


def test_pseudonyms_keep_format_and_can_be_undone():
    # made-up values: a test card number, documentation addresses and fictional telephone numbers
    text = ("Card 4111 1111 1111 1111, again 4111111111111111, call +1 (212) 555-0143 or 212-555-0199, from 192.0.2.17 "
            "on 2024-02-29 and 31.12.1999, ssn 123-45-6789, write to Ann.Bee7@example.com.")
    changed, n = pseudonyms.Pseudonyms(b"k").rewrite(text)
    assert n == 9 and re.sub(r"\d", "9", re.sub(r"[A-Za-z.]+\d@", "", changed)).startswith("Card 9999 9999 9999 9999, again")
    cards = re.findall(r"\d{4} ?\d{4} ?\d{4} ?\d{4}", changed)
    assert cards[0].replace(" ", "") == cards[1] != "4111111111111111"
    assert pseudonyms.check_digit(cards[1][:-1]) == cards[1][-1]
    assert pseudonyms.Pseudonyms(b"k", back=True).rewrite(changed)[0] == text
    assert pseudonyms.Pseudonyms(b"k").rewrite("1234567812345678 999.1.1.1 2023-02-30")[1] == 0
    for size in (1, 2, 7, 100, 1009):
        assert sorted(pseudonyms.permute(i, size, b"k") for i in range(size)) == list(range(size))


def test_cards_beside_short_numbers_are_replaced():
    # made-up values: a test card number beside invented security codes, expiry dates and other numbers
    card, names, back = "4111 1111 1111 1111", pseudonyms.Pseudonyms(b"k"), pseudonyms.Pseudonyms(b"k", back=True)
    alone = names.rewrite(card)[0]
    for text in ["{} 123", "{} 12/27", "{} 1227", "{} 12/27 123", "{} 192.0.2.17", "{} 2027-12-05", "{} 212-555-0199", "{} {}"]:
        assert names.rewrite(text.format(card, card))[0].startswith(alone), text
    for text in [f"{before}{card}{behind}" for before in ("", "12345 ", "1227 ") for behind in ("", *(f" {i}" for i in range(100, 200)))]:
        changed = names.rewrite(text)[0]
        assert card not in changed and back.rewrite(changed)[0] == text


def test_dates_with_the_month_first_are_replaced():
    names, back = pseudonyms.Pseudonyms(b"k"), pseudonyms.Pseudonyms(b"k", back=True)
    for text in ["12/25/1990", "02/29/2000", "01/13/1900", "12/31/2099", "05/12/1990", "25/12/1990"]:
        changed, n = names.rewrite(text)
        assert n == 1 and changed != text and back.rewrite(changed)[0] == text
        assert (int(changed[3:5]) > 12) == (int(text[3:5]) > 12)
    assert names.rewrite("02/30/2000 13/13/2000 12/25/1890")[1] == 0


def test_chunks_resist_insertions():
    text = " ".join(str(i * i) for i in range(2000)).encode()
    before, after = chunkdedup.chunk_ends(text), chunkdedup.chunk_ends(b"inserted " + text)
    assert len(set(before + 9) - set(after)) <= 2 and before[-1] == len(text)


def test_only_passages_that_occurred_in_one_piece_are_cut(spark):
    draw = random.Random(6)
    text = " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(100))
    parts = [text[at:at + 90] for at in range(0, len(text), 10)]  # every phrase of the text, but no long passage
    rows = [*enumerate(parts), (1000, text), (1001, "Before it. " + text + " Behind it."), (1002, "ha " * 33), (1003, "ho " * 2000)]
    found = {r["doc_id"]: r for r in chunkdedup.delete_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i]["text"] for i, _ in rows if i not in (1001, 1003)} == {i: t for i, t in rows if i not in (1001, 1003)}
    assert found[1001]["n_repeats"] == 1 and len(found[1001]["text"]) < 200
    assert found[1001]["text"].startswith("Before it. ") and found[1001]["text"].endswith(" Behind it.")


def test_host_rules_and_reputation(spark):
    urls = ["http://a.com/x", "http://a.com", "https://WWW.Example.com/en/1?q", "http://m.example.com/en/", "http://b.net/es/#f",
            "no url", None, "http://notexample.com/en/", "http://u.org?x://y/"]
    pages = [(i, url) for i, url in enumerate(urls)] + [(100 + i, f"http://{'bad' if i < 60 else f'good{i}'}.org/{i}") for i in range(200)]
    outcomes = spark.createDataFrame([(100 + i, i < 60) for i in range(200)], "page_id long, bad boolean")
    rows = {r["page_id"]: r for r in hosts.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), outcomes).collect()}
    assert [(rows[i]["host"], rows[i]["path"], rows[i]["rule"]) for i in range(9)] == [
        ("a.com", "/x", "com/"), ("a.com", "", None), ("www.example.com", "/en/1", "www.example.com/en/"),
        ("m.example.com", "/en/", "example.com/en/"), ("b.net", "/es/", "net/es/"), ("", "", None), ("", "", None),
        ("notexample.com", "/en/", "com/"), ("u.org", "", None)]
    assert rows[3]["verdict"] == "block" and rows[2]["verdict"] == "allow"
    assert {i for i, r in rows.items() if r["rule"] is None and r["verdict"] == "block"} == set(range(100, 160))


def test_tokens_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    library, own = Tokenizer.from_file(path), bpe.Automaton(bpe.vocabulary(spark).value["file"])
    draw = random.Random(3)
    pools = ["aehlotn 's", " \t\n\x0b\x1c\x85\xa0a1.", "".join(map(chr, range(32, 0x250))), "é🙂👩‍👧한字ไ a", "=-_*/. \n"]
    texts = ["".join(draw.choices(draw.choice(pools), k=draw.randint(0, 30))) for _ in range(4000)]
    for text in [*texts, "a<|endoftext|> b", "ab" * 5000, " " * 3000 + "x"]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(np.array(ids, dtype=np.int64)) == library.decode(ids, skip_special_tokens=False)


def test_replayed_batches_change_no_total(spark, tmp_path):
    counts = spark.createDataFrame([("a", "en", 5, 7), ("a", "en", 2, 2), (None, None, 1, 4)], "source string, lang string, old long, new long")
    rollup = str(tmp_path / "rollup")
    load = rollups.changes(counts, "v1", after=F.col("old"))
    revise = rollups.changes(counts, "v1", before=F.col("old"), after=F.col("new"))
    for batch, name in [(load, "load"), (revise, "revise"), (load, "load"), (revise, "revise")]:
        rollups.commit(batch, rollup, name)
    rollups.commit(rollups.changes(counts.where("new = 2"), "v1", before=F.col("new")), rollup, "delete")
    found = {(r["source"], r["documents"], r["tokens"]) for r in rollups.totals(spark, rollup).collect()}
    assert found == {("a", 1, 7), (None, 1, 4)}


def test_edited_items_are_found_within_the_budget():
    draw = random.Random(1)
    items = decontaminate.Items([7], [decontaminate.plain(ITEM)])
    for _ in range(200):
        text = list(ITEM)
        for _ in range(int(items.edits[0])):
            at = draw.randrange(len(text))
            text[at] = draw.choice(["", "z", text[at] + "z"])
        if "  " in "".join(text):  # a deleted word takes a space along, which is one edit more
            continue
        for around in ("", "before it " * 20):
            assert items.search([decontaminate.plain(around + "".join(text) + around), b"other text"]) == [[7], []]
    assert decontaminate.distance(b"kitten sits", b"..sitten sit..", 5) == 2


def test_long_items_with_clustered_edits_are_found():
    draw = random.Random(8)
    item = "".join(draw.choices("abcdefghijklmnopqrstuvwxy", k=400))
    items = decontaminate.Items([7], [item.encode()])
    for start in (0, 90, 190):
        text = list(item)
        for at in range(start, start + 10 * int(items.edits[0]), 10):
            text[at] = "z"  # made-up damage, ten characters apart
        for around in ("", " other words" * 50):
            assert items.search([(around + "".join(text) + around).encode(), b"other text"]) == [[7], []]


def test_long_runs_of_one_character_are_searched_soon():
    # made-up cloze questions, each with a blank, against forms that are nearly all blanks
    words = lambda: "".join(random.Random(4).choices("abcdefgh ", k=2000))
    items = [words()[i * 80:i * 80 + 40] + "_" * 20 + words()[i * 80 + 40:i * 80 + 80] for i in range(20)]
    items = [decontaminate.plain(item).decode() for item in items]
    own = decontaminate.Items(list(range(20)), [item.encode() for item in items])
    started = time.process_time()
    for blank in ("_" * 1_000_000, "_ " * 50_000, "=-" * 50_000):
        assert own.search([blank.encode()]) == [[]]
    assert own.search([("_" * 70_000 + items[7] + "_" * 70_000).encode(), items[3].encode()]) == [[7], [3]]
    assert time.process_time() - started < 60


def test_search_equals_alignment_of_every_item():
    draw = random.Random(12)
    text = lambda n: "".join(draw.choices("ab_", k=n))  # few letters, so that grams repeat
    items = [text(draw.randint(40, 120)) for _ in range(12)]
    own = decontaminate.Items(list(range(12)), [item.encode() for item in items])
    lines = []
    for _ in range(60):
        inside = list(draw.choice(items))
        for _ in range(draw.randint(0, 8)):
            inside[draw.randrange(len(inside))] = draw.choice(["", "z", "ab"])
        lines.append((text(50) + "".join(inside) + text(50)).encode())
    brute = [[i for i, item in enumerate(items) if decontaminate.distance(item.encode(), line, len(line)) <= own.edits[i]] for line in lines]
    assert own.search(lines) == brute and any(brute) and not all(brute)


def test_bad_addresses_leave_other_addresses_alone(spark):
    # made-up private addresses
    urls = [(i, f"http://10.0.{i % 9}.7:80/{i}") for i in range(90)] + [(100 + i, f"http://good{i}.org/") for i in range(200)] + \
        [(500, "http://192.168.9.7/"), (501, "http://10.0.3.7/new"), (502, "http://[fe80::7]/")]
    outcomes = spark.createDataFrame([(i, i < 90) for i, _ in urls if i < 500], "page_id long, bad boolean")
    judged = hosts.judge_urls(spark.createDataFrame(urls, "page_id long, url string"), outcomes)
    found = {r["page_id"]: r["verdict"] for r in judged.where("page_id >= 500 or page_id < 90").collect()}
    assert found.pop(500) == found.pop(502) == "allow" and set(found.values()) == {"block"}
