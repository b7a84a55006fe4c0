"""Alignment of two tokenizers' tokens over the same texts.

Texts are read by two vocabularies, A and B. Where bytes of an A token and of a B token overlap,
the two are linked, and places where tokens of both end cut a text into groups. How often two
ids are linked in a whole corpus shows which tokens of one vocabulary stand for which of the
other, for example to carry embeddings over.

Tokens are matched in batches by as-of joins: each token's start finds the token of the other side
that began last, which is the one that covers it. Tokens are keyed by their document's first
byte in the batch plus their offset, so a match never leaves its document. Both directions
together give every overlap.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain
from operator import ne

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.llm.bpe import VOCABULARY, WORDS, byte_letters
from reckon.llm.frames import read, stored
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

PIECES = "piece_bpe_32k.model"
# Both tokenizers begin a new token at a single space between other characters.
CUT = re.compile(r"(?<=\S) (?=\S)")
# Characters of text that are aligned at once; a longer text is aligned on its own.
BLOCK = 1_000_000
# Documents whose tokens and links a task holds at once.
ROWS = 512
BATCH_SETTINGS = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
# Pairs of ids, the commonest ones, whose counts every task holds. Rarer ones are joined.
COMMON_PAIRS = 1 << 21

ALIGNED = {"a_ids": "array<int>", "b_ids": "array<int>", "a_links": "array<int>", "b_links": "array<int>",
           "n_groups": "bigint", "groups": "string"}


class Tokens:
    """A vocabulary: ids of words, and for each id its bytes and its number as text with each sign behind it."""

    def __init__(self, encode, spelling: list[bytes], last: str):
        self.encode, self.spelling = encode, spelling
        self.length = np.array([len(spelled) for spelled in spelling], dtype=np.int64)
        self.between, self.last = [np.array([f"{i}{sign}" for i in range(len(spelling))], dtype=object) for sign in (",", last)]

    def misspelled(self, words: list[str], encoded: list[list[int]]) -> np.ndarray:
        """Whether the tokens of a word, put together, differ from the word with a space before it."""
        spelled = [b"".join(map(self.spelling.__getitem__, ids)) for ids in encoded]
        return np.fromiter(map(ne, spelled, map(str.encode, map(" ".__add__, words))), dtype=bool, count=len(words))


def byte_level(specification: str) -> Tokens:
    """A byte-level vocabulary, its special tokens read as plain text. Each word gets the space before it."""
    content, letters = json.loads(specification), byte_letters()
    special = {token["content"] for token in content["added_tokens"]}
    spelling = [b""] * (1 + max(content["model"]["vocab"].values()))
    for token, i in content["model"]["vocab"].items():
        spelling[i] = b"" if token in special else bytes(letters[c] for c in token)
    # Merges are listed by priority, and so are the ids of what they make.
    ranks = {spelled: i for i, spelled in enumerate(spelling) if spelled}
    encoding = tiktoken.Encoding("own", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    return Tokens(lambda words: [encoding.encode_ordinary(" " + word) for word in words], spelling, "|")


def piece_level(model: bytes) -> Tokens:
    """A vocabulary of pieces with single bytes to fall back on. It puts the space before a word itself."""
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    spelling = [bytes([int(own.id_to_piece(i)[1:-1], 16)]) if own.is_byte(i)
                else b"" if own.is_control(i) or own.is_unknown(i)
                else own.id_to_piece(i).replace("▁", " ").encode() for i in range(own.get_piece_size())]
    return Tokens(lambda words: own.encode(words, num_threads=1), spelling, ";")


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all runs that begin at ``starts``, one run after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


class Block:
    """The tokens of some texts by both vocabularies; each different word is encoded once."""

    def __init__(self, texts: list[str], a: Tokens, b: Tokens):
        parts = [CUT.split(text) if text else [] for text in texts]
        n_words = np.array([len(words) for words in parts], dtype=np.int64)
        self.code, words = pd.factorize(np.array([word for words in parts for word in words], dtype=object))
        words = list(words)
        encoded = [(side, side.encode(words)) for side in (a, b)]
        wrong = b.misspelled(words, encoded[1][1])  # the byte-level side spells every text
        document = np.repeat(np.arange(len(texts)), n_words)
        is_whole = np.bincount(document, wrong[self.code], len(texts)) == 0
        self.code, self.document = self.code[is_whole[document]], document[is_whole[document]]
        self.a, self.b = [self._side(found, side) for side, found in encoded]

    def _side(self, words: list[list[int]], tokens: Tokens) -> pd.DataFrame:
        """Each token's document, id, first byte in the block and end."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        flat = np.fromiter(chain.from_iterable(words), dtype=np.int64, count=sizes.sum())
        ids = flat[_places((np.cumsum(sizes) - sizes)[self.code], sizes[self.code])]
        ends = np.cumsum(tokens.length[ids])
        return pd.DataFrame({"document": np.repeat(self.document, sizes[self.code]), "id": ids,
                             "at": ends - tokens.length[ids], "end": ends, "place": np.arange(len(ids))})


def align_texts(texts: list[str], a: Tokens, b: Tokens) -> dict[str, pa.Array]:
    """The columns of ``align`` for some texts."""
    block = Block(texts, a, b)
    left, right = block.a, block.b
    onto_b = pd.merge_asof(left[["at", "place"]], right[["at", "place"]], on="at", suffixes=("_a", "_b"))
    onto_a = pd.merge_asof(right[["at", "place"]], left[["at", "place"]], on="at", suffixes=("_b", "_a"))
    onto_a = onto_a[left["at"].to_numpy()[onto_a["place_a"]] != onto_a["at"]]  # equal starts are found both ways
    links = pd.concat([onto_b, onto_a])
    # A group ends where tokens of both sides end; its A tokens come first in the text of groups.
    a_ends, b_ends = (np.isin(x["end"].to_numpy(), y["end"].to_numpy(), assume_unique=True) for x, y in ((left, right), (right, left)))
    a_group, b_group = (np.cumsum(ends) - ends for ends in (a_ends, b_ends))
    a_sizes, b_sizes = (np.bincount(group, minlength=int(a_ends.sum())) for group in (a_group, b_group))
    text = np.empty(len(left) + len(right), dtype=object)
    text[left["place"] + (np.cumsum(b_sizes) - b_sizes)[a_group]] = np.where(a_ends, a.last[left["id"]], a.between[left["id"]])
    text[right["place"] + np.cumsum(a_sizes)[b_group]] = np.where(b_ends, b.last[right["id"]], b.between[right["id"]])
    n = len(texts)
    n_a, n_b = (np.bincount(side["document"], minlength=n) for side in (left, right))
    until = np.cumsum(n_a + n_b)
    lists = lambda values, counts: pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), np.asarray(values, dtype=np.int32))
    return {
        "a_ids": lists(left["id"], n_a), "b_ids": lists(right["id"], n_b),
        "a_links": lists(np.bincount(links["place_a"], minlength=len(left)), n_a),
        "b_links": lists(np.bincount(links["place_b"], minlength=len(right)), n_b),
        "n_groups": pa.array(np.bincount(left["document"], a_ends, n).astype(np.int64)),
        "groups": pa.array(["".join(text[start:end])[:-1] for start, end in zip(until - n_a - n_b, until)], pa.string()),
    }


def vocabularies(spark: SparkSession, folder: str | None = None) -> Broadcast:
    """Both vocabulary files for all tasks, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as a, open(os.path.join(folder, PIECES), "rb") as b:
        return spark.sparkContext.broadcast({"files": (a.read(), b.read())})


def _blocks(texts: list[str]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BLOCK`` characters."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield start, i
            start, size = i, 0
        size += len(text)
    yield start, len(texts)


def align(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """``documents`` with the tokens of each whole ``text`` by both vocabularies, and how they overlap.

    ``a_ids`` and ``b_ids`` are the tokens of the text with a space before it. ``a_links`` and
    ``b_links`` tell how many tokens of the other side each one overlaps; repeated that often,
    both lists give the linked pairs in order. ``groups`` lists the ids between common ends, like
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts have no tokens, and neither have texts whose
    tokens don't spell them exactly. Columns of these names are replaced.
    """
    kept = documents.drop(*[c for c in documents.columns if c.lower() in ALIGNED])
    schema = T.StructType([*kept.schema.fields, *T._parse_datatype_string(", ".join(f"{c} {t}" for c, t in ALIGNED.items())).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "tokens" not in shared.value:  # a worker keeps them from task to task
            shared.value["tokens"] = byte_level(shared.value["files"][0]), piece_level(shared.value["files"][1])
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            for start, end in _blocks(texts):
                found = align_texts(texts[start:end], *shared.value["tokens"])
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, *found.values()], names=schema.names)

    return kept.mapInArrow(run, schema)


def _pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The linked ids of a batch as numbers ``a << 32 | b``, and each one's row."""
    a, b = (np.repeat(batch[ids].flatten().to_numpy(), batch[links].flatten().to_numpy()).astype(np.int64)
            for ids, links in (("a_ids", "a_links"), ("b_ids", "b_links")))
    row = np.repeat(np.arange(batch.num_rows), batch["a_ids"].value_lengths().to_numpy())
    return a << 32 | b, np.repeat(row, batch["a_links"].flatten().to_numpy())


def _slices(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """A batch in parts of few rows, which bounds what their links take."""
    return [batch.slice(at, ROWS) for at in range(0, batch.num_rows, ROWS)]


def count_pairs(aligned: DataFrame) -> DataFrame:
    """How often each two ids are linked: ``pair``, ``n``, and ``is_best`` if no other pair of its B id is more frequent.

    A pair is the number ``a << 32 | b``. Tasks count their pairs first, so frequent ones don't meet in one task.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = [np.unique(_pairs(rows)[0], return_counts=True) for rows in _slices(batch)]
            pair, place = np.unique(np.concatenate([pair for pair, _ in counts]), return_inverse=True)
            n = np.bincount(place, np.concatenate([n for _, n in counts]), len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])

    counts = aligned.select("a_ids", "b_ids", "a_links", "b_links").mapInArrow(count, "pair long, n long") \
        .groupBy("pair").agg(F.sum("n").alias("n")).withColumn("b", F.col("pair").bitwiseAND((1 << 32) - 1))
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return counts.join(most, "b").select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))


def score_links(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``count_sum``, the counts of its links' pairs, and ``n_best``, how many of these are best.

    ``aligned`` must be a written table, since its rows are numbered. The counts of at most
    ``common_pairs`` pairs, those above some frequency, go to every task; links of rarer ones
    are few and are joined.
    """
    above = 0
    if counts.count() > common_pairs:
        room = common_pairs
        for row in counts.groupBy("n").agg(F.count("*").alias("pairs")).orderBy(F.desc("n")).toLocalIterator():
            above, room = row["n"], room - row["pairs"]
            if room < 0:
                break
    common = counts.where(F.col("n") > above).orderBy("pair").toPandas()
    known = aligned.sparkSession.sparkContext.broadcast(
        (common["pair"].to_numpy(np.int64), common["n"].to_numpy(np.int64), common["is_best"].to_numpy(bool)))
    numbered = aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id())
    schema = T.StructType([*numbered.schema.fields, *T._parse_datatype_string("n_best long, count_sum long, _rare array<bigint>").fields])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        for batch in chain.from_iterable(map(_slices, batches)):
            pair, row = _pairs(batch)
            at = np.minimum(np.searchsorted(pairs, pair), max(0, len(pairs) - 1))
            found = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            at, rare = at[found], np.bincount(row[~found], minlength=batch.num_rows)
            total = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(total, row[found], n[at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.bincount(row[found], best[at], batch.num_rows).astype(np.int64)), pa.array(total),
                 pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32), pair[~found])], names=schema.names)

    scored = numbered.mapInArrow(score, schema)
    if not above:  # every pair was known
        return scored.drop("_row", "_rare")
    scored = stored(scored)
    rare = scored.select("_row", F.explode("_rare").alias("pair")).groupBy("_row", "pair").agg(F.count("*").alias("times")) \
        .join(counts, "pair").groupBy("_row").agg(F.sum(F.col("times") * F.col("n")).alias("_sum"),
                                                  F.sum(F.when(F.col("is_best"), F.col("times"))).alias("_best"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rare, "_row", "left").select(*aligned.drop("n_best", "count_sum").columns, added("n_best", "_best"), added("count_sum", "_sum"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows are read and go to Python ``ROWS`` at a time: with their tokens, the usual thousands take hundreds of megabytes."""
    before = {setting: spark.conf.get(setting) for setting in BATCH_SETTINGS}
    try:
        for setting in before:
            spark.conf.set(setting, ROWS)
        yield
    finally:
        for setting, rows in before.items():
            spark.conf.set(setting, rows)


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies overlap in every document under ``root``, scored by the whole corpus."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    links = F.aggregate("a_links", F.lit(0).cast("long"), lambda total, n: total + n)
    with small_batches(spark):
        aligned = stored(align(documents, vocabularies(spark)).select(
            "doc_id", "a_ids", "b_ids", "a_links", "b_links", "n_groups",
            F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")))
        return stored(score_links(aligned, stored(count_pairs(aligned))).select(
            "doc_id", F.size("a_ids").cast("long").alias("n_a"), F.size("b_ids").cast("long").alias("n_b"), "n_groups",
            links.alias("n_links"), "n_best", "count_sum", "groups_sha256"))
