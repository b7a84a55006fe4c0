"""Byte-pair encoding and decoding with an automaton compiled from the merges.

The automaton reads tokens and accepts exactly the sequences that merging would leave. It
starts with one state that every byte leads back to. Each merge ``u v -> w``, taken in order
of priority, adds a gadget: after ``u`` the arc ``v`` is cut, since that pair would have been
merged, and every state that had the arc ``u`` gets an arc ``w`` to where ``u v`` led. A state
is thus fixed by the last token read, and whether an arc exists follows from the gadgets of
the two tokens' parts. The automaton reads that off their build times and keeps the answer
in its transition table, so only arcs that texts use take memory. A word has one accepted path.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.llm.frames import read
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

VOCABULARY = "byte_bpe_50k.json"
# How byte-level vocabularies of this family cut a text into words before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of a token's beginning that tell how long it can get.
HEAD = 4
# Distinct words, and parts of texts, whose ids a task remembers.
REMEMBERED = 400_000
# Longer ones are read anew each time, so that memory has a bound also in texts without spaces.
LONGEST_REMEMBERED = 64


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and that byte."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Automaton(dict):
    """The automaton of one vocabulary, and a dictionary of the parts of texts read lately with their tokens.

    ``arcs`` is the transition table and ``labels`` holds the bytes of each arc.
    """

    def __init__(self, specification: str):
        super().__init__()
        content = json.loads(specification)
        letters = byte_letters()
        spell = lambda token: bytes(letters[c] for c in token)
        self.labels = {i: spell(token) for token, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {label: i for i, label in self.labels.items()}
        self.labels |= {i: text.encode() for text, i in self.special.items()}
        # Build time and parts of each token; single bytes are there from the start.
        self.built = {i: 0 for label, i in ids.items() if len(label) == 1}
        self.parts: dict[int, tuple[int, int]] = {}
        self.cut: dict[tuple[int, int], int] = {}
        for time, merge in enumerate(content["model"]["merges"], 1):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            left, right = spell(left), spell(right)
            whole = ids[left + right]
            left, right = ids[left], ids[right]
            # The gadget makes arcs only where both parts could follow each other until now.
            if whole not in self.built and left in self.built and right in self.built and self._open(left, right, time):
                self.built[whole], self.parts[whole] = time, (left, right)
            self.cut[left, right] = time
        self.arcs: dict[int, bool] = {}
        self.words: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(max(self.labels) + 1)]
        self.split = regex.compile(WORDS)
        self.marked = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.wide = re.compile(r"\s \s")
        spelled = [self.labels.get(i, b"") for i in range(max(self.labels) + 1)]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.length = np.array([len(label) for label in spelled])
        self.begin = np.cumsum(self.length) - self.length
        self.token = {label: i for label, i in ids.items() if i in self.built}
        # The length of the longest token with each beginning.
        self.reach: dict[bytes, int] = {}
        for label in self.token:
            self.reach[label[:HEAD]] = max(len(label), self.reach.get(label[:HEAD], HEAD - 1))

    def _open(self, state: int, token: int, until: int) -> bool:
        """Whether the arc exists before the merge ``until``.

        Follows both tokens' gadgets back to the bytes that meet; no pair on the way may have
        been cut before the later of the two was copied.
        """
        while self.cut.get((state, token), until) >= until:
            left, right = self.built[state], self.built[token]
            if not left and not right:
                return True
            if left > right:  # the state began as a copy of the one after its right part
                until, state = left, self.parts[state][1]
            else:  # the arc began as a copy of that of its left part, its own merge's cut made first
                until, token = right + 1, self.parts[token][0]
        return False

    def read_word(self, word: str) -> bytes:
        """The tokens on the accepted path of a word: long arcs first, back where a state has no way on."""
        spelled = word.encode()
        size, at, path, dead = len(spelled), 0, [], set()
        token, arcs, reach = self.token, self.arcs, self.reach
        end = min(size, reach.get(spelled[:HEAD], HEAD - 1))
        while at < size:
            piece = token.get(spelled[at:end])
            if piece is not None:
                is_open = True
                if path:
                    pair = path[-1] << 32 | piece
                    is_open = arcs.get(pair)
                    if is_open is None:
                        is_open = arcs[pair] = self._open(path[-1], piece, len(self.cut) + 1)
                if is_open and not (dead and (end, piece) in dead):
                    path.append(piece)
                    at = end
                    end = min(size, at + reach.get(spelled[at:at + HEAD], HEAD - 1))
                    continue
            end -= 1
            while end == at:
                piece = path.pop()
                dead.add((at, piece))
                at, end = at - len(self.labels[piece]), at - 1
        found = b"".join([self.packed[i] for i in path])
        if len(word) <= LONGEST_REMEMBERED:
            self.words[word] = found
        return found

    def __missing__(self, part: str) -> bytes:
        """The tokens of a part of a text that is cut into words on its own."""
        known = self.words
        found = b"".join([known.get(word) or self.read_word(word) for word in self.split.findall(part)])
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = found
        return found

    def _parts(self, text: str) -> list[str]:
        """Parts that are cut into words alike on their own and in the text.

        A word takes the space before it along, so every space begins a part, unless it is
        inside a longer run of white space, which stays together.
        """
        if self.wide.search(text):
            return self.split.findall(text)
        first, *others = text.split(" ")
        return [first, *[" " + part for part in others]]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; strings of special tokens in it become those tokens."""
        for known in (self, self.words):
            if len(known) > REMEMBERED:
                known.clear()
        found, at = [], 0
        for mark in self.marked.finditer(text):
            found += [*map(self.__getitem__, self._parts(text[at:mark.start()])), self.packed[self.special[mark[0]]]]
            at = mark.end()
        found += map(self.__getitem__, self._parts(text[at:]))
        return np.frombuffer(b"".join(found), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the arcs taken, put together; bytes that are no UTF-8 become U+FFFD."""
        length = self.length[ids]
        ends = np.cumsum(length)
        place = np.repeat(self.begin[ids] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
        return self.spelling[place].tobytes().decode("utf-8", "replace")


def vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """A vocabulary file for all tasks; without ``path``, the one in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return spark.sparkContext.broadcast({"file": file.read()})


def _per_row(documents: DataFrame, shared: Broadcast, result: T.StructField, work) -> DataFrame:
    """``documents`` with the column ``result``, made from slices of rows by ``work(automaton, rows)``.

    A Python worker keeps a broadcast value from task to task. The automaton is kept in it, so
    that each worker compiles it once and remembers the words of its earlier tasks.
    """
    kept = documents.drop(result.name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # nothing here makes reference cycles, and the dictionaries are slow to scan
        try:
            if "automaton" not in shared.value:
                shared.value["automaton"] = Automaton(shared.value["file"])
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256)
                    yield pa.RecordBatch.from_arrays([*rows.columns, work(shared.value["automaton"], rows)],
                                                     names=[*rows.schema.names, result.name])
        finally:
            gc.enable()

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, result]))


def encode(documents: DataFrame, shared: Broadcast) -> DataFrame:
    """``documents`` with the token ids of each whole ``text`` in ``token_ids``; a null text counts as empty."""
    def ids(automaton: Automaton, rows: pa.RecordBatch) -> pa.Array:
        found = [automaton.encode(text or "") for text in rows["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(found))

    return _per_row(documents, shared, T.StructField("token_ids", T.ArrayType(T.IntegerType())), ids)


def decode(encoded: DataFrame, shared: Broadcast) -> DataFrame:
    """``encoded`` with the text of each row's ``token_ids`` in ``decoded``; null ids count as none."""
    def text(automaton: Automaton, rows: pa.RecordBatch) -> pa.Array:
        ids = rows["token_ids"]
        flat, ends = ids.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        return pa.array([automaton.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.string())

    return _per_row(encoded, shared, T.StructField("decoded", T.StringType()), text)


def digest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count, and SHA-256 of the ids and of the decoded text, of every document under ``root``."""
    shared = vocabulary(spark)
    tokens = encode(read(spark, root, "documents").select("doc_id", "text"), shared).drop("text")
    return decode(tokens, shared).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def add_tokens(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` with their texts' ``token_ids`` and the text ``decoded`` from them. ``root`` is not read."""
    shared = vocabulary(spark)
    return decode(encode(documents, shared), shared)
