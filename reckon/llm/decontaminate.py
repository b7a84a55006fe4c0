"""Benchmark decontamination by the q-gram lemma.

If a text holds a benchmark item with at most e edits, then at least n - q + 1 - q e of the
item's n - q + 1 q-grams occur there on diagonals no more than e apart. Documents are
searched in one pass against the items' grams. At least one stretch of any match is dense in
them. All grams within an item's length of dense stretches are counted for each item in
overlapping bands of diagonals, and the bands that reach the bound are verified by an alignment
inside the band.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.llm.frames import read
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

Q = 8
# Edits allowed for each character of an item.
EDIT_RATE = 0.05
STRETCH = 128
# Items are searched in blocks of about this many characters, which bounds what tasks hold.
BLOCK_CHARS = 2_000_000
# Bytes of a text that are searched at once.
PART = 1 << 16
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def plain(text: str | None) -> bytes:
    """Lower-cased ASCII letters, single spaces between words."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def grams(line: bytes) -> np.ndarray:
    """The q-gram that starts at each byte, as one number."""
    return np.ndarray((max(0, len(line) - Q + 1),), "<u8", line, 0, (1,))


def distance(item: bytes, region: bytes, width: int) -> int:
    """Edits between ``item`` and the part of ``region`` nearest to it that starts before ``width``."""
    y = np.frombuffer(region.ljust(len(item) + width, b"\0"), np.uint8)
    step = np.arange(width)
    row = np.zeros(width, dtype=np.int64)
    for i, x in enumerate(item):
        skipped = np.append(row[1:], len(item) + 1) + 1
        row = np.minimum(row + (y[i:i + width] != x), skipped)
        row = np.minimum.accumulate(row - step) + step
    return int(row.min())


@dataclass
class Items:
    """Benchmark items with their grams in order, ready for searching."""

    ids: list[int]
    lines: list[bytes]
    rate: float = EDIT_RATE

    def __post_init__(self) -> None:
        size = np.array([len(line) for line in self.lines])
        self.edits = (size * self.rate).astype(np.int64)
        self.edits = np.minimum(self.edits, (size - Q) // Q)
        self.bound = size - Q + 1 - Q * self.edits
        all_grams = np.concatenate([grams(line) for line in self.lines])
        order = np.argsort(all_grams, kind="stable")
        self.grams = all_grams[order]
        self.item = np.repeat(np.arange(len(size)), size - Q + 1)[order]
        self.place = np.concatenate([np.arange(n - Q + 1) for n in size])[order]
        self.shift = np.uint64(64 - max(16, int(len(all_grams) * 16).bit_length()))
        self.seen = np.zeros(1 << (64 - int(self.shift)), dtype=bool)
        self.seen[(self.grams * SPREAD) >> self.shift] = True
        stretches = -(-(size - Q + 1 + self.edits) // STRETCH)
        self.least = int((-(-self.bound // stretches)).min())
        self.band = int(self.edits.max()) + 1
        self.reach = int((size + self.edits).max())

    def search(self, lines: list[bytes]) -> list[list[int]]:
        """The ids of the items found in each line.

        Long lines are searched in parts that overlap by more than any match is long.
        """
        found: list[set[int]] = [set() for _ in lines]
        parts = [(i, line[at:at + PART + self.reach]) for i, line in enumerate(lines) for at in range(0, max(1, len(line)), PART)]
        while parts:
            size = np.cumsum([len(part) for _, part in parts])
            n = max(1, int(np.searchsorted(size, 2 * PART)))
            for (i, _), ids in zip(parts[:n], self._search([part for _, part in parts[:n]])):
                found[i] |= ids
            parts = parts[n:]
        return [sorted(ids) for ids in found]

    def _search(self, lines: list[bytes]) -> list[set[int]]:
        """The items in each of some lines, which are put together for it."""
        found: list[set[int]] = [set() for _ in lines]
        text = (b"\0" * Q).join(lines)
        starts = np.cumsum([0, *(len(line) + Q for line in lines)])
        hit = self.seen[(grams(text) * SPREAD) >> self.shift]
        count = np.concatenate([[0], np.cumsum(hit, dtype=np.int32)])
        until = np.minimum(np.arange(STRETCH, len(hit) + STRETCH), len(hit))
        dense = np.flatnonzero(count[until] - count[:-1] >= self.least)
        if not len(dense):
            return found
        change = np.zeros(len(hit) + 1, dtype=np.int32)
        np.add.at(change, np.maximum(dense - self.reach, 0), 1)
        np.add.at(change, np.minimum(until[dense] + self.reach, len(hit)), -1)
        at = np.flatnonzero(hit & (np.cumsum(change[:-1]) > 0))
        # Of equal grams within a band's width, the first and the last meet all bands that the others meet.
        at = at[np.argsort(grams(text)[at], kind="stable")]
        gram, cell = grams(text)[at], at // self.band
        new = np.append(True, (gram[1:] != gram[:-1]) | (cell[1:] != cell[:-1]))
        keep = new | np.append(new[1:], True)
        at, gram = at[keep], gram[keep]
        low, high = np.searchsorted(self.grams, gram), np.searchsorted(self.grams, gram, side="right")
        times = high - low
        which = np.repeat(np.arange(len(at)), times)
        entry = np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + low[which]
        item, diagonal = self.item[entry], at[which] - self.place[entry]
        # Bands of twice the width in steps of one: any run of diagonals as wide as the edits lies in one.
        band = diagonal // self.band
        key = np.concatenate([band, band - 1]) * len(self.ids) + np.concatenate([item, item])
        # A gram of the item counts once in a band, however often the text repeats it there.
        once = np.unique(key * self.reach + np.concatenate([self.place[entry]] * 2))
        key, shared = np.unique(once // self.reach, return_counts=True)
        key = key[shared >= self.bound[key % len(self.ids)]]
        for k in key.tolist():
            i, first = k % len(self.ids), k // len(self.ids) * self.band
            edits, item_line = int(self.edits[i]), self.lines[i]
            doc = int(np.searchsorted(starts, min(max(first + self.band, 0), len(text)), side="right")) - 1
            for d in {max(doc - 1, 0), min(doc, len(lines) - 1), min(doc + 1, len(lines) - 1)}:
                ahead = max(0, int(starts[d]) - first + edits)  # diagonals that begin before the document
                begin = first - edits + ahead
                end = min(first + 2 * self.band + len(item_line) + 2 * edits, int(starts[d + 1]) - Q)
                if self.ids[i] in found[d] or end - begin < len(item_line) - edits:
                    continue
                region = b"\0" * ahead + text[begin:end]
                if item_line in region or distance(item_line, region, 2 * self.band + 2 * edits + 1) <= edits:
                    found[d].add(self.ids[i])
        return found


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list[int], list[bytes]]]:
    """The benchmark's items, a bounded number of characters at a time."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").dropna().distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        lines = [(row["item_id"], plain(row["text"])) for row in rows]
        lines = [(i, line) for i, line in lines if len(line) >= Q]
        if lines:
            yield [i for i, _ in lines], [line for _, line in lines]


def mark_contaminated(documents: DataFrame, benchmark: DataFrame, edit_rate: float = EDIT_RATE,
                      block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``documents`` with ``benchmark_items``, the ids of the items that each text holds, in order.

    An item is held if the text has it with at most ``edit_rate`` edits for each of its
    characters, apart from the case of ASCII letters and the width of white space. Null and
    empty texts hold none. Items without id or text, or of fewer than eight characters, are
    not searched. Every block of items is searched in all documents, without a shuffle.
    """
    result = T.StructField("benchmark_items", T.ArrayType(T.LongType()))
    marked = documents.withColumn(result.name, F.array().cast(result.dataType))
    column = marked.columns.index(result.name)
    schema = T.StructType([result if i == column else field for i, field in enumerate(marked.schema.fields)])
    for ids, lines in _blocks(benchmark, block_chars):
        shared = documents.sparkSession.sparkContext.broadcast((ids, lines))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = Items(*shared.value, rate=edit_rate)
            for batch in batches:
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256)
                    found = items.search([plain(text) for text in rows["text"].to_pylist()])
                    before = rows.column(column).to_pylist()
                    both = pa.array([sorted({*a, *b}) for a, b in zip(before, found)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays(
                        [both if i == column else values for i, values in enumerate(rows.columns)], names=rows.schema.names)

        marked = marked.mapInArrow(search, schema)
    return marked


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` with the benchmark items in its text and whether there are any."""
    marked = mark_contaminated(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return marked.select("doc_id", "benchmark_items", (F.size("benchmark_items") > 0).alias("contaminated"))


def drop_contaminated(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """The documents without any item of the benchmark under ``root``, unchanged."""
    marked = mark_contaminated(documents, read(spark, root, "benchmark"))
    return marked.where(F.size("benchmark_items") == 0).select(*[F.col(f"`{c}`") for c in documents.columns])
