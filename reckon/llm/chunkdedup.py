"""Substring deduplication with content-defined chunks.

A gear hash rolls over the bytes of each text, and a chunk ends where the hash is small. Where
chunks end depends on the last ``GEAR_BYTES`` bytes alone, so text inserted before a passage
shifts the passage but not its chunks. Overlapping runs of chunks, each long enough to be no
common phrase, are deduplicated by digest: a run is cut out of a later text only if it occurred
before in one piece, so new sentences made of known phrases stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reckon.llm.frames import pack, read, row_key, stored, unpack
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

GEAR_BYTES = 16
MEAN_BYTES = 24
# Shortest repeat that is deleted: about 16 words, found within any repeated passage of 50.
MIN_BYTES = 96
GEAR = np.frombuffer(b"".join(xxhash.xxh64_digest(bytes([b]))[:2] for b in range(256)), "<u2")


def chunk_ends(data: bytes) -> np.ndarray:
    """Ends of the content-defined chunks of UTF-8 ``data``, never inside a character."""
    if not data:
        return np.zeros(0, dtype=np.int64)
    letters = np.frombuffer(data, np.uint8)
    rolled = GEAR[letters]
    width = 1
    while width < GEAR_BYTES:  # the hash of 2 w bytes from two hashes of w bytes
        longer = rolled.copy()
        longer[width:] += rolled[:-width] << np.uint16(width)
        rolled, width = longer, 2 * width
    small = rolled < (1 << 16) // MEAN_BYTES
    small[:-1] &= (letters[1:] & 0xC0) != 0x80
    small[-1] = True
    return np.flatnonzero(small) + 1


def run_spans(data: bytes, min_bytes: int = MIN_BYTES) -> np.ndarray:
    """Start and end byte, in one number, of the shortest runs of at least ``min_bytes`` from or up to each chunk.

    These runs cover every longer one, so a long repeat is found whole by its parts.
    """
    ends = chunk_ends(data)
    starts = np.append(0, ends[:-1])[:len(ends)]
    until = np.searchsorted(ends, starts + min_bytes)
    since = np.searchsorted(starts, ends - min_bytes, side="right") - 1
    onward, back = until < len(ends), since >= 0
    return np.unique(np.concatenate([starts[onward] << 32 | ends[until[onward]], starts[since[back]] << 32 | ends[back]]))


def _run_rows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows = batch.slice(at, 512)
            digests, spans = [], []
            for text in rows["text"].to_pylist():
                data = (text or "").encode("utf-8", "replace")
                spans.append(run_spans(data, min_bytes))
                digests += [xxhash.xxh64_intdigest(data[span >> 32:span & 0xFFFFFFFF]) for span in spans[-1].tolist()]
            of = pa.array(np.repeat(np.arange(rows.num_rows), [len(own) for own in spans]))
            yield pa.RecordBatch.from_arrays(
                [rows["id"].take(of), rows["check"].take(of), pa.array(np.concatenate(spans)),
                 pa.array(np.array(digests, dtype=np.uint64).view(np.int64))], names=["id", "check", "span", "digest"])


def _cut(text: str, spans: np.ndarray, min_bytes: int) -> tuple[str, int]:
    """``text`` without the bytes that ``spans`` cover in stretches of ``min_bytes`` or more, and the count of these."""
    spans, data = np.sort(spans), text.encode("utf-8", "replace")
    first, last = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    opens = np.append(True, first[1:] > last[:-1])
    first, last = first[opens], last[np.append(opens[1:], True)]
    long = last - first >= min_bytes
    parts, at = [], 0
    for a, b in zip(first[long].tolist(), last[long].tolist()):
        parts.append(data[at:a])
        at = b
    return b"".join([*parts, data[at:]]).decode("utf-8"), int(long.sum())


def delete_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``documents`` without passages that occurred before, and ``n_repeats``, the number cut from each.

    A passage's first occurrence, by id (nulls first) and place, stays, also where a text that
    repeats itself overlaps it. Null and empty texts stay as they are. Rows that repeat both id and text are one document and get the same text.
    """
    key = row_key(F.col("doc_id"), F.col("text"))
    keyed = documents.select(key.alias("key"), "text").select("key.id", F.col("key.text").alias("check"), "text")
    runs = keyed.mapInArrow(lambda batches: _run_rows(batches, min_bytes), T.StructType([
        keyed.schema["id"], T.StructField("check", T.LongType()), T.StructField("span", T.LongType()),
        T.StructField("digest", T.LongType())]))
    order = F.struct("id", "check", "span")
    alike = Window.partitionBy("digest").orderBy("id", "check", "span")
    later = runs.select("id", "check", "span", F.first(order).over(alike).alias("origin")).where(order > F.col("origin"))
    start, end = F.shiftright("span", 32), F.col("span").bitwiseAND(0xFFFFFFFF)
    own = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("check") == F.col("origin.check"))
    start = F.when(own, F.greatest(start, F.col("origin.span").bitwiseAND(0xFFFFFFFF))).otherwise(start)
    repeats = stored(later.groupBy(F.struct("id", F.col("check").alias("text")).alias("repeated"))
                     .agg(F.collect_set(F.shiftleft(start, 32).bitwiseOR(end)).alias("spans")))

    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = [(t, 0) if t is None or s is None else _cut(t, np.asarray(s), min_bytes) for t, s in zip(texts, spans)]
        return pd.DataFrame(found, columns=["text", "n"])

    packed = pack(documents, key=key)
    joined = packed.join(repeats, F.col("key") == F.col("repeated"), "left")
    joined = joined.select("row", F.pandas_udf(cut, "text string, n long")("row.text", "spans").alias("new"))
    return unpack(joined, text=F.col("new.text"), n_repeats=F.col("new.n"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without the passages that earlier documents or places have."""
    return delete_repeats(read(spark, root, "documents").select("doc_id", "text"))
