"""Line deduplication by winnowing: later copies of repeated runs of lines are deleted.

A document is read as a sequence of line hashes. A window is the shortest run of lines from
or up to one line that holds ``min_chars`` characters; one long line can be a window. The smallest
hash in a window is its fingerprint (the last one of equals), so two documents that share a
window share a fingerprint at the same place in it. Positions are joined on fingerprints
first, which drops all windows around lines that no other text has, and then on the windows'
content. That extends each match to both sides for as long as the lines agree, since a longer
run is covered by its overlapping windows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import pack, read, row_key, stored, unpack
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

# Every repeated run of lines with this many characters, about 30 words, is found and deleted whole.
MIN_CHARS = 160


def line_windows(text: str | None, min_chars: int = MIN_CHARS) -> list[tuple[int, int, int, int]]:
    """First and last line, fingerprint and content hash of each window; blank lines don't count."""
    lines = [(i, line.strip()) for i, line in enumerate((text or "").split("\n"))]
    lines = [(i, line) for i, line in lines if line]
    reach = np.cumsum([0, *(len(line) for _, line in lines)])
    ends = np.searchsorted(reach, reach[:-1] + min_chars).tolist()
    starts = (np.searchsorted(reach, reach[1:] - min_chars, side="right") - 1).tolist()
    runs = {(start, end) for start, end in enumerate(ends) if end <= len(lines)}
    runs |= {(start, end) for end, start in enumerate(starts, 1) if start >= 0}
    hashes = [xxhash.xxh64_intdigest(line.encode("utf-8", "replace")) - (1 << 63) for _, line in lines]
    found = []
    for start, end in sorted(runs):
        inside = hashes[start:end]
        content = inside[0] if len(inside) == 1 else xxhash.xxh64_intdigest(repr(inside)) - (1 << 63)
        found.append((lines[start][0], lines[end - 1][0], min(inside), content))
    return found


def repeated_runs(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The lines that repeat a run of an earlier document or of an earlier place: ``key``, ``lines``.

    ``key`` is the ``row_key`` of the document. Earlier means a smaller key, then a smaller line number.
    """
    of = F.pandas_udf(lambda texts: pd.Series([line_windows(text, min_chars) for text in texts], dtype=object),
                      "array<struct<first int, last int, print long, content long>>")
    windows = documents.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), of("text").alias("windows"))
    windows = stored(windows.select("key", F.inline("windows")))
    shared = windows.select("print", "key", "first").groupBy("print").count().where("count > 1").select("print")
    matched = windows.join(shared, "print", "left_semi")
    place = F.struct("key", "first")
    origin = matched.groupBy("content").agg(F.min(place).alias("origin"), F.count("*").alias("copies")) \
        .where("copies > 1").drop("copies")
    later = matched.join(origin, "content").where(place > F.col("origin"))
    return later.select("key", F.sequence("first", "last").alias("lines")).distinct().groupBy("key") \
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("lines"))


def delete_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``documents`` without later repeated runs of lines, and ``n_deleted_lines``.

    The first occurrence of every line stays, so no content is lost. Runs shorter than
    ``min_chars`` stay too. Null texts stay null. Rows that repeat both id and text are one
    document and get the same text. If there is a column ``n_chars`` it is counted anew.
    """
    deleted = repeated_runs(documents, min_chars).withColumnRenamed("key", "of")
    joined = pack(documents, key=row_key(F.col("doc_id"), F.col("text"))) \
        .join(deleted, F.col("key") == F.col("of"), "left") \
        .select("row", "lines", F.col("row.text").alias("text"), F.split("row.text", "\n").alias("split"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("split") - 1), F.col("lines"))
    text = F.when(F.col("lines").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("split", i)), "\n"))
    joined = joined.select("row", F.coalesce(F.size("lines"), F.lit(0)).alias("n_deleted_lines"), text.alias("text"))
    counted = {"n_chars": F.length("text").cast("long")} if "n_chars" in documents.columns else {}
    return unpack(joined, text=F.col("text"), **counted, n_deleted_lines=F.col("n_deleted_lines"))


def clean_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` without the runs of lines that repeat earlier ones."""
    return delete_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """``documents`` without later repeated runs of lines; those left without a word go. ``root`` is not read."""
    cleaned = delete_repeated_lines(documents)
    emptied = (F.col("n_deleted_lines") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*[F.col(f"`{c}`") for c in documents.columns])
