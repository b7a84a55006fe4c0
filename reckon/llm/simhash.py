"""SimHash near-duplicates, found with a hierarchical index in Gray order.

A document's fingerprint has one bit per majority vote of its shingles' hashes, so similar
texts differ in few bits. To link all fingerprints within ``max_bits`` of each other, the
index's upper nodes are masked bit patterns: the bits are cut into ``max_bits + 1`` bands, two
linked fingerprints agree in one band at least, and all fingerprints that share a band's
pattern form one node. Below it they are sorted by Gray rank, which keeps patterns of few
differing bits together, and packed into a tree whose nodes know the bits all their members
share. Two nodes whose shared bits already differ too often are pruned with all they hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.components import connected
from reckon.llm.frames import pack, read, stored, unpack
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE = 3
MAX_BITS = 3
FAN_OUT = 8
# Fingerprints that one task links at a time; larger nodes are cut by a further band.
NODE_ROWS = 50_000
# Node pairs compared in one vector operation.
FRONT = 1 << 20


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles: XXH64 with seed 42, ASCII capitals lowered, majority of bits."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    first = starts[:max(1, len(words) - shingle + 1)].tolist()
    last = ends[min(shingle, len(words)) - 1:].tolist()
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(first), 1 << 16):
        spans = zip(first[at:at + (1 << 16)], last[at:at + (1 << 16)])
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * votes > len(first)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Place of each 64-bit pattern in the Gray code's order."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _smallest_label(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Labels after joining the sets of a[i] and b[i]; each label is the smallest index of its set."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label = label[label]


def link_nodes(group: np.ndarray, prints: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For rows sorted by group: the first row each one is linked with, over any number of links within its group.

    Searches the Gray-ordered trees of all groups at once. Pairs of subtrees are dropped when
    the bits that each shares throughout differ more than ``max_bits`` times, or when all they
    hold is linked already.
    """
    order = np.lexsort((gray_rank(prints), group))
    group, prints = group[order], prints[order]
    n = len(prints)
    label = np.arange(n)
    near = (group[1:] == group[:-1]) & (np.bitwise_count(prints[1:] ^ prints[:-1]) <= max_bits)
    label = _smallest_label(n, np.flatnonzero(near), np.flatnonzero(near) + 1, label)
    # A level's nodes: first row, end, bits set in all members, bits set in any.
    edges = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    levels = [(np.arange(n), np.arange(n) + 1, prints, prints, group)]
    while len(levels[-1][0]) > len(edges):
        first, end, every, some, of = levels[-1]
        opens = np.concatenate([[True], of[1:] != of[:-1]])
        begin = np.flatnonzero(opens)
        place = np.arange(len(of)) - np.repeat(begin, np.diff(np.append(begin, len(of))))
        cut = np.flatnonzero(place % FAN_OUT == 0)
        last = np.append(cut[1:], len(of)) - 1
        levels.append((first[cut], end[last], np.bitwise_and.reduceat(every, cut),
                       np.bitwise_or.reduceat(some, cut), of[cut]))
    top = len(levels) - 1
    roots = np.arange(len(levels[top][0]))
    work = [(top, roots, roots)]
    while work:
        level, a, b = work.pop()
        if len(a) > FRONT:
            work += [(level, a[i:i + FRONT], b[i:i + FRONT]) for i in range(0, len(a), FRONT)]
            continue
        first, end, every, some, _ = levels[level]
        differ = (every[a] & ~some[b]) | (every[b] & ~some[a])
        keep = np.bitwise_count(differ) <= max_bits
        a, b = a[keep], b[keep]
        if level == 0:
            label = _smallest_label(n, a, b, label)
            continue
        low, high = np.minimum.reduceat(label, first), np.maximum.reduceat(label, first)
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        a, b = a[~joined], b[~joined]
        starts = np.append(np.searchsorted(levels[level - 1][0], first), len(levels[level - 1][0]))
        count = np.diff(starts)
        step = max(1, FRONT // FAN_OUT ** 2)
        for i in range(0, len(a), step):
            x, y = a[i:i + step], b[i:i + step]
            pairs = count[x] * count[y]
            which = np.repeat(np.arange(len(x)), pairs)
            k = np.arange(len(which)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
            left, right = starts[x[which]] + k // count[y[which]], starts[y[which]] + k % count[y[which]]
            ordered = left <= right if level > 1 else left < right
            work.append((level - 1, left[ordered], right[ordered]))
    found = np.empty(n, dtype=np.int64)
    found[order] = order[label]
    return found


def _link_batches(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within runs of equal ``node``, which may go on from batch to batch."""
    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        prints = rows["print"].to_numpy()
        if not len(rows):
            return pd.DataFrame({"a": prints, "b": prints})
        group = (rows["node"].to_numpy()[1:] != rows["node"].to_numpy()[:-1]).cumsum()
        root = link_nodes(np.concatenate([[0], group]), prints.view(np.uint64), max_bits)
        other = root != np.arange(len(root))
        return pd.DataFrame({"a": prints[other], "b": prints[root[other]]})

    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        open_from = int(np.searchsorted(rest["node"].to_numpy(), rest["node"].iloc[-1]))
        if open_from:
            yield linked(rest.iloc[:open_from])
            rest = rest.iloc[open_from:]
    if rest is not None:
        yield linked(rest)


def _nodes(prints: DataFrame, free: list[int], max_bits: int) -> tuple[DataFrame, list[list[int]]]:
    """Each fingerprint once for every band of its ``free`` bits, beside the node of its pattern there."""
    bands = [list(map(int, band)) for band in np.array_split(free, max_bits + 1)]
    masks = [int(np.array([sum(1 << bit for bit in band)], dtype=np.uint64).view(np.int64)[0]) for band in bands]
    nodes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.xxhash64("within", F.lit(i), F.col("print").bitwiseAND(F.lit(mask))).alias("node"))
        for i, mask in enumerate(masks)]))
    return prints.select("print", nodes.alias("at")).select("print", "at.band", "at.node"), bands


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS, node_rows: int = NODE_ROWS) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct fingerprints in ``print`` within ``max_bits`` of each other.

    They connect the same sets as all pairs would, with fewer rows than members in each node.
    A node of more than ``node_rows`` fingerprints is cut by the bands of its remaining bits:
    members that differ in ``max_bits`` of those still agree in one band.
    """
    waiting = [(prints.select("print", F.lit(0).cast("long").alias("within")), list(range(64)))]
    ready = []
    while waiting:
        table, free = waiting.pop()
        nodes, bands = _nodes(table, free, max_bits)
        large = nodes.groupBy("band", "node").count().where(F.col("count") > node_rows).select("band", "node")
        hot = [row["band"] for row in large.select("band").distinct().collect()]
        if hot and len(free) > 2 * (max_bits + 1):
            for band in hot:
                rows = nodes.join(large.where(F.col("band") == band), ["band", "node"], "left_semi")
                waiting.append((rows.select("print", F.col("node").alias("within")),
                                [bit for bit in free if bit not in bands[band]]))
            nodes = nodes.join(large, ["band", "node"], "left_anti")
        ready.append(nodes.select("print", "node"))
    shared = reduce(DataFrame.union, ready).repartition("node").sortWithinPartitions("node")
    return shared.mapInPandas(lambda batches: _link_batches(batches, max_bits), "a long, b long")


def with_simhash(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``documents`` with the column ``simhash``, a signed 64-bit fingerprint of ``text``."""
    of = F.pandas_udf(lambda texts: pd.Series(
        np.array([fingerprint(text, shingle) for text in texts], dtype=np.uint64).view(np.int64)), "long")
    return unpack(pack(documents, simhash=of(F.col("text").cast("string"))), simhash=F.col("simhash"))


def near_duplicates(printed: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Documents with ``simhash``, each with the ``component_id`` of its group of near-duplicates.

    The component id is the smallest ``doc_id`` that can be reached over fingerprints that
    differ in ``max_bits`` or fewer. Texts without words, null ones included, have fingerprint
    zero and are linked like all others. A group is named by a null id only if it has no other.
    ``simhash_group`` is one value per group, also where ids are null or repeated.
    """
    groups = stored(printed.groupBy(F.col("simhash").alias("print")).agg(F.min("doc_id").alias("least")))
    roots = connected(similar_prints(groups, max_bits))
    named = groups.join(roots, F.col("print") == F.col("node"), "left") \
        .select("print", "least", F.coalesce("root", "print").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    components = named.select("print", "root").join(least, "root")
    joined = pack(printed, simhash=F.col("simhash")).join(components, F.col("simhash") == F.col("print"))
    return unpack(joined, component_id=F.col("component_id"), simhash_group=F.col("root"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint in hexadecimal digits and group of every document under ``root``."""
    printed = stored(with_simhash(read(spark, root, "documents").select("doc_id", "text")).drop("text"))
    return near_duplicates(printed).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest id. ``root`` is not read."""
    grouped = near_duplicates(stored(with_simhash(documents)))
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["simhash_group"])
    return first.select(*[F.col(f"`{c}`") for c in documents.columns])
