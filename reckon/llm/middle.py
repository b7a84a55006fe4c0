"""Fill-in-the-middle training texts, assembled by a secondary sort.

A text is cut into prefix, middle and suffix, and the middle moves to the end behind marks that
tell the parts apart, so a model learns to fill gaps. Texts leave the cut as pieces of at most
``PIECE`` characters, keyed by document and place in the output. Spark sends all pieces of a
document to one partition and sorts them there, spilling to disk, so a task reads one piece
at a time and never joins a long text. Sorting the output's pieces once more by their place in
the original restores the text from the output and its form alone; the pieces are in the right
partition by then, so they are not shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import read
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

PREFIX, MIDDLE, SUFFIX = "<P>", "<M>", "<S>"
# Each part's place in the original text.
PLACE = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
ORDERS = {"plain": [""], "psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
PIECE = 1 << 15
# Bytes of text that a partition takes at most, apart from single longer texts.
PARTITION = 1 << 26


@dataclass(frozen=True)
class Plan:
    """How texts are changed: the seed of all choices, and the shares of changed and of suffix-first texts."""

    seed: int = 1
    changed_percent: int = 90
    suffix_first_percent: int = 20


@dataclass(frozen=True)
class Cut:
    """The form of a text of ``n`` characters, and where its middle and its suffix begin."""

    n: int
    form: str
    middle: int
    suffix: int


def choose(doc_id: int | None, text: str, plan: Plan) -> Cut:
    """The cut of a text, fixed by its id and length. Empty texts and those that hold a mark stay plain."""
    digest = sha256(f"{plan.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, change, order = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    n = len(text)
    middle, suffix = sorted((first % (n + 1), second % (n + 1)))
    if not text or any(mark in text for mark in PLACE) or change % 100 >= plan.changed_percent:
        return Cut(n, "plain", 0, n)
    return Cut(n, "spm" if order % 100 < plan.suffix_first_percent else "psm", middle, suffix)


def pieces(text: str, cut: Cut) -> Iterator[str]:
    """The output text in order; the first piece of a part begins with its mark."""
    spans = {"": (0, cut.n), PREFIX: (0, cut.middle), MIDDLE: (cut.middle, cut.suffix), SUFFIX: (cut.suffix, cut.n)}
    for mark in ORDERS[cut.form]:
        start, end = spans[mark]
        yield mark + text[start:min(start + PIECE, end)]
        for at in range(start + PIECE, end, PIECE):
            yield text[at:min(at + PIECE, end)]


def document_of(key: tuple) -> int:
    """Deals pieces out by document; its key is whether the id is null, the id, and a hash of the text."""
    return hash(key[:3])


def _assembled(documents: DataFrame, plan: Plan) -> RDD:
    """``((*document, place), (piece, cut))`` of all output texts, each document's in one partition and in order.

    Only the first piece of a text carries its cut. Rows that agree in id and text have the
    same keys, so their pieces stand side by side.
    """
    def cut_up(row) -> Iterator[tuple]:
        doc_id, text = row["doc_id"], row["text"] or ""
        cut = choose(doc_id, text, plan)
        for place, piece in enumerate(pieces(text, cut)):
            yield (doc_id is None, doc_id or 0, row["hash"], place), (piece, None if place else cut)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("hash"))
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PARTITION)
    return rows.rdd.flatMap(cut_up).repartitionAndSortWithinPartitions(partitions, document_of)


def transform(documents: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """The output texts as a table of pieces: ``doc_id``, ``text_hash``, ``form``, ``place`` and ``piece``.

    Joined by ``place``, a document's pieces are its output text. Null and empty texts give one
    empty piece. Rows that agree in id and text give each piece as often. Only ``doc_id`` and
    ``text`` are read.
    """
    def rows(sorted_pieces: Iterator[tuple]) -> Iterator[tuple]:
        for (no_id, doc_id, text_hash, place), (piece, cut) in sorted_pieces:
            form = cut.form if cut else form
            yield None if no_id else doc_id, text_hash, form, place, piece

    return documents.sparkSession.createDataFrame(
        _assembled(documents, plan).mapPartitions(rows), "doc_id long, text_hash long, form string, place int, piece string")


def _read_output(sorted_pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Digest of each output text, and its pieces without marks, keyed by their place in the original."""
    for document, own in groupby(sorted_pieces, lambda piece: piece[0][:3]):
        digest, part = sha256(), 0
        for (*_, place), same in groupby(own, lambda piece: piece[0]):
            piece, first_cut = next(same)[1]
            if place == 0:
                cut, copies = first_cut, 1 + sum(1 for _ in same)
            digest.update(piece.encode())
            if cut.form != "plain" and piece[:3] in PLACE:
                part, piece = PLACE[piece[:3]], piece[3:]
            yield (*document, part, place), piece
        yield (*document, len(PLACE), 0), (cut, copies, digest.hexdigest())


def _read_restored(sorted_pieces: Iterator[tuple]) -> Iterator[tuple]:
    """A row for each document once its pieces, now in their first order, have gone by."""
    digest = sha256()
    for (no_id, doc_id, _, part, _), piece in sorted_pieces:
        if part < len(PLACE):
            digest.update(piece.encode())
            continue
        cut, copies, output = piece
        spans = (None, None) if cut.form == "plain" else (cut.middle, cut.suffix - cut.middle)
        for _ in range(copies):
            yield None if no_id else doc_id, cut.n, cut.form, *spans, output, digest.hexdigest()
        digest = sha256()


def digest(documents: DataFrame, plan: Plan = Plan()) -> DataFrame:
    """Form, cut and SHA-256 of each output text, and of the text restored from it; one row per document.

    ``n``, ``prefix_chars`` and ``middle_chars`` count characters; the last two are null for plain
    texts. Null texts count as empty. Rows that agree in id and text get equal rows.
    """
    ordered = _assembled(documents, plan)
    restored = ordered.mapPartitions(_read_output, preservesPartitioning=True) \
        .repartitionAndSortWithinPartitions(ordered.getNumPartitions(), document_of)
    return documents.sparkSession.createDataFrame(
        restored.mapPartitions(_read_restored),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string")


def digest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the fill-in-the-middle form of every document under ``root``, and of the text restored from it."""
    return digest(read(spark, root, "documents").select("doc_id", "text"))
