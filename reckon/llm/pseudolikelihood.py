"""Language-model scores by masked pseudo-likelihood.

A small network sees ``REACH`` words on each side of a masked one and predicts it. A document's
score is the sum of the log-probabilities of all its words, each masked in turn, so text that
no neighbourhood explains scores low.

The network knows every word that occurs ``KNOWN_COUNT`` times in the corpus, so its vocabulary
grows with the corpus; ``MOST_WORDS`` bounds the memory that it takes in each task. All other words
are read as classes of endings. The softmax over the vocabulary is split into a path of two-way
choices down a Huffman tree, which takes about ten products a word however large the vocabulary is.

Tasks train copies of the network on their own texts. After each pass, Spark averages the rows
that tasks have changed, weighted by how often each task used them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.frames import WORD_BREAK, pack, read, stored, unpack
from reckon.session import ship_with_tasks

ship_with_tasks(__name__)

MARKS = ".,;:!?\"'()"
ENDINGS = 32
EDGE = 0
KNOWN_COUNT = 50
MOST_WORDS = 1 << 18
REACH = 3
HIDDEN = 32
PASSES = 2
# Share of the words that a pass masks and learns to predict; it reads all others as their neighbours.
MASKED = 0.15
RATE = 0.1
BATCH = 1024
# Words whose predictions are computed at a time, and distinct words whose tokens a task remembers.
SLICE = 4096
REMEMBERED = 500_000


def ending(plain: str) -> int:
    """The class of a word's last two letters."""
    return crc32(plain[-2:].encode("utf-8", "replace")) % ENDINGS


@dataclass
class Words:
    """A corpus's known words with their counts, and for each class of endings its count and a rare word's share of it."""

    known: list[str]
    counts: np.ndarray
    endings: np.ndarray
    shares: np.ndarray


def count_words(documents: DataFrame, known_count: int = KNOWN_COUNT, most_words: int = MOST_WORDS) -> Words:
    """The words of a corpus, without marks and capitals.

    If more than ``most_words`` words are common enough, the least common ones count as rare. In each
    class, one more rare word than were seen has a share, which is left for all unseen ones.
    """
    words = documents.select(F.explode(F.split("text", WORD_BREAK)).alias("word")).where("word != ''") \
        .groupBy("word").count().select(F.lower(F.btrim("word", F.lit(MARKS))).alias("word"), "count")
    totals = stored(words.groupBy("word").agg(F.sum("count").alias("n")))
    level = F.floor(8 * F.log2("n"))
    least, found = 1 << 30, 0
    for row in totals.where(F.col("n") >= known_count).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        found += row["count"]
        if found > most_words:
            break
        least = row["level"]
    is_known = (F.col("n") >= known_count) & (level >= least)
    known = totals.where(is_known).toPandas().sort_values(["n", "word"], ascending=[False, True])
    counts, shares = np.ones(ENDINGS), np.ones(ENDINGS)
    group = (F.crc32(F.encode(F.substring("word", -2, 2), "utf-8")) % ENDINGS).cast("int")
    for row in totals.where(~is_known).groupBy(group.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        counts[row["ending"]] += row["n"]
        shares[row["ending"]] = 1 / (row["words"] + 1)
    return Words(known["word"].tolist(), known["n"].to_numpy(dtype=np.float64), counts, np.log(shares))


class Reader(dict):
    """Tokens of words: one for each class of endings, then one for each known word; 0 is a text's edge."""

    def __init__(self, words: Words):
        super().__init__()
        self.known = {word: i for i, word in enumerate(words.known, ENDINGS + 1)}

    def __missing__(self, word: bytes) -> int:
        plain = word.decode("utf-8", "replace").lower().strip(MARKS)
        self[word] = token = self.known.get(plain) or 1 + ending(plain)
        return token

    def tokens(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts with edges around each, and the number of words of each text."""
        if len(self) > REMEMBERED:
            self.clear()
        edge, found, sizes = [EDGE] * REACH, [EDGE] * REACH, []
        for text in texts:
            words = (text or "").encode("utf-8", "replace").split()
            found += map(self.__getitem__, words)
            found += edge
            sizes.append(len(words))
        return np.array(found, dtype=np.int32), np.array(sizes, dtype=np.int64)


class Tree:
    """A Huffman tree over tokens 1 and up: the nodes on the way to each token, and the turns taken there (-1 or 1)."""

    def __init__(self, counts: np.ndarray):
        size = len(counts)
        above, turn = np.zeros(2 * size - 1, dtype=np.int32), np.ones(2 * size - 1, dtype=np.int8)
        self.odds = np.zeros(size - 1, dtype=np.float32)
        heap = list(zip(counts.tolist(), range(size)))
        heapq.heapify(heap)
        for node in range(size, 2 * size - 1):
            low, one = heapq.heappop(heap)
            high, other = heap[0]
            heapq.heapreplace(heap, (low + high, node))
            above[one] = above[other] = node
            turn[other] = -1
            self.odds[node - size] = np.log(high / low)
        token = at = np.arange(size, dtype=np.int32)
        steps = []
        while len(token):
            steps.append((token, above[at] - np.int32(size), turn[at]))
            at = above[at]
            token, at = token[at < 2 * size - 2], at[at < 2 * size - 2]
        token, node, turns = map(np.concatenate, zip(*steps))
        order = np.argsort(token, kind="stable")
        self.nodes, self.turns = node[order], turns[order]
        self.length = np.append(0, np.bincount(token, minlength=size))
        self.start = np.cumsum(self.length) - self.length

    def steps(self, tokens: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """One step of all ways at a time: how many of ``tokens`` take it, their nodes, and -1 or 1 for the turn.

        ``tokens`` come in order of falling length of their ways.
        """
        length, start = self.length[tokens], self.start[tokens]
        for step in range(length[0]):
            some = int(np.searchsorted(-length, -step))
            at = start[:some] + step
            yield some, self.nodes[at], self.turns[at]


class Network:
    """Vectors of tokens, of the tree's nodes and of the places around a masked word, as rows of one matrix.

    Neighbours' vectors, each scaled by that of its place, add up to the hidden layer. Its last unit is
    always 1. Before training, every word has the probability that its count in the corpus gives it.
    """

    def __init__(self, words: Words, seed: int = 0):
        self.tree = Tree(np.concatenate([words.endings, words.counts]))
        self.size = 1 + ENDINGS + len(words.known)
        self.places = 2 * self.size - 2
        self.weights = np.random.default_rng(seed).normal(0, 0.1, (self.places + 2 * REACH, HIDDEN)).astype(np.float32)
        self.weights[self.size:self.places] = 0
        self.weights[self.size:self.places, -1] = self.tree.odds
        self.weights[self.places:] *= 10

    def hidden(self, tokens: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The hidden layer for the masked places ``at``."""
        total = np.zeros((len(at), HIDDEN), dtype=np.float32)
        for place, offset in enumerate([*range(-REACH, 0), *range(1, REACH + 1)], self.places):
            total += self.weights.take(tokens[at + offset], axis=0) * self.weights[place]
        total = np.tanh(total)
        total[:, -1] = 1
        return total

    def log_probabilities(self, tokens: np.ndarray) -> np.ndarray:
        """Of every word, given its neighbours; in slices, so that long texts take no more memory."""
        words = np.flatnonzero(tokens)
        found = np.zeros(len(words))
        for first in range(0, len(words), SLICE):
            order = first + self.longest_first(tokens[words[first:first + SLICE]])
            at = words[order]
            hidden, total = self.hidden(tokens, at), np.zeros(len(at), dtype=np.float32)
            for some, nodes, turns in self.tree.steps(tokens[at]):
                total[:some] -= np.log(1 + np.exp(self.against(hidden[:some], self.weights.take(self.size + nodes, axis=0), turns)))
            found[order] = total
        return found

    def longest_first(self, tokens: np.ndarray) -> np.ndarray:
        """The order that ``Tree.steps`` needs."""
        return np.argsort(-self.tree.length[tokens], kind="stable")

    @staticmethod
    def against(hidden: np.ndarray, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Log-odds against the turns taken, kept where their exponentials are finite."""
        return np.minimum(np.einsum("ij,ij->i", hidden, nodes) * turns, 80)


class Trainer:
    """Trains a copy of a network by Adagrad, with one rate for each row, and counts how often each row is used."""

    def __init__(self, network: Network, seed: int):
        self.network, self.draw = network, np.random.default_rng(seed)
        network.weights = network.weights.copy()
        self.squares = np.full(len(network.weights), 1e-6, dtype=np.float32)
        self.uses = np.zeros(len(network.weights), dtype=np.int64)

    def learn(self, tokens: np.ndarray) -> None:
        """Mask some of the words, in random order, and learn to predict them."""
        words = np.flatnonzero(tokens)
        masked = self.draw.permutation(words[self.draw.random(len(words)) < MASKED])
        for first in range(0, len(masked), BATCH):
            self._step(tokens, masked[first:first + BATCH])

    def _step(self, tokens: np.ndarray, at: np.ndarray) -> None:
        net = self.network
        at = at[net.longest_first(tokens[at])]
        hidden, rows, slopes = net.hidden(tokens, at), [], []
        back = np.zeros_like(hidden)
        for some, nodes, turns in net.tree.steps(tokens[at]):
            behind = net.weights.take(net.size + nodes, axis=0)
            error = (turns / (1 + np.exp(-net.against(hidden[:some], behind, turns))))[:, None]
            back[:some] += error * behind
            rows.append(net.size + nodes)
            slopes.append(error * hidden[:some])
        back *= 1 - hidden ** 2
        for place, offset in enumerate([*range(-REACH, 0), *range(1, REACH + 1)], net.places):
            near = tokens[at + offset]
            rows += [near, [place]]
            slopes += [back * net.weights[place], np.einsum("ij,ij->j", back, net.weights.take(near, axis=0))[None]]
        self._move(np.concatenate(rows), np.concatenate(slopes))

    def _move(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        row, group, uses = np.unique(rows, return_inverse=True, return_counts=True)
        slope = np.zeros((len(row), HIDDEN), dtype=np.float32)
        np.add.at(slope.ravel(), (group[:, None] * HIDDEN + np.arange(HIDDEN)).ravel(), slopes.ravel())
        self.squares[row] += (slope ** 2).mean(1)
        self.uses[row] += uses
        self.network.weights[row] -= RATE * slope / np.sqrt(self.squares[row])[:, None]


def train(documents: DataFrame, known_count: int = KNOWN_COUNT) -> tuple[Words, Network]:
    """The words of a corpus and the network trained on all its texts.

    There are as many training tasks as the cluster has cores, so that what they send grows with
    the cluster and not with the number of files. Without any word the network stays untrained.
    """
    words = count_words(documents, known_count)
    network, context = Network(words), documents.sparkSession.sparkContext
    texts = documents.select("text").coalesce(max(2, context.defaultParallelism))
    columns = [f"v{i}" for i in range(HIDDEN)]
    for number in range(PASSES):
        shared = context.broadcast((words, network))

        def learn(batches: Iterator[pd.DataFrame], shared=shared, number=number) -> Iterator[pd.DataFrame]:
            words, network = shared.value
            reader, trainer = Reader(words), Trainer(network, number)
            for batch in batches:
                for at in range(0, len(batch), 256):
                    trainer.learn(reader.tokens(batch["text"].iloc[at:at + 256])[0])
            used = np.flatnonzero(trainer.uses)
            for at in range(0, len(used), 10_000):
                rows = used[at:at + 10_000]
                yield pd.DataFrame(trainer.network.weights[rows], columns=columns).assign(row=rows, uses=trainer.uses[rows])

        changed = texts.mapInPandas(learn, ", ".join(f"{c} float" for c in columns) + ", row long, uses long")
        mean = changed.groupBy("row").agg(*[(F.sum(F.col(c) * F.col("uses")) / F.sum("uses")).cast("float").alias(c) for c in columns])
        found = mean.toArrow()
        rows = found["row"].to_numpy()
        for i, column in enumerate(columns):
            network.weights[rows, i] = found[column].to_numpy()
        shared.destroy()
    return words, network


def score(documents: DataFrame, words: Words, network: Network) -> DataFrame:
    """``documents`` with ``n_scored`` words, their summed ``pseudo_log_likelihood`` and its ``mean_log_likelihood``.

    Null texts and those without words have no words, the sum 0 and a null mean.
    """
    shared = documents.sparkSession.sparkContext.broadcast((words, network))

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        words, network = shared.value
        reader, shares = Reader(words), np.zeros(network.size)
        shares[1:ENDINGS + 1] = words.shares
        for texts in batches:
            found = []
            for at in range(0, len(texts), 64):
                tokens, sizes = reader.tokens(texts.iloc[at:at + 64])
                total = np.cumsum(np.append(0, network.log_probabilities(tokens) + shares[tokens[tokens > 0]]))
                ends = np.cumsum(sizes)
                found.append(pd.DataFrame({"n": sizes, "total": total[ends] - total[ends - sizes]}))
            yield pd.concat(found) if found else pd.DataFrame({"n": [], "total": []})

    scored = pack(documents, new=F.pandas_udf(of, "n long, total double")("text"))
    total = F.col("new.total")
    return unpack(scored, n_scored=F.col("new.n"), pseudo_log_likelihood=total,
                  mean_log_likelihood=F.when(F.col("new.n") > 0, total / F.col("new.n")))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document under ``root`` by a network trained on all of them."""
    documents = read(spark, root, "documents").select("doc_id", "text")
    return score(documents, *train(documents)).drop("text")
