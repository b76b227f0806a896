"""Toxicity scores from the nearest labelled examples.

Texts are TF-IDF vectors over words and word beginnings (so that inflected and compound forms count) which a
sample of labelled examples ties to a label. The examples most similar by cosine vote, weighted by similarity.
They are found exactly with an inverted index whose blocks of examples each store a term's largest weight: blocks are
scored in the order of the similarity they could reach at most, until none can beat the examples found. Shares
of votes become probabilities by a monotone fit to votes on the examples themselves, each without its own.

The index is fitted on at most ``EXAMPLES`` labelled texts, each of at most ``EXAMPLE_CHARS`` characters, so it has a
bounded size and is sent to every task. All documents are scored, whole.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.storage import by_ids, read_table, stored
from reportburst.llm.words import BASE, NOT_ALPHANUMERIC, Words, hash_words, mix

EXAMPLES = 8_000
EXAMPLE_CHARS = 20_000
NEIGHBOURS = 15
TELLING = 15.0         # least chi-squared of a term against the label
BEGINNINGS = (4, 5, 6)  # bytes
BLOCK = 64             # examples
CELL_BITS = 20
THRESHOLD = 0.3


def _terms(words: Words) -> Iterator[np.ndarray]:
    """Hashes of the words, then of their beginnings of each length; shorter words have 0 there."""
    yield words.hashes
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    size = words.ends - words.starts
    total = np.zeros(len(size), np.uint64)
    for i in range(max(BEGINNINGS)):
        at = np.minimum(words.starts + i, len(words.data) - 1)
        total = total * np.uint64(BASE) + values[words.data[at]]
        if i + 1 in BEGINNINGS:
            yield np.where(size > i, mix(total + np.uint64(i)), np.uint64(0))


def _counted_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, term, times) for a part of the texts and one kind of term at a time."""
    for part in hash_words(texts, NOT_ALPHANUMERIC):
        owner = part.first + np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))
        for hashes in _terms(part):
            order = np.lexsort((hashes, owner))
            text, term = owner[order], hashes[order]
            new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (term[1:] != term[:-1])])[:len(text)])
            yield text[new], term[new], np.diff(np.append(new, len(text)))


def _chi_squared(total: np.ndarray, positive: np.ndarray, rate: float) -> np.ndarray:
    """How far the share of label 1 among a term's texts is from the usual ``rate``."""
    expected = total * rate
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.nan_to_num((positive - expected) ** 2 / (expected * (1 - rate)), posinf=0.0)


class ExampleIndex:
    """Labelled examples by their telling terms."""

    def __init__(self, ids: list[int], texts: list[str | None], labels: list[int]):
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        self.ids, self.labels = np.array(ids, np.int64)[order], np.array(labels, float)[order]
        n = len(order)
        self.maybe = np.zeros(1 << CELL_BITS, bool)  # whether a telling term's hash ends like this
        rate = self.labels.mean() if n else 0.0
        texts = pa.array([texts[i] for i in order], pa.large_string())
        # First count terms roughly, in a fixed number of cells, so that only those worth a closer look take memory.
        cells = np.uint64(len(self.maybe) - 1)
        total, positive = np.zeros(len(self.maybe)), np.zeros(len(self.maybe))
        for example, term, _ in _counted_terms(texts):
            total += np.bincount((term & cells).astype(np.int64), minlength=len(total))
            positive += np.bincount((term & cells).astype(np.int64), self.labels[example], len(total))
        worth = _chi_squared(total, positive, rate) >= TELLING / 3
        parts = [(example[keep], term[keep], tf[keep]) for example, term, tf in _counted_terms(texts)
                 for keep in [worth[term & cells]]]
        example, term, tf = (np.concatenate([np.zeros(0, t), *x]) for t, x in zip(
            (np.int64, np.uint64, np.int64), zip(*parts) if parts else ((), (), ())))
        names, term = np.unique(term, return_inverse=True)
        order = np.lexsort((example, term))
        example, term, tf = example[order], term[order], tf[order]
        df = np.bincount(term, minlength=len(names))
        chi = _chi_squared(df, np.bincount(term, self.labels[example], len(names)), rate)
        chi = np.where((df > 2) & (names != 0), chi, 0)
        chosen = np.flatnonzero(chi >= TELLING)
        self.names, self.idf = names[chosen], np.log(1 + n / np.maximum(df[chosen], 1))
        self.maybe[self.names & np.uint64(len(self.maybe) - 1)] = True

        at = np.searchsorted(chosen, term)
        keep = (at < len(chosen)) & (chosen[np.minimum(at, len(chosen) - 1)] == term) if len(chosen) else np.zeros(len(term), bool)
        term, example, weight = at[keep], example[keep], (1 + np.log(tf[keep]))
        weight *= self.idf[term]
        length = np.sqrt(np.bincount(example, weight ** 2, n))
        weight /= length[example]
        # Examples with the same heaviest term lie together, so that few blocks can hold a query's nearest.
        heaviest = np.full(n, len(chosen))
        by_weight = np.argsort(weight, kind="stable")
        heaviest[example[by_weight]] = term[by_weight]
        order = np.argsort(heaviest, kind="stable")
        self.ids, self.labels, length = self.ids[order], self.labels[order], length[order]
        example = np.argsort(order)[example]
        order = np.lexsort((example, term))
        term, example, weight = term[order], example[order], weight[order]
        self.blocks = -(-n // BLOCK)
        cell = term * self.blocks + example // BLOCK
        self.cell_at = np.searchsorted(cell, np.arange(len(chosen) * self.blocks + 1))
        self.example, self.weight = example, weight
        self.most = np.zeros(len(chosen) * self.blocks)
        np.maximum.at(self.most, cell, weight)
        self.most = self.most.reshape(len(chosen), self.blocks)

        without = length == 0
        self.base = (self.labels[without].sum() + rate) / (without.sum() + 1)  # of texts without telling terms
        self.votes, self.rates = np.zeros(0), np.zeros(0)
        by_example = np.argsort(example, kind="stable")
        cut = np.searchsorted(example[by_example], np.arange(n + 1))
        own = [(i, by_example[cut[i]:cut[i + 1]]) for i in np.flatnonzero(~without)]
        votes = [self.vote(self.nearest(term[rows], weight[rows], i)) for i, rows in own]
        self._calibrate(np.array(votes), self.labels[~without])

    def _calibrate(self, votes: np.ndarray, labels: np.ndarray) -> None:
        """Pool neighbouring votes until the rate of label 1 rises with them."""
        pools: list[list[float]] = []
        for vote, label in sorted(zip(votes.tolist(), labels.tolist())):
            pools.append([vote, label, 1.0])
            while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
                last = pools.pop()
                pools[-1] = [(a * pools[-1][2] + b * last[2]) / (pools[-1][2] + last[2]) if i == 0 else a + b
                             for i, (a, b) in enumerate(zip(pools[-1], last))]
        self.votes = np.array([p[0] for p in pools])
        self.rates = np.array([(p[1] + p[0]) / (p[2] + 1) for p in pools])  # one more vote for what neighbours say

    def nearest(self, terms: np.ndarray, weights: np.ndarray, but: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines, for a query of unit length."""
        reach = weights @ self.most[terms]
        order = np.argsort(-reach, kind="stable")
        best, score, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 2
        while done < len(order) and reach[order[done]] > 0:
            if len(score) == NEIGHBOURS and reach[order[done]] <= score[-1]:
                break
            blocks = order[done:done + step]
            done, step = done + step, 2 * step
            cells = terms[:, None] * self.blocks + blocks
            low, n = self.cell_at[cells].reshape(-1), (self.cell_at[cells + 1] - self.cell_at[cells]).reshape(-1)
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found, inverse = np.unique(self.example[at], return_inverse=True)
            cosine = np.bincount(inverse, self.weight[at] * np.repeat(np.repeat(weights, len(blocks)), n), len(found))
            best, score = np.concatenate([best, found[found != but]]), np.concatenate([score, cosine[found != but]])
            top = np.lexsort((best, -score))[:NEIGHBOURS]
            best, score = best[top], score[top]
        return best, score

    def vote(self, found: tuple[np.ndarray, np.ndarray]) -> float:
        best, score = found
        return float((self.labels[best] @ score + self.base) / (score.sum() + 1))

    def score(self, texts: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """Probability of label 1 and the ids of the examples that voted, per text."""
        mask = np.uint64(len(self.maybe) - 1)
        for part in hash_words(texts, NOT_ALPHANUMERIC):
            size = len(part.bounds) - 1
            rows, terms = [], []
            for hashes in _terms(part):
                at = np.flatnonzero(self.maybe[hashes & mask])
                if len(at):
                    name = np.minimum(np.searchsorted(self.names, hashes[at]), len(self.names) - 1)
                    right = self.names[name] == hashes[at]
                    rows.append(np.searchsorted(part.bounds, at[right], "right") - 1)
                    terms.append(name[right])
            if not rows:
                yield from ((float(self.base), []) for _ in range(size))
                continue
            pairs, tf = np.unique(np.concatenate(rows) * len(self.names) + np.concatenate(terms), return_counts=True)
            row, term = pairs // len(self.names), pairs % len(self.names)
            weight = (1 + np.log(tf)) * self.idf[term]
            cut = np.searchsorted(row, np.arange(size + 1))
            for a, b in zip(cut[:-1], cut[1:]):
                if a == b:
                    yield float(self.base), []
                    continue
                found = self.nearest(term[a:b], weight[a:b] / np.sqrt((weight[a:b] ** 2).sum()))
                yield float(np.interp(self.vote(found), self.votes, self.rates)), self.ids[found[0]].tolist()


def _score(packed: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ExampleIndex.__new__(ExampleIndex)
        vars(index).update(pickle.loads(packed.value))
        for batch in batches:
            if len(batch):
                scores, evidence = zip(*index.score(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()),
                                                  pa.array(evidence, pa.list_(pa.int64()))], ["id", "score", "evidence"])
    return run


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    columns = [[], [], []]
    for batch in batches:
        for column, more in zip(columns, batch.columns):
            column += more.to_pylist()
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(vars(ExampleIndex(*columns)))], pa.binary())], ["index"])


def fit_examples(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> bytes:
    """The pickled contents of an ``ExampleIndex`` of labelled documents, built in one task.

    Of all labelled texts of at most ``EXAMPLE_CHARS`` characters, it takes the ``EXAMPLES`` whose ids have the smallest
    hashes. Rows without id, text or label are no examples.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    fitting = texts.where(F.length("text") <= EXAMPLE_CHARS).select("id").join(known, "id").distinct()
    chosen = stored(fitting.orderBy(F.xxhash64("id"), "id", "label").limit(EXAMPLES), "examples")
    examples = texts.join(F.broadcast(chosen), "id").where(F.length("text") <= EXAMPLE_CHARS).select("id", "text", "label")
    fitted = examples.repartition(1).mapInArrow(_fit, "index binary").first()
    return fitted[0] if fitted else pickle.dumps(vars(ExampleIndex([], [], [])))


def toxicity_scores(docs: DataFrame, index: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``score`` (0 to 1) and ``evidence`` (ids of the examples that voted).

    Only the text is scored. Texts without any telling term, also null and empty ones, get the rate of label 1
    among such examples, and no evidence. Repeated rows are scored each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(index)), "id long, score double, evidence array<long>").withColumnRenamed("id", id_col)


def held_out(id_col: str = "doc_id"):
    """A quarter of all ids, whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that score ``THRESHOLD`` or more; columns stay, and rows without id are kept."""
    index = fit_examples(docs, labels.where(~held_out(id_col)), "toxic", id_col, text_col)
    toxic = toxicity_scores(docs, index, id_col, text_col).where(F.col("score") >= THRESHOLD).select(id_col)
    return by_ids(docs, toxic, "left_anti")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of three quarters of them."""
    docs = read_table(spark, folder, "documents")
    index = fit_examples(docs, read_table(spark, folder, "labels").where(~held_out()), "toxic")
    return toxicity_scores(docs, index).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "evidence")
