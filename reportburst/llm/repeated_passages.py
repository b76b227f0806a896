"""Passages that several documents share, found with a sparse suffix array.

Keeping a suffix for every word of a corpus is costly. Here a document's suffixes are kept only at
minimisers: the word sequences of ``SEED_WORDS`` words with the smallest hash within each stretch of the
minimum passage length. Their choice depends on content alone, so two copies of a long enough passage keep
a suffix at the same place.

1. Spark sorts the sparse suffixes of all documents by their first words (ties by document, so that a
   passage found in a third of all documents is still spread over many tasks) and each is compared with its
   neighbours. Those equal to one are seeds. The first and last suffix of a task also count, since their
   neighbours lie in other tasks; the next step rejects them if they are alone.
2. Matches are extended to the left and right of each seed, up to the minimum length: every stretch of that
   many words around a seed is looked up among those of the other documents. Stretches that overlap join
   into the longest passages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportburst.llm.storage import by_ids, read_table, stored
from reportburst.llm.words import WHITE_SPACE, gram_hashes, hash_words

MIN_WORDS = 50
SEED_WORDS = 16
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _long_texts(batch: pa.RecordBatch, least: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """(row, number of words before it in its slice, words) of each text with enough words."""
    for part in hash_words(batch.column(1), WHITE_SPACE):
        for i in np.flatnonzero(np.diff(part.bounds) >= least):
            yield part.first + int(i), part.hashes[part.bounds[i]:part.bounds[i + 1]]


def _flat(ids: pa.Array, rows: list[int], *columns: list[np.ndarray]) -> pa.RecordBatch:
    """One output row per value of the columns' arrays, each with its document's id."""
    counts = [len(c) for c in columns[0]]
    ids = ids.take(pa.array(np.repeat(np.array(rows, np.int64), counts)))
    flat = [pa.array(np.concatenate(c).astype(np.int64, copy=False)) for c in columns]
    return pa.RecordBatch.from_arrays([ids, *flat], ["id", "at", "hash"])


def _sparse_suffixes(least: int, seed: int):
    reach = least - seed + 1  # seeds in a passage of the minimum length

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, words in _long_texts(batch, least):
                grams = gram_hashes(words, seed)
                smallest = np.lib.stride_tricks.sliding_window_view(grams, reach).argmin(axis=1)
                at = np.unique(smallest + np.arange(len(smallest)))
                rows.append(row)
                places.append(at)
                hashes.append(grams[at].view(np.int64))
            if rows:
                yield _flat(batch.column(0), rows, places, hashes)
    return run


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of one task's sorted rows, those whose hash a neighbour shares, and the first and the last one."""
    parts = list(batches)
    hashes = np.concatenate([b.column(2).to_numpy() for b in parts]) if parts else np.zeros(0, np.int64)
    if len(hashes):
        same = hashes[1:] == hashes[:-1]
        keep = np.concatenate([[True], same]) | np.concatenate([same, [True]])
        table = pa.Table.from_batches(parts).select(["id", "at"]).filter(pa.array(keep))
        yield from table.to_batches()


def _stretches(least: int, seed: int):
    """Every stretch of ``least`` words that holds a seed, as (id, at, hash)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [], [], []
            for row, words in _long_texts(batch, least):
                seeds = np.array(batch.column(2)[row].values)
                grams = gram_hashes(words, least)
                change = np.zeros(len(grams) + 1, np.int64)
                np.add.at(change, np.clip(seeds - (least - seed), 0, len(grams)), 1)
                np.add.at(change, np.clip(seeds + 1, 0, len(grams)), -1)
                at = np.flatnonzero(np.cumsum(change[:-1]) > 0)
                rows.append(row)
                places.append(at)
                hashes.append(grams[at].view(np.int64))
            if rows:
                yield _flat(batch.column(0), rows, places, hashes)
    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """Word sequences of at least ``min_words`` words that occur verbatim in several documents.

    One row per document and passage: ``id_col``, ``start_word``, ``end_word`` (exclusive, from 0),
    ``first_id`` (the smallest id among the documents that share it) and ``kept`` (this document is that
    one). Neighbouring stretches shared with the same first document make one passage. Words are separated
    by white space; A-Z compare as lower case. Documents without such a passage have no row, so null, empty
    and short texts have none. Ids are distinct integers; rows that repeat an id count as one document,
    and rows without id are ignored. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    suffixes = texts.mapInArrow(_sparse_suffixes(min_words, SEED_WORDS), "id long, at long, hash long")
    seeds = suffixes.repartitionByRange("hash", "id", "at").sortWithinPartitions("hash", "id", "at").mapInArrow(
        _equal_neighbours, "id long, at long")
    places = stored(seeds.groupBy("id").agg(F.collect_list("at").alias("seeds")), "seeds")
    stretches = by_ids(texts, places.select("id")).join(places, "id").mapInArrow(
        _stretches(min_words, SEED_WORDS), "id long, at long, hash long")
    stretches = stored(stretches, "stretches")
    shared = stretches.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    found = stretches.join(shared.drop("last"), "hash").select("id", "first", "at")
    in_order = Window.partitionBy("id", "first").orderBy("at")
    run = found.withColumn("run", F.col("at") - F.dense_rank().over(in_order))
    return run.groupBy("id", "first", "run").agg(F.min("at").alias("start_word"), F.max("at").alias("last_at")).select(
        F.col("id").alias(id_col), "start_word", (F.col("last_at") + min_words).alias("end_word"),
        F.col("first").alias("first_id"), (F.col("id") == F.col("first")).alias("kept"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the text (column 0) by what its word spans (column 1) leave of it."""
    for batch in batches:
        out = []
        for text, spans in zip(batch.column(0), batch.column(1)):
            if not spans.is_valid:
                out.append(text.as_py())
                continue
            data = text.as_py().encode()
            words = np.array([m.span() for m in WORD.finditer(data)])
            left, to = [], 0
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py()):
                left.append(data[to:words[start, 0]])
                to = max(to, int(words[end - 1, 1]))
            out.append(b"".join([*left, data[to:]]).decode())
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.string()), *batch.columns[2:]],
                                         ["text", *batch.schema.names[2:]])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with each repeated passage left only in its first document.

    All rows and columns stay; a text that repeats others throughout becomes blank. The white space
    around a passage stays. Null texts and rows without id are unchanged.
    """
    found = repeated_passages(docs, id_col, text_col, min_words).where("not kept").groupBy(F.col(id_col).alias("id")).agg(
        F.collect_list(F.struct(F.col("start_word").alias("start"), F.col("end_word").alias("end"))).alias("spans"))
    others = [(c, t) for c, t in docs.dtypes if c != text_col]
    joined = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("doc")).join(found, "id", "left").select(
        F.col("doc")[text_col].alias("text"), "spans", *(F.col("doc")[c].alias(f"c{i}") for i, (c, _) in enumerate(others)))
    fields = ", ".join(["text string", *(f"c{i} {t}" for i, (_, t) in enumerate(others))])
    return joined.mapInArrow(_cut, fields).toDF(text_col, *(c for c, _ in others)).select(docs.columns)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that several of all documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))
