"""Finding benchmark passages in a corpus with suffix arrays over its shards.

Each batch of documents is a shard. Its suffixes (the word sequences that start at each word) are sorted
into a suffix array, and every suffix of the benchmark items is looked up there by binary search. All
places where an item's next words occur verbatim lie side by side in the array; overlapping ones join
into the longest matches. Suffixes whose first words occur in no item cannot match, so they are left out
before sorting. Shards are independent: nothing is shuffled.

The benchmark is the query set. The driver reads it in blocks of a bounded number of items and characters,
and each block is searched in one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.storage import by_ids, read_table, stored
from reportburst.llm.words import NOT_ALPHANUMERIC, gram_hashes, hash_words

WINDOW = 13
HIT_PCT = 5
BLOCK_CHARS = 2_000_000  # benchmark text searched in one pass; its windows take up to about 40 MB
LEAD = 3                 # words by which suffixes that cannot match are left out

MATCHES = "id long, n_words long, matches array<struct<start:long,end:long>>, item_ids array<string>"


class Windows(NamedTuple):
    """Distinct benchmark windows of one length, in suffix order."""

    length: int
    keys: np.ndarray     # the words as one sortable value
    leads: np.ndarray    # sorted hashes of the first words
    item_at: np.ndarray  # window i occurs in items[item_at[i]:item_at[i + 1]]
    items: np.ndarray


def _keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The ``length`` words from each start on, as byte strings that sort word by word."""
    rows = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
    return np.ascontiguousarray(rows.astype(">u8")).view(f"S{8 * length}").reshape(-1)


def benchmark_windows(texts: list[str | None], window: int) -> list[Windows]:
    """Each run of ``window`` item words; an item of fewer words, but not none, is one window."""
    found: dict[int, list[tuple]] = {}
    for part in hash_words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC):
        for i, (start, end) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist()), part.first):
            if end > start:
                length = min(window, end - start)
                own = part.hashes[start:end]
                starts = np.arange(len(own) - length + 1)
                leads = gram_hashes(own, min(LEAD, length))[starts]
                found.setdefault(length, []).append((_keys(own, starts, length), leads, np.full(len(starts), i)))
    out = []
    for length, parts in found.items():
        keys, leads, items = (np.concatenate(x) for x in zip(*parts))
        distinct, window_of = np.unique(keys, return_inverse=True)
        pairs = np.unique(np.stack([window_of, items], axis=1), axis=0)
        at = np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1))
        out.append(Windows(length, distinct, np.unique(leads), at, pairs[:, 1]))
    return out


def _repeat(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (n[0] values), first[1], ..."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _occurrences(words: np.ndarray, doc_of: np.ndarray, w: Windows) -> tuple[np.ndarray, np.ndarray]:
    """(start, window) of each occurrence of a window inside one document of the shard."""
    n = max(len(words) - w.length + 1, 0)
    leads = gram_hashes(words, min(LEAD, w.length))[:n]
    at = np.minimum(np.searchsorted(w.leads, leads), len(w.leads) - 1)
    starts = np.flatnonzero((w.leads[at] == leads) & (doc_of[:n] == doc_of[w.length - 1:][:n]))
    if not len(starts):
        return starts, starts
    keys = _keys(words, starts, w.length)
    order = np.argsort(keys)
    starts, keys = starts[order], keys[order]  # the suffix array
    low, high = np.searchsorted(keys, w.keys, "left"), np.searchsorted(keys, w.keys, "right")
    return starts[_repeat(low, high - low)], np.repeat(np.arange(len(w.keys)), high - low)


def _search(windows: list[Windows], item_ids: list[str | None]):
    def report(texts: pa.Array) -> Iterator[tuple[int, list, list]]:
        for part in hash_words(texts, NOT_ALPHANUMERIC):
            sizes = np.diff(part.bounds)
            doc_of = np.repeat(np.arange(len(sizes)), sizes)
            change = np.zeros(len(part.hashes) + 1, np.int64)
            pairs = [np.zeros((0, 2), np.int64)]
            for w in windows:
                start, window = _occurrences(part.hashes, doc_of, w)
                np.add.at(change, start, 1)
                np.add.at(change, start + w.length, -1)
                n = w.item_at[window + 1] - w.item_at[window]
                pairs.append(np.stack([np.repeat(doc_of[start], n), w.items[_repeat(w.item_at[window], n)]], axis=1))
            hit = np.cumsum(change[:-1]) > 0
            found = np.unique(np.concatenate(pairs), axis=0)
            cut = np.searchsorted(found[:, 0], np.arange(len(sizes) + 1))
            for i, (a, b) in enumerate(zip(part.bounds[:-1].tolist(), part.bounds[1:].tolist())):
                if cut[i] == cut[i + 1]:
                    yield b - a, [], []
                    continue
                inside = np.concatenate([[False], hit[a:b], [False]])
                runs = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()
                names = {item_ids[j] for j in found[cut[i]:cut[i + 1], 1]}
                yield b - a, [{"start": s, "end": e} for s, e in runs], sorted(x for x in names if x is not None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                n, spans, items = zip(*report(batch.column(1)))
                spans = pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), spans,
                                                  pa.array(items, pa.list_(pa.string()))],
                                                 ["id", "n_words", "matches", "item_ids"])
    return run


def _blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        if ids and size + len(text or "") > BLOCK_CHARS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text or "")
    yield ids, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Benchmark passages in each document, one row per document.

    Words are runs of ASCII digits, letters (A-Z compare as lower case) and all non-ASCII characters.
    Returns ``id_col``, ``n_words``, ``n_hit`` (words inside any match), ``matches`` (start and end word of
    each longest match, in order), ``item_ids`` (items that occur, as text) and ``contaminated``: at least
    5 % of the words, and one, are hit. Null and empty texts have no words and match nothing, as do such
    items; items of fewer words than ``window`` must occur whole. Ids are integers and may repeat; an item
    without id hits words but isn't listed. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = []
    rows, benchmark_chars = None, benchmark.agg(F.sum(F.length(item_text_col))).first()[0]
    for ids, items in _blocks(benchmark, item_col, item_text_col):
        if found:  # several blocks: keep each one's matches, so that only one block is held at a time
            found[-1] = stored(found[-1], "matches")
        elif (benchmark_chars or 0) > BLOCK_CHARS:  # number the rows, as ids may repeat
            rows = stored(texts.withColumn("row", F.monotonically_increasing_id()), "numbered")
            texts = rows.select(F.col("row").alias("id"), "text")
        found.append(texts.mapInArrow(_search(benchmark_windows(items, window), ids), MATCHES))
    report = found[0]
    if len(found) > 1:
        for more in found[1:]:
            report = report.union(more)
        report = report.groupBy("id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("matches")).alias("matches"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
        report = report.withColumn("matches", F.expr("""
            aggregate(array_sort(matches), cast(array() as array<struct<start:bigint,end:bigint>>), (m, x) ->
                if(size(m) > 0 and x.start <= element_at(m, -1).end,
                   concat(slice(m, 1, size(m) - 1), array(named_struct('start', element_at(m, -1).start,
                                                           'end', greatest(element_at(m, -1).end, x.end)))),
                   concat(m, array(x))))"""))
    if rows is not None:
        report = rows.select("id", "row").join(report.withColumnRenamed("id", "row"), "row")
    n_hit = F.aggregate("matches", F.lit(0).cast("long"), lambda total, m: total + m["end"] - m["start"])
    return report.withColumn("n_hit", n_hit).select(
        F.col("id").alias(id_col), "n_words", "n_hit", "matches", "item_ids",
        F.expr(f"n_hit > 0 and 100 * n_hit >= {HIT_PCT} * n_words").alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated documents; columns stay, and rows without id are kept."""
    found = benchmark_matches(docs, benchmark, id_col, text_col).where("contaminated").select(id_col)
    return by_ids(docs, found, "left_anti")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found in each."""
    found = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
