"""Token counts of documents without shuffling their words.

Two tiers of lookups on the map side. A compact hash table of the most frequent words' token counts is sent to
every task and answers most words at once, in NumPy. Other words are encoded by the tokenizers library when a
worker first meets them and kept in its cache. Both tiers only save work: counts are those of the library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.storage import read_table
from reportburst.llm.tokens import text_encoder, tokenizer_definition
from reportburst.llm.words import WHITE_SPACE, hash_words

TOKEN_LIMIT = 2048
TABLE_BITS = 18        # slots of the frequent table: 2**18, 2.5 MB
TABLE_WORDS = 100_000
SAMPLED_TEXTS = 4_000  # of up to SAMPLED_CHARS characters, in which frequent words are looked for
SAMPLED_CHARS = 20_000


def frequent_words(texts: pa.Array, count_tokens) -> tuple[np.ndarray, np.ndarray]:
    """An open-addressing hash table (word hashes, token counts) of the texts' most frequent words."""
    seen: dict[int, list] = {}
    for part in hash_words(texts, WHITE_SPACE):
        raw = part.data.tobytes().lower()
        hashes, first, n = np.unique(part.hashes, return_index=True, return_counts=True)
        for h, i, c in zip(hashes.tolist(), first.tolist(), n.tolist()):
            if h in seen:
                seen[h][0] += c
            else:
                seen[h] = [c, raw[part.starts[i]:part.ends[i]]]
    keys, counts = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.uint16)
    for h, (n, word) in sorted(seen.items(), key=lambda x: -x[1][0])[:TABLE_WORDS]:
        tokens = count_tokens(word)
        slot = h & (len(keys) - 1)
        if n > 1 and not keys[slot] and tokens < 65536:  # a taken slot leaves the word to the second tier
            keys[slot], counts[slot] = h, tokens
    return keys, counts


def _count(definition: str, keys: np.ndarray, counts: np.ndarray):
    mask = np.uint64(len(keys) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition)
        cached = encoder.pieces.__getitem__
        for batch in batches:
            sizes, totals = [], []
            for part in hash_words(batch.column(1), WHITE_SPACE):
                slot = (part.hashes & mask).astype(np.int64)
                known = keys[slot] == part.hashes
                tokens = np.where(known, counts[slot], 0).astype(np.int64)
                raw = part.data.tobytes().lower()
                missed = np.flatnonzero(~known)
                words = map(raw.__getitem__, map(slice, part.starts[missed].tolist(), part.ends[missed].tolist()))
                tokens[missed] = np.fromiter(map(len, map(cached, words)), np.int64, len(missed)) >> 2
                sums = np.concatenate([[0], np.cumsum(tokens)])
                totals.append(sums[part.bounds[1:]] - sums[part.bounds[:-1]])
            totals = np.concatenate(totals) if totals else np.zeros(0, np.int64)
            for row, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                if encoder.is_whole(text):
                    totals[row] = len(encoder.pieces.encode(text)) >> 2
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals)],
                                             ["id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, definition: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``definition`` is the JSON text of a tokenizer that lower-cases and drops white space. No begin, end or other
    special tokens are added; their strings within a text count as the library counts them. Null and empty texts
    have 0 tokens. Repeated rows are counted each; other columns are ignored.
    """
    encoder = text_encoder(definition)
    if not encoder.drops_space:
        raise ValueError("words can only be counted one by one if the tokenizer lower-cases and drops white space")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # take reads one partition after another until it has enough, and shuffles nothing
    sample = pa.array([r.text for r in texts.where(F.length("text") <= SAMPLED_CHARS).select("text").take(SAMPLED_TEXTS)], pa.string())
    keys, counts = frequent_words(sample, lambda word: len(encoder.pieces[word.decode(errors="ignore")]) >> 2)
    counted = texts.mapInArrow(_count(definition, keys, counts), "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents, and which exceed 2048 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json", tokenizers))
