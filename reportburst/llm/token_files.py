"""Compressed files of token ids: a range coder driven by adaptive mixing of order-0 to order-2 predictions.

Each id is predicted three ways: the id that last followed the two ids before it (order 2), the one that last followed
the id before it (order 1), and the frequencies of all ids in the chunk (order 0). How far to trust each is learnt as
coding goes on, separately for whether the first two agree. The mixed probabilities drive a range coder.

A chunk holds whole documents and is one row of a file. Its ids are cut into blocks that start with fresh tables,
trust and coder state and have a checksum each, so a damaged block doesn't harm others. That also allows speed:
all blocks of a chunk are coded side by side, one id of each per step, as NumPy arrays.

Chunk: ``CMRC``, six 64-bit sizes (documents, distinct ids, ids, blocks, packed header bytes, 32-bit code words), the
header (document ids, their lengths, distinct ids, their frequencies, blocks' code words and checksums; zlib), the
code words of all blocks, and a line end.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportburst.llm.storage import read_table, stored
from reportburst.llm.tokens import text_encoder, tokenizer_definition
from reportburst.session import fresh_dir

MAGIC = b"CMRC"
BLOCK = 4096           # ids
CHUNK = 1024 * BLOCK   # ids; about 150 MB of memory while coding
TRUST_BITS, ID_BITS = 10, 18
TABLE_BITS = 11        # slots of a block's tables
U = np.uint64
WORD = U(32)
MASK = U(2**32 - 1)


class _Model:
    """Predictions for one id of every block at a time."""

    def __init__(self, blocks: int, frequencies: np.ndarray):
        self.frequency = frequencies.astype(U)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.row = np.arange(blocks)
        self.last = np.zeros((2, blocks << TABLE_BITS), np.int32)  # what followed a context, for orders 1 and 2
        self.trust = np.full((blocks * 2, 2), [300.0, 150.0])      # of 1024: order 2, order 1; the rest is order 0
        self.before = np.zeros((2, blocks), np.int64)

    def predict(self, n: int) -> None:
        """Look up predictions and trust for the first ``n`` blocks."""
        one, two = self.before[0, :n], self.before[1, :n]
        base = self.row[:n] << TABLE_BITS
        slots = (1 << TABLE_BITS) - 1
        self.at1 = base + ((one * 40503 >> 5) & slots)
        self.at2 = base + ((one * 40503 + two * 60493 >> 4) & slots)
        self.order1, self.order2 = self.last[0][self.at1], self.last[1][self.at2]
        self.state = 2 * self.row[:n] + (self.order1 == self.order2)
        trust = self.trust[self.state].astype(np.int64)
        self.first = trust[:, 0] + 1
        self.second = self.first + trust[:, 1] + 1

    def update(self, ids: np.ndarray, hit2: np.ndarray, hit1: np.ndarray) -> None:
        trust = self.trust[self.state]
        trust *= 1 - 1 / 32
        trust[:, 0] += hit2 * 31.5  # towards 1008 of 1024, so that every prediction keeps a chance
        trust[:, 1] += hit1 * 31.5
        self.trust[self.state] = trust
        self.last[0][self.at1] = ids
        self.last[1][self.at2] = ids
        n = len(ids)
        self.before[1, :n] = self.before[0, :n]
        self.before[0, :n] = ids


def _steps(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(step, blocks that still have an id then); blocks are sorted by size, largest first."""
    for step in range(int(sizes[0]) if len(sizes) else 0):
        yield step, int(np.searchsorted(-sizes, -step, "left"))


def _sizes(total: int) -> np.ndarray:
    return np.diff(np.append(np.arange(0, total, BLOCK), total))


def encode_blocks(ids: np.ndarray, frequencies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Code words of all blocks of ``ids``, and how many each block has."""
    sizes = _sizes(len(ids))
    padded = np.zeros(len(sizes) * BLOCK, np.int64)
    padded[:len(ids)] = ids
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)
    model = _Model(len(sizes), frequencies)
    low, span = np.zeros(len(sizes), U), np.full(len(sizes), 2**64 - 1, U)
    words, used = np.zeros((len(sizes), BLOCK + 2), np.uint32), np.zeros(len(sizes), np.int64)
    unit = U(ID_BITS)
    for step, n in _steps(sizes):
        now = columns[step, :n]
        model.predict(n)
        hit2 = now == model.order2
        hit1 = (now == model.order1) & ~hit2
        first, second = model.first.astype(U), model.second.astype(U)
        rest = U(1 << TRUST_BITS) - second
        start = np.where(hit2, U(0), np.where(hit1, first << unit, (second << unit) + model.below[now] * rest))
        width = np.where(hit2, first << unit, np.where(hit1, (second - first) << unit, model.frequency[now] * rest))
        part = span[:n] >> U(TRUST_BITS + ID_BITS)
        low[:n] += part * start
        span[:n] = part * width
        model.update(now, hit2, hit1)
        full = np.flatnonzero(span[:n] <= MASK)
        at, size = low[full], span[full]
        # Where the interval crosses a word's end, keep only the part before it, so that no carry can follow.
        crosses = (at ^ (at + size - U(1))) > MASK
        size = np.where(crosses, (~at + U(1)) & MASK, size)
        words[full, used[full]] = at >> WORD
        used[full] += 1
        low[full], span[full] = at << WORD, size << WORD
    row = np.arange(len(sizes))
    words[row, used] = low >> WORD
    words[row, used + 1] = low & MASK
    used += 2
    return words[np.arange(BLOCK + 2) < used[:, None]], used


def decode_blocks(words: np.ndarray, used: np.ndarray, total: int, frequencies: np.ndarray) -> np.ndarray:
    """The ids that ``encode_blocks`` was given."""
    sizes = _sizes(total)
    model = _Model(len(sizes), frequencies)
    id_at = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)
    at = np.cumsum(used) - used
    words = np.append(words, np.zeros(2, np.uint32)).astype(U)
    code = (words[at] << WORD) | words[at + 1]  # relative to the interval's start
    at += 2
    low, span = np.zeros(len(sizes), U), np.full(len(sizes), 2**64 - 1, U)
    out = np.zeros((BLOCK, len(sizes)), np.int64)
    unit, last = U(ID_BITS), U((1 << TRUST_BITS + ID_BITS) - 1)
    for step, n in _steps(sizes):
        model.predict(n)
        first, second = model.first.astype(U), model.second.astype(U)
        rest = U(1 << TRUST_BITS) - second
        part = span[:n] >> U(TRUST_BITS + ID_BITS)
        value = np.minimum((code[:n] - low[:n]) // part, last)
        hit2 = value < first << unit
        hit1 = (value < second << unit) & ~hit2
        known = hit2 | hit1
        coded = np.where(known, U(0), value - (second << unit)) // rest
        now = np.where(hit2, model.order2, np.where(hit1, model.order1, id_at[coded.astype(np.int64)]))
        start = np.where(hit2, U(0), np.where(hit1, first << unit, (second << unit) + model.below[now] * rest))
        width = np.where(hit2, first << unit, np.where(hit1, (second - first) << unit, model.frequency[now] * rest))
        low[:n] += part * start
        span[:n] = part * width
        out[step, :n] = now
        model.update(now, hit2, hit1)
        full = np.flatnonzero(span[:n] <= MASK)
        begin, size = low[full], span[full]
        crosses = (begin ^ (begin + size - U(1))) > MASK
        size = np.where(crosses, (~begin + U(1)) & MASK, size)
        low[full], span[full] = begin << WORD, size << WORD
        code[full] = (code[full] << WORD) | words[np.minimum(at[full], len(words) - 1)]
        at[full] += 1
    return np.ascontiguousarray(out.T).reshape(-1)[:total]


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 that add up to 2**ID_BITS."""
    total = 1 << ID_BITS
    scaled = np.maximum(counts * (total - len(counts)) // max(int(counts.sum()), 1), 0) + 1
    scaled[scaled.argmax()] += total - scaled.sum()
    return scaled


def write_chunk(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """One chunk of documents, given all their ids in a row."""
    kinds, dense, counts = np.unique(ids, return_inverse=True, return_counts=True)
    if len(kinds) > 1 << ID_BITS - 1:
        raise ValueError("a chunk has too many distinct ids")
    frequencies = _scaled(counts) if len(kinds) else counts
    words, used = encode_blocks(dense, frequencies)
    plain = np.ascontiguousarray(ids, "<u4")
    sums = [zlib.crc32(plain[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    header = zlib.compress(b"".join(np.array(x, "<i8").tobytes() for x in (doc_ids, lengths, kinds, frequencies, used, sums)))
    sizes = struct.pack("<6q", len(doc_ids), len(kinds), len(ids), len(used), len(header), len(words))
    return MAGIC + sizes + header + words.astype("<u4").tobytes()


def read_chunks(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, lengths, all ids) of each chunk in a file."""
    at = 0
    while at < len(data):
        if data[at:at + 4] != MAGIC:
            raise ValueError(f"no chunk starts at byte {at}")
        docs, kinds, total, blocks, packed, n_words = struct.unpack_from("<6q", data, at + 4)
        at += 52
        header = np.frombuffer(zlib.decompress(data[at:at + packed]), "<i8")
        doc_ids, lengths, names, frequencies, used, sums = np.split(header, np.cumsum([docs, docs, kinds, kinds, blocks]))
        at += packed
        words = np.frombuffer(data, "<u4", n_words, at)
        at += 4 * n_words + 1
        ids = names[decode_blocks(words, used, total, frequencies)].astype("<u4") if total else np.zeros(0, "<u4")
        for block, expected in enumerate(sums.tolist()):
            if zlib.crc32(ids[block * BLOCK:(block + 1) * BLOCK]) != expected:
                raise ValueError(f"block {block} of the chunk of document {doc_ids[0]} is damaged")
        yield doc_ids, lengths, ids


def _write(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = text_encoder(definition), np.array([end_id], "<u4").tobytes()
        doc_ids, parts, size = [], [], 0

        def chunk() -> pa.RecordBatch:
            value = write_chunk(doc_ids, [len(p) // 4 for p in parts], np.frombuffer(b"".join(parts), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["value"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(encode(text.as_py()) + end)
                size += len(parts[-1]) // 4
                if size >= CHUNK:
                    yield chunk()
                    doc_ids, parts, size = [], [], 0
        if doc_ids:
            yield chunk()
    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenize documents and write them in ascending order of id, each ended by ``end_id``, to a new folder.

    Null and empty texts are a lone end token. Ids are distinct integers; rows without one are an error.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    in_order = rows.repartitionByRange("id").sortWithinPartitions("id")
    in_order.mapInArrow(_write(definition, end_id), "value binary").select(F.col("value").cast("string")).write.text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data in batch.column(0):
            for doc_ids, lengths, ids in read_chunks(data.as_py()):
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids), pa.array(np.full(len(doc_ids), doc_ids[0])), pa.array(ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())], ["id", "chunk", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    docs = stored(files.mapInArrow(_read, "id long, chunk long, start long, n_tokens long, ids_crc32 long"), "token-index")
    chunks = docs.groupBy("chunk").agg(F.sum("n_tokens").alias("n"))  # one row for millions of ids
    before = chunks.withColumn("before", F.sum("n").over(Window.orderBy("chunk")) - F.col("n")).drop("n")
    return docs.join(before, "chunk").select(F.col("id").alias("doc_id"), (F.col("start") + F.col("before")).alias("start"),
                                             "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the tokens of all documents to compressed files and read them back."""
    path = fresh_dir(spark, "llm-tokens")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_definition("byte_bpe_50k.json", tokenizers), 2)
    return read_token_files(spark, path)
