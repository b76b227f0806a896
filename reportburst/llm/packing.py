"""Packing tokenized documents into fixed-length training sequences.

Only the histogram of document lengths decides a good packing, and it has no more entries than the sequence
length. The driver enumerates patterns of two to four lengths that fill a sequence, fits how often to repeat
each by non-negative least squares, rounds, and packs what is left over by best fit. Spark then numbers
the pieces of each length and hands them out to the places of the patterns.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.numbering import number_within
from reportburst.llm.storage import read_table, stored
from reportburst.llm.tokens import text_encoder, tokenizer_definition

SEQUENCE_TOKENS = 2048
STEPS = 400          # of the least-squares fit
PARTNERS = 24        # second lengths tried for each first length in patterns of three and four
RANK_ROWS = 200_000  # pieces numbered in one group


def _pieces(definition: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(definition)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                tokens = encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    ids.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(ids, pa.int64())), pa.array(pieces, pa.int32()),
                 *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def fill_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns of up to four present lengths that add up to the capacity; 0 stands for no document."""
    capacity = len(histogram) - 1
    present = np.flatnonzero(histogram)
    some = np.unique(present[np.linspace(0, len(present) - 1, PARTNERS).astype(int)])
    first = present[:, None, None]
    second = np.concatenate([[0], some])[None, :, None]
    third = np.concatenate([[0], some])[None, None, :]
    rest = capacity - first - second - third
    keep = (rest >= 0) & ((rest == 0) | (histogram[np.clip(rest, 0, None)] > 0))
    a, b, c, d = (np.broadcast_to(x, rest.shape)[keep] for x in (first, second, third, rest))
    return np.unique(np.sort(np.stack([a, b, c, d], axis=1), axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram (least squares)."""
    n = len(histogram)
    goal = histogram.astype(float)
    goal[0] = 0

    def lengths_of(x: np.ndarray) -> np.ndarray:
        out = np.bincount(patterns.reshape(-1), np.repeat(x, patterns.shape[1]), n)
        out[0] = 0
        return out

    # Steps of projected gradient descent with momentum; each pattern and length has its own scale.
    uses = np.bincount(patterns.reshape(-1), minlength=n).astype(float)
    scale = 1 / uses[patterns].max(axis=1)
    scale /= patterns.shape[1]
    x = look = np.zeros(len(patterns))
    t = 1.0
    for _ in range(STEPS):
        error = lengths_of(look) - goal
        new = np.maximum(look - scale * error[patterns].sum(axis=1), 0)
        after = (1 + np.sqrt(1 + 4 * t * t)) / 2
        look, x, t = new + (t - 1) / after * (new - x), new, after
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each; together they hold ``histogram[i]`` pieces of length i.

    The last index is the sequence length. The plan's size depends on it, not on the number of pieces.
    """
    left = histogram.astype(np.int64)
    capacity = len(left) - 1
    plan: list[tuple[tuple[int, ...], int]] = []
    if left.any():
        patterns = fill_patterns(histogram)
        total = np.floor(np.cumsum(fit_repeats(patterns, histogram)) + 0.5).astype(np.int64)
        for i in np.flatnonzero(np.diff(total, prepend=0)):
            lengths = patterns[i][patterns[i] > 0]
            kinds, uses = np.unique(lengths, return_counts=True)
            n = int(min(total[i] - (total[i - 1] if i else 0), (left[kinds] // uses).min()))
            if n:
                left[kinds] -= n * uses
                plan.append((tuple(lengths.tolist()), n))
    # The rest, longest first, into the fullest sequences that still have room.
    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            space = next((s for s in range(length, capacity) if room.get(s)), capacity)
            held, count = room[space].pop() if space < capacity else ((), n)
            if space == capacity:
                count = -(-n // (capacity // length))
                fits = capacity // length
                whole, more = divmod(n, fits)
                for size, times in ((fits, whole), (more, 1)):
                    if size and times:
                        room.setdefault(capacity - size * length, []).append(((length,) * size, times))
                n = 0
                continue
            used = min(n, count)
            if count > used:
                room[space].append((held, count - used))
            room.setdefault(space - length, []).append(((*held, length), used))
            n -= used
    return plan + [x for group in room.values() for x in group]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, rank of the first piece, first sequence, offset), in order."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + n
            offset += length
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def _hand_out(places: np.ndarray):
    keys = (places[:, 0] << 48) + places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            at = places[np.searchsorted(keys, (length << 48) + rank, "right") - 1] if len(batch) else places[:0]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(at[:, 2] + rank - at[:, 1]), pa.array(at[:, 3])],
                [*batch.schema.names[:5], "sequence_id", "offset"])
    return run


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give each piece (id, piece, start, length, ids_crc32) its sequence and offset."""
    pieces = stored(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        histogram[length] = n
    ranked = number_within(pieces, ["length"], ["id", "piece", "start"], int(histogram.sum()) // RANK_ROWS).select(
        "id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(_hand_out(_places(packing_plan(histogram))), "id long, piece int, start long, length long, "
                             "ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenize documents, end each with ``end_id``, and pack them into sequences of ``capacity`` tokens.

    One row per piece: ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers), ``sequence_id`` and ``offset``
    there. Only documents longer than a sequence are cut. Null and empty texts are a lone end token; repeated
    rows are packed again each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = texts.mapInArrow(_pieces(definition, capacity, end_id), "id long, piece int, start long, length long, ids_crc32 long")
    return pack(pieces, capacity).withColumnRenamed("id", id_col)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json", tokenizers))
