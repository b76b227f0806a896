"""Tokens of one tokenizer matched to those of another over the same texts.

Both tokenizers spell a text byte by byte, so wherever a token of each ends at the same byte, the tokens before and
after can be told apart. These places cut a text into groups: mostly one token of each, sometimes several. Where such
groups repeat over a corpus, they show which ids of two vocabularies stand for the same text, for instance to carry
embeddings or labels from one model to another.

The two lists of token ends are walked along a diagonal. While both go on one to one, their ends agree at the same
shift between the lists, so stretches of doubling length are compared at once. Where they differ, the tokens are
stepped through until both end together, which gives the new shift.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reportburst.llm.storage import read_table, stored
from reportburst.llm.tokens import tokenizer_definition

CACHED_WORDS = 200_000       # in a worker, about 65 MB; each of at most WORD_CHARS characters
WORD_CHARS = 64
SLICE_CHARS = 400_000        # of texts aligned at once, or one longer text
FREQUENT_PAIRS = 1_000_000   # id pairs whose counts are sent to every task, 16 MB
_ID_BITS = 20                # ids are below 2**20; two of them and a text's number in its slice fit in 64 bits
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A blank beside other white space, or at the end: cutting there could change how white space is split into tokens.
_LONG_SPACE = re.compile(f"  |[{_SPACE}] [{_SPACE}]| \\Z")


def model_definition(name: str, folder: str | None = None) -> bytes:
    """The bytes of a SentencePiece model file, read where the job starts; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class _Pair(dict):
    """The ids that two tokenizers give a word after a blank, as little-endian unsigned 32-bit integers.

    ``unspelled`` holds words that the second tokenizer doesn't spell as they are.
    """

    def __init__(self, byte_level: str, model: bytes):
        super().__init__()
        self.unspelled = set()
        self.first = Tokenizer.from_str(byte_level)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=model)
        names = [self.second.id_to_piece(i) for i in range(len(self.second))]
        self.spelled = [bytes([int(p[1:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(names)]
        self.by_word = not any("▁" in p.lstrip("▁") for p in names)
        vocabulary = self.first.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64), np.array([len(s) for s in self.spelled])
        for token, i in vocabulary.items():
            self.lengths[0][i] = len(token)  # one character stands for a byte
        if max(map(len, self.lengths)) > 1 << _ID_BITS:
            raise ValueError(f"vocabularies of over {1 << _ID_BITS} tokens are not supported")

    def add(self, words: list[str]) -> None:
        lists = [e.ids for e in self.first.encode_batch([f" {w}" for w in words], add_special_tokens=False)]
        other = self.second.encode(words, num_threads=1)
        spelled = b"".join(map(self.spelled.__getitem__, chain.from_iterable(other)))
        if spelled != b"".join([b" " + w.encode() for w in words]):
            self.unspelled.update(word for word, ids in zip(words, other)
                                  if b"".join([self.spelled[i] for i in ids]) != b" " + word.encode())
        self.update(zip(words, zip(_packed(lists), _packed(other))))

    def texts(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Ids of a blank and each text; both empty for empty texts and those that can't be spelled."""
        split = [t.split(" ") if self.by_word and not _LONG_SPACE.search(f" {t}") else [t] for t in texts]
        ids = [list(map(self.get, words)) for words in split]
        new = list({w for words, known in zip(split, ids) if None in known for w, i in zip(words, known) if i is None})
        self.add(new)
        for text, words, known in zip(texts, split, ids):
            if not text or self.unspelled and not self.unspelled.isdisjoint(words):
                yield b"", b""
            else:
                if None in known:
                    known = [i or self[w] for w, i in zip(words, known)]
                yield b"".join([i[0] for i in known]), b"".join([i[1] for i in known])
        full = len(self) > CACHED_WORDS
        if full and 4 * len(new) > sum(map(len, split)):  # other words than before, such as another language's
            self.clear()
            self.unspelled.clear()
        else:  # frequent words come early, so those in a full cache stay; long ones are seldom seen again
            for word in new:
                if full or len(word) > WORD_CHARS:
                    del self[word]
                    self.unspelled.discard(word)


def _packed(lists: list[list[int]]) -> list[bytes]:
    """Each list as little-endian unsigned 32-bit integers."""
    ends = [0, *accumulate(4 * len(x) for x in lists)]
    numbers = np.fromiter(chain.from_iterable(lists), "<u4", ends[-1] // 4).tobytes()
    return [numbers[i:j] for i, j in pairwise(ends)]


@lru_cache(maxsize=1)
def _pair(byte_level: str, model: bytes) -> _Pair:
    """One pair of tokenizers per worker process, so that later tasks find its words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    return _Pair(byte_level, model)


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list lie before every place where tokens of both end.

    The arguments are the ends of the tokens, rising, with the same last one.
    """
    n = len(first)
    first, second = (np.append(ends, np.full(9, end)).astype(np.int64) for ends, end in ((first, -1), (second, -2)))
    x, y, p, q = first.tobytes(), second.tobytes(), first.tolist(), second.tolist()
    i = j = 0
    runs = []  # tokens of each list up to the end of a run of groups, and the length of the run
    while i < n:
        start, width = i, 8
        if p[i + 8] == q[j + 8]:
            while x[8 * i:8 * (i + width)] == y[8 * j:8 * (j + width)]:
                i, j, width = i + width, j + width, 2 * width
            while width > 8:
                width //= 2
                if x[8 * i:8 * (i + width)] == y[8 * j:8 * (j + width)]:
                    i, j = i + width, j + width
        while p[i] == q[j]:
            i += 1
            j += 1
        if i > start:
            runs += i, j, i - start
        if i < n:
            a, b = p[i], q[j]
            while a != b:
                if a < b:
                    i += 1
                    a = p[i]
                else:
                    j += 1
                    b = q[j]
            i += 1
            j += 1
            runs += i, j, 1
    if not runs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    i, j, length = np.array(runs).reshape(-1, 3).T
    back = np.repeat(np.cumsum(length), length) - np.arange(length.sum()) - 1
    return np.repeat(i, length) - back, np.repeat(j, length) - back


def _slices(texts: pa.Array) -> Iterator[list[str]]:
    part, chars = [], 0
    for text in texts:
        part.append(text.as_py() or "")
        chars += len(part[-1])
        if chars >= SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)).astype(np.int32), values.astype(np.int32))


def _align(byte_level: str, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, model)
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                ids = list(pair.texts(texts))
                tokens = [np.frombuffer(b"".join([x[k] for x in ids]), "<u4") for k in (0, 1)]
                counts = [np.array([len(x[k]) // 4 for x in ids]) for k in (0, 1)]
                ends = common_ends(*(np.cumsum(length[t]) for length, t in zip(pair.lengths, tokens)))
                groups = np.diff(np.searchsorted(ends[0], np.cumsum(counts[0]), "right"), prepend=0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(done, len(texts)), *map(_lists, tokens, counts),
                     *(_lists(np.diff(e, prepend=0), groups) for e in ends)],
                    ["id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
                done += len(texts)
    return run


def align_tokens(docs: DataFrame, byte_level: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of two tokenizers per text, in groups that cover the same bytes: (id, a_ids, b_ids, a_sizes, b_sizes).

    ``byte_level`` is the definition of a byte-level BPE tokenizer, applied to a blank and the text, ``model`` a
    SentencePiece model, which adds that blank itself. The n-th group has the next ``a_sizes[n]`` of ``a_ids`` and
    ``b_sizes[n]`` of ``b_ids``. Strings of special tokens are ordinary text. Null and empty texts, and those that
    the model doesn't spell byte by byte, have empty lists. Rows with equal ids are aligned each for itself; other
    columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _align(byte_level, model), "id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>")


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a column of lists, and how many each list has."""
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy()).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of fewer tokens."""
    for batch in batches:
        ends = batch.column(1).offsets.to_numpy()
        start = 0
        while start < len(batch):
            stop = max(int(np.searchsorted(ends, ends[start] + SLICE_CHARS, "right")) - 1, start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, id pair, links) for every row and id pair with tokens in a common group.

    Groups of many tokens are taken in pieces, so that memory follows the tokens.
    """
    (a, _), (b, _), (a_sizes, groups), (b_sizes, _) = map(_numbers, batch.columns[1:5])
    row = np.repeat(np.arange(len(batch)), groups)
    single = (a_sizes == 1) & (b_sizes == 1)
    a_from, b_from = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    keys = [(row[single] << 2 * _ID_BITS) | (a[a_from[single]] << _ID_BITS) | b[b_from[single]]]
    times = [np.ones(len(keys[0]), np.int64)]
    # Every token of A in the other groups, with all tokens of B there.
    other = np.flatnonzero(~single)
    owner = np.repeat(other, a_sizes[other])
    tokens = np.arange(len(owner)) - np.repeat(np.cumsum(a_sizes[other]) - a_sizes[other], a_sizes[other]) + a_from[owner]
    linked = np.cumsum(b_sizes[owner])
    start = 0
    while start < len(owner):
        stop = max(int(np.searchsorted(linked, (linked[start - 1] if start else 0) + 4 * SLICE_CHARS, "right")), start + 1)
        g, n = owner[start:stop], b_sizes[owner[start:stop]]
        partner = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(b_from[g], n)
        key, count = np.unique(np.repeat((row[g] << 2 * _ID_BITS) | (a[tokens[start:stop]] << _ID_BITS), n) | b[partner],
                               return_counts=True)
        keys.append(key)
        times.append(count)
        start = stop
    keys, times = np.concatenate(keys), np.concatenate(times)
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[first]
    return keys >> 2 * _ID_BITS, keys & ((1 << 2 * _ID_BITS) - 1), np.add.reduceat(times, first) if len(first) else times


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many rows each id pair is linked, once for every few million links."""
    def counted(parts):
        pair, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(n.astype(np.int64))], ["pair", "n"])
    parts, size = [], 0
    for batch in _parts(batches):
        parts.append(_links(batch)[1])
        size += len(parts[-1])
        if size > 8 * SLICE_CHARS:
            yield counted(parts)
            parts, size = [], 0
    if parts:
        yield counted(parts)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n, best) from the result of ``align_tokens``: the texts that link two ids, and whether no other id has
    more with the same first one. ``pair`` is the first id times 2**20 plus the second."""
    counts = aligned.mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    same_first = Window.partitionBy(F.shiftright("pair", _ID_BITS))  # at most one row for each id of the second
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_first))


def _describe(frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts = frequent.value
        endings = None
        for batch in _parts(batches):
            (a, n_a), (b, n_b), (a_sizes, groups), (b_sizes, _) = map(_numbers, batch.columns[1:5])
            if endings is None or len(endings) <= 3 * max(a.max(initial=0), b.max(initial=0)) + 2:
                highest = int(max(a.max(initial=0), b.max(initial=0), 65_535))
                endings = np.array([f"{i}{s}" for i in range(highest + 1) for s in ",|;"], object)
            # Each id with the sign after it, group by group.
            last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
            last[0][np.cumsum(a_sizes) - 1], last[1][np.cumsum(b_sizes) - 1] = 1, 2
            g = np.arange(len(a_sizes))
            order = np.argsort(np.concatenate([np.repeat(2 * g, a_sizes), np.repeat(2 * g + 1, b_sizes)]), kind="stable")
            written = endings[np.concatenate([3 * a + last[0], 3 * b + last[1]])[order]].tolist()
            ends = np.cumsum(n_a + n_b).tolist()
            digests = [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else ""
                       for i, j in zip([0, *ends], ends)]
            row, pair, links = _links(batch)
            at = np.searchsorted(pairs, pair)
            known = np.append(pairs, -1)[at] == pair
            count = counts[at[known]]
            sums = [np.bincount(row[known], w, len(batch)).astype(np.int64)
                    for w in (links[known] * (count & 1), links[known] * (count >> 1))]
            all_links = np.bincount(row, links, len(batch)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_a, n_b, groups, all_links, *sums)), pa.array(digests, pa.string()),
                 _pairs_of(row[~known], pair[~known], links[~known], len(batch))],
                ["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "rare"])
    return run


def _pairs_of(row: np.ndarray, pair: np.ndarray, links: np.ndarray, rows: int) -> pa.Array:
    offsets = np.append(0, np.cumsum(np.bincount(row, minlength=rows))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(pair), pa.array(links)], ["pair", "links"]))


def _frequent(counts: DataFrame, most: int) -> tuple[int, tuple[np.ndarray, np.ndarray]]:
    """The least count of the pairs that are sent to every task, and these: sorted, with twice the count plus ``best``."""
    sizes = {r.bits: r.c for r in counts.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("c")).collect()}
    bits, total = 64, 0
    while bits > 1 and total + sizes.get(bits - 1, 0) <= most:
        bits -= 1
        total += sizes.get(bits, 0)
    least = 1 << (bits - 1)
    table = counts.where(F.col("n") >= least).select("pair", (2 * F.col("n") + F.col("best").cast("long")).alias("n")).toArrow()
    pairs, n = (table.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(pairs)
    return least, (pairs[order], n[order])


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows with all tokens of a text take much more memory than most, so fewer are sent to Python at once."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "500")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def alignment_summary(docs: DataFrame, byte_level: str, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                      frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How well two tokenizers agree on each text, with the rules of ``align_tokens``; one row per row of ``docs``.

    (id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens of each, their groups, pairs of
    tokens in a common group ("links"), links whose id pair is linked in at least as many texts as any other pair
    with the same first id, the sum of these numbers of texts over the links, and a digest of the groups written as
    ``a1,a2|b1;a3|b2,b3``. Texts without tokens have zeros and an empty digest.

    The counts of the most frequent id pairs are sent to every task; links of the others are joined with theirs.
    """
    with _small_batches(docs.sparkSession):
        aligned = stored(align_tokens(docs, byte_level, model, id_col, text_col), "aligned")
        counts = stored(pair_counts(aligned), "id-pairs")
    least, table = _frequent(counts, frequent_pairs)
    measures = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    packed = docs.sparkSession.sparkContext.broadcast(table)
    columns = ", ".join(["id long", *(f"{m} long" for m in measures), "groups_sha256 string",
                         "rare array<struct<pair: long, links: long>>"])
    with _small_batches(docs.sparkSession):
        described = stored(aligned.mapInArrow(_describe(packed), columns).withColumn("row", F.monotonically_increasing_id()),
                           "alignments")
    rare = described.select("row", F.explode("rare").alias("r")).select("row", "r.*").join(
        counts.where(F.col("n") < least), "pair").groupBy("row").agg(
        F.sum(F.col("links") * F.col("best").cast("long")).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more"))
    return described.join(rare, "row", "left").select(
        F.col("id").alias(id_col), *measures[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum"), "groups_sha256")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a SentencePiece vocabulary agree on every document."""
    return alignment_summary(read_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                             model_definition("piece_bpe_32k.model"))
