"""Phrases whose words occur together far more often than apart, per language.

Most phrases of a large corpus are rare, so keeping all of them to find the frequent ones wastes nearly all the
memory. Phrases are looked for by length. Each occurrence whose two shorter parts are frequent is dealt to a partition
by its hash, and the partition makes a Misra-Gries summary: when that outgrows its capacity, the same number is taken
from every count and what reaches zero is forgotten. The capacity exceeds the occurrences divided by the threshold, so
less than the threshold is taken in total and every frequent phrase survives. A second pass over the partition counts
the survivors exactly.

Survivors travel as tables of bits of a fixed size, in which each phrase has two. Phrases that happen to have both
bits of others are counted in vain and dropped by their exact counts, so the size affects speed only. Phrases are told
apart by 64-bit hashes; each is written out by the texts that its partition names as its witnesses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportburst.llm.storage import read_table, stored
from reportburst.llm.words import Words, gram_hashes, hash_words, mix
from reportburst.session import shuffle_partitions

LEAST = 10            # occurrences of a phrase worth reporting
BITS = 26             # a table of 2**26 bits takes 8 MB
BUFFER = 2_000_000    # occurrences counted together in a task
PARTITION = 4_000_000 # occurrences of one length in a partition, at most about; 100 MB
WITNESSES = 1 << 15   # parts of the texts, by a hash; each phrase is written out by one part

# Phrases don't reach over these characters: . , ; : ! ? and line breaks.
_PIECE_END = np.isin(np.arange(256), [*b".,;:!?\n\v\f\r"])
_SEPARATORS = _PIECE_END | np.isin(np.arange(256), [*b" \t"])


class _Phrases:
    """Phrases of the texts of a slice: from word ``at[k][i]`` on, k words with the hash ``keys[k][i]``."""

    def __init__(self, words: Words, languages: np.ndarray, tables: dict[int, np.ndarray], longest: int):
        text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds)) + words.first
        ends_before = np.append(0, np.cumsum(_PIECE_END[words.data]))
        joined = (text[1:] == text[:-1]) & (ends_before[words.starts[1:]] == ends_before[words.ends[:-1]])
        self.text, self.at, self.keys = text, {}, {}
        at = np.arange(len(text))
        for k in range(1, longest + 1):
            if k > 1:
                # Both parts of k - 1 words are frequent, and nothing ends between them.
                frequent = np.zeros(len(text) + 1, bool)
                frequent[at[self.seen(k - 1, tables)]] = True
                at = np.flatnonzero(frequent[:-1] & frequent[1:])
                at = at[joined[at]]
            self.at[k] = at
            self.keys[k] = mix(gram_hashes(words.hashes, k)[at] ^ languages[text[at]])

    def seen(self, k: int, tables: dict[int, np.ndarray]) -> np.ndarray:
        return _in_table(self.keys[k], tables[k])


def _in_table(keys: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether both bits of each hash are set."""
    found = np.ones(len(keys), bool)
    for part in (keys, keys >> np.uint64(32)):
        slot = part & np.uint64((1 << BITS) - 1)
        found &= (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def _witnessed(keys: np.ndarray, witness: np.ndarray) -> np.ndarray:
    """One hash for a phrase and its witness."""
    return mix(keys ^ mix(witness.astype(np.uint64)))


def _languages(column: pa.Array) -> tuple[list[str], np.ndarray]:
    names = column.to_pylist()
    keys = {n: int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in set(names)}
    return names, np.array([keys[n] for n in names], np.uint64)


def _occurrences(k: int, tables: Broadcast):
    """Hashes of phrases of k words, with their occurrences in a part of the texts and one witness."""
    def counted(parts):
        keys, witness = map(np.concatenate, zip(*parts))
        key, first, n = np.unique(keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(witness[first])],
                                          ["phrase", "n", "witness"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            languages, witness = _languages(batch.column(0))[1], batch.column(2).to_numpy().astype(np.int16)
            for words in hash_words(batch.column(1), _SEPARATORS):
                phrases = _Phrases(words, languages, tables.value, k)
                parts.append((phrases.keys[k], witness[phrases.text[phrases.at[k]]]))
                size += len(phrases.keys[k])
                if size > BUFFER:
                    yield counted(parts)
                    parts, size = [], 0
        if size:
            yield counted(parts)
    return run


class Summary:
    """A Misra-Gries summary of hashes with counts, merged in any order.

    It keeps every hash that occurs at least ``least`` times; at most ``capacity`` hashes, if all counts together are
    below ``capacity * least``.
    """

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.taken = capacity, least, 0
        self.keys, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        over = len(self.keys) - self.capacity
        if over > 0:
            take = min(int(np.partition(self.counts, over - 1)[over - 1]), self.least - 1 - self.taken)
            self.taken += take
            keep = self.counts > take
            self.keys, self.counts = self.keys[keep], self.counts[keep] - take

    def frequent(self) -> np.ndarray:
        return self.keys[self.counts + self.taken >= self.least]


def _survivors(capacity: int, least: int):
    """Exact counts of the phrases in a partition that occur at least ``least`` times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary, parts, waiting = Summary(capacity, least), [], 0
        for batch in batches:
            parts.append([c.to_numpy() for c in batch.columns])
            waiting += len(batch)
            if waiting >= capacity:
                summary.add(*_joined(parts, waiting))
                waiting = 0
        summary.add(*_joined(parts, waiting))
        phrases = summary.frequent()
        n, witness = np.zeros(len(phrases), np.int64), np.zeros(len(phrases), np.int16)
        for keys, counts, witnesses in parts if len(phrases) else ():
            at = np.minimum(np.searchsorted(phrases, keys), len(phrases) - 1)
            known = phrases[at] == keys
            n += np.bincount(at[known], counts[known], len(phrases)).astype(np.int64)
            witness[at[known]] = witnesses[known]
        often = n >= least
        place = _witnessed(phrases[often].view(np.uint64), witness[often]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(phrases[often]), pa.array(n[often]), pa.array(place)], ["phrase", "n", "place"])
    return run


def _joined(parts: list[list[np.ndarray]], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the last ``rows`` rows, which begin where a part does."""
    first = len(parts)
    while rows > 0:
        first -= 1
        rows -= len(parts[first][0])
    return tuple(np.concatenate([np.zeros(0, np.int64), *(p[i] for p in parts[first:])]) for i in (0, 1))


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """Two bits for each hash, chosen by its halves; at most 2**20 rows reach the driver."""
    slots = hashes.toDF("h").select(F.explode(F.array("h", F.shiftright("h", 32))).alias("h")).select(
        F.col("h").bitwiseAND((1 << BITS) - 1).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 6)).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))")).toArrow()
    table = np.zeros(1 << BITS - 6, np.int64)
    table[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return table.view(np.uint8)


def _written(longest: int, tables: Broadcast):
    """(lang, phrase, size, hash, n): phrases by their witnesses, and of size 0 the number of all words as ``n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, int] = {}
        names = ["lang", "phrase", "size", "hash", "n"]
        for batch in batches:
            langs, languages = _languages(batch.column(0))
            witness = batch.column(2).to_numpy().astype(np.int16)
            for words in hash_words(batch.column(1), _SEPARATORS):
                phrases, lower, rows = _Phrases(words, languages, tables.value, longest), words.data.tobytes().lower(), []
                for text, n in enumerate(np.diff(words.bounds).tolist(), words.first):
                    totals[langs[text]] = totals.get(langs[text], 0) + n
                for k in range(1, longest + 1):
                    keys, at = phrases.keys[k], phrases.at[k]
                    own = _in_table(_witnessed(keys, witness[phrases.text[at]]), tables.value[0])
                    own[own] = _in_table(keys[own], tables.value[k])
                    keys, first = np.unique(keys[own], return_index=True)
                    for key, i in zip(keys.view(np.int64).tolist(), at[own][first].tolist()):
                        spans = zip(words.starts[i:i + k].tolist(), words.ends[i:i + k].tolist())
                        rows.append((langs[phrases.text[i]], b" ".join([lower[a:b] for a, b in spans]).decode(), k, key, 0))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names).cast(_WRITTEN)
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*((lang, "", 0, 0, n) for lang, n in totals.items()))],
                                             names).cast(_WRITTEN)
    return run


_WRITTEN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("size", pa.int32()), ("hash", pa.int64()), ("n", pa.int64())])


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                     least: int = LEAST) -> DataFrame:
    """Exact counts of all phrases of 1 to ``longest`` words that occur at least ``least`` times in a language.

    Returns (lang, phrase, size, n), and for each language a row of size 0 with the number of its words. Rules are
    those of ``collocations``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).alias("text"),
                        F.pmod(F.xxhash64(text_col), F.lit(WITNESSES)).alias("witness"))
    context = docs.sparkSession.sparkContext
    most = texts.agg(F.sum(F.ceil(F.length("text") / 2))).first()[0] or 0  # words, at most
    partitions = max(shuffle_partitions(docs.sparkSession), most // PARTITION + 1)
    capacity = 2 * (most // (least * partitions)) + 1000  # twice the mean, as partitions differ
    tables: dict[int, np.ndarray] = {}
    counts = None
    for k in range(1, longest + 1):
        found = texts.mapInArrow(_occurrences(k, context.broadcast(tables)), "phrase long, n long, witness short")
        found = stored(found.repartition(partitions, "phrase").mapInArrow(_survivors(capacity, least), "phrase long, n long, place long"),
                       "frequent")
        tables = tables | {k: _bit_table(found.select("phrase"))}
        counts = counts.union(found) if counts else found
    tables[0] = _bit_table(counts.select("place"))
    written = stored(texts.mapInArrow(_written(longest, context.broadcast(tables)),
                                      "lang string, phrase string, size int, hash long, n long"), "written")
    phrases = written.where("size > 0").drop("n").distinct().join(counts.select(F.col("phrase").alias("hash"), "n"), "hash")
    words = written.where("size = 0").groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    return phrases.select("lang", "phrase", "size", "n").union(words)


def _best(rows: DataFrame, top: int) -> DataFrame:
    """The first ``top`` rows of each language; a language is first reduced to that many in each of 64 parts."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    rank = F.row_number()
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rows = rows.withColumn("part", part).withColumn("rank", rank.over(Window.partitionBy("lang", "part").orderBy(*order)))
    return rows.where(F.col("rank") <= top).withColumn(
        "rank", rank.over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3, least: int = LEAST,
                 top: int = 2000, contained_pct: int = 50) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    Texts are cut at ``. , ; : ! ?`` and line breaks, then into words at blanks and tabs; A-Z count as a-z. A phrase
    of 2 to ``longest`` words that occurs ``a`` times is cut where its parts, which occur ``l`` and ``r`` times, predict
    it best: ``score`` is the smallest 1000000 * a * a / (l * r), rounded down, of all cuts, and the first such cut
    counts. Phrases are left out if a longer frequent one holds them in at least ``contained_pct`` percent of their
    occurrences. ``n`` is the number of words in the language. A null language counts as ``und``; null and empty texts
    have no words; equal rows count each time. An empty table gives no rows.
    """
    counts = stored(frequent_phrases(docs, text_col, lang_col, longest, least), "phrases")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = F.split("phrase", " ")
    cuts = phrases.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.where("size > 0").select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    exact = {c: f"cast({c} as decimal(18, 0))" for c in "alr"}
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000) div ({exact['l']} * {exact['r']})")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("s")).select("lang", "phrase", "a", "s.score", "s.l", "s.r")

    inner = phrases.where("size > 2").withColumn("words", words).withColumn("k", F.explode(F.expr("sequence(2, size - 1)")))
    inner = inner.withColumn("i", F.explode(F.expr("sequence(1, size - k + 1)"))).groupBy(
        "lang", F.array_join(F.slice("words", F.col("i"), F.col("k")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(inner, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * longer < {contained_pct} * a")
    totals = counts.where("size = 0").select("lang", F.col("n"))
    return _best(own, top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of two and three words in each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))
