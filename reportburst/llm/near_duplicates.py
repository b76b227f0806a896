"""Near-duplicate documents by MinHash with tensored banding.

Documents are sets of word shingles; two are linked when their Jaccard similarity reaches a threshold.
Ordinary banding needs one fresh group of minhashes per table. Here two small collections of groups
are computed and every pair (one group of each) keys a table: ``groups`` squared tables for only
``2 * groups * rows`` minhashes. Every link is confirmed on the full shingle sets.

Steps:

1. Equal sets collapse into one representative, and representatives meet in the tables' buckets.
2. In each bucket the members are compared with one leader, never all with all.
3. Two linked members either both differ much from the leader, or both resemble it somewhat (Jaccard distance
   obeys the triangle inequality). Documents that resemble common leaders form crowds. Within a crowd the links
   that joining to leaders missed are found with an inverted index over blocks of documents, in tasks of bounded
   size, which return only links that join components.
4. Members that differ much from their leader are compared with further leaders, four times as many in each pass,
   if at least a quarter of their minhash groups agree.

No pass drops a bucket's members, however many they are. At a similarity of 0.8 two documents miss every table, or
have too few equal groups, with a probability of about 0.001; at 0.9 of about 3e-6.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reportburst.llm.components import connected_components
from reportburst.llm.storage import by_ids, read_table, sent_if_few, stored
from reportburst.llm.words import WHITE_SPACE, gram_hashes, hash_words, mix

GROUPS = 8  # minhash groups in each of the two collections
ROWS = 2    # minhashes in a group
SIMILARITY_PCT = 80
BLOCK_SHINGLES = 2_000_000  # of a crowd in one block; a task holds two blocks


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its k-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; one without words has none.
    """
    for words in hash_words(texts, WHITE_SPACE):
        grams = gram_hashes(words.hashes, k)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start >= k:
                yield np.unique(grams[start:end - k + 1])
            else:
                yield gram_hashes(words.hashes[start:end], end - start) if end > start else grams[:0]


def _lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(0, n * width + 1, width, dtype=np.int32)),
                                    pa.array(values.reshape(-1).view(np.int64)))


def _signatures(k: int, groups: int, rows: int):
    seeds = mix(np.arange(1, 2 * groups * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def minhashes(shingles: np.ndarray) -> np.ndarray:
        least = np.full(len(seeds), 2**64 - 1, np.uint64)
        for i in range(0, len(shingles), 8192):
            part = shingles[i:i + 8192]
            np.minimum(least, ((part ^ (part >> np.uint64(29))) * seeds[:, None]).min(axis=1), out=least)
        return least

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, least = [], [], [], []
            for s in shingle_sets(batch.column(1), k):
                n.append(len(s))
                one.append(np.bitwise_xor.reduce(mix(s)) if len(s) else 0)
                two.append(s.sum(dtype=np.uint64))
                least.append(minhashes(s))
            if not n:
                continue
            mixed = mix(np.array(least)).reshape(len(n), 2, groups, rows)
            keys = mix((mixed * np.arange(1, 2 * rows, 2, dtype=np.uint64)).sum(axis=3, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
                 pa.array(np.array(two, np.uint64).view(np.int64)), _lists(keys[:, 0]), _lists(keys[:, 1])],
                ["id", "n", "set_xor", "set_sum", "left_keys", "right_keys"])
    return run


def _sets(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column(1), k)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The percentage of shared shingles, rounded down, of each pair of sets."""
    for batch in batches:
        alike = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate([x, y]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            alike.append(100 * shared // (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(alike, pa.int32())], ["a", "b", "alike"])


def _ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("id")).union(pairs.select("b"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b, alike) for stored pairs of document ids; few documents are an ``a``, so only the sets of ``b`` move."""
    members = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")).join(sent_if_few(pairs), "b")
    leaders = by_ids(sets, pairs.select(F.col("a").alias("id"))).select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    return members.join(leaders, "a").select("a", "b", "x", "y").mapInArrow(_compare, "a long, b long, alike int")


def _joining_links(percent: int):
    """Links between the parts of a crowd, as many as join them."""
    def run(table: pa.Table) -> pa.Table:
        ids, parts = table.column("id").to_numpy(), table.column("part").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        shingles, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles)
        shingles, owner = shingles[order], owner[order]
        names, root, counts = np.unique(parts, return_inverse=True, return_counts=True)
        a, b = [], []
        for q in np.flatnonzero(root != counts.argmax()):
            low, high = (np.searchsorted(shingles, sets[q], side) for side in ("left", "right"))
            n = high - low
            shared = np.bincount(owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())], minlength=len(sets))
            linked = np.flatnonzero(100 * shared >= percent * (sizes + sizes[q] - shared))
            for other in np.unique(root[linked]):
                if other != root[q]:
                    a.append(ids[q])
                    b.append(ids[linked[root[linked] == other][0]])
                    root[root == other] = root[q]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _crowd_links(crowds: DataFrame, parts: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within crowds (node, component) between documents that no link has joined so far."""
    members = crowds.select(F.col("node").alias("id"), F.col("component").alias("crowd")).join(
        parts.select(F.col("node").alias("id"), F.col("component").alias("part")), "id", "left").withColumn(
        "part", F.coalesce("part", "id"))
    members = members.join(sets.select("id", F.length("shingles").alias("bytes")), "id")
    split = members.groupBy("crowd").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("c"),
        F.ceil(F.sum("bytes") / (8 * BLOCK_SHINGLES)).cast("int").alias("blocks")).where("low < high and c > 2")
    apart = stored(members.join(split.select("crowd", "blocks"), "crowd").select("id", "crowd", "part", "blocks"), "apart")
    in_blocks = sets.join(sent_if_few(apart), "id").withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
    # Each pair of blocks is one task; a single block is paired with itself.
    paired = in_blocks.withColumn("other", F.explode(F.expr(
        "if(blocks = 1, array(0L), filter(sequence(0L, blocks - 1L), x -> x <> own))")))
    return paired.select("crowd", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "part",
                         "shingles").groupBy("crowd", "i", "j").applyInArrow(_joining_links(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                          similarity_pct: int = SIMILARITY_PCT, groups: int = GROUPS, rows: int = ROWS) -> DataFrame:
    """Groups of near-duplicate documents: (id_col, n_shingles, component_id, kept), one row per document.

    Ids are distinct integers. ``component_id`` is the smallest id reachable over links, and ``kept``
    marks the document that has it. Words are separated by white space, A-Z compare as lower case. A
    document of fewer words than a shingle is one shingle; null, empty and blank texts have none and are
    linked with nothing, so they are kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(shingle_words, groups, rows), "id long, n long, set_xor long, "
                    "set_sum long, left_keys array<long>, right_keys array<long>"), "signatures")
    same_set = ["set_xor", "set_sum", "n"]
    sets = stored(signed.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("rep")), "sets")

    left = signed.join(sets.select(F.col("rep").alias("id")), "id", "left_semi").select(
        "id", "n", F.posexplode("left_keys").alias("i", "left"), "right_keys")
    keyed = left.select("id", "n", "i", "left", F.posexplode("right_keys").alias("j", "right")).select(
        F.xxhash64("i", "j", "left", "right").alias("bucket"), "id", "n")
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("c"), F.min("id").alias("leader")).where("c > 1")
    members = stored(keyed.join(shared, "bucket"), "buckets")

    # Linked members are at most `reach` apart, so if one is within `near` of the leader, the other is within both.
    reach = 100 - similarity_pct
    near, related = 100 - 2 * reach, 100 - 3 * reach
    leaders = members.where("id = leader").select("bucket", "leader", F.col("n").alias("leader_n"))
    pairs = members.where("id <> leader").drop("leader").join(leaders, "bucket")
    pairs = pairs.where(f"100 * least(n, leader_n) >= {max(related, 1)} * greatest(n, leader_n)").select(
        F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    shingles = by_ids(texts, _ids(pairs))
    shingles = stored(shingles.mapInArrow(_sets(shingle_words), "id long, shingles binary"), "shingle-sets")
    compared = stored(_compared(pairs, shingles), "compared")
    links = compared.where(f"alike >= {similarity_pct}").select("a", "b")
    crowds = stored(connected_components(compared.where(f"alike >= {max(related, 1)}").select("a", "b")), "crowds")
    parts = stored(connected_components(links), "components")
    links = links.union(stored(_crowd_links(crowds, parts, shingles, similarity_pct), "links"))

    # Members unlike their first leader: compare those of different crowds with further leaders.
    close = compared.where(f"alike >= {near}").select(F.col("a").alias("leader"), F.col("b").alias("id"))
    rest = members.where("c > 2 and id <> leader").join(close, ["leader", "id"], "left_anti").join(
        crowds.select(F.col("node").alias("id"), F.col("component").alias("crowd")), "id", "left").select(
        "bucket", "id", "n", F.coalesce("crowd", "id").alias("crowd"))
    rest = rest.join(signed.select("id", F.concat("left_keys", "right_keys").alias("sketch")), "id")
    width = 1
    while True:
        split = rest.groupBy("bucket").agg(F.min("crowd").alias("low"), F.max("crowd").alias("high")).where("low < high")
        in_order = Window.partitionBy("bucket").orderBy("id")
        ranked = stored(rest.join(split, "bucket", "left_semi").withColumn("r", F.row_number().over(in_order)), "open")
        if ranked.isEmpty():
            break
        width *= 4
        lead = ranked.where(f"r <= {width}").select("bucket", *(F.col(c).alias(f"leader_{c}") for c in ("id", "n", "crowd", "r", "sketch")))
        pairs = ranked.join(lead, "bucket").where(f"""r > leader_r and crowd <> leader_crowd
            and 100 * least(n, leader_n) >= {similarity_pct} * greatest(n, leader_n)
            and size(filter(zip_with(sketch, leader_sketch, (x, y) -> x = y), x -> x)) >= {groups // 2}""")
        needed = stored(pairs.select(F.col("leader_id").alias("a"), F.col("id").alias("b")).distinct(), "pairs")
        more = by_ids(texts, _ids(needed)).mapInArrow(_sets(shingle_words), "id long, shingles binary")
        links = links.union(stored(_compared(needed, stored(more, "shingle-sets")).where(
            f"alike >= {similarity_pct}").select("a", "b"), "links"))
        rest = ranked.where(f"r > {width}").drop("r")
    parts = stored(connected_components(links), "components")

    found = sets.join(parts.withColumnRenamed("node", "rep"), "rep", "left").select(
        *same_set, F.coalesce("component", "rep").alias("component"))
    return signed.join(found, same_set, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document, that of the smallest id, of each near-duplicate group; columns stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, **options)
    return by_ids(docs, groups.where("not kept").select(id_col), "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents over two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=2)
