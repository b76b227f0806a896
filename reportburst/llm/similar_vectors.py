"""Near-duplicate embeddings, found with binary codes and confirmed with the original vectors.

Iterative quantisation learns rotations of the vectors whose signs are as balanced and as close to the vectors as
possible. The signs of all rotations form a code; tables keyed by parts of the code bring vectors together that agree
in at least one part (multi-index Hamming tables). Pairs whose whole codes differ little are compared in full.

A group of near copies can hold a large share of all vectors, and the links within it grow with its square. Such a
crowd is therefore not compared pair by pair: vectors within half the largest linked angle of a common centre are all
linked with each other. They form a ball, which takes one place in the tables. Other vectors are linked with all of a
ball or with nothing of it if their angles to its centre and its radius show that; only those in between are compared
with its members, block by block. So are vectors of crowded table entries that no ball takes in.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportburst.llm.components import connected_components
from reportburst.llm.storage import read_table, sent_if_few, stored
from reportburst.llm.words import mix

SAMPLE = 10_000     # vectors that the rotations are learned from, about; all vectors are indexed
STEPS = 20          # of iterative quantisation
MISSED = 0.02       # of the pairs just at the least similarity, those that may share no table entry
CROWD = 32          # vectors in a table entry from which on a ball is looked for
BLOCK = 1000        # vectors compared with as many others in one step
EPSILON = 1e-9      # radians; closer decisions are left to the vectors themselves

_CODED = "id long, weight long, vector binary, keys array<long>, code array<long>"


def _read(kind: str):
    """Numbers of each vector as bytes, and a digest of them; null if it can't be compared."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column, found = batch.column(1), []
            numbers = pc.fill_null(column.flatten(), math.nan).to_numpy(zero_copy_only=False).astype(kind) + 0.0
            sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            for start, end in pairwise([0, *np.cumsum(sizes).tolist()]):
                v = numbers[start:end]
                found.append(v.tobytes() if np.isfinite(v).all() and v.any() else None)
            digests = [None if v is None else hashlib.blake2b(v, digest_size=16).digest() for v in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary()), pa.array(found, pa.binary())],
                                             ["id", "digest", "vector"])
    return run


def _units(column: pa.Array, kind: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of vectors the rows that have it, and their unit vectors."""
    sizes = pc.binary_length(column).to_numpy() // np.dtype(kind).itemsize
    numbers, starts = np.frombuffer(b"".join(column.to_pylist()), kind), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        vectors = numbers[starts[rows][:, None] + np.arange(size)].astype(float)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotations(vectors: np.ndarray, bits: int) -> np.ndarray:
    """Learned directions, one per column.

    Vectors aren't shifted to a mean of zero: links depend on angles, and those would change.
    """
    size, found = vectors.shape[1], []
    pick = np.random.default_rng(size)
    for _ in range(math.ceil(bits / size)):
        rotation = np.linalg.qr(pick.normal(size=(size, size)))[0]
        for _ in range(STEPS if len(vectors) > size else 0):
            left, _, right = np.linalg.svd(vectors.T @ np.where(vectors @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    return np.hstack(found)[:, :bits]


class Codes:
    """Binary codes of ``tables`` parts with ``bits`` signs each."""

    def __init__(self, sample: dict[int, np.ndarray], vectors: int, least: float):
        agree = 1 - math.acos(least) / math.pi
        self.bits = min(max(8, math.ceil(math.log2(max(vectors, 2)))), 56)
        self.tables = math.ceil(math.log(MISSED) / math.log(1 - agree ** self.bits))
        self.models = {size: _rotations(v, self.bits * self.tables) for size, v in sample.items()}

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector a key for each table, and the whole code in 64-bit numbers."""
        n, size = vectors.shape
        if size not in self.models:  # too rare for the sample
            self.models[size] = _rotations(np.zeros((1, size)), self.bits * self.tables)
        signs = vectors @ self.models[size] > 0
        parts = np.zeros((n, self.tables, 64), bool)
        parts[:, :, :self.bits] = signs.reshape(n, self.tables, self.bits)
        keys = np.packbits(parts, axis=2).view("<u8")[:, :, 0]
        keys = mix(keys + mix(np.arange(self.tables, dtype=np.uint64) + np.uint64(size << 16)))
        whole = np.zeros((n, -(-signs.shape[1] // 64) * 64), bool)
        whole[:, :signs.shape[1]] = signs
        return keys.view(np.int64), np.packbits(whole, axis=1).view("<i8")

    def reach(self, angle: float) -> int:
        """Signs in which two vectors at an angle differ, with six standard deviations above the mean."""
        n, p = self.bits * self.tables, min(angle / math.pi, 0.5)
        return math.ceil(n * p + 6 * math.sqrt(n * p * (1 - p)))


def _coded(codes: Codes, kind: str):
    """Add keys and codes to (id, weight, vector)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _units(batch.column(2), kind) if len(batch) else ():
                lists = [pa.ListArray.from_arrays(np.arange(0, v.size + 1, v.shape[1], dtype=np.int32), pa.array(v.reshape(-1)))
                         for v in codes(vectors)]
                yield pa.RecordBatch.from_arrays([*(c.take(pa.array(rows)) for c in batch.columns), *lists],
                                                 ["id", "weight", "vector", "keys", "code"])
    return run


def _centre(kind: str):
    """The mean direction of a list of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = [next(_units(v.values, kind))[1].mean(axis=0).tobytes() for v in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(means, pa.binary())], ["id", "weight", "vector"])
    return run


def _cosines(kind: str, other_kind: str):
    """(a, b, cosine) of (a, b, x, y)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosine = np.zeros(len(batch))
            for (rows, x), (_, y) in zip(_units(batch.column(2), kind), _units(batch.column(3), other_kind)) if len(batch) else ():
                cosine[rows] = np.einsum("ij,ij->i", x, y)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(cosine)], ["a", "b", "cosine"])
    return run


def _compare_blocks(kind: str, least: float):
    """Links between two blocks of vectors: per vector their number, and a vector of the same component.

    Rows have a ``side`` of 0 or 1; if all have 0, the block is compared with itself. ``shared`` has the crowded table
    entries of a vector; pairs that meet in one before the ``turn``-th are counted there.
    """
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        side = table.column("side").to_numpy()
        ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
        vectors = next(_units(table.column("vector").combine_chunks(), kind))[1]
        left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
        itself = not len(right)
        right = left if itself else right
        linked = vectors[left] @ vectors[right].T >= least
        if itself:
            np.fill_diagonal(linked, False)
        turn = table.column("turn")[0].as_py()
        if turn:
            shared = np.array(table.column("shared").to_pylist())[:, :turn]
            for key in range(turn):
                linked &= (shared[left, key][:, None] != shared[right, key]) | (shared[left, key] == 0)[:, None]
        n = np.zeros(len(ids), np.int64)
        n[left] += linked @ weight[right]
        if not itself:
            n[right] += weight[left] @ linked
        label, before = ids.copy(), None
        while before is None or (label != before).any():
            before = label.copy()
            label[left] = np.minimum(label[left], np.where(linked, label[right], label.max()).min(axis=1))
            label[right] = np.minimum(label[right], np.where(linked, label[left][:, None], label.max()).min(axis=0))
        some = n > 0
        return pa.table({"id": ids[some], "n": n[some], "other": label[some]})
    return run


def _near(x: str, y: str, most: Column | int) -> Column:
    """Whether two codes differ in few places."""
    differ = F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differ, F.lit(0), lambda a, b: a + b) <= most


def _balls(points: DataFrame, codes: Codes, kind: str, angle: float) -> tuple[DataFrame, DataFrame] | None:
    """Members (id, ball) and balls (id, weight, vector, keys, code, radius); None if there are no crowds.

    The most popular table entry of each vector proposes a centre, and each entry passes on its largest one.
    """
    keyed = points.select("id", F.explode("keys").alias("key"))
    crowds = stored(keyed.groupBy("key").agg(F.count("*").alias("c")).where(f"c >= {CROWD}"), "crowds")
    if crowds.isEmpty():
        return None
    home = stored(keyed.join(sent_if_few(crowds), "key").groupBy("id").agg(F.max(F.struct("c", "key")).alias("home")).select(
        "id", F.col("home.key").alias("home")), "homes")
    sizes = home.groupBy("home").agg(F.count("*").alias("size")).where(f"size >= {CROWD // 2}")
    some = home.join(sizes, "home").where("pmod(xxhash64(id), greatest(size div 64, 1)) = 0")  # about 64 of each
    centres = some.join(points.select("id", "vector"), "id").groupBy("home").agg(
        F.max("size").alias("size"), F.collect_list("vector").alias("vectors"))
    centres = stored(centres.select(F.col("home").alias("id"), F.col("size").alias("weight"), "vectors").mapInArrow(
        _centre(kind), "id long, weight long, vector binary").mapInArrow(_coded(codes, "<f8"), _CODED), "centres")
    offers = centres.select("id", "weight", F.explode("keys").alias("key")).groupBy("key").agg(
        F.max(F.struct("weight", "id")).alias("centre"))
    offers = stored(keyed.join(offers, "key").select("id", "centre").distinct(), "offers")
    angles = offers.select(F.col("id").alias("a"), F.col("centre.id").alias("b")).join(
        points.select(F.col("id").alias("a"), F.col("vector").alias("x")), "a").join(
        centres.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b").select("a", "b", "x", "y")
    inside = angles.mapInArrow(_cosines(kind, "<f8"), "a long, b long, cosine double").where(
        F.col("cosine") >= math.cos(angle / 2 - EPSILON))
    inside = inside.join(sent_if_few(centres.select(F.col("id").alias("b"), "weight")), "b").groupBy("a").agg(
        F.max(F.struct("weight", "b", "cosine")).alias("c")).select(F.col("a").alias("id"), "c.b", "c.cosine")
    inside = stored(inside, "near-centres")
    weights = inside.join(points.select("id", "weight"), "id").groupBy("b").agg(
        F.min("id").alias("ball"), F.min("cosine").alias("cosine"), F.sum("weight").alias("weight"), F.count("*").alias("c"))
    weights = stored(weights.where(f"c >= {CROWD // 4}"), "balls")
    members = stored(inside.join(sent_if_few(weights.select("b", "ball")), "b").select("id", "ball"), "members")
    balls = centres.drop("weight").withColumnRenamed("id", "b").join(weights, "b").select(
        F.col("ball").alias("id"), "weight", "vector", "keys", "code", F.acos(F.least("cosine", F.lit(1.0))).alias("radius"))
    return members, stored(balls, "ball-centres")


def _in_blocks(rows: DataFrame, task: list[str], sizes: DataFrame) -> DataFrame:
    """Deal each side of a task into blocks, and copy each block to every one of the other side."""
    dealt = rows.join(sent_if_few(sizes), task).withColumn("own", F.expr("pmod(xxhash64(id), if(side = 0, lefts, rights))"))
    other = F.explode(F.expr("sequence(0L, if(side = 0, rights, lefts) - 1L)"))
    return dealt.withColumn("other", other).withColumn("i", F.expr("if(side = 0, own, other)")).withColumn(
        "j", F.expr("if(side = 0, other, own)"))


def _crowd_links(single: DataFrame, entries: DataFrame, kind: str, least: float) -> tuple[DataFrame, DataFrame] | None:
    """Links between vectors outside of balls that share a crowded table entry, and these entries of each vector."""
    crowded = stored(entries.groupBy("key").agg(F.count("*").alias("c")).where(f"c > {4 * CROWD}").withColumn(
        "blocks", F.ceil(F.col("c") / BLOCK)), "crowded")
    if crowded.isEmpty():
        return None
    found = single.select("id", F.explode("keys").alias("key")).join(sent_if_few(crowded), "key")
    shared = stored(found.groupBy("id").agg(F.collect_set("key").alias("at")).join(single, "id").select(
        "id", "weight", "vector", F.expr("transform(keys, k -> if(array_contains(at, k), k, 0L))").alias("shared")), "in-crowds")
    dealt = shared.select("*", F.posexplode("shared").alias("turn", "key")).where("key <> 0").join(
        sent_if_few(crowded.select("key", "blocks")), "key").withColumn("own", F.expr("pmod(xxhash64(id), blocks)"))
    # Each pair of blocks is one step, and so is each block with itself.
    paired = dealt.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1L)"))).select(
        "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        F.expr("int(own > other)").alias("side"), "id", "weight", "vector", "shared", "turn")
    links = paired.groupBy("key", "i", "j").applyInArrow(_compare_blocks(kind, least), "id long, n long, other long")
    return stored(links, "crowd-links"), shared.select("id", "shared")


def _links_with_balls(entries: DataFrame, points: DataFrame, members: DataFrame, balls: DataFrame, codes: Codes, kind: str,
                      least: float) -> DataFrame:
    """Links between balls, and between them and other vectors: (id, n, other)."""
    angle = math.acos(least)
    a, b = (entries.select("key", *(F.col(c).alias(f"{p}_{c}") for c in ("id", "code", "ball"))) for p in "ab")
    met = a.where("a_ball").join(b, "key").where("a_id <> b_id and (not b_ball or a_id < b_id)")
    met = met.where(_near("a_code", "b_code", F.when(F.col("b_ball"), codes.reach(2 * angle)).otherwise(codes.reach(1.5 * angle))))
    met = stored(met.select("a_id", "b_id", "b_ball").distinct(), "met")
    # Members of the other ball are looked at one by one, so every row is now a ball and a vector.
    one = met.where("not b_ball").select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).union(
        met.where("b_ball").join(members, F.col("b_id") == F.col("ball")).select(F.col("a_id").alias("a"), F.col("id").alias("b")))
    facts = balls.select(F.col("id").alias("a"), F.col("vector").alias("x"))
    cosines = one.join(points.select(F.col("id").alias("b"), F.col("vector").alias("y")), "b").join(facts, "a").select(
        "a", "b", "x", "y").mapInArrow(_cosines("<f8", kind), "a long, b long, cosine double")
    facts = sent_if_few(balls.select(F.col("id").alias("a"), "radius", F.col("weight").alias("ball_weight")))
    apart = F.acos(F.greatest(F.least("cosine", F.lit(1.0)), F.lit(-1.0)))
    judged = cosines.join(facts, "a").withColumn("apart", apart).where(F.col("apart") - F.col("radius") <= angle + EPSILON)
    judged = stored(judged.withColumn("all", F.col("apart") + F.col("radius") <= angle - EPSILON).join(
        points.select(F.col("id").alias("b"), "weight"), "b").select("a", "b", "all", "weight", "ball_weight"), "judged")
    whole = judged.where("all")
    from_balls = whole.groupBy("a").agg(F.sum("weight").alias("n")).join(
        members.withColumnRenamed("ball", "a"), "a").select("id", "n", F.col("a").alias("other"))
    found = whole.select(F.col("b").alias("id"), F.col("ball_weight").alias("n"), F.col("a").alias("other")).union(from_balls)

    open_ = judged.where("not all").select("a", F.col("b").alias("id"), F.lit(0).alias("side"))
    if open_.isEmpty():
        return found
    sides = open_.union(members.withColumnRenamed("ball", "a").join(open_.select("a").distinct(), "a", "left_semi").select(
        "a", "id", F.lit(1).alias("side")))
    sizes = stored(sides.groupBy("a").agg(*(F.ceil(F.sum(F.expr(f"int(side = {s})")) / BLOCK).alias(c)
                                            for s, c in enumerate(("lefts", "rights")))), "open-sizes")
    blocks = _in_blocks(sides, ["a"], sizes).join(points.select("id", "weight", "vector"), "id").select(
        "a", "i", "j", "side", "id", "weight", "vector", F.lit(0).alias("turn"))
    compared = blocks.groupBy("a", "i", "j").applyInArrow(_compare_blocks(kind, least), "id long, n long, other long")
    return found.union(stored(compared, "ball-links"))


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``: (id_col, n_links, component_id, kept), a row per vector.

    Ids are distinct integers. ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links, and ``kept`` marks the vector that has it. Vectors that are null, empty or zero, or hold null
    or non-finite numbers, have no links, nor do vectors of different lengths with each other; equal vectors are always
    linked. Other columns are ignored.

    Every link returned is confirmed in double precision. Pairs just at ``least`` are missed with a probability of
    about ``MISSED``, closer ones far less often.
    """
    kind = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    angle = math.acos(least)
    read = stored(vectors.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(
        _read(kind), "id long, digest binary, vector binary"), "vectors")
    equal = stored(read.where("digest is not null").groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("weight")),
                   "distinct-vectors")
    distinct = equal.drop("digest").join(read.select("id", "vector"), "id")
    n = equal.count()
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(max(n // SAMPLE, 1))) == 0).select("vector").toArrow()
    sample = dict((v.shape[1], v) for _, v in _units(sample.column(0).combine_chunks(), kind)) if n else {}
    codes = Codes(sample, n, least)
    points = stored(distinct.select("id", "weight", "vector").mapInArrow(_coded(codes, kind), _CODED), "coded")

    columns = "id", "code", F.explode("keys").alias("key")
    single, links = points, []
    balls = _balls(points, codes, kind, angle)
    if balls:
        members, balls = balls
        single = points.join(sent_if_few(members.select("id")), "id", "left_anti")
        weights = sent_if_few(balls.select(F.col("id").alias("ball"), F.col("weight").alias("all")))
        links.append(members.join(weights, "ball").join(points.select("id", "weight"), "id").select(
            "id", (F.col("all") - F.col("weight")).alias("n"), F.col("ball").alias("other")))
        own_code = balls.select(F.col("id").alias("ball"), "code")
        ball_entries = points.select("id", F.explode("keys").alias("key")).join(sent_if_few(members), "id").select(
            "ball", "key").distinct().join(own_code, "ball").select(F.col("ball").alias("id"), "code", "key", F.lit(True).alias("ball"))
        entries = stored(ball_entries.union(single.select(*columns, F.lit(False))), "entries")
        links.append(_links_with_balls(entries, points, members, balls, codes, kind, least))
        entries = entries.where("not ball").drop("ball")
    else:
        entries = stored(single.select(*columns), "entries")

    a, b = (entries.select("key", F.col("id").alias(p), F.col("code").alias(f"{p}_code")) for p in "ab")
    crowded = _crowd_links(single, entries, kind, least)
    if crowded:
        found, shared = crowded
        links.append(found)
        keys = shared.select(F.explode("shared").alias("key")).where("key <> 0").distinct()
        a = a.join(sent_if_few(stored(keys, "crowded-keys")), "key", "left_anti")
    pairs = a.join(b, "key").where("a < b").where(_near("a_code", "b_code", codes.reach(angle))).select("a", "b").distinct()
    if crowded:  # pairs that also share a crowded entry are counted there
        for p in "ab":
            pairs = pairs.join(shared.select(F.col("id").alias(p), F.col("shared").alias(f"{p}_shared")), p, "left")
        pairs = pairs.where("not coalesce(exists(zip_with(a_shared, b_shared, (x, y) -> x = y and x <> 0), x -> x), false)")
    pairs = stored(pairs.select("a", "b"), "pairs")
    x, y = (points.select(F.col("id").alias(p), F.col("vector").alias(v), F.col("weight").alias(f"{p}_weight")) for p, v in ("ax", "by"))
    confirmed = pairs.join(x.drop("a_weight"), "a").join(y.drop("b_weight"), "b").select("a", "b", "x", "y").mapInArrow(
        _cosines(kind, kind), "a long, b long, cosine double").where(F.col("cosine") >= least)
    confirmed = stored(confirmed.join(x.select("a", "a_weight"), "a").join(y.select("b", "b_weight"), "b"), "confirmed")
    links.append(confirmed.select(F.col("a").alias("id"), F.col("b_weight").alias("n"), F.col("b").alias("other")).union(
        confirmed.select("b", "a_weight", "a")))

    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    every = stored(every, "links")
    components = connected_components(every.select(F.col("id").alias("a"), F.col("other").alias("b")))
    found = equal.join(every.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(
        components.select(F.col("node").alias("id"), "component"), "id", "left").select(
        "digest", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return read.drop("vector").join(found, "digest", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (component == F.col("id")).alias("kept"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, folder, "embeddings"))
