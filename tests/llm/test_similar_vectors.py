"""Near-duplicate embeddings against all pairs."""

import numpy as np
import pytest

from reportburst.llm import similar_vectors
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<double>, id string, key string"


def expected(rows, least=0.95):
    """(links, component) per id, from all cosines of vectors of equal length."""
    links, component = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    lengths = {len(v) for _, v in rows if v}
    for length in lengths:
        valid = [(i, np.array(v, float)) for i, v in rows if v and len(v) == length and None not in v]
        valid = [(i, v / np.abs(v).max()) for i, v in valid if np.isfinite(v).all() and v.any()]
        valid = [(i, v / np.linalg.norm(v)) for i, v in valid]
        if not valid:
            continue
        ids, vectors = np.array([i for i, _ in valid]), np.array([v for _, v in valid])
        linked = vectors @ vectors.T >= least
        links |= dict(zip(ids.tolist(), (linked.sum(axis=1) - 1).tolist()))
        label, before = ids, None
        while before is None or (label != before).any():
            before, label = label, np.where(linked, label, label.max()).min(axis=1)
        component |= dict(zip(ids.tolist(), label.tolist()))
    return {i: (links[i], component[i], component[i] == i) for i in links}


def around(pick, centre, cosine, n):
    """Vectors at one angle to a centre, in random directions from it."""
    aside = pick.normal(size=(n, len(centre)))
    aside -= np.outer(aside @ centre, centre)
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    return (cosine * centre + np.sqrt(1 - cosine**2) * aside).tolist()


def direction(pick, size=24):
    v = pick.normal(size=size)
    return v / np.linalg.norm(v)


@pytest.fixture(scope="module")
def vectors():
    """Invented vectors: odd ones, loose ones, tight and wide crowds, two crowds side by side, and copies."""
    pick = np.random.default_rng(3)
    rows = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None] * 12, [1.0] * 24, [2.0] * 24, [1.0] * 23, [1.0] * 23, [-3.0], [-1e300], [1e-300]]
    rows += pick.normal(size=(300, 24)).tolist()
    for cosine, n in ((0.99, 200), (0.978, 200), (0.975, 300), (0.96, 300)):
        rows += around(pick, direction(pick), cosine, n)
    centre = direction(pick)
    rows += around(pick, centre, 0.985, 150) + around(pick, np.array(around(pick, centre, np.cos(0.35), 1)[0]), 0.985, 150)
    return rows + rows[:700:7] + [rows[400]] * 50


def test_crowds_copies_and_odd_vectors(spark, vectors):
    rows = list(enumerate(vectors))
    df = spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], SCHEMA)
    found = {r[0]: tuple(r[1:]) for r in similar_vectors.similar_vectors(df).collect()}
    wanted = expected(rows)
    assert found.keys() == wanted.keys()
    assert all(found[i][0] <= wanted[i][0] for i in wanted)  # no link that isn't one
    assert sum(f[0] for f in found.values()) >= 0.9999 * sum(w[0] for w in wanted.values())
    assert sum(found[i] != wanted[i] for i in wanted) <= 4


def test_pairs_just_above_the_least_similarity(spark):
    pick = np.random.default_rng(8)
    rows = []
    for _ in range(1500):
        centre = direction(pick, 64)
        rows += [centre.tolist(), *around(pick, centre, 0.9501, 1)]
    df = spark.createDataFrame([(i, v, "", "") for i, v in enumerate(rows)], SCHEMA)
    found = similar_vectors.similar_vectors(df).where("n_links > 0").count()
    assert 0.95 * len(rows) <= found <= len(rows)


def test_messy_and_empty_tables(spark):
    df = spark.read.parquet(data_dir("odd") + "/embeddings.parquet")
    found = {r[0]: tuple(r[1:]) for r in similar_vectors.similar_vectors(df).collect()}
    assert found == expected([(r.vec_id, r.embedding) for r in df.collect()])
    assert similar_vectors.similar_vectors(df.limit(0)).collect() == []
    assert similar_vectors.similar_vectors(df.limit(1)).count() == 1
