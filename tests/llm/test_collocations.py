"""Strong phrases against counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from reportburst.llm import collocations
from tests.conftest import data_dir

LOWER = {c: c + 32 for c in range(65, 91)}


def expected(rows, least=10, top=2000, longest=3):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {q[i:i + k] for q, b in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                if 100 * b >= 50 * f[q[i:i + k]]}
        scored = []
        for p, a in phrases.items():
            if p not in held:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -s)
                for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_phrases_of_messy_documents(spark):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    assert rows_of(collocations.collocations(docs)) == expected([(r.text, r.lang) for r in docs.collect()])


def test_ties_repeats_separators_and_long_texts(spark):
    pick = random.Random(1)
    texts = [(None, "en"), ("", None), (" \t ", "en"), ("one", "xx")] + [("New  York\tCity. New York", None)] * 12
    texts += [(" ".join(pick.choice(["a", "B", "c,", "é", "d\n", "x y z", "x Y"]) for _ in range(n)), pick.choice(["en", "und", None]))
              for n in (5, 50, 500, 40_000)]
    docs = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in texts], "text string, lang string, n int, phrase string")
    for longest, top in ((3, 2000), (4, 7)):
        found = collocations.collocations(docs, longest=longest, top=top)
        assert rows_of(found) == expected(texts, longest=longest, top=top)
    assert rows_of(collocations.collocations(docs.limit(0))) == []


def test_scores_beyond_64_bits_are_exact(spark):
    docs = spark.createDataFrame([("a b " * 3_000_000 + "b", "en")], "text string, lang string")
    n = 3_000_000
    by_phrase = {r.phrase: r for r in collocations.collocations(docs, longest=2).collect()}
    assert by_phrase["a b"].score == 1_000_000 * n * n // (n * (n + 1))


def test_summary_keeps_every_frequent_hash_within_its_capacity():
    pick = np.random.default_rng(0)
    values = np.concatenate([np.repeat(np.arange(200), 10), pick.integers(1000, 10**9, 50_000)])
    pick.shuffle(values)
    summary = collocations.Summary(len(values) // 10 + 1, 10)
    for part in np.array_split(values, 23):
        summary.add(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    assert summary.taken > 0 and set(range(200)) <= set(summary.frequent().tolist())
