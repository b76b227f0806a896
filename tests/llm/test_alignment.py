"""Tokens aligned between vocabularies, against a walk over single bytes."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reportburst.llm import alignment
from reportburst.llm.tokens import tokenizer_definition
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, id string, row string"


@pytest.fixture(scope="module")
def definitions():
    return tokenizer_definition("byte_bpe_50k.json"), alignment.model_definition("piece_bpe_32k.model")


def byte_of_character():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def splitter():
    """A function that gives (ids, ids) per group of a text, or nothing for a text without tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    values = byte_of_character()

    def groups(text):
        if not text:
            return []
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        spelled_a = [bytes(values[c] for c in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not b"".join(spelled_a) == b"".join(spelled_b) == (" " + text).encode():
            return []
        ends = [set(np.cumsum([len(s) for s in spelled]).tolist()) for spelled in (spelled_a, spelled_b)]
        found, i, j, at_a, at_b = [], 0, 0, 0, 0
        for end in sorted(ends[0] & ends[1]):
            group = [], []
            while at_a < end:
                group[0].append(a[i])
                at_a, i = at_a + len(spelled_a[i]), i + 1
            while at_b < end:
                group[1].append(b[j])
                at_b, j = at_b + len(spelled_b[j]), j + 1
            found.append(group)
        return found
    return groups


def expected(texts):
    split = splitter()
    links, texts_with = {}, Counter()
    for i, text in texts.items():
        groups = split(text)
        links[i] = groups, Counter((x, y) for a, b in groups for x in a for y in b)
        texts_with.update(links[i][1].keys())
    most = Counter()
    for (x, _), n in texts_with.items():
        most[x] = max(most[x], n)
    return {i: (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(pairs.values()),
                sum(n for p, n in pairs.items() if texts_with[p] == most[p[0]]),
                sum(n * texts_with[p] for p, n in pairs.items()),
                hashlib.sha256(";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g).encode())
                .hexdigest() if g else "") for i, (g, pairs) in links.items()}


def test_summary_matches_a_walk_over_bytes(spark, definitions):
    pick = random.Random(2)
    letters = "aab  \n\t.,1é中😀▁<ſ"
    texts = [None, "", " ", "  ", "\n", "a ", " a", "a\n b", "a \n  b\n", "<|endoftext|> and </s><0x0A>", "under▁line", "x\x00y",
             "12345678 3.14159", " " * 700 + "end", "long words " * 20_000, "ab" * 5000]
    texts += ["".join(pick.choice(letters) for _ in range(pick.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    for frequent in (alignment.FREQUENT_PAIRS, 20):
        found = alignment.alignment_summary(docs, *definitions, frequent_pairs=frequent).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == expected(dict(enumerate(texts)))


def test_summary_of_messy_documents(spark, definitions):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    found = alignment.alignment_summary(docs, *definitions).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected({r.doc_id: r.text for r in docs.collect()})


def test_aligned_tokens_cover_repeated_rows_and_empty_tables(spark, definitions):
    docs = spark.createDataFrame([(1, "same words", "", ""), (1, "same words", "", ""), (2, None, "", "")], SCHEMA)
    rows = alignment.align_tokens(docs, *definitions).collect()
    assert len(rows) == 3 and rows[0] == rows[1] and rows[2].a_ids == []
    assert sum(rows[0].a_sizes) == len(rows[0].a_ids) and sum(rows[0].b_sizes) == len(rows[0].b_ids)
    assert len(alignment.alignment_summary(docs, *definitions).collect()) == 3
    assert alignment.alignment_summary(docs.limit(0), *definitions).collect() == []


def test_common_ends_of_random_lists():
    pick = np.random.default_rng(4)
    for size in (1, 5, 60, 3000):
        for share in (0.02, 0.5, 0.99):
            ends = [np.append(np.flatnonzero(pick.random(size) < share), size) for _ in "ab"]
            common = np.intersect1d(*ends)
            found = alignment.common_ends(*ends)
            assert [e[f - 1].tolist() for e, f in zip(ends, found)] == [common.tolist()] * 2
