"""The text operators against brute-force versions, exact round trips and held-out labels.

Rows are the deliberately messy ``odd`` tables and small invented ones with nulls, empty texts, repeated texts and an
extra column.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reportburst.llm import (arc_conversion, decontamination, near_duplicates, packing, quality, repeated_passages,
                             sharding, token_counts, token_files, tokens, toxicity)
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, id string"


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


@pytest.fixture(scope="module")
def odd(spark):
    return {r.doc_id: r.text for r in spark.read.parquet(data_dir("odd") + "/documents.parquet").collect()}


@pytest.fixture(scope="module")
def few(spark):
    """Invented texts: null, empty, blank, one word, equal ones, near copies of one text and a long one."""
    pick = random.Random(5)
    base = [f"w{pick.randrange(10**6)}" for _ in range(150)]
    texts = [None, "", " \n\t ", "One", "one", "same text here", "Same text HERE"]
    for _ in range(60):  # near copies, each with its own changes, so that many aren't linked directly
        copy = list(base)
        for i in pick.sample(range(150), pick.randrange(2, 14)):
            copy[i] = f"x{pick.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts.append(" ".join(f"w{pick.randrange(300)}" for _ in range(9000)))
    return spark.createDataFrame([(i, t, None, None, "clash") for i, t in enumerate(texts)], SCHEMA)


def linked_groups(texts, k, percent=80):
    sets = {}
    for i, t in texts.items():
        w = words(t)
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared) and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {x: new if g == old else g for x, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


@pytest.mark.parametrize("k", [2, 5])
def test_near_duplicates_match_all_pairs(few, k):
    got = {r[0]: tuple(r[1:]) for r in near_duplicates.near_duplicate_groups(few, shingle_words=k).collect()}
    assert got == linked_groups({r.doc_id: r.text for r in few.collect()}, k)


def test_repeated_passages_match_all_stretches(spark, odd):
    found = defaultdict(set)
    for r in repeated_passages.shared_passages(spark, data_dir("odd")).collect():
        found[r.doc_id, r.first_id] |= set(range(r.start_word, r.end_word - 49))
    where, expected = defaultdict(set), defaultdict(set)
    stretches = [(i, at, tuple(w[at:at + 50])) for i, w in ((i, words(t)) for i, t in odd.items()) for at in range(len(w) - 49)]
    for i, _, s in stretches:
        where[s].add(i)
    for i, at, s in stretches:
        if len(where[s]) > 1:
            expected[i, min(where[s])].add(at)
    assert found == expected


def test_repeated_passages_stay_once(spark):
    shared = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"first {shared} end", None, None, "a"), (2, f"Second\n{shared}\nlast", None, None, "b"), (3, None, None, None, "c")]
    left = repeated_passages.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert left.columns == ["doc_id", "text", "lang", "source", "id"]
    assert {r.doc_id: r.text for r in left.collect()} == {1: rows[0][1], 2: "Second\n\nlast", 3: None}


@pytest.mark.parametrize("block", [decontamination.BLOCK_CHARS, 2000])
def test_benchmark_matches_equal_a_scan(spark, odd, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)

    def parts(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item, text in spark.read.parquet(data_dir("odd") + "/benchmark.parquet").select("item_id", "text").collect():
        w = parts(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[i:i + 13])].add(str(item))
    sizes = {len(w) for w in windows}
    for r in decontamination.benchmark_contamination(spark, data_dir("odd")).collect():
        w, hit, items = parts(odd[r.doc_id]), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[tuple(w[i:i + n])]
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(r)[1:] == (len(w), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(w))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_pieces_encode_like_the_library(odd, name):
    definition = tokens.tokenizer_definition(name)
    encode, library = tokens.TextEncoder(definition), Tokenizer.from_str(definition)
    strange = ["a  <|endoftext|> b", "A<|ENDOFTEXT|>B", " x\n\n y\t z \x85q\x1cw　 ", "it's I'LL  \n", "É é İ ΑΣ", ". . .,,\r\n"]
    for text in [*odd.values(), *strange]:
        ids = np.frombuffer(encode(text), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids


def test_token_counts(spark, odd):
    library = Tokenizer.from_str(tokens.tokenizer_definition("word_bpe_49k.json"))
    for r in token_counts.token_counts(spark, data_dir("odd")).collect():
        n = len(library.encode(odd[r.doc_id] or "", add_special_tokens=False).ids)
        assert tuple(r)[1:] == (len((odd[r.doc_id] or "").encode()), n, n > 2048)


def test_packing_fills_sequences_without_gaps(spark, odd):
    rows = packing.packed_sequences(spark, data_dir("odd")).collect()
    by_sequence = defaultdict(list)
    for r in rows:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048
    assert {r.doc_id for r in rows} == set(odd)
    assert len(by_sequence) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_packing_plans_place_every_length():
    pick = np.random.default_rng(3)
    for capacity in (1, 7, 64):
        for histogram in (np.zeros(capacity + 1, int), pick.integers(0, 9, capacity + 1)):
            histogram[0] = 0
            held = Counter()
            for lengths, n in packing.packing_plan(histogram):
                assert sum(lengths) <= capacity and n > 0
                for length in lengths:
                    held[length] += n
            assert held == Counter({i: int(n) for i, n in enumerate(histogram) if n})


def test_token_files_round_trip(spark, odd):
    library = Tokenizer.from_str(tokens.tokenizer_definition("byte_bpe_50k.json"))
    got, start = {r.doc_id: tuple(r)[1:] for r in token_files.token_file_index(spark, data_dir("odd")).collect()}, 0
    for doc_id in sorted(odd):
        ids = np.array(library.encode(odd[doc_id] or "", add_special_tokens=False).ids + [2], "<u4")
        assert got[doc_id] == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_token_chunks_round_trip_and_notice_damage():
    pick = np.random.default_rng(1)
    for ids in (np.zeros(0), np.array([70000]), np.zeros(9000), pick.integers(0, 50000, 9000), pick.zipf(1.3, 30000) % 50000):
        data = token_files.write_chunk([4], [len(ids)], ids.astype("<u4"))
        assert (next(token_files.read_chunks(data + b"\n"))[2] == ids).all()
    damaged = bytearray(data)
    damaged[-200] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        next(token_files.read_chunks(bytes(damaged) + b"\n"))


def test_statistics_and_verdicts(spark, few, odd):
    docs = spark.read.parquet(data_dir("odd") + "/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(data_dir("odd") + "/labels.parquet").collect()}
    right = Counter()
    for r in quality.quality_verdicts(docs).collect():
        text = odd[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        covered = {j for i in range(len(w) - 4) if seen[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if words(x)]
        assert tuple(r)[1:7] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                                 len(covered), len(w) < 10 or 100 * len(covered) > 20 * len(w))
        if labels.get(r.doc_id) is not None and not r.base_failed:
            right[r.kept == bool(labels[r.doc_id])] += 1
    assert right[True] >= 0.97 * right.total()
    assert quality.quality_verdicts(few).count() == few.count()


def test_toxicity_on_held_out_labels(spark):
    scored = {r.doc_id: r for r in toxicity.document_toxicity(spark, data_dir("sf0.1")).collect()}
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet").collect()
    held = [(scored[r.doc_id].predicted, r.toxic) for r in labels if scored[r.doc_id].held_out]
    assert sum(p and y for p, y in held) >= 0.7 * sum(y for _, y in held)
    assert sum(p and not y for p, y in held) <= 0.03 * len(held)


def test_nearest_examples_equal_all_cosines(odd):
    texts = [t for t in odd.values() if t][:400]
    index = toxicity.ExampleIndex(list(range(400)), texts, [i % 2 if i < 300 else 0 for i in range(400)])
    terms = np.arange(min(5, len(index.names)))
    query = np.full(len(terms), len(terms) ** -0.5)
    dense = np.zeros((len(index.names), 400))
    for term in range(len(index.names)):
        at = slice(index.cell_at[term * index.blocks], index.cell_at[(term + 1) * index.blocks])
        dense[term, index.example[at]] = index.weight[at]
    expected = np.sort(query @ dense[terms])[::-1][:toxicity.NEIGHBOURS]
    assert np.allclose(index.nearest(terms, query)[1], expected[expected > 0][:toxicity.NEIGHBOURS])


def test_shards_are_even_and_keep_equal_texts(spark, odd):
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in sharding.balanced_shards(spark, data_dir("odd")).collect():
        text = (odd[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        where[text].add(r.shard)
    assert max(size.values()) <= 1.01 * min(size.values()) and len(size) == 8
    assert all(sorted(x) == list(range(len(x))) for x in slots.values()) and max(map(len, where.values())) == 1


def arc(version, records):
    """An invented archive of (url, date, type, content)."""
    extra = " Result-code Checksum Location Offset Filename" if version == 2 else ""
    about = f"{version} 0 Test\nURL IP-address Archive-date Content-type{extra} Archive-length\n".encode()
    more = " 200 - - 0 t.arc" if version == 2 else ""
    out = f"filedesc://t{version}.arc 0.0.0.0 20200101000000 text/plain{more} {len(about)}\n".encode() + about + b"\n"
    for url, date, kind, content in records:
        out += f"{url} 192.0.2.1 {date} {kind}{more} {len(content)}\n".encode() + content + b"\n"
    return out


def test_arc_conversion(spark, tmp_path):
    body = bytes(range(256)) * 5 + b"\r\n\r\nWARC/1.1\r\n\n"  # looks like a record's start, and isn't UTF-8
    head = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.arc").write_bytes(arc(1, [("http://a/", "20200101000001", "text/html", head + body),
                                                ("dns:a", "20200101000002", "text/dns", b"192.0.2.1")]))
    (tmp_path / "in/2.arc").write_bytes(arc(2, [("http://b/", "20200101000003", "text/html", head + body),
                                                ("http://c/", "20200101000004", "text/html", head)]))
    arc_conversion.convert_arc(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = {r.uri: r for r in arc_conversion.read_warc(spark, str(tmp_path / "out")).collect()}
    assert {u: (r.record_type, r.payload_bytes, r.date[-4:]) for u, r in rows.items()} == {
        "http://a/": ("revisit", None, ":01Z"), "dns:a": ("resource", 9, ":02Z"),
        "http://b/": ("response", len(body), ":03Z"), "http://c/": ("response", 0, ":04Z")}
    assert rows["http://a/"].refers_to == rows["http://b/"].record_id
    assert rows["http://a/"].digest == hashlib.sha1(body).hexdigest()


def test_empty_tables_and_pipeline(spark, few):
    none = few.where("false")
    benchmark = spark.createDataFrame([(1, "too few words"), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([(5, 1), (None, 0)], "doc_id long, toxic int")
    definition = tokens.tokenizer_definition("word_bpe_49k.json")
    for docs in (none, few):
        n = docs.count()
        assert near_duplicates.drop_near_duplicates(docs).columns == few.columns
        assert repeated_passages.drop_repeated_passages(docs).count() == n
        assert decontamination.drop_contaminated(docs, benchmark).count() == n
        assert toxicity.drop_toxic(docs, labels).count() == n
        assert sharding.assign_shards(docs).count() == n
        assert token_counts.count_tokens(docs, definition).count() == n
        assert quality.quality_verdicts(docs).count() == n
        assert packing.pack_documents(docs, definition).select("doc_id").distinct().count() == n
    assert corpus_pipeline.run(spark, data_dir("odd")).count() > 0
