"""Rows that real tables hold: columns with clashing names, repeated ids, null languages and sources."""

import random

import pytest

from reportburst.llm import decontamination, quality, repeated_passages, toxicity

CLASHING = ["_id", "id", "_label", "label", "_spans", "spans", "doc", "row", "c0"]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts of a few languages and sources; two rows share an id, and two hold the same long passage."""
    pick = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(80))
    rows = [(i, " ".join(pick.choice(["sun", "rain", "wind", "a", "storm", "of"]) + str(pick.randrange(900)) for _ in range(60)),
             pick.choice(["en", None]), pick.choice(["web", None])) for i in range(700)]
    rows += [(5, "another text with the same id " + passage, None, "web"), (900, "start " + passage + " end", "en", None), (901, None, None, None)]
    columns = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(*r, *CLASHING) for r in rows], columns)


def test_clashing_columns_survive_the_filters(docs):
    kept = repeated_passages.drop_repeated_passages(docs)
    assert kept.dtypes == docs.dtypes
    by_text = {r.text: r for r in kept.collect()}
    assert len(by_text) == 703 and "start  end" in by_text
    assert all(by_text["start  end"][c] == c for c in CLASHING)
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "int(text like 'sun%') as toxic", "_id", "id")
    harmless = toxicity.drop_toxic(docs, labels)
    assert harmless.dtypes == docs.dtypes and 0 < harmless.count() <= 703


def test_each_row_gets_one_verdict_whatever_its_id_language_and_source(docs):
    verdicts = quality.quality_verdicts(docs)
    assert verdicts.count() == 703
    assert verdicts.where("not base_failed and distance is null").count() == 0


def test_several_benchmark_blocks_give_the_same_rows(spark, docs, monkeypatch):
    texts = [r.text for r in docs.where("text is not null").limit(6).collect()]
    benchmark = spark.createDataFrame([(i, " ".join(t.split()[:20])) for i, t in enumerate(texts)], "item_id int, text string")
    one = sorted(map(str, decontamination.benchmark_matches(docs, benchmark).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 200)
    assert sorted(map(str, decontamination.benchmark_matches(docs, benchmark).collect())) == one
    assert len(one) == 703
