"""The corpus pipeline, stage by stage, on documents made up here."""

import random
from collections import Counter

import corpus_pipeline
import pytest
from llm.corpora import no_documents, odd_documents
from llm.test_corpus_operators import brute_components, expected_lines

from starload.llm import bpe

CLASHING = ["n_lines", "n_dropped", "mix_copy", "mix_id", "kept_id", "lost", "keeper", "score", "copies", "size", "id"]


@pytest.fixture(scope="module")
def corpus():
    """Texts of two languages; some share long lines, some are near copies."""
    rng = random.Random(8)
    words = {
        "en": "the of and house water because through morning light where people".split(),
        "de": "der die und haus wasser weil durch morgen licht wo menschen".split(),
    }
    shared = [f"Shared notice number {i} that stands on a great many of these pages" for i in range(3)]
    rows = []
    for i in range(60):
        lang = "en" if i % 3 else "de"
        text = " ".join(f"{rng.choice(words[lang])} {rng.choice(words[lang])}{rng.choice('abcdefgh')}" for _ in range(60))
        if i % 7 == 1:
            text = rows[-1][1].split("\n")[0] + " end"
        rows.append((i, text + "\n" + shared[i % 3], lang, f"s{i % 2}"))
    return [*rows, (60, None, "en", "s0"), (61, "12345 !!", "de", "s1")]


def frame(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return docs.selectExpr("*", "length(text) AS n_chars", *[f"doc_id AS {c}" for c in CLASHING])


def test_pipeline_equals_its_stages_in_plain_python(spark, corpus, tmp_path):
    frame(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()

    texts = expected_lines({i: t for i, t, *_ in corpus[:60]}, 5)
    component = brute_components(list(texts.items()), 5, 80)
    kept = {i: texts[i] for i in texts if component[i] == i}
    assert 40 < len(kept) < 60
    encoder = bpe.WordPairEncoder(bpe.read_definition())
    copies = Counter(r.doc_id for r in found)
    assert set(copies) <= set(kept) and max(copies.values()) <= 2
    assert all(r.ids == list(bpe.unpack(encoder.encode(kept[r.doc_id]))) for r in found)
    size = {i: len(t.split()) for i, t in kept.items()}
    taken = [sum(n * size[i] for i, n in copies.items() if i % 2 == s) for s in (0, 1)]
    all_words = [sum(n for i, n in size.items() if i % 2 == s) for s in (0, 1)]
    budget = 1.5 * sum(size.values())
    first = min(2 * all_words[0], max(budget * 5 / 7, budget - 2 * all_words[1]))
    assert abs(taken[0] - first) <= 2 * max(size.values()) and abs(taken[1] - (budget - first)) <= 2 * max(size.values())


@pytest.mark.parametrize("number", range(4))
def test_stages_keep_columns_of_any_name(spark, corpus, number):
    docs = frame(spark, corpus[:20])
    _, stage = corpus_pipeline.STAGES[number]
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == r.doc_id for r in rows for c in CLASHING)


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_take_odd_and_no_documents(spark, make):
    docs = make(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert (stage(spark, docs, "").count() > 0) == (make is odd_documents)
