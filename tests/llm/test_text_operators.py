"""Operators that treat each text by itself, against public libraries and plain Python."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from llm.corpora import no_documents, odd_documents
from tokenizers import Tokenizer, models

from starload.llm import bpe, fingerprint_trials, fingerprints, language, token_counts

ENCODER = bpe.WordPairEncoder(bpe.read_definition())
LIBRARY = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
ODD = ["", "ΑΣ ΣΑΣ İstanbul don't WE'LL 42<|endoftext|>x", "a" * 3000, "!?" * 40, "é \x1c\x85\xa0b", "<|endoftext|"]


def check_encoding(text):
    ids = bpe.unpack(ENCODER.encode(text))
    assert list(ids) == LIBRARY.encode(text, add_special_tokens=False).ids
    assert ENCODER.decode(ids) == LIBRARY.decode(ids, skip_special_tokens=False)


def test_encoding_equals_the_tokenizers_library_on_odd_texts():
    for text in ODD:
        check_encoding(text)


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("abcdeth 'sSÉé1,.!\n漢")))
def test_encoding_equals_the_tokenizers_library(text):
    check_encoding(text)


def test_longest_match_equals_greedy_segmentation():
    rng = random.Random(1)
    pieces = sorted({"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(40)} - {"c"})
    automaton = token_counts.LongestMatch(pieces)
    model = models.WordPiece(
        {p: i for i, p in enumerate([*pieces, "?"])}, unk_token="?", continuing_subword_prefix="", max_input_chars_per_word=99)
    for _ in range(2000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 20)))
        found = model.tokenize(word)
        assert automaton.count(word) == (0 if found[0].value == "?" else len(found)), word


def test_characters_without_a_piece_count_as_bytes():
    rng = random.Random(7)
    pieces = {"".join(rng.choices("abcé", k=rng.randint(2, 4))) for _ in range(30)} | {"a", "b"}
    automaton = token_counts.LongestMatch(sorted(pieces))
    for _ in range(2000):
        word = "".join(rng.choices("abcé漢🎉", k=rng.randint(1, 20)))
        at = tokens = in_bytes = 0
        while at < len(word):
            size = next((n for n in (4, 3, 2, 1) if word[at:at + n] in pieces), 0)
            tokens += 1 if size else len(word[at].encode())
            in_bytes += not size
            at += size or 1
        assert automaton.spell(word) == (tokens, in_bytes), word


def test_row_operators_keep_odd_rows(spark):
    docs = odd_documents(spark)
    counts = token_counts.count_tokens(docs, ["▁", *"▁abcdefghijklmnopqrstuvwxyz"])
    found = {r.doc_id: r for r in counts.collect()}
    assert counts.count() == docs.count() == 12
    assert (found[0].n_words, found[1].n_tokens, found[3].n_tokens) == (0, 0, 4)
    assert found[4].n_unknown == found[4].n_words == 4
    encoded = bpe.encode(docs, bpe.read_definition())
    assert {r.doc_id: len(r.ids) for r in encoded.collect()}[0] == 0
    decoded = {r.doc_id: r.decoded for r in bpe.decode(encoded, bpe.read_definition()).collect()}
    assert decoded[3] == "one</w>" and decoded[0] == ""
    assert bpe.encoding_digests(no_documents(spark), bpe.read_definition()).count() == 0


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = language.learn_languages(docs.where("doc_id % 4 != 2"))
    guessed = language.identify_languages(docs.where("doc_id % 4 = 2"), model).join(docs, "doc_id")
    right, rows = guessed.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert right / rows > 0.95


def test_language_of_odd_texts(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_languages(docs)).collect()}
    assert found[0].lang_pred == found[1].lang_pred == found[2].lang_pred == "und"
    assert found[3].lang_pred == "en"
    assert language.identify_languages(docs, language.learn_languages(no_documents(spark))).where("score > 0").isEmpty()


def test_equal_passages_share_their_phrases():
    rng = random.Random(3)
    text, other = ("".join(rng.choices("abcdefghij ", k=6000)) for _ in range(2))
    prints = fingerprints.fingerprint_texts([text, text, "shift " + text, text[:4000] + other[:2000], other, "", None, "aaaa"])
    near = [float(fingerprints.likeness(prints[0], p)) for p in prints]
    assert near[1] == 1 and near[2] > 0.9 and 0.3 < near[3] < 0.75 and near[4] < 0.15
    assert np.array_equal(prints[5], prints[6]) and near[5] == 0
    assert np.array_equal(prints[0], fingerprints.fingerprint_texts([text])[0]), "the batch must not matter"


def test_each_text_meets_the_next_one(spark):
    rows = [(i, f"{i:03d}" * (i % 7 + 1)) for i in range(50)] + [(50, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    texts = {i: t or "" for i, t in rows}
    found = fingerprint_trials.compare_with_edits(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(51))
    import hashlib
    for r in found:
        edited = fingerprint_trials.replace_ending(texts[r.doc_id], texts[(r.doc_id - 1) % 51])
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert fingerprint_trials.compare_with_edits(odd_documents(spark)).count() == 12
    assert fingerprint_trials.compare_with_edits(no_documents(spark)).count() == 0
