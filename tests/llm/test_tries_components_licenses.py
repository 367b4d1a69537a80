"""Conversation tries, whitened embeddings and license notices, against plain versions on rows made up here."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from llm.corpora import no_documents, odd_documents
from pyspark.sql import functions as F

from starload.llm import license_scan, prefix_trie, whitening
from starload.llm.license_notices import NOTICES, PHRASES

MESSAGES = "conv_id long, turn long, role string, text string, node string, id long"


def plain_trie(conversations):
    """Every column of the trie from a dictionary of all beginnings."""
    members = defaultdict(list)
    for key, turns in conversations:
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append((key, len(turns)))
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, held in members.items():
        if path:
            children[path[:-1]] += 1
        own = (len(held) - 1) * len(path[-1][1].encode()) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += own
    for path in members:
        if path not in children:
            for depth in range(len(path) + 1):
                leaves[path[:depth]] += 1
    return sorted(
        (min(held)[0], len(path), min(members[path[:-1]])[0] if path else -1, len(held), children.get(path, 0), leaves[path], saved[path],
         hashlib.sha256(",".join(str(k) for k, n in sorted(held) if n == len(path)).encode()).hexdigest())
        for path, held in members.items()
    )


def found_trie(frame):
    return sorted(tuple(-1 if v is None else v for v in row) for row in frame.collect())


@pytest.mark.parametrize("block", [1, 3, 4])
def test_trie_equals_a_dictionary_of_beginnings(spark, block):
    rng = random.Random(block)
    conversations = []
    for key in range(150):
        # Made-up chat turns that branch late, copies, and conversations without turns.
        turns = tuple((rng.choice(["user", "assistant", ""]), rng.choice(["hé", "", "ok"])) for _ in range(rng.randint(0, 9)))
        conversations.append((key - 20, rng.choice(conversations)[1] if key % 3 == 2 else turns))
    conversations.append((5, (("user", "same id"),)))
    frame = spark.createDataFrame([(k, list(t)) for k, t in conversations], "conv_id long, turns array<struct<role:string,text:string>>")
    assert found_trie(prefix_trie.build_trie(frame, block)) == plain_trie(conversations)


def test_trie_of_odd_conversations(spark):
    # Made-up turns: out of order, twice the same number, nulls anywhere, columns with names of the operator's own.
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 1, "user", None), (2, None, "", "a"), (2, 1, "user", "z"), (2, 1, "user", ""), (None, 0, "user", "x")]
    frame = prefix_trie.gather_turns(spark.createDataFrame([(*r, "n", 7) for r in rows], MESSAGES))
    first = (("", "a"), ("user", ""))
    assert found_trie(prefix_trie.build_trie(frame)) == plain_trie([(1, (*first, ("user", "c"))), (2, (*first, ("user", "z")))])
    empty = spark.createDataFrame([], MESSAGES)
    assert prefix_trie.build_trie(prefix_trie.gather_turns(empty)).count() == 0
    turnless = spark.createDataFrame([(3, None), (None, None)], "conv_id long, turns array<struct<role:string,text:string>>")
    assert found_trie(prefix_trie.build_trie(turnless)) == plain_trie([(3, ())])


def test_ids_of_one_end_are_digested_in_runs(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_CHUNK", 7)
    batch = spark.createDataFrame([(b"a", i) for i in range(20)] + [(b"b", 3)], "node binary, id long").toArrow().to_batches()
    digests = {n: d for b in prefix_trie._id_digests(prefix_trie._id_texts(batch)) for n, d in zip(*(c.to_pylist() for c in b.columns), strict=True)}
    assert digests == {k: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for k, ids in ((b"a", range(20)), (b"b", [3]))}


def whitened(spark, rows, count=4):
    frame = spark.createDataFrame([(i, v, 1.0) for i, v in rows], "vec_id long, v array<double>, n double")
    return whitening.whiten(frame.select("vec_id", whitening.fixed_point(F.col("v")).alias("vector"), "n"), count).collect()


@pytest.mark.parametrize("spread", [[9, 7, 5, 3, 2, 1], [4, 4, 4, 4, 1, 1], [5, 3, 0, 0, 0, 0]])
def test_components_equal_an_eigendecomposition(spark, spread):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((60, 6)) * spread
    if spread[1] == 4:  # exactly equal variances in four directions
        vectors = np.concatenate([s * row * np.eye(6) for row in (4, 8) for s in (1, -1)])[:, :]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(99, vectors[0].tolist())]
    found = whitened(spark, rows)
    x = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    distinct = np.unique(x, axis=0)
    variances = np.sort(np.linalg.eigvalsh(np.cov(distinct.T, bias=True)))[::-1]
    count = min(4, int((variances > 1e-9 * variances[0]).sum()))
    assert len(found) == count * len(rows)
    assert {r.component: r.explained for r in found} == pytest.approx({k + 1: variances[k] / variances.sum() for k in range(count)})
    assert max(r.identity_error for r in found) < 1e-9
    n, sums = len(distinct), distinct.sum(axis=0)
    assert {r.vec_id: int(r.deviation) for r in found} == {i: int(((n * v - sums) ** 2).sum()) for (i, _), v in zip(rows, x, strict=True)}
    w = np.zeros((len(rows), count))
    at = {i: k for k, (i, _) in enumerate(rows)}
    for r in found:
        w[at[r.vec_id], r.component - 1] = r.whitened
    # Projections keep the inner products of the centred rows with each component's direction.
    centred = x - sums / n
    directions = np.linalg.lstsq(centred, w, rcond=None)[0] * np.sqrt(variances[:count])
    assert np.cov(distinct.T, bias=True) @ directions == pytest.approx(directions * variances[:count], abs=1e-6 * variances[0])


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (None, [3.0, 2.5]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0]), (6, []), (7, [1.0])]
    assert {(r.vec_id, r.component, r.n) for r in whitened(spark, rows)} == {(1, 1, 2), (None, 1, 2)}
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == whitened(spark, []) == []


def plain_scan(text, share=0.85):
    """Words, phrases and notices of a text by comparing everything with everything."""
    def words(t):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))

    def pairs(t):
        return set(zip(w := words(t), w[1:], strict=False))

    found = words(text or "")
    starts = [(i, label) for phrase, label in PHRASES for i in range(len(found)) if found[i:i + len(phrase.split())] == phrase.split()]
    base = {label for _, label in starts}
    held = [(len(p & pairs(b)) / len(p), label) for label, notice in NOTICES for b in re.split("\n[ \t\r]*\n", text or "") if (p := pairs(notice))]
    enough = [h for h in held if h[0] >= share]
    places = [i for i, _ in starts]
    return (len(found), len(starts), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | {label for _, label in enough})), 1.0 if starts else round(max(enough, default=(0.0,))[0], 9))


def test_license_scan_equals_comparing_everything(spark):
    rng = random.Random(2)
    texts = [None, "", "MIT\n\nLicense", "mit license mit license", "General public  License; Apache\tlicense", "ſmit license İ 漢字license"]
    for _ in range(150):
        words = " ".join(text for _, text in rng.sample(NOTICES, 2)).split(" ")
        for _ in range(rng.randint(0, 6)):
            words[rng.randrange(len(words))] = rng.choice(["", "any", "the", "\n\n", "LICENSE"])
        texts.append(" ".join(words[rng.randint(0, 4):]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (*r[1:7], round(r.score, 9)) for r in license_scan.scan_licenses(docs).collect()}
    assert found == {i: plain_scan(t) for i, t in enumerate(texts)}


def test_license_scan_of_odd_documents(spark):
    assert license_scan.scan_licenses(odd_documents(spark)).count() == 12
    assert license_scan.scan_licenses(no_documents(spark)).count() == 0
