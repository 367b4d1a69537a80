"""Operators over whole corpora, against brute force on documents made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from llm.corpora import no_documents, odd_documents
from pyspark.sql import functions as F

from starload.llm import line_dedup, line_quality, mixing, near_duplicates, private_data, tool_calls
from starload.llm.components import connected_components
from starload.llm.word_hashes import shingle_sets

WORDS = [f"w{i}" for i in range(300)]


@pytest.fixture(scope="module")
def copies(spark):
    """Texts in groups whose members differ by a few words."""
    rng = random.Random(11)
    rows = []
    for group in range(12):
        base = rng.choices(WORDS, k=80)
        for _ in range(rng.randint(1, 9)):
            text = base.copy()
            for at in rng.sample(range(80), rng.randint(0, 5)):
                text[at] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(text)))
    return rows


def brute_components(rows, size, similarity):
    sets = {i: {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if (w := t.split()) else set() for i, t in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= similarity * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return root


@pytest.mark.parametrize(("size", "similarity"), [(3, 85), (5, 80)])
def test_near_duplicate_groups_equal_brute_force(spark, copies, size, similarity):
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, size, similarity).collect()}
    assert found == brute_components(copies, size, similarity)


def test_near_duplicates_of_odd_texts(spark):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(odd_documents(spark)).collect()}
    assert found[6].component_id == found[7].component_id == 5 and found[0].n_shingles == 0 and found[0].kept
    assert near_duplicates.near_duplicates(no_documents(spark)).count() == 0


@pytest.mark.parametrize("similarity", [50, 80, 100])
def test_linked_sets_share_one_of_their_rarest_shingles(copies, similarity):
    sets = shingle_sets([t for _, t in copies], 3)
    counts = np.random.default_rng(4).integers(0, 5, 1 << near_duplicates.COUNTER_BITS)
    rare = [near_duplicates.rarest(s, counts, similarity) for s in sets]
    linked = 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if 100 * len(np.intersect1d(a, b)) >= similarity * len(np.union1d(a, b)):
                linked += 1
                assert len(np.intersect1d(rare[i], rare[j]))
    assert linked >= len(sets)


def test_quoting_one_passage_links_only_real_copies(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"d{i}x{j}" for j in range(40)) for i in range(60)]
    texts += [texts[i] + " more" for i in (3, 7)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: {60: 3, 61: 7}.get(i, i) for i in range(62)}


def test_quality_statistics_equal_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "cd ", "#x ", "\n", "\t", "é "]) for _ in range(rng.randint(0, 120))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'h' AS source")
    for r in line_quality.judge_documents(docs).drop("text").collect():
        words = re.findall(r"[^ \t-\r]+", texts[r.doc_id])
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(k, k + 3)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert (r.word_chars, r.n_symbols) == (sum(map(len, words)), sum(c in "#*$%&|<>" for c in texts[r.doc_id]))
    assert line_quality.judge_documents(odd_documents(spark)).count() == 12
    assert line_quality.judge_documents(no_documents(spark)).count() == 0


def test_repeated_words_of_a_very_long_text_are_exact(spark):
    # So many windows that the upper parts of some hashes agree by chance.
    text = F.expr("concat_ws(' ', transform(sequence(1, 3000000), x -> hex(x)), 'A B C D')")
    counts = line_quality.text_statistics(text)["counts"]
    found = spark.range(1).select(counts.alias("c")).select("c.*").first()
    assert (found.n_words, found.n_repeat_words) == (3_000_004, 8)


def test_documents_made_of_a_hosts_lines_are_rejected(spark):
    own = [" ".join(f"u{i}x{j}" for j in range(60)) for i in range(8)]
    menu = " ".join(WORDS[:60])
    rows = [(i, f"{menu}\n{t}", "a") for i, t in enumerate(own)] + [(8, menu + "\nshort", "a"), (9, menu + "\nshort", "b")]
    found = {r.doc_id: r for r in line_quality.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5).collect()}
    assert found[0].kept and found[0].text == own[0]
    assert not found[8].kept and not found[8].base_failed and found[9].kept


@pytest.mark.parametrize("size", [40, 400])
def test_a_template_is_found_by_its_share_of_the_host(spark, size):
    # One page in four has the template; a common short line is on one in forty.
    rows = [(i, "\n".join([f"u{i} " * 60, *["Read our terms"] * (i % 4 == 0), *["Thank you"] * (i % 40 == 1)]), "a") for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = [r.text for r in line_quality.judge_documents(docs).collect()]
    assert not any("terms" in t for t in left) and sum("Thank you" in t for t in left) == size // 40


def test_what_is_left_of_a_text_decides(spark):
    line = lambda mark, n: " ".join(f"{mark}{i:09d}" for i in range(n))
    single, often, little, letters, much = line("s", 45), line("o", 12), line("l", 7), " ".join(map(chr, range(0x4E00, 0x4E64))), "m" * 70
    rows = [(i, f"{single}\n{often}\n{letters}\n{i}", "a") for i in range(8)]
    rows += [(8, "\n".join([single, *[often] * 4, little]), "a"), (9, f"{letters}\n{much}", "a")]
    found = {r.doc_id: r for r in line_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert (found[8].text, found[8].removed_chars, found[8].base_failed, found[8].kept) == (little, 930, False, False)
    assert (found[9].text, found[9].removed_chars, found[9].base_failed, found[9].kept) == (much, 100, False, True)


def expected_lines(docs, min_documents):
    held = defaultdict(set)
    for i, text in docs.items():
        for line in (text or "").split("\n"):
            if len(line.strip()) >= 40:
                held[line.strip().lower()].add(i)
    gone = lambda i, x: len(held[x.strip().lower()]) >= min_documents and max(held[x.strip().lower()]) != i
    return {i: "\n".join(x for x in (t or "").split("\n") if len(x.strip()) < 40 or not gone(i, x)) for i, t in docs.items()}


def test_line_index_follows_insertions_and_deletions(spark):
    rng = random.Random(4)
    lines = [f"Line {i} " + "x" * 40 for i in range(12)] + ["short"]
    docs = {i: "\n".join(rng.choices(lines, k=6)) for i in range(30)} | {30: None}
    frame = lambda chosen: spark.createDataFrame([(i, docs[i]) for i in chosen], "doc_id long, text string")
    index = line_dedup.LineIndex.empty(spark, min_documents=5, shards=3).insert(frame(range(15)))
    index = index.insert(frame(range(10, 31)))
    clean = lambda chosen: {r.doc_id: r.text for r in index.clean(frame(chosen)).collect()}
    assert clean(docs) == expected_lines(docs, 5)
    index = index.delete(frame(range(0, 31, 2)))
    left = {i: docs[i] for i in range(1, 31, 2)}
    assert clean(left) == expected_lines(left, 5)


def test_cuckoo_filter_finds_what_it_holds():
    rng = np.random.default_rng(1)
    keys = [rng.bytes(16) for _ in range(3000)]
    marks = line_dedup.CuckooFilter.sized(500)  # too small on purpose: the rest spills
    marks.insert(keys)
    assert marks.contains(keys).all()
    marks.delete(keys[:1500])
    assert marks.contains(keys[1500:]).all() and marks.contains([rng.bytes(16) for _ in range(1000)]).mean() < 0.1


def test_sources_come_near_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), "w " * rng.randint(0, 30)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    weights = mixing.repeating_weights(docs, [5, 2, 1])
    assert {r.source: r.weight for r in weights.collect()} == {"a": 5, "b": 2, "c": 1, None: 5}
    mix = mixing.mix_sources(docs, weights)
    found = mix.collect()
    taken = defaultdict(int)
    for r in found:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[r.source] - r.target) <= 60 and r.target <= 2 * r.source_size for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(5), weights).collect()))
    assert mixing.draw_mixture(docs, mix).count() == sum(r.copies for r in found)
    for few in (odd_documents(spark), no_documents(spark)):
        mixing.mix_sources(few, mixing.repeating_weights(few, [5, 2, 1])).count()


def test_short_values_get_distinct_surrogates_however_many_there_are(spark):
    # Made-up addresses and phone numbers: more than half of all with single digits.
    rng = random.Random(9)
    addresses = rng.sample([f"{a}.{b}.{c}.{d}" for a in range(1, 10) for b in range(1, 10) for c in range(1, 10) for d in range(1, 10)], 5000)
    phones = [f"+{n}" for n in rng.sample(range(10_000, 100_000), 500)]
    docs = spark.createDataFrame([(i, " ".join(addresses[i::50] + phones[i::50])) for i in range(50)], "doc_id long, text string")
    found = private_data.replace_private_data(docs, key="k").collect()
    surrogates = [e.surrogate for r in found for e in r.entities]
    assert len(set(surrogates)) == 5500 and not set(surrogates) & {*addresses, *phones}
    assert all(r.text.split(" ") == [e.surrogate for e in r.entities] for r in found)


def test_a_very_long_host_does_not_end_the_job(spark):
    text = "x@" + "ab." * 40_000 + "com y@example.com"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert "y@example.com" not in private_data.replace_private_data(docs, key="k").first().text


def test_surrogates_are_consistent_and_distinct(spark):
    # Made-up people and numbers.
    rows = [
        (1, "Mrs. Schmidt and Anna Schmidt wrote to a.b@x.example.com, A.B@X.example.com."), (2, "Call +1 (642) 555-6716 or +1 642-555-6716"),
        (3, None), (4, "clean 1.2.3 text"), (5, "password=hunter2222 from 10.20.30.40"), *[(100 + i, f"ip 10.0.0.{i}") for i in range(100)],
    ]
    found = {r.doc_id: r for r in private_data.replace_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    names = [e.surrogate for e in found[1].entities if e.kind == "family"]
    mails = [e.surrogate.lower() for e in found[1].entities if e.kind == "mail"]
    assert len(names) == 2 and len(set(names)) == 1 and len(set(mails)) == 1 and "Schmidt" not in found[1].text
    assert len({re.sub(r"\D", "", e.surrogate) for e in found[2].entities}) == 1
    assert found[3].text is None and found[4].text == rows[3][1]
    assert "hunter" not in found[5].text and "10.20.30.40" not in found[5].text
    addresses = {found[100 + i].text for i in range(100)}
    assert len(addresses) == 100 and not addresses & {t for _, t in rows}
    assert private_data.replace_private_data(odd_documents(spark), "key").count() == 12
    assert private_data.replace_private_data(no_documents(spark), "key").count() == 0


def test_private_data_is_found_beside_other_scripts_and_underscores(spark):
    # Made-up addresses and numbers.
    values = ["a.b@x.example.com", "10.20.30.40", "4111 1111 1111 1111", "+1 642-555-6716"]
    rows = [f"{before}{v}{after}" for v in values for before, after in (("", ""), ("请联系", "。"), ("ติดต่อ", " "), ("連絡先は", "です"), ("_", "_"))]
    rows += ["müller@x.example.com", "иван@x.example.com", "张三@x.example.com"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.replace_private_data(docs, "key").collect()}
    for i, v in enumerate(values):
        same = [found[5 * i + k] for k in range(5)]
        assert len({tuple(r.entities) for r in same}) == 1 and len(same[0].entities) == 1, same
        assert [r.text for r in same] == [rows[5 * i + k].replace(v, same[0].text) for k in range(5)] and same[0].text != v
    for i in (20, 21, 22):
        assert [e.kind for e in found[i].entities] == ["mail"] and rows[i].split("@")[0] not in found[i].text


def test_secrets_that_begin_like_numbers_are_replaced_whole(spark):
    # Made-up secrets and a made-up card number.
    rows = ["token=4111111111111111abcdef0123", "token=4111111111111111-abcdef", "token: 4111-1111 1111 1111.", "4111111111111111abcdef"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in private_data.replace_private_data(docs, "key").collect()}
    assert [[e.kind for e in found[i].entities] for i in range(4)] == [["secret"], ["secret"], ["card"], []]
    assert "abcdef" not in found[0].text + found[1].text and "1111" not in found[2].text


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: c needs a later one, d and e need each other.
    calls = spark.createDataFrame([
        (1, "a", 1, "find", '{"q": "x", "n": 3}', []), (1, "b", 5, "find", '{"q": 7}', ["a"]), (1, "c", 3, "find", '{"q":"y"}', ["b"]),
        (1, "d", 7, "find", '{"q":"y"}', ["e"]), (1, "e", 8, "find", '{"q":"y"}', ["d"]), (2, None, 1, "none", "not json", None),
    ], "conv_id long, call_id string, turn long, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, k, 9, "ok") for k in "abcde"], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame(
        [("find", [("q", "string", True), ("n", "integer", False)])], "tool string, parameters array<struct<name:string,type:string,required:boolean>>")
    found = {r.call_id: r for r in tool_calls.link_tool_calls(calls, results, tools).collect()}
    assert found["a"].message == '{"arguments":{"n":3,"q":"x"},"id":"a","result":"ok","tool":"find"}' and found["a"].valid
    assert found["b"].errors == ["wrong type q"]
    assert (found["a"].place, found["a"].step) < (found["b"].place, found["b"].step) < (found["c"].place, found["c"].step)
    assert found["d"].errors == found["e"].errors == ["circular needs"]
    assert found[None].errors == ["no identifier", "unknown tool", "malformed arguments", "no result"]


def test_long_chains_in_reverse_order_are_ordered(spark):
    # Made-up calls: each of the first conversation needs the next one; in the second, 3 and 4 need each other and 2 needs 3.
    rows = [(1, i, i, [i + 1]) for i in range(9)] + [(2, 2, 2, [3]), (2, 3, 3, [4]), (2, 4, 4, [3]), (2, 5, 5, [])]
    tool_calls.ensure_checkpoint_dir(spark)
    calls = spark.createDataFrame(rows, "conv_id long, call_id long, turn long, needs array<long>")
    found = {(r.conv_id, r.call_id): r for r in tool_calls.order_calls(calls, max_rounds=3).collect()}
    assert [(found[1, i].place, found[1, i].step, found[1, i].ordered) for i in range(9)] == [(8, 8 - i, True) for i in range(9)]
    assert [found[2, i].ordered for i in (2, 3, 4, 5)] == [False, False, False, True]


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, n) for n in range(101, 130)] + [(7, 7), (129, 100), (100, 129)]
    links += [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    smallest = {n: n for pair in links for n in pair}
    for _ in smallest:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, found)) == sorted((n, low) for n, low in smallest.items() if n != low)
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()
