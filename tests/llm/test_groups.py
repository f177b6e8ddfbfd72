"""Operators that compare documents or vectors with each other, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from circulus.llm import components, mixing, near_copies, near_vectors, repeated_windows, shared_passages


def prose(rnd: random.Random, n: int) -> list[str]:
    return ["".join(rnd.choices("abcdefgh", k=rnd.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Invented texts with copies, near-copies, quoted passages and odd rows."""
    rnd = random.Random(3)
    passage, rows = prose(rnd, 60), [None, "", "  \n", "short text", "Short TEXT", "word " * 80]
    for _ in range(12):
        base = prose(rnd, rnd.randint(40, 160))
        rows += [" ".join(base)] * rnd.randint(1, 3)
        for _ in range(rnd.randint(0, 6)):
            copy = list(base)
            for _ in range(rnd.randint(1, 5)):
                copy[rnd.randrange(len(copy))] = "edit" + str(rnd.random())
            rows.append("\t".join(copy))
        rows.append(" ".join(base[:20] + passage[:rnd.randint(30, 60)] + prose(rnd, 15)))
    return [(i * 3 % 1000, t, "x") for i, t in enumerate(rows)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def joined(links: list[tuple[int, int]], ids: list[int]) -> dict[int, int]:
    least = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_copies_equal_brute_force(spark, corpus):
    sets = {}
    for i, text, _ in corpus:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = joined(links, list(sets))
    rows = near_copies.near_copy_groups(frame(spark, corpus)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("seed", range(3))
def test_links_around_the_threshold_are_all_found(spark, seed):
    rnd, rows = random.Random(seed), []
    for _ in range(6):
        base = prose(rnd, rnd.randint(60, 140))
        for _ in range(35):
            copy = list(base)
            for _ in range(rnd.randint(0, 4)):  # a few edits bring copies of a text just below and above the threshold
                copy[rnd.randrange(len(copy))] = rnd.choice(base) if rnd.random() < 0.3 else prose(rnd, 1)[0]
            rows.append((len(rows), " ".join(copy), "x"))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (t.split() for _, t, _ in rows)]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(frame(spark, rows)).collect()}
    assert found == joined(links, list(range(len(rows))))


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d e f", "x"), (2, "a b c d e f", "x"), (2, "a b c d e f", "x"), (None, None, "x"), (None, None, "y")]
    docs = frame(spark, rows).withColumnRenamed("component", "_document")
    kept = near_copies.drop_near_copies(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 2] and {r._document for r in kept} <= {"x", "y"}


def test_repeated_windows_equal_brute_force(spark, corpus):
    split = {i: (t or "").split() for i, t, _ in corpus}
    windows = Counter(tuple(w[k:k + 35]) for w in split.values() for k in range(len(w) - 34))
    rows = {r.doc_id: r for r in repeated_windows.remove_repeats(frame(spark, corpus)).collect()}
    for i, w in split.items():
        gone = {p for k in range(len(w) - 34) if windows[tuple(w[k:k + 35])] > 1 for p in range(k, k + 35)}
        assert (rows[i].n_words, rows[i].n_removed) == (len(w), len(gone))


def test_shared_passages_are_the_repeats_of_50_words(spark, corpus):
    split = {i: (t or "").split() for i, t, _ in corpus}
    found = {i: set() for i in split}
    for r in shared_passages.shared_passages(frame(spark, corpus)).collect():
        found[r.doc_id] |= set(range(r.first_word, r.last_word + 1))
    windows = Counter(tuple(w[k:k + 50]) for w in split.values() for k in range(len(w) - 49))
    for i, w in split.items():
        assert found[i] == {p for k in range(len(w) - 49) if windows[tuple(w[k:k + 50])] > 1 for p in range(k, k + 50)}


def test_two_short_quotations_side_by_side_are_no_passage(spark):
    rnd = random.Random(9)
    a, b = prose(rnd, 200), prose(rnd, 200)
    quoting = prose(rnd, 30) + a[60:105] + b[80:125] + prose(rnd, 30) + a[:51] + prose(rnd, 5)
    rows = shared_passages.shared_passages(frame(spark, [(1, " ".join(a), ""), (2, " ".join(b), ""), (3, " ".join(quoting), "")]))
    assert {tuple(r) for r in rows.collect()} == {(1, 0, 50, 51), (3, 150, 200, 51)}


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(0, None, 1), (1, [0.0] * 8, 1), (2, [float("nan")] * 8, 1), (3, [1.0] * 8, None), (4, [], 1), (5, [1.0, None], 1)]
    for k in range(30):
        centre = rng.normal(size=8)
        rows += [(10 * k + j + 10, (centre + rng.normal(size=8) * 0.15 * (j > 1)).tolist(), k % 2) for j in range(8)]
    links = []
    for a, x, s in rows[6:]:
        links += [(a, b) for b, y, t in rows[6:] if a < b and s == t
                  and np.dot(x, y) / np.sqrt(np.dot(x, x) * np.dot(y, y)) >= 0.93]
    expected, count = joined(links, [r[0] for r in rows]), Counter(i for pair in links for i in pair)
    found = near_vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (count[i], c) for i, c in expected.items()}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "a long, b long")
    found = {r.id: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 for i in range(201)} | {500: 500, 501: 500}


def test_raked_tokens_meet_the_targets(spark):
    rows = [(i, 100, "a" if i % 4 else "b", "x" if i % 3 else "y") for i in range(6000)] + [(7000, 0, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, lang string")
    targets = {"source": {"a": 0.6, "b": 0.4}, "lang": {"x": 0.5, "y": 0.5}}
    mixed = mixing.sample_mix(docs, targets, share=0.4).toPandas()
    for column, goal in targets.items():
        expected = (mixed.n_tokens * mixed.probability).groupby(mixed[column]).sum() / (0.4 * mixed.n_tokens.sum())
        drawn = mixed[mixed.sampled].groupby(column).n_tokens.sum() / mixed[mixed.sampled].n_tokens.sum()
        for value, share in goal.items():
            assert abs(expected[value] - share) < 1e-6 and abs(drawn[value] - share) < 0.04


def test_every_category_has_a_target_of_its_own(spark):
    rows = [(i, 100, f"site {i % 300}") for i in range(600)] + [(1000 + i, 100, "large") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string")
    mixed = mixing.sample_mix(docs, {"source": mixing.flattened_targets(docs, "source")}, share=0.3).toPandas()
    weight = {"site": 200 ** 0.8, "large": 60_000 ** 0.8}
    unit = 0.3 * 120_000 / (300 * weight["site"] + weight["large"])
    expected = {"site": min(1, unit * weight["site"] / 200), "large": unit * weight["large"] / 60_000}
    assert np.allclose(mixed.probability, mixed.source.str.split().str[0].map(expected))


def test_cells_raked_as_a_table_have_the_same_probabilities(spark):
    rows = [(i, 10 + i % 7, f"s{i * i % 11}", "xyz"[i % 3] if i % 5 else None) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, n_tokens long, source string, lang string")
    targets = {"source": {"s0": 2, "s1": 3, mixing.OTHER: 5}, "lang": {"x": 1, "y": 2, "(none)": 1}}
    small, large = (mixing.sample_mix(docs, targets, share=0.2, in_memory=n).orderBy("doc_id").toPandas() for n in (1000, 0))
    assert np.allclose(small.probability, large.probability) and 0 < (small.probability > 0).mean() < 1


def test_a_rare_topic_among_all_documents_is_found(spark):
    rnd = random.Random(5)
    vocabularies = [prose(rnd, 30) for _ in range(3)]
    kinds = [0, 1] * 400 + [2] * 6
    rows = [(i, " ".join(rnd.choices(vocabularies[k], k=80)), "s", None) for i, k in enumerate(kinds)] + [(900, None, "s", "x"), (901, " ", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    topic = {r.doc_id: r.topic for r in mixing.with_topics(docs, n_topics=3).collect()}
    assert {(k, topic[i]) for i, k in enumerate(kinds)} == {(k, topic[i]) for k, i in ((0, 0), (1, 1), (2, 800))}
    assert len(set(topic.values())) == 4 and topic[900] == topic[901] == -1


@pytest.mark.parametrize("operator", [near_copies.drop_near_copies, repeated_windows.remove_repeats,
                                      shared_passages.shared_passages])
def test_empty_tables_stay_empty(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_empty_tables_of_vectors_and_mixes_stay_empty(spark):
    assert near_vectors.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert mixing.draw_mix(spark.createDataFrame([], "doc_id long, text string, source string, lang string")).count() == 0
