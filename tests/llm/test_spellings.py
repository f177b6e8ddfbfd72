"""Spelling variants equal those found by comparing all words with each other."""

import random
import re
from collections import Counter

import pytest

from circulus.llm.spellings import count_words, group_spellings, near_words


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("seed", range(3))
def test_near_words_equal_all_comparisons(spark, seed):
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))): draw.randint(1, 9) for _ in range(250)}
    found = {r.word: r for r in near_words(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    assert found.keys() == words.keys()
    for word, n in words.items():
        near = sorted((-words[w], w) for w in words if one_edit(w, word))
        row = found[word]
        assert (row.n, row.n_near) == (n, len(near))
        assert (row.best and (-row.best.n, row.best.word)) == (near[0] if near else None)


def test_forms_and_roots(spark):
    text = "library " * 500 + "Librery " * 60 + "LIBRER; " * 9 + "librers " * 5 + "shelves1 " * 6 + "short " * 50 + "rarely " * 4
    docs = spark.createDataFrame([(text, 1), (None, 2), ("", 3)], "text string, n long")
    assert {tuple(r) for r in group_spellings(docs).collect()} == {
        ("library", None, "library", 500, 1, None), ("librery", "library", "library", 60, 3, 500),
        ("librer", "librery", "library", 9, 2, 60), ("librers", "librery", "library", 5, 2, 60),
        ("shelves", None, "shelves", 6, 0, None)}
    assert group_spellings(docs.where("text is null")).collect() == []
    with pytest.raises(ValueError):
        group_spellings(docs, dominance=1)


@pytest.mark.parametrize("held_words", [2, 1_000])
def test_counts_are_complete_however_few_words_a_task_holds(spark, held_words):
    texts = ["Été À l'eau", None, "a×b÷c ß-ÿ", "ĉapo naïve NAÏVE naÏve", "x" * 300_000 + " end", "中a文b", "", "end"] * 3
    want = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    found = count_words(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), held_words)
    assert {r.word: r.n for r in found.collect()} == want
