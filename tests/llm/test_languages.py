"""Languages are learned from labelled texts and found in others."""

import random

import pytest

from circulus.llm import languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["één", "oua", "que", "ça"]}


@pytest.fixture(scope="module")
def labelled():
    """Words made up for the test; each language has its own syllables."""
    draw = random.Random(5)
    sentence = lambda own: " ".join("".join(draw.choices(own, k=3)) for _ in range(draw.randint(4, 30)))
    return [(i, sentence(SYLLABLES[lang]), lang, "clash") for i in range(240) for lang in [("aa", "bb", "cc")[i % 3]]]


SCHEMA = "doc_id long, text string, lang string, score string"


def test_held_out_texts_get_their_language(spark, labelled):
    learned = languages.learn_languages(spark.createDataFrame(labelled[:150], SCHEMA))
    odd = [(900, None, "aa", ""), (901, "", None, ""), (902, "12 + 3!", "bb", ""), (903, "Ka LO mi " * 50_000, None, ""),
           (904, "中文字", None, ""), (150, labelled[150][1], "zz", "")]
    rows = languages.identify_languages(spark.createDataFrame(labelled[150:] + odd, SCHEMA), learned).collect()
    found = {r.doc_id: r for r in rows}
    assert len(rows) == 96
    assert all(found[i].language == lang for i, _, lang, _ in labelled[150:])
    assert sum(r.accepted for r in rows) > 80
    assert [(found[i].language, found[i].score, found[i].accepted) for i in (900, 901, 902)] == [("und", 0.0, False)] * 3
    assert found[903].language == "aa" and 0 < found[903].score <= 1
    assert found[904].language in SYLLABLES and not found[904].accepted


def test_without_labels_nothing_is_known(spark):
    docs = spark.createDataFrame([(1, "text", None, None), (2, None, "aa", None)], SCHEMA)
    found = languages.identify_languages(docs, languages.learn_languages(docs)).collect()
    assert {r.language for r in found} == {"und"}
    empty = docs.where("false")
    assert languages.identify_languages(empty, languages.learn_languages(empty)).collect() == []


def test_labels_and_ids_are_no_inputs(spark, labelled, tmp_path):
    folder = str(tmp_path / "a")
    spark.createDataFrame(labelled, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    first = {r.doc_id: r for r in languages.identify_languages_job(spark, folder).collect()}
    held = [i for i, r in first.items() if r.held_out]
    assert len(first) == 240 and 20 < len(held) < 80
    other = str(tmp_path / "b")
    spark.createDataFrame([(i, t, "zz" if i in held else lang, s) for i, t, lang, s in labelled], SCHEMA) \
        .write.parquet(f"{other}/documents.parquet")
    again = {r.doc_id: r for r in languages.identify_languages_job(spark, other).collect()}
    assert {i: r.lang_pred for i, r in again.items()} == {i: r.lang_pred for i, r in first.items()}
