"""Language identification on small invented texts."""

import random
from itertools import combinations

import numpy as np
import pytest

from fleetpulse.llm import language

SCHEMA = "doc_id long, text string, lang string, score string, lang_pred int"  # extra columns whose names clash
SYLLABLES = {"aa": "the ing and er on", "bb": "der sch ein ung ü", "cc": "que los ción as ñ", "dd": "les eau ment è ou"}


def _text(rng, lang, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [(k, _text(rng, lang), lang, "x", 1) for k, lang in enumerate(list(SYLLABLES) * 15)]
    return spark.createDataFrame([*rows, rows[0], (90, None, "aa", "x", 1), (91, "", "bb", None, None), (92, _text(rng, "cc"), None, "x", 1)], SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return language.learn_languages(labelled)


def test_new_texts(spark, model):
    rng = random.Random(2)
    true = {k: lang for k, lang in enumerate(list(SYLLABLES) * 10)}
    rows = [(k, _text(rng, lang).upper() if k % 5 == 0 and lang == "aa" else _text(rng, lang), None, None, None) for k, lang in true.items()]
    rows += [rows[1], (100, _text(rng, "dd", 100_000), None, None, None)]
    found = language.identify_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    assert all(r.lang_pred == true.get(r.doc_id, "dd") and 0 <= r.score <= 1 for r in found)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (2, " \n 12 3!"), (3, "a"), (4, "ß")]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [found[k].lang_pred == "und" for k in (None, 1, 2, 3, 4)] == [True, True, True, False, False]
    assert found[None].score == 0 and found[None].ambiguous


def test_mixed_text_is_ambiguous(spark, model):
    rng = random.Random(3)
    mixed = " ".join(_text(rng, lang, 50) for lang in SYLLABLES)
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame([(1, mixed), (2, _text(rng, "bb"))], "doc_id long, text string"), model).collect()}
    assert found[1].score < found[2].score and not found[2].ambiguous


def test_few_languages(spark, labelled):
    docs = spark.createDataFrame([(1, "the ing"), (2, None)], "doc_id long, text string")
    for kept, want in (("false", {1: "und", 2: "und"}), ("lang = 'aa'", {1: "aa", 2: "und"}), ("lang IN ('aa', 'bb')", {1: "aa", 2: "und"})):
        found = language.identify_languages(docs, language.learn_languages(labelled.where(kept)))
        assert {r.doc_id: r.lang_pred for r in found.collect()} == want
    assert language.identify_languages(docs.limit(0), language.learn_languages(labelled)).count() == 0


def test_one_wrong_classifier_is_outvoted(spark, model):
    rng = random.Random(4)
    docs = spark.createDataFrame([(k, _text(rng, lang)) for k, lang in enumerate(SYLLABLES)], "doc_id long, text string").cache()
    for bit in range(model.codewords.shape[1]):
        weights = model.weights.copy()
        weights[bit] *= -1
        wrong = language.LanguageModel(model.languages, model.codewords, weights, model.votes)
        assert [r.lang_pred for r in language.identify_languages(docs, wrong).orderBy("doc_id").collect()] == list(SYLLABLES)


@pytest.mark.parametrize("n", [2, 3, 4, 5, 12, 60])
def test_codewords_differ(n):
    code = language.codewords(n)
    assert all((np.abs(column.sum()) < n) for column in code.T)
    assert min((code[a] != code[b]).sum() for a, b in combinations(range(n), 2)) >= code.shape[1] // 5
