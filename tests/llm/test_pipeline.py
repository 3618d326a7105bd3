"""Every stage of the corpus pipeline on small invented documents, odd rows included."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'stone', 'garden', 'letter'])}{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made up: prose, its copies, a leaked item, an address, and documents too short or too repetitive."""
    folder = str(tmp_path_factory.mktemp("tables"))
    item = _prose(99, 20)
    texts = {1: _prose(1), 2: _prose(1), 3: f"{_prose(3)} {item} {_prose(4)}", 4: f"{_prose(5)} write to made.up@mail.example",
             5: "same words again " * 60, 6: "short", 7: None, 8: "", 9: _prose(9)}
    rows = [(k, t, "en", None, len(t or "")) for k, t in texts.items()]
    rows += [rows[-1], (None, "no id and short", "en", "x", 15), (None, _prose(10), None, "x", 9)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, 1, 0) for k in (1, 3, 4, 9)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, tables):
    docs = corpus_pipeline.with_ids(spark.read.parquet(f"{tables}/documents.parquet"))
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect()))
    no_id = [k for k in kept[0] if k < 0]
    assert len(no_id) == 1  # the short one without an id is gone
    assert kept == [no_id + k for k in ([1, 2, 3, 4, 9, 9], [1, 3, 4, 9, 9], [1, 4, 9, 9], [1, 4, 9, 9])]
    assert "made.up@" not in {r.doc_id: r.text for r in docs.collect()}[4]


def test_the_whole_pipeline_ends_in_token_ids(spark, tables):
    found = corpus_pipeline.run(spark, tables)
    assert sorted(r.doc_id for r in found.collect() if r.doc_id > 0) == [1, 4, 9, 9]


def test_stages_take_empty_tables(spark, tables):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
