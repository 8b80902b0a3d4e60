"""The stages of the corpus pipeline on small made-up rows."""

from __future__ import annotations

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, n_chars long"


def _text(seed: int) -> str:
    return " ".join(random.Random(seed).choices([f"word{i}" for i in range(500)], k=40))


def _rows(spark, rows):
    return spark.createDataFrame([(i, t, lang, len(t)) for i, t, lang in rows], COLUMNS)


def _found(docs):
    return sorted(((r.doc_id, r.text) for r in docs.collect()), key=str)


def test_rows_without_an_id_of_their_own_return_once(spark):
    rows = [(None, _text(1), "en"), (None, _text(2), "en"), (4, _text(3), "en"), (4, _text(4), "en"), (5, _text(5), "en")]
    expected = sorted([(i, t) for i, t, _ in rows], key=str)
    assert _found(corpus_pipeline.cut_repeated_passages(spark, _rows(spark, rows), "")) == expected
    repeated = _rows(spark, [*rows, rows[0], rows[2], rows[2], (9, _text(1), "en")])
    kept = _found(corpus_pipeline.keep_one_of_near_copies(spark, repeated, ""))
    assert kept == sorted([(i, t) for i, t in expected if t != _text(1)] + [(9, _text(1))], key=str)
    blank = _rows(spark, [*rows, (None, "12", "en"), (4, "12", "en")])
    assert _found(corpus_pipeline.keep_known_languages(spark, blank, "")) == expected


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = _rows(spark, [(1, "Guten Tag", None), (2, "12 !", None), (3, "é", None)])
    assert _found(corpus_pipeline.keep_known_languages(spark, rows, "")) == [(1, "Guten Tag"), (3, "é")]


def test_all_stages_run_with_any_extra_columns(spark, tmp_path):
    texts = [(i, _text(i), "en") for i in range(8)] + [(8, _text(3), "en"), (9, "12", None), (10, None, None)]
    docs = _rows(spark, [(i, t or "", lang) for i, t, lang in texts])
    for name in ("kept", "n_removed", "component_id", "lang_pred", "bucket_extra"):
        docs = docs.withColumn(name, docs["doc_id"])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in packed) == list(range(8))
