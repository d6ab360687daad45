"""Stages of the corpus pipeline on rows whose ids do not tell them apart; all texts are made up for the tests."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def passages(n):
    draw = random.Random(8)
    return [" ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(80)) for _ in range(n)]


def test_different_texts_stay_whatever_their_id(spark):
    a, b, c, d, e, f = passages(6)
    rows = [(None, a, "1"), (None, b, "2"), (None, b, "3"), (7, c, "4"), (7, d, "5"), (7, a, "6"), (3, d, "7"), (9, e, "8"), (9, e, "8"), (None, f, "9")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert kept.columns == ["doc_id", "text", "source"]
    found = sorted(((r.text, r.doc_id) for r in kept.collect()), key=str)
    assert found == sorted([(a, 7), (b, None), (c, 7), (d, 3), (e, 9), (f, None)], key=str)


def test_poor_texts_are_thinned_out_whatever_their_id(spark, tmp_path):
    good = [(i, f"calm words in a row, number {i}. " * 5, "good") for i in range(200)]
    poor = [(1000 + i, f"### !!! $$$ {i} " * 9, "poor") for i in range(200)]
    spark.createDataFrame([(i, int(s == "good")) for i, _, s in good + poor], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    unnamed = [(None, t + "more", s) for _, t, s in good + poor]
    kept = corpus_pipeline.mix_quality(spark, spark.createDataFrame(good + poor + unnamed, SCHEMA), str(tmp_path)).collect()
    assert sum(r.source == "good" for r in kept) == 400
    assert 0 < sum(r.source == "poor" and r.doc_id is None for r in kept) < 100


def test_documents_without_labels_and_with_any_column_name(spark, tmp_path):
    rows = [(i, t, f"s{i}") for i, t in enumerate(passages(4))]
    spark.createDataFrame(rows, "doc_id long, text string, row_number string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(str(tmp_path / "documents.parquet")), "")
    assert sorted(tuple(r) for r in kept.collect()) == rows
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 2, 3}


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
