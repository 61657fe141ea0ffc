"""The pipeline's stages on odd input: missing values, repeated rows, clashing column names."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, size long, kept string, fingerprint string, copies long"


def test_stages_keep_columns_and_drop_copies(spark):
    texts = [(1, "a b c"), (1, "a b c"), (None, "a b c d"), (None, "a b c d"), (2, None), (3, "12 34"), (1, "another text"), (4, "a  b c")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "f", 2) for i, t in texts], SCHEMA)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), SCHEMA)
        left[name] = sorted((r.text, r.doc_id) for r in docs.collect())
    assert len(left["known language"]) == 6
    assert left["exact copies"] == left["near copies"] == [("a  b c", 4), ("a b c d", None), ("another text", 1)]
    assert left["source mix"] == left["near copies"]
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 3


def test_stages_on_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
