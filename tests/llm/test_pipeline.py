"""The stages one after the other on small documents."""

import os
import random

import corpus_pipeline
from llm.conftest import prose


def test_stages_keep_clean_documents(spark, odd_docs, tmp_path):
    rng = random.Random(4)
    # Made up: a third of the documents holds an insult.
    texts = [(k, " ".join(rng.sample(prose(k, 60).split(), 60)) + " blockhead" * (k % 3 == 0)) for k in range(300)]
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in texts], "doc_id long, text string, lang string, source string, n_chars long")
    folder = f"file:{tmp_path}"
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "int(doc_id % 3 = 0) AS toxic").write.parquet(f"{folder}/labels.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert {r["doc_id"] for r in clean.collect()} == {k for k in range(300) if k % 3}
    once = corpus_pipeline.drop_near_copies(spark, odd_docs, folder)
    assert once.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in once.collect()) == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    # Rows that share an id are judged by their texts; those without one are, too.
    texts = [(1, prose(1, 60)), (1, prose(2, 60)), (None, prose(3, 60)), (None, prose(3, 60)), (None, None)]
    once = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), folder)
    assert [tuple(r) for r in once.collect()] == [*texts[:3], texts[4]]
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
    out = corpus_pipeline.run(spark, folder)
    assert out.count() > 150 and out.where("NOT restored").count() == 0
    assert os.environ["TOKENIZER_DIR"]
