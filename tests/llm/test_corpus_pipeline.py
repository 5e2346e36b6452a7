from __future__ import annotations

import corpus_pipeline
from odd import SCHEMA, rows


def test_stages_keep_clean_documents_and_their_columns(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, small_dir)
        assert out.columns == [*docs.columns, "token_ids"][: len(docs.columns) + (i == 4)]
        out.write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        counts.append(docs.count())
    assert 0.5 * counts[0] < counts[3] <= counts[2] < counts[1] < counts[0]
    assert docs.filter("size(token_ids) = 0").count() == 0


def test_odd_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame(rows(), SCHEMA)
    docs.write.parquet(f"{tmp_path}/odd/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()} <= {6, 7}
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
