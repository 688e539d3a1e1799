"""The whole pipeline on the small tables."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
    last = corpus_pipeline.run(spark, folder).collect()
    assert before / 2 < len(last) < before
    assert all(r.ids[-1] == 2 for r in last)
