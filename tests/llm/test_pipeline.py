"""The stages of the corpus pipeline on the stored documents."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        kept = stage(spark, docs, tables_dir)
        assert kept.columns == docs.columns, name
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        gone = [labels[i] for i in before - after if i in labels]
        assert after <= before and len(after) > 0.6 * len(before), name
        if name == "toxicity":
            assert sum(r.toxic for r in gone) >= 0.9 * len(gone) > 0
        if name == "quality rules":
            assert sum(r.quality == 0 for r in gone) >= 0.5 * len(gone) > 0
    packed = corpus_pipeline.run(spark, tables_dir)
    assert 0 < packed.select("doc_id").distinct().count() < docs.count()
