"""The pipeline's stages take effect one after another."""

import corpus_pipeline


def test_stages(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, small_dir), "stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").isEmpty()


def test_run_on_an_empty_table(spark, documents, tmp_path):
    documents([]).drop("ids").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
