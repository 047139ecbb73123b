import corpus_pipeline
from qualitas.session import cut_lineage


def test_stages_return_documents_then_places(spark, data_root):
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.schema.simpleString(), docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
        assert docs.schema.simpleString() == columns
        assert 0.5 * count < docs.count() <= count
        assert stage(spark, docs.limit(0), folder).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
