"""The stages of the corpus pipeline in a row."""

import corpus_pipeline
from placeframe.llm.common import read_corpus_table, staged


def test_stages_keep_columns_and_clean_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_corpus_table(spark, folder, "documents")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name)
        assert docs.columns == columns
        assert 0.6 * kept < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == kept
