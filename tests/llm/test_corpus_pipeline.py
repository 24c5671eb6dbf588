"""The corpus pipeline on the small tables: every stage keeps the documents'
columns and does its part."""

import corpus_pipeline
from ratingsforge.llm.contamination import contaminated_documents
from ratingsforge.llm.near_duplicates import near_duplicates
from ratingsforge.llm.personal_data import personal_data


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = documents = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.schema.names == documents.schema.names, name
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.75 * counts[0]
    assert near_duplicates(spark, docs, percent=80).where("NOT kept").count() == 0
    assert contaminated_documents(spark, docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    assert personal_data(docs).where("n_email + n_ip + n_card + n_phone > 0").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
