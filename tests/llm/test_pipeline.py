"""The corpus pipeline as a whole, on small documents with odd rows among them."""

import corpus_pipeline
from storeledger.llm.phrase_leaks import item_phrases, phrase_leaks


def test_stages_keep_columns_and_take_effect(spark, data_dir, scratch):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = [(None, None, None, None, None), (-1, "", "en", "src1", 0), (-2, None, "en", None, 0), (-3, "same words here", "en", "src1", 15), (-4, "same words here", "en", "src2", 15)]
    docs.unionByName(spark.createDataFrame(odd, docs.schema)).write.parquet(f"{scratch}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    found = corpus_pipeline.run(spark, scratch).cache()
    assert found.columns[: len(docs.columns)] == docs.columns and {"shard", "slot"} <= set(found.columns)
    kept = {row.doc_id for row in found.select("doc_id").collect()}
    known = {row.doc_id for row in docs.select("doc_id").collect()}
    assert kept <= known | {None, -1, -2, -3, -4} and len(kept) > len(known) / 2
    assert len(kept & {-3, -4}) < 2  # copies of one text
    phrases = item_phrases(spark.read.parquet(f"{scratch}/benchmark.parquet"))
    assert phrase_leaks(docs, phrases).where("n_hit > 0").count() > 0
    assert phrase_leaks(found.select(*docs.columns), phrases).where("n_hit > 0").count() == 0
