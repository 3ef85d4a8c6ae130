from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import plain


def test_stages_keep_clean_documents_and_drop_the_rest(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id: r.text for r in docs.collect()}
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, result = kept, stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = corpus_pipeline.saved(result, f"test-{name}")
        kept = {r.doc_id: r.text for r in docs.collect()}
        if name == "language":
            unclear = {"Von."}  # labelled German, but too short to be recognised
            assert kept.keys() == {i for i, t in before.items() if any(c.isalpha() for c in t or "") and t not in unclear}
        elif name == "boilerplate":
            assert kept.keys() == before.keys() and all(set((t or "").split("\n")) <= set((before[i] or "").split("\n")) for i, t in kept.items())
        elif name == "near_duplicates":
            assert kept.keys() == {i for i, (_, root) in plain.near_groups(before.items(), 5).items() if i == root}
        else:
            assert kept.keys() == {i for i, t in before.items() if not plain.contamination(t, items)[1]}
    final = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in final} <= kept.keys() and all(r.text == kept[r.doc_id] for r in final)


def test_run_of_the_odd_tables(spark, data_root):
    assert corpus_pipeline.run(spark, f"{data_root}/odd").count() > 500
    assert corpus_pipeline.run(spark, f"{data_root}/sf0.001").count() > 100


def test_languages_are_filled_in_and_unclear_texts_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    lang = {r.doc_id: r.lang for r in docs.collect()}
    unlabelled = docs.withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    noise = spark.createDataFrame([(-1, "xkq zzvw qpfj wxyz kkjh qqqz vbnm " * 9, None), (-2, "12 :-)", None)], docs.schema)  # made up for this test
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, unlabelled.union(noise), "").collect()}
    assert not {-1, -2} & got.keys() and len(got) > 0.99 * len(lang)
    assert sum(got[i] == lang[i] for i in got) > 0.99 * len(got) and None not in got.values()
    nothing = noise.union(docs.limit(5)).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, nothing, "").where("lang IS NULL").count() == 6
