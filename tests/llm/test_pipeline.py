"""The stages in order, over small made-up documents."""

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch):
    own = lambda i, n=60: " ".join(f"w{i}x{j}" for j in range(n))
    passage = " ".join(f"shared{j}" for j in range(30))
    question = " ".join(f"item{j}" for j in range(12))
    texts = {i: own(i) for i in range(40)}
    texts |= {50: own(50) + "\n" + passage, 51: passage + "\n" + own(51), 52: own(52) + " " + question + " " + own(53), 60: None, 61: "", 62: own(1, 59)}
    texts |= {i: own(i) + " vilebad worseword" for i in range(70, 90)}
    rows = [(i, t, "en", None if i % 7 == 0 else "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 70)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, results = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        results[name] = docs
        assert name == "packing" or docs.columns == columns
    kept = lambda name: {r.doc_id: r.text for r in results[name].collect()}
    assert set(kept("toxicity")) == {i for i in texts if i < 70}
    assert kept("line_dedup")[51] == own(51) and kept("line_dedup")[50] == texts[50]
    assert {60, 61} & set(kept("near_dedup")) == {60}
    clean = kept("decontamination")
    assert question not in clean[52] and own(52) in clean[52] and clean[3] == own(3)
    assert {p.doc_id for r in docs.collect() for p in r.pieces} == set(clean)


def test_rows_without_a_doc_id_outlive_near_copies(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "a b c d"), (None, "e f g h"), (None, "i j k l")], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == ["a b c d", "e f g h", "i j k l"]
