import corpus_pipeline


def test_each_stage_keeps_clean_documents_and_removes_its_own(spark, tmp_dir, prose):
    good = {n: prose(n, 80).capitalize() + "." for n in range(40)}
    poor = {100 + n: prose(50 + n, 80).replace(" ", "$$ ") for n in range(40)}
    passage = prose(999, 30)
    texts = good | poor | {200: good[1], 201: good[2] + " more", 202: good[3] + " " + passage}
    docs = spark.createDataFrame([(n, t, "en", "a", len(t)) for n, t in texts.items()], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(n, int(n < 100), 0) for n in good | poor if n % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")

    step = lambda n, found: corpus_pipeline.STAGES[n][1](spark, found, tmp_dir)
    ids = lambda found: {r.doc_id for r in found.collect()}
    after = step(0, docs)
    assert ids(after) == set(good) | {200, 201, 202}
    after = step(1, after)
    assert ids(after) == set(good) | {201, 202}
    after = step(2, after)
    assert set(good) <= ids(after)
    after = step(3, after)
    assert set(good) <= ids(after) and 202 not in ids(after)
    assert after.columns == docs.columns

    packed = corpus_pipeline.run(spark, tmp_dir)
    assert ids(packed) == ids(after)
