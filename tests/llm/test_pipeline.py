"""The corpus pipeline stage by stage on a sample folder."""

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    columns, held = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = spark.createDataFrame(stage(spark, docs, sample_folder).toPandas(), docs.schema)
        assert docs.columns == columns
        assert 0.5 * held < docs.count() <= held, name
        held = docs.count()


def test_run_ends_in_tokens(spark, sample_folder):
    result = corpus_pipeline.run(spark, sample_folder)
    assert {"doc_id", "token_ids"} <= set(result.columns) and result.where("not round_trip").count() == 0


def test_null_and_repeated_ids_pass_through_once(spark):
    """Made-up documents: two without an id, three equal rows, and one id with two texts."""
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(48))
    rows = [(None, text(1)), (None, text(2)), (3, text(3)), (3, text(3)), (3, text(3)), (4, text(4)), (4, text(5))]
    docs = spark.createDataFrame([(k, t, "en", "x") for k, t in rows], "doc_id long, text string, lang string, source string")
    found = lambda table: sorted((r.text for r in table.collect()))
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found(single) == [text(k) for k in range(1, 6)]
    mixed = found(corpus_pipeline.mix_to_weights(spark, docs, ""))
    assert 10 <= len(mixed) <= 11 and {text(1), text(2)} <= set(mixed)


def test_texts_of_one_id_are_judged_apart(spark):
    """Made-up documents: id 2 has a copy of another text and one of its own; a column clashes with a common name."""
    text = lambda k: " ".join(f"w{k}x{j}" for j in range(48))
    rows = [(1, text(1), 0), (2, text(1), 0), (2, text(2), 0), (3, "", 0), (3, None, 0)]
    docs = spark.createDataFrame([(k, t, "en", "x", n) for k, t, n in rows], "doc_id long, text string, lang string, source string, row_number int")
    single = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert single.columns == docs.columns
    assert sorted(str(r.text) for r in single.collect()) == ["", "None", text(1), text(2)]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "").collect() == []
    assert corpus_pipeline.mix_to_weights(spark, docs.where("false"), "").collect() == []
