"""The corpus pipeline on small tables that the test makes up, odd rows included."""

import corpus_pipeline
from panelforge.llm.mixing import mix_sources

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _row string, _Quality string"


def _tables(spark, folder, prose):
    good = [(i, prose(i, 120)) for i in range(60)]
    bad = [(100 + i, "buy | now $$$ " * 40) for i in range(60)]
    item = prose(999, 50)
    special = [
        (200, prose(1, 120)), (201, prose(2, 120) + " end"), (3, prose(3, 120)), (202, f"{prose(500, 40)} {item} {prose(501, 40)}"),
        (203, None), (204, ""), (None, prose(502, 120)),
    ]
    docs = [(i, t, "en", "abc"[(i or 0) % 3], len(t or ""), "s", None) for i, t in good + bad + special]
    frames = {
        "documents": spark.createDataFrame(docs, DOCS),
        "labels": spark.createDataFrame([(i, int(i < 100), 0) for i, _ in good + bad], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_drops_what_it_is_for(spark, tmp_path, prose):
    docs = _tables(spark, tmp_path, prose)
    ids = lambda frame: sorted(r.doc_id for r in frame.select("doc_id").collect() if r.doc_id is not None)
    good = corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path))
    assert good.columns == docs.columns and {r["_row"] for r in good.collect()} == {"s"}
    assert set(range(60)) <= set(ids(good)) and not set(range(100, 160)) & set(ids(good))

    unique = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert unique.columns == docs.columns
    # 200 and 201 copy documents 1 and 2, row 3 is there twice, and 100 stands for all its copies.
    assert ids(unique) == [*range(60), 100, 202, 203, 204] and unique.where("doc_id IS NULL").count() == 1

    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns
    assert 202 not in ids(clean) and clean.count() == docs.count() - 1

    mixed = corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path))
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(docs))


def test_all_stages_run_with_and_without_rows(spark, tmp_path, prose):
    docs = _tables(spark, tmp_path, prose)
    placed = corpus_pipeline.run(spark, str(tmp_path))
    rows = placed.select("doc_id", "shard", "slot").collect()
    assert rows and {r.shard for r in rows} <= set(range(16)) and not {r.doc_id for r in rows} & {*range(100, 160), 200, 201, 202}
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, str(tmp_path)).select(docs.columns)
        assert empty.count() == 0


def test_rows_without_id_are_filtered_and_mixed_like_others(spark, tmp_path, prose):
    item = prose(999, 50)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    copied, leak = prose(1, 120), f"{prose(2, 40)} {item} {prose(3, 40)}"
    rows = [(None, copied, "a"), (None, copied + " end", "a"), (None, leak, "a"), (7, prose(4, 120), "a"), (7, prose(5, 120), "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    unique = [r.text for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert len(unique) == 4 and len({copied, copied + " end"} & set(unique)) == 1
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t, _ in rows if t != leak)

    # By weight, source a is taken up to three times and source c less than once.
    sizes = {"a": 10, "b": 40, "c": 40}
    docs = spark.createDataFrame([(None, prose(i, 20), s) for s, n in sizes.items() for i in range(n)], docs.schema)
    taken = {r.source: r["count"] for r in corpus_pipeline.mix_to_weights(spark, docs, str(tmp_path)).groupBy("source").count().collect()}
    want = {r.source: r.n for r in mix_sources(docs).groupBy("source").agg({"copies": "sum"}).toDF("source", "n").collect()}
    assert taken == want and taken["a"] == 30 and taken["c"] < 40
