import pytest

import corpus_pipeline
from tests.llm.texts import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents: good ones, shouted junk, near copies, a benchmark
    passage, empty texts and a repeated row."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    passage = " ".join(words(900, 14))
    texts = {i: " ".join(words(i, 150)) for i in range(80)}
    texts |= {100 + i: " ".join(w.upper() + "!!" for w in words(i, 12) * 6) for i in range(40)}
    texts |= {200: texts[1] + " more", 201: " ".join([*words(901, 60), passage, *words(902, 60)]), 202: None, 203: ""}
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), "mine", "too") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5]], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 100)) for i in texts if i % 2 == 0 and i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    good = corpus_pipeline.keep_good(spark, docs, tables)
    assert good.columns == docs.columns and ids(good) - {202, 203} == {*range(80), 200, 201}
    single = corpus_pipeline.keep_one_of_each_group(spark, docs, tables)
    assert single.columns == docs.columns and ids(single) == ids(docs) - {200}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables)
    assert clean.columns == docs.columns and ids(clean) == ids(docs) - {201}
    assert {(r.score, r["items"]) for r in clean.collect()} == {("mine", "too")}


def test_whole_run(spark, tables):
    out = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in out} <= {*range(80)} and len({r.doc_id for r in out}) > 60
    assert {r.score for r in out} == {"mine"} and len({(r.shard, r.slot) for r in out}) == len(out)
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, spark.createDataFrame([], COLUMNS + (", turn long" if name == "sharding" else "")), tables)
        assert empty.count() == 0
