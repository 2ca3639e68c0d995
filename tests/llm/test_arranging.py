"""Sharding, mixing and quality on small rows, and the whole pipeline."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerhouse.llm import mixing, ordering, quality, sharding
from ledgerhouse.llm.tables import drop_saved, read_corpus, saved, saved_folders


@pytest.mark.parametrize("size", [1, 2, 7, 1000, 10_007])
def test_permutation_hits_every_place_once(spark, size):
    places = spark.range(size).select(ordering.permuted(F.col("id"), size, "k").alias("p"))
    assert places.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first() == (size, 0, size - 1)


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame([(i // 2 if i else None, "t", 9) for i in range(101)], "doc_id long, text string, slot int")
    rows = sharding.shard_rows(docs).collect()
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) in (12, 13)
    assert sharding.shard_rows(docs.limit(0)).count() == 0
    again = sharding.shard_rows(docs.repartition(7)).select("doc_id", "shard", "slot")
    assert sorted(map(str, again.collect())) == sorted(str(r) for r in again.sparkSession.createDataFrame(rows).select("doc_id", "shard", "slot").collect())


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (i % 40), [None, "a", "b", "c", "d"][min(4, i % 11)], "kept") for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, None, "empty", "kept")], "doc_id long, text string, source string, _x string")
    taken = mixing.with_copies(mixing.counted(docs)).groupBy("source", "_source_size", "_target")
    sums = taken.agg(F.sum(F.col("_copies") * F.col("_size")).alias("taken"), F.max("_copies").alias("most")).collect()
    total = sum(r["_source_size"] for r in sums)
    assert sum(r["_target"] for r in sums) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r["_target"]) <= 80 and r.most <= 2 and r["_target"] <= 2 * r["_source_size"] for r in sums)
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.mixed(docs.limit(0)).count() == 0


def test_mix_gives_long_and_short_texts_in_turn(spark):
    docs = spark.createDataFrame([(i, "w " * (500 if i % 10 == 0 else 5), "a") for i in range(3000)], "doc_id long, text string, source string")
    tasks = mixing.mixed(docs).select(F.length("text")).rdd.glom().collect()
    for lengths in ([r[0] for r in task] for task in tasks):
        half = len(lengths) // 2
        assert sum(lengths[:half]) > 0.5 * sum(lengths[half:])


def test_quality_on_labelled_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = read_corpus(spark, folder, "documents")
    held_out = quality.scored(docs, quality.fit(docs)).join(read_corpus(spark, folder, "labels"), "doc_id")
    rates = {r.quality: r.share for r in held_out.groupBy("quality").agg(F.avg((F.col("_quality") >= 0.5).cast("int")).alias("share")).collect()}
    assert rates[1] >= 0.99 and rates[0] <= 0.1


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (None, "word " * 50)], "doc_id long, text string")
    assert [r["_quality"] for r in quality.scored(docs, quality.fit(docs)).collect()][:3] == [0, 0, 0]
    assert quality.good_documents(docs.limit(0)).count() == 0


@pytest.fixture()
def corpus(spark, scratch_dir):
    """Writes rows (doc_id, text, source) and benchmark passages as the tables the pipeline reads."""

    def write(rows, passages):
        spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch_dir}/documents.parquet")
        items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
        items.write.parquet(f"{scratch_dir}/benchmark.parquet")
        return scratch_dir

    return write


def test_pipeline_passes_on_whole_documents(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents")
    out = corpus_pipeline.run(spark, small_dir)
    assert out.columns == [*docs.columns, "shard", "slot"]
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = out.collect()
    assert len(rows) > len(texts) / 2 and all(texts[r.doc_id] == r.text for r in rows)


def test_pipeline_drops_copies_and_benchmark_passages(spark, small_dir, corpus):
    good = read_corpus(spark, small_dir, "labels").where("quality = 1")
    texts = read_corpus(spark, small_dir, "documents").join(good, "doc_id").where("length(text) > 2000").orderBy("doc_id")
    one, two, three = (r.text for r in texts.limit(3).collect())
    passage = " ".join(three.split()[40:60])
    folder = corpus([(1, one, "a"), (2, one + " end", "b"), (3, two, "a"), (4, three, None), (5, None, "a"), (6, "", "b")], [passage, None])
    with saved_folders() as written:
        kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept <= {1, 3} and kept
    assert written  # the last stage's own tables


def test_pipeline_of_no_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([], [])).count() == 0


def test_deleted_tables_are_those_written_in_the_block(spark):
    before = saved(spark.range(3), "kept")
    with saved_folders() as written:
        saved(spark.range(4), "dropped")
    drop_saved(spark, written)
    assert len(written) == 1 and not os.path.exists(written[0].removeprefix("file:"))
    assert before.count() == 3
