"""Which rows each stage of the document pipeline keeps; all texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
QUESTION = "on the first day the baker sold 12 small loaves and 30 rolls to the school near the old stone bridge in town"


def prose(seed, n=120):
    pick = random.Random(seed)
    common = ["the", "of", "and", "to", "in", "is", "that", "it"]
    return " ".join(pick.choice(common) if pick.random() < 0.45 else "".join(pick.choice(["ra", "ve", "lin", "to", "sen", "mor"]) for _ in range(3)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def kept(stage, spark, docs, folder=""):
    out = stage(spark, docs, str(folder))
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


@pytest.fixture(scope="module")
def good(spark):
    return [(i, prose(i)) for i in range(20)]


def test_quality_decides_by_row(spark, good):
    bad = [(3, "short"), (None, "short"), (None, None), (5, "")]
    odd = [(None, prose(50)), (2, good[2][1])]
    assert kept(corpus_pipeline.keep_good, spark, table(spark, good + bad + odd)) == sorted(good + odd, key=repr)


def test_one_row_of_each_group_stays(spark, good):
    again = [good[4], good[4], (30, good[4][1]), (None, good[4][1]), (1, prose(60)), (None, prose(61)), (None, prose(61)), (40, None), (41, ""), (40, None)]
    expected = good + [(1, prose(60)), (None, prose(61)), (40, None)]
    assert kept(corpus_pipeline.keep_first_copies, spark, table(spark, good + again)) == sorted(expected, key=repr)


def test_leaks_go_by_row(spark, good, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    leaks = [(3, prose(70) + " " + QUESTION), (None, QUESTION + " " + prose(71))]
    odd = [(None, None), (None, prose(72)), (6, "")]
    assert kept(corpus_pipeline.keep_uncontaminated, spark, table(spark, good + leaks + odd), tmp_path) == sorted(good + odd, key=repr)


def test_later_stages_keep_every_row(spark, good):
    docs = table(spark, good + [good[1], (None, None), (7, ""), (8, "write to bob.x7@mail4.example.com")])
    safe = corpus_pipeline.replace_personal_data(spark, docs, "")
    assert safe.columns == docs.columns and safe.count() == 24
    changed = {r.text for r in safe.collect()} - {r.text for r in docs.collect()}
    assert len(changed) == 1 and "bob.x7" not in changed.pop()
    assert corpus_pipeline.encode(spark, docs, "").where("n_tokens = 0").count() == 2


def test_whole_pipeline_and_empty_table(spark, good, tmp_path):
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = good + [good[0], (90, "short"), (91, prose(80) + " " + QUESTION), (92, good[3][1])]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(20))
    none = table(spark, good).limit(0)
    assert [stage(spark, none, str(tmp_path)).count() for _, stage in corpus_pipeline.STAGES] == [0] * 5
