"""The corpus pipeline over a few documents: odd rows, repeated rows, clashing columns, no rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, row string, row_key string, kept boolean, component_id long"


def run_stages(spark, docs, folder):
    kept = []
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder).cache()
        kept.append(sorted((r.doc_id for r in found.collect()), key=str))
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert found.columns == docs.columns
            docs = found
    return kept


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_each_stage_keeps_what_it_should(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    story = " ".join(f"word{i} of a long tale" for i in range(400))  # made up, as are the texts below
    texts = {
        1: None, 2: "", 3: "12 34", 4: "A short note on rivers", 5: "a short NOTE on rivers", 6: story,
        7: story.replace("word200 ", "deed200 "), 8: f"Before it. {item} After it.", 9: "Something else entirely, about hills",
    }
    rows = [(i, t, "en" if i % 2 else None, "x", "y", True, 0) for i, t in texts.items()]
    rows += [rows[-1], (None, "Nobody numbered this one", None, None, None, None, None)]
    kept = run_stages(spark, spark.createDataFrame(rows, COLUMNS), folder)
    assert kept[0] == [4, 5, 6, 7, 8, 9, 9, None]
    assert kept[1] == [5, 6, 7, 8, 9, None]
    assert kept[2] == [5, 6, 8, 9, None]
    assert kept[3] == kept[4] == [5, 6, 9, None]


@pytest.mark.parametrize("column", ["lang", "doc_id"])
def test_unlabelled_documents_stay(spark, folder, column):
    rows = [(1, "A note on rivers", "en"), (2, None, "en"), (3, "12 34", "de"), (4, "Ein Satz", "de"), (5, "", "de")]  # made up
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.withColumn(column, F.lit(None).cast(docs.schema[column].dataType))
    found = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert found.columns == docs.columns and sorted(r.text for r in found.collect()) == ["A note on rivers", "Ein Satz"]


def test_one_near_copy_stays_whatever_the_ids(spark, folder):
    story = " ".join(f"word{i} of a long tale" for i in range(400))  # made up
    copies = [story.replace(f"word{i} ", "deed ") for i in (100, 200, 300)]
    for ids, kept in (([None] * 3, None), ([7, 7, 7], 7), ([None, 10, 9], 9), ([9, 9, 10], 9)):
        docs = spark.createDataFrame([*zip(ids, copies, strict=True), (7, "Another text")], "doc_id long, text string")
        found = corpus_pipeline.drop_near_duplicates(spark, docs, folder).collect()
        assert sorted((r.doc_id for r in found), key=str) == sorted([kept, 7], key=str)


def test_no_documents(spark, folder):
    assert run_stages(spark, spark.createDataFrame([], COLUMNS), folder) == [[]] * 5
