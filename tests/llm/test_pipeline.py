"""The stages from raw documents to token ids, on a small made-up corpus.

Names, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import hashlib

import pytest

import corpus_pipeline
from brewledger.llm import personal_data

ITEM = "which river flows through the old town and then past the new harbour before it meets the sea"
GOOD = "The committee met on {0} and agreed that the {0} harbour needs a longer wall before the winter storms arrive again."
CLASHING = "_score int, score int, _text_key int, text_key int, _spans int, spans int, text_key_of_row int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("corpus"))
    days = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday", "Easter", "Sundays", "Mondays"]
    texts = {i: " ".join(GOOD.format(d) for d in days[i % 10:] + days[:i % 7]) + f" Note {i * 7919}." for i in range(40)}
    texts |= {100 + i: f"$$$ @@ !!! {i} ### %% ^^ {i} <<>> $$$ !!!" for i in range(40)}
    texts |= {200: texts[3], 201: texts[4] + " " + ITEM, 202: texts[5] + " Write to jo.doe@example.org today.", 203: None, 204: ""}
    rows = [(i, t, 1, 2, 3, 4, 5, 6, 7) for i, t in texts.items()]
    spark.createDataFrame(rows, f"doc_id bigint, text string, {CLASHING}").write.parquet(f"{out}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in texts if i < 200], "doc_id bigint, quality int").write.parquet(f"{out}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(f"{out}/benchmark.parquet")
    return out


def test_each_stage_keeps_columns_and_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == before.columns, name
        ids[name] = {r.doc_id: r for r in docs.collect()}
    assert not any(100 <= i < 140 for i in ids["quality"]) and {3, 200, 201, 202} <= set(ids["quality"])
    assert len({3, 200} & set(ids["near_duplicates"])) <= 1 < len(ids["near_duplicates"])
    assert 201 not in ids["benchmark_items"]
    assert all("jo.doe" not in (r.text or "") and (r.spans, r.text_key) == (6, 4) for r in ids["personal_data"].values())
    name, stage = corpus_pipeline.STAGES[-1]
    tokens = stage(spark, docs, folder).collect()
    texts = {r.doc_id: r.text or "" for r in ids["personal_data"].values()}
    assert {r.doc_id: r.decoded_sha256 for r in tokens} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()}
    assert all(bool(r.ids) == bool(texts[r.doc_id]) for r in tokens)


def test_token_ids_need_one_python_process_a_task(spark, folder):
    tokens = corpus_pipeline.as_token_ids(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    plan = tokens._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_plain_numbers_after_a_common_word_are_no_phones(spark):
    phones = [f"Please quote ref +1 555 010 {i:04d} when you call." for i in range(6)]
    plain = [f"Please quote ref 48{i}7{i}31 when you call." for i in range(5)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(phones + plain)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in personal_data.span_lists(docs).collect()}
    assert [found[i].n_phone for i in range(11)] == [1] * 6 + [0] * 5
    assert all(found[i].spans == "" for i in range(6, 11))
