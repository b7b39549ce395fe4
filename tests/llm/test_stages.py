"""Every stage of the corpus pipeline by itself: odd rows, and columns whose names could clash. All texts are made up."""

import os
import random

import pytest

from corpus_pipeline import STAGES

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_key string, `source url` string, `a.b` int, `part` struct<`x.y`:int>"
WORDS = [f"{a}{b}{c}" for a in "bdfglmnrst" for b in ("ara", "elo", "imi", "onu") for c in "lnrst"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of labels for documents 0 to 59, of which those below 20 are toxic and those from 40 on bad."""
    root = str(tmp_path_factory.mktemp("labels"))
    labels = [(i, int(i < 40), int(i < 20)) for i in range(60)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    return root


def documents():
    made = random.Random(6)
    prose = lambda: "\n".join(" ".join(made.choices(WORDS, k=9)) + "." for _ in range(12))
    texts = {i: prose() + (" you filthy zorgwit scum" if i < 20 else "") if i < 40 else "\n".join(["BUY NOW!!! $$$ 99 >>>"] * 2 + [f"CLICK {n} ### !!!" for n in range(30)]) for i in range(60)}
    return [*texts.items(), (100, None), (101, ""), (None, prose()), (30, texts[30]), (30, texts[30]), (200, texts[31])]


def extended(rows):
    return [(i, t, "en", None, len(t or ""), f"key {i}", f"url {i}", i, (i,)) for i, t in rows]


@pytest.fixture(scope="module")
def results(spark, folder):
    """What each stage makes of the same documents."""
    docs = spark.createDataFrame(extended(documents()), COLUMNS).repartition(3)
    return docs.columns, {name: stage(spark, docs, folder).collect() for name, stage in STAGES}


def test_other_columns_pass_through(results):
    columns, by_stage = results
    for name, rows in by_stage.items():
        if name != "packing":
            assert rows and all(r.__fields__ == columns for r in rows), name
            assert all((r["row_key"], r["source url"], r["a.b"], r["part"]) == (f"key {r.doc_id}", f"url {r.doc_id}", r.doc_id, (r.doc_id,)) for r in rows), name


def ids(rows):
    return sorted((r.doc_id for r in rows), key=repr)


def test_what_each_stage_keeps(results):
    _, by_stage = results
    given = documents()
    assert ids(by_stage["toxicity"]) == sorted((i for i, t in given if i is None or i >= 20), key=repr)
    quality = ids(by_stage["quality"])
    assert not {*range(40, 60), 100, 101} & set(quality) and {*range(40), 200} <= set(quality) and quality.count(30) == 3
    near = ids(by_stage["near_copies"])
    assert near.count(30) == 1 and 200 not in near and 100 in near and 101 not in near and {*range(40)} <= set(near)
    cut = {r.doc_id: r for r in by_stage["repeated_passages"]}
    assert len(by_stage["repeated_passages"]) == len(given)
    assert not cut[200].text.strip() and cut[31].text == dict(given)[31] and all(r.n_chars == len(r.text) for r in cut.values())
    assert {r.doc_id for r in by_stage["packing"]} == {i for i, _ in given}


def test_empty_tables(spark, folder):
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in STAGES:
        assert stage(spark, docs, folder).collect() == [], name
