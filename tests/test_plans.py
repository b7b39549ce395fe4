"""Plan shape: no Python in the transforms, no Cartesian products, filters reach the scans."""

import os

import pytest

from docfold.plans import changes, documents, index, quality

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize(
    "job",
    [documents.film_documents, documents.fold_wide_rows, changes.sync_delta, changes.affected_films,
     index.index_drift, quality.dangling_links],
    ids=lambda j: j.__name__,
)
def test_no_python_and_no_cartesian(spark, root, job):
    text = plan_text(job(spark, root))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_change_filter_is_pushed(spark, root):
    text = plan_text(changes.changed_films(spark, root))
    assert "PushedFilters: [IsNotNull(modified), GreaterThan(modified," in text


def test_role_filter_and_pruning_reach_the_scan(spark, root):
    text = plan_text(documents.film_documents(spark, root))
    assert "In(role, [actor,director,writer])" in text
    assert "ReadSchema: struct<film_work_id:string,person_id:string,role:string>" in text


def test_fold_of_wide_rows_pre_aggregates_before_its_one_shuffle(spark, root):
    text = plan_text(documents.fold_wide_rows(spark, root))
    wide_text = plan_text(documents.film_wide_rows(spark, root))
    assert "partial_collect_set" in text
    assert text.count("Exchange hashpartitioning") <= wide_text.count("Exchange hashpartitioning") + 1
