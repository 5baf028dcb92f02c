"""Physical plans: no Python workers, pruned scans, bounded broadcasts and
per-task limits before shuffles."""

from __future__ import annotations

import os
import re

import pytest

from bugsift.plans import corpus_jobs, model_jobs, stages, text_jobs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|"
                          r"PythonUDF|MapInArrow")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    text_jobs.clean_text, text_jobs.stem_tokens, text_jobs.drop_short_tokens,
    corpus_jobs.class_counts, corpus_jobs.term_document_frequency, corpus_jobs.top_terms_per_class,
    model_jobs.term_counts, model_jobs.naive_bayes_document_scores, model_jobs.naive_bayes_model,
    
])
def test_no_python_in_the_data_path(spark, data_root, job):
    plan = plan_of(job(spark, os.path.join(data_root, "sf0.001")))
    assert not PYTHON_NODES.search(plan)


def test_projection_prunes_the_scan(spark, data_root):
    df = corpus_jobs.label_summary_join(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    assert all("row_index" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(issue_key)]" in plan


def test_top_terms_limit_each_task_before_the_shuffle(spark, data_root):
    plan = plan_of(corpus_jobs.top_terms_per_class(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan


def test_vocabulary_and_model_are_the_broadcast_sides(spark, data_root):
    cf = stages.build_features(spark, os.path.join(data_root, "sf0.001"), "complete")
    plan = plan_of(model_jobs.score_test(cf, "raw", model_jobs.fit_model(cf, "raw")))
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
