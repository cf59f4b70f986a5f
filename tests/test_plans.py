"""Plan shape of every job: no Python evaluation, no Cartesian or nested-loop joins,
and no window without a partition key except the final ranking of a top-k list."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from govlens.plans import audit, documents, learning, policy, risk, sharing_access

JOBS = {
    module.__name__.rsplit(".", 1)[-1] + "." + name: getattr(module, name)
    for module in (audit, risk, policy, sharing_access, documents)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name))
    and getattr(getattr(module, name), "__module__", "") == module.__name__
    and name not in {"upsert_site_labels"}
}
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")
TOP_K = {"risk.top_exposed_sites"}


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def global_windows(plan: str) -> int:
    """Window nodes without a partition key: their arguments hold two lists, not three."""
    lines = plan.splitlines()
    count = 0
    for i, line in enumerate(lines):
        if line.endswith(") Window"):
            args = next(x for x in lines[i + 1:] if x.startswith("Arguments:"))
            count += args.count("], [") < 2
    return count


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, sf_small, name):
    plan = _plan(JOBS[name](spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans {node}"
    if name not in TOP_K:
        assert global_windows(plan) == 0, f"{name} has a window without a partition key"


def test_top_k_ranking_is_the_only_global_window(spark, sf_small):
    assert global_windows(_plan(risk.top_exposed_sites(spark, sf_small))) == 1


def test_classifier_plan_has_no_python(spark, sf_small):
    plan = _plan(learning.site_label_classifier(spark, sf_small))
    for node in FORBIDDEN:
        assert node not in plan


def test_policy_comparison_reads_the_documents_once(spark, sf_small):
    plan = _plan(policy.policy_label_comparison(spark, sf_small))
    assert sum("Location" in line and "doc_texts" in line for line in plan.splitlines()) == 1
