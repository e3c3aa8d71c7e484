"""Plan shape: no Python evaluation, no cartesian or nested-loop joins between
tables, and Parquet scans that read only the columns a job needs."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from covermart import jobs
from tests.conftest import data_dir

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]
READ_ONLY_JOBS = [
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == "covermart.jobs"
    and not name.startswith("_")
    and not name.startswith(("stream_", "load_raw", "warehouse", "resume", "incremental", "claim_denial"))
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_python_or_cartesian_join(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in text, f"{name}: {word}"


def test_scans_are_pruned_and_filtered(spark):
    text = plan_text(jobs.loss_ratio_by_policy_type(spark, data_dir("sf0.001")))
    assert "raw_transactions" not in text and "raw_customers" not in text
    assert "ReadSchema: struct<policy_id:bigint,claim_status:string,settlement_amount:string>" in text
    assert "PushedFilters: [IsNotNull(policy_id)]" in text
    text = plan_text(jobs.metric_active_policies(spark, data_dir("sf0.001")))
    assert "raw_claims" not in text and "raw_transactions" not in text
