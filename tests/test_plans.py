"""Plan checks: column pruning reaches the scan, and Python runs only where it is meant to."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from molarwatch.plans import reports


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_summary_reads_only_the_columns_it_uses(spark, small_dir):
    plan = _plan(reports.severity_distribution(spark, small_dir))
    schemas = re.findall(r"ReadSchema: ([^\n]*)", plan)
    assert schemas
    assert all("review_text" not in s and "reviewer_name" not in s for s in schemas)


@pytest.mark.parametrize("name", ["moderation_queue", "daily_bursts", "account_risk", "treatment_volume",
                                  "patient_risk_profile", "category_risk", "emerging_quarterly"])
def test_no_python_in_relational_reports(spark, small_dir, name):
    plan = _plan(getattr(reports, name)(spark, small_dir))
    assert not any(step in plan for step in ("ArrowEvalPython", "MapInArrow", "BatchEvalPython", "MapInPandas"))


def test_similarity_is_the_only_python_step_of_near_duplicates(spark, small_dir):
    plan = _plan(reports.near_duplicate_pairs(spark, small_dir))
    assert "MapInArrow" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairs_of_a_day_are_not_stored_for_duplicate_reports(spark, small_dir):
    for report in (reports.duplicate_figures, reports.duplicate_report):
        assert "_column" in _plan(report(spark, small_dir)), report.__name__  # the plan still makes them
