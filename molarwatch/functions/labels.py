"""Policy lookups as column expressions: weight, risk level, severity, priority, tier, SLA.

All lookups match labels exactly (case and spacing matter) and are built as ``CASE WHEN`` chains
from the policy, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from molarwatch.policy import DEFAULT_POLICY, Policy


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lookup(c, mapping: Mapping, default=None) -> Column:
    """Exact lookup of ``c`` in a small mapping; ``default`` for anything else, null included."""
    key = _col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def weight(label="label", policy: Policy = DEFAULT_POLICY, default=0) -> Column:
    return lookup(label, policy.weights, default).cast("int")


def risk_level(label="label", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(label, policy.risk_levels, None).cast("string")


def severity(label="label", rating="rating", policy: Policy = DEFAULT_POLICY) -> Column:
    """Positive Safe; Neutral Low; null rating Medium; Treatment Critical at <=2, High at 3;
    other complaints High at <=2; everything else Medium."""
    lab, r = _col(label), _col(rating)
    others = [x for x in policy.complaint_labels if x != "Treatment"]
    return (
        F.when(lab == "Positive", "Safe")
        .when(lab == "Neutral", "Low")
        .when(r.isNull(), "Medium")
        .when((lab == "Treatment") & (r <= 2), "Critical")
        .when((lab == "Treatment") & (r == 3), "High")
        .when(lab.isin(*others) & (r <= 2), "High")
        .otherwise("Medium")
    )


def severity_order(sev="severity", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(sev, policy.severity_order, None).cast("int")


def priority(sev="severity", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(sev, policy.priorities, None).cast("string")


def tier(sev="severity", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(sev, policy.tiers, None).cast("int")


def sla_hours(sev="severity", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(sev, policy.sla_hours, None).cast("int")


def handling_minutes(sev="severity", policy: Policy = DEFAULT_POLICY) -> Column:
    return lookup(sev, policy.handling_minutes, 0).cast("int")


def is_complaint(label="label", policy: Policy = DEFAULT_POLICY) -> Column:
    return F.coalesce(_col(label).isin(*policy.complaint_labels), F.lit(False))


def is_known_label(label="label", policy: Policy = DEFAULT_POLICY) -> Column:
    return F.coalesce(_col(label).isin(*policy.labels), F.lit(False))


def is_high_complexity(treatment="primary_treatment", policy: Policy = DEFAULT_POLICY) -> Column:
    return F.coalesce(_col(treatment).isin(*policy.high_complexity), F.lit(False))
