"""Moderation and retention policy: every label, weight, tier and threshold in one frozen object.

Operators read their constants from a ``Policy`` so a team can backtest or change a rule without
touching operator code.  The defaults are the clinic group's current policy.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping


def _frozen(d: dict) -> Mapping:
    return MappingProxyType(dict(d))


@dataclass(frozen=True)
class Policy:
    # The seven review topics, in the order used to resolve a reply naming several of them.
    labels: tuple[str, ...] = (
        "Positive", "Treatment", "Communication", "Waiting Time", "Pricing", "Staff", "Neutral",
    )
    # Topics that count as complaints.
    complaint_labels: tuple[str, ...] = (
        "Treatment", "Communication", "Staff", "Waiting Time", "Pricing",
    )
    # Risk weight of each topic; any other label weighs 0.
    weights: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Treatment": 5, "Communication": 4, "Staff": 3, "Waiting Time": 2, "Pricing": 2,
        "Neutral": 1, "Positive": 0,
    }))
    # Risk level of each topic; any other label has no level.
    risk_levels: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "Treatment": "High Risk", "Communication": "Needs Review", "Staff": "Needs Review",
        "Waiting Time": "Needs Review", "Pricing": "Needs Review",
        "Positive": "Safe", "Neutral": "Safe",
    }))
    # Severities from worst to mildest with their queue order, priority, tier and SLA hours.
    severities: tuple[str, ...] = ("Critical", "High", "Medium", "Low", "Safe")
    severity_order: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Critical": 1, "High": 2, "Medium": 3, "Low": 4, "Safe": 5,
    }))
    priorities: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "Critical": "P1", "High": "P2", "Medium": "P3", "Low": "P4", "Safe": "P5",
    }))
    tiers: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Critical": 1, "High": 2, "Medium": 3, "Low": 3, "Safe": 0,
    }))
    sla_hours: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Critical": 4, "High": 24,
    }))
    # Analyst handling time per case, in minutes.
    handling_minutes: Mapping[str, int] = field(default_factory=lambda: _frozen({
        "Critical": 25, "High": 15, "Medium": 8, "Low": 4, "Safe": 0,
    }))
    # Scoring multipliers: recent reviews and reviewers who repeatedly rate low.
    recent_days: int = 90
    recent_multiplier: float = 1.5
    repeat_multiplier: float = 1.2
    repeat_min_reviews: int = 2
    repeat_max_mean: float = 3.0
    # Working hours of one analyst per week (7.5 h x 5 days).
    analyst_week_hours: float = 37.5
    # Treatments with long, multi-visit care plans.
    high_complexity: tuple[str, ...] = (
        "Root Canal", "Implant", "Metal Braces Treatment", "Aligner", "Gum Treatment",
        "Fixed Bridge", "Partial Denture", "Complete Denture", "Deep Scaling and Root Planing",
        "Crown/Cap",
    )
    # The 18 canonical treatment names.
    known_treatments: tuple[str, ...] = (
        "Root Canal", "Implant", "Scaling", "Filling", "Crown/Cap", "Tooth Extraction",
        "Teeth Whitening", "Metal Braces Treatment", "Aligner", "Fixed Bridge", "Partial Denture",
        "Complete Denture", "Deep Scaling and Root Planing", "Gum Treatment", "Consultation",
        "Teeth Cleaning", "Scaling and Polishing", "Pediatric Dental",
    )
    # Raw treatment spellings and their canonical names (exact, case-sensitive).
    treatment_aliases: Mapping[str, str] = field(default_factory=lambda: _frozen({
        "root Canal": "Root Canal",
        "Aligners": "Aligner",
        "Braces": "Metal Braces Treatment",
        "Ceramic Braces Treatment": "Metal Braces Treatment",
        "Deep Cleaning": "Deep Scaling and Root Planing",
        "Gum Surgery": "Gum Treatment",
        "Scaling and Filling": "Scaling",
        "Wisdom Tooth Extraction": "Tooth Extraction",
    }))
    # Labels the language model handles weakly; their predictions go to a person.
    weak_labels: tuple[str, ...] = ("Staff", "Neutral")
    human_review_labels: tuple[str, ...] = ("Communication", "Staff", "Neutral")

    def severity_rank(self) -> list[tuple[str, int]]:
        return sorted(self.severity_order.items(), key=lambda kv: kv[1])


DEFAULT_POLICY = Policy()
