"""Rules that map model outputs to an anomaly level, an alert level and a recommended action."""

from __future__ import annotations

# Decision matrix thresholds: RUL in cycles and failure probability.
CRITICAL_RUL, CRITICAL_PROBABILITY = 8, 0.7
WARNING_RUL, WARNING_PROBABILITY = 15, 0.5

ANOMALY_LEVELS = ("low", "medium", "high")

# Recommended maintenance action for each alert level.
ACTIONS = {
    "NORMAL": "Continue standard monitoring schedule.",
    "WARNING": "Plan maintenance within next 7 days. Monitor closely.",
    "CRITICAL": "Schedule emergency maintenance within 24 hours.",
}
ALERT_LEVELS = tuple(ACTIONS)


def anomaly_level(score: str, warning_threshold: str, critical_threshold: str) -> str:
    """Classify an anomaly score as low, medium or high. Thresholds are inclusive."""
    return (
        f"CASE WHEN {score} >= {critical_threshold} THEN 'high' "
        f"WHEN {score} >= {warning_threshold} THEN 'medium' ELSE 'low' END"
    )


def failure_expected(probability: str) -> str:
    return f"({probability} > {WARNING_PROBABILITY}D)"


def alert_level(predicted_rul: str, probability: str, anomaly: str) -> str:
    """Derive the alert level from the decision matrix. Thresholds are exclusive."""
    return f"""CASE
        WHEN {probability} > {CRITICAL_PROBABILITY}D
            AND ({predicted_rul} < {CRITICAL_RUL} OR {anomaly} = 'high') THEN 'CRITICAL'
        WHEN {failure_expected(probability)} AND {predicted_rul} < {WARNING_RUL}
            OR {anomaly} <> 'low' THEN 'WARNING'
        ELSE 'NORMAL' END"""


def recommended_action(level: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN '{action}'" for name, action in ACTIONS.items()
    )
    return f"CASE {level} {cases} END"
