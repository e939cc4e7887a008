"""Alert vocabularies: rule names, severities and their ranks, channels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule names as they appear in alert payloads.
OXYGEN = "VITALS_OXYGEN_LOW"
GEOFENCE = "GEOFENCE_EXIT_GATE"
FALL = "FALL_DETECTED"
RECOVERED = "PATIENT_RECOVERED"
TREND = "HEART_RATE_TREND_10S"
INCIDENT_RULES = (OXYGEN, GEOFENCE, FALL)

# Incident lifecycle event types.
OPEN = "INCIDENT_OPEN"
ESCALATED = "INCIDENT_ESCALATED"
HEARTBEAT = "INCIDENT_HEARTBEAT"
RESOLVED = "INCIDENT_RESOLVED"

# Priorities pick the nurse channel.
URGENT = "URGENT"
WARNING = "WARNING"

# Default channel names.
URGENT_CHANNEL = "nurse-urgent-alerts"
WARNING_CHANNEL = "nurse-warnings"
ARCHIVE_CHANNEL = "alert-archive"

# Severity ranks: null 0; NORMAL or unrecognised 1; ELEVATED_RISK, WARNING,
# TREND_ALERT 2; HIGH_RISK, CRITICAL 3; SEVERE_CRITICAL 4.
SEVERITY_RANKS = {
    "ELEVATED_RISK": 2, "WARNING": 2, "TREND_ALERT": 2,
    "HIGH_RISK": 3, "CRITICAL": 3,
    "SEVERE_CRITICAL": 4,
}


def severity_rank(severity: Column) -> Column:
    expr = F.when(severity.isNull(), F.lit(0))
    for name, rank in SEVERITY_RANKS.items():
        expr = expr.when(severity == name, F.lit(rank))
    return expr.otherwise(F.lit(1))



def is_critical_status(status: Column) -> Column:
    """Board notion of critical: the upper-cased status mentions CRITICAL or URGENT."""
    up = F.upper(status)
    return F.coalesce(up.contains("CRITICAL") | up.contains("URGENT"), F.lit(False))
