"""A direct, sequential model of the incident lifecycle used as a test oracle.

It walks each patient's readings in (ingest_time, seq) order and applies the
rules one reading at a time, the way a single-threaded monitor would.
"""

from __future__ import annotations

from collections import defaultdict

RULES = ("VITALS_OXYGEN_LOW", "GEOFENCE_EXIT_GATE", "FALL_DETECTED")
RANK = {"ELEVATED_RISK": 2, "HIGH_RISK": 3, "CRITICAL": 3, "SEVERE_CRITICAL": 4}


def rule_state(r, oxygen_below=90):
    """(active, severity) per rule for one reading dict."""
    movement = (r["movement_status"] or "").lower()
    zone = (r["location_zone"] or "").lower()
    rec = movement == "recovered"
    ox = r["oxygen_level"] < oxygen_below
    ox_sev = "SEVERE_CRITICAL" if r["oxygen_level"] < 85 else ("CRITICAL" if ox else None)
    geo = zone == "exit gate"
    geo_sev = ("HIGH_RISK" if r["dementia_flag"] else "ELEVATED_RISK") if geo else None
    fall = movement == "fall detected"
    return rec, [(ox and not rec, ox_sev), (geo and not rec, geo_sev), (fall and not rec, "CRITICAL" if fall else None)]


def lifecycle(readings, heartbeat_seconds=60, oxygen_below=90):
    """Events as tuples (seq, patient_id, rule, type, severity, opening_seq, active_count)."""
    by_patient = defaultdict(list)
    for r in readings:
        by_patient[r["patient_id"]].append(r)
    hb_us = max(heartbeat_seconds, 1) * 1_000_000
    events = []
    for pid, rows in by_patient.items():
        rows.sort(key=lambda r: (r["t_us"], r["seq"]))
        state = [None, None, None]  # per rule: dict(opening_seq, highest, last_hb)
        for r in rows:
            rec, rules = rule_state(r, oxygen_below)
            for i, (active, sev) in enumerate(rules):
                inc = state[i]
                if inc is None and active:
                    state[i] = {"opening_seq": r["seq"], "highest": RANK[sev], "sev": sev, "last_hb": r["t_us"]}
                    events.append((r["seq"], pid, RULES[i], "INCIDENT_OPEN", sev, r["seq"], sum(s is not None for s in state)))
                elif inc is not None and active:
                    if RANK[sev] > inc["highest"]:
                        inc["highest"], inc["sev"] = RANK[sev], sev
                        events.append((r["seq"], pid, RULES[i], "INCIDENT_ESCALATED", sev, inc["opening_seq"], sum(s is not None for s in state)))
                    if r["t_us"] - inc["last_hb"] >= hb_us:
                        inc["last_hb"] = r["t_us"]
                        events.append((r["seq"], pid, RULES[i], "INCIDENT_HEARTBEAT", inc["sev"], inc["opening_seq"], sum(s is not None for s in state)))
                elif inc is not None and not active:
                    state[i] = None
                    events.append((r["seq"], pid, RULES[i], "INCIDENT_RESOLVED", "NORMAL", inc["opening_seq"], sum(s is not None for s in state)))
    return events
