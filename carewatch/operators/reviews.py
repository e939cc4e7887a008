"""Reports for clinical and technical reviews over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.functions import json as J
from carewatch.functions import severity as S
from carewatch.functions.time import parse_iso
from carewatch.operators.heartbeats import heartbeat_rows
from carewatch.operators.incidents import BLOCK_SECONDS, HEARTBEAT_SECONDS, rule_flags
from carewatch.operators.rules import OXYGEN_SEVERE, oxygen_condition, recovered
from carewatch.operators.scan import Carry, ordered_scan
from carewatch.operators.trends import heart_rate_windows
from carewatch.session import materialize

SILENCE_SECONDS = 60
_DAY_US = 86_400_000_000

# Columns of the daily risk report: rule and highest severity of an incident.
RISKS = {
    "oxygen_critical": (S.OXYGEN, "CRITICAL"),
    "oxygen_severe": (S.OXYGEN, "SEVERE_CRITICAL"),
    "geofence_elevated": (S.GEOFENCE, "ELEVATED_RISK"),
    "geofence_high": (S.GEOFENCE, "HIGH_RISK"),
    "fall_critical": (S.FALL, "CRITICAL"),
}


def device_silences(stored_readings: DataFrame, log_end_us: int | None, silence_seconds: int = SILENCE_SECONDS) -> DataFrame:
    """Periods over ``silence_seconds`` without a reading of a patient, with the incidents left open.

    ``log_end_us`` is the latest arrival in the log, in microseconds; a silence
    that lasts until then has no ``silent_until``. The readings must come from a
    written table, as they are read twice.
    """
    rules = F.array_compact(F.array(*(F.when(F.col(f"c_{r}"), F.lit(rule))
                                      for r, rule in zip("ogf", S.INCIDENT_RULES, strict=True))))
    seen = rule_flags(stored_readings).select("patient_id", "t_us", "seq", rules.alias("open_rules"))
    reading = F.struct("t_us", "seq", "open_rules")
    block = F.floor(F.col("t_us") / F.lit(BLOCK_SECONDS * 1_000_000))
    gaps = (ordered_scan(seen, ["patient_id"], ["t_us", "seq"], block, [Carry("before", "lag", reading)], input_is_stored=True)
            .where(F.col("before").isNotNull())
            .select("patient_id", "before", F.col("t_us").alias("end_us"), F.timestamp_micros("t_us").alias("silent_until")))
    last = (seen.groupBy("patient_id").agg(F.max_by(reading, F.struct("t_us", "seq")).alias("before"))
            .select("patient_id", "before", F.lit(log_end_us).cast("long").alias("end_us"),
                    F.lit(None).cast("timestamp").alias("silent_until")))
    length = F.col("end_us") - F.col("before.t_us")
    return (gaps.unionByName(last).where(length > silence_seconds * 1_000_000)
            .select("patient_id", F.timestamp_micros("before.t_us").alias("silent_from"), "silent_until",
                    (length / 1e6).alias("silent_seconds"), F.col("before.seq").alias("last_seq"), "before.open_rules"))


def patient_risk_daily(incident_table: DataFrame, trend_alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Per patient and UTC day: minutes in open incidents by rule and highest severity, and trend alerts.

    An incident across midnight counts on each day for the part within it. One
    that is still open counts until the patient's last reading.
    """
    last_seen = readings.groupBy("patient_id").agg(F.max("ingest_time").alias("last_seen"))
    spans = incident_table.join(last_seen, "patient_id", "left").select(
        "patient_id", "rule", "highest_severity", F.unix_micros("started_at").alias("start"),
        F.unix_micros(F.coalesce("resolved_at", "last_seen", "started_at")).alias("end"))
    day_of = lambda us: F.floor(us / F.lit(_DAY_US))
    day = F.col("day_number")
    open_us = F.least("end", (day + 1) * _DAY_US) - F.greatest("start", day * _DAY_US)
    figure = F.coalesce(*(F.when((F.col("rule") == rule) & (F.col("highest_severity") == severity), F.lit(name))
                          for name, (rule, severity) in RISKS.items()))
    minutes = (spans.withColumn("day_number", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end")))))
               .select("patient_id", "day_number", figure.alias("figure"), open_us.alias("amount"),
                       (day == day_of(F.col("start"))).alias("started"))
               .where(F.col("started") | (F.col("amount") > 0)).drop("started"))
    trends = trend_alerts.select("patient_id", day_of(F.unix_micros("window_start")).alias("day_number"),
                                 F.col("priority").alias("figure"), F.lit(1).cast("long").alias("amount"))
    total = lambda name: F.coalesce(F.sum(F.when(F.col("figure") == name, F.col("amount"))), F.lit(0))
    return (minutes.unionByName(trends).groupBy("patient_id", "day_number")
            .agg(*((total(name) / 60e6).alias(name) for name in RISKS),
                 total(S.URGENT).alias("urgent_trends"), total(S.WARNING).alias("warning_trends"))
            .select("patient_id", F.date_from_unix_date(day.cast("int")).alias("day"), *RISKS, "urgent_trends", "warning_trends"))


def vitals_history(messages: DataFrame) -> DataFrame:
    """Hourly vital signs per patient by measuring time.

    ``messages`` are parsed with their text, ``reason`` and ``device_time``. Equal
    texts with a device time are retries and count once. Values of 0 or less
    stand for unreadable ones and are left out of their vital's figures.
    """
    hour = F.date_trunc("hour", F.coalesce("device_time", "ingest_time"))
    retry_key = F.when(F.col("device_time").isNotNull(), F.sha2("value", 256))
    copies = F.when(F.col("retry_key").isNull(), F.count("*")).otherwise(F.lit(1))
    # Counting equal rows first lets each task combine its own before the shuffle.
    rows = (messages.where(F.col("reason").isNull())
            .select("patient_id", hour.alias("hour"), "heart_rate", "oxygen_level", retry_key.alias("retry_key"))
            .groupBy("patient_id", "hour", "heart_rate", "oxygen_level", "retry_key").agg(copies.alias("copies")))

    def figures(vital: str, short: str) -> list:
        usable = F.when(F.col(vital) > 0, F.col(vital))
        mean = F.try_divide(F.sum(usable.cast("long") * F.col("copies")), F.sum(F.when(usable.isNotNull(), F.col("copies"))))
        return [F.min(usable).alias(f"{short}_min"), mean.alias(f"{short}_mean"), F.max(usable).alias(f"{short}_max")]

    return rows.groupBy("patient_id", "hour").agg(
        F.sum("copies").alias("readings"), *figures("heart_rate", "hr"), *figures("oxygen_level", "ox"))


# Whole-number thresholds that the threshold review tries by default.
OXYGEN_TRIALS = range(86, 95)
HEART_RATE_LOW_TRIALS = range(46, 55)
HEART_RATE_HIGH_TRIALS = range(116, 125)


def _oxygen_trials(stored_readings: DataFrame, thresholds: range, heartbeat_seconds: int) -> DataFrame:
    """Alerts and incidents of the oxygen rule per patient and threshold.

    All thresholds share one ordered scan of the readings. Only readings inside or
    just after an incident of some threshold are then looked at for each of them.
    """
    flags = {t: F.col(f"c_{t}") for t in thresholds}
    seen = stored_readings.select("patient_id", "seq", F.unix_micros("ingest_time").alias("t_us"), "oxygen_level",
                                  *((oxygen_condition(t) & ~recovered()).alias(f"c_{t}") for t in thresholds))
    carries = [carry for t, active in flags.items()
               for carry in (Carry(f"p_{t}", "lag", active), Carry(f"run_{t}", "sum_before", (~active).cast("long")))]
    block = F.floor(F.col("t_us") / F.lit(BLOCK_SECONDS * 1_000_000))
    scanned = ordered_scan(seen, ["patient_id"], ["t_us", "seq"], block, carries, input_is_stored=True)
    per_threshold = F.array(*(F.struct(F.lit(t).alias("rule_order"), active.alias("c"), F.col(f"run_{t}").alias("run"),
                                       F.coalesce(F.col(f"p_{t}"), F.lit(False)).alias("p")) for t, active in flags.items()))
    rows = materialize(scanned.select("patient_id", "seq", "t_us", "oxygen_level",
                                      F.inline(F.filter(per_threshold, lambda x: x["c"] | x["p"]))), "trial_rows")

    incident = ["patient_id", "rule_order", "run"]
    position = F.struct("t_us", "seq")
    first_severe = F.min(F.when(F.col("c") & (F.col("oxygen_level") < OXYGEN_SEVERE), position))
    found = rows.groupBy(*incident).agg(
        F.coalesce(first_severe > F.min(position), F.lit(False)).cast("long").alias("escalations"),
        F.count_if(~F.col("c")).alias("resolutions"), (F.max("t_us") - F.min("t_us")).alias("length_us"))
    # An incident shorter than the interval has no heartbeat.
    long_enough = found.where(F.col("length_us") >= heartbeat_seconds * 1_000_000).select(*incident)
    beats = heartbeat_rows(rows.where("c").join(long_enough, incident, "left_semi"), heartbeat_seconds, BLOCK_SECONDS)
    events = found.select("patient_id", "rule_order", (1 + F.col("escalations") + F.col("resolutions")).alias("alerts"),
                          F.lit(1).cast("long").alias("incidents"))
    reminders = beats.select("patient_id", "rule_order", F.lit(1).cast("long").alias("alerts"), F.lit(0).cast("long").alias("incidents"))
    return events.unionByName(reminders).select("patient_id", F.lit("OXYGEN_BELOW").alias("bound"),
                                                F.col("rule_order").alias("threshold"), "alerts", "incidents")


def threshold_review(stored_readings: DataFrame, oxygen_below: range = OXYGEN_TRIALS,
                     heart_rate_below: range = HEART_RATE_LOW_TRIALS, heart_rate_above: range = HEART_RATE_HIGH_TRIALS,
                     heartbeat_seconds: int = HEARTBEAT_SECONDS) -> DataFrame:
    """Alerts, incidents and patients reached if one alert threshold were another.

    One row per trial. Oxygen trials count all alerts of the low-oxygen incidents,
    heart-rate trials the windows whose mean is beyond the threshold; these have no
    incidents. The readings must come from a written table, as they are read twice.
    """
    spark = stored_readings.sparkSession
    mean = F.col("avg_heart_rate")
    trials = {"OXYGEN_BELOW": oxygen_below, "HEART_RATE_BELOW": heart_rate_below, "HEART_RATE_ABOVE": heart_rate_above}
    outside = [("HEART_RATE_BELOW", t, mean < t) for t in heart_rate_below] + [("HEART_RATE_ABOVE", t, mean > t) for t in heart_rate_above]
    beyond = [F.when(hit, F.struct(F.lit(bound).alias("bound"), F.lit(t).alias("threshold"))) for bound, t, hit in outside]
    windows = (heart_rate_windows(stored_readings).select("patient_id", F.inline(F.array_compact(F.array(*beyond))))
               .select("patient_id", "bound", "threshold", F.lit(1).cast("long").alias("alerts"), F.lit(None).cast("long").alias("incidents")))
    reached = (_oxygen_trials(stored_readings, oxygen_below, heartbeat_seconds).unionByName(windows)
               .groupBy("bound", "threshold", "patient_id").agg(F.sum("alerts").alias("alerts"), F.sum("incidents").alias("incidents"))
               .groupBy("bound", "threshold").agg(F.sum("alerts").alias("alerts"), F.sum("incidents").alias("incidents"),
                                                  F.count("*").alias("patients")))
    every = spark.createDataFrame([(bound, t) for bound, tried in trials.items() for t in tried], "bound string, threshold int")
    none = F.lit(0).cast("long")
    return every.join(reached, ["bound", "threshold"], "left").select(
        "bound", "threshold", F.coalesce("alerts", none).alias("alerts"),
        F.when(F.col("bound") == "OXYGEN_BELOW", F.coalesce("incidents", none)).alias("incidents"),
        F.coalesce("patients", none).alias("patients"))


def archived_incidents(archive: DataFrame) -> DataFrame:
    """Incident histories rebuilt from the stored payloads of the alert archive.

    Alerts of an incident may be missing. The rule is the first known one by
    name, and times that cannot be read are ignored.
    """
    doc = F.col("doc")
    event = F.col("event")
    rows = archive.withColumn("doc", J.parse(F.col("raw_payload"))).select(
        F.when(J.is_string(J.raw(doc, "incident_id")), J.text(doc, "incident_id")).alias("incident_id"),
        J.text(doc, "incident_event_type").alias("event"), parse_iso(J.text(doc, "incident_started_at")).alias("started"),
        parse_iso(F.col("detected_at")).alias("detected"), "patient_id", "rule", "severity")
    return (rows.where(F.col("incident_id").rlike(r"\S")).groupBy("incident_id").agg(
        F.max("patient_id").cast("long").alias("patient_id"),
        F.coalesce(F.min(F.when(F.col("rule") != "UNKNOWN_RULE", F.col("rule"))), F.lit("UNKNOWN_RULE")).alias("rule"),
        F.max(F.greatest(S.severity_rank(F.upper("severity")), F.lit(1))).alias("severity_rank"),
        F.min("started").alias("started_at"), F.min(F.when(event == S.RESOLVED, F.col("detected"))).alias("resolved_at"),
        F.count("*").alias("alerts"), F.count_if(event == S.OPEN).alias("openings"),
        F.count_if(event == S.ESCALATED).alias("escalations"), F.count_if(event == S.HEARTBEAT).alias("heartbeats"),
        F.count_if(event == S.RESOLVED).alias("resolutions")))
