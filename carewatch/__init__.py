"""carewatch: care-home patient telemetry analytics on Apache Spark.

Raw device readings arrive as JSON on a keyed log. carewatch validates them,
tracks low-oxygen, geofence and fall incidents from opening through
escalation and reminders to resolution, detects abnormal heart-rate trends
over tumbling windows, routes alerts to nurse queues and an archive, keeps an
insert-only alert archive, maintains a latest-status table per patient and
derives the prioritised status board that nurses read.

Every step is a DataFrame transformation, so the same code serves batch
replays over historical tables and Structured Streaming jobs.
"""

__version__ = "0.1.0"
