"""Deterministic identifiers.

Alerts, incidents and archive records get ids derived from the data that
defines them (a SHA-256 of the identifying fields), so replaying the same
input yields the same ids and sinks can deduplicate on them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stable_id(namespace: str, *parts: Column) -> Column:
    """A 32-hex-digit id from a namespace and identifying columns."""
    pieces = [F.lit(namespace)] + [F.coalesce(p.cast("string"), F.lit("\u0000")) for p in parts]
    digest = F.sha2(F.concat_ws("\u001f", *pieces), 256)
    return F.substring(digest, 1, 32)
