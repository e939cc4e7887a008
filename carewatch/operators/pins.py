"""Pinned patients: the stored pin set and the log of pin and unpin requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIN, UNPIN = "PIN", "UNPIN"


def pinned_patients(commands: DataFrame) -> DataFrame:
    """Ids whose last request (greatest ``cmd_seq``) is PIN; repeats change nothing."""
    return (commands.groupBy("patient_id")
            .agg(F.max_by("action", "cmd_seq").alias("last_action"))
            .where(F.col("last_action") == PIN)
            .select("patient_id"))


def apply_pin_commands(members: DataFrame, commands: DataFrame) -> DataFrame:
    """The pin set after applying requests to the stored members.

    A request names a patient in plain decimal text. Per text, the last
    request decides: PIN adds it, UNPIN removes it. Members no request names
    stay as they are, odd spellings included.
    """
    last = (commands.select(F.col("patient_id").cast("string").alias("member"), "action", "cmd_seq")
            .groupBy("member").agg(F.max_by("action", "cmd_seq").alias("last_action")))
    untouched = members.select("member").join(last.select("member"), "member", "left_anti")
    pinned = last.where(F.col("last_action") == PIN).select("member")
    return untouched.unionByName(pinned).distinct()
