"""Structured Streaming jobs: the same operators over unbounded input.

Trend windows close by each patient's own readings; the incident lifecycle
keeps three small state slots per patient in ``applyInPandasWithState``;
sinks write through ``foreachBatch`` with the batch id as the write id, so a
retried micro-batch replaces its own output instead of duplicating it.
"""
