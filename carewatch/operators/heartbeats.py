"""Greedy incident reminders (heartbeats), split into parallel time blocks.

While an incident stays open, a reading fires a heartbeat when it arrives at
least the interval after the opening or the previous heartbeat; the clock then
restarts at that reading. So each reading has one successor, the first reading
at least an interval later, and the heartbeats are those that the opening leads
to. Chains of successors are followed by doubling: after k steps every reading
knows the one 2^k links on.

A long incident is cut into time blocks. The first heartbeat inside a block is
either one of the block's readings within the first interval after its start, or
the first reading after that. So:

1. Each block finds, for all these candidates, where the chain through it leaves
   the block. Blocks run in parallel.
2. Per incident, the chain is followed over the candidates only, a small fraction
   of the readings, which tells where each block is entered.
3. Each block follows its chain from there, again in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEARTBEAT_SCHEMA = "patient_id int, rule_order int, run long, seq long"
CANDIDATE_SCHEMA = "patient_id int, rule_order int, run long, blk long, t_us long, seq long, exit_us long"
CHOSEN_SCHEMA = "patient_id int, rule_order int, run long, blk long, chosen_seq long, opening boolean"
INCIDENT = ["patient_id", "rule_order", "run"]
CHUNK = [*INCIDENT, "blk"]


def _changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Whether each row begins a new group of ``keys``."""
    first = np.ones(table.num_rows, bool)
    columns = [table.column(k).to_numpy() for k in keys]
    first[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return first


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of sorted batches again, so that no group of ``keys`` is split over two tables."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        last = np.flatnonzero(_changes(held, keys))[-1] if held.num_rows else 0
        if last:
            yield held.slice(0, last).combine_chunks()
            held = held.slice(last)
    if held is not None and held.num_rows:
        yield held.combine_chunks()


def _successors(table: pa.Table, interval_us: int, block_us: int) -> np.ndarray:
    """For each row, the first of its block at least an interval later; the number of rows if there is none."""
    group = np.cumsum(_changes(table, CHUNK)) - 1
    within = table.column("t_us").to_numpy() - table.column("blk").to_numpy() * block_us
    # Times of all blocks in one ascending line, with room for an interval after each block.
    line = group * (block_us + interval_us) + within
    found = np.searchsorted(line, line + interval_us)
    same = group[np.minimum(found, len(group) - 1)] == group
    return np.where((found < len(group)) & same, found, len(group))


def _reached(starts: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Whether each row is on the chain of successors of any of the ``starts``."""
    jump = np.append(successors, len(successors))
    on = np.zeros(len(jump), bool)
    on[starts] = True
    while True:
        ahead = jump[np.flatnonzero(on)]
        if on[ahead[ahead < len(successors)]].all():
            return on[:-1]
        on[ahead] = True
        on[-1] = False
        jump = jump[jump]


def _exits(interval_us: int, block_us: int):
    """Step 1: every candidate of every block with the time of its chain's last reading there."""
    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, CHUNK):
            rows = np.arange(table.num_rows)
            successors = _successors(table, interval_us, block_us)
            last = np.where(successors < len(rows), successors, rows)
            while (last[last] != last).any():
                last = last[last]
            t = table.column("t_us").to_numpy()
            late = t >= table.column("blk").to_numpy() * block_us + interval_us
            before = np.append(False, late[:-1]) & ~_changes(table, CHUNK)
            candidate = np.flatnonzero(~late | ~before)
            found = table.take(candidate).append_column("exit_us", pa.array(t[last[candidate]]))
            yield from found.select([*CHUNK, "t_us", "seq", "exit_us"]).to_batches()
    return exits


def _entries(interval_us: int):
    """Step 2: the candidate at which each block is entered.

    Only the end of the chain so far is carried from one batch to the next.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        incident, leaves = None, 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            first = np.flatnonzero(_changes(table, INCIDENT))
            t, exit_us = table.column("t_us").to_numpy(), table.column("exit_us").to_numpy()
            successors = np.full(len(t), len(t))
            starts, openings = [], np.zeros(len(t), bool)
            for a, b in zip(first.tolist(), [*first[1:].tolist(), len(t)], strict=True):
                found = a + np.searchsorted(t[a:b], exit_us[a:b] + interval_us)
                successors[a:b] = np.where(found < b, found, len(t))
                key = tuple(table.column(k)[a].as_py() for k in INCIDENT)
                openings[a] = key != incident
                start = a if openings[a] else a + int(np.searchsorted(t[a:b], leaves + interval_us))
                if start < b:
                    starts.append(start)
                incident = key
            chosen = np.flatnonzero(_reached(np.array(starts, np.int64), successors))
            if len(first) and len(chosen) and chosen[-1] >= first[-1]:
                leaves = int(exit_us[chosen[-1]])
            found = table.take(chosen).select([*CHUNK, "seq"]).append_column("opening", pa.array(openings[chosen]))
            yield from found.rename_columns([*CHUNK, "chosen_seq", "opening"]).to_batches()
    return entries


def _heartbeats(interval_us: int, block_us: int):
    """Step 3: the readings on each block's chain, but for the opening."""
    def heartbeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, CHUNK):
            entered = table.column("seq").to_numpy() == table.column("chosen_seq").to_numpy()
            on = _reached(np.flatnonzero(entered), _successors(table, interval_us, block_us))
            fired = on & ~(entered & table.column("opening").to_numpy())
            yield from table.filter(pa.array(fired)).select([*INCIDENT, "seq"]).to_batches()
    return heartbeats


def _on_frames(step: Callable) -> Callable:
    """A step on Arrow batches as a function for ``mapInPandas``."""
    def on_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in step(pa.RecordBatch.from_pandas(f, preserve_index=False) for f in frames):
            yield batch.to_pandas()
    return on_frames


def heartbeat_rows(active_rows: DataFrame, interval_seconds: int, block_seconds: int = 3600) -> DataFrame:
    """Incident key and ``seq`` of the active rows that fire a heartbeat.

    ``active_rows`` holds one row per reading inside an open incident,
    including its opening (its first row), with
    ``patient_id, rule_order, run, t_us, seq``.
    """
    interval_us = max(int(interval_seconds), 1) * 1_000_000
    block_us = max(int(block_seconds), 1) * 1_000_000
    rows = active_rows.select(*INCIDENT, "t_us", "seq",
                              F.floor(F.col("t_us") / F.lit(block_us)).cast("long").alias("blk"))

    def by(df: DataFrame, keys: list[str]) -> DataFrame:
        return df.repartition(*keys).sortWithinPartitions(*CHUNK, "t_us", "seq")

    candidates = by(rows, CHUNK).mapInPandas(_on_frames(_exits(interval_us, block_us)), CANDIDATE_SCHEMA)
    chosen = by(candidates, INCIDENT).mapInPandas(_on_frames(_entries(interval_us)), CHOSEN_SCHEMA)
    return by(rows.join(chosen, CHUNK), CHUNK).mapInPandas(_on_frames(_heartbeats(interval_us, block_us)), HEARTBEAT_SCHEMA)
