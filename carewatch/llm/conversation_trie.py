"""The trie of conversation openings: which turns conversations share, and what sharing them saves.

Identical conversations are collapsed into one weighted sequence with a list of
those that end there. Each sequence then adds its weight to all its prefixes, so
that a prefix which very many conversations share is summed before it is moved.
Texts are read once: from then on turns are known by digests, and prefixes by
their length and the sums of the digests, each mixed with its turn's place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch import session
from carewatch.operators.scan import Carry, ordered_scan

FAMILY = 5
OPENING_LENGTHS = 9
# Running sums of one conversation are split into blocks of this many turns.
BLOCK_TURNS = 4096
# Lists of ids are joined to text in pieces of this many consecutive ids.
PIECE_IDS = 1024


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, without their texts: conv_id, position (from 0), digest, bytes.

    Turns follow their number, null first, and those with equal numbers their
    role and text. A null role or text is an empty one. Rows without a conv_id
    are left out.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # The generated id holds the partition above bit 33 and the row's place below it.
    turns = (turns.repartitionByRange(*order).sortWithinPartitions(*order)
             .select("conv_id", F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("digest"),
                     F.octet_length("text").cast("long").alias("bytes"), F.monotonically_increasing_id().alias("id"))
             .withColumn("part", F.shiftright("id", 33)))
    turns = session.materialize(turns, "turns")
    # A long conversation may reach over several partitions; its part in each starts after those before.
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (turns.groupBy("conv_id", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("conv_id", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return turns.join(starts, ["conv_id", "part"]).select("conv_id", (F.col("id") + F.col("shift")).alias("position"), "digest", "bytes")


def continued(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Let conversations start like the first of their family: the new turns, and all conv_ids.

    A family has FAMILY consecutive ids. Each conversation takes up to
    OPENING_LENGTHS - 1 turns, as many as its id's checksum says, from the first
    of its family in place of its own. If that one is shorter or doesn't exist,
    it takes what there is.
    """
    lengths = session.materialize(turns.groupBy("conv_id").agg(F.count("*").alias("n")), "lengths")
    members = lengths.select("conv_id", (F.col("conv_id") - F.col("conv_id") % FAMILY).alias("head"),
                             (F.crc32(F.col("conv_id").cast("string")) % OPENING_LENGTHS).alias("opening"))
    members = members.join(lengths.select(F.col("conv_id").alias("head"), F.col("n").alias("available")), "head", "left")
    members = members.withColumn("taken", F.least("opening", F.coalesce("available", F.lit(0))))
    openings = (turns.where(F.col("position") < OPENING_LENGTHS - 1).withColumnRenamed("conv_id", "head")
                .join(members, "head").where(F.col("position") < F.col("opening")))
    rest = (turns.join(members, "conv_id").where(F.col("position") >= F.col("opening"))
            .withColumn("position", F.col("position") - F.col("opening") + F.col("taken")))
    columns = ["conv_id", "position", "digest", "bytes"]
    return openings.select(columns).unionByName(rest.select(columns)), lengths.select("conv_id")


def _id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each node: node, ends_sha256.

    Pieces of the lists are joined in parallel. Only the digest itself has to
    follow the whole list, and does so piece by piece.
    """
    pieces = (ends.groupBy("node", F.expr(f"conv_id div {PIECE_IDS}").alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
              .repartition("node").sortWithinPartitions("node", "piece"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
        if state:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return pieces.mapInArrow(digest, "node string, ends_sha256 string")


def _node(depth: str, *sums: str):
    return F.concat_ws(":", depth, *sums)


def trie(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """The nodes of the trie of conversations: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256.

    ``turns`` has conv_id, position (from 0), digest and bytes; ``ids`` has all
    conv_ids, also of conversations without turns. Each distinct sequence of
    first turns is a node, known by the smallest conv_id that starts with it and
    its depth. saved_tokens are the bytes of text that its subtree holds more than
    once. Without conversations there are no nodes.
    """
    mixed = turns.withColumns({"one": F.xxhash64("position", "digest").cast("decimal(38,0)"),
                               "two": F.xxhash64("digest", "position").cast("decimal(38,0)")})
    summed = ordered_scan(mixed, ["conv_id"], ["position"], F.floor(F.col("position") / BLOCK_TURNS),
                          [Carry("one_before", "sum_before", F.col("one")), Carry("two_before", "sum_before", F.col("two"))])
    number = "decimal(38,0)"
    paths = (summed.withColumn("depth", F.col("position") + 1)
             .withColumns({k: (F.col(k) + F.col(f"{k}_before")).cast(number) for k in ("one", "two")})
             .select("conv_id", "depth", "bytes", _node("depth", "one", "two").alias("node"),
                     F.when(F.col("position") == 0, "0").otherwise(
                         _node("position", F.col("one_before").cast(number), F.col("two_before").cast(number))).alias("parent")))
    root = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("bytes"),
                      F.lit("0").alias("node"), F.lit(None).cast("string").alias("parent"))
    paths = session.materialize(paths.unionByName(root), "paths")

    ends = session.materialize(paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node")), "ends")
    sequences = session.materialize(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "sequences")
    own_paths = paths.join(sequences.select("conv_id", "weight"), "conv_id")
    proper_prefixes = own_paths.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(proper_prefixes, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    own_paths = session.materialize(own_paths.join(leaves, "conv_id", "left"), "sequence_paths")

    nodes = own_paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.first("bytes").alias("bytes"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"))
    nodes = session.materialize(nodes, "nodes")

    # What a node saves is put on the path of its smallest conversation only, so sums from the end of paths have it once.
    saved = own_paths.select("conv_id", "depth", "node").join(
        nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")), ["conv_id", "depth"], "left")
    saved = saved.withColumns({"saved": F.coalesce("saved", F.lit(0)), "from_end": -F.col("depth")})
    saved = ordered_scan(saved, ["conv_id"], ["from_end"], F.floor(F.col("from_end") / BLOCK_TURNS), [Carry("below", "sum_before", F.col("saved"))])
    saved = saved.groupBy("node").agg(F.sum(F.col("saved") + F.col("below")).alias("saved_tokens"))

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(saved, "node").join(children, "node", "left").join(_id_list_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of the whole conversations table, with openings shared within families of conversations."""
    turns = session.materialize(numbered_turns(spark.read.parquet(f"{folder}/conversations.parquet")), "numbered")
    return trie(*continued(turns))
