"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are dealt into blocks of bounded size, and each block gets an index for
every segment of the codes. Two codes that differ in few bits differ in even
fewer within some segment. A search probes the segment values near its own,
which proves that every code within a certain distance has been seen, and its
radius grows, a segment at a time, until the last wanted neighbour lies within
that distance. The nearest codes of all blocks then compete for each query.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carewatch import session

BITS = 64
WORD_SEGMENTS = 4
WIDTH = BITS // WORD_SEGMENTS
NEIGHBOURS = 10
QUERY_STEP = 50

# Codes of one word, and queries, that one task holds at a time. Blocks of longer codes have fewer.
BLOCK_CODES = 1 << 20
BLOCK_QUERIES = 1 << 14

# Smaller tables are searched in about this many tasks, unless that leaves a task fewer queries than these.
# Each part of the queries needs its own copy of the codes, so large tables, which have many blocks, keep large parts.
SEARCH_TASKS = 64
FEWEST_QUERIES = 1 << 10


def sign_codes(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = BITS) -> DataFrame:
    """vec_id and a code with a bit for each component above 0.

    The code is a long for up to 64 ``components``, else an array of longs.
    Missing and null components count as 0; rows without a vector or an id have no code.
    A vector with more than ``components`` is an error.
    """
    def word(start: int) -> Column:
        own = F.slice(vector_column, start + 1, BITS) if components > BITS else F.col(vector_column)
        bits = F.zip_with(own, F.sequence(F.lit(0), F.lit(BITS - 1)),
                          lambda x, k: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), k)).otherwise(F.lit(0).cast("long")))
        return F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))

    code = F.array(*map(word, range(0, components, BITS))) if components > BITS else word(0)
    code = F.when(F.size(vector_column) > components, F.raise_error(F.lit(f"a vector has more than {components} components"))).otherwise(code)
    return vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).select(
        F.col(id_column).alias("vec_id"), code.alias("code"))


def code_words(codes: pa.ChunkedArray) -> np.ndarray:
    """Codes as rows of 64-bit words."""
    words = pc.list_flatten(codes) if pa.types.is_list(codes.type) else codes
    return words.to_numpy().astype(np.uint64).reshape(len(codes), len(words) // max(1, len(codes)))


class SegmentIndex:
    """Codes of one block (rows of words), found by the value of any of their segments."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        values = self.segments(codes)
        self.rows = [np.argsort(v, kind="stable") for v in values]
        self.starts = [np.concatenate([[0], np.cumsum(np.bincount(v, minlength=1 << WIDTH))]) for v in values]

    @staticmethod
    def segments(codes):
        return [(word >> np.uint64(WIDTH * s) & np.uint64((1 << WIDTH) - 1)).astype(np.int64) for word in codes.T for s in range(WORD_SEGMENTS)]

    def holding(self, segment: int, values: np.ndarray) -> np.ndarray:
        """Rows of the codes with one of these values in a segment."""
        start, end = self.starts[segment][values], self.starts[segment][values + 1]
        sizes = end - start
        places = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.rows[segment][places]

    def nearest(self, query: np.ndarray, wanted: int, first_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the ``wanted`` codes nearest to the query; equal distances by first id."""
        own = [int(v[0]) for v in self.segments(query[None])]
        best, far = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius in range(WIDTH + 1):
            for segment in range(len(own)):
                rows = self.holding(segment, own[segment] ^ flips(radius))
                distances = np.bitwise_count(self.codes[rows] ^ query).sum(axis=1, dtype=np.int64)
                if len(best) == wanted:
                    near = distances <= far[-1]
                    rows, distances = rows[near], distances[near]
                rows, first = np.unique(np.concatenate([best, rows]), return_index=True)
                distances = np.concatenate([far, distances])[first]
                order = np.lexsort((first_ids[rows], distances))[:wanted]
                best, far = rows[order], distances[order]
                # A code not seen yet differs in over ``radius`` bits of each segment probed, and in ``radius`` of the others.
                if len(best) == min(wanted, len(self.codes)) and far[-1] <= len(own) * radius + segment:
                    return best, far
        return best, far


@cache
def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), radius)], np.int64)


def block_counts(codes: int, queries: int, block_codes: int, block_queries: int) -> tuple[int, int]:
    """Into how many blocks the codes are dealt, and into how many parts the queries."""
    blocks = max(1, math.ceil(codes / block_codes))
    spread = min(math.ceil(queries / FEWEST_QUERIES), math.ceil(SEARCH_TASKS / blocks))
    return blocks, max(1, spread, math.ceil(queries / block_queries))


def search_blocks(holders: DataFrame, asked: DataFrame, wanted: int, block_codes: int, block_queries: int) -> DataFrame:
    """The ``wanted`` nearest codes within each block of codes, for every query: query, distance, ids.

    Holders have distinct codes and their ids in order; asked has distinct queries.
    """
    kind = holders.schema["code"].dataType.simpleString()
    words = 1 if kind == "bigint" else holders.agg(F.max(F.size("code"))).first()[0] or 1
    blocks, parts = block_counts(holders.count(), asked.count(), max(1, block_codes // words), block_queries)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = lambda column, count: F.pmod(F.xxhash64(column), F.lit(count)).cast("int")
    codes = holders.withColumn("block", dealt("code", blocks)).withColumn("part", every(parts))
    queries = asked.withColumn("part", dealt("query", parts)).withColumn("block", every(blocks))

    def search(held: pa.Table, asking: pa.Table) -> pa.Table:
        index = SegmentIndex(code_words(held["code"]))
        first_ids = pc.list_element(held["ids"], 0).to_numpy()
        found = [index.nearest(q, wanted, first_ids) if held.num_rows else (np.empty(0, np.int64),) * 2
                 for q in code_words(asking["query"])]
        counts = [len(rows) for rows, _ in found]
        rows, distances = (np.concatenate([f[k] for f in found] or [np.empty(0, np.int64)]) for k in (0, 1))
        return pa.table({"query": asking["query"].take(pa.array(np.repeat(np.arange(len(counts)), counts))), "distance": distances.astype(np.int32),
                         "ids": held["ids"].take(pa.array(rows))})

    # A given number of partitions is kept, while small ones would be merged into one task.
    codes, queries = (t.repartition(2 * blocks * parts, "block", "part") for t in (codes, queries))
    return codes.groupBy("block", "part").cogroup(queries.groupBy("block", "part")).applyInArrow(
        search, f"query {kind}, distance int, ids array<long>")


def nearest(codes: DataFrame, queries: DataFrame, count: int = NEIGHBOURS, block_codes: int = BLOCK_CODES,
            block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``count`` nearest other codes of every query: query_id, rank, vec_id, distance.

    Both tables have vec_id and code, a long or an array of as many longs in every row. Equal distances are ranked by vec_id, and a
    query is not its own neighbour. With fewer other codes than ``count``, all are
    returned. Repeated rows of an id count once if their codes agree.
    """
    wanted = count + 1
    # Of the ids that share a code, only the first few can be among the nearest.
    by_code = Window.partitionBy("code").orderBy("vec_id")
    holders = (codes.select("vec_id", "code").distinct().withColumn("place", F.row_number().over(by_code))
               .where(F.col("place") <= wanted).groupBy("code").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")))
    holders = session.materialize(holders, "holders")
    queries = session.materialize(queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("query")).distinct(), "queries")
    asked = queries.select("query").distinct()

    found = search_blocks(holders, asked, wanted, block_codes, block_queries)
    by_query = Window.partitionBy("query").orderBy("distance", "vec_id")
    near = (found.select("query", "distance", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= wanted)
            .groupBy("query").agg(F.array_sort(F.collect_list(F.struct("distance", "vec_id"))).alias("near")))
    others = F.slice(F.filter("near", lambda n: n["vec_id"] != F.col("query_id")), 1, count)
    return (queries.join(near, "query").select("query_id", F.posexplode(others).alias("place", "other"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "other.vec_id", "other.distance"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours, among all embeddings, of every embedding whose id is divisible by QUERY_STEP."""
    codes = session.materialize(sign_codes(spark.read.parquet(f"{folder}/embeddings.parquet")), "codes")
    return nearest(codes, codes.where(F.col("vec_id") % QUERY_STEP == 0))
