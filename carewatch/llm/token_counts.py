"""Token counts of whole texts through a cache keyed by content and tokenizer digests.

Counting is the costly step, so a text is encoded only if no stored count has
its content digest. Copies of a text share one digest and are encoded once.
New counts are appended to the cache, which later runs over grown corpora
read first.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import bpe

TOKEN_LIMIT = 2048
COUNTS = "digest binary, n_tokens long"

# Up to this many new texts are looked up by a broadcast of their ids, if they are also this small a part of all.
FEW_TEXTS = 1_000_000
FEW_OF_ALL = 0.1

_SAME = bytes.maketrans(bytes(range(ord("A"), ord("Z") + 1)), bytes(range(ord("a"), ord("z") + 1)))


def content_digest(text: str, folds: bool) -> bytes:
    """A digest of the text without differences that cannot change its token count.

    If the tokenizer itself ``folds`` letter case and white space, so does the
    digest. The strings of special tokens are matched as written, so texts that
    may have one are taken as they are.
    """
    content = text.encode()
    if folds and b"<|" not in content:
        content = b" ".join(content.translate(_SAME).split())
    return hashlib.blake2b(content, digest_size=16).digest()


@functools.lru_cache(maxsize=4)
def _encoded_by_pair_index(definition: bytes) -> bool:
    """Whether the file is one that PairIndexEncoder supports."""
    if not definition.startswith(b"{"):
        return False
    try:
        bpe.PairIndexEncoder(definition)
    except ValueError:
        return False
    return True


def _library_counter(definition: bytes) -> Callable[[list[str]], list[int]]:
    """Counts by the tokenizer file's own library."""
    if definition.startswith(b"{"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(json.dumps(json.loads(definition)))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=definition)
    return lambda texts: [len(pieces.encode(t)) for t in texts]


def digests(docs: DataFrame, folds: bool) -> DataFrame:
    """doc_id, digest and n_bytes of every text."""
    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [content_digest(t or "", folds) for t in batch.column("text").to_pylist()]
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary()), sizes], ["doc_id", "digest", "n_bytes"])

    return docs.mapInArrow(digested, "doc_id long, digest binary, n_bytes long")


def count_texts(docs: DataFrame, definition: bytes) -> DataFrame:
    """digest and n_tokens of every text."""
    held = docs.sparkSession.sparkContext.broadcast(definition)
    indexed = _encoded_by_pair_index(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe._encoder(held.value) if indexed else None
        library = None if indexed else _library_counter(held.value)
        for segment in bpe.segments(batches, "text"):
            blocks = [block for _, block in segment]
            counts = encoder.count_texts(blocks) if indexed else map(library, blocks)
            for block, found in zip(blocks, counts, strict=True):
                own = pa.array([content_digest(t, indexed) for t in block], pa.binary())
                yield pa.RecordBatch.from_arrays([own, pa.array(np.asarray(found, np.int64))], ["digest", "n_tokens"])

    return docs.select("text").mapInArrow(count, COUNTS)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Stored counts, none if nothing was stored yet. Runs at the same time may both have stored a digest."""
    try:
        return spark.read.schema(COUNTS).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)


def texts_of(texts: DataFrame, ids: DataFrame, of_all: int) -> DataFrame:
    """The texts with one of these ids (doc_id, distinct), which were taken from ``of_all`` different texts.

    A few ids are broadcast, so that no text moves. If many texts are new, they
    are shuffled, which also spreads their encoding evenly.
    """
    count, without = ids.agg(F.count("*"), F.count_if(F.col("doc_id").isNull())).first()
    few = count <= min(FEW_TEXTS, FEW_OF_ALL * of_all)
    # Only ids are hashed on the right, so the texts need no sorting.
    found = texts.join(F.broadcast(ids) if few else ids.hint("shuffle_hash"), "doc_id", "left_semi")
    # Texts without an id match no other; they stay where they are, however many there are.
    return found.union(texts.where(F.col("doc_id").isNull()).select(*found.columns)) if without else found


def token_counts(docs: DataFrame, tokenizer: str, cache: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Count the tokens of every text: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer`` is a .json file of the tokenizers library or a .model file of
    sentencepiece; ``cache`` is a folder on shared storage. A null text counts
    as empty, special strings in texts as the library treats them by default.
    Repeated rows give one row each, null ids are kept, and other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    definition = bpe.read_definition(tokenizer)
    folder = f"{cache.rstrip('/')}/tokenizer={hashlib.sha256(definition).hexdigest()}"
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    keyed = session.materialize(digests(texts, _encoded_by_pair_index(definition)), "digests")

    # One row stands for all copies of a text, so a text copied very often never gathers in one task.
    needed = session.materialize(keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "needed")
    missing = session.materialize(needed.join(read_cache(spark, folder), "digest", "left_anti").select("doc_id").distinct(), "missing")
    if not missing.isEmpty():
        count_texts(texts_of(texts, missing, needed.count()), definition).write.mode("append").parquet(folder)

    # Of the cache, only what these texts need is grouped.
    counts = read_cache(spark, folder).join(needed, "digest", "left_semi").groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    # Stored before the join: only then can Spark split the rows of a digest that very many documents share.
    counts = session.materialize(counts, "counts")
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table, starting from an empty cache."""
    cache = session.job_folder(spark, "token_counts")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), bpe.default_tokenizer(), cache)
