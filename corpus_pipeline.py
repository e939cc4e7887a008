"""Prepares the documents of a corpus for training, in stages.

Each stage takes the rows that the one before it kept. All but the last return
the columns of documents: poor texts, texts without a language and
near-duplicates leave, missing language labels are filled in, and personal data is replaced. The last stage packs what
is left into training sequences.

Each row is judged on its own, also if it shares its doc_id with others or has
none. Repeated rows leave with the near-duplicates. An empty table passes through
as an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import bpe, languages, packing, personal_data, quality, simhash


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents with a number for each row, written so that it is the same whenever they are read, and its column."""
    row = "row"
    while row in map(str.lower, docs.columns):
        row += "_"
    return session.materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _by_row(numbered: DataFrame, row: str) -> DataFrame:
    """Numbered documents whose doc_id is the row's number, so that operators report on each row."""
    return numbered.withColumn("doc_id", F.col(row))


def _without(numbered: DataFrame, row: str, rejected: DataFrame) -> DataFrame:
    """Numbered documents but for the rejected rows (doc_id, the row's number)."""
    # Written first, so that Spark knows its size when it chooses how to join.
    rejected = session.materialize(rejected.select(F.col("doc_id").alias(row)), "rejected")
    return numbered.join(rejected, row, "left_anti")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    docs, row = _numbered(docs)
    with session.text_batches(spark):
        return _without(docs, row, quality.judge(_by_row(docs, row)).where(~F.col("kept"))).drop(row)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a language, and fill in the language of those that have no label.

    Languages are learned from the labelled rows. Texts in several languages
    stay, however their letters are shared among them, and get the one with most
    letters. If no row has a language, only texts without letters leave.
    """
    with session.text_batches(spark):
        columns, model = docs.columns, languages.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    docs, row = _numbered(docs)
    with session.text_batches(spark):
        labels = session.materialize(languages.label(_by_row(docs, row), model).select("doc_id", "lang_pred"), "labels")
    kept = _without(docs, row, labels.where(F.col("lang_pred") == languages.UNDETERMINED))
    # Only rows without a label take part in the second join.
    missing = docs.where(F.col("lang").isNull()).select(F.col(row).alias("doc_id"))
    filled = session.materialize(labels.join(missing, "doc_id").toDF(row, f"{row}_lang"), "filled")
    return kept.join(filled, row, "left").withColumn("lang", F.coalesce("lang", f"{row}_lang")).select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group: that with the smallest id, or any if none has an id."""
    docs, row = _numbered(docs)
    with session.text_batches(spark):
        groups = session.materialize(simhash.near_duplicates(_by_row(docs, row)).select("doc_id", "component_id"), "groups")
    ids = docs.select(F.col(row).alias("doc_id"), F.col("doc_id").alias("own_id"))
    first = F.min(F.struct(F.col("own_id").isNull(), "own_id", "doc_id"))["doc_id"]
    kept = groups.join(ids, "doc_id").groupBy("component_id").agg(first.alias("doc_id")).select("doc_id")
    return _without(docs, row, groups.join(kept, "doc_id", "left_anti")).drop(row)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, bpe.default_tokenizer())


STAGES = [
    ("quality rules", drop_poor_texts),
    ("language ID", drop_unknown_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("PII", replace_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Pass the documents table of ``folder`` through all stages, each written before the next reads it.

    What a stage read and wrote on the way is removed once its result is written.
    """
    docs, before = spark.read.parquet(f"{folder}/documents.parquet"), None
    for _, stage in STAGES:
        path = session.job_folder(spark, "corpus")
        with session.intermediates(spark):
            stage(spark, docs, folder).write.mode("overwrite").parquet(path)
        if before:
            session.remove_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
