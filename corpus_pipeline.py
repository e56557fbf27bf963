"""The corpus pipeline: documents in, packed training sequences out.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)`` and returns a DataFrame
that is written as Parquet and read again as the next stage's documents; all but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import jobs, language_mix, packing, secrets, simhash
from roadlens.llm.byte_bpe import read_file, vocabulary_path
from roadlens.session import job_dir
from roadlens.sources import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no known language: those without letters, and strings of random ones.

    The languages are learned from the documents' own labels. A document goes if the best mix of them
    explains its letters no better than chance does. Without labels nothing can be told apart, so
    every document stays.
    """
    model = language_mix.train_languages(docs)
    if not model.languages:
        return docs
    return docs.where(language_mix.languages_of(docs, F.col("text"), model)["evidence"] > 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, one with the smallest id.

    Rows are told apart by a key of their own, as ids may be missing or repeated.
    """
    work = job_dir(spark, "drop_near_duplicates")
    # Written, so that each row has the same key whenever it is read.
    keyed = docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row_key"))
    keyed.write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    doc_id = F.col("document.doc_id")
    keyed = rows.select(F.struct(doc_id.isNull(), doc_id, "row_key").alias("key"), "document.text")
    groups = simhash.near_duplicates(keyed, jobs.SIMHASH_WORDS, jobs.SIMHASH_BITS, id_col="key")
    copies = groups.where(F.col("key") != F.col("component_id")).select("key.row_key")
    return rows.join(copies, "row_key", "left_anti").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document goes."""
    redacted = docs.withColumn("text", secrets.scan_secrets(docs, F.col("text"))["redacted"])
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, read_file(vocabulary_path("byte_bpe_50k.json")), jobs.SEQUENCE_LIMITS)


STAGES = [
    ("language identification", keep_identified_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    work = job_dir(spark, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
