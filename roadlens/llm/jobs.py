"""The corpus operations applied to the tables of a data folder.

Every job is a function ``(spark, data_dir) -> DataFrame`` over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    hamming_search,
    language_mix,
    lattice_dedup,
    licences,
    main_text,
    packing,
    personal_data,
    prefix_counts,
    secrets,
    sentencepiece_bpe,
    simhash,
    token_links,
)
from roadlens.llm.byte_bpe import read_file, vocabulary_path
from roadlens.sources import read_table

#: Sequences of 2048 tokens. A sequence of one-token documents also meets the other two limits.
SEQUENCE_LIMITS = packing.Limits(max_tokens=2048, max_documents=2048, max_attention=2048**2)
#: Documents of more tokens than this are flagged as over the limit.
TOKEN_LIMIT = 512
#: Documents whose SimHash over this many words differs in at most so many bits are near duplicates.
SIMHASH_WORDS, SIMHASH_BITS = 3, 3


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 tokens, one row per piece."""
    vocabulary = read_file(vocabulary_path("byte_bpe_50k.json"))
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary, SEQUENCE_LIMITS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and how much of it fits the token limit."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = read_file(vocabulary_path("byte_bpe_50k.json"))
    answers = prefix_counts.token_budget(documents, F.col("text"), vocabulary, TOKEN_LIMIT)
    return documents.select("doc_id", answers.alias("answers")).select(
        "doc_id",
        "answers.n_bytes",
        "answers.n_tokens",
        (F.col("answers.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        "answers.fitting_chars",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = read_file(vocabulary_path("byte_bpe_50k.tiktoken"))
    digest = sentencepiece_bpe.round_trip_digest(documents, F.col("text"), vocabulary)
    return documents.select("doc_id", digest.alias("digest")).select("doc_id", "digest.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint in hexadecimal and its group of near duplicates."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that is never learned from, so its labels can measure accuracy.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = language_mix.train_languages(documents.where(~F.col("held_out")))
    found = language_mix.languages_of(documents, F.col("text"), model)
    return documents.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of cosine 0.9 or more between all ``embeddings``, and each vector's group."""
    return lattice_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, without the furniture around it."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", main_text.main_text(pages, F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements in every document, and the one that matches best."""
    documents = read_table(spark, data_dir, "documents")
    best = F.reduce("found", F.lit(None).cast("struct<licence:string,dice:double,first_word:int,words:int>"),
                    lambda best, f: F.when(best.isNull() | (f.dice > best.dice), f).otherwise(best))
    found = documents.select("doc_id", licences.licences(F.col("text")).alias("found"))
    return found.select("doc_id", best["licence"].alias("licence"), best["dice"].alias("dice"), "found")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest of all ``embeddings`` for each whose id is a multiple of 100, by binary code."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select(F.col("vec_id").alias("id"), hamming_search.sign_code(F.col("embedding")).alias("code"))
    return hamming_search.nearest_codes(codes, codes.where(F.col("id") % 100 == 0), k=10)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with its credentials replaced, and where they stood."""
    documents = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(documents, F.col("text"))
    return documents.select("doc_id", found.alias("found")).select(
        "doc_id", F.size("found.secrets").alias("n_secrets"), "found.secrets", "found.redacted"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the base kinds, and all spans as text."""
    documents = read_table(spark, data_dir, "documents")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("found", lambda s: s.kind.isin(*kinds))

    def as_text(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    return documents.select("doc_id", personal_data.personal_data(F.col("text")).alias("found")).select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.BASE_KINDS),
        F.sha2(as_text(of_kinds(*personal_data.BASE_KINDS)), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of every document correspond between a byte-level vocabulary and a sentencepiece model."""
    vocabulary, model = (read_file(vocabulary_path(name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_links.align_tokens(read_table(spark, data_dir, "documents"), vocabulary, model).documents
