"""Near-duplicate documents by SimHash fingerprints, found through deletion variants.

Two 64-bit fingerprints that differ in at most three bits agree, in one of their two halves, in
all but at most one bit. So each half is indexed as it is and once with each of its bits deleted:
an equality join on these variants brings every such pair together, and the full distance is
then verified. With ``s`` segments a distance of up to ``2 s - 1`` bits is covered.

Copies share a fingerprint and enter the index once. Within a bucket of equal variants the links
are followed rather than listed: each fingerprint is reported once with the group it was reached
in, so a bucket of n near copies gives n rows, not n squared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.shipping import ship_library
from roadlens.operators.components import connected_components
from roadlens.session import job_dir

BITS = 64
HASH_SEED = 42
#: Hashes whose bits are counted at once.
HASH_BLOCK = 1 << 16
NONE = np.zeros(0, dtype=np.int64)


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of their hashes have it set.

    Words are separated by ASCII white space and A-Z is lower-cased. A text of fewer words is one
    shingle; a NULL text or one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    windows = zip(*(islice(words, start, None) for start in range(min(shingle_words, len(words)))))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.fromiter((digest(b" ".join(w), seed) for w in windows), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), HASH_BLOCK):
        block = hashes[start : start + HASH_BLOCK].view(np.uint8).reshape(-1, BITS // 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``text_fingerprint`` of a column, its 64 bits held in a ``long``."""

    ship_library()
    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return of_texts(text)


def segment_variants(fingerprints: np.ndarray, segments: int) -> np.ndarray:
    """Index keys, one row per variant: each segment whole, and with each of its bits deleted.

    Keys of different variants may coincide by chance; links are verified, so that only costs a
    comparison.
    """
    keys = []
    edges = [BITS * s // segments for s in range(segments + 1)]
    for low, high in zip(edges, edges[1:]):
        segment = (fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        for bit in range(-1, high - low):
            rest = segment & ~np.uint64(1 << bit) if bit >= 0 else segment
            keys.append(rest ^ np.uint64((low + bit + 2) * (BITS + low) * 0x9E3779B97F4A7C15 % 2**BITS))
    return np.array(keys)


def linked_groups(values: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Positions of ``values`` grouped by links of at most ``max_bits``; single values are left out.

    Each value is compared only with those not yet reached, so the cost of a dense group is close
    to its size.
    """
    groups, rest = [], np.arange(len(values))
    while len(rest) > 1:
        group, rest = [rest[:1]], rest[1:]
        reached = 0
        members = list(group[0])
        while reached < len(members) and len(rest):
            near = np.bitwise_count(values[rest] ^ values[members[reached]]) <= max_bits
            members.extend(rest[near])
            rest = rest[~near]
            reached += 1
        if len(members) > 1:
            groups.append(np.array(members))
    return groups


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Groups of distinct fingerprints joined by links of at most ``max_bits``.

    ``fingerprints`` has one column, ``fingerprint``. Returns (fingerprint, link): fingerprints
    with the same ``link``, itself one of them, are connected. Those without links do not appear.
    """
    ship_library()
    segments = max_bits // 2 + 1

    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("fingerprint").to_numpy()
            keys = segment_variants(values.view(np.uint64), segments)
            for key in keys.view(np.int64):
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values)], names=["variant", "fingerprint"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, links = [NONE], [NONE]
            for bucket in batch.column("bucket"):
                values = bucket.values.to_numpy()
                for group in linked_groups(values.view(np.uint64), max_bits):
                    members.append(values[group])
                    links.append(np.full(len(group), values[group].min()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(members)), pa.array(np.concatenate(links))], names=["fingerprint", "link"]
            )

    # A fingerprint takes few bytes and its variants many, so they are spread over all tasks first.
    spread = fingerprints.repartition(int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    index = spread.mapInArrow(variants, "variant long, fingerprint long")
    buckets = index.groupBy("variant").agg(F.collect_list("fingerprint").alias("bucket"))
    return buckets.where(F.size("bucket") > 1).select("bucket").mapInArrow(link, "fingerprint long, link long")


def near_duplicates(
    documents: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of near duplicates of every document.

    Returns (``id_col``, fingerprint, component_id): the fingerprint as a ``long`` and the
    smallest id that can be reached over links of at most ``max_bits``. Texts without words all
    have fingerprint zero and link like any other. Repeated rows stay, one result each; other
    columns are ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    work = job_dir(spark, "simhash")
    own = documents.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    own.write.parquet(f"{work}/fingerprints")  # read three times, computed once
    own = spark.read.parquet(f"{work}/fingerprints")

    distinct = own.groupBy("fingerprint").agg(F.min("id").alias("smallest"))
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits), "fingerprint", "link")
    grouped = distinct.join(groups, "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("smallest").alias("component_id"))
    # Written, so that a fingerprint shared by very many documents can be split in the last join.
    grouped.join(smallest, "component").select("fingerprint", "component_id").write.parquet(f"{work}/components")
    return own.join(spark.read.parquet(f"{work}/components"), "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
