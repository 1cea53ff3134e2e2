"""Exact deduplication of texts by polynomial fingerprints, whatever their white space.

A text's fingerprint is put together from the hashes of its chunks, which can be computed in any
order. Texts with equal fingerprints are then compared chunk by chunk, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import materialize
from kestrel.sources.tables import read_table

SPACE = " \t\n\x0b\x0c\r"
#: Bytes hashed at once: sums of this many products stay exact in double precision.
CHUNK = 1024
_COMPARED_CHARS = 1 << 16
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1190494759, 784225413, 1500450271)


def combine(left: tuple, right: tuple, right_length: int, primes: tuple = PRIMES) -> tuple:
    """The hash of two joined strings from their hashes: the left one moves up by the right one's length."""
    return tuple((a * pow(base, right_length, p) + b) % p for a, b, base, p in zip(left, right, BASES, primes))


def fingerprints(texts: list[bytes], primes: tuple = PRIMES) -> list[bytes]:
    """The polynomial fingerprint of each text, 12 bytes with the default primes."""
    powers = np.array([[pow(b, CHUNK - 1 - i, p) for b, p in zip(BASES, primes)] for i in range(CHUNK)], np.float64)
    shifts = [pow(b, CHUNK, p) for b, p in zip(BASES, primes)]
    out = []
    for text in texts:
        chunks = np.frombuffer(bytes(-len(text) % CHUNK) + text, np.uint8).reshape(-1, CHUNK)
        total = [0] * len(primes)
        for at in range(0, len(chunks), 4096):
            for hashes in (chunks[at:at + 4096].astype(np.float64) @ powers).tolist():
                total = [(t * shift + int(h)) % p for t, shift, h, p in zip(total, shifts, hashes, primes)]
        out.append(np.array(total, dtype="<u4").tobytes())
    return out


def _squeezed(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def exact_duplicates(docs: DataFrame, primes: tuple = PRIMES) -> DataFrame:
    """One row per document with its group of equal texts.

    Texts are equal when they are identical without white space; null counts as empty. Of each group
    the row with the most characters stays, then the one with the smallest doc_id (null last); of
    rows that repeat both, exactly one stays. Returns doc_id, keep_id, group_size, kept, text_sha256,
    n_chars and text_hash (xxhash64 of the original text, which tells rows with one doc_id apart).
    Other columns are left out; an empty table gives no rows.
    """
    @F.pandas_udf("binary")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series(fingerprints([bytes(t) for t in text], primes), dtype=object)

    squeezed = _squeezed(F.col("text"))
    marked = materialize(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        F.octet_length(squeezed).alias("n_bytes"), fingerprint(squeezed.cast("binary")).alias("fingerprint"),
        F.sha2(squeezed, 256).alias("text_sha256"), F.monotonically_increasing_id().alias("_row")))
    key = ["fingerprint", "n_bytes"]
    repeated = marked.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    members = marked.join(repeated, key).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), *key).distinct()
    mixed = _unequal_groups(docs, members, key)
    # Texts whose fingerprints agree by chance are told apart by their digest.
    own = marked.join(mixed.withColumn("_mixed", F.lit(True)), key, "left").withColumn(
        "_digest", F.when(F.col("_mixed"), F.col("text_sha256")).otherwise(""))
    key = [*key, "_digest"]
    best = own.groupBy(key).agg(F.count(F.lit(1)).alias("group_size"),
                                F.max(F.struct("n_chars", -F.col("doc_id"), -F.col("_row"), "doc_id", "_row")).alias("_best"))
    return own.join(best, key).select(
        "doc_id", F.col("_best.doc_id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_best._row")).alias("kept"), "text_sha256", "n_chars", "text_hash")


def _unequal_groups(docs: DataFrame, members: DataFrame, key: list[str]) -> DataFrame:
    """The keys whose texts differ: in some chunk the smallest and the largest are not the same."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _squeezed(F.col("text")).alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    starts = F.sequence(F.lit(1), F.greatest(F.length("_text"), F.lit(1)), F.lit(_COMPARED_CHARS))
    chunks = (texts.join(members, same).select(*key, "_text", F.explode(starts).alias("_at"))
              .select(*key, "_at", F.substring(F.col("_text"), F.col("_at"), F.lit(_COMPARED_CHARS)).alias("_chunk")))
    return (chunks.groupBy(*key, "_at").agg(F.min("_chunk").alias("_low"), F.max("_chunk").alias("_high"))
            .where("_low <> _high").select(key).distinct())


def without_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    kept = exact_duplicates(docs).where("kept").select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left_semi")
    once = docs.groupBy("doc_id").count().where("count > 1").isEmpty()
    return rows if once else rows.dropDuplicates(["doc_id", "text"])


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
