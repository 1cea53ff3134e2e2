"""Packs documents into training sequences of a fixed length with few gaps.

Texts become token pieces; pieces are placed by the sum-of-squares rule, which keeps the numbers of
open sequences per free length even, so a fitting gap is nearly always at hand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.tokens import encoder, tokenizer_file
from kestrel.session import materialize
from kestrel.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that one task packs. Each task leaves a handful of sequences unfilled, whatever its size.
PIECES_PER_TASK = 50_000
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, closed by ``end_id`` and cut where longer than ``capacity``.

    Returns doc_id, piece (from 0), start (the document's ids before the piece), length and ids
    (little-endian unsigned 32-bit). A null or empty text is the end id alone; repeated rows give
    their pieces again; other columns are left out.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encode(part["text"].to_pylist())):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[first:first + 4 * capacity]
                        rows.append((doc_id, piece, first // 4, len(own) // 4, own))
                yield pa.RecordBatch.from_arrays([
                    pa.array(column, kind) for column, kind in
                    zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))
                ], names=["doc_id", "piece", "start", "length", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, _PIECE_SCHEMA)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and offset of each piece, placed in the given order by the sum-of-squares rule.

    A piece goes where the sum of the squared numbers of open sequences per gap is smallest
    afterwards. Filling a sequence exactly takes it out of the sum.
    """
    open_at = np.zeros(capacity + 1)  # open sequences by gap
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    started = 0
    for i, length in enumerate(lengths.tolist()):
        # Half of the change of the sum, for gaps length..capacity; the last is a new sequence.
        change = open_at[:capacity + 1 - length] - open_at[length:]
        change[0] -= 0.5
        change[open_at[length:] == 0] = np.inf
        change[-1] = open_at[capacity - length] - 0.5 if length < capacity else -np.inf
        left = int(change.argmin())
        gap = left + length
        if gap == capacity:
            own, started = started, started + 1
        else:
            own = waiting[gap].pop()
            open_at[gap] -= 1
        if left:
            waiting[left].append(own)
            open_at[left] += 1
        sequence[i], offset[i] = own, capacity - gap
    return sequence, offset


def pack(pieces: DataFrame, shards: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (any rows with a ``length`` from 1 to ``capacity``).

    Rows are dealt over ``shards`` tasks by a hash of all their columns, in whose order they are also
    placed: a random order suits the rule best, and a rerun gives the same sequences. Every column
    is kept, so ids can travel along when a task's share of them fits in its memory.
    """
    names = pieces.columns
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_order", "length"], kind="stable").reset_index(drop=True)
        sequence, offset = place(rows["length"].to_numpy(), capacity)
        return rows[names].assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    order = F.xxhash64(*names)
    return (pieces.withColumn("_order", order).withColumn("_shard", F.pmod(F.hash("_order"), F.lit(shards)).cast("long"))
            .groupBy("_shard").applyInPandas(place_shard, schema))


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and their joined ids, from pieces that carry ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(
        F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), "")).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Where each piece of each document lies, with the crc32 of its ids.

    An empty table gives no rows. Equal lengths and repeated rows are all placed.
    """
    pieces = materialize(token_pieces(docs, tokenizer, capacity).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return pack(pieces, pieces.count() // PIECES_PER_TASK + 1, capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
