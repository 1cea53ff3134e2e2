"""Compressed token files: range-coded token ids that can be decoded in parallel and from the middle.

Layout: a table of Parquet files whose rows are frames. A frame holds whole documents in doc_id order,
their lengths, one frequency table, and blocks of up to ``BLOCK_TOKENS`` ids. A block is coded by
``LANES`` interleaved asymmetric-numeral-system coders that share one stream of 32-bit words. Its
checkpoints keep the coders' states, so reading can begin at any of them, and its crc32 covers the ids.
Spark's own writer stores the files, so they can be in any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.tokens import encoder, tokenizer_file
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table

END_ID = 2
LANES = 2048
BLOCK_TOKENS = 1 << 20
FRAME_TOKENS = 1 << 22
CHECKPOINT_STEPS = 128
_SCALE = 20  # frequencies add up to 2 ** _SCALE
_LOW = 1 << 31  # states stay between _LOW and 2 ** 63

_BLOCK = pa.struct([("n_tokens", pa.int64()), ("checksum", pa.int64()), ("states", pa.binary()),
                    ("positions", pa.binary()), ("words", pa.binary())])
_FRAME = pa.schema([("part", pa.int32()), ("frame", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("symbols", pa.binary()), ("frequencies", pa.binary()), ("blocks", pa.list_(_BLOCK))])
_FRAME_DDL = ("part int, frame int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
              "symbols binary, frequencies binary, "
              "blocks array<struct<n_tokens:long,checksum:long,states:binary,positions:binary,words:binary>>")


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to add up to 2 ** 20 with none below 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    scaled = np.maximum(1, (counts[symbols] << _SCALE) // len(ids))
    excess = int(scaled.sum()) - (1 << _SCALE)
    for i in np.argsort(-scaled, kind="stable"):
        if excess <= 0:
            break
        taken = min(excess, int(scaled[i]) // 2)
        scaled[i] -= taken
        excess -= taken
    scaled[scaled.argmax()] -= min(excess, 0)
    return symbols.astype("<u4"), scaled.astype("<u4")


class BlockCoder:
    """Codes blocks of ids with one frequency table."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        ends = np.cumsum(frequencies, dtype=np.uint64)
        size = int(symbols[-1]) + 1
        self._frequency, self._before = np.zeros(size, np.uint64), np.zeros(size, np.uint64)
        self._frequency[symbols] = frequencies
        self._before[symbols] = ends - frequencies
        self._symbols, self._frequencies = symbols, frequencies

    def encode(self, ids: np.ndarray) -> dict:
        frequency, before = self._frequency[ids], self._before[ids]
        limit = frequency << np.uint64(63 - _SCALE)
        state = np.full(LANES, _LOW, np.uint64)
        written, words, states, positions = 0, [], [], []
        for step in range((len(ids) - 1) // LANES, -1, -1):
            own = slice(step * LANES, min((step + 1) * LANES, len(ids)))
            now, f = state[:own.stop - own.start], frequency[own]
            full = now >= limit[own]
            words.append(now[full].astype("<u4"))  # keeps the low 32 bits
            written += len(words[-1])
            now[full] >>= np.uint64(32)
            whole = now // f
            now += (whole << np.uint64(_SCALE)) - whole * f + before[own]
            if step % CHECKPOINT_STEPS == 0:
                states.append(state.copy())
                positions.append(written)
        return {"n_tokens": len(ids), "checksum": zlib.crc32(ids.astype("<u4").tobytes()),
                "states": np.concatenate(states[::-1]).astype("<u8").tobytes(),
                "positions": (written - np.array(positions[::-1])).astype("<i8").tobytes(),
                "words": np.concatenate(words[::-1]).tobytes()}

    def decode(self, block: dict, first: int = 0, count: int | None = None) -> np.ndarray:
        """``count`` ids from position ``first``, read from the checkpoint before it; a whole block is verified."""
        if not hasattr(self, "_slots"):
            self._slots = np.repeat(self._symbols, self._frequencies)
        total = block["n_tokens"]
        end = total if count is None else min(total, first + count)
        mark = first // (LANES * CHECKPOINT_STEPS)
        state = np.frombuffer(block["states"], "<u8")[mark * LANES:(mark + 1) * LANES].copy()
        at = int(np.frombuffer(block["positions"], "<i8")[mark])
        words = np.frombuffer(block["words"], "<u4")
        begin = mark * LANES * CHECKPOINT_STEPS
        ids = np.empty(end - begin, np.uint32)
        for low in range(begin, end, LANES):
            now = state[:min(LANES, total - low)]
            slot = now & np.uint64((1 << _SCALE) - 1)
            symbol = self._slots[slot]
            now[:] = self._frequency[symbol] * (now >> np.uint64(_SCALE)) + slot - self._before[symbol]
            short = np.flatnonzero(now < _LOW)
            now[short] = (now[short] << np.uint64(32)) | words[at:at + len(short)]
            at += len(short)
            ids[low - begin:low - begin + LANES] = symbol[:end - low]
        if first == 0 and end == total and zlib.crc32(ids.tobytes()) != block["checksum"]:
            raise ValueError("a block of token ids does not match its checksum")
        return ids[first - begin:]


def _frame(part: int, number: int, part_start: int, doc_ids: list, texts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), "<u4")
    symbols, frequencies = frequency_table(ids)
    coder = BlockCoder(symbols, frequencies)
    blocks = [coder.encode(ids[at:at + BLOCK_TOKENS]) for at in range(0, len(ids), BLOCK_TOKENS)]
    row = {"part": part, "frame": number, "part_start": part_start, "n_tokens": len(ids), "doc_ids": doc_ids,
           "doc_tokens": [len(t) // 4 for t in texts], "symbols": symbols.tobytes(),
           "frequencies": frequencies.tobytes(), "blocks": blocks}
    return pa.RecordBatch.from_pylist([row], _FRAME)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of every text, each closed by ``end_id``, in ascending doc_id order (nulls first).

    A null text is empty and leaves the end id alone. Rows that repeat a doc_id stand side by side,
    ordered by text. An empty table leaves no frames. Other columns are not stored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(tokenizer).encode, TaskContext.get().partitionId()
        number = done = held = 0
        doc_ids, texts = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                for doc_id, ids in zip(few["doc_id"].to_pylist(), encode(few["text"].to_pylist())):
                    doc_ids.append(doc_id)
                    texts.append(ids + end)
                    held += len(texts[-1]) // 4
                    if held >= FRAME_TOKENS:
                        yield _frame(part, number, done, doc_ids, texts)
                        number, done, held, doc_ids, texts = number + 1, done + held, 0, [], []
        if texts:
            yield _frame(part, number, done, doc_ids, texts)

    (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(frames, _FRAME_DDL).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document's ids from token files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    stored = spark.read.schema(_FRAME_DDL).parquet(path)
    totals = sorted(stored.groupBy("part").agg(F.sum("n_tokens")).collect())  # one row per written file
    starts = dict(zip([part for part, _ in totals], accumulate([n for _, n in totals], initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for frame in (row for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist()):
                coder = BlockCoder(np.frombuffer(frame["symbols"], "<u4"), np.frombuffer(frame["frequencies"], "<u4"))
                ids = np.concatenate([coder.decode(b) for b in frame["blocks"]]).tobytes()
                lengths = np.array(frame["doc_tokens"])
                before = np.cumsum(lengths) - lengths
                yield pa.RecordBatch.from_arrays([
                    pa.array(frame["doc_ids"], pa.int64()),
                    pa.array(before + starts[frame["part"]] + frame["part_start"]), pa.array(lengths),
                    pa.array([ids[4 * b:4 * (b + n)] for b, n in zip(before.tolist(), lengths.tolist())], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    return stored.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all documents as token files in the shared scratch folder and describes what they hold."""
    path = scratch_path(spark, "token-files") + "/ids"
    write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
