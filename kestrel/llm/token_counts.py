"""Token counts of whole texts, with huge documents counted by many tasks at once.

A text of more than ``CHUNK_CHARS`` characters is cut into chunks that overlap. Each chunk is encoded on
its own, which gives wrong tokens near a cut. Tokenizers first split a text into words and never merge
across them, and how they split goes on the same way from any place where a word begins. So neighbouring
chunks are spliced where a word begins in both of them: the tokens before that place come from the first
chunk, those after it from the second. Where no such place lies in the overlap, as in one endless word,
the document is cut again into larger chunks with wider overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.tokens import encoder, tokenizer_file
from kestrel.session import materialize
from kestrel.sources.tables import read_table

#: Characters from one chunk's start to the next one's.
CHUNK_CHARS = 1 << 16
#: Characters that two chunks share at first; both numbers double until all chunks can be spliced.
OVERLAP_CHARS = 1 << 11
#: Characters of huge documents that one task encodes.
CHARS_PER_TASK = 1 << 22
TOKEN_LIMIT = 1024
_KEY = ["doc_id", "n_bytes", "text_hash"]
_SPLICE = "array<struct<at:long,before:long>>"


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, int]:
    """The worker's tokenizer and the length of its longest special string."""
    tokenizer = Tokenizer.from_file(path)
    return tokenizer, max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)


def chunked(texts: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """``texts`` with one row per chunk: start, part and last (whether it reaches the text's end).

    One pass cuts a text into pieces without overlap, which then take the next piece's beginning.
    """
    pieces = texts.withColumn("_pieces", F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0)))
    count = F.greatest(F.lit(1), F.ceil((F.length("text") - overlap) / chunk)).cast("int")
    shared = F.coalesce(F.substring(F.get("_pieces", F.col("_i") + 1), 1, overlap), F.lit(""))
    return (pieces.withColumn("_count", count).withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_count") - 1)))
            .select(*_KEY, (F.col("_i").cast("long") * chunk).alias("start"), (F.col("_i") == F.col("_count") - 1).alias("last"),
                    F.concat(F.get("_pieces", "_i"), shared).alias("part")))


def word_starts(path: str, start: int, text: str, chunk: int, overlap: int, last: bool) -> tuple[int, list, list]:
    """The number of tokens of a chunk, and the places in its two overlaps where a word surely begins.

    A place comes with the number of the chunk's tokens before it. At the end of a chunk that isn't the
    last, the tokenizer may have missed the rest of a special string or of white space, so places within
    reach of those don't count.
    """
    tokenizer, longest = _tokenizer(path)
    encoding = tokenizer.encode(text, add_special_tokens=False)
    words, offsets = encoding.word_ids, encoding.offsets
    head, tail = [], []
    sure = len(text) if last else len(text) - longest - 2
    for i, word in enumerate(words):
        at = offsets[i][0]
        if i and word == words[i - 1] or at >= sure:
            continue
        if at < overlap:
            head.append((start + at, i))
        if at >= chunk:
            tail.append((start + at, i))
    return len(words), head, tail


def spliced(parts: list[tuple[int, list, list]]) -> int | None:
    """The number of tokens of a whole text from its chunks in order; None if two of them can't be joined."""
    total = skipped = 0
    for (n_tokens, _, tail), following in zip(parts, parts[1:] + [None]):
        if following is None:
            return total + n_tokens - skipped
        before = dict(tail)
        common = next(((before[at], own) for at, own in following[1] if at in before), None)
        if common is None or common[0] < skipped:
            return None
        total += common[0] - skipped
        skipped = common[1]
    return total


def _huge_counts(texts: DataFrame, tokenizer: str, chunk: int, overlap: int) -> DataFrame:
    """``_KEY``, copies and n_tokens (null where chunks can't be joined) of huge documents."""
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = characters // CHARS_PER_TASK + 1

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                found = word_starts(tokenizer, row["start"][0].as_py(), row["part"][0].as_py(), chunk, overlap, row["last"][0].as_py())
                places = [pa.array([[{"at": a, "before": b} for a, b in side]], pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())])))
                          for side in found[1:]]
                yield pa.RecordBatch.from_arrays([*(row[c] for c in _KEY), row["start"], pa.array([found[0]], pa.int64()), *places],
                                                 names=[*_KEY, "start", "n_tokens", "head", "tail"])

    def splice(rows: pa.Table) -> pa.Table:
        ordered = rows.sort_by("start").to_pylist()
        total = spliced([(r["n_tokens"], *([(p["at"], p["before"]) for p in r[side]] for side in ("head", "tail"))) for r in ordered])
        return rows.slice(0, 1).select([*_KEY, "copies"]).append_column("n_tokens", pa.array([total], pa.int64()))

    keys = "doc_id long, n_bytes long, text_hash string"
    parts = chunked(texts, chunk, overlap).repartition(tasks, *_KEY, "start")
    encoded = parts.mapInArrow(encode, f"{keys}, start long, n_tokens long, head {_SPLICE}, tail {_SPLICE}")
    # Repeated rows give equal chunks, which are summed up before a document's chunks meet.
    single = encoded.groupBy(*_KEY, "start").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("n_tokens", "head", "tail")])
    return single.groupBy(*_KEY).applyInArrow(splice, f"{keys}, copies long, n_tokens long")


def token_counts(docs: DataFrame, tokenizer: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every text, as one call of the tokenizer on it would count.

    Special strings inside a text count as the tokenizer takes them by default. A null text is empty and
    has no tokens. Repeated rows are counted each, an empty table gives no rows, other columns are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                few = batch.slice(at, 256)
                sizes = [len(ids) // 4 for ids in encode(few["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays([few["doc_id"], few["n_bytes"], pa.array(sizes, pa.int64())],
                                                 names=["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = texts.where(F.length("text") <= chunk).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    huge = texts.where(F.length("text") > chunk).withColumn("text_hash", F.sha2("text", 256)).select(*_KEY, "text")
    found = materialize(_huge_counts(huge, tokenizer, chunk, overlap))
    while True:
        done = found.where("n_tokens is not null")
        counted = counted.union(done.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "n_bytes", "n_tokens"))
        open_keys = found.where("n_tokens is null").select("text_hash").distinct()
        if open_keys.isEmpty():
            return counted
        chunk, overlap = 2 * chunk, min(4 * overlap, 2 * chunk)
        huge = huge.join(open_keys, "text_hash", "left_semi")
        found = materialize(_huge_counts(huge.select(*_KEY, "text"), tokenizer, chunk, overlap))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token counts of all documents, and whether they go beyond ``TOKEN_LIMIT``."""
    docs = read_table(spark, sf_dir, "documents")
    return token_counts(docs, tokenizer_file("byte_bpe_50k.json")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
