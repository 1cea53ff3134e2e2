"""Removes passages that occur earlier in the corpus, to the byte.

Texts are cut into phrases at rolling-hash triggers: the smallest hash of the ``TRIGGER_BYTES``-byte
strings in each window of ``SPAN_BYTES`` bytes marks it, and neighbouring windows with one trigger form a phrase.
Each phrase carries the rest of its last window, so no window leaves its phrase. This parse depends on
the text alone: repeated passages give equal phrases, of which the dictionary keeps the earliest.
Only phrases that share a trigger but differ, such as those at a passage's edges, are compared window by
window, in the order of their fingerprints, where equal windows meet.

Tables of phrases and windows travel as packed arrays, dealt into buckets by trigger. A task first
settles what repeats within its own rows, so that no bucket gets more than two entries of a hot
phrase or window from any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.words import Substrings, mix
from kestrel.session import materialize
from kestrel.sources.tables import read_table

SPAN_BYTES = 100
TRIGGER_BYTES = 32
_WINDOW = SPAN_BYTES - TRIGGER_BYTES + 1  # places of a trigger in a window
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_TOGETHER = 1 << 19  # bytes of text examined at once
_HELD = 600_000  # entries that a task gathers before it deals them out
_TEXT_HELD = 1 << 24  # bytes of phrases likewise
#: Text whose phrases make up one bucket.
BUCKET_BYTES = 1 << 25
_ENTRY = np.dtype([("key", "<u8"), ("print", "<u8"), ("doc", "<i8"), ("start", "<i4"), ("stop", "<i4"), ("loops", "<i4")])
_PHRASE = np.dtype([("key", "<i8"), ("doc", "<i8"), ("start", "<i4"), ("stop", "<i4")])
#: What is known of an entry: nothing yet, that it is repeated, that its trigger has several phrases, or only the latter.
#: The last state is that of phrases with their text, whose windows are still to be listed.
_OPEN, _REPEATED, _MIXED, _SIGN, _TEXTS = range(5)
_PACKED = "bucket int, state int, entries binary"
_FOUND = "key long, doc long, start int, stop int, mixed boolean"
#: From so many different phrases on, a trigger's windows are dealt out one by one, not all to one task.
_MANY_PHRASES = 20_000


def phrases(data: bytes) -> Iterator[np.ndarray]:
    """Entries of the phrases of one text: trigger, fingerprint, and range of window starts."""
    for at in range(0, len(data) - SPAN_BYTES + 1, _TOGETHER):
        part = np.frombuffer(data, np.uint8, min(_TOGETHER + SPAN_BYTES - 1, len(data) - at), at)
        hashes, size = part.astype(np.uint64) * _FACTOR, 1
        while size < TRIGGER_BYTES:  # strings of twice the length from two neighbours
            hashes = hashes[:-size] * _FACTOR + hashes[size:]
            hashes ^= hashes >> np.uint64(29)
            size *= 2
        hashes = mix(hashes)
        least = _sliding(np.minimum, hashes)
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        stops = np.append(starts[1:], len(least))
        own = _entries(least[starts], Substrings(part).hashes(starts, stops + SPAN_BYTES - 1), starts + at, stops + at)
        # Where a trigger follows itself, as in a repeated word, a phrase can hold one window twice.
        marks = hashes[_sliding(np.maximum, np.pad(least, _WINDOW - 1)) == hashes]
        again = marks[1:][marks[1:] == marks[:-1]]
        if len(again):
            own["loops"] = np.isin(own["key"], again)
        yield own


def _sliding(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest of each ``_WINDOW`` neighbouring values."""
    reach = 1
    while 2 * reach <= _WINDOW:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[:reach - _WINDOW], values[_WINDOW - reach:]) if reach < _WINDOW else values


def windows(data: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Entries of all windows of phrases whose texts follow each other in ``data``.

    Two fingerprints stand for a window: one of all of it and one of its first half.
    """
    counts = (own["stop"] - own["start"]).astype(np.int64)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = inner + np.repeat(np.cumsum(counts + SPAN_BYTES - 1) - counts - SPAN_BYTES + 1, counts)
    sums, starts = Substrings(data), inner + np.repeat(own["start"], counts)
    out = _entries(sums.hashes(at, at + SPAN_BYTES), sums.hashes(at, at + SPAN_BYTES // 2), starts, starts + 1)
    out["doc"] = np.repeat(own["doc"], counts)
    return out


def _entries(keys: np.ndarray, prints: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    out = np.zeros(len(keys), _ENTRY)
    out["key"], out["print"], out["start"], out["stop"] = keys, prints, starts, stops
    return out


def _joined(ranges: np.ndarray) -> list[tuple[int, int]]:
    """Ranges (rows of start and stop) as disjoint ones in order."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    ends = np.maximum.accumulate(ranges[:, 1])
    cuts = np.flatnonzero(ranges[1:, 0] > ends[:-1]) + 1
    return list(zip(ranges[np.append(0, cuts), 0].tolist(), ends[np.append(cuts - 1, len(ends) - 1)].tolist()))


def _pack(entries: np.ndarray) -> bytes:
    """The entries column by column, which compresses better than row by row."""
    return b"".join(entries[name].tobytes() for name in entries.dtype.names)


def _unpack(packed: bytes, kind: np.dtype, count: int) -> np.ndarray:
    out, at = np.zeros(count, kind), 0
    for name in kind.names:
        out[name] = np.frombuffer(packed, kind[name], count, at)
        at += count * kind[name].itemsize
    return out


def _sorted(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries by trigger, fingerprint and place, and where a new trigger and a new fingerprint begin."""
    entries = entries[np.lexsort((entries["start"], entries["doc"], entries["print"], entries["key"]))]
    new_key, new_print = np.ones(len(entries), bool), np.ones(len(entries), bool)
    new_key[1:] = entries["key"][1:] != entries["key"][:-1]
    new_print[1:] = new_key[1:] | (entries["print"][1:] != entries["print"][:-1])
    return entries, new_key, new_print


def _several(entries: np.ndarray, new_key: np.ndarray, new_print: np.ndarray) -> np.ndarray:
    """For each entry, whether its trigger has more than one phrase, or one that repeats itself."""
    group = np.cumsum(new_key) - 1
    return (np.bincount(group, new_print + entries["loops"], minlength=1) > 1)[group]


def _rows(buckets: list, states: list, packed: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(states, pa.int32()), pa.array(packed, pa.binary())],
                                      names=["bucket", "state", "entries"])


def _deal(held: list[np.ndarray], buckets: int, by_phrase: bool) -> pa.RecordBatch:
    """Entries in packed rows per bucket and state, with all that a task can settle alone."""
    entries, new_key, new_print = _sorted(np.concatenate(held))
    several = _several(entries, new_key, new_print) if by_phrase else np.zeros(len(entries), bool)
    state = np.where(~new_print, _REPEATED, np.where(several, _MIXED, _OPEN))
    signs = entries[new_key & several]
    state = np.append(state, np.full(len(signs), _SIGN))
    entries = np.append(entries, signs)
    spread = np.where((state == _OPEN) | (state == _SIGN), entries["key"], mix(entries["doc"].view(np.uint64)))
    group = (spread % np.uint64(buckets)).astype(np.int64) * 4 + state
    order = np.lexsort((entries["doc"], group))
    entries, group = entries[order], group[order]
    cuts = np.flatnonzero(np.diff(group, prepend=-1))
    return _rows(group[cuts] // 4, group[cuts] % 4, [_pack(entries[a:b]) for a, b in zip(cuts, np.append(cuts[1:], len(group)))])


def _deal_texts(held: list[tuple], texts: list[bytes], buckets: int) -> pa.RecordBatch:
    """Phrases with their texts in packed rows per bucket."""
    own = np.array(held, _PHRASE)
    bucket = own["key"].astype(np.uint64) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order].astype(np.int64), prepend=-1))
    packed = [len(part).to_bytes(8, "little") + _pack(own[part]) + b"".join([texts[i] for i in part.tolist()])
              for part in np.split(order, cuts[1:])]
    return _rows(bucket[order[cuts]].astype(np.int64), [_TEXTS] * len(cuts), packed)


def _phrases_dealt(texts: DataFrame, buckets: int) -> DataFrame:
    """The phrases of all texts (doc, text)."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                for own in phrases(batch["text"][i].as_py()):
                    own["doc"] = batch["doc"][i].as_py()
                    held.append(own)
                    size += len(own)
                    if size >= _HELD:
                        yield _deal(held, buckets, True)
                        held, size = [], 0
        if size:
            yield _deal(held, buckets, True)

    return texts.mapInArrow(gather, _PACKED)


def _windows_dealt(texts: DataFrame, buckets: int) -> DataFrame:
    """What is to be compared by window in all texts (doc, text, phrases): phrases with their texts, or single windows."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, parts, size, single, listed = [], [], 0, [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                doc, text = batch["doc"][i].as_py(), batch["text"][i].as_py()
                for phrase in batch["phrases"][i].as_py():
                    start, stop = phrase["start"], phrase["stop"]
                    part = text[start:stop + SPAN_BYTES - 1]
                    if phrase["many"]:
                        single.append(windows(np.frombuffer(part, np.uint8), np.array([(0, doc, start, stop)], _PHRASE)))
                        listed += stop - start
                    else:
                        held.append((phrase["key"], doc, start, stop))
                        parts.append(part)
                        size += len(part)
                    if size >= _TEXT_HELD:
                        yield _deal_texts(held, parts, buckets)
                        held, parts, size = [], [], 0
                    if listed >= _HELD:
                        yield _deal(single, buckets, False)
                        single, listed = [], 0
        if held:
            yield _deal_texts(held, parts, buckets)
        if single:
            yield _deal(single, buckets, False)

    return texts.mapInArrow(gather, _PACKED)


def _settled(dealt: DataFrame) -> DataFrame:
    """What is repeated, and which phrases have to be compared by window, from all entries of each bucket."""
    def settle(table: pa.Table) -> pa.Table:
        parts: list[list[np.ndarray]] = [[np.zeros(0, _ENTRY)] for _ in range(4)]
        for state, packed in zip(table["state"].to_pylist(), table["entries"].to_pylist()):
            if state == _TEXTS:
                count = int.from_bytes(packed[:8], "little")
                own = _unpack(packed[8:], _PHRASE, count)
                parts[_OPEN].append(windows(np.frombuffer(packed, np.uint8, offset=8 + count * _PHRASE.itemsize), own))
            else:
                parts[state].append(_unpack(packed, _ENTRY, len(packed) // _ENTRY.itemsize))
        repeated, mixed, signs = (np.concatenate(parts[s]) for s in (_REPEATED, _MIXED, _SIGN))
        entries, new_key, new_print = _sorted(np.concatenate(parts[_OPEN]))
        several = _several(entries, new_key, new_print) | np.isin(entries["key"], signs["key"])
        found = np.concatenate([repeated, entries[~new_print], mixed, entries[new_print & several]])
        known = len(repeated) + int((~new_print).sum())
        found = np.concatenate([_runs(found[:known]), unsettled := found[known:]])
        return pa.table({"key": found["key"].astype(np.int64), "doc": found["doc"], "start": found["start"],
                         "stop": found["stop"], "mixed": np.arange(len(found)) >= len(found) - len(unsettled)})

    return dealt.groupBy("bucket").applyInArrow(settle, _FOUND)


def _runs(entries: np.ndarray) -> np.ndarray:
    """The entries with those that follow each other in one document joined."""
    entries = entries[np.lexsort((entries["start"], entries["doc"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["doc"][1:] != entries["doc"][:-1]) | (entries["start"][1:] != entries["stop"][:-1])
    out = entries[new]
    out["stop"] = entries["stop"][np.append(new[1:], True)] if len(entries) else []
    return out


def _ranges(found: DataFrame) -> DataFrame:
    """All ranges of each document in one row, each as one number; there are fewer than its text has bytes."""
    both = F.shiftleft(F.col("start").cast("long"), 32) + F.col("stop")
    return found.groupBy("doc").agg(F.collect_list(both).alias("ranges"))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``doc``, a number per row in doc_id order: doc_id itself where it tells all rows apart."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.countDistinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn("doc", F.col("doc_id").cast("long"))
    return materialize(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                       .withColumn("doc", F.monotonically_increasing_id()))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    Removes each byte that lies in a string of ``SPAN_BYTES`` bytes which also starts earlier: in a
    document with a smaller doc_id, or further ahead in the same one. Strings are judged on the texts
    as they are, and never span two documents. A null text is empty. Rows that share a doc_id, or have
    none, count as documents in the order of their texts (null doc_ids first). Other columns are left out.
    """
    texts = _numbered(docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = size // BUCKET_BYTES + 1
    own = texts.select("doc", "text")
    found = materialize(_settled(_phrases_dealt(own, buckets)))
    mixed = found.where("mixed")
    many = mixed.groupBy("key").count().where(F.col("count") > _MANY_PHRASES).select("key", F.lit(True).alias("many"))
    listed = mixed.join(many, "key", "left").groupBy("doc").agg(
        F.collect_list(F.struct("key", "start", "stop", "many")).alias("phrases"))
    inner = _settled(_windows_dealt(own.join(listed, "doc"), 2 * buckets))
    repeats = _ranges(found.where("not mixed").union(inner.where("not mixed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, ranges in zip(batch["text"].to_pylist(), batch["ranges"].to_pylist()):
                both = np.array(ranges or [], np.int64)
                bounds = _joined(np.stack([both >> 32, (both & 0xFFFFFFFF) + SPAN_BYTES - 1], axis=1)) if ranges else []
                edges = [0, *(edge for bound in bounds for edge in bound), len(text)]
                sizes.append(len(text))
                spans.append(len(bounds))
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_spans", "kept"])

    joined = texts.join(repeats, "doc", "left").select(F.col("doc_id").cast("long"), "text", "ranges")
    return joined.mapInArrow(cut, "doc_id long, n_bytes long, n_spans long, kept binary").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans", "kept")


def document_repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of all documents without repeated passages, as digests."""
    return without_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
