import random
from collections import defaultdict

import numpy as np
from kestrel.llm.exact_duplicates import BASES, PRIMES, combine, exact_duplicates, fingerprints, without_duplicates
from kestrel.llm.repeated_spans import SPAN_BYTES, without_repeats

from .samples import documents, odd_texts, prose


def test_fingerprints_join_by_length():
    left, right = b"abc" * 700, b"de" * 999
    whole, one, two = (tuple(np.frombuffer(f, "<u4").tolist()) for f in fingerprints([left + right, left, right]))
    assert combine(one, two, len(right)) == whole
    assert whole[0] == sum(b * pow(BASES[0], i, PRIMES[0]) for i, b in enumerate(reversed(left + right))) % PRIMES[0]


def exact_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    return {doc_id: (min(own)[1], len(own)) for own in groups.values() for _, doc_id in own}


def test_exact_duplicates_match_plain_grouping_even_when_fingerprints_collide(spark):
    expected = exact_groups(enumerate(odd_texts()))
    for primes in (PRIMES, (3, 3, 3)):  # the small primes make many texts of one length collide
        texts = odd_texts() if primes == PRIMES else [prose(i, 1) + "pad"[:3] for i in range(40)]
        expected = exact_groups(enumerate(texts))
        rows = exact_duplicates(documents(spark, texts), primes).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in rows} == expected
        assert all(r.kept == (r.doc_id == r.keep_id) for r in rows)


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, ["same text"], [(0, "same text"), (None, "same text"), (None, None)])
    kept = without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == [(0, "same text"), (None, None)]
    assert without_duplicates(docs.limit(0)).count() == 0


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def remaining(texts):
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - SPAN_BYTES + 1):
            part = data[i:i + SPAN_BYTES]
            if part in seen:
                gone[i:i + SPAN_BYTES] = b"\1" * SPAN_BYTES
            seen.add(part)
        out.append((len(data), sum(gone), len([r for r in bytes(gone).split(b"\0") if r]),
                    bytes(c for c, g in zip(data, gone) if not g)))
    return out


def test_repeated_spans_match_a_plain_scan(spark, monkeypatch):
    texts = odd_texts() + [prose(5, 90) + "\n" + odd_texts()[0][200:500], "ab" * 300 + prose(6, 30) + "ab" * 300]
    for many in (20_000, 1):  # with 1, shared triggers are compared by single windows
        monkeypatch.setattr("kestrel.llm.repeated_spans._MANY_PHRASES", many)
        rows = sorted(without_repeats(documents(spark, texts)).collect())
        assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == remaining(texts)


def test_repeated_spans_without_unique_ids(spark):
    text = prose(7, 100)
    rows = without_repeats(documents(spark, [text], [(0, text), (None, text)])).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in rows) == [(False, len(text)), (False, len(text)), (True, 0)]
    assert without_repeats(documents(spark).limit(0)).count() == 0
