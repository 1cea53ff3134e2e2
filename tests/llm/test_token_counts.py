import random

import pytest
from tokenizers import Tokenizer

from kestrel.llm.token_counts import spliced, token_counts, word_starts
from kestrel.llm.tokens import tokenizer_file

#: Pieces whose tokens depend on what stands beside them.
PIECES = ["a", "b ", "  ", "\n", "é", "<|endoftext|>", "<|endof", " the", "x1", "'ll", " ", "漢字", "!?", ".  ", " <|endoftext|>", "\t"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_one_call_per_text(spark, name):
    draw = random.Random(1)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(0, 300))) for _ in range(80)]
    texts += ["x" * 3000, None, "", " " * 900, "ab" * 300 + " " + "c" * 500, "<|endoftext|>" * 60]
    rows = [*enumerate(texts), (3, texts[3]), (80, texts[80]), (80, texts[80]), (None, "no id")]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, n_tokens int")
    # Chunks so short that most texts are huge, and some words are longer than a chunk.
    assert sorted(map(tuple, token_counts(docs, tokenizer_file(name), chunk=100, overlap=24).collect()), key=str) == sorted(expected, key=str)
    assert token_counts(docs.limit(0), tokenizer_file(name)).count() == 0


def test_chunks_without_a_common_word_start_are_refused():
    path = tokenizer_file("byte_bpe_50k.json")
    word = "q" * 60
    parts = [word_starts(path, 0, word[:50], 40, 10, False), word_starts(path, 40, word[40:], 40, 10, True)]
    assert spliced(parts) is None
