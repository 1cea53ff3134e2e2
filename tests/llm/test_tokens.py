import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from kestrel.llm.packing import SEQUENCE_TOKENS, pack, pack_documents, place, sequences, token_pieces
from kestrel.llm.token_files import LANES, BlockCoder, frequency_table, read_token_files, write_token_files
from kestrel.llm.tokens import TextEncoder, tokenizer_file
from kestrel.session import scratch_path

from .samples import documents, odd_texts


def plain_ids(name, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [e.ids + [end] for e in tokenizer.encode_batch([t or "" for t in odd_texts()], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_whole_text_encoding(name):
    texts = ["", "a  b", "\n\n\nx  ", "a\t\t  b", "it's 'sup  x", "  ", "a\x1cb \x1c c", " lead", "x\n", "<|endoftext|> y", "a  <|endoftext|>b <|endoftext|>", "a <|startoftext|>\n\n c", "Á J̌ ΑΣ",
             "a\n\n\nb c\u00a0d\u00a0e"]
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    for _ in range(2):  # the second time from its memory
        assert [np.frombuffer(b, "<u4").tolist() for b in encoder.encode(texts)] == [
            tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_sequences_hold_all_ids_without_gaps(spark):
    docs = documents(spark)
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    packed = pack(pieces, 2).cache()
    ids = {}
    for r in packed.orderBy("doc_id", "piece").collect():
        assert r.start == len(ids.setdefault(r.doc_id, []))
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert [ids[i] for i in range(len(ids))] == plain_ids("word_bpe_49k.json", 1)
    rows = packed.groupBy("sequence_id").agg({"length": "sum"}).collect()
    joined = {r.sequence_id: len(r.ids) // 4 for r in sequences(packed).collect()}
    assert joined == dict(rows) and max(joined.values()) <= SEQUENCE_TOKENS
    packed.unpersist()
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_placing_fills_sequences():
    lengths = np.clip(np.random.default_rng(0).exponential(250, 5000).astype(int), 1, 1000)  # like documents
    sequence, offset = place(lengths, 1000)
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    new = np.diff(sequence[order]) > 0
    assert (np.where(new, 0, ends[:-1]) == offset[order][1:]).all() and ends.max() <= 1000
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / 1000 + 2


@pytest.mark.parametrize("count", [1, LANES - 1, LANES * 300 + 7])
def test_blocks_decode_whole_and_from_the_middle(count):
    ids = (np.random.default_rng(1).pareto(1, count) * 9).astype(np.uint32) % 60_000
    symbols, frequencies = frequency_table(ids)
    assert frequencies.sum() == 1 << 20 and frequencies.min() > 0
    coder = BlockCoder(symbols, frequencies)
    block = coder.encode(ids)
    assert np.array_equal(coder.decode(block), ids)
    assert np.array_equal(coder.decode(block, count // 2, 5000), ids[count // 2:count // 2 + 5000])
    with pytest.raises(ValueError):
        coder.decode({**block, "checksum": block["checksum"] ^ 1})


def test_token_files_give_back_all_documents(spark):
    path = scratch_path(spark, "token-test") + "/ids"
    write_token_files(documents(spark), path, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(read_token_files(spark, path).collect())
    expected = plain_ids("byte_bpe_50k.json", 2)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.start for r in rows] == [sum(map(len, expected[:i])) for i in range(len(expected))]
