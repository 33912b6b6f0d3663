"""Tokenizing, packing and token files against the tokenizers' own results."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from keyloom.llm import byte_bpe, packing, token_file
from keyloom.llm.id_coder import decode_block, encode_block
from keyloom.llm.word_tokens import WordTokenizer

PIECES = ["a", "B", " ", "  ", "\n", "'s", "'re", "é", "e\u0301", "ß", "İ", "Σ", "12", ",", "..", "\u00a0", "\u3000", "漢", "\x1c", "==", "<|endoftext|>"]


def odd_texts(count, seed=1):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def plain(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def documents(spark, texts, ids=None):
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids or range(len(texts)), texts)], "doc_id bigint, text string, piece string")


def test_tree_of_any_leaf_size_equals_one_piece(spark):
    encoding = byte_bpe.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    for number, text in enumerate(odd_texts(3000)):
        ids = encoding.encode_ordinary(text)
        assert byte_bpe.encode_tree(text, encoding, 1 + number % 7) == ids
        assert byte_bpe.decode_tree(ids, encoding, 1 + number % 3) == text.encode()


def test_byte_token_report(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, texts = byte_bpe.load_encoding(path), [None, "", "word " * 30_000, *odd_texts(40)]
    got = {r.doc_id: tuple(r)[1:] for r in byte_bpe.round_trip_digests(documents(spark, texts), path).collect()}
    for number, text in enumerate(texts):
        ids = encoding.encode_ordinary(text or "")
        assert got[number] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                               hashlib.sha256((text or "").encode()).hexdigest())


def test_words_together_equal_whole_texts(vocabulary, plain):
    texts = [None, *odd_texts(3000, seed=2)]
    found = [ids[bounds[k]:bounds[k + 1]].tolist() for _, bounds, ids in WordTokenizer(vocabulary).encode(pa.array(texts, pa.string()))
             for k in range(len(bounds) - 1)]
    assert found == [plain(text) for text in texts]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_limit(rule):
    lengths = np.random.default_rng(3).integers(1, 84, 400)
    sequence, offset = packing.best_fit(lengths, 100, max_documents=4, max_attention=7000, rule=rule)
    for own in (np.flatnonzero(sequence == s) for s in range(sequence.max() + 1)):
        assert 1 <= len(own) <= 4 and lengths[own].sum() <= 100
        assert (lengths[own] ** 2).sum() <= 7000


def test_best_fit_refuses_what_never_fits():
    with pytest.raises(ValueError):
        packing.best_fit(np.array([5, 101]), 100)


def test_packed_documents(spark, vocabulary, plain):
    texts = [None, "", "a b c " * 400, *["same text"] * 30, *odd_texts(200)]
    rows = packing.pack_documents(documents(spark, texts), vocabulary, max_tokens=64, group_pieces=40).collect()
    for number, text in enumerate(texts):
        ids = np.array([*plain(text), 1], "<u4")
        want = [(k, s, len(ids[s:s + 64]), zlib.crc32(ids[s:s + 64])) for k, s in enumerate(range(0, len(ids), 64))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == number) == want
    places = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert places.get(r.sequence_id, 0) == r.offset
        places[r.sequence_id] = r.offset + r.length
    assert max(places.values()) <= 64 and len(places) <= sum(places.values()) / 64 * 1.05 + 2
    assert packing.pack_documents(documents(spark, []), vocabulary).count() == 0


@pytest.mark.parametrize("count", [0, 1, 63, 129, 5000, 70_000])
def test_coded_blocks_round_trip(count):
    rng = np.random.default_rng(count)
    for ids in (rng.integers(0, 1 << 18, count), rng.zipf(1.3, count) % 49_408, np.zeros(count, int), np.arange(count) % 7):
        assert (decode_block(encode_block(ids)) == ids).all()


def test_predictable_ids_take_little_room_and_damage_is_noticed():
    block = encode_block(np.tile(np.random.default_rng(1).integers(0, 40_000, 500), 200))
    assert len(block) < 200_000 * 0.5
    with pytest.raises(ValueError):
        decode_block(block[:-9] + bytes([block[-9] ^ 1]) + block[-8:])
    with pytest.raises(ValueError):
        encode_block(np.array([-1]))


def test_token_file_holds_documents_in_order(spark, scratch, vocabulary, plain):
    texts = [None, "", "a b c " * 2000, *odd_texts(300)]
    ids = random.Random(5).sample(range(10_000), len(texts))
    path = os.path.join(scratch, "tokens")
    token_file.write_token_file(documents(spark, texts, ids), path, vocabulary, block_ids=1000)
    want, start = [], 0
    for name, text in sorted(zip(ids, texts)):
        data = np.array([*plain(text), 2], "<u4")
        want.append((name, start, len(data), zlib.crc32(data)))
        start += len(data)
    assert sorted(map(tuple, token_file.read_token_file(spark, path).collect())) == want
    token_file.write_token_file(documents(spark, []), path + "-empty", vocabulary)
    assert token_file.read_token_file(spark, path + "-empty").count() == 0
