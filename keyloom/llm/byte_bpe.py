"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until its parts are short, the parts are encoded, and
neighbouring results are joined on the way up. A join re-encodes only a window
around the seam. The window grows until both of its ends lie where white space
follows other text: no match of the split pattern runs across such a place or
looks past it, so the tokens outside the window are the tokens of the whole text.
Joining is associative, so any shape of the tree gives the same ids. Decoding
concatenates the tokens' bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.tables import read_table

# The pre-tokenizer pattern that the vocabulary was trained with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 16_384
FIRST_WINDOW = 64
SPACES = frozenset(" \t\n\r\x0b\x0c")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file (base64 token and rank on each line), loaded once per process."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _is_seam(text: str, at: int) -> bool:
    return text[at] in SPACES and not text[at - 1].isspace()


def _last_seam(text: str, lo: int, hi: int) -> int:
    """The last place in ``text[lo:hi]`` where white space follows other text, or ``lo``."""
    width = FIRST_WINDOW
    while hi - width > lo:
        for at in range(hi - 1, hi - width, -1):
            if _is_seam(text, at):
                return at
        width *= 2
    return next((at for at in range(hi - 1, lo, -1) if _is_seam(text, at)), lo)


def _first_seam(text: str, lo: int, hi: int) -> int:
    """The first place in ``text[lo:hi]`` where white space follows other text, or ``hi``."""
    return next((at for at in range(lo + 1, hi) if _is_seam(text, at)), hi)


def encode_tree(text: str, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, equal to encoding it in one piece."""
    encode = encoding.encode_ordinary

    def reduce_part(lo: int, hi: int) -> list[int]:
        if hi - lo <= leaf_chars:
            return encode(text[lo:hi])
        middle = (lo + hi) // 2
        left, right = reduce_part(lo, middle), reduce_part(middle, hi)
        start, end = _last_seam(text, lo, middle), _first_seam(text, middle, hi)
        dropped_left = len(encode(text[start:middle])) if start > lo else len(left)
        dropped_right = len(encode(text[middle:end])) if end < hi else len(right)
        return left[: len(left) - dropped_left] + encode(text[start:end]) + right[dropped_right:]

    return reduce_part(0, len(text))


def decode_tree(ids: list[int], encoding: tiktoken.Encoding, leaf_ids: int = LEAF_CHARS) -> bytes:
    """The bytes of ``ids``: the halves' bytes, concatenated."""
    if len(ids) <= leaf_ids:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode_tree(ids[:middle], encoding, leaf_ids) + decode_tree(ids[middle:], encoding, leaf_ids)


def _map_texts(docs: DataFrame, rank_file: str, text_col: str, schema: str, row_values) -> DataFrame:
    """Add the columns that ``row_values(text, encoding)`` returns to each row's id."""
    spark = docs.sparkSession
    spark.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(SparkFiles.get(name))
        for part in parts:
            values = [row_values(text.as_py() or "", encoding) for text in part.column(1)]
            columns = [pa.array(column) for column in zip(*values)] if values else []
            if columns:
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=fields)

    fields = [field.split()[0] for field in schema.split(", ")]
    return docs.select("doc_id", F.col(text_col).alias("text")).mapInArrow(batches, schema)


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` of every row's whole text (null: empty, no ids)."""
    return _map_texts(docs, rank_file, text_col, "doc_id bigint, ids array<int>",
                      lambda text, encoding: (encode_tree(text, encoding),))


def round_trip_digests(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and report both as digests.

    One row per input row: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal
    ids joined by one space) and ``decoded_sha256`` (of the decoded bytes). A null
    text counts as empty. Repeated rows give repeated results; other columns are
    ignored.
    """
    def digests(text: str, encoding: tiktoken.Encoding) -> tuple[int, str, str]:
        ids = encode_tree(text, encoding)
        return (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                hashlib.sha256(decode_tree(ids, encoding)).hexdigest())

    return _map_texts(docs, rank_file, text_col,
                      "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level token counts and digests of the ``documents`` table.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` (default: the environment
    variable TOKENIZER_DIR).
    """
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), rank_file)
