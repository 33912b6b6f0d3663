"""Vector best-fit packing of documents into fixed-length training sequences.

Every sequence has a capacity in three dimensions: tokens, documents and
attention cost (the sum of squared piece lengths, which is what block-diagonal
attention spends). Pieces are placed longest first. Among the open sequences
that still have room in every dimension, the piece goes to the best fit: either
the one whose remaining capacity lines up best with the piece (weighted dot
product) or the one that would keep the smallest weighted remainder (residual
norm). A new sequence is opened only if none has room.

Packing looks at lengths alone, so the token ids never leave the tasks that
made them. Pieces are dealt at random to groups of bounded size that are packed
side by side; sequences a group could not fill are opened again and packed
together once more.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.word_tokens import load_tokenizer
from keyloom.session import materialize
from keyloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
GROUP_PIECES = 3_000
REPACK_BELOW = 0.97
WEIGHTS = (1.0, 0.1, 0.1)
# Texts are tokenized in runs of this size, which keeps a worker's memory low.
RUN_BYTES = 2 << 20


def best_fit(lengths: np.ndarray, max_tokens: int = SEQUENCE_TOKENS, max_documents: int | None = None,
             max_attention: int | None = None, weights: tuple[float, float, float] = WEIGHTS,
             rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``rule`` is "norm" or "dot".

    A piece that alone exceeds a capacity raises ValueError.
    """
    full = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], np.float64)
    scale = np.asarray(weights) / full**2
    needs = np.stack([lengths, np.ones_like(lengths), lengths**2]).astype(np.float64)
    if (needs > full[:, None]).any():
        raise ValueError("a piece exceeds the capacity of an empty sequence")
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms, opened = np.repeat(full[:, None], len(lengths), axis=1), 0
    for at in np.argsort(-lengths, kind="stable"):
        need, room = needs[:, at], rooms[:, :opened]
        left = room - need[:, None]
        fits = np.flatnonzero(left.min(axis=0) >= 0) if opened else ()
        if not len(fits):
            place, opened = opened, opened + 1
        elif rule == "dot":
            # The cosine keeps near-empty sequences from winning by size alone.
            room = room[:, fits]
            place = fits[np.argmax((scale * need) @ room / np.sqrt(scale @ room**2))]
        else:
            place = fits[np.argmin(scale @ left[:, fits] ** 2)]
        sequence[at], offset[at] = place, max_tokens - rooms[0, place]
        rooms[:, place] -= need
    return sequence, offset


def document_pieces(docs: DataFrame, vocabulary_file: str, max_tokens: int = SEQUENCE_TOKENS,
                    text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with the separator id and cut only what is longer than a sequence.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers); ``with_ids`` adds the ``ids``.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(SparkFiles.get(name))
        for part in parts:
            for first, bounds, ids in tokenizer.encode(part.column(1), RUN_BYTES):
                rows, documents = [], []
                for row, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                    document = np.append(ids[lo:hi], SEPARATOR_ID).astype("<u4")
                    if with_ids:
                        documents.append(document)
                    rows += [(row, piece, start, min(max_tokens, len(document) - start), zlib.crc32(document[start:start + max_tokens]))
                             for piece, start in enumerate(range(0, len(document), max_tokens))]
                row, piece, start, length, crc = map(np.array, zip(*rows))
                columns = [part.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
                if with_ids:
                    ends = np.append(0, np.cumsum(length)).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(documents).astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:len(columns)])

    return docs.select("doc_id", F.col(text_col).alias("text")).mapInArrow(
        batches, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else ""))


def _pack_groups(pieces: DataFrame, groups: int, max_tokens: int, **limits) -> DataFrame:
    """Pack ``groups`` random groups of pieces (numbered by ``row``) side by side."""
    columns = [c for c in pieces.columns if c not in ("pack", "offset", "fill")]

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("row", ignore_index=True)
        sequence, offset = best_fit(group["length"].to_numpy(), max_tokens, **limits)
        fill = np.bincount(sequence, group["length"])
        # The first piece of a sequence names it.
        first = group["row"].groupby(sequence).min().to_numpy()
        return group[columns].assign(pack=first[sequence], offset=offset, fill=fill[sequence].astype(np.int64))

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)
    return (pieces.select(*columns, F.pmod(F.xxhash64("row"), F.lit(groups)).alias("pack_group"))
            .groupBy("pack_group").applyInPandas(lambda g: pack(g.drop(columns="pack_group")), f"{schema}, pack bigint, offset bigint, fill bigint"))


def pack_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES, **limits) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a table of pieces with a ``length``.

    ``limits`` are those of ``best_fit`` (``max_documents``, ``max_attention``,
    ``weights``, ``rule``). An empty table gives an empty result; rows that repeat
    each other are packed each for itself. A column ``ids`` stays aside while places are chosen.
    """
    columns = pieces.columns
    stored = materialize(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    pieces = stored.drop("ids")
    groups = max(1, math.ceil(pieces.count() / group_pieces))
    packed = materialize(_pack_groups(pieces, groups, max_tokens, **limits), "packed")
    if groups > 1:
        slack = F.col("fill") < int(REPACK_BELOW * max_tokens)
        loose = packed.filter(slack)
        again = max(1, math.ceil(loose.count() / group_pieces))
        packed = packed.filter(~slack).unionByName(_pack_groups(loose, again, max_tokens, **limits))
    if "ids" in columns:
        packed = packed.join(stored.select("row", "ids"), "row")
    return packed.select(*columns, F.col("pack").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, vocabulary_file: str, max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False, **limits) -> DataFrame:
    """Tokenize and pack documents: one row per piece with its place in a sequence, and its token ids if wanted.

    A null text counts as empty and takes one token, its separator. Other columns
    are ignored. Offsets in a sequence leave no gap.
    """
    return pack_pieces(document_pieces(docs, vocabulary_file, max_tokens, with_ids=with_ids), max_tokens, **limits)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The ``documents`` table packed into sequences of at most 4096 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` (default: the environment
    variable TOKENIZER_DIR).
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), vocabulary)
