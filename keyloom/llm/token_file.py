"""Compressed token-id files: documents in id order, in checksummed blocks.

A file set is a Parquet folder with one row per block: ``part`` and ``first_id``
order the blocks, ``doc_ids`` and ``lengths`` list the whole documents in it, and
``block`` holds their ids, compressed by the adaptive range coder. Every block
can be read alone; a damaged one fails its checksum instead of giving wrong ids.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.id_coder import decode_block, encode_block
from keyloom.llm.word_tokens import load_tokenizer
from keyloom.session import scratch_path
from keyloom.sources.tables import read_table

BLOCK_IDS = 2 << 20
END_ID = 2
BLOCK_SCHEMA = "part int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, block binary"


def write_token_file(docs: DataFrame, path: str, vocabulary_file: str, end_id: int = END_ID,
                     block_ids: int = BLOCK_IDS, text_col: str = "text") -> None:
    """Tokenize whole texts, end each with ``end_id`` and write them in ascending ``doc_id`` order.

    Null texts count as empty; a null id comes first; rows with the same id follow
    each other. A block closes once it holds ``block_ids`` ids, so a document is
    never split. Fails if ``path`` exists.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_file)
    name = os.path.basename(vocabulary_file)

    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part_number = load_tokenizer(SparkFiles.get(name)), TaskContext.get().partitionId()
        first_id, waiting, doc_ids, lengths = 0, [], [], []

        def close() -> pa.RecordBatch:
            row = {"part": part_number, "first_id": first_id, "doc_ids": doc_ids, "lengths": lengths,
                   "block": encode_block(np.concatenate(waiting))}
            return pa.RecordBatch.from_pylist([row], schema=pa.schema(
                [("part", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                 ("lengths", pa.list_(pa.int64())), ("block", pa.binary())]))

        for part in parts:
            for first, bounds, ids in tokenizer.encode(part.column(1)):
                sizes = np.diff(bounds) + 1
                ids = np.insert(ids, bounds[1:], end_id)
                ends = np.cumsum(sizes)
                names = part.column(0).slice(first, len(sizes)).to_pylist()
                done = 0
                while done < len(sizes):
                    start = ends[done] - sizes[done]
                    last = min(len(sizes), int(np.searchsorted(ends, start + block_ids - sum(lengths))) + 1)
                    waiting.append(ids[start:ends[last - 1]])
                    doc_ids += names[done:last]
                    lengths += sizes[done:last].tolist()
                    done = last
                    if sum(lengths) >= block_ids:
                        yield close()
                        first_id, waiting, doc_ids, lengths = first_id + sum(lengths), [], [], []
        if waiting:
            yield close()

    ordered = docs.select("doc_id", F.col(text_col).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, all from the decoded blocks.

    ``start`` counts the ids of all documents before it; the checksum covers the
    ids as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)

    def documents(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for part_number, first_id, lengths, doc_ids, block in zip(*(part.column(k) for k in range(5))):
                data = decode_block(block.as_py()).astype("<u4")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                crc = [zlib.crc32(data[end - size:end]) for size, end in zip(sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(part_number, len(sizes)), doc_ids.values, pa.array(ends - sizes + first_id.as_py()),
                     pa.array(sizes), pa.array(crc, pa.int64())], names=["part", "doc_id", "place", "n_tokens", "ids_crc32"])

    # One row per written partition: few enough for a single running sum.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("offset"))
    rows = blocks.select("part", "first_id", "lengths", "doc_ids", "block").mapInArrow(
        documents, "part int, doc_id bigint, place bigint, n_tokens bigint, ids_crc32 bigint")
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("place") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_file(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write the ``documents`` table as a token file and report what reads back from it.

    ``tokenizer_dir`` holds ``word_bpe_49k.json`` (default: the environment variable
    TOKENIZER_DIR); ``path`` defaults to a new folder in the shared working folder.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = path or scratch_path(spark, "token-file")
    write_token_file(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), path, vocabulary)
    return read_token_file(spark, path)
