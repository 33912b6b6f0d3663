"""Near-duplicate documents by SimHash fingerprints with deletion variants.

A fingerprint has one bit for each of 64 positions: the majority over the hashes
of all word shingles of a text. Two texts are linked when their fingerprints
differ in at most ``max_bits`` places.

To find all links without comparing everything, a fingerprint is cut into so few
segments that at least one of them differs by one bit at most. Each segment is
indexed once per position with that one bit left out; two segments that differ by
at most one bit agree in such a variant, so an equality join on (segment,
position, remaining bits) meets every linked pair, and the distance is verified in
the join itself. Equal fingerprints are collapsed before, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.components import connected_components
from keyloom.session import materialize
from keyloom.sources.tables import read_table

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no words."""
    words = text.lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(line, np.uint8) == 32), len(line)).tolist()
    starts = [0, *(end + 1 for end in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[lo:hi], SEED) for lo, hi in zip(starts, ends[shingle_words - 1:] or ends[-1:])], np.uint64)
    set_bits = np.zeros(BITS, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        set_bits += np.unpackbits(hashes[first:first + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_bits * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint as a signed 64-bit number (null text: no words)."""
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            codes = np.array([fingerprint(text.as_py() or b"", shingle_words) for text in part.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(codes.view(np.int64))], names=["doc_id", "code"])

    return (docs.select("doc_id", F.encode(F.col(text_col), "UTF-8").alias("text"))
            .mapInArrow(batches, "doc_id bigint, code bigint"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, number of bits) of the fewest segments of which one differs by one bit at most."""
    count = max_bits // 2 + 1
    bounds = [BITS * k // count for k in range(count + 1)]
    return [(lo, hi - lo) for lo, hi in zip(bounds, bounds[1:])]


def _variants(codes: DataFrame, segments: list[tuple[int, int]]) -> DataFrame:
    """One row per code and left-out bit: ``gap`` (the bit) and ``rest`` (its segment without it)."""
    masks = F.array(*[
        F.struct(F.lit(lo + k).cast("byte").alias("gap"), F.lit(_signed(((1 << width) - 1) << lo & ~(1 << lo + k))).alias("mask"))
        for lo, width in segments for k in range(width)])
    return (codes.select("code", F.explode(masks).alias("variant"))
            .select("code", "variant.gap", F.col("code").bitwiseAND(F.col("variant.mask")).alias("rest")))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> BITS - 1 else value


def linked_codes(codes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct codes that differ in 1 to ``max_bits`` bits."""
    variants = _variants(codes, _segments(max_bits))
    # Spark takes the variants for as small as the codes, though there are 64 of each; merging keeps them out of the driver.
    a, b = variants.alias("a"), variants.hint("merge").alias("b")
    differing = F.col("a.code").bitwiseXOR(F.col("b.code"))
    # Equal segments agree in every variant; they count where the first bit is left out.
    once = (F.getbit(differing, F.col("a.gap")) == 1) | F.col("a.gap").isin([lo for lo, _ in _segments(max_bits)])
    return (a.join(b, (F.col("a.gap") == F.col("b.gap")) & (F.col("a.rest") == F.col("b.rest"))
                   & (F.col("a.code") < F.col("b.code")) & once & (F.bit_count(differing) <= max_bits))
            .select(F.col("a.code").alias("a"), F.col("b.code").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    text_col: str = "text") -> DataFrame:
    """The fingerprint and near-duplicate component of every document.

    One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id reachable over links. Null and empty texts
    have fingerprint zero and are linked like any other. Repeated rows fall into
    one component; other columns are ignored; an empty table gives an empty result.
    """
    docs = materialize(fingerprints(docs, shingle_words, text_col), "fingerprints")
    codes = docs.groupBy("code").agg(F.min("doc_id").alias("first_id"))
    codes = materialize(codes, "codes")
    labels = connected_components(linked_codes(codes.select("code"), max_bits))
    codes = codes.join(labels.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    smallest = codes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = codes.join(smallest, "component").select("code", "component_id")
    return docs.join(members, "code").select(
        "doc_id", F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
