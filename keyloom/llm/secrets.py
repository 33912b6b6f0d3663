"""Find and redact credentials in text, with SQL functions only.

Three kinds have a pattern of their own: values assigned to a secret's name
(``assign``), access key ids (``access``) and long hexadecimal strings (``hex``).
Secrets without a known form are found by their randomness (``entropy``): over
every other long string of key characters a window slides one character at a
time, and the Shannon entropy of the characters in it follows from the counts of
the one that enters and the one that leaves. What random keys reach and words do
not depends on the character class, so hexadecimal, mixed, lower-case and upper-case
strings have their own thresholds. Slugs and paths are lower case with digits too, but
broken up by marks, so keys of a single case are looked for in unbroken runs. Known
example keys, alphabets and ids that are no secrets are let through.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.sources.tables import read_table

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ASSIGN = ASSIGNED + "[A-Za-z0-9+/_.=-]+"
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
KINDS = ["assign", "access", "hex", "entropy"]
MIN_ASSIGNED_CHARS = 8

KEY_LIKE = "[A-Za-z0-9+/_-]{20,}={0,2}"
WINDOW = 20
# Bits per character that random strings of a class exceed in a window of 20.
HEX_BITS, MIXED_BITS, LOWER_BITS, UPPER_BITS = 2.9, 3.7, 3.4, 3.4
# Published example keys, placeholders, and identifiers that are not secret.
ALLOWED = ("(?i)example|placeholder|changeme|your[_-]?(key|token|secret)|abcdefghijklm"
           "|^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$|^[0-9]+$|^sha(1|256|384|512)-")

SPANS = "array<struct<start:bigint,kind:int,stop:bigint>>"


def _pattern_spans(text: Column, pattern: str, kind: str, keep=None) -> Column:
    """(start, kind number, end) of the pattern's matches, in code points.

    The pieces between the matches and the matches themselves alternate, so their
    lengths add up to the positions. ``keep(match)`` can turn matches down.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["piece"])
        stop = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        wanted = part["match"].isNotNull() & (keep(part["match"]) if keep else F.lit(True))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(wanted, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPANS).alias("found"))
    found = F.aggregate(parts, first, lambda s, p: step(s, p).cast(f"struct<at:bigint,found:{SPANS}>"), lambda s: s["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def window_entropy(text: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of ``text``.

    With n_c occurrences of c in the window, the entropy is log2(window) less the
    sum of n_c log2(n_c) over the window. One step changes two of the counts, so the
    time grows with the text's length only. Null for texts shorter than the window.
    """
    terms = [0.0, *(n * math.log2(n) for n in range(1, window + 1))]
    changes = F.array(*[F.lit(high - low) for low, high in zip(terms, terms[1:])])
    count = lambda within, letter, size: F.lit(size) - F.char_length(F.replace(within, letter, F.lit("")))

    def step(state: Column, letter: Column) -> Column:
        within, kept = state["within"], F.substring(state["within"], 2, window - 1)
        total = (state["total"] - F.get(changes, count(within, F.left(within, F.lit(1)), window) - 1)
                 + F.get(changes, count(kept, letter, window - 1)))
        return F.struct(F.concat(kept, letter).alias("within"), total.alias("total"), (state["read"] + 1).alias("read"))

    def lowest(state: Column, letter: Column) -> Column:
        new = step(state["last"], letter)
        return F.struct(new.alias("last"), F.when(state["last"]["read"] >= window, F.least(state["lowest"], state["last"]["total"])).alias("lowest"))

    # The window starts out full of characters that differ from each other; they leave it one by one.
    start = F.struct(F.lit("".join(chr(0xE000 + k) for k in range(window))).alias("within"), F.lit(0.0).alias("total"), F.lit(0).alias("read"))
    first = F.struct(start.alias("last"), F.lit(None).cast("double").alias("lowest"))
    bits = lambda state: F.log2(F.lit(float(window))) - F.least(state["lowest"], state["last"]["total"]) / window
    return F.when(F.char_length(text) >= window, F.aggregate(F.split(text, ""), first, lowest, bits))


def looks_random(text: Column) -> Column:
    """Whether a string of key characters has a window as random as a key of its class and is not allow-listed."""
    is_hex = text.rlike("^[0-9A-Fa-f]+$")
    mixed = text.rlike("[0-9]") & text.rlike("[a-z]") & text.rlike("[A-Z]")

    def has_run(letters: str, bits: float) -> Column:
        runs = F.regexp_extract_all(text, F.lit(f"[{letters}0-9]{{{WINDOW},}}"), F.lit(0))
        return F.exists(runs, lambda run: run.rlike("[0-9]") & run.rlike(f"[{letters}]") & (window_entropy(run) >= bits))

    return (text.rlike("[0-9]") & ~text.rlike(ALLOWED)
            & F.when(is_hex, window_entropy(text) >= HEX_BITS).when(mixed & (window_entropy(text) >= MIXED_BITS), True)
            .otherwise(has_run("a-z", LOWER_BITS) | has_run("A-Z", UPPER_BITS)))


def secret_spans(text: Column) -> Column:
    """All secrets of a text as an array of (start, kind number, stop), ordered by start, then kind."""
    value_chars = lambda match: F.char_length(F.regexp_replace(match, "^" + ASSIGNED, "")) >= MIN_ASSIGNED_CHARS
    known = F.concat(_pattern_spans(text, ASSIGN, "assign", value_chars), _pattern_spans(text, ACCESS, "access"), _pattern_spans(text, HEX, "hex"))
    random = F.when(text.rlike(r"[0-9]") & text.rlike(KEY_LIKE), _pattern_spans(text, KEY_LIKE, "entropy", looks_random)).otherwise(F.array().cast(SPANS))
    return F.struct(known.alias("known"), random.alias("random"))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets") -> DataFrame:
    """Add the spans found in ``text_col`` as the column ``into``; all other columns stay.

    A null text has none. An ``entropy`` span that overlaps a span of another kind
    is left out, since the secret is already known.
    """
    found = docs.withColumn(into, secret_spans(F.coalesce(F.col(text_col), F.lit(""))))
    known, random = F.col(into)["known"], F.col(into)["random"]
    new = F.filter(random, lambda r: ~F.exists(known, lambda k: (k["start"] < r["stop"]) & (r["start"] < k["stop"])))
    return found.withColumn(into, F.array_sort(F.concat(known, new)))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace every secret by ``[SECRET]``; overlapping ones together by a single mark. Other text and columns stay."""
    text, spans = F.col(text_col), "found secret spans"

    def step(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"),
                        F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit("[SECRET]")))
                        .otherwise(state["out"]).alias("out"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(spans, first, step, lambda s: F.concat(s["out"], F.substring(text, s["at"].cast("int") + 1, F.char_length(text))))
    return find_secrets(docs, text_col, spans).withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)


def secret_report(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Per row its ``doc_id``, the number of spans of each patterned kind, their digest, and all ``spans``.

    A span is written ``kind:start:end`` in code points, end exclusive. Rows without
    secrets have an empty list; repeated rows are reported each for itself.
    """
    def written(spans: Column) -> Column:
        names = F.array(*[F.lit(kind) for kind in KINDS])
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    patterned = F.filter("secrets", lambda s: s["kind"] != KINDS.index("entropy"))
    return find_secrets(docs.select("doc_id", text_col), text_col).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(written(patterned), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table, one row per document."""
    return secret_report(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
