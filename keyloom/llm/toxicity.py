"""Toxicity scores from a subsequence-kernel machine over words.

Labels mark whole documents, but a few words make them toxic. Training first
finds words that toxic documents use in significantly more places than others do;
places are told apart by the neighbouring words, so a passage that was copied into
many documents counts once. A support vector machine with a gap-tolerant
subsequence kernel learns what those words have in common against the words of
clean text, looks again for words it now recognizes in toxic documents, and is
trained once more.

Insults made of ordinary words are learned from word sequences: a second machine
compares stretches of three words by the ordered word pairs they share, one word may
stand between, and is trained on stretches of toxic documents that hold a pair
which such documents use significantly more often. If there is no such pair, words alone decide.

A logistic curve over the most toxic words and the most toxic stretch of a document, fitted
on the labels, turns them into a score from 0 to 1.

The model is fitted on a bounded sample of labelled documents; it is small and is
sent to every task. Scoring reads every text whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.llm.string_kernel import SLOTS, sequence_features, train_machine, word_codes, word_features, word_margins
from keyloom.sources.tables import read_table

TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 3_000
SAMPLE_TEXT_CHARS = 20_000
CLEAN_WORDS = 12_000
# At most this many toxic stretches, clean ones, and clean ones that resemble toxic ones train the phrase machine.
PHRASES = 4_000
LANDMARKS = 160
TOP_WORDS = 4
PORTION_ROWS = 250
PORTION_PLACES = 100_000
THRESHOLD = 0.7
# Letters and digits, with marks between them: an insult with marks put in stays one word.
WORD = re.compile(r"[^\W_]+(?:[^\w\s]+[^\W_]+)*")
# Three or more single letters with a gap between each: one word, spelled out.
SPELLED = re.compile(r"(?<!\S)(?:\w\s){2,}\w(?!\S)")


class Model(NamedTuple):
    """Two machines, each a weight per subsequence and an offset, and the logistic curve over a document's margins.

    ``phrase_weights`` is None if no insult of several words was found.
    """

    weights: np.ndarray
    offset: float
    phrase_weights: np.ndarray | None
    phrase_offset: float
    curve: np.ndarray


def split_words(text: str) -> list[str]:
    """The lower-case words of a text; spelled-out words are joined."""
    return WORD.findall(SPELLED.sub(lambda m: re.sub(r"\s", "", m[0]), text.lower()))


def _document_rows(margins: np.ndarray, documents: np.ndarray, words: np.ndarray, phrases: np.ndarray) -> np.ndarray:
    """Per document its highest word margins, its phrase verdict and how many different words it has, as inputs of the curve."""
    count = len(phrases)
    pairs = np.unique(documents * np.int64(len(margins) or 1) + words)
    documents, words = np.divmod(pairs, len(margins) or 1)
    order = np.lexsort((-margins[words], documents))
    documents, found = documents[order], margins[words][order]
    starts = np.searchsorted(documents, np.arange(count + 1))
    rank = np.arange(len(found)) - starts[documents]
    rows = np.full((count, TOP_WORDS + 3), -2.0)
    top = rank < TOP_WORDS
    rows[documents[top], rank[top]] = np.clip(found[top], -2, 1)
    rows[:, -3], rows[:, -2], rows[:, -1] = phrases, np.log1p(np.diff(starts)), 1
    return rows


def _fit_curve(rows: np.ndarray, toxic: np.ndarray, penalty: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps."""
    curve = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-rows @ curve))
        step = np.linalg.solve((rows * (chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(curve)),
                               rows.T @ (chance - toxic) + penalty * curve)
        curve -= step
        if np.abs(step).max() < 1e-6:
            break
    return curve


def _places(items: np.ndarray, before: np.ndarray, after: np.ndarray, words: int, size: int) -> np.ndarray:
    """In how many different surroundings each of ``size`` items stands; ``words`` is the number of different words."""
    around = before * np.int64(words) + after
    order = np.lexsort((around, items))
    items, around = items[order], around[order]
    new = np.append(True, (items[1:] != items[:-1]) | (around[1:] != around[:-1]))[:len(items)]
    return np.bincount(items[new], minlength=size)


def _likelihood_ratio(bad: np.ndarray, good: np.ndarray, usual: float) -> tuple[np.ndarray, np.ndarray]:
    """How surely toxic text's share in something is not the ``usual`` one, and whether it is far larger."""
    seen = np.maximum(bad + good, 1)
    ratio = bad * np.log(np.maximum(bad, 1) / (seen * usual)) + good * np.log(np.maximum(good, 1) / (seen * (1 - usual)))
    return ratio, bad * (1 - usual) > 4 * usual * good


def _phrase_verdicts(names: list[str], words: np.ndarray, documents: np.ndarray, count: int,
                     weights: np.ndarray | None, offset: float) -> np.ndarray:
    """Per document the verdict on its most toxic stretch of words, from 0 (none) to 2."""
    verdicts = np.zeros(count)
    if weights is not None:
        codes = word_codes(names)
        for first in range(0, len(words), PORTION_PLACES):
            starts = np.arange(first, min(first + PORTION_PLACES, len(words)))
            margins = sequence_features(codes, words, documents, starts).dot(weights) + offset
            np.maximum.at(verdicts, documents[starts], np.clip(margins, -1, 1) + 1)
    return verdicts


def _common_pairs(codes: np.ndarray, words: np.ndarray, documents: np.ndarray, places: np.ndarray,
                  wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches from ``places`` hold a pair whose slot is ``wanted``, and the slot; found in portions of bounded size."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for first in range(0, len(places), PORTION_PLACES):
        starts = places[first:first + PORTION_PLACES]
        features = sequence_features(codes, words, documents, starts)
        kept = wanted[features.slot]
        found.append((starts[features.word[kept]], features.slot[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def _train_phrases(names: list[str], words: np.ndarray, documents: np.ndarray, of_toxic: np.ndarray,
                   insults: np.ndarray, usual: float) -> tuple[np.ndarray | None, float]:
    """The machine over stretches of words.

    ``insults`` are words that are toxic by themselves, ``usual`` is the share of toxic text in all places.
    """
    codes, toxic, clean = word_codes(names), np.flatnonzero(of_toxic), np.flatnonzero(~of_toxic)
    seen = np.zeros(SLOTS, np.int64)
    for first in range(0, len(toxic), PORTION_PLACES):
        seen += np.bincount(sequence_features(codes, words, documents, toxic[first:first + PORTION_PLACES]).slot, minlength=SLOTS)
    # A pair is counted in two stretches as a rule, so twice the evidence that a word needs is asked for.
    evidence = 2 * np.log(SLOTS)
    # Rarer pairs could not reach it even if no clean text had them.
    often = seen * -np.log(usual) > evidence
    around = lambda place, step: np.take(words, place + step, mode="clip")
    pairs = [_common_pairs(codes, words, documents, places, often) for places in (toxic, clean)]
    bad, good = (_places(slot, around(place, -1), around(place, 3), len(names), SLOTS) for place, slot in pairs)
    ratio, odd = _likelihood_ratio(bad, good, usual)
    (place, slot), (clean_place, clean_slot) = pairs
    plain = ~np.isin(np.stack([around(place, step) for step in range(3)]), insults).any(axis=0)
    wanted = np.unique(place[(odd & (ratio > evidence))[slot] & plain])
    if not len(wanted):
        return None, 0.0
    rng = np.random.default_rng(0)
    # Clean stretches that share a pair with the wanted ones show which pairs are harmless.
    close = np.unique(clean_place[np.isin(clean_slot, slot[np.isin(place, wanted)])])
    wanted, close = rng.permutation(wanted)[:PHRASES], rng.permutation(close)[:PHRASES]
    others = np.union1d(close, rng.choice(clean, PHRASES))
    target = np.repeat([1.0, -1.0], [len(wanted), len(others)])
    importance = np.repeat([0.5 / len(wanted), 0.5 / len(others)], [len(wanted), len(others)]) * len(target)
    landmarks = np.concatenate([np.arange(len(wanted))[:LANDMARKS], len(wanted) + rng.permutation(len(others))[:LANDMARKS]])
    features = sequence_features(codes, words, documents, np.concatenate([wanted, others]))
    weights, offset = train_machine(features, target, importance, landmarks)
    return weights.astype(np.float32), offset


def train(texts: list[str], toxic: np.ndarray) -> Model:
    """Fit the model to labelled texts. Without toxic examples, or without clean ones, every score is the same."""
    ids: dict[str, int] = {}
    split = [np.array([ids.setdefault(word, len(ids)) for word in split_words(text)], np.int64) for text in texts]
    words = np.concatenate([*split, np.empty(0, np.int64)])
    documents = np.repeat(np.arange(len(split)), [len(part) for part in split])
    of_toxic, size = toxic[documents].astype(bool), len(ids)
    before, after = np.append(0, words[:-1])[:len(words)], np.append(words[1:], 0)[:len(words)]
    bad, good = (_places(words[own], before[own], after[own], size, size) for own in (of_toxic, ~of_toxic))
    names, weights, offset, phrase_weights, phrase_offset = list(ids), np.zeros(SLOTS), -2.0, None, 0.0
    if bad.any() and good.any():
        usual = bad.sum() / (bad.sum() + good.sum())
        ratio, odd = _likelihood_ratio(bad, good, usual)
        insults = np.flatnonzero(odd & (ratio > np.log(size)))
        if not len(insults):
            insults = np.flatnonzero(odd & (ratio == ratio[odd].max(initial=0)))
        rng = np.random.default_rng(0)
        others = rng.permutation(np.setdiff1d(np.flatnonzero(good), insults))[:CLEAN_WORDS]
        for _ in range(3 if len(insults) else 0):
            chosen = np.concatenate([insults, others])
            target = np.repeat([1.0, -1.0], [len(insults), len(others)])
            importance = np.log1p(np.concatenate([bad[insults], good[others]]))
            importance[:len(insults)] *= 0.3 * importance[len(insults):].sum() / importance[:len(insults)].sum()
            landmarks = np.concatenate([np.argsort(-bad[insults], kind="stable")[:LANDMARKS],
                                        len(insults) + rng.permutation(len(others))[:LANDMARKS]])
            weights, offset = train_machine(word_features([names[word] for word in chosen]), target, importance, landmarks)
            margins = word_margins(names, weights, offset)
            found = np.flatnonzero((margins > -0.5) & odd & (ratio > 3))
            insults = np.union1d(insults, found)
            close = np.flatnonzero((margins > -0.5) & (good > 0))
            others = np.setdiff1d(np.union1d(others, close), insults)
        phrase_weights, phrase_offset = _train_phrases(names, words, documents, of_toxic, insults, usual)
    verdicts = _phrase_verdicts(names, words, documents, len(texts), phrase_weights, phrase_offset)
    rows = _document_rows(word_margins(names, weights, offset), documents, words, verdicts)
    return Model(weights.astype(np.float32), offset, phrase_weights, phrase_offset, _fit_curve(rows, toxic))


def score_texts(texts: list[str], model: Model) -> np.ndarray:
    """Toxicity of each text from 0 to 1; an empty text gets the score of a text without words."""
    ids: dict[str, int] = {}
    split = [[ids.setdefault(word, len(ids)) for word in split_words(text)] for text in texts]
    words = np.array([word for part in split for word in part], np.int64)
    documents = np.repeat(np.arange(len(split)), [len(part) for part in split])
    names = list(ids)
    verdicts = _phrase_verdicts(names, words, documents, len(texts), model.phrase_weights, model.phrase_offset)
    rows = _document_rows(word_margins(names, model.weights, model.offset), documents, words, verdicts)
    return 1 / (1 + np.exp(-rows @ model.curve))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a sample of the labelled documents.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (null: not
    labelled). The sample is bounded: up to TOXIC_SAMPLE toxic and CLEAN_SAMPLE clean
    documents in the order of a hash of their ids, those with a text of at most
    SAMPLE_TEXT_CHARS characters.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    some = lambda rows, most: rows.orderBy(F.xxhash64("doc_id")).limit(most)
    chosen = some(known.filter("toxic"), TOXIC_SAMPLE).unionByName(some(known.filter("NOT toxic"), CLEAN_SAMPLE))
    rows = (docs.select("doc_id", "text").filter(F.char_length("text") <= SAMPLE_TEXT_CHARS)
            .join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "toxic")
            .limit(2 * (TOXIC_SAMPLE + CLEAN_SAMPLE)).collect())
    return train([row.text for row in rows], np.array([row.toxic for row in rows], np.float64))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) for every row.

    Only the text is looked at. Null texts count as empty; repeated rows score alike;
    other columns are ignored.
    """
    def scores(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, len(part), PORTION_ROWS):
                rows = part.slice(first, PORTION_ROWS)
                score = score_texts([text or "" for text in rows.column(1).to_pylist()], model)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score)], names=["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(scores, "doc_id bigint, score double")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def drop_toxic(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``threshold``."""
    text = docs.columns.index("text")

    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for first in range(0, len(part), PORTION_ROWS):
                rows = part.slice(first, PORTION_ROWS)
                yield rows.filter(pa.array(score_texts([t or "" for t in rows.column(text).to_pylist()], model) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for evaluation: about a third of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from the labels that are not held out."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"])
    model = fit_toxicity(docs, labels.filter(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
