"""A support vector machine over words with a gap-tolerant subsequence kernel.

Two words are similar as far as they share subsequences of three characters.
A subsequence may skip characters, and each skipped one makes it count less, so
``id-iot`` and ``idioot`` stay close to ``idiot``. The kernel is approximated from a
set of landmark words (Nyström): a word is described by its similarity to each
landmark, whitened by the landmarks' similarity to each other, and a linear
machine is trained on that. Since the kernel is a dot product of subsequence
weights, the trained machine folds into a single weight per (hashed) subsequence.

The same kernel compares short stretches of text, with whole words in the place of characters.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

SLOTS = 1 << 18
DECAY = 0.6
PORTION = 5_000
# Places of the characters after the first one: three or four characters, some skipped.
SHAPES = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4), (1, 2, 3), (1, 2, 4), (1, 3, 4), (2, 3, 4)]


class WordFeatures(NamedTuple):
    """Subsequences of many words: the word each belongs to, its slot and its weight; weights of a word have length one."""

    word: np.ndarray
    slot: np.ndarray
    weight: np.ndarray
    words: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """One value per word for a weight per slot."""
        return np.bincount(self.word, self.weight * weights[self.slot], self.words)


def word_features(words: list[str]) -> WordFeatures:
    """Subsequence features of ``words``; the edges of a word count as characters."""
    text = np.frombuffer("".join(f"\x02{word}\x03" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))  # characters up to the word's end
    found = []
    for shape in SHAPES:
        first = np.flatnonzero(left > shape[-1])
        key = text[first]
        for place in shape:
            key = (key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)) ^ text[first + place]
        key = key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)
        skipped = shape[-1] - len(shape)
        found.append((word[first], key.astype(np.int64), np.full(len(first), DECAY**skipped)))
    word, slot, weight = (np.concatenate(column) for column in zip(*found))
    length = np.sqrt(np.bincount(word, weight**2, len(words)))
    return WordFeatures(word, slot, weight / length[word], len(words))


def word_codes(names: list[str]) -> np.ndarray:
    """A number for each word that is the same in every text."""
    return np.fromiter((zlib.crc32(name.encode("utf-8", "replace")) for name in names), np.uint64, len(names))


def sequence_features(codes: np.ndarray, words: np.ndarray, documents: np.ndarray, starts: np.ndarray) -> WordFeatures:
    """Ordered word pairs of the stretches of three words that begin at ``starts``.

    ``words`` holds the word at each place as a number into ``codes``, ``documents`` the place's text; stretches end with the text.
    """
    found = []
    for first, second, weight in ((0, 1, 1.0), (1, 2, 1.0), (0, 2, DECAY)):
        number = np.flatnonzero(starts < len(words) - second)
        number = number[documents[starts[number]] == documents[starts[number] + second]]
        start = starts[number]
        key = (codes[words[start + first]] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(7)) ^ codes[words[start + second]]
        found.append((number, (key * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)).astype(np.int64), np.full(len(start), weight)))
    word, slot, weight = (np.concatenate(column) for column in zip(*found))
    length = np.sqrt(np.bincount(word, weight**2, len(starts)))
    return WordFeatures(word, slot, weight / length[word], len(starts))


def word_margins(words: list[str], weights: np.ndarray, offset: float) -> np.ndarray:
    """The machine's verdict on each word, in portions of bounded size: above 0 on one side, below on the other."""
    portions = [word_features(words[k:k + PORTION]).dot(weights) for k in range(0, len(words), PORTION)]
    return np.concatenate([*portions, np.empty(0)]) + offset


def train_machine(features: WordFeatures, target: np.ndarray, importance: np.ndarray, landmarks: np.ndarray,
                  ridge: float = 1e-2, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Weights per slot and the offset of a squared-hinge machine; ``target`` is 1 or -1 per word.

    ``importance`` weighs the words, ``landmarks`` are the numbers of the landmark words.
    """
    similar = np.empty((features.words, len(landmarks)))
    folded, own = np.zeros(SLOTS), [np.flatnonzero(features.word == word) for word in landmarks]
    for column, part in enumerate(own):
        np.add.at(folded, features.slot[part], features.weight[part])
        similar[:, column] = features.dot(folded)
        folded[features.slot[part]] = 0
    values, vectors = np.linalg.eigh(similar[landmarks] + 1e-6 * np.eye(len(landmarks)))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    points = np.column_stack([similar @ whiten, np.ones(features.words)])
    solution = np.zeros(points.shape[1])
    penalty = ridge * importance.sum() / features.words * np.eye(points.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(rounds):  # Newton steps; only words inside the margin pull
        inside = points @ solution * target < 1
        part = points[inside] * importance[inside, None]
        new = np.linalg.solve(part.T @ points[inside] + penalty, part.T @ target[inside])
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    alpha = whiten @ solution[:-1]
    for part, share in zip(own, alpha):
        np.add.at(folded, features.slot[part], features.weight[part] * share)
    return folded, float(solution[-1])
