"""Segment words into the pieces of a public subword vocabulary, many words at a time.

Words of equal length form one matrix of code points and advance together. Hashes of all their
substrings are looked up among the sorted hashes of the pieces, behind a bit table that turns
most of them away. One pass finds the best segmentation, another sums over all segmentations.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np

from commerce_spark.llm import hashing

MODEL_FILE = "piece_bpe_32k.model"
SPACE = 0x2581
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = 20


def default_model() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


class Pieces:
    """A SentencePiece vocabulary: ``texts`` by id, ``scores`` (log-probabilities) and ``byte_ids``.

    A vocabulary built by merging has ranks in place of scores; these become log-probabilities by
    Zipf's law. Characters outside the vocabulary cost more than any piece and become bytes.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.byte_ids = np.zeros(256, np.int64)
        for i in ids:
            if model.is_byte(i):
                self.byte_ids[int(self.texts[i][3:5], 16)] = i
        usable = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in usable])
        if np.array_equal(scores, np.round(scores)):
            scores = -np.log(10 - np.maximum(scores, -len(scores)))
        keys = np.empty(len(usable), np.uint64)
        for at, words in by_length([self.texts[i] for i in usable]):
            keys[at] = self._key(self.codes(words))
        order = np.argsort(keys)
        self.keys, self.ids, self.scores = keys[order], np.array(usable)[order], scores[order]
        self.longest = max(len(self.texts[i]) for i in usable)
        self.powers = np.cumprod(np.array([1] + [int(_BASE)] * self.longest, np.uint64))
        self.unknown = scores.min() - 10
        self.flags = hashing.bit_filter((self.keys >> np.uint64(64 - _BITS)).astype(np.int64), _BITS)

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Code points of words of equal length, one row each."""
        return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def _key(codes: np.ndarray) -> np.ndarray:
        value = np.zeros(codes.shape[0], np.uint64)
        for column in codes.T.astype(np.uint64):
            value = value * _BASE + column + np.uint64(1)
        return hashing.mix(value + np.uint64(codes.shape[1] - 1))

    def found(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Pieces within the words, by where they end: start, end, rows, and places in ``keys``."""
        columns = codes.T.astype(np.uint64) + np.uint64(1)
        for end in range(1, len(columns) + 1):
            value = np.zeros(codes.shape[0], np.uint64)
            for start in range(end - 1, max(-1, end - 1 - self.longest), -1):
                value = value + columns[start] * self.powers[end - 1 - start]
                key = hashing.mix(value + np.uint64(end - start - 1))
                rows = np.flatnonzero(hashing.may_contain(self.flags, _BITS, key))
                if len(rows):
                    at = np.minimum(np.searchsorted(self.keys, key[rows]), len(self.keys) - 1)
                    hit = self.keys[at] == key[rows]
                    yield start, end, rows[hit], at[hit]

    def best(self, codes: np.ndarray) -> list[np.ndarray]:
        """The ids of the most probable segmentation of each word; -1 stands for a character outside
        the vocabulary. Of equal ones, the one with the shorter last piece wins."""
        n, length = codes.shape
        score = np.full((length + 1, n), -np.inf)
        score[0] = 0
        back, piece = np.zeros((length + 1, n), np.int32), np.full((length + 1, n), -1, np.int32)
        reached = 0
        for start, end, rows, at in self.found(codes):
            for j in range(reached + 1, end + 1):
                score[j], back[j] = score[j - 1] + self.unknown, j - 1
            reached = max(reached, end)
            new = score[start, rows] + self.scores[at]
            better = new > score[end, rows]
            rows, at = rows[better], at[better]
            score[end, rows], back[end, rows], piece[end, rows] = new[better], start, self.ids[at]
        for j in range(reached + 1, length + 1):
            back[j] = j - 1
        at, steps = np.full(n, length), []
        while (at > 0).any():
            live = at > 0
            steps.append(np.where(live, piece[at, np.arange(n)], -2))
            at = np.where(live, back[at, np.arange(n)], 0)
        steps = np.array(steps[::-1]).reshape(-1, n).T
        return [row[row != -2] for row in steps]

    def log_likelihoods(self, codes: np.ndarray, chances: np.ndarray, unknown: float) -> np.ndarray:
        """Log-probability of each word under each column of ``chances`` (by place in ``keys``), summed
        over all segmentations."""
        n, length = codes.shape
        total = np.zeros((length + 1, n, chances.shape[1]))
        total[0] = 1
        scale, reached = np.zeros(n), 0

        def finish(upto: int) -> None:  # keep the sums near 1, however long the word
            nonlocal reached, scale
            while reached < upto:
                if reached:
                    most = total[reached].max(axis=1)
                    total[max(0, reached - self.longest):reached + 1] /= most[:, None]
                    scale += np.log(most)
                reached += 1
                total[reached] = total[reached - 1] * unknown

        for start, end, rows, at in self.found(codes):
            finish(end)
            total[end, rows] += total[start, rows] * chances[at]
        finish(length)
        return np.log(total[length]) + scale[:, None]


def by_length(words: list[str], most_codes: int = 1 << 17) -> Iterator[tuple[list[int], list[str]]]:
    """Places and words of equal length, in blocks of bounded size."""
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    first = 0
    while first < len(order):
        size = len(words[order[first]])
        last = first
        while last < len(order) and len(words[order[last]]) == size and (last - first) * size < most_codes:
            last += 1
        yield order[first:last], [words[i] for i in order[first:last]]
        first = last


class Remembered:
    """Numbers words and keeps what ``compute`` returns for them, until ``limit`` words are known."""

    def __init__(self, compute: Callable[[list[str]], list], limit: int = 300_000):
        self.compute, self.limit, self.places, self.values = compute, limit, {}, []

    def look_up(self, texts: list[list[str]]) -> list[list[int]]:
        if len(self.places) > self.limit:
            self.places, self.values = {}, []
        places = self.places
        known = len(places)
        found = [[places.setdefault(w, len(places)) for w in words] for words in texts]
        if len(places) > known:
            self.values.extend(self.compute(list(places)[known:]))
        return found
