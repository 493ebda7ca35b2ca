"""A language model that predicts texts bit by bit, mixing the predictions of several contexts.

A text is its words in sequence, each closed by a space, and one more space at
the end.  For each of the eight bits of a byte, every context (the last bytes
of the word, of the running text, or the word so far with the one or two words
before it) has counted in the training texts how often a 1 and a 0 followed.
The log odds of these counts are added up with weights of the gate that the bit
belongs to, and a last table maps the result to what was seen in practice.
Weights and the last table are learnt online from texts without their own share
of the counts, and then stay fixed, so that a text's score doesn't depend on
what was scored before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from acqlens.llm.words import Words, byte_values, mixed, span_hashes

#: Bytes of the word before the current one that a context looks at; the last takes in the whole word so far.
IN_WORD = (0, 1, 2, 3, 4, 1 << 30)
#: Bytes of the running text that a context looks at, and the words before the current one that contexts add to it.
RUNNING, WORDS_BEFORE = 6, (1, 2)
CONTEXTS = len(IN_WORD) + 1 + len(WORDS_BEFORE)
#: Weight sets: by the byte's place in its word, up to the last, and by how many contexts have been seen.
PLACES, SEEN = 6, CONTEXTS + 1
#: Steps of the refining table, from log odds of -8 to 8.
STEPS = 33
PRIOR = 0.4
CLOSE = 0x20
#: Log odds travel as whole numbers of this fraction.
FRACTION = 8


@dataclass
class Sequence:
    """Texts one after the other; each byte's text, the keys of its contexts (context, byte) and its place in its word."""

    data: np.ndarray
    text: np.ndarray
    keys: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Sequence:
        """A key is a hash of the context with the byte that follows in its last eight bits."""
        ends_at = words.first[1:]  # a text's end is a word without letters
        starts, ends = np.insert(words.starts, ends_at, 0), np.insert(words.ends, ends_at, 0)
        text = np.insert(words.text, ends_at, np.arange(len(ends_at)))
        sizes = ends - starts + 1
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(first[-1]) - np.repeat(first[:-1] - starts, sizes)
        data = np.append(words.data, CLOSE)[np.minimum(at, len(words.data))].astype(np.uint8)
        data[first[1:] - 1] = CLOSE

        word, at, values = np.repeat(np.arange(len(sizes)), sizes), np.arange(len(data)), byte_values(data)
        opening = np.searchsorted(text, text)  # the first word of each word's text
        begins = first[:-1][word]
        froms = [np.maximum(begins, at - n) for n in IN_WORD]
        froms.append(np.maximum(first[opening][word], at - RUNNING))
        froms += [first[np.maximum(np.arange(len(sizes)) - n, opening)][word] for n in WORDS_BEFORE]
        keys = np.stack([mixed(span_hashes(values, f, at) + np.uint64(i + 1)) for i, f in enumerate(froms)])
        return cls(data, text[word], (keys & ~np.uint64(255)) | data, at - begins)


def log_odds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the counts say for each bit of each key's byte, against the other value: with all of them, then without one of its own.

    keys: sorted and distinct, with all keys of each context.
    """
    out = np.empty((len(keys), 2, 8), np.int8)
    along = []
    for shift in range(8, -1, -1):
        node = keys >> np.uint64(shift)
        group = np.cumsum(np.append(False, node[1:] != node[:-1])[: len(node)])
        along.append(np.bincount(group, counts)[group])
    for bit in range(8):
        same, other = along[bit + 1], along[bit] - along[bit + 1]
        for k in range(2):
            odds = np.log((np.maximum(same - k, 0) + PRIOR) / (other + PRIOR))
            out[:, k, bit] = np.clip(np.rint(odds * FRACTION), -127, 127)
    return out


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class MixingModel:
    """Weights by gate and the refining table."""

    def __init__(self, values: np.ndarray | None = None):
        gates = PLACES * SEEN
        self.weights = np.full((gates, CONTEXTS), 0.3)
        self.refined = np.tile(squash(np.linspace(-8, 8, STEPS)), (gates, 1))
        if values is not None:
            self.weights, self.refined = values[: self.weights.size].reshape(gates, -1), values[self.weights.size :].reshape(gates, -1)

    def values(self) -> np.ndarray:
        return np.concatenate([self.weights.ravel(), self.refined.ravel()])

    def _mixed(self, place: np.ndarray, said: np.ndarray, bit: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each context's log odds of a 1, the gate, the mixed log odds, and their step in the refining table."""
        odds = said * np.where(bit == 1, 1 / FRACTION, -1 / FRACTION)
        gate = np.minimum(place, PLACES - 1) * SEEN + (said != 0).sum(axis=0)
        x = np.clip(np.einsum("ij,ji->i", self.weights[gate], odds), -7.99, 7.99)
        return odds, gate, x, np.rint((x + 8) * (STEPS - 1) / 16).astype(np.int64)

    def learn(self, data: np.ndarray, place: np.ndarray, said: np.ndarray, group: int = 4096, rate: float = 0.02) -> None:
        """One online pass; said[context, byte, bit] comes from log_odds, without the texts' own share."""
        for k in range(0, len(data), group):
            part = slice(k, k + group)
            for i in range(8):
                bit = ((data[part] >> (7 - i)) & 1).astype(np.int64)
                odds, gate, x, step = self._mixed(place[part], said[:, part, i], bit)
                off = bit - squash(x)
                seen = np.maximum(np.bincount(gate, minlength=len(self.weights)), 1)
                for c in range(CONTEXTS):
                    self.weights[:, c] += rate * np.bincount(gate, off * odds[c], len(self.weights)) / np.sqrt(seen)
                cell = gate * STEPS + step
                hits = np.bincount(cell, minlength=self.refined.size)
                ones = np.bincount(cell, bit, self.refined.size)
                flat = self.refined.reshape(-1)
                flat += (ones - hits * flat) / (hits + 50)

    def log10(self, data: np.ndarray, place: np.ndarray, said: np.ndarray) -> np.ndarray:
        """The logarithm of each byte's probability."""
        total = np.zeros(len(data))
        for i in range(8):
            bit = (data >> (7 - i)) & 1
            _, gate, x, step = self._mixed(place, said[:, :, i], bit)
            one = np.clip((squash(x) + self.refined[gate, step]) / 2, 1e-5, 1 - 1e-5)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total
