"""SentencePiece encoding and decoding, many words at once in numpy.

A text is cut before each run of spaces and around characters that no longer
piece holds; no piece crosses such a cut.  Equal segments are encoded once,
and segments of equal length advance together: hashes of their substrings are
looked up in the sorted hashes of the pieces, which gives the score of every
span.  Unigram models then take the best path (Viterbi: vectorised maxima over
the spans that end at a position, with backpointers).  Models of merged pairs
don't choose the best path but merge the best pair again and again, so for
them the maxima select the next merge of every segment.

Characters without a piece become their UTF-8 bytes, so decoding gives back
every text exactly.  The character U+2581, which stands for a space in pieces,
is written in bytes too where a text holds it itself.

Defined results: null texts give null, empty ones no ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from acqlens.llm.words import mixed, slices, span_hashes

SPACE = 0x2581
#: Stands for a U+2581 of the text itself; above all characters.
OWN_SPACE = 0x110000
NONE = np.float32(-np.inf)
#: Merging longer segments goes through a heap instead of an array.
LONGEST_TOGETHER = 48
#: Encoded segments that a task remembers before it starts anew: enough for the common ones, which are soon found again.
REMEMBERED = 1 << 18
#: Bytes of text encoded at once; the arrays for them take many times as much memory.
SLICE_BYTES = 1 << 19
#: Ids decoded at once, for the same reason.
SLICE_IDS = 1 << 17

_UNIGRAM, _BPE = 1, 2
_NORMAL, _BYTE = 1, 6


def _values(codes: np.ndarray) -> np.ndarray:
    return mixed(codes.astype(np.uint64) + np.uint64(1))


class PieceModel:
    """The pieces of a .model file, ready to be sent to tasks."""

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[int], merges: bool, space_first: bool = True):
        self.merges, self.space_first = merges, space_first
        normal = [i for i, k in enumerate(kinds) if k == _NORMAL]
        codes = [np.array([ord(c) for c in pieces[i]], np.uint32) for i in normal]
        sizes = np.array([len(c) for c in codes])
        ends = np.cumsum(sizes)
        hashes = span_hashes(_values(np.concatenate(codes)), ends - sizes, ends)
        order = np.argsort(hashes)
        self.keys, self.ids = hashes[order], np.array(normal, np.int32)[order]
        self.scores = np.array([scores[i] for i in normal], np.float32)[order]
        self.longest = int(sizes.max())
        self.leading = np.zeros(1 << 20, bool)  # the first 20 bits of all keys, to pass over most other spans quickly
        self.leading[self.keys >> np.uint64(44)] = True
        self.bytes = np.zeros(256, np.int32)
        for i, k in enumerate(kinds):
            if k == _BYTE:
                self.bytes[int(pieces[i][3:5], 16)] = i
        self.joins = np.zeros(OWN_SPACE + 1, bool)
        for c in codes:
            if len(c) > 1:
                self.joins[c] = True
        self.written = [
            bytes([int(p[3:5], 16)]) if k == _BYTE else p.replace("▁", " ").encode() if k == _NORMAL else b""
            for p, k in zip(pieces, kinds, strict=True)
        ]

    @classmethod
    def load(cls, path: str) -> PieceModel:
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as f:
            model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
        rules, kind = model.normalizer_spec, model.trainer_spec.model_type
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or kind not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and merge models that leave texts as they are can be read")
        if any("▁" in p.piece.lstrip("▁") for p in model.pieces) or sum(p.type == _BYTE for p in model.pieces) < 256:
            raise ValueError("pieces that cross words, or that lack bytes for unknown characters, can't be used")
        return cls(
            [p.piece for p in model.pieces], [p.score for p in model.pieces], [p.type for p in model.pieces],
            kind == _BPE, rules.add_dummy_prefix,
        )

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the pieces with these hashes; -1 and minus infinity where there is none."""
        ids, scores = np.full(len(hashes), -1, np.int32), np.full(len(hashes), NONE)
        may = np.flatnonzero(self.leading[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.keys, hashes[may]), len(self.keys) - 1)
        there = self.keys[at] == hashes[may]
        ids[may[there]], scores[may[there]] = self.ids[at[there]], self.scores[at[there]]
        return ids, scores

    def segments(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Characters of all texts, where each segment begins (and the end of the last), and the segments of each text."""
        prefix = "▁" if self.space_first else ""
        strings = [prefix + t.replace("▁", "\U0010fffe").replace(" ", "▁") if t else "" for t in texts.to_pylist()]
        codes = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        if 0x10FFFE in codes:
            codes = self._own_spaces(texts, codes)
        sizes = np.array([len(s) for s in strings], np.int64)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        if not len(codes):
            return codes, np.zeros(1, np.int64), np.zeros(len(strings), np.int64)
        begins = np.ones(len(codes), bool)
        space, joins = codes == SPACE, self.joins[codes]
        begins[1:] = (space[1:] & ~space[:-1]) | ~joins[1:] | ~joins[:-1]
        begins[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(begins)
        counts = np.diff(np.searchsorted(starts, offsets))
        return codes, np.append(starts, len(codes)), counts

    def _own_spaces(self, texts: pa.Array, codes: np.ndarray) -> np.ndarray:
        """codes with each U+2581 of the texts marked; a U+10FFFE of the texts, which marked it so far, stays."""
        prefix = [0] if self.space_first else []
        own = [np.array([*prefix, *map(ord, t)], np.uint32) for t in texts.to_pylist() if t]
        return np.where(np.concatenate(own) == SPACE, OWN_SPACE, codes).astype(np.uint32)

    def encode_segments(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all segments one after the other, and how many each has."""
        sizes = ends - starts
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # segment, place in it, id
        for n in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == n)
            block = codes[starts[own][:, None] + np.arange(n)]
            if self.merges and n > LONGEST_TOGETHER:
                cuts = np.zeros(block.shape, np.int64)
                for k, row in enumerate(block):
                    self._merge_long(row, cuts[k])
            else:
                scores = self._span_scores(block)
                cuts = self._merge(scores) if self.merges else self._viterbi(scores)
            row, at = np.nonzero(cuts)
            long = cuts[row, at]
            flat = block.ravel()
            hashes = span_hashes(_values(flat), row * n + at, row * n + at + long)
            ids, _ = self.find(hashes)
            known = ids >= 0
            found.append((own[row[known]], at[known] * 4, ids[known]))
            for r, i, c in zip(own[row[~known]].tolist(), at[~known].tolist(), flat[(row * n + at)[~known]].tolist(), strict=True):
                written = chr(SPACE if c == OWN_SPACE else c).encode()
                found.append((np.full(len(written), r), i * 4 + np.arange(len(written)), self.bytes[list(written)]))
        if not found:
            return np.zeros(0, np.int32), np.zeros(len(sizes), np.int64)
        segment, place, ids = (np.concatenate(x) for x in zip(*found, strict=True))
        return ids[np.lexsort((place, segment))], np.bincount(segment, minlength=len(sizes))

    def _span_scores(self, block: np.ndarray) -> np.ndarray:
        """scores[w, i, k]: that of the piece of k characters at place i of segment w."""
        m, n = block.shape
        scores = np.full((m, n, min(n, self.longest) + 1), NONE)
        values, row = _values(block.ravel()), np.arange(m)[:, None] * n
        for k in range(1, scores.shape[2]):
            at = row + np.arange(n - k + 1)
            scores[:, : n - k + 1, k] = self.find(span_hashes(values, at.ravel(), at.ravel() + k))[1].reshape(at.shape)
        return scores

    def _viterbi(self, scores: np.ndarray) -> np.ndarray:
        """cuts[w, i]: length of the piece at i on the best path, 0 inside pieces; a lone character is always possible."""
        m, n, most = scores.shape
        unknown = np.where(np.isfinite(scores[:, :, 1]), scores[:, :, 1], self.scores.min() - 10)
        best, back = np.zeros((m, n + 1)), np.zeros((m, n + 1), np.int64)
        for end in range(1, n + 1):
            lengths = np.arange(1, min(end, most - 1) + 1)
            paths = best[:, end - lengths] + scores[:, end - lengths, lengths]
            paths[:, 0] = best[:, end - 1] + unknown[:, end - 1]
            back[:, end] = lengths[np.argmax(paths, axis=1)]
            best[:, end] = paths.max(axis=1)
        cuts, end, row = np.zeros((m, n), np.int64), np.full(m, n), np.arange(m)
        while len(row):
            long = back[row, end]
            end = end - long
            cuts[row, end] = long
            row, end = row[end > 0], end[end > 0]
        return cuts

    def _merge(self, scores: np.ndarray) -> np.ndarray:
        """cuts[w, i] as above, after merging each segment's best pair, the leftmost of equals, until none is a piece."""
        m, n, most = scores.shape
        padded = np.full((m, n + 1, n + 2), NONE)  # so that any length can be looked up
        padded[:, :n, :most] = scores
        cuts = np.ones((m, n), np.int64)
        before = np.tile(np.arange(-1, n - 1), (m, 1))
        pairs = np.full((m, n), NONE)
        if n > 1:
            pairs[:, :-1] = padded[:, : n - 1, 2]
        row = np.arange(m)
        while len(row):
            at = np.argmax(pairs[row], axis=1)
            more = pairs[row, at] > NONE
            row, at = row[more], at[more]
            right = at + cuts[row, at]
            end = right + cuts[row, right]
            cuts[row, at], cuts[row, right], pairs[row, right] = end - at, 0, NONE
            inner = end < n
            after = np.minimum(end, n - 1)
            before[row[inner], after[inner]] = at[inner]
            pairs[row, at] = np.where(inner, padded[row, at, np.minimum(end - at + cuts[row, after], n + 1)], NONE)
            left = before[row, at]
            has = left >= 0
            r, i = row[has], left[has]
            pairs[r, i] = padded[r, i, end[has] - i]
        return cuts

    def _merge_long(self, codes: np.ndarray, cuts: np.ndarray) -> None:
        """The same for one long segment, whose pairs wait in a heap."""
        n = len(codes)
        scores = self._span_scores(codes[None, :])[0]
        cuts[:] = 1
        before = np.arange(-1, n).tolist()
        heap = [(-s, i, 1, 1) for i, s in enumerate(scores[: n - 1, 2].tolist()) if s > NONE]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            if cuts[i] != a or cuts[i + a] != b:
                continue  # one of the two has been merged meanwhile
            cuts[i], cuts[i + a] = a + b, 0
            before[i + a + b] = i
            for left in (before[i], i):
                right = left + int(cuts[left]) if left >= 0 else n
                if right < n and (long := right + int(cuts[right]) - left) <= self.longest:
                    if (s := float(scores[left, long])) > NONE:
                        heapq.heappush(heap, (-s, left, int(cuts[left]), int(cuts[right])))


class Encoder:
    """Encodes texts, remembering the segments that it has seen."""

    def __init__(self, model: PieceModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> pa.Array:
        codes, cuts, segments = self.model.segments(texts)
        keys = span_hashes(_values(codes), cuts[:-1], cuts[1:])
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > REMEMBERED:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        ids, counts = self.model.encode_segments(codes, cuts[first[new]], cuts[first[new] + 1])
        self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(counts) - counts])
        self.counts = np.concatenate([self.counts, counts])
        self.ids = np.concatenate([self.ids, ids])
        self.keys = np.concatenate([self.keys, distinct[new]])
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.at, self.counts = self.keys[order], self.at[order], self.counts[order]

        place = np.searchsorted(self.keys, distinct)[inverse]
        counts = self.counts[place]
        ends = np.cumsum(counts)
        flat = self.ids[np.arange(counts.sum()) + np.repeat(self.at[place] - (ends - counts), counts)]
        upto = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(segments)])]
        gone = pc.is_null(texts)
        return pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(flat), mask=gone if gone.true_count else None)


def decode(ids: pa.Array, written: pa.Array, space_first: bool) -> pa.Array:
    """The texts of lists of ids."""
    flat = pc.take(written, ids.flatten())
    places = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
    _, ends, data = flat.buffers()
    ends = np.frombuffer(ends, np.int64)[: len(flat) + 1] if len(flat) else np.zeros(1, np.int64)
    whole, cuts = data.to_pybytes() if data else b"", ends[places].tolist()
    skip = int(space_first)
    texts = [whole[a + skip : b].decode("utf-8", "replace") if b > a else "" for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.array(texts, pa.string(), mask=pc.is_null(ids).to_numpy(zero_copy_only=False))


def encoded(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "ids") -> DataFrame:
    """docs with the ids of each text's pieces, in place of a column of that name."""
    kept = docs.drop(ids)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            for part in slices(batch, text, SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([*part.columns, encoder.encode(part[text])], [*part.schema.names, ids])

    return kept.mapInArrow(encode, _with(kept, ids, "array<int>"))


def decoded(docs: DataFrame, model: PieceModel, ids: str = "ids", text: str = "text") -> DataFrame:
    """docs with the text of each row's ids, in place of a column of that name."""
    kept = docs.drop(text)
    written, space_first = model.written, model.space_first

    def decode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(written, pa.large_binary())
        for batch in batches:
            for part in slices(batch, ids, SLICE_IDS):
                yield pa.RecordBatch.from_arrays([*part.columns, decode(part[ids], table, space_first)], [*part.schema.names, text])

    return kept.mapInArrow(decode_all, _with(kept, text, "string"))


def _with(docs: DataFrame, name: str, kind: str):
    from pyspark.sql.types import StructType, _parse_datatype_string

    return StructType([*docs.schema.fields]).add(name, _parse_datatype_string(kind))
