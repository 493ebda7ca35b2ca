"""What the encoder holds stays bounded, and its ids don't depend on that."""

import numpy as np
import pyarrow as pa

from acqlens.llm.pieces import SLICE_IDS, Encoder, PieceModel, decode, decoded


def test_rare_segments_are_forgotten():
    letters = "abcdefghij"
    pieces = ["▁", *letters, "ab", "▁" + letters, *[f"<0x{i:02X}>" for i in range(256)]]
    kinds = [1] * 13 + [6] * 256
    model = PieceModel(pieces, [-float(i) for i in range(len(pieces))], kinds, merges=True)
    encoder = Encoder(model)
    digits = str.maketrans("0123456789", letters)
    for start in range(0, 450_000, 150_000):  # made-up words, each used once
        text = " ".join(f"{n:06d}" for n in range(start, start + 150_000)).translate(digits)
        ids = encoder.encode(pa.array([text]))
        assert decode(ids, pa.array(model.written, pa.large_binary()), True).to_pylist() == [text]
    assert len(encoder.keys) == len(np.unique(encoder.keys)) <= 300_000


def test_a_large_batch_is_decoded_in_parts(spark, monkeypatch):
    model = PieceModel(["a", "b", *[f"<0x{i:02X}>" for i in range(256)]], [0.0] * 258, [1, 1] + [6] * 256, merges=True, space_first=False)
    docs = spark.createDataFrame([], "doc_id long, ids array<int>")
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, work, schema: work)
    size, rows = SLICE_IDS // 8, [None, [], *[[n % 2] * (SLICE_IDS // 8) for n in range(40)]]
    batch = pa.record_batch({"doc_id": pa.array(range(len(rows))), "ids": pa.array(rows, pa.list_(pa.int32()))})
    parts = list(decoded(docs, model)(iter([batch])))
    assert max(len(p["ids"].flatten()) for p in parts) <= SLICE_IDS
    assert [t for p in parts for t in p["text"].to_pylist()] == [None, "", *["ab"[n % 2] * size for n in range(40)]]
