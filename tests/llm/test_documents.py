"""Each job on documents against a plain version of the same rule, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from acqlens.llm import lm_score, mixing, pieces, quality_classifier, repeats, secrets, simhash
from acqlens.llm.context_mixing import Sequence, log_odds
from acqlens.llm.quality_rules import quality_rules
from acqlens.llm.words import find_words, text_bytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, kept string, id long"  # the last two clash with result columns
PROSE = "the cat sat on the mat and it is a day that the rest of us would like to spend in the garden for once "


def texts():
    """Made-up texts: odd ones, copies, near copies, and shared passages among random words."""
    draw = random.Random(5)
    vocabulary = [f"{a}{b}" for a in "bdfg" for b in ("a", "é", "IO", "u x")]
    passage = " ".join(draw.choices(vocabulary, k=60))
    some = [" ".join(draw.choices(vocabulary, k=draw.randrange(30, 120))) for _ in range(12)]
    odd = [None, "", " \n\t", "one", "Two  words", "\n".join(["same line here", "other", "same line here"] * 30), "ab " * 400]
    long = PROSE * 300 + passage
    return [*odd, *some, some[0], some[1] + " end", f"x {passage} y", f"{passage}\n{some[2]}", long, PROSE * 4, "日本語 " * 70]


@pytest.fixture(scope="module")
def rows():
    return [(i, t, [None, "a", "b", "ü"][i % 4], "no", -i) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, rows, nothing):
    got = {r["doc_id"]: r for r in quality_rules(docs).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)})
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))
        assert not (got[i]["kept"] and got[i]["base_failed"])
    assert quality_rules(nothing).count() == 0


def test_natural_text_is_kept_and_noise_is_not(spark):
    draw = random.Random(1)
    prose = (
        "The mill stood by the river for two hundred years, and the people of the town brought their grain to it in the "
        "autumn. When the railway came, most of the farmers sold to the city, and the wheel was left to rot. It is a museum "
        "now: for a small fee, visitors can see the stones and a map that shows how the water was led to the wheel."
    )
    noise = " ".join("".join(draw.choices("#%&QXZ{}[]~^", k=5)) for _ in range(80))
    got = quality_rules(spark.createDataFrame([(1, prose), (2, noise)], "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == {1: True, 2: False}


def fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, rows, nothing):
    prints = {r[0]: fingerprint(r[1]) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        root = {i: min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (prints[i], root[i]) for i in prints}
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(root.values())
    assert simhash.near_duplicates(nothing).count() == 0


def test_masks_cover_every_three_positions():
    masks = simhash.covering_masks(3)
    draw = np.random.default_rng(0)
    for _ in range(3000):
        bits = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
        assert any(m & bits == 0 for m in masks)


@pytest.mark.parametrize("width", [35, 12])
def test_repeated_windows(docs, rows, nothing, width):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    often = Counter(tuple(w[k : k + width]) for w in words.values() for k in range(len(w) - width + 1))
    got = {r["doc_id"]: r for r in repeats.without_repeats(docs, width=width).collect()}
    assert len(got) == len(rows)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - width + 1) if often[tuple(w[k : k + width])] > 1 for j in range(width)}
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), len(gone))
        assert got[i]["kept"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeats.without_repeats(nothing, width=width).count() == 0


def test_pieces(docs, nothing):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(folder, "piece_bpe_32k.model")
    model, plain = pieces.PieceModel.load(file), SentencePieceProcessor(model_file=file)
    found = pieces.encoded(docs.withColumn("original", F.col("text")), model)
    for r in pieces.decoded(found, model).collect():
        assert r["text"] == r["original"]
        if r["text"] and " " not in r["text"] and r["text"].strip() and "\n" not in r["text"]:
            assert list(r["ids"]) == plain.encode(r["text"])
    assert pieces.encoded(nothing, model).count() == 0


def test_mix_meets_targets(spark, nothing):
    made = [(i, "w " * (1 + i % 7), ["a", "b", None, "a"][i % 4], "", 0) for i in range(2000)] + [(5000, None, "c", "", 0)]
    docs = spark.createDataFrame(made, SCHEMA)
    sizes, rates = mixing.mixing_rates(docs)
    of = {r["source"]: r for r in rates.collect()}
    total = sum(r["source_size"] for r in of.values())
    assert total == sum(1 + i % 7 for i in range(2000))
    # By weight 5 : 2 : 1 : 5 for a, b, c and null; c has no words.
    assert of["c"]["target"] == 0
    assert of["a"]["target"] == pytest.approx(total * 5 / 12) and of["b"]["target"] == pytest.approx(total * 2 / 12)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = Counter()
    for r in mixed.collect():
        taken[r["source"]] += len(r["text"].split())
    for source in ("a", "b", None):
        assert taken[source] == pytest.approx(of[source]["target"], rel=0.01)
    assert sorted(r["doc_id"] for r in mixed.collect()) == sorted(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert mixing.mixed_documents(nothing).count() == 0


def test_secrets(spark):
    # All keys below are made up for the test.
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    mixed_key = "q7Zt9LxW2vKp4RmN8sYb3HcJ6d"
    made = [
        (1, f"é password = 'abcdefghijkl9' and {key}"), (2, "AKIA" + "Z" * 14 + " AKIA1234"), (3, None), (4, ""), (5, "token: short"),
        (6, f"see {mixed_key} there"), (7, "an internationalisation_of_documentation note " * 20),
    ]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    usual = "international documentation describes configuration parameters and environment variables of distributed applications"
    plain = spark.createDataFrame([(i, usual) for i in range(200)], "doc_id long, text string")
    score = secrets.fit_models(secrets.labelled_samples(plain))
    got = {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[1]] for r in docs.select("doc_id", secrets.secret_spans(F.col("text"), score)).collect()}
    assert got[1] == [("assign", 2, 27), ("hex", 33, 73)] and got[2] == [("access", 0, 18)]
    assert got[3] == got[4] == got[5] == [] and got[6] == [("random", 4, 30)]
    clean = {r[0]: r[1] for r in docs.select("doc_id", secrets.redacted(F.col("text"), score)).collect()}
    assert clean[6] == "see [secret] there" and clean[3] is None and clean[5] == "token: short"


def test_classifier_on_held_out_texts(spark):
    draw = random.Random(3)
    good, bad = "river stone theory letter morning".split(), "click winner bonus cheap casino".split()
    both = "and of to in with".split()
    made = [(i, " ".join(draw.choices((good if i % 2 else bad) + both, k=30)), i % 2) for i in range(600)]
    docs = spark.createDataFrame([*[m[:2] for m in made], (1000, None), (1001, "")], "doc_id long, text string")
    labelled = spark.createDataFrame([(i, label) for i, _, label in made if zlib.crc32(str(i).encode()) % 3 != 1], "doc_id long, label int")
    got = {r["doc_id"]: r["score"] for r in quality_classifier.scored(docs, quality_classifier.fit(labelled, docs)).collect()}
    held_out = [(got[i] >= 0.5) == bool(label) for i, _, label in made if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(held_out) > 0.95 and 0 <= got[1000] == got[1001] <= 1


def test_language_scores(docs, rows, nothing):
    found = {r["doc_id"]: r for r in lm_score.lm_scores(docs, F.col("doc_id") % 5 != 1).collect()}
    tokens = {i: [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 5 != 1 for w in ws)
    n = sum(counts.values())
    for i, ws in tokens.items():
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in ws)
        r = found[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(w in counts for w in ws), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert lm_score.lm_scores(nothing, F.lit(True)).count() == 0


def test_language_scores_follow_the_order_of_words(spark):
    draw = random.Random(8)
    told = [" ".join(f"{a} {a}{b} {b}" for a, b in (draw.choice(["ab", "cd", "ef"]) for _ in range(40))) for _ in range(60)]
    mixed_up = [" ".join(draw.sample(t.split(), 120)) for t in told[:20]]
    docs = spark.createDataFrame([*enumerate(told + mixed_up)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm_score.lm_scores(docs, F.col("doc_id").between(20, 59)).collect()}
    assert all(got[i]["base_score"] == pytest.approx(got[60 + i]["base_score"]) for i in range(20))
    assert all(got[i]["score"] > got[60 + i]["score"] + 10 for i in range(20))


def test_every_context_keeps_its_own_counts():
    """Against counts in a dictionary, for more words than any fixed table of contexts would tell apart."""
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghij", k=7)) for _ in range(20_000)]
    data, offsets = text_bytes(pa.array([" ".join(words)]))
    found = Sequence.of(find_words(data, offsets))
    keys, at, counts = np.unique(found.keys, return_inverse=True, return_counts=True)
    odds, spelled = log_odds(keys, counts)[at.reshape(found.keys.shape)], found.data.tobytes()
    after = {}
    for k in range(0, len(spelled) - 1, 8):
        for n in range(8):
            after.setdefault(spelled[k : k + n], Counter())[spelled[k + n]] += 1
    for k in range(0, 4000, 8):
        for n in range(8):
            here, byte = after[spelled[k : k + n]], spelled[k + n]
            if n == 0:
                continue  # the text's end counts there too
            for bit in range(8):
                above = sum(c for b, c in here.items() if b >> (8 - bit) == byte >> (8 - bit))
                same = sum(c for b, c in here.items() if b >> (7 - bit) == byte >> (7 - bit))
                want = np.log((same + 0.4) / (above - same + 0.4))
                assert abs(odds[5, k + n, 0, bit] / 8 - want) <= 0.0626


def test_all_training_texts_shape_the_weights(spark):
    rows = [(part, part, text, True) for part, text in enumerate([PROSE * 3, "one two three four " * 9, "日本語 " * 70])]
    texts = spark.createDataFrame(rows, "part long, row long, text string, trained boolean")
    odds = lm_score.context_odds(texts, 1000)
    parts = [lm_score.fit_model(texts.where(F.col("part") == k), odds.where(F.col("part") == k)).values() for k in range(3)]
    sizes = [len(" ".join(t.split()).encode()) + 2 for _, _, t, _ in rows]
    assert lm_score.fit_model(texts, odds).values() == pytest.approx(np.average(parts, axis=0, weights=sizes))


def test_different_texts_under_one_id_both_stay(spark):
    other = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, PROSE), (2, PROSE), (2, other), (3, other), (4, "quite another text"), (4, "日本語 " * 9), (4, "quite another text")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[2], rows[4], rows[5]})


def test_quality_scores_without_labels_or_documents(docs, nothing, rows):
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    for labelled, some in ((labels.limit(0), docs), (labels, nothing)):
        weights = quality_classifier.fit(labelled, some)
        assert {r["score"] for r in quality_classifier.scored(docs, weights).collect()} == {0.5}
    assert quality_classifier.scored(nothing, weights).count() == 0


def test_longer_strings_around_known_secrets(spark):
    # Made-up keys.
    text = "see 0123456789abcdef0123Xq7Zk9PwLm2RtYv8 and token = 0123456789abcdef0123 end"
    score = np.ones((secrets.SYMBOLS, secrets.SYMBOLS)) * 2
    found = secrets.find_spans(text, score, 1.0)
    assert found == [("hex", 4, 24), ("random", 4, 40), ("assign", 45, 73), ("hex", 53, 73)]
    clean = spark.createDataFrame([(text,)], "text string").select(secrets.redacted(F.col("text"), score)).first()[0]
    assert clean == "see [secret] and [secret] end"


@pytest.mark.parametrize(("text", "found"), [
    ("k7Qz2vX9pL4wT3mN8", True), ("k7Qz2vX9pL4wT3mN", False),  # two thresholds a character: 17 characters are enough, 16 aren't
    ("KQZXVPLWTMNRSYBHJ", False), ("4111-1111-1111-1111", False), ("KQZXVPLWTMNRSYBHJDGF", True), ("k7Qz2vX9pL4", False),
])
def test_short_strings_need_more_evidence(text, found):
    # Made-up keys.
    score = np.full((secrets.SYMBOLS, secrets.SYMBOLS), 2.0)
    assert secrets.find_spans(f"a {text}, b", score, 1.0) == [("random", 2, 2 + len(text))] * found
