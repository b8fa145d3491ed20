"""Aligning tokenizers, packing and resampling against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallystar.llm import align, packing, resample
from tallystar.llm.tokens import byte_encoder, byte_tokens, encode_texts, piece_model, vocabulary_file

TEXTS = [None, "", " ", "one  two ", " lead", "wide  space", "made-up <|endoftext|> mark", "line\n next\t tab", "é x", "▁a b",
         "\0 a", "日本　 語 です", "the same words again " * 700, "x" * 5000, "it's 100 % sure ... isn't it?", "Ab ab ab AB" * 3,
         " ".join(f"w{k % 90}" for k in range(900))]
DOCS = "doc_id long, text string, piece string, score string, block string, length string"


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(k, text, "p", "s", "b", "l") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (50, TEXTS[-1], None, None, None, None)], DOCS)


@pytest.fixture(scope="module")
def files():
    return vocabulary_file(packing.VOCABULARY), vocabulary_file(align.PIECE_MODEL)


@pytest.fixture(scope="module")
def whole():
    """Both tokenizers applied to whole texts."""
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/{packing.VOCABULARY}")
    plain.encode_special_tokens = True
    return plain, SentencePieceProcessor(model_file=f"{folder}/{align.PIECE_MODEL}")


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab'sé1. \n\t 　 ”日\0\x1c\x85"), max_size=12), min_size=1, max_size=4))
def test_words_encode_like_whole_texts(files, whole, texts):
    plain, pieces = whole
    column = pa.array(texts)
    assert encode_texts(column, byte_encoder(files[0], True), " ").to_pylist() == \
        [plain.encode(" " + text, add_special_tokens=False).ids for text in texts]
    got = encode_texts(column, piece_model(files[1])[0], " ").to_pylist()
    assert [ids for ids, text in zip(got, texts, strict=True) if text] == [pieces.encode(text) for text in texts if text]


def test_alignment_against_brute_force(odd, files, whole):
    plain, pieces = whole
    a_bytes, b_bytes = byte_tokens(files[0]).to_pylist(), piece_model(files[1])[1].to_pylist()
    groups = {}
    for doc_id, text in [(r.doc_id, r.text) for r in odd.collect()]:
        a, b = (plain.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = b"".join(a_bytes[k] for k in a), b"".join(b_bytes[k] for k in b)
        own = groups[doc_id] = []
        if not text or spelled != ((" " + text).encode(),) * 2:
            continue
        ends = [np.cumsum([len(table[k]) for k in ids]) for table, ids in ((a_bytes, a), (b_bytes, b))]
        last = -1
        for end in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
            own.append(tuple([k for k, at in zip(ids, side, strict=True) if last < at <= end]
                             for ids, side in zip((a, b), ends, strict=True)))
            last = end
    links = {doc_id: [(x, y) for a, b in own for x in a for y in b] for doc_id, own in groups.items()}
    docs = Counter(link for found in links.values() for link in set(found))
    most = defaultdict(int)
    for (a, _), count in docs.items():
        most[a] = max(most[a], count)
    expected = {k: (sum(len(a) for a, _ in own), sum(len(b) for _, b in own), len(own), len(links[k]),
                    sum(docs[link] == most[link[0]] for link in links[k]), sum(docs[link] for link in links[k]),
                    ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own))
                for k, own in groups.items()}
    found = align.count_links(align.align_tokens(odd, *files))
    assert {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found.collect()} == expected
    assert sum(not own for own in groups.values()) == 3  # null, empty, and a text that holds the piece model's mark for spaces
    assert {"piece", "score", "length"} <= set(found.columns)


def test_packing_keeps_every_token_once(odd, files):
    tokenizer = Tokenizer.from_str(files[0].decode())
    ids = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd.collect()}
    packed = packing.pack_documents(odd, files[0], 128).collect()
    documents, sequences = defaultdict(list), defaultdict(int)
    for row in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert (row.start, row.length) == (len(documents[row.doc_id]), len(row.ids) // 4)
        assert row.length == 128 or row.piece == 0
        documents[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert documents == ids
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences[row.sequence_id]
        sequences[row.sequence_id] += row.length
    assert max(sequences.values()) <= 128
    assert len(sequences) <= math.ceil(sum(map(len, ids.values())) / 128) + 1


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=8), st.integers(0, 30))
def test_fullest_combination_against_brute_force(available, room):
    sums = {0}
    for length, count in available.items():
        sums |= {total + length * k for total in sums for k in range(1, count + 1)}
    chosen = packing.fullest(available, room)
    assert all(count <= available[length] for length, count in chosen.items())
    assert sum(length * count for length, count in chosen.items()) == max(total for total in sums if total <= room)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_against_brute_force(spark, odd, longest):
    target = spark.createDataFrame([("w1 w2 w3 again",), ("w1 sure",), (None,), ("",)], "text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        words = pattern.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[k:k + n]).encode()) % 500 for n in range(1, longest + 1)
                for k in range(len(words) - n + 1)], len(words)

    features = {r.doc_id: buckets(r.text) for r in odd.collect()}
    corpus, wanted = (Counter(k for own, _ in lists for k in own)
                      for lists in (features.values(), [buckets(r.text) for r in target.collect()]))
    own_sum, wanted_sum = (sum(counts.values()) + 500 for counts in (corpus, wanted))
    gain = [math.floor(1000 * math.log((wanted[k] + 1) * own_sum / ((corpus[k] + 1) * wanted_sum))) for k in range(500)]
    expected = {}
    for doc_id, (own, n_words) in features.items():
        weight = sum(gain[k] for k in own) // len(own) if own else 0
        draw = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        expected[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None]
    order = sorted((k for k in expected if features[k][1] >= 3), key=lambda k: (-expected[k][2], k))
    for place, doc_id in enumerate(order[:len(order) // 2], 1):
        expected[doc_id][3] = place
    scored = resample.score_documents(odd, target, longest, 500)
    got = resample.draw(scored, 0.5, 3)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == expected


def test_repeated_rows_and_null_ids_are_drawn_one_by_one(spark):
    rows = [(None, 30, 5), (7, 30, 5), (7, 30, 5), (3, 30, 5), (1, 30, 1), (2, 2, 900)]
    scored = spark.createDataFrame(rows, "doc_id long, n_words long, score long")
    ranks = sorted((r["rank"], r.doc_id) for r in resample.draw(scored, 0.8).collect() if r["rank"])
    assert ranks == [(1, 3), (2, 7), (3, 7), (4, None)]


def test_empty_tables(spark, files):
    none = spark.createDataFrame([], DOCS)
    assert align.count_links(align.align_tokens(none, *files)).count() == 0
    assert packing.pack_documents(none, files[0]).count() == 0
    assert resample.draw(resample.score_documents(none, none)).count() == 0
    assert resample.resample(none, none).columns == none.columns
