"""Packing against best fit piece by piece, and ids against the tokenizers library. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardiorisk.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit(lengths: list[int], capacity: int) -> int:
    rooms = []
    for n in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= n]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - n)
    return len(rooms)


def places(slots, counts) -> dict[int, list[tuple[int, int]]]:
    """The pieces of each sequence: (offset, length)."""
    out = defaultdict(list)
    for length, own in slots.groupby("length"):
        ends = [*own["first"][1:], counts[length]]
        for s, end in zip(own.itertuples(), ends, strict=True):
            for i in range(end - s.first):
                out[s.sequence + i // s.each].append((s.offset + i % s.each * length, length))
    return out


@pytest.mark.parametrize("seed", range(40))
def test_plan_is_best_fit(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 20, 64])
    lengths = [min(capacity, max(1, int(rng.expovariate(rng.choice([0.05, 0.3]))))) for _ in range(rng.randint(1, 400))]
    counts = Counter(lengths)
    found = places(packing.plan(counts, capacity), counts)
    assert sum(map(len, found.values())) == len(lengths)
    for pieces in found.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(found) == best_fit(lengths, capacity)


def test_plan_does_not_grow_with_documents():
    counts = {n: 1000 + n for n in range(1, 1025)}
    assert len(packing.plan({n: c * 10**6 for n, c in counts.items()}, 1024)) < 3 * len(packing.plan(counts, 1024))


ODD = ["Don't we'll İstanbul ΣΑΣ ß é é ǅ", "a,b. c., 12.5 x\x0by\x1cz q", "<|endoftext|> <|ENDOFTEXT|>a", "naïve. «Été», ÇA.", "", None, "日本語。テキスト word", "'S 'll.'d", "a" * 3000, "½² x_y_ #$%."]


def test_pieces_equal_the_library(spark, vocabulary):
    texts = [*ODD, " ".join(f"word{i} Text, more." for i in range(4000))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    library = Tokenizer.from_file(vocabulary)
    want = []
    for i, t in enumerate(texts):
        ids = np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(i, p, s, len(ids[s : s + 4096]), zlib.crc32(ids[s : s + 4096].tobytes())) for p, s in enumerate(range(0, len(ids), 4096))]
    assert sorted(map(tuple, packing.token_pieces(docs, vocabulary).collect())) == want


def test_pack_fills_without_gaps(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 900), rng.choice([1, 1, 5, 17, rng.randint(1, 100)]), "x") for _ in range(3000)] + [(None, 3, None)] * 2
    pieces = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    got = packing.pack(pieces, ["doc_id"], 100).toPandas()
    assert sorted(got["length"]) == sorted(r[1] for r in rows)
    for _, own in got.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert own["length"].sum() <= 100
    assert got["sequence_id"].nunique() == best_fit([r[1] for r in rows], 100)
    assert packing.pack(pieces.limit(0), ["doc_id"], 100).count() == 0
