"""Words, lines and hashes of whole chunks against splitting text by text."""

import itertools
import random

import numpy as np
import pyarrow as pa

from bugsift.llm import word_arrays
from bugsift.llm.documents import word_bytes


def test_chunks_split_like_single_texts(monkeypatch):
    monkeypatch.setattr(word_arrays, "CHUNK_BYTES", 5000)
    rng = random.Random(3)
    texts = [None, "", "a b\n\nc", "x", "y\n", "\n z Ab ab é,é " + "q" * 70000 + " r", "z"] * 2
    texts += ["".join(rng.choices("abC \n,é", k=50)) for _ in range(400)]
    known, at = {}, 0
    for data, bounds in word_arrays.text_chunks(pa.array(texts)):
        starts, hashes = word_arrays.split_words(data, bounds)
        lines = list(zip(*(x.tolist() for x in word_arrays.lines_with_words(data, bounds, starts))))
        own = texts[at:at + len(bounds) - 1]
        split = [(i, n, word_bytes(line)) for i, text in enumerate(own)
                 for n, line in enumerate((text or "").split("\n"))]
        assert lines == [(i, n, len(words)) for i, n, words in split if words]
        words = [word for _, _, line in split for word in line]
        assert len(words) == len(hashes)
        for word, value in zip(words, hashes.tolist()):
            assert known.setdefault(word, value) == value
        at += len(own)
    assert at == len(texts)
    assert len(set(known.values())) == len(known)


def test_long_words_hash_by_every_byte_and_its_place():
    parts = ["abcdefgh", "ijklmnop", "qrstuvwx"]
    words = {"".join(p)[:n] for p in itertools.permutations(parts) for n in range(1, 25)}
    words |= {"a" * n for n in range(1, 60)} | {"a" * n + "b" + "a" * (40 - n) for n in range(41)}
    data, = (data for data, _ in word_arrays.text_chunks(pa.array([" ".join(sorted(words))])))
    starts, hashes = word_arrays.split_words(data, np.array([0, len(data)]))
    assert len(starts) == len(words) == len(set(hashes.tolist()))
