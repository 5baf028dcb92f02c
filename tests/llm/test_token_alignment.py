"""Token groups, links and their counts against a plain reading of both tokenizers' output.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bugsift.llm import alignment

TEXTS = ["the old mill", "the old mill", " two  spaces\n\n\ttab", None, "", "é😀 中文 <|endoftext|> </s>",
         "▁changed by one side", "a\x00b\x1c\x85", "unbelievable " * 9000, " " * 150_000, "don't 12345 !!??"]


def plain_tokens(text):
    """Ids and end bytes of both sides, by the tokenizers' own libraries."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    of = alignment.byte_characters()
    sides = []
    ids = a.encode(f" {text}", add_special_tokens=False).ids
    sides.append([(i, bytes(of[c] for c in a.id_to_token(i))) for i in ids])
    pieces = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        pieces.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    sides.append(pieces)
    if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
        return [], []
    for k, side in enumerate(sides):
        end, found = 0, []
        for i, data in side:
            end += len(data)
            found.append((i, end))
        sides[k] = found
    return sides


@pytest.fixture(scope="module")
def plain():
    return [plain_tokens(text or "") for text in TEXTS]


def groups_of(a, b):
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    return [([i for i, end in a if low < end <= high], [i for i, end in b if low < end <= high])
            for low, high in zip([0, *cuts], cuts)]


def test_report_matches_plain_reading(spark, plain):
    # Columns named like ones that the operator uses inside.
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id int, text string, row int, found int, alignment string")
    rows = alignment.linked_tokens(docs).orderBy("doc_id").collect()
    links = [[(i, j) for i, end in a for j in [dict((e, x) for x, e in b).get(end)] if j is not None]
             if len(a) < 3000 else None for a, b in plain]
    for k, (a, b) in enumerate(plain):
        if links[k] is None:
            of_end = {e: x for x, e in b}
            links[k] = [(i, of_end[end]) for i, end in a if end in of_end]
    count = Counter(link for each in links for link in each)
    best = {}
    for (_, j), n in count.items():
        best[j] = max(best.get(j, 0), n)
    assert [r["doc_id"] for r in rows] == list(range(len(TEXTS)))
    for r, (a, b), own in zip(rows, plain, links):
        found = r["alignment"]
        cuts = {end for _, end in a} & {end for _, end in b}
        assert (found["n_a"], found["n_b"], found["n_groups"], found["n_links"]) == (
            len(a), len(b), len(cuts), len(own))
        assert found["n_best"] == sum(count[link] == best[link[1]] for link in own)
        assert found["count_sum"] == sum(count[link] for link in own)
        if len(a) < 3000:
            text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups_of(a, b))
            assert found["groups_sha256"] == (hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_token_groups_hold_all_tokens(spark, plain):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id int, text string")
    rows = docs.select("doc_id", alignment.token_groups(spark, "text").alias("g")).orderBy("doc_id").collect()
    for r, (a, b) in zip(rows, plain):
        if len(a) < 3000:
            assert [(list(g["a"]), list(g["b"])) for g in r["g"]] == groups_of(a, b)
        else:
            assert [i for g in r["g"] for i in g["a"]] == [i for i, _ in a]
    assert docs.limit(0).select(alignment.token_groups(spark, "text")).count() == 0
    assert alignment.linked_tokens(docs.limit(0)).count() == 0


def test_overlaps_within_a_group():
    import numpy as np
    # Intervals 0-2, 2-5, 5-6 meet 0-3, 3-5, 5-6: the first two overlap crosswise.
    a_group, b_group, a, b = alignment.align_intervals(np.array([2, 5, 6]), np.array([3, 5, 6]))
    assert a_group.tolist() == b_group.tolist() == [0, 0, 1]
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (1, 0), (1, 1), (2, 2)]
