"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, addresses and credentials below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from bugsift.llm import (byte_bpe, contamination, corpus_jobs, embeddings, language, licenses,
                         line_dedup, personal_data, preferences, secrets, simhash)
from bugsift.llm.components import connected_components
from bugsift.llm.documents import read_corpus_table, word_bytes

BASE = ("the quick brown fox jumps over the lazy dog while seven wizards quietly mix "
        "strong potions behind a crooked wooden door near the old river mill")
LONG = " ".join(f"word{i}" for i in range(9000))
# Columns named like ones the operators use inside.
SCHEMA = "doc_id long, text string, text_key int, items string, removed int, component int"


@pytest.fixture(scope="module")
def odd(spark):
    texts = [(1, BASE), (2, BASE), (2, BASE), (None, BASE + " today"), (4, None), (5, ""),
             (6, " \n\t "), (7, LONG), (8, "😀 é 中文\x1c\x85 \n\nfox"), (9, BASE.upper()),
             (10, BASE + "\n" + BASE + "\nonly here"), (None, None)]
    return spark.createDataFrame([(i, t, 0, "x", 1, 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_chains_and_cliques(spark):
    chain = [(i, i + 1) for i in range(0, 40)] + [(100, 102), (102, 101), (7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(
        spark.createDataFrame(chain, "u long, v long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_simhash_groups_match_brute_force(spark, odd, none):
    rows = simhash.near_duplicate_groups(odd).collect()
    assert len(rows) == odd.count()
    prints = {(r["fingerprint"]) % 2 ** 64 for r in rows}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 2)
    for r in rows:
        same = [x["doc_id"] for x in rows if group[x["fingerprint"] % 2 ** 64]
                == group[r["fingerprint"] % 2 ** 64] and x["doc_id"] is not None]
        assert r["component_id"] == min(same, default=None)
    kept = simhash.keep_one_per_group(odd)
    assert kept.columns == odd.columns and kept.count() == len(set(group.values()))
    assert simhash.near_duplicate_groups(none).count() == simhash.keep_one_per_group(none).count() == 0


def test_bpe_equals_the_public_tokenizer_and_decodes(spark, odd, none):
    ranks = byte_bpe.read_ranks(byte_bpe._rank_file(None))
    public = tiktoken.Encoding(
        "test", special_tokens={}, mergeable_ranks=ranks, pat_str=(
            r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""))
    for r in odd.select("text", byte_bpe.encoded(spark, "text").alias("e")).collect():
        text = r["text"] or ""
        assert np.frombuffer(r["e"]["ids"], "<u4").tolist() == public.encode_ordinary(text)
        assert bytes(r["e"]["decoded"]) == text.encode()
    assert none.select(byte_bpe.encoded(spark, "text")).count() == 0


def test_bpe_edits_equal_encoding_anew():
    encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(byte_bpe._rank_file(None)))
    rng = random.Random(5)
    for _ in range(100):
        data = bytes(rng.choice(b"aetherion  ing\xc3\xa9") for _ in range(rng.randrange(1, 200)))
        last = encoder.extend(data, [-1])
        assert [encoder.token_bytes[t] for t in encoder.tokens(last)] == encoder.merged(data)
        start = rng.randrange(len(data))
        edited, after = encoder.replace(data, last, start, min(len(data), start + 3), b"the")
        assert after == encoder.extend(edited, [-1])


def test_language_on_held_out_documents(spark, data_root, none):
    rows = corpus_jobs.document_languages(spark, os.path.join(data_root, "sf0.01")).join(
        read_corpus_table(spark, os.path.join(data_root, "sf0.01"), "documents"), "doc_id")
    held = rows.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held) > 0
    model = language.train_language_model(none.withColumn("lang", F.lit("x")))
    assert model.languages == []


def test_language_of_texts_without_letters(spark):
    model = language.train_language_model(spark.createDataFrame(
        [(BASE, "en"), ("der alte müller sitzt am fluss und mahlt das korn", "de")],
        "text string, lang string"))
    texts = spark.createDataFrame([(None,), ("",), ("12 !?",), ("the old dog",)], "text string")
    got = [tuple(r[0]) for r in texts.select(language.predicted_language(model, "text")).collect()]
    assert [g[0] for g in got] == ["und", "und", "und", "en"] and 0 < got[3][1] <= 1


def test_texts_in_unknown_languages_are_dropped(spark, data_root):
    docs = read_corpus_table(spark, os.path.join(data_root, "sf0.01"), "documents").select(
        "doc_id", "text", "lang")
    foreign = ["Сегодня утром мы пошли на рынок и купили свежий хлеб",
               "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะ", "今天早上我们去市场买了新鲜的面包和水果",
               "Tänään aamulla menimme torille ja ostimme tuoretta leipää ja hedelmiä"]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(foreign)],
                                  "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs.union(added), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert secrets.trigram_query("(abc|xyzq)+d?") == [["abc"], ["xyz", "yzq"]]
    assert secrets.trigram_query("[0-9a-f]{24,}") == secrets.trigram_query("abc|[0-9]+") == []


def test_secrets_match_plain_search(spark, none):
    texts = ["Password = 'abcdefgh' é😀 TOKEN:xyz secret=token:abcdefgh", "AKIA" + "B2" * 9,
             "key " + "0af" * 9 + " api_key=\"" + "9" * 30, None, "", "token=abcdef " * 50,
             "-----BEGIN RSA PRIVATE KEY-----"]
    rows = secrets.find_secrets(spark.createDataFrame([(t, 1) for t in texts], "text string, secrets int"))
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
    for r in rows.collect():
        text = r["text"] or ""
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]{16,}", text)]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", text)]
        want += [("private_key", *m.span()) for m in re.finditer("-----BEGIN RSA.*", text)]
        assert sorted((s["kind"], s["start"], s["end"]) for s in r["secrets"]) == sorted(want)
    assert secrets.find_secrets(none).count() == 0


def test_personal_data_and_the_words_that_reveal_it(spark, none):
    mails = [f"meet zorblax at jo.doe@mail.example now, day {'abcdefg'[i]}x" for i in range(5)]
    plain = ["meet the others now at noon, one day", None, "", "4111 1111 1111 1111 and 10.0.0.999 +1 (555) 010-9999"]
    rows = personal_data.find_personal_data(spark.createDataFrame(
        list(enumerate(mails + plain * 10)), "doc_id int, text string")).collect()
    spans = {r["doc_id"]: [tuple(s) for s in r["personal"]] for r in rows}
    assert spans[0] == [("email", 16, 35), ("remove", 5, 12)]
    assert spans[5] == spans[6] == spans[7] == []
    assert [s[0] for s in spans[8]] == ["card", "phone"]
    clean = personal_data.sanitise(spark.createDataFrame([(m,) for m in mails] + [(None,)], "text string"),
                                   generalise_from=2.0)
    assert clean.where("text like '%[EMAIL]%'").count() == 5 and clean.count() == 6
    assert personal_data.find_personal_data(none).count() == 0


def test_revealing_words_far_from_the_entity_are_marked(spark):
    far = " the others met at noon" * 10
    texts = [f"zorblax{far} {'abcdefg'[i] * 2} jo.doe@mail.example{far} Zorblax" for i in range(5)]
    rows = personal_data.find_personal_data(spark.createDataFrame(
        list(enumerate(texts + [f"{i}{far}" for i in range(40)])), "doc_id int, text string"))
    for r in rows.where("doc_id < 5").collect():
        words = [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["personal"]]
        assert words == ["jo.doe@mail.example", "zorblax", "Zorblax"]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_ordinary_words_are_spared(spark, data_root, scale):
    """Invented words beside invented addresses are marked; few words of the documents are."""
    docs = read_corpus_table(spark, os.path.join(data_root, scale), "documents").select("doc_id", "text")
    planted = [(-1 - i, f"quibblethorn wrote as q{i}@mail.example on day {i}") for i in range(20)]
    planted += [(-101 - i, f"ask vexilgrove{' again' * i} at vex@mail.example") for i in range(5)]
    docs = docs.union(spark.createDataFrame(planted, "doc_id long, text string"))
    rows = personal_data.find_personal_data(docs).join(docs, "doc_id").where("size(personal) > 0").collect()
    n_marked = n_words = 0
    for r in rows:
        marked = [r["text"][s["start"]:s["end"]] for s in r["personal"]
                  if s["kind"] in ("generalise", "remove")]
        if r["doc_id"] < 0:
            assert ("quibblethorn" if r["doc_id"] > -101 else "vexilgrove") in marked
        else:
            n_marked += len(marked)
            n_words += len(re.findall(r"[^\W\d_]+", r["text"]))
    assert n_marked < 0.02 * n_words


def test_repeated_lines_match_brute_force(spark, none):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    lines = [" ".join(rng.sample(words, rng.randrange(1, 14))) for _ in range(60)]
    lines += [line + " " + " ".join(rng.sample(words, 20)) for line in lines]
    lines += [line + " extra" for line in lines] + ["", "--", LONG]
    docs = [(i, "\n".join(rng.choices(lines, k=5))) for i in range(60)] + [(60, None), (61, "")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id int, text string"))
    seen, want = [], []
    for i, text in docs:
        kept = []
        for line in (text or "").split("\n"):
            own = set(word_bytes(line))
            if not own or not any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in seen):
                kept.append(line)
            seen += [own] if own else []
        want.append((i, None if text is None else "\n".join(kept)))
    assert sorted(map(tuple, got.select("doc_id", "text").collect())) == want
    assert line_dedup.remove_repeated_lines(none).count() == 0


def test_a_changed_word_in_the_middle_keeps_lines_alike(spark):
    words = BASE.split()
    changed = " ".join(words[:10] + ["eight"] + words[11:])
    docs = spark.createDataFrame([(1, BASE), (2, changed), (3, "a b c d e"), (4, "a b c d f")],
                                 "doc_id int, text string")
    kept = line_dedup.remove_repeated_lines(docs).where("n_removed_lines = 0")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]


def test_benchmark_passages_match_brute_force(spark, odd, none):
    words = BASE.split()
    items = [("a", " ".join(words[3:18])), ("b", "lazy dog"), ("b", "!!"), (None, "WHILE seven"),
             ("c", None), ("d", " ".join(words[:9]) + " no")]
    found = contamination.find_benchmark_passages(
        odd, spark.createDataFrame(items, "item_id string, text string"))
    assert found.columns == [*odd.columns, "passages"] and found.count() == odd.count()
    for r in found.collect():
        doc, hit, ids = word_bytes(r["text"]), set(), set()
        for name, text in items:
            item = word_bytes(text)
            size = min(10, len(item))
            for i in range(len(item) - size + 1 if item else 0):
                for j in range(len(doc) - size + 1):
                    if doc[j:j + size] == item[i:i + size]:
                        hit.update(range(j, j + size))
                        ids |= {name} - {None}
        assert tuple(r["passages"]) == (len(doc), len(hit), sorted(ids))
    assert contamination.find_benchmark_passages(none, none.withColumn("item_id", F.lit(1))).count() == 0


def test_license_expressions_and_notices():
    assert licenses.evaluate_expression("MIT OR GPL-2.0-only AND Apache-2.0") == (
        {"mit", "gpl-2", "apache-2"}, 1.0)
    assert licenses.evaluate_expression("(MIT OR GPL-3.0) AND GPL-2.0 WITH some-exception") == (
        {"mit", "gpl-3", "gpl-2"}, 0.6)
    for bad in ("", "MIT OR", "(MIT", "MIT)", "AND MIT", "MIT MIT"):
        assert licenses.evaluate_expression(bad) is None
    found = licenses.scan_text("Code, under the MIT-License.\nSPDX-License-Identifier: ISC")
    assert (found["n_base"], found["first_word"], found["labels"]) == (1, 1, "isc,mit")
    assert licenses.scan_text(None)["n_words"] == 0


def test_license_tags_with_something_behind_them():
    for text, labels in {"<!-- SPDX-License-Identifier: MIT -->": "mit",
                         "# SPDX-License-Identifier: MIT Copyright 2020 X": "mit",
                         "/* SPDX-License-Identifier: (ISC OR MIT) AND */": "isc,mit",
                         "SPDX-License-Identifier: ISC (see below)": "isc",
                         "SPDX-License-Identifier: ISC SPDX-License-Identifier: MIT": "isc,mit",
                         "SPDX-License-Identifier: (MIT": "", "SPDX-License-Identifier:\nMIT": ""}.items():
        assert licenses.scan_text(text)["labels"] == labels
    words = "x cc by nc y under the mit license cc by nc".split()
    found = licenses.scan_text(" ".join(words * 3))
    assert (found["n_base"], found["first_word"], found["last_word"]) == (9, 1, 33)


def test_many_secrets_in_one_text_are_all_placed(spark):
    text = "é token=abcdef12 and " * 1000
    row = secrets.find_secrets(spark.createDataFrame([(text,)], "text string")).first()
    assert [(s["start"], s["end"]) for s in row["secrets"]] == [
        m.span() for m in re.finditer("token=abcdef12", text)]


def test_repetitive_texts_share_passages(spark):
    docs = spark.createDataFrame([(1, "la " * 200_000), (2, "la " * 9 + "di la"), (3, "di " + "la " * 10)],
                                 "doc_id int, text string")
    items = spark.createDataFrame([("a", "la " * 500), ("b", "la di " * 5)], "item_id string, text string")
    got = contamination.find_benchmark_passages(docs, items).collect()
    assert {r["doc_id"]: tuple(r["passages"]) for r in got} == {
        1: (200_000, 200_000, ["a"]), 2: (11, 0, []), 3: (11, 10, ["a"])}


def test_embedding_links_match_brute_force(spark, none):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((80, 16))
    rows = np.concatenate([centres, centres[:30] + 0.1 * rng.standard_normal((30, 16)),
                           centres[0] + 0.05 * rng.standard_normal((60, 16)), centres[:3]])
    values = [(i, r.tolist()) for i, r in enumerate(rows)]
    odd_rows = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [1.0]), (504, [None] * 16)]
    table = spark.createDataFrame(values + odd_rows, "vec_id int, embedding array<double>")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert [got[i]["n_links"] for i in range(len(rows))] == (linked.sum(axis=1) - 1).tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in odd_rows)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0


def test_embedding_audit_sees_missed_pairs_beside_a_dense_group(spark):
    rng = np.random.default_rng(3)
    pairs = np.repeat(rng.standard_normal((10, 32)), 2, axis=0)
    dense = np.repeat(rng.standard_normal((1, 32)), 100, axis=0)
    rows = np.concatenate([dense, pairs]) + 0.01 * rng.standard_normal((120, 32))
    vectors = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)],
                                    "node long, vector array<double>, copies long")
    counts = spark.createDataFrame([(i, 99) for i in range(100)], "node long, n_links long")
    assert embeddings._recall(vectors, counts, 0.95) == pytest.approx(100 / 120)


def brute_links(rows: list[list[float]]) -> list[int]:
    unit = [np.array(r) / np.linalg.norm(r) for r in rows]
    return [sum(len(a) == len(b) and a @ b >= 0.95 for b in unit) - 1 for a in unit]


def test_embedding_search_starts_anew_and_ends_exactly(spark, monkeypatch):
    """An audit that never passes leads to new sorts, then to comparing all vectors."""
    used, sorted_graph = [], embeddings._sorted_graph
    monkeypatch.setattr(embeddings, "_sorted_graph", lambda v, seeds: used.extend(seeds) or sorted_graph(
        v, seeds).where("u % 2 = 0 and v % 2 = 0"))
    monkeypatch.setattr(embeddings, "_recall", lambda *_: 0.5)
    for name, value in {"SORTS": 1, "ROUNDS": 1, "MOST_ROUNDS": 2, "BLOCK": 7}.items():
        monkeypatch.setattr(embeddings, name, value)
    rows = [[1.0, i / 9] for i in range(30)] + [[1.0, i / 5, 0.0] for i in range(20)]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id int, embedding array<double>")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(len(rows))] == brute_links(rows)
    assert {r["component_id"] for r in got.values()} == {0, 30}
    assert len(used) == len(set(used)) == 2


def test_embeddings_of_several_lengths_and_a_dense_group(spark, monkeypatch):
    """A group of several blocks has a core that is counted, and a rim that is compared."""
    monkeypatch.setattr(embeddings, "BLOCK", 16)
    rng = np.random.default_rng(4)
    centre = rng.standard_normal(8)
    rows = [(centre + size * rng.standard_normal(8)).tolist()
            for size in [0.02] * 60 + [0.25] * 60]
    rows += [[3.0, 1.0, 2.0], [3.0, 1.1, 2.0], [-1.0, 5.0, 0.0], [7.0], [2.0]]
    table = spark.createDataFrame([(i, r, 1, 1) for i, r in enumerate(rows)],
                                  "vec_id int, embedding array<double>, node int, copies int")
    got = {r["vec_id"]: r["n_links"] for r in embeddings.near_duplicate_vectors(table).collect()}
    assert [got[i] for i in range(len(rows))] == brute_links(rows)


def test_embedding_audit_goes_on_until_it_meets_links(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "AUDITED", 8)
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((100, 32))
    rows[1] = rows[0] + 0.01
    vectors = spark.createDataFrame([(i, r.tolist(), 1) for i, r in enumerate(rows)],
                                    "node long, vector array<double>, copies long")
    assert embeddings._recall(vectors, spark.createDataFrame([], "node long, n_links long"), 0.95) == 0


def test_preference_pairs_share_their_prompt(spark):
    a, b, c = ("user", "hi"), ("assistant", "yo <|user|>"), ("assistant", None)
    rows = [(1, [a, b], [a, c]), (2, [a], [a]), (3, None, [a]), (4, [a, b, a], [a, b])]
    pairs = spark.createDataFrame(rows, f"conv_id int, chosen {preferences.TURNS}, rejected {preferences.TURNS}")
    got = {r["conv_id"]: r for r in preferences.format_preferences(pairs).collect()}
    assert got[1]["prompt"] == "<|user|>\nhi\n" and got[1]["chosen"] == "<|assistant|>\nyo < |user|>\n"
    ((start, end),) = map(tuple, got[1]["chosen_trained"])
    assert got[1]["chosen"][start:end] == "yo < |user|>\n"
    assert got[2]["chosen"] == got[2]["rejected"] == "" and got[2]["prompt_turns"] == 1
    assert got[3]["prompt"] == "" and got[4]["chosen"] == "<|user|>\nhi\n" and got[4]["rejected"] == ""
    assert Counter(r["prompt_turns"] for r in got.values()) == {1: 2, 0: 1, 2: 1}


def test_long_and_short_lines_with_small_sketches_match_brute_force(spark):
    """Short lines carry half a sketch; the number of words in very long ones is capped."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(600)]
    lines = []
    for _ in range(60):
        own = rng.sample(vocabulary, rng.randrange(56, 76))
        changed = own[rng.randrange(0, 12):] + rng.sample(vocabulary, rng.randrange(0, 6))
        lines += [" ".join(own), " ".join(changed)]
    rng.shuffle(lines)
    long = [f"v{i}" for i in range(line_dedup.MOST_WORDS + 5000)]
    lines += [" ".join(long), " ".join(long[4000:]), " ".join(long[:40000])]
    sets = [set(line.split()) for line in lines]
    want = {i for i, own in enumerate(sets)
            if any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in sets[:i])}
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id int, text string")
    for head, most in ((line_dedup.HEAD, line_dedup.MOST_FOUND), (1, 1)):
        got = line_dedup.remove_repeated_lines(table, head=head, most=most).where("n_removed_lines > 0")
        assert {r["doc_id"] for r in got.collect()} == want

    data = "\n".join(lines).encode()
    found = line_dedup.line_sets(np.frombuffer(data, np.uint8), np.array([0, len(data)]),
                                 np.ones(1 << line_dedup.COUNT_BITS, np.uint8))
    short = np.diff(found.starts) <= line_dedup.SHORT
    assert short.any() and not found.sketch[1][short].any() and found.sketch[1][~short].all()


def test_lines_behind_the_first_with_a_word_are_compared_too(spark):
    """With few first lines per word, most pairs take the second way."""
    rng = random.Random(8)
    common = [f"c{i}" for i in range(12)]
    lines = [" ".join(rng.sample(common, rng.randrange(5, 12))) for _ in range(300)]
    docs = [(i, line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(docs, "doc_id int, text string")
    want = {i for i, line in docs for own in [set(line.split())]
            if any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for s in map(set, map(str.split, lines[:i])))}
    for head, most in ((1, 9), (3, 1), (64, 64)):
        got = line_dedup.remove_repeated_lines(table, head=head, most=most).where("n_removed_lines > 0")
        assert {r["doc_id"] for r in got.collect()} == want


def test_only_lines_to_compare_are_split_into_words_again(spark, monkeypatch):
    places = spark.createDataFrame([(-5 << 40, 1), (7 << 50, 0)], "doc_key long, line int").select(
        line_dedup._line_key(F.col("doc_key"), F.col("line")).alias("place"))
    split, line_sets = [], line_dedup.line_sets

    def noted(data, *rest):
        split.append(data.tobytes())
        return line_sets(data, *rest)

    monkeypatch.setattr(line_dedup, "line_sets", noted)
    rarity = spark.sparkContext.broadcast(np.ones(1 << line_dedup.COUNT_BITS, np.uint8))
    describe = line_dedup._whole_sets(rarity, line_dedup._bit_filter(places)).func
    texts = pa.array(["a b c\nd e\nf", None, "g h i j"])
    found, = describe(iter([(texts, pa.array([-5 << 40, 3 << 50, 7 << 50]))]))
    assert split == [b"d e\ng h i j"]
    assert [[len(line["words"]) for line in lines] for lines in found.to_pylist()] == [[2], [], [4]]


def test_each_step_over_lines_needs_one_python_worker_per_task(spark, monkeypatch, capsys):
    def python_steps(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.count("ArrowEvalPython")

    steps, write = {}, line_dedup.materialize

    def written(df, name):
        steps.setdefault(name, []).append(python_steps(df))
        return write(df, name)

    monkeypatch.setattr(line_dedup, "materialize", written)
    # With one line per word to compare with, many lines take the second way too.
    monkeypatch.setattr(line_dedup, "remove_repeated_lines",
                        partial(line_dedup.remove_repeated_lines, head=1, most=1))
    rng = random.Random(8)
    lines = [" ".join(rng.sample(BASE.split(), rng.randrange(20, 25))) for _ in range(80)]
    docs = spark.createDataFrame([(i, x, len(x)) for i, x in enumerate(lines)],
                                 "doc_id int, text string, n_chars long")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert 0 < kept.count() < len(lines)
    assert steps["line-sets"] == [1, 1] and python_steps(kept) == 1
