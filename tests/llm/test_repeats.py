"""Repeated byte strings against a plain count of all strings of a length."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lojista.llm import repeats


def removed_bytes(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        out.append(gone)
    return out


def made_up_texts(seed=4):
    """Texts that share passages, lines and repetitive parts."""
    rng = np.random.default_rng(seed)
    word = lambda n: "".join(rng.choice(list("abcdefgh é\n"), n))
    passages = [word(n) for n in (19, 20, 21, 40, 90, 300)]
    texts = [word(rng.integers(0, 40)) + "".join(passages[i] + word(rng.integers(0, 9)) for i in rng.integers(0, 6, 3)) for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", "x" * 19, "x" * 20, "na" * 40, "ab\0" * 9 + "\0\0\0", word(5000)]


@pytest.mark.parametrize("sorted_at_once", [repeats.SORTED, 2])
def test_removed_bytes_match_a_plain_count(spark, monkeypatch, sorted_at_once):
    monkeypatch.setattr(repeats, "SORTED", sorted_at_once)
    texts = made_up_texts()
    rows = [(None if i == 3 else i // 2, t, "x") for i, t in enumerate(texts)]  # ids are shared by two texts each
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(3)
    raw = [(t or "").encode() for t in texts]
    expected = Counter((row[0], text[~gone].tobytes() if len(text) else b"", int(gone.sum()))
                       for row, text, gone in zip(rows, (np.frombuffer(t, np.uint8) for t in raw), removed_bytes(raw, 20)))
    found = repeats.remove_repeats(docs, 20).collect()
    assert Counter((r.doc_id, bytes(r.kept), sum(s["last"] - s["first"] for s in r.removed)) for r in found) == expected


def test_long_texts_and_small_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for (i, text), gone in zip(texts.items(), removed_bytes(list(texts.values()), 200)):
        assert bytes(found[i].kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
    assert repeats.remove_repeats(docs.limit(0)).isEmpty()
    rng = np.random.default_rng(1)
    passage, long = ("".join(rng.choice(list("abcdefghij "), n)) for n in (500, 700_000))
    big = spark.createDataFrame([(1, long[:262_000] + passage + long[262_000:]), (2, passage)], "doc_id long, text string")
    assert {r.doc_id: [tuple(s) for s in r.removed] for r in repeats.remove_repeats(big).collect()} == {1: [(262_000, 262_500)], 2: [(0, 500)]}


def test_repeats_are_maximal_and_list_all_places(spark):
    rows = [(1, "1" + "abcdefghijkl" + "2"), (2, "3" + "abcdefghijkl" + "4"), (3, "5" + "abcdefgh" + "6"), (4, "only once here")]
    texts, places, parents = {}, defaultdict(set), {}
    for r in repeats.find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 8).collect():
        texts[r.repeat], parents[r.repeat] = dict(rows)[r.doc_id][r.start:r.start + r.size], r.parent
        places[r.repeat].add((r.doc_id, r.start))
    for repeat, parent in parents.items():
        assert parent is None or texts.get(parent, texts[repeat][:8]) == texts[repeat][:len(texts.get(parent, "x" * 8))]
    shortest = next(name for name, text in texts.items() if text == "abcdefgh")
    below = places[shortest].union(*(places[name] for name, parent in parents.items() if parent == shortest))
    assert below == {(1, 1), (2, 1), (3, 1)}


def test_intervals_of_common_prefixes():
    # Prefixes shared by the sorted suffixes of a small example: two nested intervals and one beside them.
    assert sorted(repeats.prefix_intervals(np.array([0, 2, 5, 5, 2, 0, 3]))) == [(0, 4, 2), (1, 3, 5), (5, 6, 3)]
