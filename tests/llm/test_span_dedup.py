"""Repeated passages against a plain search over all runs of words."""

import numpy as np

from lojista.llm import span_dedup

SCHEMA = "doc_id long, text string"


def keep_first_places(texts, long):
    """The words left of each text when later places of runs of ``long`` words are cut."""
    words, origin, out = {i: t.split() for i, t in texts.items()}, {}, {}
    for i in sorted(words):
        for k in range(len(words[i]) - long + 1):
            origin.setdefault(tuple(words[i][k:k + long]), (i, k))
    for i, row in words.items():
        gone = np.zeros(len(row), bool)
        for k in range(len(row) - long + 1):
            source, first = origin[tuple(row[k:k + long])]
            if (source, first) != (i, k):
                gone[max(k, first + long) if source == i else k:k + long] = True
        out[i] = [w for w, cut in zip(row, gone) if not cut]
    return out


def test_long_runs_match_a_plain_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(300)]
    passages = [list(rng.choice(vocabulary, n)) for n in (9, 10, 11, 30, 80)]
    texts = {i: " ".join(sum(([*passages[k], *rng.choice(vocabulary, rng.integers(0, 6))] for k in rng.integers(0, 5, 4)), [])) for i in range(50)}
    texts |= {50: texts[3], 51: "na " * 40, 52: "one two three " * 9, 53: "short", 54: ""}
    docs = spark.createDataFrame(list(texts.items()), SCHEMA).repartition(3)
    found = {r.doc_id: r.text.split() for r in span_dedup.remove_repeated_spans(docs, sentences=1000, words=1000, long=10).collect()}
    expected = keep_first_places(texts, 10)
    expected[50] = []  # a whole copy
    assert found == expected


def test_the_first_place_of_a_run_stays(spark):
    line = "This line of nine words is said many times."
    docs = spark.createDataFrame([(1, "na " * 200), (2, f"{line}\n" * 20), (3, line), (None, "na " * 200), (4, None)], SCHEMA)
    found = {r.doc_id: r.text for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert found[1].split() == ["na"] * 50 and found[2] == f"{line}\n" * 3 and found[3] == line
    assert found[None] == "na " * 200 and found[4] is None


def test_texts_that_share_an_id_and_very_long_texts(spark):
    rng = np.random.default_rng(9)
    passage = " ".join(f"p{i}" for i in range(60))
    long = " ".join(f"{x:x}" for x in rng.integers(0, 1 << 40, 600_000))
    docs = spark.createDataFrame([(1, "tiny"), (1, f"{long} {passage}"), (2, f"before {passage} after")], SCHEMA)
    found = {r.text for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert found == {"tiny", f"{long} {passage}", "before after"}
    assert span_dedup.remove_repeated_spans(docs.limit(0)).isEmpty()
