"""Corpus operators against plain Python on rows with nulls, blanks, copies and long texts."""

import os
import re
import zlib
from collections import Counter
from math import log10
from urllib.parse import urlparse

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lojista.llm import (byte_pairs, decontamination, languages, near_dedup, neighbours, pitman_yor, quality, quotes, span_dedup,
                         token_files)

BASE = " ".join(f"word{i}" for i in range(60))
# Made up for these tests.
TEXTS = [None, "", "  \n ", "one", "One two", BASE, BASE.upper(), BASE + " more", BASE.replace("word7 ", "other "), "é 漢字 😀 \t x" * 50,
         "First thing here is said. Then another thing follows it. And a third one ends it all. Only here.",
         "Own start. First thing here is said. Then another thing follows it. And a third one ends it all.", "a" * 3000, "... !!"]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(i, t, "en", i) for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, score long")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_all_pairs(spark, small_dir, docs):
    for table in (docs, spark.read.parquet(f"{small_dir}/documents.parquet"), docs.limit(0)):
        sets, group = {}, {}
        for doc_id, text in table.select("doc_id", "text").collect():
            w = words(text)
            sets[doc_id] = {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()
            group[doc_id] = doc_id
        ids = sorted(sets)
        for i in ids:
            for j in ids:
                if i < j and group[i] != group[j] and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {k: new if g == old else g for k, g in group.items()}
        found = near_dedup.near_duplicates(table, width=3, percent=85).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found) == [(i, len(sets[i]), group[i], group[i] == i) for i in ids]


def test_benchmark_words_are_found(spark, docs):
    items = spark.createDataFrame([(1, " ".join(f"WORD{i}" for i in range(20, 35))), (2, "One, two"), (3, None), (4, "...")], "item_id int, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert len(found) == len(TEXTS)
    assert {i for i, r in found.items() if r.contaminated} == {4, 5, 6, 7, 8}
    assert (found[5].n_words, found[5].n_hit, found[5].item_ids) == (60, 15, ["1"]) and found[4].item_ids == ["2"]
    index = decontamination.build_index(docs.filter("doc_id = 8"))
    near = spark.createDataFrame([(1, "word3 word4 word5 word6 word8 word9")], "item_id int, text string")
    assert decontamination.find_matches(index, near, window=6).isEmpty()
    assert [r.exact for r in decontamination.find_matches(index, near, window=6, slop=1).collect()] == [False]


def test_large_indexes_are_searched_in_short_batches(spark, monkeypatch):
    search, texts = decontamination._search, spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50_000).alias("text"))

    def measured(batches, **given):
        for batch in batches:
            assert batch.nbytes < 8 << 20
            yield from search(iter([batch]), **given)

    monkeypatch.setattr(decontamination, "_search", measured)
    found = decontamination.contamination(texts, spark.createDataFrame([("a", "some other text")], "item_id string, text string"))
    assert [tuple(r) for r in found.select("n_words", "n_hit").distinct().collect()] == [(50_000, 0)]


def test_repeated_passages_are_cut(docs):
    found = {r.doc_id: r for r in span_dedup.remove_repeated_spans(docs).collect()}
    assert found[11].text == "Own start. " and found[10].text == TEXTS[10] and found[6].text == "" and found[0].text is None
    assert all(r.score == i for i, r in found.items())


def test_long_passages_are_cut_inside_sentences(spark):
    passage = " ".join(f"term{i}" for i in range(55))
    rows = [(1, f"Here begins {passage} and ends."), (2, f"Elsewhere  we read {passage} once more."), (3, None)]
    found = {r.doc_id: r.text for r in span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: rows[0][1], 2: "Elsewhere  we read once more.", 3: None}


def test_byte_pairs_match_the_tokenizer_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=byte_pairs.read_ranks(path), special_tokens={})
    for r in [*byte_pairs.decode(byte_pairs.encode(docs, path), path).collect(), *byte_pairs.encode_and_decode(docs, path).collect()]:
        assert r.ids == library.encode_ordinary(TEXTS[r.doc_id] or "") and r.text == (TEXTS[r.doc_id] or "")


def test_token_files_hold_all_ids(spark, docs, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"{scratch}/token-files", path, end_id=0, length=16)
    start = 0
    for r in token_files.read_documents(files, f"{scratch}/token-files").orderBy("doc_id").collect():
        ids = [*Tokenizer.from_file(path).encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_parts_have_the_ids_of_whole_texts(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    texts = ["", " ", " a", "a  b", "a \n b\n\n c", "\u00a0 x\u3000 y", "x\x1c y \x1f z", "tail   ", "It's  5% <|endoftext|> \t!", "日本 語 é", "long" * 40 + " b", "word " * 9]
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    encoder, asked = token_files._Encoder(path), []
    library = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda parts: asked.extend(parts) or library(parts))
    for _ in range(2):
        assert [x.tolist() for x in encoder.encode(texts)] == [whole.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.in_parts == (name == "byte_bpe_50k.json")
    assert sum(text.count(" word") for text in asked) == (2 if encoder.in_parts else 16)  # "word" and "word "


def test_text_scores(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = {r.doc_id: [*words(r.text), None] for r in table.collect()}
    training = table.filter("doc_id % 5 > 0")
    counts = Counter(w for i, ws in rows.items() if i % 5 for w in ws)
    size = sum(counts.values()) + len(counts) + 1
    scores = pitman_yor.score_texts(table, training, chains=2, sweeps=3).collect()
    for r in scores:
        assert r.n_known == sum(w in counts for w in rows[r.doc_id])
        assert r.base_score == pytest.approx(sum(log10((counts[w] + 1) / size) for w in rows[r.doc_id]))
    held = [r for r in scores if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_text_scores_depend_on_word_order_and_spelling(spark):
    schema = "doc_id long, text string"
    training = spark.createDataFrame([(i, f"the old boat sails over the calm lake {i % 7}") for i in range(40)], schema)
    texts = ["the old boat sails over the calm lake", "lake the sails calm old over boat the", "the old boats", "the old qzxjq", "a" * 3000, None]
    found = {r.doc_id: r.score for r in pitman_yor.score_texts(spark.createDataFrame(list(enumerate(texts)), schema), training, 2, 3).collect()}
    assert len(found) == len(texts) and found[0] > found[1] + 3 and found[2] > found[3] + 1
    assert all(-1e5 < score < 0 for score in found.values())


def test_scores_keep_less_on_disk_than_their_texts(spark, monkeypatch):
    numbers = "concat_ws(' ', transform(sequence(1, 500), x -> pmod(xxhash64(id, x), 3000)))"
    texts, stage, sizes = spark.range(0, 400, 1, 4).select(F.col("id").alias("doc_id"), F.expr(numbers).alias("text")), pitman_yor.stage, []

    def measured(df, name):
        kept = stage(df, name)
        sizes.extend(os.path.getsize(urlparse(file).path) for file in kept.inputFiles())
        return kept

    monkeypatch.setattr(pitman_yor, "stage", measured)
    assert pitman_yor.score_texts(texts, texts, 2, 1).count() == 400
    assert 0 < sum(sizes) < texts.agg(F.sum(F.length("text"))).first()[0]


def test_tables_follow_their_exact_distribution():
    rng, d = np.random.default_rng(5), pitman_yor.DISCOUNT
    for customers, pull in ((2, 0.5), (3, 2.0), (7, 40.0), (17, 0.1), (64, 5000.0)):
        weights = np.array([1.0])
        for n in range(customers):
            weights = np.append(weights * np.maximum(n - d * np.arange(n + 1), 0), 0) + np.append(0, weights)
        chance = weights * pull ** (np.arange(customers + 1) - customers / 2)
        drawn = pitman_yor.seat(rng, np.full(20_000, customers), np.full(20_000, pull))
        assert np.abs(np.bincount(drawn, minlength=customers + 1) / 20_000 - chance / chance.sum()).max() < 0.02


def test_rare_contexts_keep_their_dishes(spark):
    grams = spark.createDataFrame([(1, 1, 5_000_000), (2, 3, 1), (2, 1, 0)], "g1 long, g0 long, n long")
    chance = {(r.g1, r.g0): r.chance for r in pitman_yor.predict(grams, 1, chains=2, sweeps=2).collect()}
    assert len(chance) == 3 and chance[2, 3] > 0.15 and chance[1, 1] > 0.99


def test_spellings_count_once_for_each_word(spark):
    rows = [(i, f"a b {'ab'[i % 2]}{i % 3}") for i in range(48)]
    one = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    few, many = ({r.doc_id: r.score for r in pitman_yor.score_texts(one, t, 2, 2).collect()} for t in (one, one.repartition(12)))
    assert few == pytest.approx(many, rel=1e-6)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(600, 8)).astype(np.float32))]
    rows += [(600, rows[0][1]), (601, None), (602, [0.0] * 8), (603, [float("nan")] * 8), (604, [1.0, None] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors.filter("vec_id % 60 = 0"), k=5).collect()
    matrix = np.array([v for _, v in rows[:601]])
    hits = 0
    for query in range(0, 601, 60):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.lexsort((np.arange(601), -scores))[:5].tolist()))
    assert len(found) == 55 and hits >= 0.9 * 55
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).isEmpty()


def test_languages_of_held_out_documents(spark, small_dir, docs):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = languages.fit(table.filter("doc_id % 3 > 0"))
    held = languages.predict(table.filter("doc_id % 3 = 0"), *model).join(table.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.95
    assert {r.doc_id for r in languages.predict(docs, *model).collect() if r.lang_pred == "und"} == {0, 1, 2, 13}


def test_quality_grades(spark, docs):
    good, poor = "a calm and useful sentence about rivers", "click here ### now ### win"
    graded = spark.createDataFrame([(i, f"{good if i % 2 else poor} {i}", i % 2) for i in range(200)], "doc_id long, text string, grade int")
    model = quality.fit(graded)
    new = spark.createDataFrame([(1, good), (2, poor)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality.grade_documents(new, *model).collect()} == {1: True, 2: False}
    assert quality.grade_documents(docs, *model).count() == len(TEXTS)


def test_quotes_link_messages(spark):
    # Messages made up for this test.
    rows = [(1, "Shall we meet?"), (2, "> Shall  we MEET?\nYes, on Monday."), (3, ">> Shall we meet?\n> Yes, on Monday.\nFine."), (4, "Other topic"), (5, None)]
    found = {r.message_id: (r.conversation_id, r.reply_to, r.depth, r.text)
             for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None, 0, "Shall we meet?"), 2: (1, 1, 1, "Yes, on Monday."), 3: (1, 2, 2, "Fine."),
                     4: (4, None, 0, "Other topic"), 5: (5, None, 0, None)}


def test_deeper_quotes_link_replies_to_lost_messages(spark):
    # Messages made up for this test.
    rows = [(1, "Shall we meet?"), (2, "Other topic"), (4, ">>> Other topic\n>> Shall we meet?\n> This one is lost.\nFine."), (5, ">> Other topic\n> Shall we meet?\nNo.")]
    found = {r.message_id: (r.conversation_id, r.reply_to)
             for r in quotes.link_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert found == {1: (1, None), 2: (2, None), 4: (1, 1), 5: (1, 1)}
