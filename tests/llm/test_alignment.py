"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lojista.llm import alignment
from lojista.llm.word_ids import WordIds, byte_level

# Made up for these tests.
TEXTS = [None, "", " ", "plain words here", "plain words here", "don't stop,  now\n\n then   go ", "é 漢字 😀 \t x", "marked ▁ text", "a" * 3000,
         "<|endoftext|> is text", "nul \x00 byte", "wide　space\xa0here", "Unbelievable antidisestablishmentarianism " * 200]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(text, a_model, b_model, tokens):
    """Groups of one text as lists of A and B ids."""
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if b"".join(b_bytes) != (" " + text).encode():
        return []
    groups, i, j = [], 0, 0
    while i < len(a):
        left, right, x, y = [], [], 0, 0
        while not left or x != y:
            if x <= y:
                left.append(a[i]); x += len(tokens[a[i]]); i += 1
            else:
                right.append(b[j]); y += len(b_bytes[j]); j += 1
        groups.append((left, right))
    return groups


def test_links_match_a_plain_walk(spark, small_dir, paths):
    a_model, b_model = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a_model.encode_special_tokens = True
    tokens = byte_level(paths[0]).tokens
    made_up = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    for docs in (made_up, spark.read.parquet(f"{small_dir}/documents.parquet"), made_up.limit(0)):
        groups = {r.doc_id: walk(r.text, a_model, b_model, tokens) if r.text else [] for r in docs.collect()}
        counts = Counter((a[-1], b[-1]) for found in groups.values() for a, b in found)
        most = Counter()
        for (_, b), n in counts.items():
            most[b] = max(most[b], n)
        scored = alignment.score_alignment(docs, *paths).collect()
        assert len(scored) == len(groups)
        for r in scored:
            found = groups[r.doc_id]
            links = [(a[-1], b[-1]) for a, b in found]
            text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
            assert (r.n_a, r.n_b) == tuple(sum(len(group[side]) for group in found) for side in (0, 1))
            assert r.n_groups == r.n_links == len(found) and r.count_sum == sum(counts[link] for link in links)
            assert r.n_best == sum(counts[link] == most[link[1]] for link in links)
            assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if found else "")
        for r in alignment.align(docs, *paths).collect():
            assert [(r.a_ids[i], r.b_ids[j]) for i, j in zip(r.a_last, r.b_last)] == [(a[-1], b[-1]) for a, b in groups[r.doc_id]]


def test_lanes_do_not_change_the_links():
    rng = np.random.default_rng(5)
    a, b = (np.append(np.sort(rng.choice(np.arange(1, 5000), 1500, replace=False)), 5000) for _ in range(2))
    for lane in (1, 7, 512, 10_000):
        i, j = alignment.merge(a, b, lane)
        assert a[i].tolist() == b[j].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_ids_by_word_equal_ids_of_whole_texts(spark, medium_dir, paths):
    texts = [t for t in TEXTS if t] + [r.text or "" for r in spark.read.parquet(f"{medium_dir}/documents.parquet").select("text").collect()]
    model = Tokenizer.from_file(paths[0])
    model.encode_special_tokens = True
    words = WordIds(byte_level(paths[0]))
    assert words.wordwise
    assert [x.tolist() for x in words(texts)[0][0]] == [x.ids for x in model.encode_batch(texts, add_special_tokens=False)]
