"""Token ids of texts, looked up word by word.

A text is cut before every space that follows something other than white space. Neither
byte-level vocabularies nor those that mark spaces at the front of their pieces join
across such a place, so the ids of a text are those of its words in a row. Each process
remembers the words it has met and passes only new ones to the tokenizer libraries.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

import numpy as np

_CUTS = re.compile(r"(?<=\S)(?= )")
#: Words that a process remembers before it starts afresh.
REMEMBERED = 250_000
#: Characters of new words that are encoded as one text.
GLUED = 1 << 15


class Vocabulary:
    """``tokens`` are the bytes of each id and ``encode`` is the library's encoding of whole texts.

    ``wordwise`` tells whether texts may be cut into words.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes], wordwise: bool):
        self.encode, self.tokens, self.wordwise = encode, tokens, wordwise
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.kind = np.uint16 if len(tokens) <= 1 << 16 else np.uint32

    def gives_back(self, text: str, ids: np.ndarray) -> bool:
        """Whether the bytes of the tokens are those of the text."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())) == text.encode()


class WordIds:
    """Ids of texts under some vocabularies."""

    def __init__(self, *vocabularies: Vocabulary):
        self.vocabularies = vocabularies
        self.wordwise = all(v.wordwise for v in vocabularies)
        self.known: dict[str, tuple[bytes, ...]] = {}
        #: Words whose tokens don't give back their text.
        self.lossy: set[str] = set()

    def __call__(self, texts: Iterable[str]) -> tuple[list[list[np.ndarray]], np.ndarray]:
        """The ids of each text for each vocabulary, and which texts all of them give back."""
        texts = list(texts)
        if not self.wordwise:
            ids = [[np.array(x, v.kind) for x in v.encode(texts)] for v in self.vocabularies]
            return ids, np.array([all(v.gives_back(text, x) for v, x in zip(self.vocabularies, row)) for text, *row in zip(texts, *ids)], bool)
        words = [_CUTS.split(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.lossy.clear()
        self._learn([word for word in set(chain.from_iterable(words)) if word not in self.known])
        ids, exact = [[] for _ in self.vocabularies], np.ones(len(texts), bool)
        for row, text in enumerate(words):
            found = [self.known[word] for word in text]
            for side, vocabulary in enumerate(self.vocabularies):
                ids[side].append(np.frombuffer(b"".join([word[side] for word in found]), vocabulary.kind))
            if self.lossy and not self.lossy.isdisjoint(text):
                exact[row] = all(v.gives_back(texts[row], x[-1]) for v, x in zip(self.vocabularies, ids))
        return ids, exact

    def _learn(self, words: list[str]) -> None:
        """Encode new words, as many as possible glued into one text."""
        glue, size = [], 0
        for word in words:
            if word[:1] == " " and not word[-1].isspace():
                glue.append(word)
                size += len(word)
                if size > GLUED:
                    self._learn_glued(glue)
                    glue, size = [], 0
            else:
                self._learn_alone([word])
        if glue:
            self._learn_glued(glue)

    def _learn_alone(self, words: list[str]) -> None:
        ids = [[np.array(x, v.kind) for x in v.encode(words)] for v in self.vocabularies]
        for word, *row in zip(words, *ids):
            self.known[word] = tuple(x.tobytes() for x in row)
            if not all(v.gives_back(word, x) for v, x in zip(self.vocabularies, row)):
                self.lossy.add(word)

    def _learn_glued(self, words: list[str]) -> None:
        text, ends, parts = "".join(words), np.cumsum([len(word.encode()) for word in words]), []
        for vocabulary in self.vocabularies:
            ids = np.array(vocabulary.encode([text])[0], vocabulary.kind)
            stops = np.cumsum(vocabulary.sizes[ids])
            if not vocabulary.gives_back(text, ids):
                return self._learn_alone(words)
            width, whole = ids.itemsize, ids.tobytes()
            edges = [0, *((np.searchsorted(stops, ends) + 1) * width).tolist()]
            parts.append([whole[first:last] for first, last in zip(edges, edges[1:])])
        self.known.update(zip(words, zip(*parts)))


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes follow from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


@cache
def byte_level(path: str) -> Vocabulary:
    """A vocabulary file of the tokenizers library; strings that name special tokens are plain text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    settings = json.loads(library.to_str())
    cut = settings["pre_tokenizer"] or {}
    letters, tokens = _byte_letters(), [b""] * library.get_vocab_size()
    for text, number in library.get_vocab().items():
        tokens[number] = bytes(letters[c] for c in text) if all(c in letters for c in text) else text.encode()
    wordwise = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
                and settings["normalizer"] is None and all(token["special"] for token in settings["added_tokens"]))
    return Vocabulary(lambda texts: [x.ids for x in library.encode_batch_fast(texts, add_special_tokens=False)], tokens, wordwise)


@cache
def spaced_pieces(path: str) -> Vocabulary:
    """A model file of the sentencepiece library, for texts that begin with the space which the model adds itself."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=path)
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())]
    tokens = [bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    space = [library.piece_to_id("▁")]
    return Vocabulary(lambda texts: [space if text == " " else ids for text, ids in zip(texts, library.encode([text[1:] for text in texts], num_threads=1))],
                      tokens, not any("▁" in piece.lstrip("▁") for piece in pieces))


@cache
def word_ids(*vocabularies: Vocabulary) -> WordIds:
    """One memory of words for all tasks of a process."""
    return WordIds(*vocabularies)
