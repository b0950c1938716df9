"""Token ids of texts, with every repeated piece of text encoded once."""

from __future__ import annotations

import functools
import json
import os
from array import array

import regex

# A piece is white space with the word behind it.
PIECE = regex.compile(r"\p{White_Space}*+\P{White_Space}++|\p{White_Space}++")
# How byte-level definitions without a pattern of their own split a text.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words are remembered rather than pieces, as a word also comes with other characters around it.
WORDS_REMEMBERED, PIECES_REMEMBERED = 200_000, 150_000
LONGEST_REMEMBERED = 64


def read_definition(path: str) -> str:
    """A tokenizer file's text, read where the job starts so that executors need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Remembered(dict):
    """``make(key)``, kept for the first ``most`` short keys; frequent keys come early."""

    def __init__(self, make, most: int):
        self.make, self.most = make, most

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if len(self) < self.most and len(key) <= LONGEST_REMEMBERED:
            self[key] = value
        return value


class PieceEncoder:
    """Encodes texts by a byte-level ``tokenizers`` definition that never joins a word to the white space after it.

    A text's ids are then those of its pieces in a row. A new piece goes through the
    definition's normalizer and its split pattern, each new word through its model.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        steps = json.loads(definition)["pre_tokenizer"]
        split = next((s["pattern"]["Regex"] for s in steps.get("pretokenizers", [steps]) if s["type"] == "Split"), BYTE_LEVEL)
        self.split = regex.compile(split.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.special_start = os.path.commonprefix([t.content for t in self.tokenizer.get_added_tokens_decoder().values()])
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.lowers = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        self.words = Remembered(self._word, WORDS_REMEMBERED)
        self.pieces = Remembered(self._piece, PIECES_REMEMBERED)
        self.white_counts = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)

    def _word(self, word: str) -> bytes:
        if not (word.isascii() and word.isalnum()):
            word = self.as_bytes(word)[0][0]
        return array("I", [t.id for t in self.model.tokenize(word)]).tobytes()

    def _piece(self, piece: str) -> bytes:
        if self.special_start in piece:
            return array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if self.normalizer is not None:
            piece = (piece.lower() if self.lowers else piece) if piece.isascii() else self.normalizer.normalize_str(piece)
        return b"".join([self.words[w] for w in self.split.findall(piece)])

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers, with no special tokens added."""
        pieces = PIECE.findall(text) if self.white_counts else text.split(" ")
        return b"".join(map(self.pieces.__getitem__, pieces))

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder per Python worker and definition."""
    return PieceEncoder(definition)
