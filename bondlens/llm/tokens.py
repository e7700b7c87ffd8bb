"""Token ids of whole texts, with a memory of words already encoded.

The vocabularies are public tokenizer files for the ``tokenizers`` library. Both
kinds used here split a text into pieces that never reach across a single space
between two words, so a word gets the same ids wherever it stands. Words repeat
far more often than they are new; remembering their ids makes encoding several
times faster and leaves the ids as they are.
"""

from __future__ import annotations

import json
import struct
import weakref
from functools import cached_property, lru_cache
from string import punctuation

import regex
from tokenizers import Tokenizer

# The split that byte-level vocabularies apply when their file names none.
BYTE_LEVEL_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                    r"|\s+(?!\S)|\s+")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


@lru_cache(256)
def _packer(count: int):
    return struct.Struct(f"<{count}I").pack


def pack(ids: list[int]) -> bytes:
    return _packer(len(ids))(*ids)


class _Irregular(Exception):
    """White space meets the space between two words, which changes how both are split."""


class WordIds(dict):
    """Ids of a word after ``before`` (a space or nothing), as little-endian 32-bit bytes.

    At most ``most`` words are remembered. Those not met for long are forgotten first: half of
    them fill up while the half before is kept, and words met again move on to the new half.
    """

    def __init__(self, encoder: "TokenEncoder", before: str, most: int):
        super().__init__()
        # A weak reference, so that the words are freed together with their encoder.
        self.encoder, self.before, self.half = weakref.proxy(encoder), before, max(most // 2, 1)
        self.older: dict[str, bytes] = {}
        # What the split leaves of the text before a word.
        self.gap = "".join(encoder.find(before + "a"))[:-1].translate(encoder.letters)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._new(word)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _new(self, word: str) -> bytes:
        if word.isalpha():
            return self.encoder.letters_only(self.gap, word)
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Irregular
        letters = word.rstrip(punctuation)
        if letters.isalpha():
            # Letters and the punctuation after them are split from each other in any case.
            return self[letters] + self.encoder.pieces(word[len(letters):])
        return self.encoder.pieces(self.before + word)


class TokenEncoder:
    """Encodes texts without special tokens, as ``Tokenizer.encode`` does."""

    def __init__(self, path: str, remembered_words: int = 800_000):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.special = [t["content"] for t in settings.get("added_tokens", [])]
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        split = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_SPLIT)
        self.find = regex.compile(split).findall
        self.letters = byte_letters()
        self.lower = self.normalizer is not None and self.normalizer.normalize_str("A") == "a"
        self.starts = WordIds(self, "", remembered_words // 5)
        self.words = WordIds(self, " ", remembered_words)
        self.marks: dict[str, bytes] = {}

    def letters_only(self, gap: str, word: str) -> bytes:
        """Ids of a word of letters alone, which the split never cuts."""
        if not word.isascii():
            if self.normalizer is not None:
                word = self.normalizer.normalize_str(word)
                if not word.isalpha():
                    return self.pieces(gap and " " + word or word)
            word = word.encode().decode("latin-1").translate(self.letters)
        elif self.lower:
            word = word.lower()
        return pack([token.id for token in self.model.tokenize(gap + word)])

    def pieces(self, text: str) -> bytes:
        """Ids of any text, split as the vocabulary's file says."""
        if text in self.marks:
            return self.marks[text]
        whole = text
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        tokenize, letters = self.model.tokenize, self.letters
        ids = pack([token.id for piece in self.find(text)
                    for token in tokenize(piece.encode().decode("latin-1").translate(letters))])
        if len(whole) < 4 and len(self.marks) < 1000:
            self.marks[whole] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for a null text."""
        if not text:
            return b""
        if any(token in text for token in self.special):
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        try:
            return self._joined(text, self.starts)
        except _Irregular:
            return self.pieces(text)

    def encode_after_space(self, text: str) -> bytes:
        """The ids of a space and the text, as :meth:`encode` gives them."""
        if any(token in text for token in self.special):
            return self.encode(" " + text)
        try:
            return self._joined(text, self.words)
        except _Irregular:
            return self.pieces(" " + text)

    def _joined(self, text: str, opening: WordIds) -> bytes:
        """Ids of the lines' words; ``opening`` holds those of the text's first word."""
        lines = []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            lines.append(opening[first] + b"".join(map(self.words.__getitem__, rest)))
            opening = self.starts
        return self.pieces("\n").join(lines)


class SharedEncoder:
    """An encoder to broadcast to Spark's tasks; each Python worker makes its own at the first use.

    The worker keeps it, with all remembered words, from task to task, and frees it as soon as
    it gets a task that doesn't use the broadcast.
    """

    def __init__(self, path: str):
        self.path = path

    @cached_property
    def encoder(self) -> TokenEncoder:
        return TokenEncoder(self.path)
