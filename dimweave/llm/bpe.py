"""Byte-level BPE vocabularies, read from the JSON file of the tokenizers library.

Pre-tokens (a word with the blank before it, a number, a run of marks or of white
space) are merged independently of each other, so whatever is known about a
pre-token holds wherever it occurs.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The split rule of byte-level BPE.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Up to here (Latin, Greek, Cyrillic) every Unicode version has the same letters
# and digits; texts with later characters are split by the tokenizer itself.
_LAST_COMMON = 0x052F
_LATER_SCRIPTS = re.compile(f"[^\0-{chr(_LAST_COMMON)}]")


def _common_split() -> re.Pattern:
    """The split rule over the common characters, with words, its likeliest case, first."""
    def members(kind: str) -> str:
        return "".join(re.escape(chr(c)) for c in range(_LAST_COMMON + 1) if unicodedata.category(chr(c))[0] == kind)

    letters, numbers, blanks = members("L"), members("N"), "\t-\r \x85\xa0"
    return re.compile(f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+| ?[^{blanks}{letters}{numbers}]+"
                      f"|[{blanks}]+(?![^{blanks}])|[{blanks}]+")


def _letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable
    Latin-1 characters stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """A vocabulary with what its operators share: splitting, encoding, decoding."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        vocab, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        added = parsed.get("added_tokens") or []
        joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
        if [vocab[m] for m in joined] != list(range(256, 256 + len(joined))):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added) or parsed.get("normalizer"):
            raise ValueError("only plain added tokens and unnormalized texts are supported")
        letters = _letters()
        self.special = {t["content"]: t["id"] for t in added}
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in self.special}
        self.pieces = {i: piece for piece, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self._merger = tiktoken.Encoding("byte-bpe", pat_str=PRE_TOKEN, mergeable_ranks=ranks,
                                         special_tokens=self.special)
        self._library = Tokenizer.from_str(spec)
        self._find = _common_split().findall
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def pre_tokens(self, text: str) -> list[str]:
        """The text's pre-tokens in order; a special string is one of its own."""
        find = self._library_split if _LATER_SCRIPTS.search(text) else self._find
        if not any(s in text for s in self.special):
            return find(text)
        found = []
        for part in self._cut.split(text):
            found += [part] if part in self.special else find(part)
        return found

    def _library_split(self, text: str) -> list[str]:
        return [text[a:b] for _, (a, b) in self._library.pre_tokenizer.pre_tokenize_str(text)]

    def encode(self, text: str) -> np.ndarray:
        """The text's ids; special strings get their own id."""
        return self._merger.encode_to_numpy(text, allowed_special="all")

    def encode_word(self, word: str) -> list[int]:
        """The ids of one pre-token, merged without looking for special strings inside it."""
        return [self.special[word]] if word in self.special else self._merger.encode_ordinary(word)

    def whole_tokens(self) -> set[str]:
        """Vocabulary strings that, met alone as a pre-token, encode as that one token.

        Not every vocabulary string does: the merges may take another way
        through it, or it may be part of a character or of several pre-tokens.
        """
        whole = set(self.special)
        for i, piece in self.pieces.items():
            try:
                string = piece.decode()
            except UnicodeDecodeError:
                continue
            if self._find(string) == [string] and self.encode_word(string) == [i]:
                whole.add(string)
        return whole


@functools.lru_cache(maxsize=2)
def load(spec: str) -> ByteBpe:
    """The vocabulary of a JSON file's content, built once per Python process."""
    return ByteBpe(spec)
