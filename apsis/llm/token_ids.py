"""Token ids of whole texts by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_letters() -> dict[str, int]:
    """The vocabulary's printable letter for each byte: visible bytes stand for
    themselves, the others for the code points from 256 on, in order."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes to id, without the end-of-text token."""
    letters = byte_letters()
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items()
            if token != END_OF_TEXT}


# tiktoken's pattern search fails on about a million blanks in a row; such texts
# go to the slower tokenizers library, which gives the same ids.
LONG_BLANK = 50_000
BLANKS = re.compile(r"\s{%d}" % LONG_BLANK)


class TokenIds:
    """Encodes texts of any kind and length."""

    def __init__(self, path: str):
        ranks = read_vocabulary(path)
        self.path = path
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: END_OF_TEXT_ID})

    def encode(self, text: str | None, last: int) -> np.ndarray:
        """Ids of the text, then ``last``, as little-endian unsigned 32-bit integers.

        The end-of-text string inside a text becomes its own id.
        """
        text = text or ""
        if self._has_long_blank(text):
            ids = self._encode_slowly(text, special_as_text=False)
        else:
            ids = self.encoding.encode(text, allowed_special="all")
        return np.array([*ids, last], "<u4")

    def encode_plain(self, text: str) -> list[int]:
        """Ids of the text, in which the end-of-text string is ordinary text."""
        if self._has_long_blank(text):
            return self._encode_slowly(text, special_as_text=True)
        return self.encoding.encode_ordinary(text)

    def _has_long_blank(self, text: str) -> bool:
        return len(text) >= LONG_BLANK and BLANKS.search(text) is not None

    def _encode_slowly(self, text: str, special_as_text: bool) -> list[int]:
        whole = Tokenizer.from_file(self.path)
        whole.no_truncation()
        whole.no_padding()
        whole.encode_special_tokens = special_as_text
        return whole.encode(text, add_special_tokens=False).ids
