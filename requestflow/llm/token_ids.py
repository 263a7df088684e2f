"""Token ids of texts under a fixed byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import tiktoken

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
END_ID = 2  # closes every document
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 200_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_BREAK = re.compile(r"(?<=\S)(?= )")


class _Ids(dict):
    """Ids of words with a leading blank, as little-endian 32-bit bytes, kept once found."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.encode(" " + word), "<u4").tobytes()
        return ids


@lru_cache(maxsize=1)
def text_encoder(folder: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit bytes, without an end id.

    ``folder`` holds ``VOCABULARY_FILE``. The split pattern never joins a blank to the
    word before it, so words are encoded one by one and most come from the cache.
    """
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encode = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    known = _Ids(encode)

    def ids(text: str) -> bytes:
        if _SPACE_AFTER_SPACE.search(text):
            words = _WORD_BREAK.split(text)
            words[1:] = [word[1:] for word in words[1:]]
        else:
            words = text.split(" ")
        first = np.array(encode(words[0]), "<u4").tobytes() if words[0] else b""
        return first + b"".join(map(known.__getitem__, words[1:]))

    return ids
