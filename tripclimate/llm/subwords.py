"""Fast byte-level BPE ids for whole texts, from a public vocabulary of ranks."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same matches, found without going back over characters already read.
FAST_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

DOUBLE_GAP = re.compile(r"\s\s|^\s|\s$")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from the text of a ``.tiktoken`` file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def parts(text: str) -> list[str]:
    """``text`` cut at each single space between two other characters (which is dropped).

    The split pattern always starts a new match at such a space, so the parts (each but the
    first with its space in front) can be encoded one by one.
    """
    return LONE_SPACE.split(text) if DOUBLE_GAP.search(text) else text.split(" ")


class Encoder:
    """Encodes whole texts as ids (little-endian, 32 bits each), without special tokens."""

    def __init__(self, content: bytes):
        self.encoding = tiktoken.Encoding("ranks", pat_str=FAST_SPLIT, mergeable_ranks=parse_ranks(content), special_tokens={})

    def encode(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(content)
