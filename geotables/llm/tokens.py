"""Load public byte-level vocabularies and encode texts inside tasks.

A rank file has one line per token: its bytes in base 64 and its id.  Files are read
once per Python worker, from a path that every worker can open.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# The published split pattern of these vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, which are also their merge ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """An encoder without special tokens; their strings in a text are ordinary text."""
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path), special_tokens={})
