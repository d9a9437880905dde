"""Byte-pair encodings from vocabulary files of ranks: a token in base 64 and its id per line."""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken

# The vocabulary's own rule for splitting text before its byte pairs are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content, with the end-of-text token that follows the last rank."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: max(merges.values()) + 1})
