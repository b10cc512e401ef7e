"""Byte-level BPE ids from a tokenizer file."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np

_LOADED: dict[int, Callable[[str], np.ndarray]] = {}
_LONG = 20_000

# the split pattern of the byte-level vocabulary
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 as it is, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class BytePairs:
    """Encoders by tokenizer file, one for each process.

    ``tiktoken`` runs the file's vocabulary several times faster than ``tokenizers`` with the same
    ids; a long text without white space, on which it would take quadratic time, goes to ``tokenizers``.
    Strings of special tokens in a text are ordinary text.
    """

    @staticmethod
    def load(pairs: str) -> Callable[[str], np.ndarray]:
        key = hash(pairs)
        if key not in _LOADED:
            import tiktoken
            from tokenizers import Tokenizer

            letters = _byte_letters()
            special = {t["content"] for t in json.loads(pairs)["added_tokens"]}
            ranks = {bytes(letters[c] for c in token): i for token, i in json.loads(pairs)["model"]["vocab"].items() if token not in special}
            fast = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

            @lru_cache(maxsize=1)
            def slow() -> Tokenizer:  # few tasks need it
                tokenizer = Tokenizer.from_str(pairs)
                tokenizer.encode_special_tokens = True
                return tokenizer

            def encode(text: str) -> np.ndarray:
                if len(text) > _LONG and max(map(len, text.split()), default=_LONG + 1) > _LONG:
                    return np.array(slow().encode(text, add_special_tokens=False).ids, dtype=np.uint32)
                return fast.encode_to_numpy(text, disallowed_special=())

            _LOADED[key] = encode
        return _LOADED[key]
