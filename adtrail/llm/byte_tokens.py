"""Token ids of a byte-level BPE tokenizer, whole texts at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from adtrail.llm.bpe import byte_symbols

#: How byte-level tokenizers cut a text before they merge bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class ByteTokens:
    """Encodes texts with a tokenizer file; special tokens in a text count as such."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["normalizer"] or spec["pre_tokenizer"].get("add_prefix_space") or not spec["pre_tokenizer"]["use_regex"]:
            raise ValueError("a byte-level vocabulary without normalizer or prefix space is needed")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = {s: b for b, s in enumerate(byte_symbols())}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._path = path
        #: The narrowest unsigned type that holds every id.
        self.width = "<u2" if max([*ranks.values(), *special.values()]) < 2**16 else "<u4"

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text.

        Very long runs of white space exhaust the stack of the fast encoder's pattern
        search; such a text goes to the slower one.
        """
        for text in texts:
            try:
                ids = self._encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                ids = np.array(_patient(self._path).encode(text, add_special_tokens=False).ids, np.uint32)
            yield ids.astype(self.width)


@lru_cache(maxsize=2)
def _patient(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def byte_tokens(path: str) -> ByteTokens:
    """The tokenizer of a file, loaded once per Python process."""
    return ByteTokens(path)
