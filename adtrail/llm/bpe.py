"""Byte pair encoding and decoding with the vocabulary file of a public tokenizer.

Texts fall apart at ASCII white space, and each distinct piece is encoded once per
Python worker.  New pieces are merged together, thousands at a time: the symbols of
all their words lie in one flat array, and each round merges in every word the pair
of lowest rank, which a binary search over the sorted pair keys finds.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

NO_MERGE = np.int64(2**62)

#: Pieces a worker remembers before it forgets those it has not met lately.
REMEMBERED = 400_000


def byte_symbols() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (chr(0x100 + k) for k in range(256))
    return [chr(b) if b in shown else next(hidden) for b in range(256)]


class Encoder:
    """A word-level BPE vocabulary: lower-cased words whose last symbol carries an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        if not suffix or model["unk_token"] is not None or spec["decoder"] is not None:
            raise ValueError("a vocabulary with word end marks, no unknown token and no decoder is needed")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._library = Tokenizer.from_file(path)
        self._word = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in [*vocab.items(), *self.special.items()]:
            self.tokens[i] = token
        symbols = byte_symbols()
        self._bytes = {s: b for b, s in enumerate(symbols)}
        self._inner = np.array([vocab[s] for s in symbols], np.int64)
        self._last = np.array([vocab[s + suffix] for s in symbols], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._size = np.int64(len(self.tokens))
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._young: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self._size + right
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, self._ranks[at], NO_MERGE)

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words end to end, their number per word); words must not be empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids, word = self._inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        ids[ends] = self._last[data[ends]]
        ranks = np.full(len(ids), NO_MERGE)
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._rank(ids[inside], ids[inside + 1])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            sizes = np.diff(np.append(first, len(ids)))
            best = np.minimum.reduceat(ranks, first)
            live = np.repeat(best < NO_MERGE, sizes)
            if not live.all():
                done.append((word[~live], ids[~live]))
                best = np.repeat(best, sizes)[live]
                ids, word, ranks = ids[live], word[live], ranks[live]
            else:
                best = np.repeat(best, sizes)
            at = np.flatnonzero(ranks == best)
            if not len(at):
                break
            # Of overlapping pairs, as in "aaa", every other one merges, from the left.
            run = np.flatnonzero(np.concatenate(([True], np.diff(at) != 1)))
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            ids[at] = self._merged[ranks[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            ids, word, ranks = ids[keep], word[keep], ranks[keep]
            ranks[at] = NO_MERGE
            stale = np.concatenate((at, at[at > 0] - 1))
            stale = stale[stale + 1 < len(ids)]
            stale = stale[word[stale] == word[stale + 1]]
            ranks[stale] = self._rank(ids[stale], ids[stale + 1])
        owner = np.concatenate([w for w, _ in done]) if done else np.zeros(0, np.int64)
        found = np.concatenate([i for _, i in done]) if done else np.zeros(0, np.int64)
        return found[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))

    def _split(self, piece: str) -> Iterable[bytes | int]:
        """The words of a piece as bytes, and the ids of the special tokens written in it."""
        for part in self._special.split(piece) if "<" in piece else (piece,):
            if part in self.special:
                yield self.special[part]
            elif not part.isascii() and "Cn" in map(unicodedata.category, part):
                # Unassigned here; what they are depends on the Unicode version that the library was built with.
                part = self._library.normalizer.normalize_str(part)
                for word, _ in self._library.pre_tokenizer.pre_tokenize_str(part):
                    yield bytes(map(self._bytes.__getitem__, word))
            elif part:
                # Lower case letter by letter: a capital sigma never turns into the final form.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                for word in self._word.findall(part):
                    yield word.encode()

    def _learn(self, pieces: list[bytes]) -> None:
        parts = [list(self._split(p.decode())) for p in pieces]
        words = list(dict.fromkeys(w for p in parts for w in p if isinstance(w, bytes)))
        ids, counts = self.encode_words(words) if words else (np.zeros(0), np.zeros(0, np.int64))
        data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
        known = {w: data[a:b] for w, a, b in zip(words, [0, *ends], ends)}
        for piece, own in zip(pieces, parts):
            self._young[piece] = b"".join(known[w] if isinstance(w, bytes) else w.to_bytes(4, "little") for w in own)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        if len(self._young) > REMEMBERED:
            self._young, self._old = {}, self._young
        split = [t.split() for t in texts]
        young, old, new = self._young, self._old, {}
        for pieces in split:
            for p in pieces:
                if p not in young:
                    if p in old:
                        young[p] = old[p]
                    else:
                        new[p] = None
        if new:
            self._learn(list(new))
        return [b"".join(map(young.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids: their tokens with a space between."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return Encoder(path)
