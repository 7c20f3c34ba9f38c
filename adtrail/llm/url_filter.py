"""Allow and block rules for URLs, all matched at once by a bit-parallel automaton.

Each rule becomes a glob over a canonical URL whose host is written from the top
level down (``org.example.www./path``), so that a host and its subdomains share a
start.  All globs lie in one row of 64-bit words, one bit per character.  A step
of the automaton shifts the row by one and masks it with the bits that the next
character fits; it advances thousands of URLs together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail.llm.frames import batch
from adtrail.llm.words import runs

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains and the paths that start with ``path``."""
    verdict: str
    host: str
    path: str

    def glob(self) -> str:
        return ".".join(reversed(self.host.split("."))) + ".*" + self.path + "**"


class GlobSet:
    """Globs matched against whole byte strings; ``*`` stands for any characters but ``/``, ``**`` for any."""

    def __init__(self, globs: Sequence[str]):
        items = [self._parse(g) for g in globs]
        bits = sum(len(chars) + 1 for chars, _ in items)
        self.words = max(1, -(-bits // 64))
        self._fits = np.zeros((256, self.words), np.uint64)
        self._stays = np.zeros((256, self.words), np.uint64)
        self._start = np.zeros(self.words, np.uint64)
        self._ends = []
        at = 0
        for chars, loops in items:
            self._start[at // 64] |= self._bit(at)
            for k, char in enumerate(chars, at + 1):
                self._fits[char, k // 64] |= self._bit(k)
            for k, any_char in loops.items():
                allowed = np.arange(256) if any_char else np.flatnonzero(np.arange(256) != ord("/"))
                self._stays[allowed, (at + k) // 64] |= self._bit(at + k)
            at += len(chars) + 1
            self._ends.append(at - 1)

    @staticmethod
    def _bit(k: int) -> np.uint64:
        return np.uint64(1 << (k % 64))

    @staticmethod
    def _parse(glob: str) -> tuple[bytes, dict[int, bool]]:
        """The plain characters, and after how many of them a star stands (True: a double one)."""
        chars, loops, data, k = bytearray(), {}, glob.encode(), 0
        while k < len(data):
            if data[k : k + 1] == b"*":
                double = data[k : k + 2] == b"**"
                loops[len(chars)] = loops.get(len(chars), False) or double
                k += 1 + double
            else:
                chars.append(data[k])
                k += 1
        return bytes(chars), loops

    def matches(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """A boolean row per string with a column per glob."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        state = np.tile(self._start, (len(lengths), 1))
        running = np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0) + 1), "right")
        for k, live in enumerate(running.tolist()):
            chars, old = data[offsets[order[:live]] + k], state[:live]
            moved = old << np.uint64(1)
            moved[:, 1:] |= old[:, :-1] >> np.uint64(63)
            state[:live] = moved & self._fits[chars] | old & self._stays[chars]
        found = np.zeros((len(lengths), len(self._ends)), bool)
        for g, end in enumerate(self._ends):
            found[order, g] = state[:, end // 64] & self._bit(end) != 0
        return found


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without ``://`` or for NULL.

    The host follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to
    Z in lower case; the path goes on from there up to ``?``, ``#`` or the end.
    """
    url = F.coalesce(url if isinstance(url, Column) else F.col(url), F.lit(""))
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return F.translate(host, CAPITALS, CAPITALS.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow",
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id column, host, path, rule, verdict), one row per page.

    Of all rules that fit, the longest decides; ``rule`` is its host and path.
    Without one ``rule`` is NULL and the verdict is ``otherwise``.
    """
    rules = sorted(rules, key=lambda r: -len(r.host + r.path))
    globs = GlobSet([r.glob() for r in rules])
    host, path = host_and_path(url_column)
    urls = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path")).withColumn(
        "canonical", F.concat(F.array_join(F.reverse(F.split("host", r"\.")), "."), F.lit("."), "path"))
    names = pa.array([r.host + r.path for r in rules] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in rules] + [otherwise], pa.string())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for first, end, data, offsets in runs(rows.column("canonical")):
                found = globs.matches(data, offsets)
                best = pa.array(np.where(found.any(axis=1), found.argmax(axis=1) if len(rules) else 0, len(rules)))
                part = rows.slice(first, end - first)
                yield batch({c: part.column(c) for c in ("id", "host", "path")}
                            | {"rule": names.take(best), "verdict": verdicts.take(best)})

    kind = urls.schema["id"].dataType.simpleString()
    return urls.mapInArrow(work, f"id {kind}, host string, path string, rule string, verdict string") \
        .withColumnRenamed("id", id_column)
