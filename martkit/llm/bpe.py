"""Byte-level BPE: text to token ids and back.

A word starts as its bytes, one token each. The neighbours that form the token of
lowest rank are merged until none form a token.

Each task encodes a word once and remembers it, so texts are never shuffled.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import repeat
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import map_rows, ship

#: White space in the sense of Unicode, for a character class.
SPACE = r"\x09-\x0D\x20\x85\xA0  -     　"
#: How text is split before merging: contractions, letters, digits and other
#: marks with up to one space before them, and white space.
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^SPACE\p{L}\p{N}]+|[SPACE]+(?![^SPACE])|[SPACE]+"
).replace("SPACE", SPACE)
#: No match of the pattern reaches from a word into the white space after it.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
DOUBLE_SPACE = re.compile(f"[{SPACE}][{SPACE}]")
PLAIN = re.compile(r"( ?[^\W\d_]+)([.,!?;:]*)\Z")
#: Character that stands for the token of rank 0.
FIRST = 0x10000
#: Stands for the rank of no token.
NONE = 1 << 62
#: Most bytes of a word whose merges are searched for one by one.
SHORT = 100
#: Words, with the marks around them, that a task remembers at once.
REMEMBERED = 600_000


def last_merge(ranks: dict[str, int], token: str) -> tuple[int, ...]:
    """Ranks of the two tokens that ``token`` is merged from; none for a single byte."""
    parts, reached = list(token), -1
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, NONE), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        reached = max(reached, rank)
    if reached >= ranks[token]:
        raise ValueError(f"not made by byte-pair merging: {token!r}")
    return tuple(ranks[p] for p in parts) if len(parts) == 2 else ()


class Vocabulary:
    """Merge ranks from the text of a .tiktoken file (lines of base64 bytes and a rank).

    The ranks must come from byte-pair merging: every longer token is made of two
    tokens of lower rank. Others raise a ValueError."""

    def __init__(self, ranks: str):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self.ranks = tokens = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}
        self.bytes = {rank: token.encode("latin-1") for token, rank in tokens.items()}
        self.single = {ord(token): chr(FIRST + rank) for token, rank in tokens.items() if len(token) == 1}
        self.halves = {chr(FIRST + r): "".join(chr(FIRST + h) for h in last_merge(tokens, t)) for t, r in tokens.items() if len(t) > 1}
        self.merged = {halves: token for token, halves in self.halves.items()}

    def encode(self, word: str) -> list[int]:
        """Token ids of a word, which is a match of the pattern."""
        data = word.encode().decode("latin-1")
        return self._short(data) if len(data) <= SHORT else self._long(data)

    def _short(self, word: str) -> list[int]:
        rank, parts = self.ranks.get, list(word)
        ranks = list(map(rank, map(add, word, word[1:]), repeat(NONE)))
        while ranks and (least := min(ranks)) < NONE:
            i = ranks.index(least)
            parts[i] = joined = parts[i] + parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] + joined, NONE)
            if i < len(ranks):
                ranks[i] = rank(joined + parts[i + 1], NONE)
        return [self.ranks[p] for p in parts]

    def _long(self, word: str) -> list[int]:
        """Applies each merge to the whole word at once. A token is held as one
        character, so a merge replaces a string of two by one."""
        tokens = word.translate(self.single)
        # A merge only makes room for merges of higher rank.
        waiting = sorted(set(filter(None, map(self.merged.get, map(add, tokens, tokens[1:])))))
        while waiting:
            token = heappop(waiting)
            parts = tokens.split(self.halves[token])
            if len(parts) > 1:
                tokens = token.join(parts)
                near = {(p[-1:] or token) + token for p in parts[:-1]} | {token + (p[:1] or token) for p in parts[1:]}
                for pair in filter(self.merged.__contains__, near):
                    heappush(waiting, self.merged[pair])
        return [ord(token) - FIRST for token in tokens]

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join([self.bytes[i] for i in ids])


def units(text: str) -> list[str]:
    """The text in parts that the pattern never joins: words with the space before them."""
    if DOUBLE_SPACE.search(text):
        return UNIT.findall(text)
    first, *others = text.split(" ")
    return [*([first] if first else []), *(" " + x for x in others)]


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode every text and decode it again.

    Returns the ``keep`` columns, ``n_tokens``, ``ids_sha256`` (of the decimal ids
    joined by one space) and ``decoded_sha256`` (of the decoded bytes). A null text
    counts as empty; special tokens are ordinary text."""
    import regex

    shipped, pattern = ship(docs.sparkSession, Vocabulary(ranks)), regex.compile(PATTERN)
    types = dict(docs.select(*keep).dtypes)
    kept = ", ".join(f"`{k}` {types[k]}" for k in keep)

    def matches(unit: str) -> list[str]:
        plain = PLAIN.match(unit)
        return [p for p in plain.groups() if p] if plain and plain[1].lstrip(" ").isalpha() else pattern.findall(unit)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        vocabulary = shipped()
        # By unit: decimal ids, and the bytes that they decode to.
        numbers: dict[str, bytes] = {}
        decoded: dict[str, bytes] = {}

        def remember(unit: str, parts: list[str]) -> None:
            for part in parts:
                if part not in numbers:
                    ids = vocabulary.encode(part)
                    numbers[part], decoded[part] = " ".join(map(str, ids)).encode(), vocabulary.decode(ids)
            if len(parts) > 1:
                numbers[unit], decoded[unit] = b" ".join([numbers[p] for p in parts]), b"".join([decoded[p] for p in parts])

        for batch in batches:
            sizes, digests = [], []
            for value in batch["__text"]:
                own = units(value)
                if len(numbers) > REMEMBERED:
                    numbers.clear()
                    decoded.clear()
                for unit in set(own).difference(numbers):
                    remember(unit, matches(unit))
                ids = b" ".join([numbers[u] for u in own])
                sizes.append(ids.count(b" ") + 1 if ids else 0)
                digests.append([hashlib.sha256(x).hexdigest() for x in (ids, b"".join([decoded[u] for u in own]))])
            yield [*(batch[k] for k in keep), sizes, *zip(*digests)]

    return map_rows(
        docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("__text")),
        run,
        f"{kept}, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
