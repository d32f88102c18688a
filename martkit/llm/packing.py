"""Pack tokenised documents into sequences of a fixed length.

Documents are tokenised once per distinct word, not once per word. Only longer
documents than a sequence are cut. The pieces are then dealt at random into
groups; each group fills its bins best-fit and improves them by local search:
documents move, or change places one for one or two for one, between underfull
bins whenever that raises the sum of squared fills. Fuller bins get fuller,
emptier ones get emptier, until some are empty.
"""

from __future__ import annotations

import json
import re
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import map_rows, numbered_words, stored

#: Words whose ids a worker remembers before it forgets those not met since the last time.
REMEMBERED_WORDS = 400_000
#: Pieces packed together. A group leaves at most a bin or two underfull.
GROUP = 30_000


class Recent:
    """What is ``known`` of the words met lately."""

    def __init__(self) -> None:
        self.known: dict = {}
        self.before: dict = {}

    def missing(self, keys: set) -> set:
        """Those of ``keys`` of which nothing is known. When full, it starts afresh, but
        takes over what it knew before once that is asked for again."""
        new = keys.difference(self.known)
        if self.known and len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, self.before, new = {}, self.known, keys
        if not self.before:
            return new
        again = {k: v for k in new if (v := self.before.get(k)) is not None}
        self.known.update(again)
        return new.difference(again)


class WordIds:
    """Token ids of a text as little-endian bytes, word by word.

    Holds for tokenizers that drop white space, never join what it separates, and
    normalise a word of Latin letters to its lower case. Such words are lowered here
    and skip the tokenizer's own normalising, which is a third of its work.
    A word with punctuation after it costs no tokenising of its own."""

    PLAIN = re.compile(r"([^\W\d_]+)([.,!?;:|*#$%&]*)\Z")
    MARKS = ".,!?;:|*#$%&"
    LATIN = re.compile(r"[A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+\Z")
    LOWERED = re.compile(r"[a-z\xDF-\xF6\xF8-\xFF]+\Z")
    RUN = re.compile(r"(?:[^\W\d_]+|[^\w\s'\u0080-\U0010FFFF]+)\Z")

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.lowered = Tokenizer.from_str(json.dumps(json.loads(tokenizer) | {"normalizer": None}))
        vocabulary = self.tokenizer.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words, self.parts = Recent(), Recent()

    def _encode(self, parts: list[str], runs: bool, lowered: bool = False) -> None:
        """Several parts at once, kept apart by white space. ``runs``: each is one run
        of letters or marks, which ends with its first token that ends a run."""
        known, tokenizer = self.parts.known, self.lowered if lowered else self.tokenizer
        for at in range(0, len(parts), 512):
            some = parts[at : at + 512]
            ids = np.array(tokenizer.encode_batch_fast(["\n".join(some)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(self.last[ids]) + 1
            if not runs or len(cuts) != len(some):
                encoded = tokenizer.encode("\n".join(some), add_special_tokens=False)
                starts = np.array([a for a, _ in encoded.offsets], np.int64)
                cuts = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in some]))
            data, before = ids.tobytes(), 0
            for part, cut in zip(some, (4 * cuts).tolist()):
                known[part] = data[before:cut]
                before = cut

    def look_up(self, words: set[bytes]) -> dict[bytes, bytes]:
        """Ids of all these words, and of others."""
        new = list(self.words.missing(words))
        stems, marks = [], []
        for text in b"\n".join(new).decode().split("\n") if new else ():
            stem = text.rstrip(self.MARKS)
            if self.LATIN.match(stem):
                stems.append(stem.lower())
                marks.append(text[len(stem) :])
            else:
                plain = self.PLAIN.match(text)
                stems.append(plain[1] if plain else text)
                marks.append(plain[2] if plain else "")
        wanted = self.parts.missing({*stems, *marks})
        self.parts.known[""] = b""
        wanted.discard("")
        lowered = set(filter(self.LOWERED.match, wanted))
        runs = set(filter(self.RUN.match, wanted - lowered))
        self._encode(list(lowered), True, True)
        self._encode(list(runs), True)
        self._encode(list(wanted - lowered - runs), False)
        known, ids = self.words.known, self.parts.known.__getitem__
        known.update(zip(new, map(add, map(ids, stems), map(ids, marks))))
        return known

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        words, numbers, edges = numbered_words(texts)
        known = self.look_up(set(words))
        ids, at = [known[w] for w in words], numbers.tolist()
        return [b"".join([ids[i] for i in at[a:b]]) for a, b in pairwise(edges.tolist())]


@lru_cache(maxsize=1)
def remembered_ids(tokenizer: str) -> WordIds:
    """The tokenizer with the words it has seen, kept for a worker's next tasks."""
    return WordIds(tokenizer)


def pieces(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Tokenise every text, add the token ``end`` and cut it into pieces of ``length``.

    ``tokenizer`` is the JSON text of a tokenizer. Returns doc_id, piece, start,
    length and ids_crc32 per piece; a null text counts as empty."""
    shipped = docs.sparkSession.sparkContext.broadcast(tokenizer)
    last = int(end).to_bytes(4, "little")

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        ids_of = remembered_ids(shipped.value)
        for batch in batches:
            rows = []
            for key, ids in zip(batch["doc_id"], ids_of(batch["__text"])):
                ids += last
                for k, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((key, k, at // 4, len(part) // 4, zlib.crc32(part)))
            yield list(zip(*rows))

    kind = dict(docs.dtypes)[doc_id]
    return map_rows(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("__text")), run, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def fewest_bins(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: the better local search of two, from items as they come
    and from the largest first. The second is ahead where few items fit a bin."""
    largest_first = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    starts = (best_fit(sizes, capacity, order) for order in (range(len(sizes)), largest_first))
    return min((improve(bins, sizes, capacity) for bins in starts), key=len)


def best_fit(sizes: list[int], capacity: int, order: Iterable[int]) -> list[list[int]]:
    """Bins of item numbers: each item, in ``order``, into the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[tuple[int, int]] = []
    for item in order:
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        left, b = room.pop(at) if at < len(room) else (capacity, len(bins))
        if b == len(bins):
            bins.append([])
        bins[b].append(item)
        if left > size:
            insort(room, (left - size, b))
    return bins


class Offers:
    """Items that may move to a fuller bin, by size."""

    def __init__(self) -> None:
        self.sizes: list[int] = []
        self.items: dict[int, set[int]] = {}

    def add(self, item: int, size: int) -> None:
        if size not in self.items:
            insort(self.sizes, size)
            self.items[size] = set()
        self.items[size].add(item)

    def remove(self, item: int, size: int) -> None:
        self.items[size].remove(item)
        if not self.items[size]:
            del self.items[size], self.sizes[bisect_left(self.sizes, size)]

    def largest(self, most: int) -> int:
        """The largest size up to ``most``, or 0."""
        at = bisect_right(self.sizes, most)
        return self.sizes[at - 1] if at else 0


def improve(bins: list[list[int]], sizes: list[int], capacity: int) -> list[list[int]]:
    """Local search over all underfull bins; returns the bins that still hold items.

    Bins are filled up one after the other, the fullest first, from all bins after
    them. These only lose by it, so every exchange raises the sum of squared fills.
    Ends when a pass over the bins finds no exchange."""
    held = [set(b) for b in bins]
    fill = [sum(sizes[i] for i in b) for b in bins]
    home = {i: b for b, items in enumerate(held) for i in items}
    changed = True
    while changed:
        changed = False
        under = sorted((b for b in range(len(bins)) if 0 < fill[b] < capacity), key=lambda b: -fill[b])
        offers = Offers()
        for b in under:
            for i in held[b]:
                offers.add(i, sizes[i])
        for b in under:
            for i in held[b]:
                offers.remove(i, sizes[i])
            while fill[b] < capacity and (swap := best_swap(held[b], sizes, capacity - fill[b], offers)):
                out, size = swap
                item = next(iter(offers.items[size]))
                low = home[item]
                offers.remove(item, size)
                for i in out:
                    offers.add(i, sizes[i])
                    home[i] = low
                home[item] = b
                held[b] = held[b].difference(out) | {item}
                held[low] = held[low].union(out) - {item}
                gain = size - sum(sizes[i] for i in out)
                fill[b] += gain
                fill[low] -= gain
                changed = True
    return [sorted(b) for b in held if b]


def best_swap(full: set[int], sizes: list[int], gap: int, offers: Offers) -> tuple[tuple[int, ...], int] | None:
    """The items that leave the bin ``full``, none, one or two, and the size of the one
    that comes for them, such that most of ``gap`` is filled; None if nothing fills any."""
    best, swap = 0, None
    if size := offers.largest(gap):
        best, swap = size, ((), size)
    if best == gap:
        return swap
    by_size: dict[int, list[int]] = {}
    for i in full:
        by_size.setdefault(sizes[i], []).append(i)
    for s, items in by_size.items():
        gain = offers.largest(gap + s) - s
        if gain > best:
            best, swap = gain, ((items[0],), gain + s)
            if best == gap:
                return swap
    # A bin has few different sizes, however many items, so few pairs.
    different = list(by_size)
    for k, s in enumerate(different):
        for t in different[k:]:
            gain = offers.largest(gap + s + t) - s - t
            if gain > best and (s != t or len(by_size[s]) > 1):
                best, swap = gain, ((by_size[s][0], by_size[t][-1]), gain + s + t)
                if best == gap:
                    return swap
    return swap


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` has a column ``length`` (1 to ``capacity``); its other columns are
    kept. No sequence holds more than ``capacity``, and offsets are gapless."""
    keyed = stored(pieces.withColumn("__row", F.monotonically_increasing_id()), "packing")
    groups = max(1, round(keyed.count() / GROUP))
    full = keyed.where(F.col("length") >= capacity).select(*pieces.columns, (-1 - F.col("__row")).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("row", ignore_index=True)
        sizes = rows["length"].tolist()
        bins = fewest_bins(sizes, capacity)
        order = np.concatenate([np.array(b) for b in bins])
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        filled = np.cumsum(rows["length"].to_numpy()[order])
        before = filled - rows["length"].to_numpy()[order]
        first = np.concatenate(([True], number[1:] != number[:-1]))
        offset = before - np.repeat(before[first], [len(b) for b in bins])
        return pd.DataFrame({"row": rows["row"].to_numpy()[order], "sequence_id": rows["group"].iloc[0] * (1 << 32) + number, "offset": offset})

    small = keyed.where(F.col("length") < capacity)
    group = F.pmod(F.xxhash64("__row"), F.lit(groups)).alias("group")
    # The number of tasks is given, since a group is few bytes but much work.
    dealt = small.select(F.col("__row").alias("row"), "length", group).repartition(groups, "group")
    placed = dealt.groupBy("group").applyInPandas(run, "row bigint, sequence_id bigint, offset bigint")
    packed = small.join(placed, F.col("__row") == F.col("row")).select(*pieces.columns, "sequence_id", "offset")
    return full.unionAll(packed)
