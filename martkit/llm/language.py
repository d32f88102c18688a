"""Language identification by cross-parsing.

For each language a suffix automaton is built over labelled text. A new text is
cut into the longest phrases that occur in that text; a language whose labelled
text resembles the new one needs few phrases. With c phrases and n labelled
bytes the text costs c * log2(n) bits, so languages with more labelled text
have no advantage. The cheapest language wins.

Phrases never cross a word boundary, so all words of a batch are parsed side by
side, one byte of each at a time. The few longest are finished one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import map_rows

UNDETERMINED = "und"
WORDS = re.compile(r"[^\W\d_]+")
#: Fewer words than this are not worth parsing side by side.
FEW = 64
#: Characters that one labelled document adds at most, from a place chosen by hash.
PASSAGE = 2000


class Automata:
    """One suffix automaton per language, over the bytes of its labelled text.

    Bytes are numbered over all languages (0: anything between words, 1: a byte
    that no labelled text has). ``steps[i][state * width + byte]`` is the next
    state of language i, or 0 where the phrase ends."""

    def __init__(self, texts: list[str]):
        encoded = [b" " + t.encode() + b" " for t in texts]
        self.number = np.ones(256, np.int64)
        self.number[:128] = [0 if not chr(c).isalpha() else 1 for c in range(128)]
        seen = sorted({c for t in encoded for c in t if self.number[c]})
        self.number[seen] = np.arange(2, len(seen) + 2)
        self.width = len(seen) + 2
        self.steps = [self._build(self.number[np.frombuffer(t, np.uint8)].tolist()) for t in encoded]
        self.bits = [math.log2(len(t)) for t in encoded]

    def _build(self, symbols: list[int]) -> np.ndarray:
        links, longest, moves = [-1], [0], [{}]
        last = 0
        for symbol in symbols:
            new = len(links)
            links.append(0)
            longest.append(longest[last] + 1)
            moves.append({})
            at = last
            while at >= 0 and symbol not in moves[at]:
                moves[at][symbol] = new
                at = links[at]
            if at >= 0:
                target = moves[at][symbol]
                if longest[target] == longest[at] + 1:
                    links[new] = target
                else:
                    copy = len(links)
                    links.append(links[target])
                    longest.append(longest[at] + 1)
                    moves.append(dict(moves[target]))
                    while at >= 0 and moves[at].get(symbol) == target:
                        moves[at][symbol] = copy
                        at = links[at]
                    links[target] = links[new] = copy
            last = new
        table = np.zeros(len(moves) * self.width, np.int32)
        for state, out in enumerate(moves):
            for symbol, target in out.items():
                table[state * self.width + symbol] = target
        return table

    def _finish(self, table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, state: np.ndarray, count: np.ndarray) -> None:
        """Parse the rest of the first words, from ``starts`` to ``ends``."""
        moves, width = memoryview(table), self.width
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            at, phrases = int(state[i]), 0
            for symbol in symbols[start:end].tolist():
                following = moves[at * width + symbol]
                if not following:
                    following = moves[symbol]
                    phrases += (at != 0) + (following == 0)
                at = following
            state[i], count[i] = at, count[i] + phrases

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per text (rows) and language (columns)."""
        encoded = [t.lower().encode() for t in texts]
        symbols = self.number[np.frombuffer(b" " + b" ".join(encoded) + b" ", np.uint8)]
        inside = np.concatenate(([False], symbols != 0, [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        longest_first = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[longest_first] - 1, sizes[longest_first] + 2
        ends = np.cumsum([len(t) + 1 for t in encoded])
        owner = np.searchsorted(ends, starts, side="right")
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1 if len(sizes) else 1))
        out = np.zeros((len(texts), len(self.steps)), np.int64)
        for i, table in enumerate(self.steps):
            state = np.zeros(len(starts), np.int64)
            count = np.zeros(len(starts), np.int64)
            for j, m in enumerate(active):
                if m < FEW:
                    self._finish(table, symbols, starts[:m] + j, starts[:m] + sizes[:m], state, count)
                    break
                symbol = symbols[starts[:m] + j]
                following = table[state[:m] * self.width + symbol]
                ended = np.flatnonzero(following == 0)
                again = table[symbol[ended]]
                count[ended] += (state[ended] != 0).astype(np.int64) + (again == 0)
                following[ended] = again
                state[:m] = following
            out[:, i] = np.bincount(owner, count + (state != 0), len(texts))
        return out


def labelled_text(
    docs: DataFrame, text: str, lang: str, characters: int, order: str
) -> dict[str, str]:
    """Up to ``characters`` of labelled text of each language.

    Rows are picked by a hash of ``order``: counts per language give the share of
    rows that is needed, so no task holds all rows of a language. A row adds a
    passage of up to ``PASSAGE`` characters, which may lie anywhere in its text."""
    known = docs.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    length = F.length(text)
    have = known.groupBy(F.col(lang).alias("lang")).agg(F.sum(F.least(length, F.lit(PASSAGE))).alias("size"))
    share = F.lit(2.0 * characters) / F.col("size")
    point = F.pmod(F.xxhash64(F.col(order)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    begin = 1 + F.pmod(F.xxhash64(F.col(order), F.lit("begin")), F.greatest(length - PASSAGE + 1, F.lit(1))).cast("int")
    rows = (
        known.select(F.col(lang).alias("lang"), point.alias("point"), F.substring(text, begin, F.lit(PASSAGE)).alias("text"))
        # One row per language, and the caller holds text of each in memory.
        .join(F.broadcast(have), "lang")
        .where(F.col("point") < share)
        .select("lang", "point", "text")
    )
    found: dict[str, list[str]] = {}
    for row in sorted(rows.collect(), key=lambda r: (r.lang, r.point, r.text)):
        found.setdefault(row.lang, []).append(row.text)
    return {k: " ".join(WORDS.findall(" ".join(v).lower()))[:characters] for k, v in found.items()}


def identify(docs: DataFrame, labelled: dict[str, str], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Predict the language of every text.

    ``labelled`` maps each language to sample text (see ``labelled_text``).
    Returns the ``keep`` columns, ``lang_pred`` and ``score``: one minus the
    cost under the best language over that under the next best, so 0 is a tie.
    A null text, one without letters, or any text while nothing is labelled,
    gives ``und`` and 0. Ties go to the language that sorts first."""
    names = sorted(k for k, v in labelled.items() if v)
    sources = docs.sparkSession.sparkContext.broadcast([labelled[k] for k in names])

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        automata = Automata(sources.value)
        for batch in batches:
            texts = [t if t and names and any(map(str.isalpha, t)) else None for t in batch["__text"]]
            langs, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
            rows = [i for i, t in enumerate(texts) if t]
            if rows:
                costs = automata.phrases([texts[i] for i in rows]) * automata.bits
                best = costs.argmin(axis=1)
                least = costs.min(axis=1)
                costs[np.arange(len(rows)), best] = np.inf
                for i, b, s in zip(rows, best, 1.0 - least / costs.min(axis=1)):
                    langs[i], scores[i] = names[b], float(s)
            yield [*(batch[k] for k in keep), langs, scores]

    types = dict(docs.select(*keep).dtypes)
    schema = ", ".join([*(f"`{k}` {types[k]}" for k in keep), "lang_pred string", "score double"])
    return map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)
