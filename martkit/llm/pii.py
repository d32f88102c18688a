"""Personal data in text: fixed formats first, then what their contexts reveal.

E-mail, IP, card and phone numbers of the usual formats are found directly.
They are the seeds of a bootstrap: the words around them become patterns, and
the patterns point at further identifiers (runs of digits, words with digits or
an @) that no format describes. Spark scores patterns by their trusted instances and instances
by their patterns in turns: what one turn finds teaches the next one new patterns.
Spans in high-confidence contexts are added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import WORD, map_rows, stored

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: later starts meet the same end.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Digits that no letter or further part of a word follows.
GROUP = r"[0-9]++(?![\w@]|[.+()/-]+[^\W0-9])"
#: An identifier without a known format, if ``DENSE``: a run of groups of digits
#: joined by single separators and brackets, or else a whole word of any length,
#: without the punctuation around it.
IDENTIFIER = re.compile(
    r"(?<![^\x20\x09-\x0D\"'(<\[:=])(?<![\w@.+)/-]\()"
    rf"(?:(?:\+|\((?=[0-9]+\)[\x20./-]?\(?[0-9]))?{GROUP}(?:\)?[\x20./-]?\(?{GROUP})*+"
    r"|(?=[\w.+()/-]*?[0-9@])[+@]?\w(?:[\w@.+()/-]*\w)?)"
)
DENSE = re.compile(r"@|[0-9](?:[\x20()./-]{0,3}[0-9]){3}")
DIGIT_OR_AT = re.compile(r"[0-9@]")
#: What stands between a span and the words before it.
OPENING = "\x20\t\n\r\x0b\x0c\"'(<["
LETTER = re.compile(r"[^\W\d_]")
#: Characters on each side of a span that its patterns are taken from.
AROUND = 80
#: A pattern counts once so many different trusted identifiers stood in it.
SUPPORT = 3
#: Least share of trusted instances of a pattern that may add spans.
CONFIDENCE = 0.6
TURNS = 3


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. Looks backwards from each @, so that long
    words without one cost no time."""
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        begin = at + 1
        if domain:
            yield start, domain.end()
            begin = domain.end()
        at = text.find("@", begin)


def seeds(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of all identifiers of known formats."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(int(x[-4:]) <= 255 and len(x.lstrip("0")) <= 3 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def contexts(text: str, start: int, end: int) -> list[str]:
    """The patterns a span stands in, lower-cased, with digits as 0 and _ for the span.

    They are the two words and the one word before it, the two words after it, and
    what is left of a line that starts with it or has one word before it. All but the
    first need a letter: a number next to another one tells nothing of its kind."""
    before, after = text[max(0, start - AROUND) : start].rstrip(OPENING), text[end : end + AROUND]
    _, newline, line = text[max(0, start - AROUND) : start].rpartition("\n")
    words, on_line, follow = re.findall(WORD, before), re.findall(WORD, line.rstrip(OPENING)), re.findall(WORD, after)
    found = [f"{words[-1]} _"] if words else []
    if len(follow) > 1:
        found.append(f"_ {follow[0]} {follow[1]}")
    if (newline or start <= AROUND) and len(on_line) < 2:
        found.append(" ".join(["^", *on_line, "_", *([] if on_line else re.findall(WORD, after.partition("\n")[0])[:1])]))
    found = [x for x in found if LETTER.search(x)]
    if len(words) > 1:
        found.append(f"{words[-2]} {words[-1]} _")
    return [re.sub(r"[0-9]+", "0", x.lower()) for x in found]


def mentions(text: str | None) -> tuple[list, list]:
    """Seeds of a text, and contexts: (start, end, kind or -1, patterns, instance)."""
    if not text:
        return [], []
    found = seeds(text)
    near = [(a, b, k, contexts(text, a, b), text[a:b]) for a, k, b in found]
    if DIGIT_OR_AT.search(text):
        at = 0
        for start, _, end in [*found, (len(text), -1, len(text))]:
            for m in IDENTIFIER.finditer(text, at, max(at, start)):
                if DENSE.search(m[0]):
                    near.append((m.start(), m.end(), -1, contexts(text, *m.span()), m[0]))
            at = max(at, end)
    return found, [x for x in near if x[3]]


def scored_patterns(near: DataFrame) -> DataFrame:
    """Confident patterns of the pattern-instance graph: pattern, kind and score.

    ``near`` holds pattern, instance and kind (-1: unknown). Seeds are trusted fully,
    and an unknown instance as much as its best confident pattern of the turn before,
    whose kind it takes. A pattern's score is the trust in its instances of its
    commonest kind by the number of all its instances."""
    edges = stored(near.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")), "contexts")
    known = edges.select("pattern", F.when(F.col("kind") >= 0, F.col("kind")).alias("own"), F.lit(1.0).alias("trust"))
    for turn in range(TURNS):
        if turn:
            best = F.max(F.struct("score", (-F.col("kind")).alias("kind"))).alias("best")
            found = edges.where("kind < 0").select("pattern", "instance").join(scores, "pattern").groupBy("instance").agg(best)
            found = found.select("instance", F.col("best.score").alias("score"), (-F.col("best.kind")).alias("found"))
            seed = F.col("kind") >= 0
            known = edges.join(found, "instance", "left").select(
                "pattern", F.when(seed, F.col("kind")).otherwise(F.col("found")).alias("own"), F.when(seed, 1.0).otherwise(F.col("score")).alias("trust")
            )
        kinds = known.groupBy("pattern", "own").agg(F.count("*").alias("n"), F.sum("trust").alias("trust"))
        top = F.max(F.when(F.col("own").isNotNull(), F.struct("trust", (-F.col("own")).alias("kind"), "n"))).alias("top")
        patterns = kinds.groupBy("pattern").agg(F.sum("n").alias("instances"), top)
        scores = patterns.where(F.col("top.n") >= SUPPORT).select("pattern", (-F.col("top.kind")).alias("kind"), (F.col("top.trust") / F.col("instances")).alias("score"))
        scores = stored(scores.where(F.col("score") >= CONFIDENCE), "contexts")
    return scores


SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


def find(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Personal data of every text.

    Returns the ``keep`` columns, ``base`` (spans of known formats) and ``spans``
    (those and the spans that contexts added, each of one kind), both sorted arrays of (start, kind,
    end): positions in code points, the end exclusive, the kind a place in
    ``KINDS``. Both are empty for null, empty and harmless texts. Repeated rows
    stay repeated."""
    types = dict(docs.select(*keep).dtypes)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            found = [mentions(t) for t in batch["__text"]]
            base = [[{"start": a, "kind": k, "end": b} for a, k, b in x[0]] for x in found]
            near = [[dict(zip(("start", "end", "kind", "patterns", "instance"), y)) for y in x[1]] for x in found]
            yield [*(batch[k] for k in keep), base, near]

    schema = ", ".join(
        [*(f"`{k}` {types[k]}" for k in keep), f"base {SPANS}", "near array<struct<start:bigint,end:bigint,kind:int,patterns:array<string>,instance:string>>"]
    )
    rows = map_rows(docs.select(*keep, F.col(text).alias("__text")), run, schema)
    rows = stored(rows.withColumn("__row", F.monotonically_increasing_id()), "personal_data")
    near = rows.select("__row", F.explode("near").alias("n")).select("__row", "n.*").withColumn("pattern", F.explode("patterns")).drop("patterns")
    confident = scored_patterns(near.select("pattern", "instance", "kind"))
    added = (
        near.where("kind < 0").drop("kind").join(confident, "pattern")
        .groupBy("__row", "start", "end").agg(F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
        .groupBy("__row").agg(F.collect_list(F.struct("start", F.col("kind").cast("int").alias("kind"), "end")).alias("added"))
        .withColumnRenamed("__row", "__added_row")
    )
    return rows.join(added, F.col("__row") == F.col("__added_row"), "left").select(
        *keep, "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans")
    )


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def counted(spans: Column, kind: int) -> Column:
    """How many of the spans have the kind at this place in ``KINDS``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def redact(found: DataFrame, text: str = "text") -> DataFrame:
    """Replace each of ``spans`` in ``text`` by its kind in angle brackets.

    Overlapping spans are replaced together, by the kind of the first."""
    columns = [c for c in found.columns if c not in ("base", "spans")]

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        for batch in batches:
            texts = []
            for value, spans in zip(batch[text], batch["spans"]):
                parts, at = [], 0
                for s in spans or []:
                    if s["start"] >= at:
                        parts += [value[at : s["start"]], f"<{KINDS[s['kind']]}>"]
                    at = max(at, s["end"])
                texts.append("".join([*parts, value[at:]]) if parts else value)
            yield [texts if c == text else batch[c] for c in columns]

    types = dict(found.dtypes)
    return map_rows(found.select(*columns, "spans"), run, ", ".join(f"`{c}` {types[c]}" for c in columns))
