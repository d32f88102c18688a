"""Log-probability of texts under a language model learned from the corpus.

The probability of a word mixes two sources: a causal self-attention model over
the word's subword ids, which knows the context and can spell words it has never
seen, and the word's count in all training texts. How much each weighs is fitted.

Every text is tokenised once; learning and scoring read the stored ids.

Frequent words' counts are sent to every worker. The others are looked up by a
join, which carries only their occurrences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.attention import RATE, Attention
from martkit.llm.common import map_rows, most_frequent, numbered_words, ship, stored
from martkit.llm.packing import remembered_ids

#: The attention model first learns from a few texts in one task, so that all tasks go on
#: from the same kinds of tokens. The other texts follow in so many turns, each with
#: twice as many as the one before; after each the weights of all tasks are averaged.
TURNS = 3
#: Words of the first texts, at most about an eighth of all.
FIRST_WORDS = 500_000
#: Tokens that a small corpus is learned from again and again to reach, and tokens held at once.
LEAST_LEARNED, HELD = 1_200_000, 500_000
#: Tokens to a task of a turn: at least, and as soon as all cores have a task.
TASK_TOKENS = 1_000_000, 4_000_000
FREQUENT = 400_000
#: Distinct words counted in a task before it passes the counts on.
COUNTED = 400_000
#: The end of a text, a token that no word equals.
END = b" "
#: Differences of two log-probabilities are counted in bins of a quarter up to this size.
FARTHEST = 32


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


def word_counts(docs: DataFrame, text: str) -> DataFrame:
    """How often each word, and the end of a text, occurs in all ``docs``."""

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        counts: Counter = Counter()
        for batch in batches:
            for value in batch["__text"]:
                counts.update(words_of(value))
            if len(counts) > COUNTED:
                yield list(counts), list(counts.values())
                counts = Counter()
        if counts:
            yield list(counts), list(counts.values())

    parts = map_rows(docs.select(F.col(text).alias("__text")), run, "word binary, n bigint")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def encode(docs: DataFrame, tokenizer: str, frequent: dict[bytes, int], log_all: float, keep: tuple[str, ...]) -> DataFrame:
    """The ``keep`` columns and, for each word of ``__text`` and its end, the token ids,
    their number and the word's count (-1 if not ``frequent``), as packed numbers.

    Also the sum of the frequent words' log10 probabilities by counts, how many they
    are, and the other words."""
    shipped = ship(docs.sparkSession, (tokenizer, frequent))
    types = dict(docs.dtypes)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        tokenizer, frequent = shipped()
        ids_of = remembered_ids(tokenizer)
        end = np.array([ids_of.tokenizer.get_vocab_size()], "<u4").tobytes()
        for batch in batches:
            words, numbers, edges = numbered_words(batch["__text"], lower=True)
            known = ids_of.look_up(set(words))
            ids = [*(known[w] for w in words), end]
            words.append(END)
            counts = np.array([frequent.get(w, -1) for w in words], np.float64)
            lengths = np.array([len(x) // 4 for x in ids], "<u4")
            rows = []
            for a, b in pairwise(edges.tolist()):
                at = np.append(numbers[a:b], len(words) - 1)
                n = counts[at]
                found = n >= 0
                base = float((np.log(n[found] + 1) - log_all).sum() / np.log(10))
                rare = [words[i] for i in at[~found].tolist()]
                text = b"".join([ids[i] for i in at.tolist()])
                rows.append((text, lengths[at].tobytes(), n.astype("<f4").tobytes(), base, int(found.sum()), rare))
            yield [*(batch[k] for k in keep), *zip(*rows)]

    kept = "".join(f"`{k}` {types[k]}, " for k in keep)
    schema = f"{kept}ids binary, sizes binary, counts binary, base_score double, n_known bigint, rare array<binary>"
    return map_rows(docs.select(*keep, "__text"), run, schema)


def unpacked(values: list[bytes], kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind)


def token_counts(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """How often each token occurs in all ``texts``, and how often it ends a word there."""

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        found = np.zeros((2, size), np.int64)
        for batch in batches:
            ids, sizes = unpacked(batch["ids"], "<u4"), unpacked(batch["sizes"], "<u4").astype(np.int64)
            found += np.bincount(ids, minlength=size), np.bincount(ids[np.cumsum(sizes)[sizes > 0] - 1], minlength=size)
        some = np.flatnonzero(found[0])
        yield some, *found[:, some]

    rows = map_rows(texts.select("ids", "sizes"), run, "token bigint, n bigint, final bigint")
    total = np.zeros((2, size), np.int64)
    for r in rows.groupBy("token").agg(F.sum("n").alias("n"), F.sum("final").alias("final")).collect():
        total[:, r.token] = r.n, r.final
    return total[0], total[1]


def spelled(model: Attention, ends: np.ndarray, ids: list[bytes], sizes: np.ndarray) -> np.ndarray:
    """Natural log-probability of each word of the texts by its tokens: that each comes
    next, that those before the last do not end the word, and that the last does."""
    start = np.array([len(ends) - 1])
    logs = model.log_probabilities([np.concatenate((start, np.frombuffer(x, "<u4").astype(np.int64))) for x in ids])
    flat, until = unpacked(ids, "<u4"), np.cumsum(sizes, dtype=np.int64)
    some = sizes > 0
    final = np.zeros(len(flat), bool)
    final[until[some] - 1] = True
    sure = np.where(final, np.log(ends)[flat], np.log1p(-ends)[flat])
    sums = np.concatenate(([0.0], np.cumsum(logs + sure, dtype=np.float64)))
    return np.where(some, sums[until] - sums[until - sizes], -1e3)


def best_weight(counts: np.ndarray) -> float:
    """The weight of the first of two models that makes a mixture's probability highest.

    ``counts``: how many words have each difference of log-probabilities, in bins."""
    ratio, weight = np.exp((np.arange(len(counts)) - len(counts) // 2) / 4), 0.5
    for _ in range(100):
        first = weight * ratio
        weight = float(np.clip((counts * first / (first + 1 - weight)).sum() / max(counts.sum(), 1), 0.01, 0.99))
    return weight


def train(texts: DataFrame, size: int, log_all: float, elsewhere: float) -> tuple[Attention, np.ndarray, float]:
    """The attention model, the share of each token's occurrences that end a word, and
    the model's weight in the mixture with word counts.

    Model and shares are learned from all of every text. The weight is fitted on texts
    of the last turn before the model learns from them, with counts less the word itself;
    ``elsewhere`` is that count of words that are not among the frequent."""
    occurrences, final = token_counts(texts, size)
    ends = (final + 0.5) / (occurrences + 1.0)
    ends[-1] = 1 - 1e-9
    model, end, weight = Attention(occurrences), np.array([size - 1]), 0.5
    tokens = int(occurrences.sum())
    passes = max(1, LEAST_LEARNED // max(tokens, 1))
    cores = texts.sparkSession.sparkContext.defaultParallelism
    for t in range(TURNS + 1):
        shipped, rate = ship(texts.sparkSession, (model, ends)), RATE * 0.5**t

        def learned(batches: Iterator[dict]) -> Iterator[tuple]:
            remembered_ids.cache_clear()  # room for the model: no text is tokenised from here on
            (own, ends), held, size, total = shipped(), [], 0, 0
            gains = np.zeros(8 * FARTHEST + 1)
            for batch in batches:
                if not total:
                    sizes, n = unpacked(batch["sizes"], "<u4").astype(np.int64), unpacked(batch["counts"], "<f4")
                    gain = spelled(own, ends, batch["ids"], sizes) - np.log(np.where(n < 0, elsewhere + 1, np.maximum(n, 1))) + log_all
                    gains += np.bincount(np.rint(4 * np.clip(gain, -FARTHEST, FARTHEST)).astype(np.int64) + 4 * FARTHEST, minlength=len(gains))
                for ids in batch["ids"]:
                    held.append(np.concatenate((end, np.frombuffer(ids, "<u4").astype(np.int64))))
                    size += len(held[-1])
                    if size >= HELD:
                        own.learn(held, rate, passes)
                        held, size, total = [], 0, total + size
            if held:
                own.learn(held, rate, passes)
            if total + size:
                yield [total + size], [own.vector.tobytes()], [gains.tobytes()]

        part = tokens * 2 ** (t - 1) // (2**TURNS - 1)
        tasks = max(1, min(part // TASK_TOKENS[0], cores), part // TASK_TOKENS[1]) if t else 1
        turn = texts.where(F.col("turn") == t).select("ids", "sizes", "counts").coalesce(int(tasks))
        parts = map_rows(turn, learned, "n bigint, weights binary, gains binary")
        weighted = parts.rdd.map(lambda r: (r.n, np.float32(r.n / tokens) * np.frombuffer(r.weights, np.float32), np.frombuffer(r.gains)))
        add = lambda a, b: tuple(x + y for x, y in zip(a, b))
        n, total, gains = weighted.treeAggregate((0, np.float32(0), 0.0), add, add, depth=3)
        if n:
            model.load(total / np.float32(n / tokens))
            weight = best_weight(gains)
    return model, ends, weight


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every text after learning from the rows with ``learn``.

    Returns the ``keep`` columns, ``n_tokens`` (words and the end), ``n_known``
    (those that occur in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts alone) and ``score`` (by the model). A
    null text counts as empty."""
    counts = stored(word_counts(docs.where(learn), text), "word_counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    log_all = float(np.log(total + distinct + 1))
    frequent = {bytes(r.word): r.n for r in most_frequent(counts, FREQUENT).collect()}
    # How often another occurrence of a word stands elsewhere, on average over those of the other words.
    others = counts.where(F.col("n") < min(frequent.values(), default=1 << 62)).select(F.col("n").cast("double").alias("n"))
    elsewhere = others.agg(F.sum(F.col("n") * (F.col("n") - 1)) / F.sum("n")).first()[0] or 0.0

    # Each text's place between 0 and 1 decides in which turn it is learned from.
    place = F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 20)) / F.lit(1 << 20)
    first = min(1 / 8, FIRST_WORDS / max(total, 1))
    later = F.floor(F.log2((place - first) / (1 - first) * (2**TURNS - 1) + 1)) + 1
    turn = F.when(~F.coalesce(learn, F.lit(False)), -1).when(place < first, 0).otherwise(later).cast("int")
    numbered = docs.select(*keep, turn.alias("turn"), F.col(text).alias("__text"))
    texts = stored(encode(numbered, tokenizer, frequent, log_all, (*keep, "turn")), "text_tokens")
    size = remembered_ids(tokenizer).tokenizer.get_vocab_size() + 1
    model, ends, weight = train(texts.where("turn >= 0"), size, log_all, elsewhere)
    shipped = ship(docs.sparkSession, (model, ends))
    types = dict(texts.dtypes)

    def run(batches: Iterator[dict]) -> Iterator[tuple]:
        remembered_ids.cache_clear()
        model, ends = shipped()
        for batch in batches:
            sizes, n = unpacked(batch["sizes"], "<u4").astype(np.int64), unpacked(batch["counts"], "<f4").astype(np.float64)
            edges = np.cumsum([0, *(len(x) // 4 for x in batch["sizes"])])
            by_tokens = np.log(weight) + spelled(model, ends, batch["ids"], sizes)
            found = n >= 0
            mixed = np.logaddexp(by_tokens, np.log(1 - weight) + np.log(np.maximum(n, 0) + 1) - log_all)
            score = np.add.reduceat(np.where(found, mixed, 0), edges[:-1]) / np.log(10)
            others = iter(by_tokens[~found].tolist())
            rare = [[{"word": w, "spelled": next(others)} for w in words] for words in batch["rare"]]
            yield [*(batch[k] for k in keep), np.diff(edges), batch["n_known"], batch["base_score"], score, rare]

    kept = ", ".join(f"`{k}` {types[k]}" for k in keep)
    schema = f"{kept}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<struct<word:binary,spelled:float>>"
    scored = map_rows(texts.drop("turn"), run, schema)
    scored = stored(scored.withColumn("__row", F.monotonically_increasing_id()), "text_scores")
    rare = scored.select("__row", F.explode("rare").alias("r")).select("__row", "r.*")
    plain = F.log(F.coalesce("n", F.lit(0)) + 1) - log_all
    other = F.col("spelled").cast("double")
    apart = plain + F.log(F.lit(1 - weight))
    mixed = F.greatest(apart, other) + F.log1p(F.exp(-F.abs(apart - other)))
    more = rare.join(counts, "word", "left").groupBy(F.col("__row").alias("__of")).agg(
        F.count("n").alias("__known"), (F.sum(plain) / F.log(F.lit(10.0))).alias("__base"), (F.sum(mixed) / F.log(F.lit(10.0))).alias("__score")
    )
    return scored.join(more, F.col("__row") == F.col("__of"), "left").select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.coalesce("__known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("__base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("__score", F.lit(0.0))).alias("score"),
    )
