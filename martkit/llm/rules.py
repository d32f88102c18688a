"""Quality rules with thresholds that follow the data.

Fixed cutoffs suit no corpus of many languages and sources. Here each rule's
cutoff is derived from quantile sketches of the rule's measure: one sketch per
language and source, merged into one per language, and again into one of all
documents.

Ordinary documents lie close together and junk lies apart from them. The cutoff
of a sketch is put where its quantiles fall into two such parts. Where they do
not, as in a source without junk, no document is odd and there is no cutoff. A
group's cutoff is the middle one of those of its source, its language and all
documents, so neither a source full of junk nor a very clean one stands alone.
Only a source in which most documents lie above that, with no part apart, has a
style of its own and no cutoff.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.llm.common import WORD, stored

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 8
#: Measures of a document; a document fails if one lies above its group's cutoff.
MEASURES = ("symbols_per_word", "duplicate_line_share", "repeated_word_share")
#: Size of a sketch, and evenly spaced quantiles that are taken from it.
SKETCH, QUANTILES = 4000, 500
#: Two parts lie apart if their means explain so much of the variance. An evenly
#: spread measure reaches 0.75, one that falls off evenly less.
APART = 0.85
#: How often the lower part may be divided again: junk comes in several kinds.
DIVISIONS = 4
#: Another kind of junk must reach this share of the cutoff found before. What lies
#: below is ordinary, such as one symbol in a text where others have none.
NEXT_KIND = 0.1
#: Most groups whose cutoffs are sent to every worker; more are joined by shuffle.
SENT_GROUPS = 200_000


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in windows of eight words found twice or more in ``words``."""
    windows = F.when(
        F.size(words) >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW))),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, step: total + step)

    def found_again(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
        return let(
            ordered,
            lambda o: let(
                F.sort_array(
                    F.transform(
                        F.filter(
                            o,
                            lambda x, i: (F.get(o, i + 1)["h"] == x["h"]) | ((i > 0) & (F.get(o, F.greatest(i - 1, F.lit(0)))["h"] == x["h"])),
                        ),
                        lambda x: x["p"],
                    )
                ),
                covered,
            ),
        )

    return let(
        windows,
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("bigint")).otherwise(found_again(h)),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol, line and repetition counts of every text.

    Columns: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and
    n_lines, all 0 for a null or empty text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumn("__words", F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(WORD))
    with_lines = split.withColumn("__lines", lines)
    return with_lines.withColumns(
        {
            "n_words": F.size("__words").cast("long"),
            "word_chars": F.length(F.array_join("__words", "")).cast("long"),
            "n_symbols": F.size(F.regexp_extract_all(whole, F.lit(SYMBOLS), F.lit(0))).cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("__words")),
            "n_lines": F.size("__lines").cast("long"),
        }
    ).drop("__words", "__lines")


def shares() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words,
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words,
    }


def best_division(points: Column) -> Column:
    """Where to divide ascending ``points`` so that the means of both parts explain
    most of the variance: a struct of that share, the lower part's size, and the value
    halfway between the parts."""
    n = F.size(points)
    total = F.aggregate(points, F.lit(0.0), lambda s, x: s + x)
    squares = F.aggregate(points, F.lit(0.0), lambda s, x: s + x * x)

    def divided(total: Column) -> Column:
        def step(s: Column, x: Column) -> Column:
            below, size = s["sum"] + x, s["size"] + 1
            after = F.get(points, size)
            between = F.when(after > x, size * (n - size) * F.pow(below / size - (total - below) / (n - size), F.lit(2.0)))
            found = F.struct(between.alias("between"), size.alias("size"), ((x + after) / 2).alias("cutoff"))
            return F.struct(below.alias("sum"), size.alias("size"), F.greatest(s["best"], found).alias("best"))

        nothing = F.struct(F.lit(0.0).alias("between"), F.lit(0).alias("size"), F.lit(0.0).alias("cutoff"))
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("size"), nothing.alias("best"))
        variance = n * squares - total * total
        return F.aggregate(
            points,
            start,
            step,
            lambda s: F.struct(
                F.try_divide(s["best"]["between"], variance).alias("explained"), s["best"]["size"].alias("size"), s["best"]["cutoff"].alias("cutoff")
            ),
        )

    return let(total, divided)


def cutoff(sketch: Column) -> Column:
    """The value above which a measure is odd, infinite if no part lies apart."""
    none = F.lit(float("inf"))
    ranks = F.array(*(F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)))

    def again(points: Column) -> Column:
        def lower(s: Column, _: Column) -> Column:
            def kept(d: Column) -> Column:
                apart = (d["explained"] >= APART) & ((s["cutoff"] == none) | (d["cutoff"] >= NEXT_KIND * s["cutoff"]))
                return F.when(apart, F.struct(d["size"].alias("size"), d["cutoff"].alias("cutoff"))).otherwise(s)

            return let(let(F.slice(points, 1, s["size"]), best_division), kept)

        whole = F.struct(F.lit(QUANTILES).alias("size"), none.alias("cutoff"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(DIVISIONS)), whole, lower, lambda s: s["cutoff"])

    return let(F.kll_sketch_get_quantile_double(sketch, ranks), again)


def cutoffs(measured: DataFrame, lang: str, source: str) -> DataFrame:
    """One row per (lang, source) with the cutoff of each measure."""
    sketches = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        *(F.kll_sketch_agg_double(v, F.lit(SKETCH)).alias(k) for k, v in shares().items())
    )
    # Few rows, but each takes a while: as many tasks as can run.
    sketches = stored(sketches, "quality_sketches").repartition(measured.sparkSession.sparkContext.defaultParallelism)

    def merged(*keys: str) -> DataFrame:
        whole = sketches.groupBy(*keys).agg(*(F.kll_merge_agg_double(k, F.lit(SKETCH)).alias(k) for k in MEASURES))
        return whole.select(*(F.col(k).alias(f"__{k}") for k in keys), *(cutoff(F.col(k)).alias(f"{'_'.join(keys) or 'all'}_{k}") for k in MEASURES))

    half = (F.kll_sketch_get_quantile_double(k, F.lit(0.5)).alias(f"half_{k}") for k in MEASURES)
    own = sketches.select("lang", "source", *(cutoff(F.col(k)).alias(k) for k in MEASURES), *half)
    every = own.join(merged("lang"), F.col("lang").eqNullSafe(F.col("__lang")), "left").join(F.broadcast(merged()), how="left")
    middle = {k: F.get(F.sort_array(F.array(k, f"lang_{k}", f"all_{k}")), F.lit(1)) for k in MEASURES}
    none = F.lit(float("inf"))
    return every.select(
        "lang", "source", *(F.when((F.col(k) == none) & (F.col(f"half_{k}") > v), none).otherwise(v).alias(f"max_{k}") for k, v in middle.items())
    )


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Measure every document and decide which to keep.

    Returns the ``keep`` columns, the counts of ``measure``, ``base_failed``
    (fewer than 20 words, or over 30 % of the words in repeated windows) and
    ``kept``: false if ``base_failed`` or if a measure lies above the cutoff of
    the document's language and source. Null languages and sources form groups
    of their own. An empty table gives an empty result."""
    counted = measure(docs.select(*keep, F.col(lang).alias("__lang"), F.col(source).alias("__source"), F.col(text).alias("__text")), "__text")
    counted = stored(counted.drop("__text"), "quality_rules")
    limits = stored(cutoffs(counted, "__lang", "__source"), "quality_cutoffs")
    few = limits.count() <= SENT_GROUPS
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    normal = F.lit(True)
    for k, v in shares().items():
        normal = normal & (v <= F.col(f"max_{k}"))
    own = [c for c in counted.columns if not c.startswith("__")]
    limits = limits.withColumnsRenamed({"lang": "__l", "source": "__s"})
    limits = F.broadcast(limits) if few else limits
    same = F.col("__lang").eqNullSafe(F.col("__l")) & F.col("__source").eqNullSafe(F.col("__s"))
    return counted.join(limits, same, "left").select(
        *own, failed.alias("base_failed"), (~failed & F.coalesce(normal, F.lit(True))).alias("kept")
    )
