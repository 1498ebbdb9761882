"""Quality rules whose limits follow the data of each language and source.

Every text is measured with built-in functions only.  For each language and
source, quantile sketches of the measures are combined from all tasks, and a
document fails when it lies far outside its group: beyond the upper quartile by
``slack`` times the distance from the median to that quartile, and beyond a margin
that keeps groups with hardly any spread from losing ordinary documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t\\n\\x0B\\f\\r]+"
WINDOW = 8
#: Measures of a document, each with the least distance from the median that can fail it.
MARGINS = {"symbol_share": 0.02, "duplicate_line_share": 0.2, "repeat_share": 0.15, "word_length": 3.0}


def _with_repeats(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words inside windows that occur twice or more in the text.

    Only texts with a repeated window are looked at further.  There, windows are
    sorted by hash, so that equal ones stand side by side, and the repeated ones
    by place; each covers the words up to the next one, eight at most.
    """
    spots = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)))
    docs = docs.select("*", F.transform(spots, lambda i: F.xxhash64(F.slice("words", i, WINDOW))).alias("hashes"))
    ordered = F.sort_array(F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.select("*", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), ordered).alias("ordered"))
    beside = lambda i: F.get(F.col("ordered"), i)["h"]
    twice = F.filter("ordered", lambda x, i: x["h"].eqNullSafe(beside(i - 1)) | x["h"].eqNullSafe(beside(i + 1)))
    docs = docs.select("*", F.sort_array(F.transform(twice, lambda x: x["i"])).alias("places"))
    new = F.transform("places", lambda p, i: F.least(F.get(F.col("places"), i + 1) - p, F.lit(WINDOW)))
    total = F.aggregate(new, F.lit(0).cast("long"), lambda total, x: total + x)
    return docs.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long")))


def measures(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines).

    A null text has no words.  Lines count as repeated when they hold a word and
    equal an earlier line of the text.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(
        "doc_id",
        "lang",
        "source",
        F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("lines"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
    )
    return _with_repeats(found).select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.size("lines").cast("long").alias("n_lines"),
    )


def judge(measured: DataFrame, slack: float = 6.0) -> DataFrame:
    """``measured`` with ``outside``: the measures that lie far outside the document's group.

    Groups are (lang, source); nulls form groups of their own.  Documents without
    words are in no group and have nothing outside.
    """
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    rated = measured.select(
        "*",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("word_chars", "n_words").alias("word_length"),
    )
    sketches = rated.where("n_words > 0").groupBy("lang", "source").agg(*(F.kll_sketch_agg_double(m).alias(m) for m in MARGINS))
    quantile = lambda m, q: F.kll_sketch_get_quantile_double(F.col(m), F.lit(q))
    limits = sketches.select(
        F.col("lang").alias("of_lang"),
        F.col("source").alias("of_source"),
        *((quantile(m, 0.5) + F.greatest(slack * (quantile(m, 0.75) - quantile(m, 0.5)), F.lit(least))).alias(f"most_{m}") for m, least in MARGINS.items()),
    )
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    outside = F.array_compact(F.array(*(F.when(F.col(m) > F.col(f"most_{m}"), F.lit(m)) for m in MARGINS)))
    return rated.join(limits, same, "left").select(measured.columns + [outside.alias("outside")])


def assess(docs: DataFrame, slack: float = 6.0, min_words: int = 20, most_repeats: int = 30) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed``: under ``min_words`` words, or over ``most_repeats`` percent of them
    in repeated windows.  ``kept``: not so, and no measure outside its group's limits.
    ``docs`` needs doc_id, text, lang and source; other columns are ignored.
    """
    found = judge(measures(docs).checkpoint(), slack)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.size("outside") == 0)).alias("kept"), "outside",
    )
