"""Quality rules on whole texts as one Spark projection, without user functions.

``measures`` are plain column expressions over the text (word, symbol, stop-word
and line counts).  ``THRESHOLDS`` is a table of ratios of those measures with a
lower and an upper bound each; ``verdict`` compiles it into one boolean.  Everything is evaluated row by row inside the scan's stage: no shuffle,
and only a text's own words in memory.

Words are maximal runs of characters other than space and ``\\t \\n \\v \\f \\r``.
A null text counts like an empty one and has no words.  Rows, their order and
their other columns stay as they are; a column of the same name is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be but by for from have he in is it not of on or that the this to was with you "
    "als auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu "
    "au avec ce dans de du elle en est et il la le les ne pas pour que qui sur un une "
    "al como con del el ella las lo los más no para pero por se su una y").split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# rule: (measure counted, measure it is divided by, least ratio, greatest ratio); None: no bound
THRESHOLDS: dict[str, tuple[str, str | None, float | None, float | None]] = {
    "length": ("n_words", None, 50, None),
    "word_length": ("word_chars", "n_words", 3.0, 12.0),
    "symbols": ("n_symbols", "n_words", None, 0.1),
    "stop_words": ("n_stop_words", "n_words", 0.01, None),
    "repeated_lines": ("n_dup_lines", "n_lines", None, 0.5),
}


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that the text holds at least twice.

    Windows are compared by 64-bit hash.  After sorting (hash, place), equal
    windows are neighbours; each repeated window then covers three words, less
    those that the next repeated window covers too.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.slice(w, 3, F.size(w)), lambda last, i: F.xxhash64(
            F.get(w, i), F.get(w, i + 1), last))

    def places(h: Column) -> Column:
        ordered = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: F.array_sort(F.transform(F.filter(
            s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))

    def covered(p: Column) -> Column:
        return F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), x - F.coalesce(F.get(p, i - 1), F.lit(-3)))),
            F.lit(0), lambda total, new: total + new)

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(hashes(words), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(places(h), covered))))


def measures(text: Column) -> Column:
    """Counts over a whole text, as a struct of longs."""
    text = F.coalesce(text, F.lit(""))
    blanks = F.lit(BLANKS)
    words = F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, blanks) != "")
    counted = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words")))
    per_line = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    characters = F.struct(
        F.length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"))
    return let(F.struct(counted.alias("w"), per_line.alias("l"), characters.alias("c")), lambda m: F.struct(*[
        m[part][name].cast("long").alias(name) for part, names in (
            ("w", ("n_words", "n_repeat_words", "n_stop_words")), ("l", ("n_lines", "n_dup_lines")),
            ("c", ("word_chars", "n_symbols"))) for name in names]))


def verdict(found: Column, thresholds=THRESHOLDS) -> Column:
    """Whether the measures keep to every bound of the table; a ratio to zero words is zero."""
    kept = F.lit(True)
    for measure, by, least, most in thresholds.values():
        ratio = found[measure] / F.greatest(found[by], F.lit(1)) if by else found[measure]
        if least is not None:
            kept = kept & (ratio >= least)
        if most is not None:
            kept = kept & (ratio <= most)
    return kept


def quality_columns(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``quality`` of all measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of them repeated.
    ``kept``: not ``base_failed`` and within every threshold.
    """
    return docs.withColumn("quality", judged(F.col(text_col)))


def judged(text: Column) -> Column:
    """Measures and verdicts of a text, as a struct."""
    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (
            100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        return F.struct(m.alias("measures"), failed.alias("base_failed"), (~failed & verdict(m)).alias("kept"))

    return let(measures(text), judge)


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows whose text is kept, with their columns as they came."""
    return docs.where(judged(F.col(text_col))["kept"])
