"""Rules that tell prose from junk by a text's own figures.

A table of thresholds is compiled into one projection of Spark's own functions:
each text is read once, its figures are worked out from its words and lines, and
a document is kept if every figure lies within its bounds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words.
BREAKS = r"[\x20\x09-\x0D]"

#: Frequent function words of English, French, German and Spanish; prose of any length is full of them.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "are", "by", "this", "be", "from", "or", "an",
    "le", "la", "les", "des", "et", "un", "une", "du", "que", "qui", "dans", "en", "pour", "par", "sur", "pas", "au",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "dem", "nicht", "ein", "eine", "auf", "als", "ist",
    "el", "los", "las", "del", "se", "por", "con", "para", "una", "no", "su", "al", "y",
)


@dataclass(frozen=True)
class Rule:
    """One of the figures that ``text_figures`` adds, divided by another if ``per`` names one, and its bounds in a kept text."""

    name: str
    figure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("words", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    Rule("mean_word_length", "word_chars", "n_words", least=2, most=14),
    Rule("symbols", "n_symbols", "n_words", most=0.3),
    Rule("stop_words", "n_stop_words", "n_words", least=0.06),
    Rule("capitals", "n_capitals", "word_chars", most=0.4),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", most=0.5),
)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, even where ``use`` needs it for every element of an array."""
    return F.element_at(F.transform(F.array(value), use), 1)


def neighbours(items: Column, join) -> Column:
    """``join`` of each element and the one after it."""
    n = F.size(items)
    return F.zip_with(F.slice(items, 1, F.greatest(n - 1, F.lit(0))), F.slice(items, 2, F.greatest(n - 1, F.lit(0))), join)


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text, the first one included.

    A window's hash and place share one integer (the hash gives up as many bits
    as places need), so that sorting plain integers brings equal windows together.
    """

    def covered(places: Column) -> Column:
        steps = neighbours(places, lambda a, b: F.least(b - a, F.lit(3)))
        return F.when(F.size(places) == 0, F.lit(0)).otherwise(F.aggregate(steps, F.lit(3).cast("long"), lambda total, step: total + step))

    def within(windows: Column) -> Column:
        bits = F.length(F.bin(F.size(windows)))

        def placed(bits: Column) -> Column:
            shift = lambda value, by: F.call_function("shiftleft", value, by)
            back = lambda value, by: F.call_function("shiftright", value, by)
            rows = F.sort_array(F.transform(windows, lambda window, place: shift(window, bits).bitwiseOR(place.cast("long"))))
            mask = shift(F.lit(1).cast("long"), bits) - 1
            pairs = lambda rows: neighbours(
                rows, lambda a, b: F.when(back(a, bits) == back(b, bits), F.array(a.bitwiseAND(mask), b.bitwiseAND(mask)))
            )
            return bound(rows, lambda rows: F.sort_array(F.array_distinct(F.flatten(F.array_compact(pairs(rows))))))

        places = bound(bits, placed)
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(bound(places, covered))

    twos = neighbours(words, lambda a, b: F.xxhash64(a, b))
    return bound(bound(twos, lambda twos: neighbours(twos, lambda a, b: F.xxhash64(a, b))), within)


def text_figures(text_col: str = "text") -> Column:
    """A struct of the figures that rules use, all ``long``; a null text counts as empty.

    Words are runs of characters other than blanks, tabs and line ends.  The fields
    are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``, ``n_stop_words``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.array_remove(F.split(text, f"{BREAKS}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    removed = lambda pattern: F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            repeated_window_words(words).cast("long").alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    symbols, capitals = removed(r"[#*$%&|<>]+").cast("long"), removed(r"\p{Lu}+").cast("long")
    both = F.struct(bound(words, of_words).alias("words"), bound(lines, of_lines).alias("lines"))
    names = ("n_words", "word_chars", "n_stop_words", "n_repeat_words")
    return bound(
        both,
        lambda both: F.struct(
            *[both["words"][name].alias(name) for name in names],
            *[both["lines"][name].alias(name) for name in ("n_lines", "n_dup_lines")],
            symbols.alias("n_symbols"), capitals.alias("n_capitals"),
        ),
    )


def rule_passed(rule: Rule, figures: Column) -> Column:
    """True where the rule's figure lies within its bounds; a ratio over nothing passes."""
    figure, passed = figures[rule.figure], F.lit(True)
    if rule.per:
        figure = F.try_divide(figure, figures[rule.per])
    if rule.least is not None:
        passed = passed & (figure >= rule.least)
    if rule.most is not None:
        passed = passed & (figure <= rule.most)
    return F.coalesce(passed, F.lit(True))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with its text's figures, ``failed_rules`` (names, in the table's order) and ``kept`` (no rule failed).

    Null and empty texts have no words and fail a rule for a least number of words.
    Columns of ``docs`` that have the name of a figure or verdict are replaced.  The
    verdict refers to the figures once, so a filter on it works them out only once.
    """

    def failed(figures: Column) -> Column:
        return F.array_compact(F.array(*[F.when(~rule_passed(rule, figures), F.lit(rule.name)) for rule in rules]))

    judged = docs.withColumn("_figures", text_figures(text_col)).withColumn("failed_rules", bound(F.col("_figures"), failed))
    judged = judged.withColumn("kept", F.size("failed_rules") == 0)
    names = ("n_words", "word_chars", "n_stop_words", "n_repeat_words", "n_lines", "n_dup_lines", "n_symbols", "n_capitals")
    return judged.withColumns({name: F.col("_figures")[name] for name in names}).drop("_figures")
