"""Quality rules: a table of thresholds compiled into one Spark projection.

Every text is measured once (words, symbols, stop words, repeated lines and
repeated word runs) with built-in functions only, and each rule is a range that
one of the measures has to keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "as", "at", "be", "by", "for", "from", "he", "in", "is", "it", "of", "on", "or", "that", "the", "this",
    "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "im", "ist", "mit", "nicht", "sich", "und",
    "von", "zu",
    "au", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "un",
    "une",
    "con", "del", "el", "los", "no", "para", "por", "se", "su", "y",
)


@dataclass(frozen=True)
class Rule:
    """A measure has to lie between ``least`` and ``most`` (both allowed)."""

    name: str
    measure: str
    least: float = float("-inf")
    most: float = float("inf")


RULES = (
    Rule("length", "n_words", least=MIN_WORDS),
    Rule("word_length", "mean_word_chars", least=2, most=15),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_share", least=0.05),
    Rule("repeated_lines", "repeated_line_share", most=0.3),
    Rule("repeated_words", "repeated_word_share", most=MAX_REPEATED_PERCENT / 100),
)


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a run of RUN_WORDS words found more than once in the text."""
    def covered(runs: Column) -> Column:
        def among(sorted_runs: Column) -> Column:
            twice = F.filter(
                sorted_runs,
                lambda run, k: F.coalesce(run["h"] == F.get(sorted_runs, k - 1)["h"], F.lit(False))
                | F.coalesce(run["h"] == F.get(sorted_runs, k + 1)["h"], F.lit(False)),
            )
            return _with(
                F.sort_array(F.transform(twice, lambda run: run["at"])),
                lambda ats: F.aggregate(
                    F.transform(
                        ats, lambda at, k: F.least(F.lit(RUN_WORDS), F.coalesce(F.get(ats, k + 1) - at, F.lit(RUN_WORDS)))
                    ),
                    F.lit(0),
                    lambda total, words: total + words,
                ),
            )

        placed = F.transform(runs, lambda h, k: F.struct(h.alias("h"), k.alias("at")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(
            _with(F.sort_array(placed), among)
        )

    def paired(runs: Column, apart: int) -> Column:
        return F.zip_with(runs, F.slice(runs, apart + 1, F.size(runs)), lambda a, b: F.xxhash64(a, b))

    # Runs of two, four and eight words, each from two runs of half the length.
    runs = _with(paired(hashes, 1), lambda two: _with(paired(two, 2), lambda four: paired(four, 4)))
    whole = F.slice(runs, 1, F.size(hashes) - (RUN_WORDS - 1))
    return F.when(F.size(hashes) <= RUN_WORDS, 0).otherwise(_with(whole, covered))


def measures(text: Column) -> Column:
    """The measures of a text as one struct; a null text has no words and no lines."""
    spaces = " \t\n\x0b\f\r"
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(spaces))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(spaces))) > 0)

    def words_in(some_lines: Column) -> Column:
        return F.regexp_count(F.array_join(some_lines, "\n"), F.lit(r"[^ \t-\r]+"))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(trimmed, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            _with(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
        )

    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    counted = _with(words, of)
    by_line = _with(
        lines,
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.when(F.size(found) == F.size(F.array_distinct(found)), 0)
            .otherwise(words_in(found) - words_in(F.array_distinct(found)))
            .cast("long")
            .alias("n_dup_line_words"),
        ),
    )
    # The planner repeats a deterministic value in every filter that uses it; the partition's number stops that.
    return F.struct(counted.alias("words"), by_line.alias("lines"), F.spark_partition_id().alias("partition"))


def _judged(measured: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Replace the struct ``m`` of measures by one column each, ``base_failed``, ``kept`` and ``failed_rules``."""
    found = measured.select("*", "m.words.*", "m.lines.*").drop("m")
    per_word = {
        "mean_word_chars": "word_chars",
        "symbols_per_word": "n_symbols",
        "stop_word_share": "n_stop_words",
        "repeated_word_share": "n_repeat_words",
        "repeated_line_share": "n_dup_line_words",
    }
    ratios = {name: F.coalesce(F.try_divide(column, "n_words"), F.lit(0.0)) for name, column in per_word.items()}
    ratios["n_words"] = F.col("n_words")
    broken = [F.when(~ratios[rule.measure].between(rule.least, rule.most), F.lit(rule.name)) for rule in rules]
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    judged = found.withColumns({"base_failed": base_failed, "failed_rules": F.array_compact(F.array(*broken))})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every whole text and apply the ``rules``.

    Returns one row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored): ``doc_id``, ``n_words``, ``word_chars`` (characters
    in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words inside a run of eight words that
    the text holds more than once), ``base_failed`` (too short, or too many
    repeated words), ``kept``, ``failed_rules`` (names of the rules broken),
    ``n_stop_words``, ``n_lines`` and ``n_dup_line_words`` (words in the lines that
    ``n_dup_lines`` counts). A null or empty text has no words and fails.
    """
    return _judged(documents.select("doc_id", measures(F.col("text")).alias("m")), rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
        "n_stop_words",
        "n_lines",
        "n_dup_line_words",
    )


def passing(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``documents`` whose text passes the ``rules``, all columns as they are.

    Null and empty texts fail. Repeated rows are judged alike, each by itself. The
    stop-word rule only knows the languages of ``STOP_WORDS``: leave it out of
    ``rules`` for others, or their clean texts fail.
    """
    judged = _judged(documents.select(F.struct("*").alias("row"), measures(F.col("text")).alias("m")), rules)
    return judged.filter("kept").select("row.*")
