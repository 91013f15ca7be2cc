"""Quality rules for texts: a table of thresholds compiled into native expressions.

Each rule bounds one measure of a text: its length, its words' mean length, the shares of
symbols, stop words, capitals and repeated words, or a share of its lines. The whole table
becomes columns of one projection over the documents. Nothing is shuffled, and no user
function runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What separates words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
# Words that repeat count in stretches of this many (a power of two).
STRETCH = 8
# A text fails at once with fewer words, or with more than this part of them in repeated stretches.
LEAST_WORDS, MOST_REPEATED = 20, 0.30
# The most frequent function words of English, German, French and Spanish; capitalised ones count too.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "with", "as", "was", "on", "be", "by", "this", "are", "have", "not",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht", "ein", "eine",
    "le", "la", "les", "et", "des", "un", "une", "du", "que", "est", "dans", "qui", "pour", "il", "elle", "sur", "au", "pas",
    "el", "los", "las", "y", "en", "del", "se", "por", "con", "no", "una", "su", "para", "al", "lo", "como", "de",
)


@dataclass(frozen=True)
class Rule:
    """Texts pass whose ``measure`` (SQL over the measured columns) lies from ``least`` to ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word length", "word_chars / n_words", 2.5, 15.0),
    Rule("symbols", "n_symbols / n_words", most=0.15),
    Rule("stop words", "n_stop_words / n_words", least=0.02),
    Rule("exclamations", "n_exclamations / n_words", most=0.3),
    Rule("repeated lines", "n_dup_lines / n_lines", most=0.5),
    Rule("bullet lines", "n_bullet_lines / n_lines", most=0.9),
    Rule("unfinished lines", "n_ellipsis_lines / n_lines", most=0.3),
)


def _with_repeated_words(words: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of ``words`` lie in a stretch of ``STRETCH`` that occurs again.

    Each place gets a hash of the words from it on, made of the hashes of stretches of half the
    length. Only texts in which a hash repeats are looked at any further.
    """
    step, found = 1, words.withColumn("_at", F.col("words"))
    while step < STRETCH:
        # The column is named anew each time, so that Spark computes it once before it is read.
        found = found.withColumn("_next", F.transform("_at", lambda x, i: F.xxhash64(x, F.get("_at", i + step)))).drop("_at")
        found, step = found.withColumnRenamed("_next", "_at"), 2 * step
    found = found.withColumn("_at", F.when(F.size("words") >= STRETCH, F.slice("_at", F.lit(1), F.greatest(F.size("words") - STRETCH + 1, F.lit(0)))))
    repeats = F.size(F.array_distinct("_at")) < F.size("_at")
    found = found.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_at", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))))
    again = F.filter("_sorted", lambda x, k: F.coalesce(x["hash"] == F.get("_sorted", k - 1)["hash"], F.lit(False))
                     | F.coalesce(x["hash"] == F.get("_sorted", k + 1)["hash"], F.lit(False)))
    found = found.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["place"])))
    # A stretch adds its words up to where the next one starts.
    own = F.transform("_again", lambda x, k: F.least(F.lit(STRETCH), F.coalesce(F.get("_again", k + 1) - x, F.lit(STRETCH))))
    total = F.coalesce(F.aggregate(own, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))
    return found.withColumn("n_repeat_words", total).drop("_at", "_sorted", "_again")


def measured(documents: DataFrame) -> DataFrame:
    """The measures of every row of ``documents`` (doc_id, text); a null text counts as empty.

    Words are separated by white space. Lines count if they have a word; one is repeated if an
    earlier line of the text equals it.
    """
    text = F.coalesce("text", F.lit(""))
    cut = documents.select(
        "doc_id", F.array_remove(F.split(text, SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{SPACE[1:-1]}]")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).cast("long").alias("n_exclamations"))
    stop_words = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_stop_words": F.size(F.filter("words", lambda word: word.isin(stop_words))),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_bullet_lines": F.size(F.filter("lines", lambda line: F.ltrim(line).substr(1, 1).isin("-", "*", "•"))),
        "n_ellipsis_lines": F.size(F.filter("lines", lambda line: F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…"))),
    }
    return _with_repeated_words(cut).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items()),
        "n_symbols", "n_exclamations", "n_repeat_words")


def judge_quality(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every row, ``base_failed``, ``failed`` and ``kept``.

    ``base_failed`` holds for texts of fewer than ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED`` of them in repeated stretches. ``failed`` lists the ``rules`` that a text breaks,
    and ``kept`` texts break none and did not fail before. A text without words breaks no rule, as
    it has no shares, but is too short. Repeated rows each give a row.
    """
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words"))
    broken = []
    for rule in rules:
        value = F.expr(rule.measure)
        low = F.lit(False) if rule.least is None else value < rule.least
        high = F.lit(False) if rule.most is None else value > rule.most
        broken.append(F.when((F.col("n_words") > 0) & (low | high), F.lit(rule.name)))
    failed = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
    judged = measured(documents).select("*", base.alias("base_failed"), failed.alias("failed"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed") == 0))
