"""Text operators: tokenising lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.scan import Agg, running

# The JVM's \s: space, tab, line feed, vertical tab, form feed, carriage return.
# No-break space and other Unicode spaces are not separators.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def tokenize(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """One row per non-empty token: ``(*keep, pos, word)``; ``pos`` counts tokens from 0.

    Case and punctuation are kept. Splitting and filtering run as native array
    expressions; empty and blank lines give no rows.
    """
    tokens = F.filter(F.split(F.col(text), WHITESPACE, -1), lambda w: w != F.lit(""))
    return lines.select(*keep, F.posexplode(tokens).alias("pos", "word"))


def word_totals(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct word (partial counts before the shuffle)."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def running_word_count(tokens: DataFrame, order: list[str], num_ranges: int | None = None) -> DataFrame:
    """For every occurrence, how often its word has occurred so far in ``order``.

    A frequent word is spread over many tasks by the range-partitioned scan
    instead of being counted in one.
    """
    return running(tokens, ["word"], order, [Agg("count", "count")], num_ranges)
