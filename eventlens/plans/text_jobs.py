"""Word jobs over ``word_lines`` (free text lines with ``arrival_ts`` and ``line_no``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.operators import text as tx
from eventlens.sources.tables import read_table


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tx.tokenize(read_table(spark, folder, "word_lines"))


def word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    return tx.word_totals(tokenize_lines(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """For every word occurrence, how often that word has occurred so far in
    ``(arrival_ts, line_no, pos)`` order."""
    tokens = tx.tokenize(read_table(spark, folder, "word_lines"), keep=("line_no", "arrival_ts"))
    return tx.running_word_count(tokens, ["arrival_ts", "line_no", "pos"]).select("line_no", "pos", "word", "count")


_TOKENS = r"""WITH t AS (
  SELECT line_no, arrival_ts, list_filter(regexp_split_to_array(line, '[ \t\n\x0B\f\r]'), lambda w: w <> '') AS ws
  FROM word_lines
), u AS (SELECT line_no, arrival_ts, unnest(ws) AS word, generate_subscripts(ws, 1) - 1 AS pos FROM t)"""

TOKENIZE_LINES_SQL = _TOKENS + "\nSELECT line_no, CAST(pos AS INTEGER) AS pos, word FROM u"
WORD_COUNT_TOTALS_SQL = _TOKENS + "\nSELECT word, count(*) AS count FROM u GROUP BY word"
WORD_COUNT_JOB_SQL = _TOKENS + """
SELECT line_no, CAST(pos AS INTEGER) AS pos, word,
       count(*) OVER (PARTITION BY word ORDER BY arrival_ts, line_no, pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM u"""
