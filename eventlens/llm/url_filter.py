"""Filtering URLs by rules for known hosts and a character language model for the rest.

URLs that a rule allows or blocks teach two Markov models of variable order what accepted
and rejected URLs look like. A URL without a rule is judged by the difference of its log
likelihoods under both, per character, against a threshold calibrated on the ruled URLs.

The models are exact counts in a table that grows with the URLs. A character and the ``ORDER``
before it make a window; each different window is looked up once, whatever the number of URLs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import slices, utf8
from eventlens.session import scratch_path

# (host, path, verdict): a rule fits its host, all subdomains, and paths that begin with its own.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# The longest context, in characters.
ORDER = 5
# A character takes so many bits of a window: 0 before the beginning, 1 at the end, else its byte and 2.
_BITS, _END = 9, 1
# How many observations the shorter context's estimate counts for.
BACKING = 4.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*).*$"
    usable = url.contains("://")
    host = F.when(usable, F.regexp_extract(url, pattern, 1)).otherwise("")
    path = F.when(usable, F.regexp_extract(url, pattern, 2)).otherwise("")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_windows(urls: DataFrame) -> DataFrame:
    """(id, window) for each character of every URL (id, url) and for its end; none for null and empty ones."""

    def cut(batches):
        for batch in slices(batches, "url", 1 << 20):
            data, at = utf8(batch.column("url"))
            size = np.diff(at)
            owner = np.repeat(np.arange(len(batch)), size + 1)
            place = np.arange(len(owner)) - np.repeat(at[:-1] + np.arange(len(batch)), size + 1)
            char = np.full(len(owner), _END, np.int64)
            char[place < size[owner]] = data.astype(np.int64) + 2
            window = char.copy()
            for back in range(1, ORDER + 1):
                window[back:] |= np.where(place[back:] >= back, char[:-back], 0) << (_BITS * back)
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), pa.array(window)], names=["id", "window"])

    return urls.filter("url <> ''").select("id", "url").mapInArrow(cut, "id long, window long")


def _run(window: Column, length: int) -> Column:
    """The key of the last ``length`` characters of a window."""
    return window.bitwiseAND((1 << (_BITS * length)) - 1).bitwiseOR(length << (_BITS * (ORDER + 1)))


def run_counts(windows: DataFrame) -> DataFrame:
    """(run, n0 to n3): how often each run of up to ``ORDER`` + 1 characters occurs in ``windows`` (window, part), by part.

    A run counts as often as a character or the end follows it, so the run of length 0 counts all.
    """
    window, ends = F.col("window"), F.col("window").bitwiseAND((1 << _BITS) - 1) == _END
    # Before each URL's first character stand runs of nothing but its beginning.
    begins = F.when(ends, F.array(*(_run(F.lit(0).cast("long"), k) for k in range(1, ORDER + 1)))).otherwise(F.array().cast("array<long>"))
    runs = F.concat(F.array(*(_run(window, k) for k in range(ORDER + 2))), begins)
    counted = windows.groupBy("window", "part").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.explode(runs).alias("run"), "part", "n").groupBy("run").agg(
        *(F.sum(F.when(F.col("part") == p, F.col("n")).otherwise(0)).alias(f"n{p}") for p in range(4)))


def window_values(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """(window, value, value0, value1) for each different one of ``windows``.

    ``value`` is how much likelier the window's last character is among allowed URLs than among
    blocked ones, as a difference of logs; ``value0`` and ``value1`` go by one half of the URLs.
    Parts 0 and 1 of the counts are the halves of the allowed URLs, 2 and 3 those of the blocked.
    """
    window = F.col("window")
    # The runs that end with the character, then those before it, from short to long. All windows
    # share the number of all characters, so that is fetched and not joined.
    runs = F.array(*(_run(window, k + 1) for k in range(ORDER + 1)), *(_run(F.shiftright(window, _BITS), k) for k in range(1, ORDER + 1)))
    every = counts.filter(F.col("run") == _run(F.lit(0).cast("long"), 0)).first()
    asked = windows.select("window").distinct().select("window", F.posexplode(runs).alias("slot", "run"))
    seen = F.struct("slot", *(F.coalesce(f"n{p}", F.lit(0)).alias(f"n{p}") for p in range(4)))
    found = asked.join(counts, "run", "left").groupBy("window").agg(F.sort_array(F.collect_list(seen)).alias("seen"))

    def chance(parts: tuple[int, ...]) -> Column:
        out = F.lit(1 / 257)
        for k in range(ORDER + 1):
            here = sum(F.col("seen")[k][f"n{p}"] for p in parts)
            before = sum(F.col("seen")[ORDER + k][f"n{p}"] if k else F.lit(every[f"n{p}"] if every else 0) for p in parts)
            out = (here + BACKING * out) / (before + BACKING)
        return F.log(out)

    return found.select("window", (chance((0, 1)) - chance((2, 3))).alias("value"), (chance((0,)) - chance((2,))).alias("value0"),
                        (chance((1,)) - chance((3,))).alias("value1"))


def url_scores(urls: DataFrame) -> DataFrame:
    """(id, score, cross_score) for each URL of ``urls`` (id, url, verdict: allow, block or null) that isn't empty.

    Both are the mean difference of its characters and its end. URLs with a verdict teach the
    model and fall into two halves by their checksum; ``cross_score`` goes by the half that a URL isn't in.
    """
    spark, folder = urls.sparkSession, scratch_path(urls.sparkSession, "url-model")
    half = F.crc32("url") % 2
    part = F.when(F.col("verdict") == "allow", half).when(F.col("verdict") == "block", half + 2).cast("int").alias("part")
    url_windows(urls).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    run_counts(windows.join(urls.select("id", part).filter("part is not null"), "id")).write.parquet(f"{folder}/counts")
    window_values(windows, spark.read.parquet(f"{folder}/counts")).write.parquet(f"{folder}/values")
    sums = windows.join(spark.read.parquet(f"{folder}/values"), "window").groupBy("id").agg(
        *(F.avg(name).alias(name) for name in ("value", "value0", "value1")))
    return sums.join(urls.select("id", half.alias("half")), "id").select(
        "id", F.col("value").alias("score"), F.when(F.col("half") == 0, F.col("value1")).otherwise(F.col("value0")).alias("cross_score"))


def calibrated(scores: DataFrame) -> float:
    """The threshold that tells most of both verdicts apart, each weighing the same.

    ``scores`` has (verdict, cross_score). Without URLs of both verdicts the threshold is 0.
    """
    # One row per hundredth of a nat and verdict.
    steps = scores.groupBy((F.col("verdict") == "block").cast("int").alias("blocked"), F.round(F.col("cross_score") * 100).cast("long").alias("step")).count().toPandas()
    if steps.blocked.nunique() < 2:
        return 0.0
    table = steps.pivot_table(index="step", columns="blocked", values="count", fill_value=0).sort_index()
    share = table / table.sum()
    # Told apart if blocked URLs lie at or below a step and allowed ones above it.
    right = (share[1].cumsum() - share[0].cumsum()).to_numpy()
    best, step = np.flatnonzero(right >= right.max() - 1e-12), table.index.to_numpy()
    return float(step[best[0]] + step[min(best[-1] + 1, len(step) - 1)]) / 200


def judge_urls(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages`` (page_id, url).

    ``rule`` is the longest fitting rule and gives the verdict; without one it is null and
    the verdict is allow where ``score``, the model's difference, lies above the calibrated
    threshold. Null and empty URLs score 0. Repeated rows each give a row.
    """
    spark, folder = pages.sparkSession, scratch_path(pages.sparkSession, "urls")
    host, path = url_parts(F.col("url"))
    parts = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", host.alias("host"), path.alias("path"))
    found = parts.withColumn("found", matched_rule(F.col("host"), F.col("path"), rules))
    # Written once, so that each row keeps its number.
    found.select(F.monotonically_increasing_id().alias("id"), "page_id", "url", "host", "path", "found.rule", "found.verdict").write.parquet(f"{folder}/pages")
    rows = spark.read.parquet(f"{folder}/pages")
    url_scores(rows.select("id", "url", "verdict")).write.parquet(f"{folder}/scores")
    scored = rows.join(spark.read.parquet(f"{folder}/scores"), "id", "left")
    threshold = calibrated(scored.filter("verdict is not null and cross_score is not null"))
    score = F.coalesce("score", F.lit(0.0))
    verdict = F.coalesce("verdict", F.when(score > threshold, "allow").otherwise("block"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), score.alias("score"))
