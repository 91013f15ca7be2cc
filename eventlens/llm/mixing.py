"""Mixing sources to target weights along a curriculum.

Sources share the corpus's size by weight, but none is read more than ``REPEATS`` times.
Within training, a source's weight may change over time: its schedule runs from ``start``
to ``end`` times its mean, and the schedule's integral is the demand for its words up to
each moment. A document stands at some place in its source's stream of words; inverting
the demand at that place gives its position in training, and sorting by position mixes
all sources as scheduled. ``write_mix`` stores that mix and reports what it took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.joins import broadcast_if_small
from eventlens.session import checkpointed

# How often a source may be read at most.
REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
# Documents of a source are dealt into this many groups, so that no source is one task's work.
GROUPS = 4096
# Weight at the beginning and at the end of training relative to the mean, by turns.
SCHEDULES = ((1.0, 1.0), (1.5, 0.5), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Stretches without white space in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """Words to take per source, from (source, source_size), one row per source.

    Sources in order of code points, null last, weigh 1, 2, 3 by turns and share the sum of
    all sizes. What a source can't give in ``repeats`` readings is shared among the others
    by weight, until none is asked for more. So all but the exhausted ones get the same
    multiple of their weight, found along the sources by when they run out.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    limits = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    weighed = sizes.withColumn("place", F.row_number().over(order) - 1).withColumn(
        "weight", (F.col("place") % 3 + 1).cast("double")).withColumn("most", (F.col("source_size") * repeats).cast("double"))
    every = Window.partitionBy()
    running = weighed.select(
        "*", F.sum("source_size").over(every).alias("demand"),
        F.coalesce(F.sum("most").over(limits.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("exhausted"),
        F.sum("weight").over(limits.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open"))
    level = F.when((F.col("demand") - F.col("exhausted")) / F.col("open") <= F.col("most") / F.col("weight"),
                   (F.col("demand") - F.col("exhausted")) / F.col("open"))
    return running.withColumn("level", F.max(level).over(every)).select(
        "source", "source_size", "place", F.coalesce(F.least("most", F.col("level") * F.col("weight")), "most").alias("target"))


def training_position(part: Column, place: Column) -> Column:
    """When, from 0 to 1, a source has given ``part`` of the words that it gives in all.

    Its weight runs evenly from a to b with mean 1, so by time t it gave a*t + (b-a)/2*t*t.
    """
    position = part
    for turn, (a, b) in enumerate(SCHEDULES):
        if a != b:
            inverse = (F.sqrt(F.lit(a * a) + 2 * (b - a) * part) - a) / (b - a)
            position = F.when(place % len(SCHEDULES) == turn, inverse).otherwise(position)
    return position


def _sized(documents: DataFrame, *more: Column) -> DataFrame:
    """Every row's doc_id, source and size, its turn among its source's and the group that it is dealt to."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count(F.col("text")).alias("size"), *more)
    return rows.withColumn("turn", F.xxhash64("doc_id", F.lit(1))).withColumn(
        "part", F.pmod(F.shiftrightunsigned("turn", 32), F.lit(GROUPS)))


def _groups(sized: DataFrame, repeats: int) -> DataFrame:
    """Each group of each source: the words ahead of it, and the source's size, place and target."""
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("source").orderBy("part")
    parts = parts.withColumn("ahead", F.sum("held").over(before) - F.col("held"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("held").alias("source_size")), repeats)
    return broadcast_if_small(parts.toDF("from", "group", "held", "ahead").join(
        targets.withColumnRenamed("source", "of"), F.expr("from <=> of")).drop("from", "held"))


def _placed(sized: DataFrame, groups: DataFrame) -> DataFrame:
    """``sized`` with ``start``, the words of its source before a row, and ``number``, its place in its group."""
    own = Window.partitionBy("of", "group").orderBy("turn", "doc_id", "size")
    so_far = F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sized.join(groups, F.expr("source <=> of and part = group")).withColumn(
        "start", F.col("ahead") + so_far - F.col("size")).withColumn("number", F.row_number().over(own))


def document_shares(documents: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """(doc_id, size, source_size, target, taken, readings, positions) for every row.

    A source's documents follow each other in an order given by a hash of doc_id, again and
    again up to its target, so reruns agree. ``taken`` counts a document's words up to there,
    at most ``repeats`` times its size; the one in which the target is reached counts in
    part. ``positions`` has the training position of each of its ``readings``: the rounds in
    which at least half of it is taken. Null and empty texts have size 0 and are read as
    their place says.
    """
    # Only ids and sizes: the texts are read once and not moved.
    sized = checkpointed(_sized(documents))
    middle = F.col("start") + F.col("size") / 2
    rounds = F.array(*(F.when(F.col("source_size") * r + middle < F.col("target"), F.col("source_size") * r + middle) for r in range(repeats)))
    taken = sum(F.greatest(F.lit(0), F.least("size", F.round("target").cast("long") - F.col("source_size") * r - F.col("start"))) for r in range(repeats))
    return _placed(sized, _groups(sized, repeats)).withColumn("at", F.array_compact(rounds)).select(
        "doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), F.size("at").alias("readings"),
        F.transform("at", lambda x: training_position(x / F.col("target"), F.col("place"))).alias("positions"))


def first_words(text: Column, words: Column) -> Column:
    """``text`` up to the end of its word number ``words``."""
    pieces = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    return F.array_join(F.slice(pieces, F.lit(1), words.cast("int")), "")


def _readings(documents: DataFrame, groups: DataFrame, whole: bool, repeats: int) -> DataFrame:
    """(place, group, number, position, document), a row per reading, sorted by training position.

    A source's last reading ends at the word with which its target is reached. With ``whole``
    it is read to its end, or left out if less than half of it is wanted.
    """
    # Texts of a group that begins beyond its source's target are in no reading, so they aren't moved.
    placed = _placed(_sized(documents, F.struct(*documents.columns).alias("document")), groups.filter("ahead < target"))
    goal, rounds = F.round("target").cast("long"), []
    for r in range(repeats):
        ahead = F.col("source_size") * r + F.col("start")
        words = F.col("size") if whole else F.least("size", goal - ahead)
        wanted = ahead + F.col("size") / 2 < F.col("target") if whole else ahead < goal
        rounds.append(F.when(wanted, F.struct(words.alias("words"), (ahead + words / 2).alias("middle"))))
    read = placed.withColumn("reading", F.explode(F.array_compact(F.array(*rounds))))
    text = F.col("document.text")
    cut = F.when(F.col("reading.words") < F.col("size"), first_words(text, F.col("reading.words"))).otherwise(text)
    return read.select(
        "place", "group", "number", training_position(F.col("reading.middle") / F.col("target"), F.col("place")).alias("position"),
        "document" if whole else F.col("document").withField("text", cut).alias("document")).orderBy("position", "document.doc_id")


def mix_sources(documents: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """``documents`` as training reads them: a row per reading of a whole document, sorted by training position."""
    groups = _groups(checkpointed(_sized(documents)), repeats)
    return _readings(documents, groups, True, repeats).select("document.*")


def write_mix(documents: DataFrame, path: str, repeats: int = REPEATS) -> DataFrame:
    """Write the mix to Parquet files in training order and report what it holds of every row.

    The files have a row per reading with its ``position`` and the ``document``, whose text is
    cut where its source's target is reached. The report is (doc_id, size, source_size, target,
    taken, readings, positions); its last three columns are read from the files.
    """
    sized = checkpointed(_sized(documents))
    groups, key = _groups(sized, repeats), ["place", "group", "number"]
    _readings(documents, groups, False, repeats).write.option("compression", "zstd").parquet(path)
    held = documents.sparkSession.read.parquet(path).groupBy(*key).agg(
        F.sum(word_count(F.col("document.text"))).alias("taken"), F.sort_array(F.collect_list("position")).alias("positions"))
    none = F.array().cast("array<double>")
    return _placed(sized, groups).join(held, key, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
        F.size(F.coalesce("positions", none)).alias("readings"), F.coalesce("positions", none).alias("positions"))
