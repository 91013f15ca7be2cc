"""Near-duplicate documents by order-sensitive MinHash.

Documents are sequences of five-word shingles, each labelled with how often it occurred
before, so that all labelled shingles of a document differ. A sketch draws several least
shingles under one hash function and keeps them in text order; two documents agree on it
only if they share those shingles in the same order. Every document has ``SKETCHES``
sketches, of fewer shingles if it is short, and documents that agree on any of them become
candidates.

Equal word sequences are put together before that. Members of a sketch's group are first
compared with two members, then with its centre, the one that most others agree with. Members
that are still in different classes can only be similar if they differ from the centre in the
same places, so they meet over those of their differences that fewest others in the group have.
No candidates are left out, but work grows with the size of a group and not with its square.
Candidates are verified by aligning the two shingle sequences.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import components, joined_components
from eventlens.llm.words import mix, runs, slices, words
from eventlens.session import scratch_path

SHINGLE = 5
SIMILARITY = 0.8
# Shingles in a sketch: more keep documents apart that only share a passage.
DRAWN = 5
# Two documents of similarity 0.8 agree on a sketch with probability 0.31 to 0.33, so they
# miss all 24 once in 7,000 pairs at most; at 0.9, once in 10 ** 8.
SKETCHES = 24
# Texts of few shingles draw fewer: five of five and five of six would seldom or never agree.
# Three of them agree with probability 0.4 or more, and miss all 24 once in 200,000 pairs.
SHORT, SHORT_DRAWN = 40, 3
# Bits in a document's bitmap, by which most unlike pairs are told without their texts.
BITS = 256
# In documents of n and m shingles that are similar enough, this part of n + m differs at most.
APART = (1 - SIMILARITY) / (1 + SIMILARITY)
_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def labelled(hashes: np.ndarray, shingle: int = SHINGLE) -> np.ndarray:
    """A document's shingles in text order, the same shingle getting another value each time."""
    out = runs(hashes, shingle)
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1]) + 1
    if len(same):
        fresh = np.ones(len(out), bool)
        fresh[same] = False
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(out)), 0))
        times = np.empty(len(out), np.uint64)
        times[order] = np.arange(len(out)) - first
        out = np.where(times > 0, mix(out + times * np.uint64(0xD6E8FEB86659FD93)), out)
    return out


def sketch(shingles: np.ndarray, sketches: int = SKETCHES, drawn: int = DRAWN) -> np.ndarray:
    """One value per hash function: its ``drawn`` least shingles, taken in text order."""
    drawn = min(drawn, len(shingles))
    out = np.empty(sketches, np.uint64)
    step = max(1, (1 << 20) // len(shingles))
    for a in range(0, sketches, step):
        factor = _FACTORS[a:min(a + step, sketches), None]
        spread = shingles[None, :] * factor
        spread ^= spread >> np.uint64(32)
        least = np.sort(np.argpartition(spread, drawn - 1, axis=1)[:, :drawn], axis=1)
        value = factor[:, 0].copy()
        for k in range(drawn):
            value = mix(value * np.uint64(0x9E3779B97F4A7C15) + shingles[least[:, k]])
        out[a:a + step] = value
    return out


def sketch_keys(shingles: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """A document's sketches of either kind; similar documents always have one kind in common.

    Those a little longer than ``SHORT`` have both, as they can resemble shorter and longer ones.
    """
    kinds = [sketch(shingles, drawn=SHORT_DRAWN)] if len(shingles) * similarity <= SHORT else []
    return np.concatenate(kinds + ([sketch(shingles)] if len(shingles) > SHORT else []))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each of ``BITS`` places, as 64-bit integers.

    A shingle that only one of two documents has changes one bit, so their bitmaps never
    differ in more bits than the documents differ in shingles.
    """
    odd = np.bincount((shingles % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def alignment_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Aligned shingles over all shingles of two labelled sequences; 0 if below ``least``.

    Aligned are the most shingles that both hold in the same order. Sequences as similar
    as ``least`` can't shift against each other by more than the shingles they don't share,
    so only matches within that band are looked at.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((len(a) + len(b)) * (1 - least) / (1 + least)) + 1
    near = np.abs(at - bt) <= band
    at, bt = at[near], bt[near]
    most = len(at)
    if most < least * (len(a) + len(b) - most):
        return 0.0
    path = bt[np.argsort(at)]
    if np.any(path[1:] < path[:-1]):
        ends: list[int] = []  # the least last position of an ascending path, by its length
        for p in path.tolist():
            k = bisect_left(ends, p)
            ends[k:k + 1] = [p]
        most = len(ends)
    value = most / (len(a) + len(b) - most)
    return value if value >= least else 0.0


def sketches(documents: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, content, keys, size, bits): a digest of the word sequence, and the sketches.

    ``content`` is null without words; ``keys`` is empty below ``shingle`` words, where only
    equal sequences are similar. ``size`` counts shingles and ``bits`` is their bitmap.
    """

    def scan(batches):
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            content, keys, size, bits = [], [], [], []
            for i in range(len(batch)):
                own = found.hash[found.text(i)]
                shingles = labelled(own, shingle) if len(own) >= shingle else own[:0]
                content.append(hashlib.md5(own.tobytes()).digest() if len(own) else None)
                keys.append(sketch_keys(shingles).view(np.int64) if len(shingles) else [])
                size.append(len(shingles))
                bits.append(bitmap(shingles))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(content, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(size, pa.int32()), pa.array(bits, pa.list_(pa.int64()))],
                names=["doc_id", "content", "keys", "size", "bits"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, content binary, keys array<long>, size int, bits array<long>")


def candidates(keyed: DataFrame) -> DataFrame:
    """Pairs (a < b) to verify among the documents of (doc_id, keys).

    In each group of documents that agree on a sketch, every one is paired with the one of
    least id and with one drawn by the sketch's own hash. That connects most classes; the
    pairs left out are found by ``divided_groups``.
    """
    rows = keyed.select("doc_id", F.explode("keys").alias("key"))
    groups = rows.groupBy("key").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
        F.min_by("doc_id", F.xxhash64("doc_id", "key")).alias("drawn"),
    ).filter("least < most").select("key", F.array("least", "drawn").alias("centres"))
    pairs = rows.join(groups, "key").select("doc_id", F.explode("centres").alias("centre")).filter("doc_id <> centre")
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


def divided_groups(keyed: DataFrame, roots: DataFrame) -> DataFrame:
    """(key, members, doc_id) for the members of all sketch groups with several classes.

    ``roots`` (node, root) has the classes so far; ``members`` is the group's size.
    """
    known = keyed.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    rows = known.select("doc_id", F.coalesce("root", "doc_id").alias("class_id"), F.explode("keys").alias("key"))
    groups = rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("class_id").alias("least"), F.max("class_id").alias("most"))
    return rows.drop("class_id").join(groups.filter("least < most").select("key", "members"), "key")


def spokes(groups: DataFrame) -> DataFrame:
    """(a, b): each member of ``divided_groups`` with the centre of its group, which most documents agree with.

    An original agrees with its copies more often than they do with each other.
    """
    met = groups.groupBy("doc_id").agg(F.sum("members").alias("met"))
    centres = groups.join(met, "doc_id").groupBy("key").agg(F.max_by("doc_id", F.struct("met", "doc_id")).alias("centre"))
    return groups.join(centres, "key").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")).distinct()


def _with_texts(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")


def differences(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(centre, doc_id, similar, centre_size, size, changes, places) for each spoke (a, b).

    ``places`` lists the shingles that only one of the two documents has, and ``changes`` counts them.
    """

    def compare(batches):
        for whole in batches:
            for part in slices([whole], "text_b"):
                one, two = words(part.column("text_a")), words(part.column("text_b"))
                similar, sizes, changes, places = [], [], [], []
                for i in range(len(part)):
                    centre, own = labelled(one.hash[one.text(i)]), labelled(two.hash[two.text(i)])
                    apart = np.setxor1d(own, centre, assume_unique=True)
                    similar.append(alignment_similarity(centre, own) > 0)
                    sizes.append((len(centre), len(own)))
                    changes.append(len(apart))
                    places.append(apart.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("a"), part.column("b"), pa.array(similar, pa.bool_()), *(pa.array([s[k] for s in sizes], pa.int32()) for k in (0, 1)),
                     pa.array(changes, pa.int32()), pa.array(places, pa.list_(pa.int64()))],
                    names=["centre", "doc_id", "similar", "centre_size", "size", "changes", "places"])

    return _with_texts(pairs, documents).mapInArrow(
        compare, "centre long, doc_id long, similar boolean, centre_size int, size int, changes int, places array<long>")


def rarest_first(compared: DataFrame) -> DataFrame:
    """``compared`` with the ``places`` of each spoke sorted by how many spokes of its centre have them.

    Documents that share a line or a change which the centre lacks have these places last, so they
    don't all meet there.
    """
    # Of two texts under one doc_id each keeps its own places.
    spoke = [*(name for name in compared.columns if name != "places"), "digest"]
    each = compared.withColumn("digest", F.xxhash64("places")).select(*spoke, F.explode_outer("places").alias("place"))
    shared = each.groupBy("centre", "place").agg(F.count(F.lit(1)).alias("having")).filter("having > 1")
    rank = F.when(F.col("place").isNotNull(), F.struct(F.coalesce("having", F.lit(1)).alias("having"), "place"))
    ordered = each.join(shared, ["centre", "place"], "left").groupBy(*spoke).agg(F.sort_array(F.collect_set(rank)).alias("ranked"))
    return ordered.select(*spoke[:-1], F.col("ranked.place").alias("places"))


def with_classes(compared: DataFrame, roots: DataFrame, keyed: DataFrame) -> DataFrame:
    """``differences`` with each document's ``bits`` and ``class_id``, and whether that is ``outside`` its centre's class."""
    classes = roots.toDF("doc_id", "root")
    of_centre = roots.toDF("centre", "centre_root")
    return rarest_first(compared).join(classes, "doc_id", "left").join(of_centre, "centre", "left").join(keyed.select("doc_id", "bits"), "doc_id").select(
        *compared.columns, "bits", F.coalesce("root", "doc_id").alias("class_id"),
        (F.coalesce("root", "doc_id") != F.coalesce("centre_root", "centre")).alias("outside"))


def meeting_pairs(known: DataFrame) -> DataFrame:
    """Pairs (a < b) in different classes that can be similar, from ``with_classes`` around common centres.

    Let x and y differ from their centre in d and e shingles. They differ from each other in d + e
    less twice those in common, so similar documents must have ``least`` of them in common, and then
    share one among the first d - least + 1 and e - least + 1, in whatever order all spokes keep. One
    of them, y, isn't in the centre's class, so e is large, and half of x's differences are enough.
    Where e is small although the order of shingles kept y apart, y meets all others (place 0).
    """
    close = F.col("changes") <= APART * (F.col("size") + F.col("centre_size")) + 1e-6
    half = F.col("changes") - F.ceil((F.col("changes") + APART * (F.col("centre_size") - F.col("size"))) / 2 - 1e-6) + 1
    far = F.floor(F.col("size") * APART * (1 + 1 / SIMILARITY) + 1e-6) + 1

    def met(rows: DataFrame, length, everyone) -> DataFrame:
        own = F.struct("doc_id", "class_id", "size", "changes", "bits").alias("own")
        places = F.concat(F.when(everyone, F.array(F.lit(0).cast("long"))).otherwise(F.array().cast("array<long>")),
                          F.slice("places", 1, F.greatest(length, F.lit(0)).cast("int")))
        # Place 0 comes before all others, whoever has it.
        return rows.select("centre", own, F.posexplode(places).alias("at", "place"), F.when(everyone, 0).otherwise(1).alias("first"))

    x, y = met(known, half, F.lit(True)).alias("x"), met(known.filter("outside"), far, close).alias("y")
    a, b = F.col("x.own"), F.col("y.own")
    apart = APART * (a["size"] + b["size"]) + 1e-6
    least = F.ceil((a["changes"] + b["changes"] - apart) / 2)
    unlike = sum(F.bit_count(a["bits"][k].bitwiseXOR(b["bits"][k])) for k in range(BITS // 64))
    possible = ((F.col("x.centre") == F.col("y.centre")) & (F.col("x.place") == F.col("y.place")) & (a["class_id"] != b["class_id"])
                & (F.least(a["size"], b["size"]) >= SIMILARITY * F.greatest(a["size"], b["size"])) & (unlike <= apart)
                & (F.col("x.at") + F.col("x.first") <= a["changes"] - least + 1) & (F.col("y.at") + F.col("y.first") <= b["changes"] - least + 1))
    return x.join(y, possible).select(F.least(a["doc_id"], b["doc_id"]).alias("a"), F.greatest(a["doc_id"], b["doc_id"]).alias("b")).distinct()


def verified(pairs: DataFrame, documents: DataFrame, shingle: int = SHINGLE, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs (a, b) whose documents align with at least ``similarity``."""

    def check(batches):
        for whole in batches:
            for part in slices([whole], "text_b"):
                one, two = words(part.column("text_a")), words(part.column("text_b"))
                keep = [alignment_similarity(labelled(one.hash[one.text(i)], shingle),
                                             labelled(two.hash[two.text(i)], shingle), similarity) > 0
                        for i in range(len(part))]
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, documents).mapInArrow(check, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id, kept) for every document.

    A class is a set of documents connected by links of similarity 0.8 or more; its id is
    its least doc_id, and that document is ``kept``. Documents without words (null, empty,
    punctuation only) are each a class of their own. Documents of under five words are
    similar only if their words are equal. Repeated rows of one doc_id give one row. Rows without
    a doc_id can't be linked: each gives a row without a class, and is kept.
    """
    nameless = documents.filter("doc_id is null").select(F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(True))
    documents = documents.filter("doc_id is not null")
    spark = documents.sparkSession
    folder = scratch_path(spark, "near-duplicates")
    sketches(documents).write.parquet(f"{folder}/sketches")
    keyed = spark.read.parquet(f"{folder}/sketches")
    own = keyed.groupBy("doc_id").agg(F.max("content").alias("content"))
    firsts = keyed.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("first"))
    firsts.write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    distinct = keyed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    candidates(distinct).write.parquet(f"{folder}/pairs")
    roots = components(verified(spark.read.parquet(f"{folder}/pairs"), documents))
    divided_groups(distinct, roots).write.parquet(f"{folder}/groups")
    differences(spokes(spark.read.parquet(f"{folder}/groups")), documents).write.parquet(f"{folder}/differences")
    compared = spark.read.parquet(f"{folder}/differences")
    roots = joined_components(roots, compared.filter("similar").select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))
    # Both sides of the join below read this, so that neither it nor its plan is made twice.
    with_classes(compared, roots, distinct).write.parquet(f"{folder}/known")
    meeting_pairs(spark.read.parquet(f"{folder}/known")).write.parquet(f"{folder}/meetings")
    roots = joined_components(roots, verified(spark.read.parquet(f"{folder}/meetings"), documents))
    roots = roots.withColumnRenamed("node", "first")
    classes = firsts.join(roots, "first", "left").select("content", F.coalesce("root", "first").alias("class_id"))
    return own.join(classes, "content", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")).withColumn("kept", F.expr("doc_id = class_id")).union(nameless)


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate class, in the same columns.

    Of several rows with its doc_id the one of least text stays (null before others). Rows without a
    doc_id all stay.
    """
    kept = near_duplicate_classes(documents).filter("kept").select("doc_id")
    least = F.min_by(F.struct(*documents.columns), F.struct(F.col("text").isNotNull(), "text")).alias("row")
    one = documents.join(kept, "doc_id", "left_semi").groupBy("doc_id").agg(least)
    return one.select("row.*").union(documents.filter("doc_id is null"))
