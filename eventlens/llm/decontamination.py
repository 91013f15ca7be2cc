"""Finding and removing benchmark passages in training documents.

The benchmark's items become one suffix automaton over their words. Documents stream
through it word by word; the automaton's state is always the longest run of words,
ending here, that some item holds. Where that run reaches the window length, the
window's words are hit. Items shorter than a window count when they occur whole.

Words no item holds reset the automaton, so only runs of known words are walked; the
rest of a document costs a table lookup on whole arrays.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import FOLD, Words, slices, words
from eventlens.operators.joins import broadcast_if_small
from eventlens.session import scratch_path

WINDOW = 13
# A word, upper-case letters included.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Benchmark words held in one automaton; for a larger benchmark documents are read once for each part.
AUTOMATON_WORDS = 1_000_000
_TABLE_BITS = 20


class SuffixAutomaton:
    """All word runs of a set of items, with the items that hold each run."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.holders: list[set[str]] = [set() for _ in self.next]
        self.whole: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for name, item in items:
            state = 0
            for word in item:
                state = self.next[state][word]
                above = state
                while above > 0 and name not in self.holders[above]:
                    self.holders[above].add(name)
                    above = self.link[above]
            if 0 < len(item) < window:
                self.whole[state].append((len(item), name))
        # For each state: the one that stands for its last ``window`` words, and the
        # nearest one up the links at which a short item ends.
        self.full, self.short = [0] * len(self.next), [0] * len(self.next)
        for s in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            up = self.link[s]
            if self.length[s] >= window:
                self.full[s] = self.full[up] if self.length[up] >= window else s
            self.short[s] = s if self.whole[s] else self.short[up]
        sizes = [min(len(item), window) for _, item in items if item]
        self.least = min(sizes, default=window)
        known = pa.array(sorted({w.decode("utf-8", "replace") for _, item in items for w in item}), pa.string())
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[words(known).hash >> np.uint64(64 - _TABLE_BITS)] = True

    def _add(self, length: int, link: int, edges: dict[bytes, int]) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, parent: int, child: int, word: bytes) -> int:
        """The state for ``parent``'s longest run plus ``word``, cut out of ``child`` if need be."""
        if self.length[child] == self.length[parent] + 1:
            return child
        copy = self._add(self.length[parent] + 1, self.link[child], dict(self.next[child]))
        self.link[child] = copy
        while parent >= 0 and self.next[parent].get(word) == child:
            self.next[parent][word] = copy
            parent = self.link[parent]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, self.next[last][word], word)
        new, at = self._add(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, self.next[at][word], word)
        return new

    def walk(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of each window occurrence in ``text``."""
        state, length = 0, 0
        for i, word in enumerate(text):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield i + 1 - self.window, i + 1, self.holders[self.full[state]]
            at = self.short[state]
            while at:
                for size, name in self.whole[at]:
                    if size <= length:
                        yield i + 1 - size, i + 1, {name}
                at = self.short[self.link[at]]


class Benchmark:
    """Benchmark items, dealt into ``parts`` of about ``automaton_words`` words each.

    The driver and each executor hold one part at a time. Items without an id count as "".
    """

    def __init__(self, items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                 automaton_words: int = AUTOMATON_WORDS):
        self.items, self.window = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text")), window
        total = self.items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
        self.parts = max(1, -(-total // automaton_words))

    def part(self, number: int) -> BenchmarkPart:
        own = self.items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(self.parts)) == number)
        folded = [(name, FOLD[np.frombuffer((item or "").encode(), np.uint8)].tobytes().split()) for name, item in own.toLocalIterator()]
        return BenchmarkPart(uuid.uuid4().hex, self.window, own.sparkSession.sparkContext.broadcast(folded))


@dataclass(frozen=True)
class BenchmarkPart:
    """Items as tasks get them; each Python process builds their automaton once."""

    name: str
    window: int
    items: Broadcast

    def automaton(self) -> SuffixAutomaton:
        if self.name not in _built:
            _built.clear()
            _built[self.name] = SuffixAutomaton(self.items.value, self.window)
        return _built[self.name]


_built: dict[str, SuffixAutomaton] = {}


def _hits(found: Words, n: int, automaton: SuffixAutomaton) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words of a batch are hit, and the items found in each of its ``n`` texts."""
    hit, items = np.zeros(len(found.hash) + 1, np.int32), {}
    known = automaton.known[found.hash >> np.uint64(64 - _TABLE_BITS)]
    start, end = _stretches(known, found.first)
    long = end - start >= automaton.least
    start, end = start[long], end[long]
    owner = np.searchsorted(found.first, start, "right") - 1
    for a, b, text in zip(start.tolist(), end.tolist(), owner.tolist()):
        for first, stop, names in automaton.walk([found.word(k) for k in range(a, b)]):
            hit[a + first] += 1
            hit[a + stop] -= 1
            items.setdefault(text, set()).update(names)
    return np.cumsum(hit[:-1]) > 0, items


def _stretches(marked: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of marked words start and end; none goes on into the next text."""
    fresh, last = marked.copy(), marked.copy()
    fresh[1:] &= ~marked[:-1]
    last[:-1] &= ~marked[1:]
    edge = first[(first > 0) & (first < len(marked))]
    fresh[edge], last[edge - 1] = marked[edge], marked[edge - 1]
    return np.flatnonzero(fresh), np.flatnonzero(last) + 1


def _hit_texts(documents: DataFrame, part: BenchmarkPart) -> DataFrame:
    """(digest, spans, names) of each text that ``part`` hits: its hit words, as starts and ends by turns, and the items."""

    def scan(batches):
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            hit, items = _hits(found, len(batch), part.automaton())
            which = sorted(items)
            spans = [np.stack(_stretches(hit[found.text(i)], np.zeros(1, int)), axis=1).ravel() for i in which]
            yield pa.RecordBatch.from_arrays(
                [pa.array([hashlib.md5(batch.column("text")[i].as_py().encode()).hexdigest() for i in which], pa.string()),
                 pa.array(spans, pa.list_(pa.int64())), pa.array([sorted(items[i]) for i in which], pa.list_(pa.string()))],
                names=["digest", "spans", "names"])

    return documents.select("text").mapInArrow(scan, "digest string, spans array<long>, names array<string>")


def _with_hits(documents: DataFrame, benchmark: Benchmark) -> tuple[DataFrame, Callable]:
    """``documents``, and how tasks learn the hits of a batch of them.

    With one part, its automaton finds them on the way. With several, all documents are searched
    for one part after the other, and what was found for a text comes with it in two more columns.
    """
    if benchmark.parts == 1:
        part = benchmark.part(0)
        return documents, lambda batch, found: _hits(found, len(batch), part.automaton())
    folder = scratch_path(documents.sparkSession, "benchmark-hits")
    for number in range(benchmark.parts):
        part = benchmark.part(number)
        _hit_texts(documents, part).write.parquet(f"{folder}/part={number}")
        part.items.destroy()
    # Copies of a text have the same hits, so each part adds one value.
    hits = documents.sparkSession.read.parquet(folder).groupBy(F.col("digest").alias("__digest")).agg(
        F.flatten(F.collect_set("spans")).alias("__spans"), F.array_distinct(F.flatten(F.collect_set("names"))).alias("__names"))
    joined = documents.join(broadcast_if_small(hits), F.md5("text") == F.col("__digest"), "left").drop("__digest")

    def given(batch: pa.RecordBatch, found: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        hit, items = np.zeros(len(found.hash), bool), {}
        for i, (spans, names) in enumerate(zip(batch.column("__spans").to_pylist(), batch.column("__names").to_pylist())):
            if names:
                items[i] = set(names)
                for a, b in zip(spans[::2], spans[1::2]):
                    hit[found.first[i] + a:found.first[i] + b] = True
        return hit, items

    return joined, given


def _digest(names: set[str]) -> str:
    return hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def _is_contaminated(n_hit: int, n_words: int, coverage: float) -> bool:
    return n_hit > 0 and n_hit / n_words >= coverage


def contamination(documents: DataFrame, benchmark: Benchmark, coverage: float = 0.05) -> DataFrame:
    """One row per document: its words, hit words, and the items whose windows occur in it.

    ``contaminated`` marks documents of which at least ``coverage`` of the words are hit.
    ``items_sha256`` is the hash of the found item ids, sorted as strings and joined by
    commas. A null text has no words and no hits; repeated rows each give a row; an empty
    table or benchmark gives no hits. Other columns of ``documents`` are not read.
    """

    documents, hits = _with_hits(documents.select(F.col("doc_id").cast("long"), "text"), benchmark)

    def scan(batches):
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            hit, items = hits(batch, found)
            counts = np.diff(np.concatenate([[0], np.cumsum(hit)])[found.first])
            n = np.diff(found.first)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(counts, pa.int64()),
                pa.array([len(items.get(i, ())) for i in range(len(batch))], pa.int64()),
                pa.array([_digest(items.get(i, set())) for i in range(len(batch))]),
                pa.array([_is_contaminated(h, w, coverage) for h, w in zip(counts.tolist(), n.tolist())], pa.bool_()),
            ], names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])

    return documents.mapInArrow(
        scan, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean")


def decontaminate(documents: DataFrame, benchmark: Benchmark, coverage: float = 0.05) -> DataFrame:
    """``documents`` without benchmark passages, in the same columns.

    Documents hit on at least ``coverage`` of their words go; from the others the hit
    words are cut out, and ``n_chars``, where there is one, counts the text that is left.
    Texts without hits, null and empty ones included, stay as they are.
    """
    columns, schema = documents.columns, documents.schema
    documents, hits = _with_hits(documents, benchmark)

    def cut(batches):
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            hit, items = hits(batch, found)
            batch = batch.select(columns)
            if not items:
                yield batch
                continue
            texts, keep = batch.column("text").to_pylist(), np.ones(len(batch), bool)
            for i in items:
                own = hit[found.text(i)]
                keep[i] = not _is_contaminated(int(own.sum()), len(own), coverage)
                if keep[i]:
                    raw, base = texts[i].encode(), int(found.start[found.first[i]])
                    lead = len(raw) - len(raw.translate(FOLD.tobytes()).lstrip(b" "))
                    left, at = [], 0
                    which = np.flatnonzero(own) + found.first[i]
                    for span in np.split(which, np.flatnonzero(np.diff(which) > 1) + 1):
                        left.append(raw[at:int(found.start[span[0]]) - base + lead])
                        at = int(found.end[span[-1]]) - base + lead
                    texts[i] = b"".join([*left, raw[at:]]).decode()
            arrays = batch.columns
            arrays[columns.index("text")] = pa.array(texts, batch.column("text").type)
            if "n_chars" in columns:
                old = batch.column("n_chars")
                sizes = [len(t) if i in items else n for i, (t, n) in enumerate(zip(texts, old.to_pylist()))]
                arrays[columns.index("n_chars")] = pa.array(sizes, old.type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema).filter(pa.array(keep))

    return documents.mapInArrow(cut, schema)
