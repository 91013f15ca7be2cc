"""Token ids of documents in compact binary files, and reading them back.

A file is a row of segments. A segment holds whole documents, in the order of the corpus:

    magic       4 bytes   ``PFR1``
    counts      3 x u32   documents, token ids, bytes of packed blocks
    documents   i64[], u32[]   doc_id and number of ids of each
    blocks      u32[], u8[], u16[], u32[]   least id, bit width, exceptions, start byte
    exceptions  u16[], u32[]   position in its block and high bits of each
    packed      u32[]     the blocks' low bits
    end         1 byte    line feed

A block packs ``BLOCK`` ids less their minimum at the width that ``PERCENTILE`` of them need;
the others keep their high bits in the exception list. Values lie in 32 lanes, the i-th
value of each lane at the same bit offset. All numbers are little-endian. Starts of blocks
make single blocks readable without unpacking those before.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.words import slices, span_hashes

BLOCK = 1024
PERCENTILE = 90
MAGIC = b"PFR1"
# Ids in a segment, unless one document has more; segments in a file.
SEGMENT_IDS = 2_000_000
FILE_SEGMENTS = 16
END_ID = 2
_NO_ID = np.iinfo(np.int64).min


def _bits(values: np.ndarray) -> np.ndarray:
    """How many bits each value needs (under 2 ** 32, so exact in a double)."""
    return np.frexp(values.astype(np.float64))[1]


def _lanes(blocks: int, width: int) -> Iterator[tuple[int, int, int]]:
    return ((k, k * width >> 5, k * width & 31) for k in range(32))


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(least, width, exceptions per block, start byte, positions, high bits, packed words)."""
    count = -(-len(ids) // BLOCK)
    table = np.zeros((count, BLOCK), np.uint32)
    table.reshape(-1)[:len(ids)] = ids
    if count:
        table[-1, len(ids) - (count - 1) * BLOCK:] = ids[-1]
    least = table.min(axis=1, initial=np.uint32(0xFFFFFFFF)) if count else np.empty(0, np.uint32)
    table -= least[:, None]
    rank = BLOCK * PERCENTILE // 100
    width = _bits(np.partition(table, rank, axis=1)[:, rank]).astype(np.uint8) if count else np.empty(0, np.uint8)
    high = table >> np.minimum(width, 31)[:, None].astype(np.uint32)
    high[width == 32] = 0
    block, place = np.nonzero(high)
    start = np.concatenate([[0], np.cumsum(width.astype(np.int64) * 32)])
    packed = np.zeros(start[-1], np.uint32)
    for w in np.unique(width):
        w = int(w)
        if not w:
            continue
        own = np.flatnonzero(width == w)
        low = (table[own] & np.uint32((1 << w) - 1)).reshape(-1, 32, 32)
        out = np.zeros((len(own), w, 32), np.uint32)
        for k, word, shift in _lanes(len(own), w):
            out[:, word] |= low[:, k] << np.uint32(shift)
            if shift + w > 32:
                out[:, word + 1] |= low[:, k] >> np.uint32(32 - shift)
        packed[start[own][:, None] + np.arange(w * 32)] = out.reshape(len(own), -1)
    return (least, width, np.bincount(block, minlength=count).astype(np.uint16), (start[:-1] * 4).astype(np.uint32),
            place.astype(np.uint16), high[block, place], packed)


def unpack(count: int, least, width, exceptions, start, place, high, packed) -> np.ndarray:
    """The ids that ``pack`` was given."""
    table = np.zeros((len(least), 32, 32), np.uint32)
    for w in np.unique(width):
        w = int(w)
        if not w:
            continue
        own = np.flatnonzero(width == w)
        words = packed[(start[own] // 4)[:, None] + np.arange(w * 32)].reshape(-1, w, 32)
        low = np.empty((len(own), 32, 32), np.uint32)
        for k, word, shift in _lanes(len(own), w):
            low[:, k] = words[:, word] >> np.uint32(shift)
            if shift + w > 32:
                low[:, k] |= words[:, word + 1] << np.uint32(32 - shift)
        table[own] = low & np.uint32((1 << w) - 1)
    table = table.reshape(-1, BLOCK)
    block = np.repeat(np.arange(len(least)), exceptions)
    table[block, place] |= high << width[block].astype(np.uint32)
    return (table + least[:, None]).reshape(-1)[:count]


def segment(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    parts = pack(ids)
    head = np.array([len(doc_ids), len(ids), parts[-1].nbytes], "<u4")
    return b"".join([MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(), counts.astype("<u4").tobytes(),
                     *(x.astype(x.dtype.newbyteorder("<")).tobytes() for x in parts), b"\n"])


def segments(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(doc_ids, ids per document, ids) of each segment of a file."""
    at = 0

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        at += n * np.dtype(kind).itemsize
        return np.frombuffer(content, kind, n, at - n * np.dtype(kind).itemsize)

    while at < len(content):
        if content[at:at + 4] != MAGIC:
            raise ValueError(f"no segment at byte {at}")
        at += 4
        docs, count, size = take("<u4", 3).tolist()
        doc_ids, counts, blocks = take("<i8", docs), take("<u4", docs), -(-count // BLOCK)
        index = take("<u4", blocks), take("u1", blocks), take("<u2", blocks), take("<u4", blocks)
        listed = int(index[2].sum())
        yield doc_ids, counts, unpack(count, *index, take("<u2", listed), take("<u4", listed), take("<u4", size // 4))
        at += 1


@functools.cache
def _kinds() -> np.ndarray:
    """Each character's kind: 1 letter, 2 number, 3 white space, 0 any other."""
    import regex

    kinds, codes = np.zeros(0x110000, np.uint8), [*range(0xD800), *range(0xE000, 0x110000)]
    every, at = "".join(map(chr, codes)), np.array(codes)
    for kind, pattern in ((1, r"\p{L}+"), (2, r"\p{N}+"), (3, r"\s+")):
        for found in regex.finditer(pattern, every):
            kinds[at[found.start():found.end()]] = kind
    return kinds


def piece_starts(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where the pieces that a byte-level tokenizer encodes one by one begin.

    ``codes`` are the characters of several texts and ``at`` the texts' bounds. A piece is
    a run of letters, of numbers or of other signs, with one space before it; a run of
    white space but for its last character; or one of ``'s 't 'm 'd 're 've 'll``.
    """
    kind = _kinds()[codes]
    first = np.zeros(len(codes) + 1, bool)
    first[at] = True
    start = first[:-1].copy()
    start[1:] |= kind[1:] != kind[:-1]
    after = np.flatnonzero((kind[1:] != 3) & (kind[:-1] == 3) & ~first[1:-1]) + 1
    start[after - 1] = True
    start[after] = codes[after - 1] != 32
    ahead = np.concatenate([codes, [0, 0]])
    quote = np.flatnonzero((codes == 39) & start)
    one, two = ahead[quote + 1], ahead[quote + 2]
    size = np.where(np.isin(one, [100, 109, 115, 116]), 2, 0)
    size[((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108)] = 3
    size[first[np.minimum(quote + 1, len(codes))] | (size == 3) & first[np.minimum(quote + 2, len(codes))]] = 0
    quote, size = quote[size > 0], size[size > 0]
    start[quote + 1] = False
    rest = quote + size
    start[rest[rest < len(codes)]] = True
    return np.flatnonzero(start)


class Encoder:
    """A tokenizer that encodes each distinct piece of text once.

    A byte-level tokenizer encodes the pieces of a text one by one, so their ids are
    remembered under the pieces' 64-bit hashes, ``most`` at a time. Other tokenizers, and
    texts with special tokens in them, are encoded whole.
    """

    def __init__(self, path: str, most: int = 500_000):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.most = Tokenizer.from_file(path), most
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kind = spec.get("pre_tokenizer") or {}
        self.by_piece = (kind.get("type") == "ByteLevel" and kind.get("use_regex", True)
                         and not kind.get("add_prefix_space") and not spec.get("normalizer"))
        self.special = [t["content"] for t in spec.get("added_tokens") or ()]
        self.known: dict[int, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: dict[int, str]) -> None:
        # A line feed between two words is a piece of its own, so many can go in one text.
        feed = np.frombuffer(self._whole(["\n"])[0], "<u4")
        alone = {h: p for h, p in new.items() if len(feed) > 1 or "\n" in p or p.isspace()}
        self.known.update(zip(alone, self._whole(list(alone.values()))))
        rest = [(h, p) for h, p in new.items() if h not in alone]
        for i in range(0, len(rest), 200):
            part = rest[i:i + 200]
            raw = self._whole(["\n".join(p for _, p in part)])[0]
            ends = (np.flatnonzero(np.frombuffer(raw, "<u4") == feed[0]) * 4).tolist()
            self.known.update((h, raw[a:b]) for (h, _), a, b in zip(part, [0, *(e + 4 for e in ends)], [*ends, len(raw)]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        whole = [i for i, t in enumerate(texts) if not self.by_piece or any(s in t for s in self.special)]
        if whole:
            out = dict(zip(whole, self._whole([texts[i] for i in whole])))
            rest = iter(self.encode([t for i, t in enumerate(texts) if i not in out]) if len(out) < len(texts) else [])
            return [out[i] if i in out else next(rest) for i in range(len(texts))]
        every = "".join(texts)
        codes = np.frombuffer(every.encode("utf-32-le"), "<u4")
        at = np.concatenate([[0], np.cumsum([len(t) for t in texts], dtype=np.int64)])
        start = piece_starts(codes, at)
        end = np.append(start[1:], len(codes))[:len(start)]
        hashes, place, which = np.unique(span_hashes(codes, start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.most:  # the oldest entries are the most common ones
            for key in list(self.known)[self.most // 2:]:
                del self.known[key]
        keys = hashes.tolist()
        self._learn({h: every[start[i]:end[i]] for h, i in zip(keys, place.tolist()) if h not in self.known})
        ids = [self.known[h] for h in keys]
        size = np.array([len(x) for x in ids], np.int64) // 4
        begin, flat = np.cumsum(size) - size, np.frombuffer(b"".join(ids), "<u4")
        size, begin = size[which], begin[which]
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        bound = (ends[np.searchsorted(start, at)] * 4).tolist()
        return [raw[a:b] for a, b in zip(bound, bound[1:])]


@functools.cache
def shared_encoder(path: str) -> Encoder:
    """The encoder that a worker process keeps from task to task."""
    return Encoder(path)


def stored_order() -> list[Column]:
    """The order in which the rows of a table read from files were written."""
    path = F.col("_metadata.file_path")
    return [F.length(path), path, F.col("_metadata.row_index")]


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, order: Sequence[Column] = ()) -> None:
    """Write every document's ids, each closed by ``end_id``, to ``folder``, sorted by ``order``.

    Without an ``order`` they are sorted by doc_id. A null or empty text is its end id alone.
    ``tokenizer`` is the path of a tokenizers file that every executor can open.
    """

    def encode(batches):
        encoder, end = shared_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        doc_ids, held, size = [], [], 0

        def closed():
            counts = np.array([len(x) // 4 for x in held], np.uint32)
            data = segment(np.array(doc_ids, np.int64), counts, np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["segment"])

        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").fill_null(_NO_ID).to_pylist(), encoder.encode(texts)):
                if held and size + len(ids) > SEGMENT_IDS * 4:
                    yield closed()
                    doc_ids, held, size = [], [], 0
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1])
        if held:
            yield closed()

    places = [column.alias(f"place{k}") for k, column in enumerate(order or [F.col("doc_id").cast("long")])]
    keys = [f"place{k}" for k in range(len(places))]
    ordered = (documents.select(F.col("doc_id").cast("long"), "text", *places).repartitionByRange(*keys)
               .sortWithinPartitions(*keys, "text").select("doc_id", "text"))
    # A line of text is any bytes and a line feed, which here is the segment's last byte.
    (ordered.mapInArrow(encode, "segment binary")
     .select(F.expr("substring(segment, 1, length(segment) - 1)").cast("string"))
     .write.option("maxRecordsPerFile", FILE_SEGMENTS).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in a folder of token files.

    ``start`` is the number of ids before the document in the whole corpus, ``n_tokens``
    counts its ids with the end id, and ``ids_crc32`` is the checksum of those ids as
    little-endian unsigned 32-bit integers.
    """

    def scan(batches):
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                before = 0
                for doc_ids, counts, ids in segments(content.as_buffer()):
                    raw, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts, dtype=np.int64)
                    starts = ends - counts
                    sums = [zlib.crc32(raw[a * 4:b * 4]) for a, b in zip(starts.tolist(), ends.tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path] * len(doc_ids)), pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(starts + before),
                         pa.array(counts.astype(np.int64)), pa.array(sums, pa.int64())],
                        names=["path", "doc_id", "start", "n_tokens", "ids_crc32"])
                    before += len(ids)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    found = files.mapInArrow(scan, "path string, doc_id long, start long, n_tokens long, ids_crc32 long")
    totals = found.groupBy("path").agg(F.sum("n_tokens").alias("size"))
    before = totals.select("path", (F.sum("size").over(Window.orderBy(F.length("path"), "path")) - F.col("size")).alias("before"))
    return found.join(before, "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
