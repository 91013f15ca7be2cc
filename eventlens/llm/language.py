"""Language identification that follows a text through changes of language.

Each word is scored per language by the trigrams of its letters. Its script narrows the
languages down first: only those that write a noticeable part of their letters in it stay.
The best sequence of languages over a text's words (Viterbi) pays ``SWITCH`` for each
change, so a foreign name doesn't start a span of its own while a foreign sentence does.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.words import slices

# A change of language must gain this much log likelihood.
SWITCH = 12.0
# A language is a candidate for a script that at least this part of its letters is in.
SCRIPT_SHARE = 0.01
UNKNOWN = "und"
# First character of each stretch of Unicode, and the script its letters belong to.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1E00, "Latin"),
    (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x32000, "other"),
)
_SCRIPT_START = np.array([start for start, _ in SCRIPTS])
_SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_SCRIPT = np.array([_SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
# Scripts of thousands of letters. Their trigrams only tell whether a letter has neighbours, so
# the number of different trigrams depends on the alphabets and not on the amount of text.
_LARGE = np.isin(_SCRIPT_NAMES, ("Han", "Hangul", "Kana", "Ethiopic", "other"))


@functools.cache
def _letters() -> np.ndarray:
    """2 for letters, 1 for the marks that stand within words, else 0."""
    import regex

    out, codes = np.zeros(0x110000, np.uint8), np.array([*range(0xD800), *range(0xE000, 0x110000)])
    every = "".join(map(chr, codes))
    for kind, pattern in ((2, r"\p{L}+"), (1, r"\p{M}+")):
        for found in regex.finditer(pattern, every):
            out[codes[found.start():found.end()]] = kind
    return out


@dataclass
class Letters:
    """The letters of several texts: trigrams, scripts, and where words and texts begin."""

    trigram: np.ndarray
    script: np.ndarray
    word: np.ndarray
    first_word: np.ndarray
    first_letter: np.ndarray


def letters(texts: list[str | None]) -> Letters:
    folded = [(t or "").lower() for t in texts]
    codes = np.frombuffer(("\n" + "\n".join(folded) + "\n").encode("utf-32-le"), np.uint32)
    at = np.concatenate([[0], np.cumsum([len(t) + 1 for t in folded])]) + 1
    kind = _letters()[codes]
    inside = kind > 0
    # Marks without a letter before them are no words.
    stray = np.flatnonzero((kind[1:] == 1) & ~inside[:-1]) + 1
    inside[stray] = False
    place = np.flatnonzero(inside)
    codes = np.where(inside, codes, 0).astype(np.int64)
    script = _SCRIPT[np.searchsorted(_SCRIPT_START, codes[place], "right") - 1]
    large = _LARGE[script]
    before, after = (np.where(large, np.minimum(codes[near], 1), codes[near]) for near in (place - 1, place + 1))
    word = np.flatnonzero(~inside[place - 1])
    first_letter = np.searchsorted(place, at)
    return Letters(before << 42 | codes[place] << 21 | after, script, word, np.searchsorted(word, first_letter), first_letter)


@dataclass
class LanguageModel:
    """Log likelihoods per language of the ``known`` trigrams (sorted) and, last, of any other one;
    and the languages that each script leaves."""

    names: list[str]
    known: np.ndarray
    trigrams: np.ndarray
    scripts: np.ndarray

    def word_scores(self, found: Letters) -> np.ndarray:
        if not len(found.word):
            return np.empty((0, len(self.names)), np.float32)
        row = np.searchsorted(self.known, found.trigram)
        row[np.append(self.known, -1)[row] != found.trigram] = len(self.known)
        return np.add.reduceat(self.trigrams[row], found.word, axis=0) + self.scripts[found.script[found.word]]


def fit_languages(documents: DataFrame) -> LanguageModel:
    """Count the trigrams of every text of ``documents`` (text, lang) by language.

    Rows without a language are left out. Every trigram is counted as it is; what comes back is
    one row per language and different trigram or script.
    """

    def count(batches):
        for batch in slices(batches, "text"):
            found, langs = letters(batch.column("text").to_pylist()), np.array(batch.column("lang").to_pylist())
            owner = np.repeat(np.arange(len(batch)), np.diff(found.first_letter))
            for lang in np.unique(langs):
                own = (langs == lang)[owner]
                # Scripts are counted under negative numbers.
                parts = [np.unique(values[own], return_counts=True) for values in (found.trigram, -1 - found.script)]
                code, n = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(code), pa.string()), pa.array(code), pa.array(n)], names=["lang", "code", "n"])

    counts = (documents.filter("lang is not null").select("text", "lang").mapInArrow(count, "lang string, code long, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts.column("lang").to_pylist()))
    code, n = (counts.column(name).to_numpy() for name in ("code", "n"))
    lang, script = np.searchsorted(names, counts.column("lang").to_pylist()) if names else np.empty(0, int), code < 0
    known, row = np.unique(code[~script], return_inverse=True)
    seen, scripts = np.full((len(known) + 1, len(names)), 0.5), np.zeros((len(_SCRIPT_NAMES), len(names)))
    seen[row, lang[~script]] += n[~script]
    scripts[-1 - code[script], lang[script]] = n[script]
    writes = scripts >= SCRIPT_SHARE * scripts.sum(axis=0)
    writes &= scripts > 0
    # A script that no language writes says nothing: all stay.
    ruled_out = np.where(writes | ~writes.any(axis=1, keepdims=True), 0, -1e4)
    return LanguageModel(names, known, np.log(seen / seen.sum(axis=0)).astype(np.float32), ruled_out.astype(np.float32))


def best_paths(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language for each word, given the word scores of several texts.

    All texts advance by one word at a time, the longest first, so that those still
    running are always the first rows.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    base, longest = first[:-1][order], int(size.max(initial=0))
    running = np.searchsorted(-size[order], -np.arange(longest), "left")
    best = np.zeros((len(size), scores.shape[1]), np.float32)
    stays, source = np.empty(scores.shape, bool), np.empty(len(scores), np.int32)
    for t in range(longest):
        n = running[t]
        word, now = base[:n] + t, best[:n]
        top = now.argmax(axis=1)
        changed = now[np.arange(n), top][:, None] - switch
        source[word], stays[word] = top, now >= changed
        best[:n] = np.maximum(now, changed) + scores[word]
        if t % 256 == 255:  # only differences matter, and small numbers keep them exact
            best[:n] -= best[:n].max(axis=1, keepdims=True)
    state, path = best.argmax(axis=1), np.empty(len(scores), np.int32)
    for t in range(longest - 1, -1, -1):
        n = running[t]
        word = base[:n] + t
        path[word] = state[:n]
        state[:n] = np.where(stays[word, state[:n]], state[:n], source[word])
    return path


def language_spans(documents: DataFrame, model: LanguageModel, held_words: int = 12_000_000) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row.

    ``spans`` lists the stretches of one language: lang, first_word (from 0) and words.
    ``lang_pred`` is the language of most letters, ties going to the first by name, and
    ``score`` their share of all letters. Texts that are null or have no letter, and all
    texts if the model knows no language, are ``und`` with score 0 and no spans. Texts are
    followed together until their words times languages reach ``held_words``.
    """
    shape = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())])

    def follow(held):
        doc_ids = pa.concat_arrays([ids for ids, *_ in held])
        size = np.concatenate([n for _, _, n, _ in held])
        scores, length = np.concatenate([s for _, s, _, _ in held]), np.concatenate([n for *_, n in held])
        first = np.concatenate([[0], np.cumsum(size)])
        owner, names = np.repeat(np.arange(len(size)), size), np.array([*model.names, UNKNOWN], object)
        path = best_paths(scores, first) if model.names else np.zeros(len(scores), np.int32)
        count = max(1, len(model.names))
        share = np.bincount(owner * count + path, length, len(size) * count).reshape(-1, count)
        total = share.sum(axis=1) * bool(model.names)
        top = np.where(total > 0, share.argmax(axis=1), len(model.names))
        begin = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(path, prepend=-1)) if model.names else np.empty(0, int)
        ends = np.append(begin[1:], len(path))[:len(begin)]
        spans = pa.StructArray.from_arrays(
            [pa.array(names[path[begin]], pa.string()), pa.array(begin - first[owner[begin]]), pa.array(ends - begin)], fields=list(shape))
        offsets = pa.array(np.searchsorted(begin, first), pa.int32())
        return pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(names[top], pa.string()), pa.array(np.where(total > 0, share.max(axis=1) / np.maximum(total, 1), 0.0)),
             pa.ListArray.from_arrays(offsets, spans)], names=["doc_id", "lang_pred", "score", "spans"])

    def scan(batches):
        held, cells = [], 0
        for batch in slices(batches, "text"):
            found = letters(batch.column("text").to_pylist())
            scores = model.word_scores(found)
            held.append((batch.column("doc_id"), scores, np.diff(found.first_word), np.diff(np.append(found.word, len(found.trigram)))))
            cells += scores.size
            if cells > held_words:
                yield follow(held)
                held, cells = [], 0
        if held:
            yield follow(held)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:long,words:long>>")
