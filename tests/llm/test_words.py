import re

import pyarrow as pa

from eventlens.llm.words import WORD_PATTERN, slices, words

TEXTS = ["Hello, wörld! a", "", "x", None, "!!", "ab cd", " ÉÄ b9 ", "one" * 5000, "日本 語"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_words_equal_the_pattern():
    found = words(pa.array(TEXTS))
    for i, text in enumerate(TEXTS):
        own = [found.word(k).decode() for k in range(found.first[i], found.first[i + 1])]
        assert own == re.findall(WORD_PATTERN, (text or "").translate(LOWER))


def test_equal_words_have_equal_hashes():
    found = words(pa.array(["a Bc a", "bc", "cb"]))
    a, bc, again, alone, turned = found.hash.tolist()
    assert a == again and bc == alone and len({a, bc, turned}) == 3


def test_slices_keep_all_rows():
    batch = pa.RecordBatch.from_pydict({"text": TEXTS})
    for most in (1, 10, 10 ** 6):
        parts = list(slices(iter([batch]), "text", most))
        assert pa.Table.from_batches(parts).to_pydict() == {"text": TEXTS}
