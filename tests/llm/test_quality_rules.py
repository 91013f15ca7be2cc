import random
import re

from eventlens.llm.quality_rules import RULES, Rule, judge_quality

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words by their definitions."""
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "a\x0bb\x0cc\rd", "x y \U0001f600 #*", "a " * 8, "a " * 9, "a\n\na\n \na\nb", " a\na ", "1 2 3 4 5 6 7 8 " * 3]
    for _ in range(120):  # few different words, so that stretches repeat and overlap
        passage = [rng.choice("abc") for _ in range(rng.randint(8, 12))]
        parts = [passage if rng.random() < 0.4 else [rng.choice("abcdefgh$é") for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 9))]
        texts.append("".join(w + rng.choice(["  ", " ", " ", "\n", "\t"]) for part in parts for w in part))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], "doc_id long, text string, words string, n_words int")
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    for i, text in enumerate(texts):
        row, want = found[i], measures(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, repr(text)
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_rules_decide(spark):
    clean = " ".join(f"the word{i} of day{i}" for i in range(12))
    texts = {"clean": clean, "symbols": clean.replace(" day", " $$day"), "stop words": re.sub("the|of", "zz", clean), "shouted": clean.replace(" ", "!! ")}
    docs = spark.createDataFrame([*texts.items(), ("short", "the end"), ("clean", clean)], "doc_id string, text string")
    found = {r.doc_id: (r.kept, r.failed) for r in judge_quality(docs).collect()}
    assert found["clean"] == (True, []) and found["symbols"] == (False, ["symbols"]) and found["stop words"] == (False, ["stop words"])
    assert found["shouted"][1] == ["stop words", "exclamations"] and found["short"] == (False, [])
    assert judge_quality(docs).filter("kept").count() == 2 and judge_quality(docs.limit(0), RULES).count() == 0
    assert judge_quality(docs, ()).filter("kept").count() == 5
    long = (Rule("length", "n_words", least=40),)
    assert [r.failed for r in judge_quality(docs, long).filter("doc_id = 'short'").collect()] == [["length"]]


def test_long_text(spark):
    text = " ".join(f"w{i}" for i in range(200_000)) + " " + " ".join(f"w{i}" for i in range(100))
    row = judge_quality(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_repeat_words) == (200_100, 200)
