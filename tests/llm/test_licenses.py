from eventlens.llm.licenses import TEMPLATES, license_scan, matching_blocks


def test_phrases_and_templates(spark):
    docs = spark.createDataFrame([
        (1, "All rights reserved. cc by cc BY x\nGeneral  Public-License", "a"), (2, None, "b"), (3, "", "c"), (4, "all rights\nreserved", None),
        (5, "Released under the MIT License.", "d"), (6, "accby cc byx general public", "e"), (7, "Licensed under CC BY-NC 4.0.", "f"),
        (8, "Under a license, released by MIT", "g"), (9, "x " * 3000 + "cc by", "h"), (9, "x " * 3000 + "cc by", "h"),
    ], "doc_id long, text string, label string")
    rows = {r[0]: tuple(r)[1:] for r in license_scan(docs).collect()}
    assert rows[1] == (11, 4, 0, 8, "cc-by,gpl,reserved", "cc-by,gpl,reserved", 1.0)
    assert rows[2] == rows[3] == (0, 0, None, None, "", "", 0.0)
    assert rows[4] == (3, 1, 0, 0, "reserved", "reserved", 1.0)
    assert rows[5] == (5, 0, None, None, "", "mit", 1.0)
    assert rows[6] == (5, 0, None, None, "", "", 0.0)
    assert rows[7] == (7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0)
    assert rows[8][5] == "" and rows[9][:4] == (3002, 1, 3000, 3000)
    assert license_scan(docs).count() == 10 and license_scan(docs.limit(0)).count() == 0


def test_notices_wrapped_as_published(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    narrow = "\n".join(f" * {word}" for word in bsd.split())
    far = mit.replace("\n", "\n" + "other words " * 20)
    docs = spark.createDataFrame(list(enumerate([mit, bsd, "x y\n" * 50 + mit + "\n\n" + bsd, narrow, far])), "doc_id long, text string")
    rows = {r.doc_id: (r.labels, r.score) for r in license_scan(docs).collect()}
    assert rows == {0: ("mit", 1.0), 1: ("bsd", 1.0), 2: ("bsd,mit", 1.0), 3: ("bsd", 1.0), 4: ("", 0.0)}


def test_filters_lose_no_matching_line(spark):
    import re

    words = sorted({w for _, t in TEMPLATES for w in re.findall(r"[a-z0-9]+", t.lower())})
    lines = [" ".join(words[i % len(words)] for i in range(a, a + n * step, step)) for a in range(12) for n in (4, 9, 40) for step in (1, 3)]
    lines += [t for _, t in TEMPLATES] + [" ".join(t.split()[1:]) for _, t in TEMPLATES]
    docs = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")
    for least in (0.5, 0.9):
        want = set()
        for i, line in enumerate(lines):
            held = set(re.findall(r"[a-z0-9]+", line.lower()))
            for label, text in TEMPLATES:
                template = set(re.findall(r"[a-z0-9]+", text.lower()))
                if len(template & held) / len(template) >= least:
                    want.add((i, label))
        assert {(r.doc_id, r.label) for r in matching_blocks(docs, least).collect()} == want


def test_phrases_and_wrapped_notices_equal_brute_force(spark):
    import math
    import random
    import re

    from eventlens.llm.licenses import CONTAINMENT, PHRASES, SLACK

    cut = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    rng, texts = random.Random(8), []
    pool = [w for t in [*PHRASES, *(t for _, t in TEMPLATES)] for w in t.split()]
    for _ in range(250):  # made-up mixtures of whole notices, parts of them and other words
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choice([rng.choice(TEMPLATES)[1].split(), rng.choice(list(PHRASES)).upper().split(), rng.sample(pool, 3), ["é", "x"] * rng.randint(1, 9)])
            if rng.random() < 0.3:
                words.pop(rng.randrange(len(words)))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "\n * "]) for w in words))
    rows = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = cut(text)
        places = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in places}
        for label, template in TEMPLATES:
            needed, reach = math.ceil(CONTAINMENT * len(set(cut(template))) - 1e-9), len(cut(template)) + SLACK
            blocks = [cut(line) for line in text.split("\n")]
            if any(len(set(cut(template)) & set(block)) >= needed for block in blocks):
                labels.add(label)
            # A notice that lies within as many words as the template has is always found.
            elif any(len(set(cut(template)) & set(words[k:k + reach - SLACK])) >= needed for k in range(len(words))):
                assert label in rows[i].labels.split(","), text
        row = rows[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places})) and labels <= set(filter(None, row.labels.split(",")))
