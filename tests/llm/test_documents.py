"""Operators on documents, compared with plain versions on small made-up rows."""

import collections
import os
import random
import re

import pytest

from dimloom.llm.licenses import license_notices
from dimloom.llm.mixing import drawn, mixed
from dimloom.llm.near_copies import near_copies
from dimloom.llm.packing import packed
from dimloom.llm.quality import quality
from dimloom.llm.secret_scan import redacted, secret_report
from dimloom.llm.shards import sharded

SCHEMA = "doc_id long, text string, source string, lang string, size int, node string, tokens string"


def made_up_documents(dense=40):
    """Odd rows, repeated rows, copies, and a dense group whose members differ a little from each other."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(4000)]
    texts = [None, "", " \n\t ", "one", "one", "one two", "a b c d", "A b C d", "x " * 3000, "é ñ ß " * 5]
    base = [rng.choice(words) for _ in range(120)]
    for _ in range(dense):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(0, 4)):
            copy[at] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    texts += texts[-5:] + [" ".join(rng.choice(words) for _ in range(20_000))]
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, "en" if i % 5 else None, i, "n", "t") for i, text in enumerate(texts)]
    return rows + [rows[12], (None, texts[11], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text, width):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_near_copies_equal_all_pairs(docs, width, percent):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = [shingles(t, width) for _, t in rows]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((rows[k][0] for k in range(len(rows)) if group[k] == g and rows[k][0] is not None), default=None) for g in group}
    want = collections.Counter((rows[i][0], len(sets[i]), first[group[i]]) for i in range(len(rows)))
    assert collections.Counter(tuple(r) for r in near_copies(docs, width, percent).collect()) == want


def test_shards_are_even_and_gapless(docs):
    rows = sharded(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert all(r["size"] == len((r.text or "").encode()) + 8 for r in rows)


def test_packing_places_every_token_once(docs):
    pieces = packed(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), os.environ["TOKENIZER_DIR"]).collect()
    by_document, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_document[p.doc_id].append((p.start, p.length, p.doc_tokens))
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for parts in by_document.values():
        assert [s for s, _, _ in sorted(parts)] == [sum(n for _, n, _ in sorted(parts)[:k]) for k in range(len(parts))]
        assert sum(n for _, n, _ in parts) == parts[0][2]
    filled = [sum(n for _, n in by_sequence[s]) for s in sorted(by_sequence)]
    assert filled[:-1] == [2048] * (len(filled) - 1) and 0 < filled[-1] <= 2048


def test_license_labels(spark):
    texts = {
        1: "Released under the MIT License. cc by nc cc by nc",
        2: "Intro.\nThis is licensed under the GNU General Public License, version 3.",
        3: "Apache License, Version 20",
        4: None,
        5: "Ünder the mit license",
        6: "apache-license version 2.0 x",
    }
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in license_notices(table).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (11, 3, 1, 8, "cc-by-nc,mit")
    assert (found[2].labels, found[2].base_labels, found[2].n_base) == ("gpl-3", "", 0)
    assert [found[k].n_base for k in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert found[4].n_words == 0 and found[4].first_word is None


def test_license_notices_wrapped_over_lines(spark):
    texts = {
        "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
            of this software and associated documentation files (the "Software"), to deal
            in the Software without restriction""",
        "gpl-3": """# This program is free software: you can redistribute it and/or modify
            # it under the terms of the GNU General Public License as published by
            # the Free Software Foundation""",
        "bsd": """Copyright (c) the authors
            All rights reserved.

            Redistribution and use in source and binary forms, with or without
            modification, are permitted provided that the following conditions
            are met:""",
        "": """Permission is hereby granted, free of charge,

            to any person obtaining a copy of this software""",
    }
    before = "some words of a long line that stand before it\n" * 9
    table = spark.createDataFrame([(i, start + text) for i, text in enumerate(texts.values()) for start in ("", before)], "doc_id long, text string")
    found = collections.Counter((r.doc_id, r.labels) for r in license_notices(table).collect())
    assert found == {(i, label): 2 for i, label in enumerate(texts)}


def test_similar_licenses_get_no_wrong_label(spark):
    texts = {
        "Released under the BSD license": "",
        "Licensed under the Mozilla Public License, version 2.0": "",
        "Licensed under the GNU General Public License version 2": "",
        "Licensed under the GNU Lesser General Public License version 3": "",
        "we released the new album under a license": "",
        "Released under the MIT license": "mit",
        "Licensed under the GNU General Public License version 3": "gpl-3",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_notices(table).collect()} == dict(enumerate(texts.values()))


def test_quality_keeps_good_and_rejects_junk(spark):
    # Made-up texts: sentences of common words, and strings of shouted ones.
    rng = random.Random(1)
    common, shouted = [f"word{i}" for i in range(300)], [f"BUY{i}!!" for i in range(300)]
    rows = [(i, " ".join(rng.choice(common if i % 4 else shouted) for _ in range(120))) for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(150)], "doc_id long, quality int, toxic int")
    rows += [(900, None), (901, "too short"), (902, "again and again " * 50)]
    kept = {r.doc_id: r.kept for r in quality(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(kept[i] == (i % 4 > 0) for i in range(200))
    assert not kept[900] and not kept[901] and not kept[902]


def test_quality_counts(spark):
    text = "One two # three\none two\n\none two\n one two three é$"
    row = quality(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).first()
    # The windows "one two one" and "two one two" occur twice each and cover six words.
    assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (12, 37, 2, 1, 6, True, False)


def test_quality_rejects_junk_of_a_language_with_few_labels(spark):
    # Made-up texts: clean and shouted ones in two languages, of which one has few labels.
    rng = random.Random(4)
    words = {(lang, good): [f"{lang}{i}" if good else f"BUY{i}!!" for i in range(300)] for lang in ("en", "es") for good in (True, False)}
    kinds = [("en" if i < 400 else "es", i % 5 > 0) for i in range(600)]
    rows = [(i, " ".join(rng.choice(words[kind]) for _ in range(120)), kind[0]) for i, kind in enumerate(kinds)]
    labels = spark.createDataFrame([(i, int(kinds[i][1]), 0) for i in [*range(300), *range(400, 430)]], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert [found[i] for i in range(600)] == [good for _, good in kinds]


def test_quality_keeps_a_language_with_few_labels(spark):
    # Made-up texts: two languages with words of their own, and shouted junk.
    rng = random.Random(3)
    words = {"en": [f"word{i}" for i in range(300)], "es": [f"palabra{i}" for i in range(3000)], "junk": [f"BUY{i}!!" for i in range(300)]}
    kinds = ["en"] * 300 + ["es"] * 60 + ["junk"] * 60
    rows = [(i, " ".join(rng.choice(words[kind]) for _ in range(120)), "es" if kind == "es" else "en") for i, kind in enumerate(kinds)]
    labels = [(i, int(kinds[i] != "junk"), 0) for i in [*range(200), *range(300, 306), *range(360, 390)]]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in quality(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert [found[i] for i in range(len(kinds))] == [kind != "junk" for kind in kinds]


def test_secrets_are_found_and_hidden(spark):
    # Made-up credentials in made-up sentences, beside numbers that are none.
    rng = random.Random(2)
    rows, hidden = [], {}
    for i in range(120):
        secret = "".join(rng.choice("0123456789abcdef") for _ in range(32))
        number = "".join(rng.choice("0123456789") for _ in range(16))
        if i % 2:
            rows.append((i, f'some words token = "{secret}" and more', i))
            hidden[i] = secret
        else:
            rows.append((i, f"card {number} was used", i))
    table = spark.createDataFrame([*rows, (500, None, 0), (501, "", 0)], "doc_id long, text string, candidate int")
    assert {r.doc_id for r in secret_report(table).collect() if r.n_secrets} == set(hidden)
    after = {r.doc_id: r for r in redacted(table).collect()}
    assert len(after) == 122 and after[500].text is None and after[4].text == rows[4][1]
    assert all(secret not in after[i].text and after[i].text.startswith("some words token") for i, secret in hidden.items())


def test_secrets_told_by_their_surroundings(spark):
    # Made-up credentials of few characters or with signs, and one whose first place is harmless.
    key = "0f3a9c17e5b2d84610ab"
    texts = {
        'password = "hunter2!x" then hunter2!x again': "password = \"[SECRET]\" then [SECRET] again",
        'password = "Tr0ub4dor&3-horse!"': 'password = "[SECRET]"',
        "open postgres://app:s3cretPw@db/x now": "open postgres://app:[SECRET]@db/x now",
        f'see {key} in the list of all the builds, where token = "{key}"': 'see [SECRET] in the list of all the builds, where token = "[SECRET]"',
        "The password: please ask for it": "The password: please ask for it",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in redacted(table).collect()} == dict(enumerate(texts.values()))


def test_placeholders_are_no_secrets(spark):
    # Made-up placeholders and one made-up key.
    texts = ['api_key = "YOUR_API_KEY_HERE"', 'token = "example-placeholder-1234"', 'password = "change-your-password"', 'api_key = "T7qLw2Zr9Vb4Xk8Mn3Hs"']
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_secrets for r in secret_report(table).collect()} == {0: 0, 1: 0, 2: 0, 3: 1}


def test_mixture_meets_its_targets(spark):
    rows = [(i, "word " * 100, "big" if i % 4 else "small", "en" if i % 3 else "fr") for i in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.6, "fr": 0.4}}
    chosen = [r for r in drawn(table, targets).collect() if r.sampled]
    assert abs(sum(r.source == "big" for r in chosen) / len(chosen) - 0.5) < 0.04
    assert abs(sum(r.lang == "en" for r in chosen) / len(chosen) - 0.6) < 0.04


def test_mixture_is_whole_without_targets_and_steady_beside_odd_rows(spark):
    rows = [(i, "word " * 100, "big" if i % 4 else "small", "en" if i % 3 else "fr") for i in range(3000)]
    odd = [(5000, "odd", None, "en"), (5001, "odd", "big", None), (5002, "odd", "new", "xx")]
    plain, mixture = (spark.createDataFrame(r, "doc_id long, text string, source string, lang string") for r in (rows, rows + odd))
    assert mixed(mixture).count() == len(rows + odd)
    targets = {"source": {"big": 0.6, "small": 0.4}}
    before, after = ({r.doc_id for r in mixed(t, targets).collect()} for t in (plain, mixture))
    assert 1500 < len(before) < 2100 and abs(len(after) - len(before)) < 30


def test_empty_and_odd_tables(spark, docs, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    tokenizer = os.environ["TOKENIZER_DIR"]
    for job in (near_copies, lambda d: sharded(d, 3), lambda d: packed(d, tokenizer), license_notices, lambda d: quality(d, labels), secret_report, redacted, drawn, mixed):
        assert job(nothing).count() == 0
    for job in (lambda d: sharded(d, 3), license_notices, lambda d: quality(d, labels), secret_report, redacted, drawn):
        assert job(docs).count() == docs.count()
    assert mixed(docs).columns == docs.columns == redacted(docs).columns
