"""License phrases against a word-by-word search, and the rules on made-up notices."""

import re

import pytest

from payledger.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(text):
    words = WORD.findall((text or "").translate(LOWER))
    found = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases(spark, data_root):
    texts = [
        None, "", "MIT-License", "mit licenses", "The MIT\nlicense. mit license", "GNU general public license apache license",
        "general public", "license", "MİT license", "É mit license é", "pad " * 30_000 + "apache license", "mit license " * 3000,
    ]
    docs = spark.createDataFrame([(i % 10, t, "x") for i, t in enumerate(texts)] + [(None, "mit license", "y")], "doc_id long, text string, body string")
    texts.append("mit license")
    real = [r.text for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()]
    more = spark.createDataFrame([(100 + i, t, "") for i, t in enumerate(real)], docs.schema)
    got = licenses.scan(docs.union(more)).collect()
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels")
    assert sorted(str(tuple(r[c] for c in columns)) for r in got) == sorted(str(plain(t)) for t in texts + real)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and (r.score > 0) == (r.labels != "") for r in got)


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under the Apache License, Version 2.0.", "apache,apache-2.0"),
        ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0"),
        ("GNU Lesser General Public License v2.1 and the zlib license", "gpl,lgpl-2.1,zlib"),
        ("Creative Commons Attribution-ShareAlike 4.0 license", "cc-by-sa-4.0"),
        ("BSD 3-Clause License, copyright nobody", "bsd-3-clause"),
        ("Licensed under CC BY-NC 4.0.", "cc-by-nc-4.0"),
        ("Photo: CC BY-SA 3.0; text under CC BY.", "cc-by,cc-by-sa-3.0"),
        ("https://creativecommons.org/licenses/by-nc-nd/2.5/", "cc-by-nc-nd-2.5"),
        ("Redistribution and use in source and\nbinary forms, with or without modification", "bsd"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice", "isc"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
        ("This text was dedicated to the public domain", "public-domain"),
        ("placed in the public domain", "public-domain"),
        ("released into the public domain", "public-domain"),
        ("We open the domain for general use mit dem apache", ""),
    ],
)
def test_rules(spark, text, labels):
    """Notices made up for this test."""
    assert licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().labels == labels


def phrases(pattern):
    """All texts that a rule's pattern matches."""
    if group := re.search(r"\((?:\?:|\?<=)([^()]*)\)(\??)", pattern):
        parts = group[1].split("|") + [""] * bool(group[2])
    elif group := re.search(r"\[(\w+)\](\??)", pattern) or re.search(r"(\w| )\?", pattern):
        parts = [*group[1]] + [""] * group[0].endswith("?")
    else:
        return {pattern}
    return {x for part in parts for x in phrases(pattern[: group.start()] + part + pattern[group.end() :])}


def test_every_rule_finds_its_own_phrase(spark):
    """Each text, made up from a rule, holds one phrase and nothing else."""
    texts = {}
    for _, label, keyword, pattern, _ in licenses.rules():
        for text in phrases(pattern.removeprefix("(?<= )").removesuffix("(?= )")):
            assert keyword in text.split(), (keyword, text)
            texts.setdefault(text, set()).add(label)
    docs = spark.createDataFrame([(i, t.replace(" ", "\n")) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) for r in licenses.scan(docs).collect()}
    missed = [(t, labels, found[i]) for i, (t, labels) in enumerate(texts.items()) if not any(x.startswith(y) for x in found[i] for y in labels)]
    assert not missed, missed[:20]


def test_rules_and_empty_table(spark):
    assert len(licenses.rules()) > 150
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_places_of_finds(spark):
    docs = spark.createDataFrame([(1, "a b. Mozilla Public License 2.0! x; mozilla public license")], "doc_id long, text string")
    got = sorted((r.label, r.first, r.end) for r in licenses.find_licenses(docs).collect())
    assert got == [("mpl", 8, 11), ("mpl-2.0", 2, 7)]


def test_quoted_names_get_labels(spark):
    texts = ["Under the “MIT License”.", "See “Apache License, Version 2.0” here", "It is „GPLv3‘ now", "“Hello” she said"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels.split(",")[0].split("-")[0] for r in rows] == ["mit", "apache", "gpl", ""]
    assert [r.n_base for r in rows[2:]] == [0, 0]
