"""Licence notices of related families, and the signs that let other texts be passed over."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from epiweave.llm import licences

# Ordinary words made up for the test; the notices are the usual ones.
WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "eno", "ir", "os", "ut", "ery")]
GNU = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU {} License as published by\n"
       "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.")
NOTICES = [
    ("gpl", GNU.format("General Public")), ("lgpl", GNU.format("Lesser General Public")), ("agpl", GNU.format("Affero General Public")),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the\n"
            "above copyright notice and this permission notice appear in all copies."),
    ("boost", "Distributed under the Boost Software License, Version 1.0."),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("cc-by-nc-sa", "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("cc-by-sa", "Text is licensed under CC BY-SA 4.0."), ("cc-by", "Text is licensed under CC BY 4.0."),
    (None, "You need a driving license to enter the public domain of all rights, provided that it is permitted."),
]


def test_related_families_are_told_apart(spark):
    ordinary = [(i, " ".join(random.Random(i).choices(WORDS, k=12)) + ".") for i in range(200)]
    rows = ordinary + [(1000 + i, f"some words\n\n{text}") for i, (_, text) in enumerate(NOTICES)] + [(1000, f"x\n\n{NOTICES[0][1]}")]
    found = licences.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(1000 + i, family) for i, (family, _) in enumerate(NOTICES) if family]
    assert sorted((r.doc_id, r.family) for r in found) == sorted([*want, (1000, "gpl")])  # a repeated row repeats its notice


@pytest.mark.parametrize("alike", [1 / 3, 0.6, 0.9])
def test_no_paragraph_without_signs_holds_enough_of_a_template(alike):
    signs = licences.signs(alike)
    for template in (t for templates in licences.TEMPLATES.values() for t in templates):
        w = template.split()
        pairs = set(zip(w, w[1:]))
        silent = [p for p in pairs if not any(sign in word for sign in signs for word in p)]
        assert len(silent) < alike * len(pairs)


def test_an_empty_table_has_no_notices(spark):
    assert licences.find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ordinary_paragraphs_of_every_document_train_the_classifier(spark):
    ids = [r.doc_id for r in spark.range(1500).withColumnRenamed("id", "doc_id").orderBy(F.xxhash64("doc_id")).collect()]
    lines = [f"the driving license of the public office was released again {i}" for i in range(400)]
    texts = [(i, "\n".join(lines) if i == ids[-1] else "plain words only") for i in ids]  # one document holds all that could mislead
    model, _ = licences.train(spark.createDataFrame(texts, "doc_id long, text string"))
    words = spark.createDataFrame([(lines[0].split()[:-1],)], "words array<string>")
    assert licences._probabilities(model, licences._vectors(words, model.numFeatures)).first().probability < 0.2
