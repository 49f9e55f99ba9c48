"""Find licence notices in documents with a trained paragraph classifier.

Every paragraph (line) that may be a notice becomes a sparse vector of its words and word pairs. A
logistic regression, trained on notices of each licence family and on the ordinary paragraphs of the
whole corpus that could be taken for one as the unknown class, tells notices from other text and rates
the families. The threshold for the unknown class is calibrated on the half of them that does not train. A family only counts if the
paragraph also holds enough word pairs of one of its templates.

That last rule also saves most of the work: ``signs`` finds words of which each paragraph with
enough pairs holds at least one, so texts and lines without them are passed over unread.

Notices are often wrapped over several lines. A line in which a notice may begin is therefore also
read together with the words that follow it, up to the next blank line.

Everything here is DataFrame expressions and Spark's own learning library, inside the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epiweave.session import cut_lineage

# Usual notices of each family, lower-cased, as they stand in documents.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2.0",
                   "you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "mit": ["released under the mit license", "this software is licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["licensed under the bsd 3 clause license", "licensed under the bsd license",
            "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "gpl": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 2",
            "you can redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "lgpl": ["licensed under the gnu lesser general public license version 3", "under the terms of the gnu lesser general public license",
             "you can redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation"],
    "agpl": ["licensed under the gnu affero general public license version 3", "under the terms of the gnu affero general public license",
             "you can redistribute it and/or modify it under the terms of the gnu affero general public license as published by the free software foundation"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0", "licensed under the mozilla public license version 2.0"],
    "cc-by": ["licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "licensed under a creative commons attribution-sharealike 4.0 international license"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "cc-by-nd": ["licensed under cc by-nd 4.0", "licensed under a creative commons attribution-noderivatives 4.0 international license"],
    "cc-by-nc-sa": ["licensed under cc by-nc-sa 4.0", "licensed under a creative commons attribution-noncommercial-sharealike 4.0 international license"],
    "cc-by-nc-nd": ["licensed under cc by-nc-nd 4.0", "licensed under a creative commons attribution-noncommercial-noderivatives 4.0 international license"],
    "isc": ["licensed under the isc license",
            "permission to use copy modify and/or distribute this software for any purpose with or without fee is hereby granted"],
    "boost": ["distributed under the boost software license version 1.0", "licensed under the boost software license"],
    "epl": ["made available under the terms of the eclipse public license 2.0", "licensed under the eclipse public license version 2.0"],
    "unlicense": ["this is free and unencumbered software released into the public domain", "released under the unlicense"],
    "public-domain": ["this work is dedicated to the public domain", "released into the public domain under cc0 1.0"],
    "all-rights-reserved": ["all rights reserved", "copyright all rights reserved"],
}
FAMILIES = ["unknown", *TEMPLATES]
LONGEST = max(len(t.split()) for templates in TEMPLATES.values() for t in templates)
UNKNOWN_WEIGHT = 2000.0  # of all ordinary paragraphs in training; a notice weighs 20
PART_LINES = 50_000  # ordinary paragraphs that a training task reads
COMMON = set("a and any as at by in is may of or that the this to under with you".split())


def _words(text: Column) -> Column:
    """Lower-cased words of letters, digits and inner marks such as those of version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.\-/][\p{L}\p{N}]+)*"), F.lit(0))


def _pairs(words: Column) -> Column:
    return F.when(F.size(words) > 1, F.zip_with(F.slice(words, 1, F.size(words) - 1), F.slice(words, 2, F.size(words)),
                                                lambda a, b: F.concat_ws(" ", a, b))).otherwise(F.array().cast("array<string>"))


def _with(rows: DataFrame, name: str, column: Column) -> DataFrame:
    """``rows`` with a column that is computed once per row.

    Spark copies the expression of a usual column into every filter and column that refers to it.
    """
    return rows.select("*", F.explode(F.array(column)).alias(name))


def _template_pairs(template: str) -> list[str]:
    w = template.split()
    return sorted({f"{a} {b}" for a, b in zip(w, w[1:])})


def signs(alike: float) -> list[str]:
    """Words of which every paragraph with a share ``alike`` of any template's word pairs holds at least one.

    These are the longest words of each template, as many as it takes.
    """
    found: set[str] = set()
    for template in (t for templates in TEMPLATES.values() for t in templates):
        pairs = _template_pairs(template)
        rest = sorted(set(template.split()), key=lambda w: (w not in found, w in COMMON, -len(w), w))
        while sum(not found & set(p.split()) for p in pairs) >= alike * len(pairs):
            found.add(rest.pop(0))
    return sorted(w for w in found if not any(v != w and v in w for v in found))


def _may_hold(text: Column, alike: float) -> Column:
    """Whether a text has any of the signs. The one-element array makes Spark lower the text once, not once per sign."""
    return F.coalesce(F.exists(F.array(F.lower(text)), lambda low: reduce(Column.__or__, [low.contains(w) for w in signs(alike)])), F.lit(False))


def _vectors(paragraphs: DataFrame, features: int) -> DataFrame:
    terms = paragraphs.withColumn("terms", F.concat("words", _pairs(F.col("words"))))
    return HashingTF(numFeatures=features, binary=True, inputCol="terms", outputCol="features").transform(terms).drop("terms")


def paragraphs(documents: DataFrame, alike: float | None = None) -> DataFrame:
    """(doc_id, paragraph, words): every line with a word, numbered from 0.

    With ``alike``, lines that cannot hold such a share of a template are left out.
    """
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
    if alike is not None:
        lines = lines.where(_may_hold(F.col("line"), alike))
    return _with(lines, "words", _words(F.col("line"))).where(F.size("words") > 0).select("doc_id", "paragraph", "words")


def wrapped(documents: DataFrame) -> DataFrame:
    """(doc_id, paragraph, line, rest, words): lines in which a notice may begin, with as many words
    of the next lines as the longest template has."""
    pairs = {p for templates in TEMPLATES.values() for t in templates for p in _template_pairs(t)}
    uncommon = F.array(*[F.lit(p) for p in sorted(pairs) if not set(p.split()) <= COMMON])
    lines = _with(documents, "lines", F.transform(F.split("text", "\n"), _words))
    starts = lines.select("doc_id", "lines", F.posexplode("lines").alias("paragraph", "line")).where(F.size("line") > 0)
    following = F.slice("lines", F.col("paragraph") + 2, LONGEST)
    begins = F.arrays_overlap(_pairs(F.concat("line", F.slice(F.flatten(F.slice("lines", F.col("paragraph") + 2, 1)), 1, 1))), uncommon)
    blank = F.array_position(F.transform(following, F.size), 0)
    starts = _with(starts.where(begins), "next", F.when(blank > 0, F.slice(following, 1, (blank - 1).cast("int"))).otherwise(following))
    starts = _with(starts.where(F.size("next") > 0), "rest", F.slice(F.flatten("next"), 1, LONGEST))
    return _with(starts, "words", F.concat("line", "rest")).select("doc_id", "paragraph", "line", "rest", "words")


def likeness(words: Column) -> Column:
    """For each family, the largest share of a template's word pairs that a paragraph holds."""
    def shares(found: Column) -> Column:
        def share(template: str) -> Column:
            pairs = _template_pairs(template)
            return F.size(F.array_intersect(found, F.array(*map(F.lit, pairs)))) / len(pairs)

        return F.array(F.lit(0.0), *[F.greatest(*map(share, t), F.lit(0.0)) for t in TEMPLATES.values()])

    return F.element_at(F.transform(F.array(_pairs(words)), shares), 1)


def _probabilities(model: LogisticRegressionModel, vectors: DataFrame) -> DataFrame:
    """The probability of each class as ``p``, and that of being a notice as ``probability``."""
    kept = [c for c in vectors.columns if c != "features"]
    scored = _with(model.transform(vectors).select(*kept, F.col("probability").alias("vector")), "p", vector_to_array("vector"))
    return scored.select(*kept, "p", (1 - F.element_at("p", 1)).alias("probability"))


def train(documents: DataFrame, alike: float = 0.6, features: int = 1 << 14, false_share: float = 0.001) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that at most ``false_share`` of the ordinary paragraphs it judges exceed.

    Ordinary paragraphs are all those of ``documents`` that hold a sign, but less than a third of any
    template. No other ordinary ones are ever judged. By a hash, half of them train and the others calibrate.
    Together they weigh no more than ``UNKNOWN_WEIGHT``, so that a large corpus does not outweigh the notices.
    """
    spark = documents.sparkSession
    lines = paragraphs(documents.where(_may_hold(F.col("text"), alike)), alike).where(F.array_max(likeness(F.col("words"))) < 1 / 3)
    lines = cut_lineage(lines.select("words", F.pmod(F.xxhash64("words"), F.lit(2)).alias("half")))
    n = lines.where("half = 0").count()
    examples = [(float(i), p + t + s) for i, templates in enumerate(TEMPLATES.values(), 1) for t in templates
                for p in ("", "this document is ", "copyright 2020 example ") for s in ("", " see the file for details", " provided that the above copyright notice appears in all copies")]
    notices = spark.createDataFrame(examples, "label double, line string").select("label", _words(F.col("line")).alias("words"), F.lit(20.0).alias("weight"))
    unknown = lines.where("half = 0").select(F.lit(0.0).alias("label"), "words", F.lit(min(1.0, UNKNOWN_WEIGHT / max(1, n))).alias("weight"))
    rows = _vectors(notices.unionByName(unknown), features).select("label", "weight", "features").coalesce(1 + n // PART_LINES).cache()
    model = LogisticRegression(weightCol="weight", maxIter=40, regParam=1e-3, family="multinomial").fit(rows)
    rows.unpersist()
    level = _probabilities(model, _vectors(lines.where("half = 1").select("words"), features)).agg(
        F.percentile_approx("probability", 1 - false_share, 10_000)).first()[0]
    return model, min(0.9, max(0.5, level or 0.5))


def find_notices(documents: DataFrame, alike: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, family, probability, likeness) of every licence notice in ``documents``.

    A document has a row for each of its notices and none without notices. Null and empty texts
    have no paragraphs. Repeated rows have their notices repeated. Of the
    families that a notice fits, it has the likeliest; ``probability`` is that of being a notice at all.
    """
    documents = documents.select("doc_id", "text")
    model, level = train(documents, alike)
    documents = documents.where(_may_hold(F.col("text"), alike))

    def notices(lines: DataFrame) -> DataFrame:
        found = _probabilities(model, _vectors(lines, model.numFeatures)).where(F.col("probability") >= level)
        found = _with(found, "shares", likeness(F.col("words")))
        confirmed = F.zip_with("p", "shares", lambda p, share: F.when(share >= alike, p).otherwise(F.lit(-1.0)))
        best = _with(found, "confirmed", confirmed).where(F.array_max("confirmed") >= 0)
        best = _with(best, "place", F.array_position("confirmed", F.array_max("confirmed")).cast("int"))
        return best.withColumn("likeness", F.element_at("shares", F.col("place"))).withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("place")))

    # A wrapped notice counts at the last line from which enough of it is left, unless that line is enough by itself.
    several = notices(wrapped(documents))
    for part in ("line", "rest"):
        several = several.where(F.element_at(likeness(F.col(part)), F.col("place")) < alike)
    columns = ["doc_id", "paragraph", "family", "probability", "likeness"]
    return notices(paragraphs(documents, alike)).select(columns).unionByName(several.select(columns))
