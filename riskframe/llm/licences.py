"""Licence notices in documents: a trained paragraph classifier, confirmed against the notices themselves.

Everything runs in the JVM. Every paragraph becomes sparse counts of the words
and word pairs that known notices use, and a multinomial logistic regression
gives each licence family's probability. A family is named if its probability
reaches a threshold, set on notices that the regression has not seen, and the
paragraph contains enough of one of its notices. Other notices are `unknown`.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual notices of each licence family, by SPDX name.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Distributed under GPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ],
}
NONE, UNKNOWN = "none", "unknown"
#: Any of these words stands for the others in a notice.
OPENINGS = ["licensed", "released", "distributed"]
#: Notices kept from the fit, of the families and of other licences, on which the threshold of `unknown` is set.
HELD_OUT = [
    ("Apache-2.0", "Distributed under the Apache License 2.0; see the file LICENSE."),
    ("BSD-3-Clause", "This library is available under the BSD 3-Clause License."),
    ("CC-BY-4.0", "The text is available under CC BY 4.0."),
    ("CC-BY-NC-4.0", "The images are shared under a Creative Commons Attribution-NonCommercial 4.0 licence."),
    ("CC-BY-SA-4.0", "Content is available under the Creative Commons Attribution-ShareAlike 4.0 License."),
    ("GPL-3.0", "This package is distributed under the GNU General Public License version 3."),
    ("MIT", "Distributed under the MIT license; see the file LICENSE."),
    ("MPL-2.0", "This file is covered by the Mozilla Public License 2.0."),
    (UNKNOWN, "Licensed under the Eclipse Public License, version 2.0."),
    (UNKNOWN, "Released under the Artistic License 2.0."),
    (UNKNOWN, "Distributed under the Boost Software License, Version 1.0."),
    (UNKNOWN, "This project is released under the zlib license."),
    (UNKNOWN, "Licensed under the European Union Public Licence."),
    (UNKNOWN, "This work is licensed under the Open Software License, version 3."),
    (UNKNOWN, "This software is proprietary; use is subject to the terms of a separate license."),
]
#: Paragraphs that may be notices are no examples of ordinary text. They are classified like all others.
NOTICE_WORDS = r"(?i)licen[cs]|permission|permitted|redistribut|copyright|\bCC[ -]BY|\bA?GPL|\b(released|distributed|available) under\b"
#: Documents (those with the smallest hashes of their id) whose paragraphs are examples of ordinary text.
ORDINARY_DOCUMENTS = 100


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def grams(of_words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    pairs = F.zip_with(of_words, F.slice(of_words, 2, F.greatest(F.size(of_words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(of_words, F.slice(pairs, 1, F.greatest(F.size(of_words) - 1, F.lit(0))))


def paragraphs(docs: DataFrame) -> DataFrame:
    """(id, paragraph from 0, text) of every line of the texts (id, text)."""
    return docs.select("id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def _notices(spark) -> DataFrame:
    rows = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    found = spark.createDataFrame(rows, "family string, text string").select(
        "family", words(F.col("text")).alias("words"), F.explode(F.array(*map(F.lit, OPENINGS))).alias("opening"))
    return found.select("family", F.transform("words", lambda w: F.when(w.isin(OPENINGS), F.col("opening")).otherwise(w)).alias("words")).distinct()


class LicenceClassifier:
    """The vocabulary of the notices and the regression over it."""

    def __init__(self, docs: DataFrame):
        """Fit on the notices, each also without any one of its words, against ordinary paragraphs of `docs` (id, text)."""
        spark = docs.sparkSession
        self.notices = _notices(spark)
        vocabulary = self.notices.select(F.explode(grams(F.col("words"))).alias("gram")).distinct().orderBy("gram")
        self.vectorizer = CountVectorizerModel.from_vocabulary([r.gram for r in vocabulary.collect()], "grams", "features")
        self.vectorizer.setBinary(True)
        cut = F.explode(F.concat(F.array(F.col("words")), F.transform(
            F.sequence(F.lit(1), F.size("words")), lambda i: F.filter("words", lambda w, at: at != i - 1))))
        # Without one word, a notice can be that of another family.
        whole = self.notices.select(F.col("family").alias("owner"), F.col("words").alias("notice"))
        known = self.notices.select("family", cut.alias("words")).join(
            F.broadcast(whole), (F.col("words") == F.col("notice")) & (F.col("family") != F.col("owner")), "left_anti")
        ordinary = (paragraphs(docs.orderBy(F.xxhash64("id"), "id").limit(ORDINARY_DOCUMENTS))
                    .filter(~F.col("text").rlike(NOTICE_WORDS)).select(F.lit(NONE).alias("family"), words(F.col("text")).alias("words")))
        blank = spark.createDataFrame([(NONE, [w]) for w in ("the", "of", "this", "and", "to", "version", "work", "")], "family string, words array<string>")
        self.families = [NONE, *sorted(NOTICES)]
        label = F.array_position(F.array(*map(F.lit, self.families)), F.col("family")).cast("double") - 1
        examples = known.union(ordinary).union(blank).select(label.alias("label"), grams(F.col("words")).alias("grams"))
        regression = LogisticRegression(regParam=1e-3, maxIter=50, family="multinomial", probabilityCol="probability")
        examples = self.vectorizer.transform(examples).select("label", "features").cache()
        self.model: LogisticRegressionModel = regression.fit(examples)
        examples.unpersist()
        self.least_probability = self._threshold(spark)

    def _threshold(self, spark) -> float:
        """The probability that best parts held-out notices given their right family from those of other licences."""
        held_out = spark.createDataFrame(HELD_OUT, "truth string, text string").withColumn("words", words(F.col("text")))
        scored = self._scored(held_out).select("truth", "family", "probability").collect()
        right = [r.probability for r in scored if r.family == r.truth]
        other = [r.probability for r in scored if r.truth == UNKNOWN and r.family != NONE]
        values = sorted({0.0, 1.0, *right, *other})
        middles = [(a + b) / 2 for a, b in zip(values, values[1:], strict=False)]
        return max(middles, key=lambda t: sum(p >= t for p in right) + sum(p < t for p in other))

    def _scored(self, lines: DataFrame) -> DataFrame:
        """Add the likeliest family (or `none`) and its probability to rows with words."""
        scored = self.model.transform(self.vectorizer.transform(lines.withColumn("grams", grams(F.col("words")))))
        return (scored.withColumn("family", F.array(*map(F.lit, self.families))[F.col("prediction").cast("int")])
                .withColumn("probability", F.array_max(vector_to_array("probability"))))

    def classify(self, lines: DataFrame, least_similarity: float) -> DataFrame:
        """Add licence, probability and similarity to (id, paragraph, text); ordinary paragraphs go."""
        scored = (self._scored(lines.withColumn("words", words(F.col("text")))).filter("prediction > 0")
                  .select("id", "paragraph", "grams", "family", "probability"))
        notices = self.notices.groupBy("family").agg(F.collect_list(F.array_distinct(grams(F.col("words")))).alias("notices"))
        similarity = F.array_max(F.transform("notices", lambda n: F.size(F.array_intersect(n, "grams")) / F.size(n)))
        sure = (F.col("similarity") >= least_similarity) & (F.col("probability") >= self.least_probability)
        return scored.join(F.broadcast(notices), "family").withColumn("similarity", similarity).select(
            "id", "paragraph", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("licence"), "probability", "similarity")


def find_licences(docs: DataFrame, least_similarity: float = 0.6, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for every paragraph (line) that holds a licence notice.

    Returns the id, paragraph (from 0), licence (a family of `NOTICES`, or
    `unknown` if the likeliest one is not sure enough or the paragraph holds less
    than `least_similarity` of each of its notices), probability of the family
    and similarity (the largest share of a notice's distinct words and word
    pairs that the paragraph holds). Null and empty texts hold none; repeated
    rows give repeated results.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    return LicenceClassifier(texts).classify(paragraphs(texts), least_similarity).withColumnRenamed("id", id_column)
