"""Licence notices in texts: a classifier for paragraphs, confirmed by comparison with templates.

A sparse logistic regression over words and word pairs tells notices from
other paragraphs. Few terms have a weight, and it follows from these that every
notice holds one of some words. Paragraphs without any of them are passed over
by one pattern, which changes no result; the others are classified by an SQL
expression. How sure it must be is set on paragraphs kept out of the
fit. What passes is compared with the templates of each licence family; where several share as much
of its wording, a multinomial logistic regression chooses. Notices that no
family confirms have the family "unknown".
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xmpforge.llm.common import save_table

# Notices by which works name their licence, and the sentences of short licences in full.
TEMPLATES = {
    "gpl": """This work is licensed under the GNU General Public License, version 3.
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. Released under the GPL version 2. Distributed under the GNU Lesser General Public License.
        Licensed under the LGPL. Licensed under the AGPL version 3. Code under GPLv3. Licence: GPL-3.0. License: GPLv2.
        SPDX-License-Identifier: GPL-3.0-or-later. This program is distributed in the hope that it will
        be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
        PARTICULAR PURPOSE. See the GNU General Public License for more details. You should have received a copy of the
        GNU General Public License along with this program.""",
    "mit": """Released under the MIT License. Licensed under the MIT license. This project is available under the terms of
        the MIT License. License: MIT. Licence: MIT. SPDX-License-Identifier: MIT. Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions. The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
        EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE.""",
    "apache": """Licensed under the Apache License, Version 2.0. License: Apache-2.0. SPDX-License-Identifier: Apache-2.0.
        Dual-licensed under MIT or Apache-2.0. Licensed under the Apache License, Version 2.0 (the
        "License"); you may not use this file except in compliance with the License. Released under the Apache
        License 2.0. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless required
        by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License.""",
    "creative_commons": """Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0. Released under
        CC0 1.0. License: CC BY 4.0. CC-BY-SA 3.0. CC BY-SA 4.0. SPDX-License-Identifier: CC-BY-4.0. This work is licensed under a Creative Commons Attribution 4.0 International License. This work is
        licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License. To view a copy
        of this license, visit http://creativecommons.org/licenses/by/4.0/.""",
    "bsd": """Released under the BSD License. License: BSD. SPDX-License-Identifier: BSD-3-Clause. Licensed under the 3-Clause BSD License. Redistribution and use in source and
        binary forms, with or without modification, are permitted provided that the following conditions are met.
        Use of this source code is governed by a BSD-style license. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must
        reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution. Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software without specific prior
        written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
        IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
        PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
        INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
        SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
        THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
        ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "mpl": """SPDX-License-Identifier: MPL-2.0. License: MPL 2.0. This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. Licensed under the Mozilla
        Public License, Version 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        http://mozilla.org/MPL/2.0/.""",
}
FAMILIES = tuple(TEMPLATES)
UNKNOWN = "unknown"
# Notices of other licences, and sentences that only sound like notices.
OTHER_NOTICES = """All rights reserved. All rights reserved. Copyright (c) 2020 by the authors, all rights reserved. Alle Rechte
    vorbehalten. Tous droits réservés. Todos los derechos reservados. Released under the ISC License. Licensed under the
    Eclipse Public License 2.0. This program and the accompanying materials are made available under the terms of the Eclipse
    Public License. Licensed under the zlib License. Distributed under the Boost Software License. Released under the
    Artistic License. This is free and unencumbered software released into the public domain. This software is proprietary and
    confidential. Unauthorized copying of this file is strictly prohibited. No part of this work may be reproduced
    without the written permission of the publisher. Permission to use, copy, modify, and/or distribute this software for any
    purpose with or without fee is hereby granted. This software is provided 'as-is', without any express or implied warranty.
    Use is subject to the license terms. Licensed under a commercial license. Published under the Open Database License."""
ORDINARY = """She renewed her driving licence last week. The restaurant lost its licence to sell drinks. The licence fee pays for
    the radio. He left his licence at home on the way to work. We bought new software for the office. The software was
    released in May under a new name. They asked for permission to use the hall. All seats are reserved for the guests. All
    people have the same rights. Copyright law is taught in the second year. The rights of workers are under discussion. The
    terms of the contract are fair to all. This work is hard and without end. You may not use the lift in case of fire. The
    public was free to use the source of the river. A version of the story was told to the general. The city granted a
    license to the taxi driver. He is subject to colds in the winter. The conditions in the camp were bad. Copies of the
    book are in the library. The notice on the door was provided by the owner. She works with or without a fee. Nobody is
    liable for the damage to the car. The driver had no license for this kind of software. Update the software and restart the
    phone. Run the program twice and close the window. Open the program to see the files. The software runs on the old machine."""
HASHED_FEATURES = 1 << 14
# Paragraphs with these may be notices, so no fit takes them as examples of other text.
NOTICE_WORDS = r"(?i)licen[sc]e|copyright|rights reserved|\b[al]?gpl\b|redistribut"
# Documents and paragraphs of the corpus that a fit takes as examples of no licence, at most.
OTHER_DOCUMENTS = 500
OTHER_PARAGRAPHS = 6_000
# Share of other paragraphs that may pass the classifier before the comparison, and the wording to share.
FALSE_ALARMS = 0.002
LEAST_SHARED = 0.5
# Probability that a notice needs at least if no template confirms it.
SURE = 0.75
# Weight of the penalty that leaves few terms in the classifier.
SPARSENESS = 3e-4


@dataclass(frozen=True)
class LicenceModel:
    """What tells notices from other paragraphs, and what names their family.

    ``weights`` has the terms that change the log odds ``intercept``, and by how
    much; no paragraph without one of ``needed`` can reach ``threshold``.
    A paragraph is a notice from the probability ``threshold`` on if a
    template confirms it, and from ``sure`` on if none does.
    """

    weights: tuple[tuple[str, float], ...]
    needed: tuple[str, ...]
    intercept: float
    threshold: float
    sure: float
    families: LogisticRegressionModel


def paragraphs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<id>, paragraph_no, paragraph)``: texts cut at line breaks and after sentences; blank parts are left out."""
    return (docs.select(id_column, F.posexplode(F.split(text, r"\n|(?<=[.!?])(?<!\bv\.)\s+")).alias("paragraph_no", "paragraph"))
            .where(F.trim("paragraph") != ""))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _with_features(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashed words and word pairs of ``paragraph``."""
    worded = rows.withColumn("words", _words(F.col("paragraph")))
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(worded)
    terms = pairs.withColumn("terms", F.concat("words", "pairs")).drop("words", "pairs")
    hashed = HashingTF(numFeatures=HASHED_FEATURES, binary=True, inputCol="terms", outputCol="features")
    return hashed.transform(terms).drop("terms")


def _terms(paragraph: Column) -> Column:
    """The words and word pairs of a paragraph, each once."""
    # A one-element array names the words for the lambda that reads them, so they are found once.
    return F.transform(F.array(_words(paragraph)), lambda words: F.array_distinct(F.concat(
        words, F.transform(F.slice(words, 2, F.size(words)), lambda w, i: F.concat_ws(" ", words[i], w)))))[0]


def _notice_probability(paragraph: Column, weights: tuple[tuple[str, float], ...], intercept: float) -> Column:
    """How likely a paragraph is a licence notice."""
    table = F.array(*(F.struct(F.lit(f" {term} ").alias("term"), F.lit(weight).alias("weight")) for term, weight in weights))
    framed = F.concat(F.lit(" "), F.array_join(_words(paragraph), " "), F.lit(" "))
    odds = F.transform(F.array(framed), lambda text: F.aggregate(
        table, F.lit(intercept), lambda total, x: total + F.when(F.contains(text, x.term), x.weight).otherwise(0.0)))[0]
    return 1 / (1 + F.exp(-odds))


def _needed_words(weights: tuple[tuple[str, float], ...], common: dict[str, int], short: float) -> tuple[str, ...]:
    """Words of which every notice has one: all terms without them add less than the log odds ``short`` together.

    Words that are rare in ordinary text (``common`` counts them) come first. Nothing is needed if ``short`` is below 0.
    """
    gains, needed = {term: weight for term, weight in weights if weight > 0}, set()

    def rarest(term: str) -> str:
        return min(term.split(), key=lambda word: common.get(word, 0))

    for term in sorted(gains, key=lambda term: (common.get(rarest(term), 0), term)):
        if short < 0 or sum(gain for other, gain in gains.items() if needed.isdisjoint(other.split())) < short:
            break
        needed.add(rarest(term))
    return tuple(sorted(needed)) if short >= 0 else ()


def _may_hold_notice(text: Column, needed: tuple[str, ...]) -> Column:
    """Whether a text has one of the words, as a word of its own."""
    if not needed:
        return F.lit(True)
    starts = "|".join(f"{letter}(?:{'|'.join(word[1:] for word in words)})" for letter, words in groupby(needed, lambda w: w[0]))
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{starts})(?![\p{{L}}\p{{N}}])")


def _triples(words: Column) -> Column:
    """Word triples, with marks for both ends so that short notices have some too."""
    framed = F.concat(F.array(F.lit("^")), words, F.array(F.lit("$")))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(framed) - 2, F.lit(1))),
                                        lambda i: F.array_join(F.slice(framed, i, 3), " ")))


def template_sentences(spark: SparkSession, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``(family, paragraph)``: the templates, cut as texts are."""
    rows = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(" ".join(text.split())).alias("text"))
                     for family, text in templates.items()))
    return paragraphs(spark.range(1).select(F.inline(rows)), "family").drop("paragraph_no")


def _known_triples(spark: SparkSession) -> dict[str, Column]:
    """The word triples of each family's templates."""
    rows = (template_sentences(spark).groupBy("family")
            .agg(F.array_distinct(F.flatten(F.collect_list(_triples(_words(F.col("paragraph"))))))).collect())
    return {family: F.split(F.lit("|".join(triples)), r"\|") for family, triples in rows}


def train(docs: DataFrame) -> LicenceModel:
    """Fit on template sentences, whole, in parts and between other words, and on paragraphs of ``docs``.

    At most ``OTHER_PARAGRAPHS`` paragraphs of ``OTHER_DOCUMENTS`` documents, those with the least
    hashes, stand for no notice.
    """
    spark = docs.sparkSession
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(OTHER_DOCUMENTS)
    others = (paragraphs(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi"))
              .where(~F.col("paragraph").rlike(NOTICE_WORDS))
              .select("paragraph").orderBy(F.xxhash64("paragraph")).limit(OTHER_PARAGRAPHS)
              .select(F.lit("none").alias("family"), "paragraph"))
    examples = template_sentences(spark, TEMPLATES | {UNKNOWN: OTHER_NOTICES, "none": ORDINARY})
    variants = examples.select("family", F.explode(F.expr("""concat(array_repeat(paragraph, 6),
        transform(sequence(1, 3), k -> concat('note ', k, ': ', paragraph, ' and more')),
        transform(sequence(1, greatest(1, size(split(paragraph, ' ')) - 5), 4),
            k -> array_join(slice(split(paragraph, ' '), k, 10), ' ')))""")).alias("paragraph"))
    others = others.withColumn("kept", F.pmod(F.xxhash64("paragraph", F.lit(5)), F.lit(4)) == 0)
    rows = (others.union(variants.withColumn("kept", F.lit(False))).withColumn("label", (F.col("family") != "none").cast("double"))
            .withColumn("terms", _terms(F.col("paragraph"))).coalesce(2).cache())
    counted = CountVectorizer(inputCol="terms", outputCol="features", minDF=2, binary=True).fit(rows)
    notices = LogisticRegression(maxIter=60, regParam=SPARSENESS, elasticNetParam=1.0, standardization=False).fit(
        counted.transform(rows.where("not kept")))
    weights = tuple((term, float(weight)) for term, weight in zip(counted.vocabulary, notices.coefficients) if weight)
    probability = _notice_probability(F.col("paragraph"), weights, notices.intercept)
    limit, highest = rows.where("kept").agg(F.percentile(probability, F.lit(1 - FALSE_ALARMS)), F.max(probability)).first()
    threshold = max(0.5, limit or 0.0)
    words = {word for term, _ in weights for word in term.split()}
    common = {r.word: r["count"] for r in rows.where("label = 0").select(F.explode("terms").alias("word"))
              .where(F.col("word").isin(*words)).groupBy("word").count().collect()}
    needed = _needed_words(weights, common, math.log(threshold / (1 - threshold)) - notices.intercept)
    families = LogisticRegression(maxIter=15, regParam=1e-3, family="multinomial").fit(
        _with_features(rows.where(F.col("family").isin(*FAMILIES)).select(
            (F.array_position(F.array(*map(F.lit, FAMILIES)), F.col("family")) - 1).cast("double").alias("label"), "paragraph")))
    rows.unpersist()
    return LicenceModel(weights, needed, notices.intercept, threshold, max(SURE, highest or 0.0), families)


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``(doc_id, paragraph_no, family, probability, shared, paragraph)`` for each licence notice.

    ``shared`` is the part of the paragraph's word triples that the family's
    templates have, or those of the closest family where it is "unknown".
    Null and empty texts have no notices; repeated rows give repeated ones.
    """
    known = _known_triples(docs.sparkSession)
    probability = _notice_probability(F.col("paragraph"), model.weights, model.intercept)
    # Numbers alone name no licence.
    # Numbers alone name no licence. The few notices are saved, so that nothing below runs on other paragraphs.
    notices = save_table(
        paragraphs(docs).where(_may_hold_notice(F.col("paragraph"), model.needed)).withColumn("notice", probability)
        .where((F.col("notice") >= model.threshold) & F.col("paragraph").rlike(r"\p{L}")), "notices")
    named = model.families.transform(_with_features(notices)).withColumn("chances", vector_to_array("probability"))
    triples = _triples(_words(F.col("paragraph")))
    closest = F.array_max(F.array(*(
        F.struct((F.size(F.array_intersect(triples, known[family])) / F.size(triples)).alias("shared"),
                 F.col("chances")[i].alias("chance"), F.lit(family).alias("family"))
        for i, family in enumerate(FAMILIES))))
    confirmed = F.col("closest.shared") >= LEAST_SHARED
    return (named.withColumn("closest", closest).where(confirmed | (F.col("notice") >= model.sure))
            .select("doc_id", "paragraph_no", F.when(confirmed, F.col("closest.family")).otherwise(UNKNOWN).alias("family"), F.col("notice").alias("probability"), "closest.shared",
                    "paragraph"))
