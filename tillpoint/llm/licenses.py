"""Licences of files: from their own notices, else from the nearest directory above.

Sentences and paragraphs that speak of a licence are compared with the standard
notices, file headers, titles and texts by the cosine of sparse TF-IDF vectors;
how rare a word is comes from all such passages in all texts. A file named like a licence file speaks for its
directory and everything below, where no nearer one does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen, temporary_table

# The conditions of the BSD licences, the third of which only the longer one has.
BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the University nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_END = """THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY
WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:"""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
# Identifiers that a file may state after "SPDX-License-Identifier:", by licence.
IDENTIFIERS = {
    "AGPL-3.0": ["AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later"],
    "Apache-2.0": ["Apache-2.0"],
    "BSD-2-Clause": ["BSD-2-Clause"],
    "BSD-3-Clause": ["BSD-3-Clause"],
    "GPL-2.0": ["GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later"],
    "GPL-3.0": ["GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL-3.0": ["LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later"],
    "MIT": ["MIT"],
    "MPL-2.0": ["MPL-2.0"],
    "Unlicense": ["Unlicense"],
}
# (licence, notice)
TEMPLATES = [
    ("AGPL-3.0", "licensed under the GNU Affero General Public License version 3"),
    ("Apache-2.0", "licensed under the Apache License Version 2.0"),
    ("BSD-2-Clause", "redistribution and use under the terms of the 2-clause BSD License"),
    ("BSD-3-Clause", "redistribution and use under the terms of the 3-clause BSD License"),
    ("CC-BY-4.0", "licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "licensed under CC BY-SA 4.0"),
    ("GPL-2.0", "licensed under the GNU General Public License version 2"),
    ("GPL-3.0", "this work is licensed under the GNU General Public License version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License version 3"),
    ("MIT", "released under the MIT License"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License version 2.0"),
    ("Unlicense", "free and unencumbered software released into the public domain under the Unlicense"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", 3)),
    ("GPL-2.0", GNU_HEADER.format("General Public License", 2)),
    ("GPL-3.0", GNU_HEADER.format("General Public License", 3)),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", 3)),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("GPL-1.0", "GNU GENERAL PUBLIC LICENSE Version 1, February 1989"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", MPL_HEADER),
    ("MIT", MIT_GRANT),
    ("BSD-2-Clause", f"{BSD_START} {BSD_END}"),
    ("BSD-3-Clause", f"{BSD_START} {BSD_NAMES} {BSD_END}"),
    *[(name, f"SPDX-License-Identifier: {i}") for name, ids in IDENTIFIERS.items() for i in ids],
]
NOTICE = "(?i)licen[cs]e|public domain|CC BY|redistribution\\s+and\\s+use\\s+in\\s+source"
# Signs that begin a line of a comment, and blanks around them.
COMMENT_MARK = "(?m)^[ \\t]*(?://+|#+|/?\\*+/?|--+|;+|%+)?[ \\t\\r]*"
# The BSD conditions run over several paragraphs and differ in one, so they are compared as a whole.
CONDITIONS = "(?is)redistribution\\s+and\\s+use\\s+in\\s+source\\s+and\\s+binary.*?possibility\\s+of\\s+such\\s+damage"
SENTENCE_END = "\\n|(?<=[.!?])\\s+"
LICENSE_FILE = "(?i)^(un)?licen[cs]e|^copying|^notice"
LEAST_COSINE = 0.7


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9.-]+|[.-]+(?= |$)"), "")


def matched_notices(notices: DataFrame) -> DataFrame:
    """(id, license, cosine) of the distinct ``notice`` texts that match a template.

    ``id`` stands for the text, so that words don't carry it along. ``uses``
    says how often each occurs. Of equally near templates the first
    by name counts.
    """
    spark = notices.sparkSession
    rows = [(n, name, text) for n, (name, text) in enumerate(TEMPLATES)]
    templates = spark.createDataFrame(rows, "template int, license string, notice string")
    terms = notices.select("id", "uses", F.explode(_terms(F.col("notice"))).alias("term"))
    counts = terms.groupBy("id", "term").agg(F.count("*").alias("tf"), F.first("uses").alias("uses"))
    # Template words are few, so this table is too.
    words = templates.select("template", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("template", "term").agg(F.count("*").alias("tf"))
    total = notices.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    rarity = F.log((total + 1) / (F.coalesce("df", F.lit(0)) + 0.5)) + 0.1
    df = counts.groupBy("term").agg(F.sum("uses").alias("df"))
    weighted = counts.join(df, "term").withColumn("w", F.col("tf") * rarity)
    own = words.join(df, "term", "left").withColumn("w", F.col("tf") * rarity)
    norms = weighted.groupBy("id").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    own_norms = own.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("own_norm"))
    dots = (
        weighted.select("id", "term", "w")
        .join(own.select("template", "term", F.col("w").alias("own_w")), "term")
        .groupBy("id", "template")
        .agg(F.sum(F.col("w") * F.col("own_w")).alias("dot"))
    )
    cosine = F.col("dot") / (F.col("norm") * F.col("own_norm"))
    near = dots.join(norms, "id").join(own_norms, "template").join(templates.drop("notice"), "template").withColumn("cosine", cosine).where(cosine >= LEAST_COSINE)
    best = near.groupBy("id").agg(F.min(F.struct(-F.col("cosine"), "license")).alias("best"))
    return best.select("id", F.col("best.license").alias("license"), (-F.col("best.col1")).alias("cosine"))


def passages(text: Column) -> Column:
    """Sentences, paragraphs without comment marks and licence conditions that speak of a licence."""
    plain = F.regexp_replace(text, COMMENT_MARK, "")
    found = F.concat(F.split(text, SENTENCE_END), F.split(plain, "\\n\\s*\\n"), F.regexp_extract_all(plain, F.lit(CONDITIONS), F.lit(0)))
    return F.array_distinct(F.filter(found, lambda s: s.rlike(NOTICE)))


def scan(files: DataFrame) -> DataFrame:
    """Add ``license``, ``cosine``, ``origin`` and ``license_dir`` to (path, text) files.

    ``origin`` is ``notice`` for a file with a notice of its own, ``inherited``
    where the nearest licence file above it decides, else null. Of several
    notices the one nearest to a template counts, then the first by name. Texts
    may be null; ``path`` identifies a file and uses ``/``. Other columns stay,
    except that earlier ones with these four names are replaced.
    """
    found = files.where(F.col("text").rlike(NOTICE)).select("path", F.explode(passages(F.col("text"))).alias("notice"))
    with temporary_table(found.withColumn("id", F.unhex(F.md5("notice")))) as notices:
        matched = matched_notices(notices.groupBy("id").agg(F.first("notice").alias("notice"), F.count("*").alias("uses")))
        best = notices.join(matched, "id").groupBy("path").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best"))
        own = frozen(best.select("path", F.col("best.license").alias("own"), (-F.col("best.far")).alias("own_cosine")))

    directory, name = F.regexp_extract("path", "^(.*)/", 1), F.regexp_extract("path", "([^/]*)$", 1)
    granted = (
        own.where(name.rlike(LICENSE_FILE))
        .groupBy(directory.alias("above"))
        .agg(F.min(F.struct((-F.col("own_cosine")).alias("far"), "own")).alias("grant"))
    )
    placed = files.withColumn("_dir", directory)
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    nearest = (
        placed.select("_dir").distinct().select("_dir", F.inline(above)).join(granted, "above")
        .groupBy("_dir").agg(F.max(F.struct("depth", "above", "grant")).alias("_from"))
    )  # one row per directory, however many files it has
    inherited = F.col("_own").isNull() & F.col("_from").isNotNull()
    return (
        placed.drop("text").join(own.toDF("path", "_own", "_own_cosine"), "path", "left").join(nearest, "_dir", "left")
        .withColumns(
            {
                "license": F.coalesce("_own", "_from.grant.own"),
                "cosine": F.coalesce(F.col("_own_cosine"), -F.col("_from.grant.far")),
                "origin": F.when(F.col("_own").isNotNull(), "notice").when(inherited, "inherited"),
                "license_dir": F.when(inherited, F.col("_from.above")),
            }
        )
        .drop("_dir", "_own", "_own_cosine", "_from")
    )
