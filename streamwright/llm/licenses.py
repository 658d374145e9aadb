"""Finding known licences by canonical digests.

A text is reduced to a canonical form (case, punctuation, list marks, title and copyright lines and
equivalent spellings do not count), and its digest is looked up among the digests of known licence texts.
"""

from __future__ import annotations

from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "organisation": "organization",
    "acknowledgement": "acknowledgment", "sub licensable": "sublicensable", "non commercial": "noncommercial",
    "centre": "center", "favour": "favor", "merchantibility": "merchantability", "cc by nc": "creative commons attribution noncommercial",
    "cc by sa": "creative commons attribution sharealike", "cc by": "creative commons attribution",
}

#: Short statements by which texts name their licence (SPDX identifier, text).
STATEMENTS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
]

#: Short whole licences; longer ones lie in the folder license_texts, named by their identifiers.
FULL_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE."""),
]


#: Patterns know all letters, and what leads up to a word stays within its line, so a long text takes time in proportion.
#: A first line that only names the licence, with text after it.
_TITLE = r"(?U)\A\W*+(?:[^\n]{0,60}\W)?licen[sc]e(?:[ \t]*\([^)\n]*\))?[^\w\n]*\n(?=\W*\w)"
#: Copyright lines: with a year, with a sign, or at the head of a paragraph; and the reservation of rights between them and a text.
_COPYRIGHT = (r"(?mU)(?:^[^\w\n]*(?:copyright|©|\(c\))(?=.*\d{4})|^[^\w\n]*(?:copyright[^\w\n]*\(c\)|copyright[^\w\n]*©|©)"
              r"|(?:\A\W*+|(?<=\n\n)[^\w\n]*)copyright\b(?!\W+(?:holder|owner|notice|licen|law))).*$"
              r"(?:\s*^[^\w\n]*all rights reserved[^\w\n]*$(?=\W*\w))?")
#: Numbers and bullets at the start of a line.
_MARKS = r"(?m)^[ \t]*(?:\d{1,2}[.)]|[*-])[ \t]+"


def canonical(text: Column) -> Column:
    """Lower case, without title, copyright lines and list marks, words apart by single spaces, equivalent words spelt alike."""
    lines = reduce(lambda t, pattern: F.regexp_replace(t, pattern, " "), [_TITLE, _COPYRIGHT, _MARKS], F.lower(text))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(lines, r"(?U)[^\w]+", " ")), F.lit(" "))
    spelt = reduce(lambda t, pair: F.replace(t, F.lit(f" {pair[0]} "), F.lit(f" {pair[1]} ")),
                   EQUIVALENT_SPELLINGS.items(), words)
    return F.trim(spelt)


def full_texts() -> list[tuple[str, str]]:
    """Whole licences, also without what follows the end of their terms."""
    found = FULL_TEXTS + [(f.name.removesuffix(".txt"), f.read_text("utf-8"))
                          for f in files("streamwright.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")]
    end = "END OF TERMS AND CONDITIONS"
    return found + [(name, text[:text.index(end)] + rest) for name, text in found if end in text for rest in ("", end)]


def known_digests(spark: SparkSession, known: DataFrame | list[tuple[str, str]] | None = None) -> DataFrame:
    """``digest`` and ``license`` of known licence texts and statements.

    ``known`` is a table of ``license`` and ``text``, or such pairs, to look for instead of the texts that come with the library.
    """
    rows = known if isinstance(known, DataFrame) else spark.createDataFrame(known or STATEMENTS + full_texts(), "license string, text string")
    return rows.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences that documents carry: ``doc_id``, ``license``, ``whole_text`` and ``statements``.

    Looks up the digest of each whole ``text`` and of each of its lines and sentences. ``whole_text`` tells
    whether a document is nothing but the licence, ``statements`` counts the lines or sentences that name
    it. ``known`` is a small table of ``digest`` and ``license``. Null and empty texts match nothing; rows that
    share a ``doc_id`` are reported together, and rows without one as null.
    """
    units = docs.where("text is not null").select("doc_id", F.explode(F.concat(
        F.array(F.struct(F.lit(True).alias("whole"), F.col("text").alias("t"))),
        F.transform(F.split("text", r"(?<=[.!?;])\s+|\n+"), lambda t: F.struct(F.lit(False).alias("whole"), t.alias("t"))))).alias("u"))
    found = (units.select("doc_id", "u.whole", F.sha2(canonical(F.col("u.t")), 256).alias("digest"))
             .join(known, "digest"))
    return found.groupBy("doc_id", "license").agg(
        F.max("whole").alias("whole_text"), F.sum(F.when(F.col("whole"), 0).otherwise(1)).alias("statements"))
