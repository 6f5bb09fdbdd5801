"""Known licence texts and notices in documents.

Notices are lines, found by the digest of their canonical form. Licence texts are
found anywhere in a document, whatever its line breaks, title and copyright lines.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole licence texts, each in a file named by its SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")

#: Notices that stand for a licence, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]

#: Spellings that licence texts use for one another.
SPELLINGS = {"and/or": "and", "licence": "license", "licenced": "licensed", "sub-license": "sublicense", "non-infringement": "noninfringement", "http://": "https://", "v2.0": "version 2.0", "v3": "version 3", "creative commons attribution": "cc by"}


#: Words that every licence text has one of.
MARKS = "licen[sc]e|permission|redistribution"
#: Parts of a licence text that differ from project to project, and what stands for them.
SLOTS = [
    ("creative commons attribution", "cc by"),
    ("(?<= )[0-9a-c] (?=redistributions |neither the name )", ""),
    ("neither the names? of .{1,120}? nor the names of (its|their|any) ", "neither the name of the holder nor the names of its "),
    ("software is provided by .{1,120}? as is ", "software is provided as is "),
    ("in no event shall .{1,120}? be liable ", "in no event shall the holder be liable "),
]
#: The words of titles, which may precede a licence text in any number.
TITLE = "^ (?:(?:the|mit|isc|[0-9]?bsd|apache|gnu|general|lesser|library|public|free|documentation|mozilla|eclipse|artistic|boost|software|zlib|zero|clause|new|revised|simplified|modified|expat|unlicense|creative|commons|cc0?|by|sa|legal|code|universal|attribution|sharealike|international|license|version|v|january|february|june|august|november|th|https|www|org|com|licenses|opensource|txt|html|[0-9]+) )+"
#: What may be left out before and after the terms themselves: preliminary remarks and instructions for use.
BEFORE = "^.*?(?: changing it is not allowed| information or works provided hereunder| (?=by exercising the licensed rights ))"
AFTER = " (?:end of terms and conditions|addendum how to use this license for your documents|exhibit a (?:mozilla public|source code form) license|creative commons is not a party to its public) .*$"


def canonical_lines(text: Column) -> Column:
    """A text's lines in lower case without copyright lines, punctuation and empty lines, in one spelling each."""
    text = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\n]*(?:(copyright|\(c\)|©)[ \t]*(\(c\)|©|[0-9\[{<])|all rights reserved)[^\n]*$", "")
    for variant, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(usual))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def canonical_text(text: Column) -> Column:
    """A text's canonical lines in one, without a title, with a space at either end and one wording for what projects fill in."""
    text = F.concat(F.lit(" "), F.array_join(canonical_lines(text), " "), F.lit(" "))
    for pattern, usual in SLOTS:
        text = F.regexp_replace(text, pattern, usual)
    return F.regexp_replace(text, TITLE, " ")


def known_licenses(spark, notices: list[tuple[str, str]] = NOTICES, texts: Path = TEXTS) -> DataFrame:
    """(license, digest, text, terms): a notice has a digest, a licence text its canonical form and the terms within it."""
    lines = spark.createDataFrame(notices, "license string, text string")
    lines = lines.select("license", F.md5(F.array_join(canonical_lines("text"), " ")).alias("digest")).distinct()
    files = [(file.stem, file.read_text("utf-8")) for file in sorted(texts.glob("*.txt"))]
    whole = spark.createDataFrame(files, "license string, text string").select("license", canonical_text(F.col("text")).alias("text"))
    terms = F.regexp_replace(F.regexp_replace("text", BEFORE, ""), AFTER, " ")
    return lines.unionByName(whole.withColumn("terms", terms), allowMissingColumns=True)


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per document and licence: whether it is the whole text, whether the full terms are in it, and how many lines are notices.

    `docs` needs `doc_id` and `text`. `whole_text` is true for a document that
    has nothing but the licence or one notice, apart from titles and copyright
    lines; `has_terms` for one with the full terms somewhere. Documents without a
    known licence give no row, nor do null or empty texts. Rows with equal
    `doc_id` are summed up. `known` is small, as many rows as there are known
    texts and notices.
    """
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    line = F.transform("lines", lambda x: F.struct(F.md5(x).alias("digest"), F.lit(0).alias("whole")))
    whole = F.struct(F.md5(F.array_join("lines", " ")).alias("digest"), F.lit(1).alias("whole"))
    units = lines.where(F.size("lines") > 0).select("doc_id", F.explode(F.array_append(line, whole)).alias("unit"))
    notices = units.select("doc_id", "unit.*").join(F.broadcast(known.where("digest is not null").select("license", "digest")), "digest")
    notices = notices.select("doc_id", "license", "whole", (1 - F.col("whole")).alias("line"), F.lit(False).alias("terms"))

    marked = docs.where(F.lower("text").rlike(MARKS)).select("doc_id", canonical_text(F.col("text")).alias("found"))
    texts = marked.join(F.broadcast(known.where("terms is not null").select("license", "text", "terms")), F.contains("found", "terms"))
    texts = texts.select("doc_id", "license", F.contains("text", "found").cast("int").alias("whole"), F.lit(0).alias("line"), F.lit(True).alias("terms"))
    return notices.unionByName(texts).groupBy("doc_id", "license").agg(
        (F.max("whole") == 1).alias("whole_text"), F.max("terms").alias("has_terms"), F.sum("line").alias("n_lines")
    )


def document_licenses(spark, folder: str) -> DataFrame:
    """The known licences and licence notices in the corpus."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"), known_licenses(spark))
