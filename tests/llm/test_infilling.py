"""Fill-in-the-middle examples against a plain implementation on made-up texts."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from punctuality.llm.infilling import fill_in_middle, restored

#: Made up for the test: empty and missing texts, marks inside texts, characters of one to four bytes, a very long text.
TEXTS = [None, "", "a", "é", "𝄞x", "plain <P> text", "<S>", "half a mark <P", "><M", "tab\tand\nline\r\n", "naïve 日本語 🙂 text", "word " * 60_000, *(f"text number {i} 🙂é" * (i % 7 + 1) for i in range(300))]


def example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, keep, first = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    low, high = sorted((a % (n + 1), b % (n + 1)))
    if not text or keep % 100 >= 90 or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, n, "plain", None, None, text
    before, middle, behind = text[:low], text[low:high], text[high:]
    if first % 100 < 20:
        return doc_id, n, "spm", low, high - low, f"<S>{behind}<P>{before}<M>{middle}"
    return doc_id, n, "psm", low, high - low, f"<P>{before}<S>{behind}<M>{middle}"


def test_examples_match_plain_implementation(spark):
    rows = [*enumerate(TEXTS), (None, "without an id"), (20, "an id that comes twice"), (20, "an id that comes twice")]
    docs = spark.createDataFrame([(i, text, "x", 1) for i, text in rows], "doc_id long, text string, form string, n int")
    made = fill_in_middle(docs.repartition(3)).withColumn("back", restored(F.col("output"), F.col("form")))
    key = lambda row: (row[0] is None, row)
    got = sorted((tuple(row) for row in made.collect()), key=key)
    assert [row[:-1] for row in got] == sorted((example(i, text) for i, text in rows), key=key)
    assert sorted(row[-1] for row in got) == sorted(text or "" for _, text in rows)
    assert {row[2] for row in got} == {"plain", "psm", "spm"}


def test_empty_table_gives_empty_table(spark):
    made = fill_in_middle(spark.createDataFrame([], "doc_id int, text string"))
    assert made.collect() == [] and made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]


def test_shares_of_forms_and_other_marks(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    forms = lambda **options: {row.form: row["count"] for row in fill_in_middle(docs, **options).groupBy("form").count().collect()}
    shares = forms(plain=50, suffix_first=50)
    assert all(abs(shares[form] - wanted) < 200 for form, wanted in {"plain": 2000, "psm": 1000, "spm": 1000}.items())
    assert forms(plain=0, suffix_first=0, marks=("{a}", "{b}", "{c}")) == {"psm": 4000}
