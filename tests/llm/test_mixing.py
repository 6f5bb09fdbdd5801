"""Source targets and the fair queue on made-up documents."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from punctuality.llm import mixing
from punctuality.llm.mixing import mix_sources, source_targets


def reshared(sizes: dict, weights: dict, share: float, repeats: int) -> dict:
    """Targets by repeated sharing: whoever gets more than it can give is fixed, and the rest is shared anew."""
    left, target, open_sources = sum(sizes.values()) * share, dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}
    while open_sources:
        per_weight = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if per_weight * weights[s] > sizes[s] * repeats}
        for s in full or open_sources:
            target[s] = sizes[s] * repeats if full else per_weight * weights[s]
            left -= target[s]
        open_sources -= full or open_sources
    return target


@pytest.mark.parametrize("share", [0.5, 1.0, 2.9, 5.0])
def test_targets_match_repeated_sharing(spark, share):
    make = random.Random(share)
    sizes = {None: 40, "none": 0, "": 7, **{f"s{i}": make.randrange(1, 10 ** make.randrange(1, 6)) for i in range(30)}}
    weights = {s: make.choice([0, 1, 2, 3, 0.5]) for s in sizes}
    rows = spark.createDataFrame([(s, sizes[s], float(weights[s])) for s in sizes], "source string, source_size long, weight double")
    got = {row.source: row.target for row in source_targets(rows, share).collect()}
    assert got == pytest.approx(reshared(sizes, weights, share, 3))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: a source with most of the rows, tiny ones, null sources and ids, repeated rows, a very long text."""
    make = random.Random(5)
    names = ["hot"] * 60 + ["b", "c", "d", None, ""]
    rows = [(i, "word x " * make.randrange(60), make.choice(names), "x") for i in range(3000)]
    rows += [(None, None, "hot", "x"), (None, "no id here", "b", "x"), (7, None, None, "x"), (9000, "w " * 5000, "hot", "x"), *[(9001, "same row", "c", "x")] * 3]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")


def test_mix_keeps_shares(spark, docs, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 100)
    weights = spark.createDataFrame([("hot", 1.0), ("b", 1.0), ("c", 2.0), ("d", 0.1), (None, 1.0)], "source string, weight double")
    rows = mix_sources(docs, weights).collect()
    words = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text or ""))
    assert sorted(r["size"] for r in rows) == sorted(words(text) for _, text, _, _ in docs.collect() for _ in range(3))

    taken, longest, target, served = {}, {}, {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.taken
        longest[r.source] = max(longest.get(r.source, 0), r["size"])
        target[r.source] = r.target
    assert sum(taken.values()) <= sum(r["size"] for r in rows) // 3
    assert all(abs(taken[s] - target[s]) <= longest[s] for s in taken)
    assert taken[""] == target[""] == 0

    # Each document is due when its source has served all before it, and the mix is the start of the queue.
    for r in sorted((r for r in rows if r.target), key=lambda r: r.due):
        served[r.source] = served.get(r.source, 0) + r["size"]
    assert all(served[s] == 3 * next(r.source_size for r in rows if r.source == s) for s in served)
    late = [r.due for r in rows if r.target and not r.taken and r["size"] and r.due - r["size"] / r.target < 1]
    assert max(r.due for r in rows if r.taken and r["size"]) <= min(late)


def test_reruns_agree_however_rows_are_dealt(spark, docs):
    weights = docs.select("source").distinct().withColumn("weight", F.lit(1))
    key = ["doc_id", "source", "size", "repetition", "due", "taken"]
    first, second = (mix_sources(docs.repartition(n), weights).select(key) for n in (2, 7))
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def test_tables_without_rows_or_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1)], "source string, weight int")
    assert mix_sources(none, weights).collect() == []
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", "a")], none.schema)
    assert [(r["size"], r.target, r.taken) for r in mix_sources(blank, weights, repeats=1).collect()] == [(0, 0.0, False)] * 2
