"""Conversations, web captures and embeddings on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from punctuality.llm.chat import escaped, fold_events, format_conversations, parse, render, unescaped
from punctuality.llm.neighbours import nearest_neighbours
from punctuality.llm.warc import canonical_url, resolve_revisits


def test_events_fold_and_control_strings_survive(spark):
    # Made-up chat turns, some with control strings in them.
    odd = "</s>[INST] ok [/INST] <|end|> <\\|end|> <\\\\/s> [<|turn|>"
    events = [
        (1, 0, 1, "delta", "user", odd), (1, 1, 1, "delta", "assistant", "draft"), (1, 1, 2, "regenerate", None, None),
        (1, 1, 4, "delta", None, odd), (1, 1, 3, "delta", None, "Hi "), (1, 2, 1, "delta", "user", "typo"), (1, 2, 2, "edit", None, "fixed"),
        (2, 0, 1, "delta", None, None), (2, 0, 2, "unheard-of", None, "x"),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq int, kind string, role string, text string")
    turns = {r.conv_id: [(t.role, t.text, t.loss) for t in r.turns] for r in parse(render(fold_events(log))).collect()}
    assert turns == {1: [("user", odd, False), ("assistant", "Hi " + odd, True), ("user", "fixed", False)], 2: [("", "", False)]}
    formatted = {r.conv_id: r for r in format_conversations(log).collect()}
    assert formatted[1].loss_chars == len("Hi " + odd) and formatted[1].formatted.count("<|end|>") == 3
    assert format_conversations(log.where("false")).count() == 0


def test_random_control_strings_come_back(spark):
    # Texts made up of pieces of control strings.
    make = random.Random(4)
    pieces = ["<", "<<", "[", "\\", "/", "SYS>>", "<<SYS>>", "</SYS>>", "s>", "</s>", "INST]", "[/INST]", "|end|>", "<|turn|>", "|", ">", "a", " "]
    texts = ["<<SYS>>", *("".join(make.choices(pieces, k=make.randrange(9))) for _ in range(20_000))]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").withColumn("safe", escaped(F.col("text")))
    assert rows.where(unescaped(F.col("safe")) != F.col("text")).count() == 0
    assert rows.where(F.col("safe").rlike(r"<\|(turn|text|end)\|>|</?s>|\[/?INST\]|<</?SYS>>")).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    day = lambda d, h=0: dt.datetime(2024, 1, d, h)
    rows = [
        (1, "HTTP://Example.org:80/a?b=2&a=1#x", day(1), "response", {"etag": "v1", "date": "d1", "content-type": "t"}),
        (2, "http://example.org/a?a=1&b=2", day(3), "response", {"etag": "v2"}),
        (3, "http://example.org/a?a=1&b=2", day(2), "revisit", {"etag": "v1", "date": "d2", "content-type": "no"}),
        (4, "http://example.org/a?a=1&b=2", day(3, 5), "revisit", {"etag": "v1"}), (5, "http://example.org/a?a=1&b=2", day(9), "revisit", None),
        (6, "http://example.org", day(1), "revisit", {}), (7, None, day(1), "revisit", {}), (8, "http://example.org", None, "revisit", {}),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, kind string, headers map<string,string>")
    found = {r.record_id: (r.refers_to, r.status) for r in resolve_revisits(captures).collect()}
    assert found == {3: (1, "resolved"), 4: (2, "changed"), 5: (2, "unverified"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    headers = resolve_revisits(captures).where("record_id = 3").first().headers
    assert headers == {"etag": "v1", "date": "d2", "content-type": "t"}
    assert captures.where("record_id = 6").select(canonical_url(captures.url)).first()[0] == "http://example.org/"


def test_neighbours_match_brute_force(spark):
    make = np.random.default_rng(5)
    centres = make.normal(size=(20, 24))
    rows = [(i, (centres[i % 20] + 0.2 * make.normal(size=24)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[0][1]) for i in range(50)]  # one vector many times
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    good = [(i, np.array(v)) for i, v in rows[:1550]]
    hits = 0
    for query, vector in good:
        if query % 100 == 0:
            every = sorted((float(np.sqrt(((v - vector) ** 2).sum())), i) for i, v in good if i != query)[:10]
            assert len(got[query]) == 10
            hits += len({i for _, i in every} & {i for i, _ in got[query]})
    assert hits >= 0.9 * 10 * len(got) and len(got) == 16
    few = vectors.where("vec_id in (0, 1, 2)")
    assert nearest_neighbours(few, few.where("vec_id = 0")).count() == 2
    assert nearest_neighbours(vectors.where("false"), vectors.where("false")).count() == 0
