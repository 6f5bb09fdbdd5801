"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from tokenizers import Tokenizer

import corpus_pipeline
from punctuality.llm.store import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_sequences_hold_the_token_ids(spark):
    docs = spark.createDataFrame([(1, "one two three", "en", "a", 13), (2, "four " * 1500, "en", "a", 7500)], SCHEMA)
    rows = corpus_pipeline.pack_into_sequences(spark, docs, "").collect()
    assert all(len(r.ids) == r.length > 0 for r in rows)
    assert {r.doc_id for r in rows} == {1, 2}


def test_one_of_each_group_of_near_copies_stays(spark):
    text, other = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b"))
    rows = [(7, text), (7, text), (3, text), (None, other), (None, other), (7, "something else"), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(3, text), (None, other), (7, "something else"), (None, None), (None, None)], key=str)


def test_documents_kept_between_steps_take_little_room(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").coalesce(1)
    docs.write.parquet(f"{tmp_path}/plain")
    size = lambda df: sum(os.path.getsize(urlparse(x).path) for x in df.inputFiles())
    kept = stored(docs, "kept-documents")
    assert kept.count() == docs.count() and size(kept) < 0.8 * size(spark.read.parquet(f"{tmp_path}/plain"))


def test_texts_stay_when_no_language_can_be_learnt(spark):
    docs = spark.createDataFrame([(1, "a text", None, "a", 6), (2, "123", None, "a", 3), (3, None, None, "a", 0), (None, "é", None, "a", 1)], SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == ["a text", "é"]


def test_leaks_go_by_row_and_not_by_id(spark, tmp_path):
    question = "A made-up farmer has seventeen brown sheep and all but nine of them run away so how many are left"
    spark.createDataFrame([(1, question), (2, "Yes")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [(None, question), (None, "clean"), (5, f"Before it. {question} After it."), (5, "clean too, and yes it stays"), (6, "first line\nYES!\nlast line"), (7, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 1) for i, t in texts], SCHEMA)
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path))
    assert sorted([(r.doc_id, r.text) for r in kept.collect()], key=str) == sorted([texts[1], texts[3], texts[5]], key=str)


def test_all_stages_on_made_up_documents(spark, tmp_path):
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    question = words("question", 20)
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    passage, story = words("passage", 30), words("story", 200)
    texts = [story, story + " end", f"{passage} {words('b', 40)}", f"{words('c', 40)} {passage}", f"{question} {words('d', 30)}", "12345", None, words("long", 900)]
    docs = spark.createDataFrame([(i, t, None if i == 2 else "en", "a", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == {0, 2, 3, 7}
    decode = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").decode
    text = {i: decode([x for r in sorted(pieces, key=lambda r: r.piece) if r.doc_id == i for x in r.ids][:-1]) for i in (0, 2, 3, 7)}
    assert text[0] == story and text[2] == texts[2] and text[3].strip() == words("c", 40) and text[7] == texts[7]
    places = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    assert all(b[1] == (a[1] + a[2] if a[0] == b[0] else 0) for a, b in zip(places, places[1:])) and max(a[1] + a[2] for a in places) <= 1024
