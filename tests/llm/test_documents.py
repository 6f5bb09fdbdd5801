"""Document operators against brute force on made-up rows, odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from punctuality.llm.decontamination import contaminated_documents
from punctuality.llm.language import UNKNOWN, fit_languages, identify_languages
from punctuality.llm.licenses import known_licenses, scan_licenses
from punctuality.llm.packing import byte_vocabulary, encoder, pack, pack_sizes, token_pieces
from punctuality.llm.set_join import similar_documents
from punctuality.llm.substring_dedup import remove_repeated_passages
from punctuality.llm.toxicity import NEGATED, REPORTED, compose, fit_toxicity, score_toxicity

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, a very long text, nulls and texts without words."""
    make = random.Random(3)
    text = lambda n: " ".join(make.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) + str(make.randrange(40)) for _ in range(n))
    base, passage = text(120), text(30)
    near = []
    for i in range(40):
        words = base.split()
        words[make.randrange(120)] = f"new{i}"
        near.append(" ".join(words))
    texts = [None, "", " \n\t ", "one two", "One TWO", "one two x", text(30_000), base, base, *near, passage]
    texts += [f"{text(make.randrange(5, 60))}\n{passage}  {text(10)}" for _ in range(20)] + [text(make.randrange(1, 90)) for _ in range(40)]
    make.shuffle(texts)
    return list(enumerate(texts, start=5)) + [(None, passage)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_words string")


def test_repeated_passages_match_brute_force(docs, rows):
    n, first = 13, {}
    last = lambda i: float("inf") if i is None else i
    for i, text in sorted(rows, key=lambda r: last(r[0])):
        words = WORD.findall(text or "")
        for at in range(len(words) - n + 1):
            first.setdefault(tuple(words[at : at + n]), last(i))
    expected = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - n + 1):
            if first[tuple(words[at : at + n])] < last(i):
                gone.update(range(at, at + n))
        expected[i] = (len(words), len(gone), [w for at, w in enumerate(words) if at not in gone])
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in remove_repeated_passages(docs).collect()}
    assert got == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_similar_documents_match_brute_force(docs, rows):
    sets = {}
    for i, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a : a + 5]) for a in range(max(len(words) - 4, 1))} if words else set()
    component = {i: i for i in sets if i is not None}
    changed = True
    while changed:
        changed = False
        for a in component:
            for b in component:
                x, y = sets[a], sets[b]
                if x and y and component[a] != component[b] and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect() if r.doc_id is not None}
    assert got == {i: (len(sets[i]), c) for i, c in component.items()}
    assert len(set(component.values())) < len(component) - 30


def test_near_copies_without_an_id_are_linked(spark):
    text, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("a", "b"))
    rows = [(4, text), (None, text + " more"), (None, other), (None, other + " more"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.n_shingles, r.component_id) for r in found.where("n_shingles > 0 and component_id = 4").collect()) == [(56, 4), (57, 4)]
    assert found.where("component_id is null").count() == 3


def test_operators_accept_tables_without_rows(docs):
    none = docs.where("false")
    assert remove_repeated_passages(none).count() == similar_documents(none).count() == 0
    assert pack(token_pieces(none, byte_vocabulary())).count() == 0
    assert identify_languages(none, *fit_languages(none.withColumnRenamed("n_words", "lang"))).count() == 0


def test_packing_gives_back_every_token(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = pack(token_pieces(docs, byte_vocabulary(), ids=True)).collect()
    parts: dict = {}
    for r in sorted(packed, key=lambda r: r.piece):
        assert r.start == len(parts.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 1024
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in r.ids))
        parts[r.doc_id] += r.ids
    assert parts == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    sequences: dict = {}
    for r in sorted(packed, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 1024 and len(sequences) <= -(-sum(sequences.values()) // 1024) + 2


def test_very_long_white_space_is_tokenized_alike():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode, space = encoder(byte_vocabulary()), " " * 1_000_001
    for text in (space, f"a{space}b", "a" + "\n" * 150_000 + "b c" + "\t " * 99_999 + ".x", f"{space}<|endoftext|>{space}é", "x" + " \u3000" * 60_000 + "  y"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_local_search_finds_a_packing_that_best_fit_misses():
    sizes = [6, 5, 5, 4, 4, 3, 3]  # best fit decreasing needs four bins of 10
    bins = pack_sizes(sizes, 10)
    assert sorted(i for b in bins for i in b) == list(range(7)) and all(sum(sizes[i] for i in b) <= 10 for b in bins)
    assert len(bins) == 3


def test_licenses_in_other_spellings(spark):
    mit = "The MIT Licence\n"
    texts = [(1, "Some text.\nLICENSED under the Apache Licence, version 2.0!\nMore."), (2, "Copyright (c) 2020 Jo\n\nReleased under the MIT license"), (3, mit), (4, None), (5, "")]
    found = scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), known_licenses(spark))
    assert {(r.doc_id, r.license, r.whole_text) for r in found.collect()} == {(1, "Apache-2.0", False), (2, "MIT", True)}


def test_complete_license_files(spark):
    from punctuality.llm.licenses import TEXTS

    files = {file.stem: file.read_text("utf-8") for file in TEXTS.glob("*.txt")}
    mit = files["MIT"].replace("<year> <copyright holders>", "2021 Jo Doe")
    bsd = files["BSD-3-Clause"].replace("the copyright holder nor", "Example Ltd. nor").replace("1. ", "* ")
    texts = [*files.items(), ("MIT", "The MIT License (MIT)\n" + mit.partition("\n")[2]), ("BSD-3-Clause", bsd)]
    texts += [("Apache-2.0", files["Apache-2.0"].partition("   APPENDIX")[0]), ("GPL-3.0-only", " ".join(files["GPL-3.0-only"].partition("  How to Apply")[0].split("\n", 4)[4].split()))]
    parts = [("MIT", f"# A tool\nIt does things.\n\n## License\n{mit}\nThanks to all."), (None, mit[: len(mit) // 2])]
    rows = [(i, text) for i, (_, text) in enumerate(texts + parts)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).where("has_terms").collect()
    expected = {(i, name, i < len(texts)) for i, (name, _) in enumerate(texts + parts) if name}
    assert {(r.doc_id, r.license, r.whole_text) for r in found} == expected
    assert len(files) > 20


def test_contamination_with_other_values(spark):
    # Made-up benchmark question and variants of it.
    item = "A train leaves the old station at 9 and travels 40 km before it stops for 9 minutes near the river, how far is it?"
    texts = [
        (1, f"Intro words here. {item} The end."), (2, item.replace("9", "7").replace("40", "55")),
        (3, item.replace("at 9", "at 5")), (4, "A train leaves the old station and nobody knows why it does so every day."), (5, None), (None, item),
    ]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "short one"), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.same_values for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(1, 1): True, (2, 1): False}  # in 3, one value of the item has two


def test_contamination_with_changed_added_and_missing_words(spark):
    # Made-up benchmark questions and near copies of them.
    item = "Paris has a museum with many old paintings, and every visitor from Rome pays 12 euros to see them before the doors close again at night."
    short = "how many red apples are left in the large basket after we eat two"
    texts = [
        item.replace("Paris", "New York"), item.replace("Rome", "San Marino"), item.replace("every visitor", "every single visitor"),
        item.replace("many old", "old"), f"They say: {item}", f"{short} now".replace("left", "found"), "Paris has a museum with many old trains in it.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, f"{short} now")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(0, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 2)}


def test_contamination_between_other_names(spark):
    # A made-up benchmark question, copied between capitalised words.
    item = "Rome has a museum with many old paintings, and every visitor pays 12 euros to see them before they go back to Rome"
    docs = spark.createDataFrame([(1, f"Quiz {item} Answer follows")], "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.same_values) for r in found] == [(1, True)]


def test_contamination_with_short_questions(spark):
    # Made-up benchmark questions, too short or too full of values for a template.
    items = ["What is the capital of France?", "12 + 15 = ?", "Anna Berg, 3 Ben Cole, 4 Carl Dorn, 5 Dora Egg, 6 Emil Funk, 7 Frida Gross, 8 Gus Holm", "?!", "Yes"]
    texts = [
        "Quiz: what is the capital of France? Paris.", "What is the capital of Spain?", "So 12 + 15 = 27.", "So 12 - 15 = -3.",
        f"List: {items[2]}.", items[2].replace("Gus", "Pia"), None, "",
        "The weather is fine and yes, we go out.", "Is it?\n yes!\nGood.", "YES",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.covered, r.same_values) for r in contaminated_documents(docs, benchmark).collect()}
    assert found == {(0, 0, 1.0, True), (2, 1, 1.0, True), (4, 2, 1.0, True), (9, 4, 1.0, True), (10, 4, 1.0, True)}


def test_contamination_by_the_first_part_of_a_question(spark):
    # A made-up benchmark question, whose number 9 comes again in the part that the document leaves out.
    item = "A train leaves the old station at 9 and travels slowly along the wide river before it stops, then after 9 minutes more it goes on to the sea"
    text = item.partition(", then")[0] + " and nobody was there to see it come in at 7 but the keeper of 4 grey geese"
    docs = spark.createDataFrame([(1, text), (2, text.replace("9", "5"))], "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.same_values) for r in found} == {(1, True), (2, False)}


def test_languages_and_toxicity_on_held_out_texts(spark, small_dir):
    from punctuality.llm import language, toxicity

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = language.document_languages(spark, small_dir).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang_pred <> 'und'")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count() > 100
    odd = spark.createDataFrame([(None, "  12 !"), (1, None), (2, "the and of that")], "doc_id long, text string")
    names, weights = fit_languages(docs)
    assert [r.lang_pred for r in identify_languages(odd, names, weights).collect()] == [UNKNOWN, UNKNOWN, "en"]
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    stems, weights = fit_toxicity(docs, labels.where(~toxicity.held_out()))
    scored = score_toxicity(docs, stems, weights).join(labels.where(toxicity.held_out()), "doc_id")
    assert scored.where("toxic = 0 and predicted = 1").count() <= 0.05 * scored.where("toxic = 0").count()
    assert score_toxicity(odd, stems, weights).where("score between 0 and 1").count() == 3


def test_composed_transducers_rewrite_in_order():
    both, state, out = compose(NEGATED, REPORTED), 0, []
    for tag in ("REPORT", "INSULT", "NEGATION", "OTHER", "INSULT"):
        state, tag = both[state, tag]
        out.append(tag)
    assert out == ["OTHER", "reported INSULT", "OTHER", "OTHER", "negated INSULT"]


def test_languages_are_learnt_from_few_different_texts(spark):
    # Made-up words; one text makes up most of a language, and stray values stand in the column.
    rows = [("aa", f"lorem ipsum dolor {i} amet") for i in range(40)] + [("aa", "lorem lorem")] * 300
    rows += [("bb", f"zwölf große Würfel {i} Füße") for i in range(40)] + [(f"junk {i}", "x y") for i in range(30)] + [(None, "z"), ("aa", None)]
    examples = spark.createDataFrame(rows, "lang string, text string")
    names, weights = fit_languages(examples, per_language=20, languages=2, landmarks=10)
    assert names == ["aa", "bb"] and weights.shape[1] == 2
    docs = spark.createDataFrame([(1, "dolor amet ipsum"), (2, "Füße und Würfel"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify_languages(docs, names, weights).collect()} == {1: "aa", 2: "bb", 3: "und"}
    assert fit_languages(examples.where("lang is null"))[0] == []
