"""Toxicity scores from a weighted finite-state grammar over clauses.

Words become tags: insult, threat, target (whom one addresses), negation,
reporting verb, or other. Small transducers, composed into one, read the tags of
a clause and rewrite each insult or threat by its context: aimed at somebody,
negated, or reported. A text's score is a logistic function of how often each
outcome occurs; a word alone decides nothing.

Insults and threats beyond the seed words are learnt from labelled texts as word
stems, and so are the weights of the outcomes.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.store import stored

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "INSULT", "THREAT", "TARGET", "NEGATION", "REPORT", "OTHER"
#: Seed words in English, German, French and Spanish.
WORDS = {
    THREAT: "kill murder destroy strangle töten umbringen tuer matar",
    TARGET: "you your du dich dein ihr euch tu toi vous votre tú usted vosotros",
    NEGATION: "not never no isn't aren't nicht kein keine nie pas jamais aucun nunca ningún",
    REPORT: "said says called wrote quoted sagte nannte schrieb disait appelait dijo llamó escribió",
}
#: Letters of the stems that are learnt.
SHORTEST, LONGEST = 3, 8
_CLAUSE = re.compile(r"[.!?;:,\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")

#: A transducer maps (state, tag) to (state, tag); tags it doesn't list pass unchanged and keep the state.
Transducer = dict[tuple[int, str], tuple[int, str]]
#: An insult up to three words after a negation is negated.
NEGATED: Transducer = {(s, NEGATION): (3, OTHER) for s in range(4)} | {(s, t): (s - 1, t) for s in (1, 2, 3) for t in (OTHER, TARGET, REPORT)} | {(s, t): (0, f"negated {t}") for s in (1, 2, 3) for t in (INSULT, THREAT)}
#: What follows a reporting verb in its clause is reported.
REPORTED: Transducer = {(0, REPORT): (1, OTHER), (1, INSULT): (1, f"reported {INSULT}"), (1, THREAT): (1, f"reported {THREAT}")}
#: What follows an address in its clause is aimed.
AIMED: Transducer = {(0, TARGET): (1, OTHER), (1, INSULT): (1, f"aimed {INSULT}"), (1, THREAT): (1, f"aimed {THREAT}")}
OUTCOMES = [f"{context}{kind}" for kind in (INSULT, THREAT) for context in ("", "aimed ", "negated ", "reported ")]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that gives what `second` makes of the output of `first`."""
    tags = [INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER]
    states = lambda t: {s for s, _ in t} | {s for s, _ in t.values()} | {0}
    width = max(states(second)) + 1
    out = {}
    for a in states(first):
        for b in states(second):
            for tag in tags:
                state, middle = first.get((a, tag), (a, tag))
                other, last = second.get((b, middle), (b, middle))
                out[a * width + b, tag] = (state * width + other, last)
    return out


GRAMMAR = compose(compose(NEGATED, REPORTED), AIMED)


def outcomes(text: str, stems: list[str], found: re.Pattern) -> Counter:
    """How often each outcome of the grammar occurs in a text."""
    out: Counter = Counter()
    text = text.lower()
    if not found.search(text):
        return out
    tags = {word: tag for tag, words in WORDS.items() for word in words.split()}
    for clause in _CLAUSE.split(text):
        if found.search(clause):
            state = 0
            for word in _WORD.findall(clause):
                tag = INSULT if word.startswith(tuple(stems)) else tags.get(word, OTHER)
                state, tag = GRAMMAR[state, tag]
                out[tag] += 1
    return out


def _pattern(stems: list[str]) -> re.Pattern:
    return re.compile(r"\b(?:" + "|".join(map(re.escape, [*stems, *WORDS[THREAT].split()])) + ")")


def _features(counts: Counter) -> list[float]:
    return [1.0, *(np.log1p(counts[x]) for x in OUTCOMES)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = 10_000, doubt: float = 1.0) -> tuple[list[str], np.ndarray]:
    """Stems of toxic words, and the weights of the grammar's outcomes, learnt from `labels` (doc_id, toxic).

    The fit takes at most `examples` labelled documents, chosen by a hash of
    their doc_id. A stem counts when it hardly occurs outside toxic texts and
    occurs in so many of them that chance would bring forth less than `doubt`
    such stems. Copies of a text count once: they share its smallest word hash.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    sample = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda x: F.length(x) >= SHORTEST))
    rows = sample.select("toxic", words.alias("words"), F.array_min(F.transform(words, lambda x: F.xxhash64(x))).alias("origin"))
    prefixes = F.concat(*[F.transform("words", lambda x, n=n: F.left(x, F.lit(n))) for n in range(SHORTEST, LONGEST + 1)])
    rows = rows.select("toxic", "origin", F.explode(F.array_distinct(prefixes)).alias("stem"))

    toxic = rows.where("toxic = 1").groupBy("stem").agg(F.count("*").alias("toxic"), F.count_distinct("origin").alias("texts"))
    totals = sample.agg(F.avg("toxic").alias("share")).first()
    share = min(max(totals["share"] or 0.0, 1e-3), 0.5)
    toxic = stored(toxic.where("texts > 1"), "stems")
    least = int(np.ceil(np.log(max(toxic.count(), 1) / doubt) / -np.log(share)))
    toxic = toxic.where(F.col("texts") >= least)
    others = rows.where("toxic = 0").join(F.broadcast(toxic.select("stem")), "stem").groupBy("stem").agg(F.count("*").alias("others"))
    likely = toxic.join(others, "stem", "left").where(F.coalesce("others", F.lit(0)) * 50 <= F.col("toxic"))
    found: list[str] = []
    for (stem,) in likely.select("stem").orderBy(F.length("stem"), "stem").collect():  # from the sample, so bounded
        if not stem.startswith(tuple(found)):
            found.append(stem)
    return found, _weights(sample, found)


def _weights(sample: DataFrame, stems: list[str]) -> np.ndarray:
    """Logistic regression on the outcomes, by Newton's method with a small penalty."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = _pattern(stems)
        for batch in batches:
            rows = [_features(outcomes(x.as_py(), stems, pattern)) for x in batch["text"]]
            yield pa.record_batch([pa.array(rows, pa.list_(pa.float64())), batch["toxic"].cast(pa.int64())], ["x", "toxic"])

    counts = sample.mapInArrow(features, "x array<double>, toxic long").groupBy("x", "toxic").count().collect()
    weights = np.zeros(len(OUTCOMES) + 1)
    if counts:
        x, y, n = np.array([r["x"] for r in counts]), np.array([r["toxic"] for r in counts]), np.array([r["count"] for r in counts])
        for _ in range(25):
            p = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (n * (y - p)) - 0.05 * weights
            weights = weights + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(weights)), slope)
    return weights


def score_toxicity(docs: DataFrame, stems: list[str], weights: np.ndarray, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`; a null text scores as an empty one."""
    return docs.select("doc_id", "text").mapInArrow(_scored(stems, weights, threshold), "doc_id long, score double, predicted int")


def _scored(stems: list[str], weights: np.ndarray, threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = _pattern(stems)
        for batch in batches:
            rows = [_features(outcomes(x.as_py() or "", stems, pattern)) for x in batch["text"]]
            score = 1 / (1 + np.exp(-np.array(rows).reshape(len(rows), -1) @ weights)) if rows else np.empty(0)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(score), pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return run


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, kept for measuring accuracy."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark, folder: str) -> DataFrame:
    """The toxicity of every document; the labels of the held-out ones took no part in the fit."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stems, weights = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out()))
    return score_toxicity(docs, stems, weights).select("doc_id", held_out().alias("held_out"), "score", "predicted")
