"""Spelling variants: words one edit apart, each led to the form that most texts use.

Misspelt and outdated forms split a word's counts and waste vocabulary. Two words
are near if one inserted, deleted or replaced character turns one into the other.
A word whose commonest near word is far commoner counts as a variant of it.

Near words are found in sorted lists. A word is compared with a list from top to
bottom, character by character, in a matrix of edit distances of which only the
three cells around the diagonal can be one or less. Neighbours in the list share a
prefix, and the matrix rows of that prefix are used again. Where a prefix alone is
two edits away, all words with it are skipped.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.blocks import chunks
from punctuality.llm.store import stored

#: Letters of the Latin-1 block; the multiplication and division signs among them count too.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Words that one sorted list holds at most.
LIST = 20_000
KEY = ["length", "low", "high", "head", "tail"]
_LAST = "\U0010ffff"


def word_counts(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """(word, n): runs of letters in whole texts, A to Z in lower case, that have `shortest` characters and `least` occurrences."""
    counts = docs.select("text").mapInArrow(_counted(shortest), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def near_words(words: DataFrame, limit: int = LIST) -> DataFrame:
    """(word, n_near, near, near_n) for each of the distinct `words` (word, n) that has near words: how many, and the commonest.

    Of equally common ones, the first in code-point order counts. Null words are left out.

    If one edit parts two words, they agree before it or after it. So each word goes
    into two lists: that of the words with the same first half, and that of those with the same
    second half, where it also meets words one character longer. Lists of more than
    `limit` words are divided by a half of what their words need not share, until
    they are small enough or only one character is left, which few words can fill.
    """
    words = stored(words.where("word is not null").select("word", "n"), "words")
    length = F.length("word")
    half = lambda size, second: F.struct(
        size.alias("length"), (F.floor(size / 2).cast("int") if second else F.lit(0)).alias("low"), (size if second else F.floor(size / 2).cast("int")).alias("high")
    )
    spans = F.array(half(length, False), half(length, True), half(length - 1, False), half(length - 1, True))
    lists = _dealt(words.select("word", "n", F.inline(spans)))
    small = []
    while True:
        crowded = lists.groupBy(KEY).count().where((F.col("count") > limit) & (F.col("high") - F.col("low") > 1)).select(KEY)
        crowded = stored(crowded, "crowded-lists")
        if crowded.isEmpty():
            break
        small.append(lists.join(crowded, KEY, "left_anti"))
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        spans = F.array(F.struct("length", "low", middle.alias("high")), F.struct("length", middle.alias("low"), "high"))
        lists = _dealt(lists.join(crowded, KEY, "left_semi").select(F.concat("head", "core", "tail").alias("word"), "n", F.inline(spans)))
    lists = reduce(DataFrame.unionByName, small, lists)
    lists = lists.groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("core", "n"))).alias("words")).where(F.size("words") > 1)
    found = lists.mapInArrow(_compared, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    return found.select("word", "n_near", "best.near", (-F.col("best.rank")).alias("near_n"))


def group_variants(words: DataFrame, ratio: float = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct `words` (word, n).

    `form` is the commonest near word if it is at least `ratio` times (more than one) as
    common as the word, else null. `root` is where following forms ends: the word itself if it has none.
    """
    words = stored(words.where("word is not null").select("word", "n"), "counted-words")
    common = F.col("near_n") >= F.col("n") * ratio
    found = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n")
    )
    found = stored(found, "near-words")
    roots = _followed(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """Leads each word's `root` on to that one's root until none has one. Each step doubles the way."""
    links = stored(links, "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        links = steps.drop("next")
        if steps.where("next is not null").isEmpty():
            return links


def _dealt(words: DataFrame) -> DataFrame:
    """`words` with what their list shares, `head` and `tail`, and the `core` between them."""
    rest = F.col("length") - F.col("high")
    size = F.length("word")
    part = lambda start, count: F.substring("word", start, count)
    return words.select(
        "n", "length", "low", "high", part(F.lit(1), F.col("low")).alias("head"), part(size - rest + 1, rest).alias("tail"),
        part(F.col("low") + 1, size - rest - F.col("low")).alias("core"),
    )


def _counted(shortest: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lower = pc.ascii_lower(batch["text"].cast(pa.large_string()))
            for rows in chunks(lower):
                counts = Counter()
                for text in lower[rows]:
                    counts.update(RUN.findall(text.as_py() or ""))
                words = [word for word in counts if len(word) >= shortest]
                yield pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    return run


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            cores, width, last = [x["core"] for x in row["words"]], row["high"] - row["low"], row["high"] == row["length"]
            words = [(-x["n"], row["head"] + x["core"] + row["tail"]) for x in row["words"]]
            near = defaultdict(list)
            for a, b in near_pairs(cores, width, last):
                near[a].append(words[b])
                near[b].append(words[a])
            for at, others in near.items():
                rank, best = min(others)
                found.append((words[at][1], len(others), best, -rank))
        if found:
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), pa.string(), pa.int64()), strict=True)],
                                  ["word", "n_near", "near", "near_n"])


def near_pairs(cores: list[str], width: int, last: bool) -> Iterator[tuple[int, int]]:
    """Pairs of places in a sorted list of distinct strings that are one edit apart, each pair once.

    The strings have `width` characters or one more; pairs of two longer ones are left
    out, and so are those that first differ after `width` characters, unless this is the `last` part
    of the words: another list has them.
    """
    shared = [0] + [_common(a, b) for a, b in zip(cores, cores[1:])]
    for at, core in enumerate(cores):
        if len(core) == width:
            for other in one_edit_away(core, cores, shared):
                longer = cores[other]
                if len(longer) == width and other > at or len(longer) > width and (last or not longer.startswith(core)):
                    yield at, other


def one_edit_away(word: str, words: list[str], shared: list[int]) -> Iterator[int]:
    """Places in the sorted `words` that are one edit from `word`. `shared` tells how long a prefix each has in common with the one before."""
    size, far = len(word), 2
    rows = [(far, 0, 1 if size else far)]  # distances of a prefix of i characters to the first i - 1, i and i + 1 of `word`
    at = 0
    while at < len(words):
        other = words[at]
        depth = min(shared[at], len(rows) - 1)
        del rows[depth + 1 :]
        low, same, high = rows[depth]
        while depth < len(other) and (low < far or same < far or high < far):
            c = other[depth]
            depth += 1
            low = min(same + 1, low + (c != word[depth - 2]) if 2 <= depth <= size + 1 else far, far)
            same, above = (min(same + (c != word[depth - 1]), high + 1, low + 1, far), high) if depth <= size else (far, far)
            high = min(above + (c != word[depth]), same + 1, far) if depth < size else far
            rows.append((low, same, high))
        if low == same == high == far:
            at = bisect_left(words, other[:depth] + _LAST, at + 1)
            continue
        longer = size - len(other)
        if abs(longer) < 2 and rows[-1][longer + 1] == 1:
            yield at
        at += 1


def _common(a: str, b: str) -> int:
    """The length of the common prefix."""
    size = min(len(a), len(b))
    return next((i for i in range(size) if a[i] != b[i]), size)
