"""Documents that contain questions of a benchmark, also with other numbers, names or units.

Both sides are turned into templates: numbers, names and units become typed
placeholders. Windows of template words are joined by their hash. Matches of a
document and an item on neighbouring diagonals (nearly the same distance between
their positions) are one passage, in which words may be changed, added or left
out; it counts when it covers enough of the item and when each value of the item
has one value in the document throughout the passage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.store import stored

UNITS = "km|kg|cm|mm|ml|mg|lbs?|oz|mph|kmh|metres?|meters?|miles?|feet|inches|litres?|liters?|grams?|hours?|minutes?|seconds?|days?|weeks?|years?|dollars?|euros?|pounds?|percent"
#: Benchmark windows up to which the join sends them to all executors: about 50 MB.
BROADCAST_ROWS = 1_000_000
#: How many words a passage may have more or less than the item, on balance, between any two places.
DRIFT = 4
#: Plain words that an item needs to be recognised within other text.
EVIDENCE = 4
#: Stands for the spaces within a name or number of several words.
JOINT = "\u0004"


def words_and_template(text: Column) -> tuple[Column, Column]:
    """A text's words, and as many template words.

    Words hold a letter or digit and have no white space. A word with a digit is
    a number, a unit follows a number, and every capitalised word is a name, also
    at the start of a sentence. Names or numbers in a row are one word.
    """
    text = F.trim(F.regexp_replace(F.regexp_replace(text, r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)", " "), r"\s+", " "))
    text = F.regexp_replace(text, r" (?:(?=\p{Lu})(?<=(?<![^ ])[^\p{L}\p{N} ]{0,2}\p{Lu}(?:\.|[^ ]{0,40}[\p{L}\p{N}])? )|(?=[0-9])(?<=[0-9] ))", JOINT)
    template = F.regexp_replace(text, r"(?<![^ ])[^\p{L}\p{N} ]*\p{Lu}[^ ]*", "\u0001")
    template = F.regexp_replace(template, r"[^ ]*[0-9][^ ]*", "\u0002")
    template = F.regexp_replace(template, rf"(?<=\u0002 )({UNITS})(?![\p{{L}}])[^ ]*", "\u0003")
    template = F.regexp_replace(F.lower(template), r"[^\p{L}\p{N} \u0001-\u0003]+", "")
    return F.split(text, " "), F.split(template, " ")


def plain_words(text: Column) -> Column:
    """A text's words, numbers and arithmetic signs in lower case, without other punctuation."""
    text = F.regexp_replace(F.lower(text), r"(?:(?![.,][0-9])[^\p{L}\p{N}\s+*/=<>^%×÷−-])+", " ")
    return F.filter(F.split(F.regexp_replace(text, r"([+*/=<>^%×÷−-])", " $1 "), r"\s+"), lambda word: word != "")


def _windows(template: Column, words: int | Column) -> Column:
    """The hash of each run of template words, in order."""
    return F.transform(
        F.slice(template, 1, F.greatest(F.size(template) - (words - 1), F.lit(0))),
        lambda _, i: F.xxhash64(F.slice(template, i + 1, F.lit(words))),
    )


def _sent(windows: DataFrame) -> DataFrame:
    """The benchmark's side of a join, for every executor if it is small."""
    return F.broadcast(windows) if windows.count() <= BROADCAST_ROWS else windows


def _copies(texts: DataFrame, items: DataFrame, words: int) -> DataFrame:
    """The documents that have all plain words of an item in a row: all its windows, of `words` words at most, on one diagonal."""
    items = items.select("item_id", plain_words(F.col("text")).alias("plain")).where(F.size("plain") > 0)
    few, items = items.where(F.size("plain") < EVIDENCE), items.where(F.size("plain") >= EVIDENCE)
    items = items.withColumn("length", F.least(F.size("plain"), F.lit(words)))
    windows = items.select("item_id", "length", F.size("plain").alias("size"), F.posexplode(_windows(F.col("plain"), F.col("length"))).alias("at", "window"))
    windows = stored(windows, "short-items")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most `words` rows
    places = texts.select("doc_id", plain_words(F.col("text")).alias("plain"))
    places = places.select("doc_id", "plain", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("length"))
    places = places.select("doc_id", "length", F.posexplode(_windows(F.col("plain"), F.col("length"))).alias("place", "window"))
    matches = (places if lengths else places.limit(0)).join(_sent(windows), ["length", "window"])
    whole = matches.groupBy("doc_id", "item_id", "size", "length", (F.col("place") - F.col("at")).alias("shift")).agg(F.count_distinct("at").alias("n"))
    whole = whole.where(F.col("n") == F.col("size") - F.col("length") + 1)
    whole = whole.select("doc_id", "item_id")
    if not few.isEmpty():
        lines = texts.select("doc_id", F.explode(F.split("text", r"[\r\n]+")).alias("line")).select("doc_id", plain_words(F.col("line")).alias("plain"))
        whole = whole.unionByName(lines.where(F.size("plain") < EVIDENCE).join(few, "plain").select("doc_id", "item_id"))
    return whole.distinct().select("doc_id", "item_id", F.lit(1.0).alias("covered"), F.lit(True).alias("same_values"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, words: int = 8, share: float = 0.5) -> DataFrame:
    """(doc_id, item_id, covered, same_values) for each benchmark item that a document contains.

    `covered` is the share of the item's words found in the best passage, at
    least `share` and at least `words` words; `same_values` tells whether the
    values in the passage are the item's own, too. Windows are one word shorter than `words`, so
    that a changed word in the middle of a short item leaves one on either side;
    those of which more than half are placeholders do not count. Items without a
    window, because they are short or mostly values, are found as exact copies
    only. Those of fewer than EVIDENCE words ("Yes", "42") say nothing within a
    sentence, so they count where they make up a whole line. Null and empty texts match nothing; rows with a null `doc_id` or `item_id` are left out.
    """
    length = words - 1
    own, template = words_and_template(F.col("text"))
    items = benchmark.where("item_id is not null and text is not null").select("item_id", own.alias("words"), template.alias("template"))
    found = F.posexplode(_windows(F.col("template"), length)).alias("at", "window")
    windows = items.select("item_id", "template", F.size("template").alias("size"), found)
    plain = F.size(F.filter(F.slice("template", F.col("at") + 1, F.lit(length)), lambda x: ~x.rlike("^[\u0001-\u0003]$")))
    windows = stored(windows.where(plain * 2 >= length).select("item_id", "size", "at", "window").distinct(), "benchmark")

    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    places = texts.select("doc_id", template.alias("template")).select("doc_id", F.posexplode(_windows(F.col("template"), length)).alias("place", "window"))
    matches = places.join(_sent(windows), "window")
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set("at"), lambda at: F.sequence(at, at + (length - 1)))))
    diagonals = matches.groupBy("doc_id", "item_id", "size", (F.col("place") - F.col("at")).alias("shift")).agg(covered.alias("at"))
    diagonals = diagonals.withColumn("least", F.explode(F.sequence(F.col("shift") - DRIFT, F.col("shift"))))
    part = F.struct(F.size("at").alias("n"), "shift", "at")
    passages = diagonals.groupBy("doc_id", "item_id", "size", "least").agg(F.sort_array(F.collect_list(part), asc=False).alias("parts"))
    passages = passages.where(F.array_contains("parts.shift", F.col("least"))).withColumn("n", F.size(F.array_distinct(F.flatten("parts.at"))))
    passages = passages.where((F.col("n") >= F.least("size", F.lit(words))) & (F.col("n") >= share * F.col("size")))
    passages = stored(passages.select("doc_id", "item_id", (F.col("n") / F.col("size")).alias("covered"), "parts"), "passages")

    hit = texts.join(passages.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", own.alias("doc_words"))
    both = passages.join(hit, "doc_id").join(items, "item_id")
    plainly = lambda x: F.regexp_replace(F.lower(x), r"[^\p{L}\p{N}]+", "")
    shift = lambda i: F.get(F.filter("parts", lambda part: F.array_contains(part["at"], i)), F.lit(0))["shift"]  # null outside the passage
    # Names around the item may have joined its first or last word.
    own_part = lambda doc, item, i: F.when(((i == 0) & doc.endswith(item)) | ((i == F.size("words") - 1) & doc.startswith(item)), item).otherwise(doc)
    values = F.transform("words", lambda x, i: F.struct(
        F.element_at("template", i + 1).alias("kind"), plainly(x).alias("item"),
        own_part(plainly(F.get("doc_words", i + shift(i))), plainly(x), i).alias("doc"),
        ((i == 0) | F.get("words", i - 1).rlike(r"[.!?:][^\p{L}\p{N}]*$")).alias("first"),
    ))
    values = F.filter(values, lambda x: x.kind.rlike("^[\u0001-\u0003]$") & x.doc.isNotNull())
    both = both.select("doc_id", "item_id", "covered", values.alias("values"))
    # The first word of a sentence may be capitalised without being a name.
    names = F.filter("values", lambda x: ~(x["first"] & (x.kind == "\u0001")))
    pairs = F.array_distinct(F.transform(names, lambda x: F.struct(x.kind, x.item, x.doc)))
    left = F.array_distinct(F.transform(names, lambda x: F.struct(x.kind, x.item)))
    both = both.where(F.size(pairs) == F.size(left))
    same = F.forall("values", lambda x: x.item == x.doc)
    found = both.groupBy("doc_id", "item_id").agg(F.max("covered").alias("covered"), F.max(same).alias("same_values"))
    others = benchmark.where("item_id is not null and text is not null").join(windows.select("item_id").distinct(), "item_id", "left_anti")
    return found.unionByName(_copies(texts, others, words))


def benchmark_leaks(spark, folder: str) -> DataFrame:
    """The benchmark items that documents of the corpus contain."""
    return contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
