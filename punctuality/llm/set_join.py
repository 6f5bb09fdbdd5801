"""Jaccard self-join of documents on their word shingles.

The join follows the pigeonhole principle on a partitioned universe. Two sets
that reach the threshold differ in at most H shingles, where H follows from
their sizes. When all shingles are hashed into more than H segments, some
segment holds the same shingles of both sets. Documents are therefore indexed
by the content of their segments, and only documents that share an entry are
compared.

- Sizes are cut into bands, each with its own H and segments. A set enters the
  segments of its own band and of the band below, so that a pair across the
  border meets in the lower one.
- Larger segments with one-deletion neighbourhoods (the content, and the content
  less one shingle) allow one difference each, so half as many do. They match
  fewer unrelated documents but need more entries. Each band takes what costs
  less for the number of documents it has.
- Shingles of a good many documents (licence lines, navigation) say little. A
  fixed-size sketch of all documents finds them, and the segments leave them
  out: what remains of two sets still differs in at most H shingles. Sets with
  too many empty segments are dealt anew with all their shingles.

Equal sets are one node. Shared entries first link nodes in a star around one
node each; after an exact check the links are merged into components, and only
pairs of nodes that share an entry but not yet a component are compared as well.
Parity prints, of a few bits per shingle, rule out most pairs before any text is
read again: where two prints differ, so do the sets. So a group of near copies costs a few comparisons per member, and no link
between different components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.blocks import chunks, cut, hashed, joined, mixed, partitions, per_group, texts, windows
from punctuality.llm.components import components
from punctuality.llm.store import stored

#: Cells in the sketch of shingle counts, and rows it is sent in.
COMMON_BITS, COMMON_PARTS = 20, 16
#: Share of all documents above which a sketch cell counts as common.
COMMON_SHARE = 0.0025
#: Ways to deal the shingles of a set before its empty segments are indexed too.
ATTEMPTS = 5
#: Nodes of a group that are compared as one chunk.
GROUP = 2000
#: Cost of comparing two sets, in index entries, and the share of shingles that unrelated documents have in common.
COMPARISON, COINCIDENCE = 300, 1e-6

_SUMMARY = "doc_id long, n_shingles long, node long, part int, print binary"


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of shingles and the component of similar documents that it belongs to.

    Texts are split at ASCII white space, with A-Z in lower case. A document's
    set has its distinct runs of `words` words, or all its words as one run if
    it has fewer. Two documents link when their intersection is at least
    `percent` hundredths of their union. `component_id` is the smallest `doc_id`
    reachable over links, the document's own included.

    A document without text or words has `n_shingles` 0 and links with nothing.
    Rows with equal `doc_id` each get a result; a null `doc_id` never names a
    component unless all its members have none. An empty table gives an empty one.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    found = stored(docs.mapInArrow(_summaries(words), _SUMMARY), "shingles")
    rows = found.where("part is null")
    nodes = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("size"))
    nodes = stored(nodes, "sets")
    bands = _bands(nodes.agg(F.max("size")).first()[0] or 1, percent)
    band = F.size(F.filter(F.array(*[F.lit(x) for x in bands]), lambda x: x < F.col("size")))
    plan = _plan(bands, dict(nodes.groupBy(band.alias("band")).count().collect()), percent)  # a number per band
    limit = max(8, int(COMMON_SHARE * rows.count()))
    merged = found.where("part is not null").select("part", "print").groupBy("part")
    common = np.ones(1 << COMMON_BITS, bool)
    for part, bits in merged.applyInArrow(per_group(_common, limit), "part int, bits binary").collect():  # of fixed size
        each = len(common) // COMMON_PARTS
        common[part * each : (part + 1) * each] = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)

    entries = docs.mapInArrow(
        _entries(words, partitions(spark), bands, plan, common), "slice int, keys binary, counts binary, nodes binary"
    )
    groups = stored(entries.groupBy("slice").applyInArrow(per_group(_groups), "members array<long>").distinct(), "groups")
    met = groups.select(F.explode("members").alias("node")).distinct()
    prints = rows.select("node", F.col("n_shingles").alias("size"), "print").join(met, "node", "left_semi")
    prints = stored(prints.dropDuplicates(["node"]), "prints")

    links = _links(_starred(groups, prints, percent), docs, nodes, words, percent)
    merged = stored(components(links), "components")
    large = groups.where(F.size("members") > 2)
    # Two rounds join each node to its likeliest partner, so that few pairs are left for the last, which tests them all.
    for nearest in (True, True, False):
        more = _links(_between(large, merged, prints, percent, nearest), docs, nodes, words, percent)
        if not more.isEmpty():
            links = links.unionByName(more)
            merged = stored(components(links), "components")
    named = nodes.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = named.join(least, "component").select("node", "component_id")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.join(ids, "node", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def _between(groups: DataFrame, merged: DataFrame, prints: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs of nodes of one group but different components, as far as their prints allow a link.

    With `nearest`, each node comes with its most similar partner alone.

    Groups are compared inside tasks. Of a large one, each task gets two chunks.
    """
    chunks = F.ceil(F.size("members") / GROUP).cast("int")
    rows = groups.select(F.xxhash64("members").alias("group"), chunks.alias("chunks"), F.explode("members").alias("node"))
    rows = rows.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = rows.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = rows.join(several.select("group"), "group", "left_semi").join(prints, "node")
    own = F.pmod(F.hash("node"), F.col("chunks"))
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    rows = rows.withColumn("group", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
    rows = rows.select("group", "node", "component", "size", "print").withColumn(
        "task", F.pmod("group", F.lit(4 * partitions(groups.sparkSession)))
    )
    return rows.groupBy("task").applyInArrow(per_group(_compared, percent, nearest), "a long, b long").distinct()


def _compared(percent: int, nearest: bool, table: pa.Table) -> pa.Table:
    group, node, component, size = (table[x].to_numpy() for x in ("group", "node", "component", "size"))
    prints = [np.frombuffer(x, np.uint8) for x in table["print"].to_pylist()]
    out = [np.empty((0, 2), np.int64)]
    for _, at in cut(np.argsort(group, kind="stable"), group):
        length = min(len(prints[i]) for i in at)
        bits = np.stack([_folded(prints[i], length) for i in at]).view(np.uint64)
        for i, x in enumerate(at):
            start = 0 if nearest else i + 1
            rest, differ = at[start:], np.bitwise_count(bits[i] ^ bits[start:]).sum(axis=1, dtype=np.int64)
            near = (differ * (100 + percent) <= (size[x] + size[rest]) * (100 - percent)) & (component[x] != component[rest])
            near &= np.minimum(size[x], size[rest]) * 100 >= np.maximum(size[x], size[rest]) * percent
            found = node[rest[near]]
            if nearest and len(found):
                found = found[[np.argmin(differ[near])]]
            out.append(np.stack([np.minimum(node[x], found), np.maximum(node[x], found)], axis=1))
    pairs = np.unique(np.concatenate(out), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _starred(groups: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """Pairs of each group's first node with its others, as far as their prints allow a link."""
    first = F.col("members")[0].alias("a")
    pairs = groups.select(first, F.explode(F.slice("members", 2, F.size("members"))).alias("b")).distinct()
    for side in ("a", "b"):
        own = [F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("print").alias(f"print_{side}")]
        pairs = pairs.join(prints.select(*own), side)
    pairs = pairs.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
    return pairs.mapInArrow(_possible(percent), "a long, b long")


def _links(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose sets reach the threshold."""
    pairs = stored(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = nodes.join(wanted, "node", "left_semi").select(F.col("first").alias("doc_id"))
    found = docs.join(ids, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))  # rows without an id can't be looked up
    sets = found.where("text is not null").mapInArrow(_sets(words), "node long, shingles binary")
    sets = stored(sets.join(wanted, "node", "left_semi").dropDuplicates(["node"]), "shingles")
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return stored(pairs.mapInArrow(_similar(percent), "a long, b long"), "links")


def _possible(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size_a"].to_numpy() + batch["size_b"].to_numpy()
            differ = [_difference(x, y) for x, y in zip(batch["print_a"], batch["print_b"], strict=True)]
            keep = np.array(differ, np.int64) * (100 + percent) <= sizes * (100 - percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _similar(percent: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for i, (x, y) in enumerate(zip(batch["set_a"], batch["set_b"], strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep[i] = 100 * both >= percent * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _print(found: np.ndarray) -> bytes:
    """For each cell of a table of four bits or more per shingle, whether an odd number of shingles falls into it."""
    bits = max(6, int(4 * len(found)).bit_length())
    cells = (mixed(found) & np.uint64((1 << bits) - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=1 << bits) & 1).astype(np.uint8)).tobytes()


def _folded(bits: np.ndarray, length: int) -> np.ndarray:
    """A print as it would be with fewer cells."""
    while len(bits) > length:
        bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
    return bits


def _difference(a: pa.Scalar, b: pa.Scalar) -> int:
    """The least number of shingles that two sets with these prints can differ in."""
    a, b = (np.frombuffer(x.as_buffer(), np.uint8) for x in (a, b))
    length = min(len(a), len(b))
    return int(np.bitwise_count(_folded(a, length) ^ _folded(b, length)).sum(dtype=np.int64))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    found = hashed((text or b"").lower().split())
    return np.unique(windows(found, min(words, len(found)))) if len(found) else np.empty(0, np.uint64)


def _node(found: np.ndarray) -> int:
    return int(np.bitwise_xor.reduce(mixed(found + np.uint64(1)))) - (1 << 63) if len(found) else 0


def _sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in chunks(batch["text"]):
                found = [shingles(x, words) for x in texts(batch["text"][some])]
                nodes = pa.array([_node(x) for x in found], pa.int64())
                yield pa.record_batch([nodes, pa.array([x.tobytes() for x in found], pa.binary())], ["node", "shingles"])

    return run


def _summaries(words: int) -> Callable:
    """A row per document, then the task's sketch of how many documents have a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "node", "part", "print"]
        counts = np.zeros(1 << COMMON_BITS, np.uint32)
        for batch in batches:
            sizes, nodes, prints = [], [], []
            for text in texts(batch["text"]):
                found = shingles(text, words)
                sizes.append(len(found))
                nodes.append(_node(found))
                prints.append(_print(found))
                np.add.at(counts, _cell(found), 1)
            columns = [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.nulls(len(batch), pa.int32())]
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *columns, pa.array(prints, pa.binary())], names)
        if counts.any():
            rows = [x.tobytes() for x in np.split(counts, COMMON_PARTS)]
            none = pa.nulls(len(rows), pa.int64())
            yield pa.record_batch([none, none, none, pa.array(range(len(rows)), pa.int32()), pa.array(rows, pa.binary())], names)

    return run


def _cell(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COMMON_BITS)).astype(np.int64)


def _common(limit: int, table: pa.Table) -> pa.Table:
    total = np.zeros((1 << COMMON_BITS) // COMMON_PARTS, np.int64)
    for counts in table["print"]:
        total += np.frombuffer(counts.as_buffer(), np.uint32)
    bits = np.packbits(total > limit).tobytes()
    return pa.table({"part": table["part"][:1], "bits": pa.array([bits], pa.binary())})


def _bands(largest: int, percent: int) -> list[int]:
    """The largest size of each band; a set's similar sets lie in its own band or the next."""
    out = [1]
    while out[-1] < largest:
        out.append(max(out[-1] + 1, out[-1] * 100 // percent))
    return out


def _plan(bands: list[int], numbers: dict[int, int], percent: int) -> np.ndarray:
    """For each band: the differences that a segment may have (0 or 1), the segments, and those that may be empty."""
    out = []
    for band, high in enumerate(bands):
        low = bands[band - 1] + 1 if band else 1
        most = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
        number = numbers.get(band, 0) + numbers.get(band + 1, 0)
        costs = []
        for allowed in (0, 1):
            least = most // (allowed + 1) + 1
            for segments in range(least, 2 * least + 3):
                each = low / segments
                weak = segments * np.exp(-each) * (1 + allowed * each)
                spare = segments - least
                if spare >= weak + 2 * weak**0.5 or segments == 2 * least + 2:
                    break
            unrelated = segments * COINCIDENCE * each * np.exp(-2 * each) * (1 + allowed * 2 * each)
            costs.append((segments + allowed * high + COMPARISON * number * unrelated, allowed, segments, spare))
        out.append(min(costs)[1:])
    return np.array(out, np.int64)


def _entries(words: int, slices: int, bands: list[int], plan: np.ndarray, common: np.ndarray) -> Callable:
    index = _Index(bands, plan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("slice", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("nodes", pa.binary())])
        for batch in batches:
            for some in chunks(batch["text"]):
                sets = {_node(x): x for x in (shingles(t, words) for t in texts(batch["text"][some])) if len(x)}
                if not sets:
                    continue
                nodes = np.array(list(sets), np.int64)
                found, doc = index.entries(list(sets.values()), common)
                order = np.argsort(doc, kind="stable")
                found, doc = found[order], doc[order]
                part = ((found >> np.uint64(32)) % np.uint64(slices)).astype(np.int32)
                out = []
                for key, at in cut(np.argsort(part, kind="stable"), part):
                    owner = doc[at]
                    new = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
                    counts = np.diff(np.r_[new, len(owner)]).astype("<u4")
                    out.append((key, found[at].astype("<u4").tobytes(), counts.tobytes(), nodes[owner[new]].tobytes()))
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*out, strict=True), schema.types, strict=True)], schema=schema)

    return run


class _Index:
    """Index entries of sets. The lowest bit of an entry tells whether the set is of the band that the entry belongs to."""

    def __init__(self, bands: list[int], plan: np.ndarray):
        self.highs = np.array(bands)
        self.allowed, self.segments, self.spare = plan.T

    def entries(self, sets: list[np.ndarray], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([len(x) for x in sets])
        own = np.searchsorted(self.highs, sizes)
        flat = np.concatenate(sets)
        starts = np.cumsum(sizes) - sizes
        keys, docs = [], []
        for lower in (0, 1):
            doc = np.flatnonzero(own >= lower)
            for attempt in range(ATTEMPTS):
                if not len(doc):
                    break
                found, at, weak = self._deal(flat, starts[doc], sizes[doc], own[doc] - lower, attempt, None if attempt else common)
                keys.append(found & ~np.uint64(1) | np.uint64(1 - lower))
                docs.append(doc[at])
                doc = doc[weak > self.spare[own[doc] - lower]]
        return np.concatenate(keys), np.concatenate(docs)

    def _deal(self, flat, starts, sizes, band, attempt, common) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries, their sets, and for each set how many segments are too empty to count on."""
        doc = np.repeat(np.arange(len(sizes)), sizes)
        token = flat[np.arange(len(doc)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)]
        if common is not None:
            rare = ~common[_cell(token)]
            doc, token = doc[rare], token[rare]
        segments = self.segments[band]
        salt = mixed(band.astype(np.uint64) * np.uint64(ATTEMPTS) + np.uint64(attempt + 1))
        place = (mixed(token ^ salt[doc]) >> np.uint64(32)) * segments[doc].astype(np.uint64) >> np.uint64(32)
        offsets = np.cumsum(segments) - segments
        place = offsets[doc] + place.astype(np.int64)
        total, worth = np.zeros(segments.sum(), np.uint64), mixed(token)
        np.add.at(total, place, worth)
        count = np.bincount(place, minlength=len(total))
        owner = np.repeat(np.arange(len(sizes)), segments)
        name = joined(salt[owner], (np.arange(len(total)) - offsets[owner]).astype(np.uint64))
        allowed = self.allowed[band]
        weak = np.bincount(owner, count <= allowed[owner], minlength=len(sizes))
        least = 0 if attempt == ATTEMPTS - 1 else 1
        full, less = count >= least, (allowed[doc] == 1) & (count[place] > least)
        entries = np.concatenate([joined(total[full], name[full]), joined(total[place[less]] - worth[less], name[place[less]])])
        return entries, np.concatenate([owner[full], doc[less]]), weak


def _groups(table: pa.Table) -> pa.Table:
    """The distinct groups of nodes that share an entry."""
    keys = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["keys"]])
    nodes = np.concatenate([np.repeat(np.frombuffer(n.as_buffer(), np.int64), np.frombuffer(c.as_buffer(), "<u4")) for n, c in zip(table["nodes"], table["counts"], strict=True)])
    order = np.argsort(keys >> 1)
    key = keys[order] >> 1
    starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    ends = np.r_[starts[1:], len(key)]
    found = {}
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
        if (keys[order[a:b]] & 1).any():
            members = np.unique(nodes[order[a:b]])
            if len(members) > 1:
                found[members.tobytes()] = members
    return pa.table({"members": pa.array(list(found.values()), pa.list_(pa.int64()))})


def near_duplicate_documents(spark, folder: str) -> DataFrame:
    """Per document of the corpus its component of documents with a Jaccard similarity of 0.8 or more."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
