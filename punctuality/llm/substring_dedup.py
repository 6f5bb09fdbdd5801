"""Removal of word sequences that an earlier document already has.

Every run of `words` consecutive words is a window. A word goes when a window
that covers it also starts in a document with a smaller `doc_id`; windows are
judged on the texts as they came in.

Most windows occur once, so a count-min sketch goes before the exact work:

1. Each block of documents sends, per slice of the hash range, the sketch cells
   that its windows touch. The slices merge these partition sketches and answer
   with the cells counted twice or more. A sketch only overestimates, so no
   repeated window is lost.
2. Each block sends the digest and smallest document of those windows alone; the
   slices group them exactly and answer, bit by bit, which ones an earlier
   document has.
3. Each block cuts its texts.

A block sends a window once, however many of its documents share it, so a
passage in a third of all documents costs one entry per block. Digests have 64
bits, besides the independent bits that choose the slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from punctuality.llm.blocks import block_of, cut, hashed, joined, partitions, per_group, per_pair, texts, windows

#: Cells in a row of a slice's sketch, as a power of two, and the rows.
CELL_BITS, ROWS = 24, 2

_BLOCK = "_dedup_block"
_LAST = np.iinfo(np.int64).max
_WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")
_SALT = np.uint64(0xA0761D6478BD642F)
_REPLY = f"{_BLOCK} int, part int, exact boolean, data array<binary>"


def remove_repeated_passages(docs: DataFrame, words: int = 13, blocks: int | None = None) -> DataFrame:
    """`docs` with repeated passages cut from `text`, and `n_words` and `n_removed` per row.

    `docs` needs `doc_id` (long) and `text`; its other columns pass through, but
    for columns named `n_words` or `n_removed`, which are replaced. Kept words
    keep the white space after them. A null text stays null and has no words. A
    null `doc_id` counts as larger than all others; rows that share a `doc_id`
    never count as earlier than each other. An empty table gives an empty table.

    `blocks` is the number of document blocks, each of which one task holds in
    memory; by default twice the session's shuffle partitions.
    """
    slices = partitions(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    dealt = docs.withColumn(_BLOCK, block_of(blocks or 2 * slices, "doc_id", "text"))
    by_block = dealt.groupBy(_BLOCK)
    cells = by_block.applyInArrow(per_group(_sketch, words, slices), f"part int, {_BLOCK} int, once array<binary>, twice array<binary>")
    repeated = cells.groupBy("part").applyInArrow(per_group(_merge), _REPLY)
    exact = by_block.cogroup(repeated.groupBy(_BLOCK)).applyInArrow(
        per_pair(_candidates, words, slices), f"part int, {_BLOCK} int, digests binary, docs binary"
    )
    replies = repeated.unionByName(exact.groupBy("part").applyInArrow(per_group(_earliest), _REPLY))
    counts = [StructField("n_words", LongType()), StructField("n_removed", LongType())]
    return by_block.cogroup(replies.groupBy(_BLOCK)).applyInArrow(
        per_pair(_cut_texts, words, slices), StructType([*docs.schema.fields, *counts])
    )


class _Windows:
    """The windows of a block of documents, in the order of doc_id."""

    def __init__(self, table: pa.Table, words: int, slices: int):
        ids = table["doc_id"].cast(pa.int64()).fill_null(_LAST).to_numpy()
        self.rows = np.argsort(ids, kind="stable")
        self.ids = ids[self.rows]
        found = texts(table["text"])
        split = [(found[i] or b"").split() for i in self.rows]
        self.sizes = np.fromiter(map(len, split), np.int64, len(split))
        self.offsets = np.cumsum(self.sizes) - self.sizes
        flat = hashed([word for doc in split for word in doc])
        each = np.maximum(self.sizes - words + 1, 0)
        self.doc = np.repeat(np.arange(len(split)), each)
        self.start = np.arange(each.sum()) + np.repeat(self.offsets - (np.cumsum(each) - each), each)
        found = windows(flat, words)
        self.digest = found[self.start] if len(found) else found
        other = joined(self.digest, flat[self.start] ^ _SALT)
        self.slice = (other % np.uint64(slices)).astype(np.int64)

    def cells(self, row: int) -> np.ndarray:
        """For each window its cell in a row of its slice's sketch, with the slice in the upper bits."""
        shift = np.uint64(64 - CELL_BITS * (row + 1))
        cell = (self.digest >> shift).astype(np.int64) & ((1 << CELL_BITS) - 1)
        return self.slice << CELL_BITS | cell


def _packed(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as the sizes of runs with equal upper bits, then the lower 16 bits."""
    runs = np.bincount(cells >> 16, minlength=1 << CELL_BITS - 16)
    return runs.astype("<u4").tobytes() + cells.astype("<u2").tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    head = 4 << CELL_BITS - 16
    runs = np.frombuffer(data[:head], "<u4")
    return np.repeat(np.arange(len(runs)) << 16, runs) | np.frombuffer(data[head:], "<u2")


def _parts(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(slice, cells) of sorted cells."""
    for part, at in cut(np.arange(len(cells)), cells >> CELL_BITS):
        yield part, cells[at] & ((1 << CELL_BITS) - 1)


def _sketch(words: int, slices: int, table: pa.Table) -> pa.Table:
    block, found = table[_BLOCK][0].as_py(), _Windows(table, words, slices)
    rows: dict[int, tuple[list[bytes], list[bytes]]] = {}
    for row in range(ROWS):
        cells, counts = np.unique(found.cells(row), return_counts=True)
        twice = dict(_parts(cells[counts > 1]))
        for part, some in _parts(cells):
            once, more = rows.setdefault(part, ([], []))
            once.append(_packed(some))
            more.append(_packed(twice.get(part, some[:0])))
    out, kind = [(part, block, *x) for part, x in rows.items()], pa.list_(pa.binary())
    return _table(out, ("part", pa.int32()), (_BLOCK, pa.int32()), ("once", kind), ("twice", kind))


def _merge(table: pa.Table) -> pa.Table:
    """Adds up a slice's sketch over all blocks, and tells each of them which of its cells hold two windows or more."""
    blocks = table[_BLOCK].to_pylist()
    answers: list[list[bytes]] = [[] for _ in blocks]
    for row in range(ROWS):
        seen, repeated = np.zeros((2, 1 << CELL_BITS), bool)
        for once, twice in zip(table["once"], table["twice"], strict=True):
            cells = _unpacked(once[row].as_py())
            repeated[cells] |= seen[cells]
            repeated[_unpacked(twice[row].as_py())] = True
            seen[cells] = True
        for answer, once in zip(answers, table["once"], strict=True):
            cells = _unpacked(once[row].as_py())
            answer.append(_packed(cells[repeated[cells]]))
    part = table["part"][0].as_py()
    return _replies([(block, part, False, data) for block, data in zip(blocks, answers, strict=True)])


class _Repeated:
    """The distinct windows of a block that the sketch counts as repeated, in the order of slice and digest."""

    def __init__(self, found: _Windows, replies: pa.Table):
        keep = np.ones(len(found.digest), bool)
        cells: list[list[np.ndarray]] = [[] for _ in range(ROWS)]
        for part, exact, data in zip(*(replies[x].to_pylist() for x in ("part", "exact", "data")), strict=True):
            if not exact:
                for row, some in enumerate(data):
                    cells[row].append(part << CELL_BITS | _unpacked(some))
        for row, some in enumerate(cells):
            keep &= _among(found.cells(row), np.concatenate([np.empty(0, np.int64), *some]))
        at = np.flatnonzero(keep)
        self.at = at[np.lexsort((found.digest[at], found.slice[at]))]  # stable: the smallest doc_id stays first
        digest = found.digest[self.at]
        new = np.r_[True, digest[1:] != digest[:-1]] if len(at) else np.empty(0, bool)
        self.group = np.cumsum(new) - 1
        self.digest = digest[new]
        self.slice = found.slice[self.at][new]
        self.first = found.ids[found.doc[self.at]][new]


def _among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether each key is wanted, by a bit table that lets a few others through, always the same ones."""
    bits = max(10, int(16 * len(wanted)).bit_length())
    place = lambda x: (x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)
    table = np.zeros(1 << bits, bool)
    table[place(wanted)] = True
    return table[place(keys)]


def _candidates(words: int, slices: int, table: pa.Table, replies: pa.Table) -> pa.Table:
    out = []
    if len(table) and len(replies):
        block, found = table[_BLOCK][0].as_py(), _Repeated(_Windows(table, words, slices), replies)
        for part, at in cut(np.arange(len(found.slice)), found.slice):
            first = found.first[at]
            low = int(first.min())
            kind = "<u4" if int(first.max()) - low < 1 << 32 else "<u8"
            ids = np.int64(low).tobytes() + (first - low).astype(kind).tobytes()
            out.append((part, block, found.digest[at].tobytes(), ids))
    return _table(out, ("part", pa.int32()), (_BLOCK, pa.int32()), ("digests", pa.binary()), ("docs", pa.binary()))


def _earliest(table: pa.Table) -> pa.Table:
    """Tells each block which of its windows a document before its own first one has."""
    digests = [np.frombuffer(x.as_py(), np.uint64) for x in table["digests"]]
    docs = []
    for digest, x in zip(digests, table["docs"], strict=True):
        data = x.as_py()
        kind = "<u4" if len(data) - 8 == 4 * len(digest) else "<u8"
        docs.append(np.frombuffer(data[8:], kind).astype(np.int64) + np.frombuffer(data[:8], np.int64))
    digest, doc = np.concatenate(digests), np.concatenate(docs)
    order = np.argsort(digest)
    new = np.r_[True, digest[order][1:] != digest[order][:-1]]
    first = np.minimum.reduceat(doc[order], np.flatnonzero(new))
    earlier = np.empty(len(doc), bool)
    earlier[order] = first[np.cumsum(new) - 1] < doc[order]
    part, ends = table["part"][0].as_py(), np.cumsum([len(x) for x in digests])
    each = zip(table[_BLOCK].to_pylist(), np.split(earlier, ends[:-1]), strict=True)
    return _replies([(block, part, True, [np.packbits(x).tobytes()]) for block, x in each])


def _cut_texts(words: int, slices: int, table: pa.Table, replies: pa.Table) -> pa.Table:
    found = _Windows(table, words, slices)
    gone = np.zeros(int(found.sizes.sum()) + 1, np.int64)
    if len(replies):
        again = _Repeated(found, replies)
        earlier = np.zeros(len(again.digest), bool)
        bits = {p: d[0] for p, e, d in zip(*(replies[x].to_pylist() for x in ("part", "exact", "data")), strict=True) if e}
        for part, at in cut(np.arange(len(again.slice)), again.slice):
            earlier[at] = np.unpackbits(np.frombuffer(bits[part], np.uint8), count=len(at)).astype(bool)
        doc = found.ids[found.doc[again.at]]
        start = found.start[again.at[earlier[again.group] | (doc > again.first[again.group])]]
        np.add.at(gone, start, 1)
        np.add.at(gone, start + words, -1)
    gone = np.cumsum(gone)[:-1] > 0
    removed = np.add.reduceat(np.r_[gone, False], np.r_[found.offsets, len(gone)], dtype=np.int64)[:-1] * (found.sizes > 0)
    out, n_words, n_removed = texts(table["text"]), np.zeros((2, len(table)), np.int64)[0], np.zeros(len(table), np.int64)
    n_words[found.rows], n_removed[found.rows] = found.sizes, removed
    for i in np.flatnonzero(removed):
        row, at = found.rows[i], found.offsets[i]
        text, kept = out[row], ~gone[at : at + found.sizes[i]]
        pieces = _WORD.findall(text)
        lead = text[: len(text) - sum(map(len, pieces))]
        out[row] = lead + b"".join(x for x, keep in zip(pieces, kept, strict=True) if keep)
    place = table.column_names.index("text")
    table = table.set_column(place, "text", pa.array(out, pa.binary()).cast(table.schema.field("text").type))
    table = table.drop_columns([_BLOCK])
    return table.append_column("n_words", pa.array(n_words)).append_column("n_removed", pa.array(n_removed))


def _table(rows: list[tuple], *columns: tuple[str, pa.DataType]) -> pa.Table:
    schema = pa.schema(columns)
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], x.type) for i, x in enumerate(schema)], schema=schema)


def _replies(rows: list[tuple]) -> pa.Table:
    return _table(rows, (_BLOCK, pa.int32()), ("part", pa.int32()), ("exact", pa.bool_()), ("data", pa.list_(pa.binary())))


def passages_removed(spark, folder: str) -> DataFrame:
    """Per document of the corpus: its words, how many repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
