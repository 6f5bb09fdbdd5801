"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from punctuality.llm.blocks import chunks
from punctuality.llm.store import stored

#: Pieces that one task packs together. Each such group leaves about one sequence partly empty.
GROUP = 20_000
#: Bins that the local search fails to empty before it ends.
PATIENCE = 8
#: How the byte-level vocabulary splits text before it merges pairs.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: White space that is too long to be split by the pattern, which looks ahead from every place of it.
LONG_SPACE = re.compile(r"([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,})")
END = 2


def byte_vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the 50k byte-level vocabulary, from a folder of tokenizer files (default: TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def token_pieces(docs: DataFrame, ranks: bytes, length: int = 1024, end: int = END, ids: bool = False) -> DataFrame:
    """The documents' token ids, each document's followed by `end`, in pieces of at most `length`.

    Only documents of more than `length` ids are cut; their first piece takes
    what the full ones leave. Returns `doc_id`, `piece` (from 0), `start`,
    `length`, `ids_crc32` (of the ids as little-endian 32-bit numbers) and, on
    demand, `ids`. A null text counts as empty: one piece with `end` alone.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    return docs.select("doc_id", "text").mapInArrow(_tokenized(ranks, length, end, ids), schema)


def pack(pieces: DataFrame, length: int = 1024, group: int = GROUP) -> DataFrame:
    """`pieces` with the `sequence_id` and the `offset` that each gets; sequences hold at most `length` ids.

    Full pieces are sequences by themselves. The others are dealt into groups of
    about `group`, and each group is packed by best fit and then by local search.
    Only lengths are dealt; all columns of `pieces` pass through, but for
    `sequence_id` and `offset`, which are replaced. An empty table gives an empty table.
    """
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    pieces = stored(pieces.withColumn("piece_number", F.monotonically_increasing_id()), "pieces")
    whole = pieces.where(F.col("length") >= length)
    whole = whole.withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long"))
    rest = pieces.where(F.col("length") < length)
    groups = -(-rest.count() // group)
    by = F.pmod(F.xxhash64("piece_number"), F.lit(max(1, groups))).alias("group")
    places = rest.select("piece_number", "length").groupBy(by).applyInArrow(_per_key(length), "piece_number long, sequence_id long, offset long")
    return whole.unionByName(rest.join(places, "piece_number")).select(*columns, "sequence_id", "offset")


def _per_key(length: int) -> Callable:
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        bins = pack_sizes(sizes.tolist(), length)
        sequence, offset = np.empty((2, len(sizes)), np.int64)
        for number, members in enumerate(bins):
            sequence[members] = (key[0].as_py() << 32) + number
            offset[members] = np.cumsum(sizes[members]) - sizes[members]
        return pa.table({"piece_number": table["piece_number"], "sequence_id": sequence, "offset": offset})

    return run


def pack_sizes(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers, as few as best fit and a local search find.

    The search empties one bin after the other, the emptiest first. Each step
    moves an item to another underfull bin or exchanges it for one or two smaller
    ones, so that the other bin gets fuller and the sum of squared fills grows.
    """
    bins = _best_fit(sizes, capacity)
    fill = np.array([sum(sizes[i] for i in x) for x in bins], np.int64)
    stuck = np.zeros(len(bins), bool)
    while stuck.sum() < PATIENCE:
        open_bins = np.flatnonzero((fill < capacity) & (fill > 0))
        least = -(-int(fill[open_bins].sum()) // capacity)
        sources = open_bins[~stuck[open_bins]]
        if len(open_bins) <= least or not len(sources):
            break
        source = sources[np.argmin(fill[sources])]
        stuck[source] = not _emptied(source, bins, fill, open_bins[open_bins != source], sizes, capacity)
    return [x for x in bins if x]


def _best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    bins: list[list[int]] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s: some bin has a space of s
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        if fitting := spaces >> size:
            space = size + (fitting & -fitting).bit_length() - 1
            number = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
            bins[number].append(item)
        else:
            space, number = capacity, len(bins)
            bins.append([item])
        by_space[space - size].append(number)
        if space > size:
            spaces |= 1 << space - size
    return bins


def _emptied(source: int, bins: list[list[int]], fill: np.ndarray, others: np.ndarray, sizes: list[int], capacity: int) -> bool:
    """Moves items out of a bin as long as another bin gets fuller than it was; true if the bin ends up empty."""
    items = [(b, i, sizes[i]) for b in others for i in bins[b]]
    where, item, size = (np.array(x, np.int64) for x in zip(*items, strict=True)) if items else np.empty((3, 0), np.int64)
    pairs = [(b, i, j, sizes[i] + sizes[j]) for b in others for n, i in enumerate(bins[b]) for j in bins[b][:n]]
    pair_at, first, second, both = (np.array(x, np.int64) for x in zip(*pairs, strict=True)) if pairs else np.empty((4, 0), np.int64)
    changed = np.zeros(len(fill), bool)
    while bins[source]:
        best = None
        for mine in sorted(bins[source], key=lambda i: -sizes[i]):
            x = sizes[mine]
            room = others[(capacity - fill[others] >= x) & ~changed[others]]
            if len(room):
                best = (x, room[np.argmax(fill[room])], mine, [])
                break
            for at, total, given in ((where, size, (item,)), (pair_at, both, (first, second))):
                gain = np.where((total < x) & (x - total <= capacity - fill[at]) & ~changed[at], x - total, 0)
                if len(gain) and gain[k := int(np.argmax(gain))] > (best[0] if best else 0):
                    best = (int(gain[k]), at[k], mine, [int(g[k]) for g in given])
        if best is None:
            break
        gain, other, mine, back = best
        bins[source] = [i for i in bins[source] if i != mine] + back
        bins[other] = [i for i in bins[other] if i not in back] + [mine]
        fill[source] -= gain
        fill[other] += gain
        changed[other] = True  # its items are listed anew on the next turn
    return not bins[source]


def encoder(ranks: bytes) -> Callable[[str], np.ndarray]:
    """Gives the ids of a text, control tokens included."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    split, whole = (tiktoken.Encoding("bytes", pat_str=x, mergeable_ranks=merges, special_tokens=SPECIAL) for x in (PATTERN, "(?s).+"))

    def encode(text: str) -> np.ndarray:
        found, parts = [], LONG_SPACE.split(text)
        # Long white space is one piece, but for its last character, which goes with what follows.
        for at in range(1, len(parts), 2):
            end = len(parts[at]) - (parts[at + 1] != "")
            found += [split.encode_to_numpy(parts[at - 1], allowed_special="all"), whole.encode_to_numpy(parts[at][:end])]
            parts[at + 1] = parts[at][end:] + parts[at + 1]
        return np.concatenate([*found, split.encode_to_numpy(parts[-1], allowed_special="all")])

    return encode


def _tokenized(ranks: bytes, length: int, end: int, with_ids: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
        for batch in (batch.slice(x.start, x.stop - x.start) for batch in batches for x in chunks(batch["text"])):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), end).astype("<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids), length), len(ids)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    some = ids[a:b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(some.tobytes()), *[some.astype(np.int32)] * with_ids))
            if rows:
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=False)], names)

    return run


def packed_documents(spark, folder: str) -> DataFrame:
    """Every piece of the corpus's documents with its place in a sequence of 1024 token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack(token_pieces(docs, byte_vocabulary()))
