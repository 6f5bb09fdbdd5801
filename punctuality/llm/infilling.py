"""Fill-in-the-middle examples: a text is cut in three and put in another order, so that a model learns to fill gaps.

Half of what a code or text assistant does is to write between what stands
before and after the cursor. A left-to-right model learns it from texts whose
middle comes last:

    <P>prefix<S>suffix<M>middle        (form psm)
    <S>suffix<P>prefix<M>middle        (form spm)

Some texts stay as they are (form plain), so that ordinary writing isn't unlearnt.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from punctuality.llm.blocks import chunks

#: What stands before the prefix, the suffix and the middle. None may be part of another.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes of text that a task takes apart at a time; each needs about 30 bytes of memory.
CHUNK_BYTES = 4_000_000


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20, marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of `docs`.

    Both cuts fall anywhere between the `n` code points of a text with equal
    chance, drawn from `seed` and `doc_id`, so reruns agree and rows with one id
    and text come out alike. `plain` percent of the texts stay as they are, and so do
    empty and null ones and those that hold a mark; their two lengths are null.
    Of the others, `suffix_first` percent take the form spm. A null id draws
    as an empty one. Only `doc_id` and `text` are read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select("doc_id", "text", digest.alias("digest")).select("doc_id", "text", *draws)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_in_chunks(100 - plain, suffix_first, marks), schema)


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of this form was made from."""
    prefix, suffix, middle = map(F.lit, marks)
    after = lambda mark: F.split_part(output, mark, F.lit(2))
    between = lambda mark, end: F.split_part(after(mark), end, F.lit(1))
    psm = F.concat(between(prefix, suffix), after(middle), between(suffix, middle))
    spm = F.concat(between(prefix, middle), after(middle), between(suffix, prefix))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def _in_chunks(plain_from: int, suffix_first: int, marks: tuple[str, str, str]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunks(batch["text"], CHUNK_BYTES):
                yield rearranged(batch.slice(rows.start, rows.stop - rows.start), plain_from, suffix_first, marks)

    return run


def rearranged(batch: pa.RecordBatch, plain_from: int, suffix_first: int, marks: tuple[str, str, str]) -> pa.RecordBatch:
    """The examples of one batch, made column by column."""
    text = pc.fill_null(batch["text"].cast(pa.large_string()), "")
    units = code_points(text)
    n = pc.list_value_length(units).to_numpy()
    cuts = np.sort([batch[f"draw{i}"].to_numpy() % (n + 1) for i in range(2)], axis=0)

    # Each unit's place within its own text says which of the three pieces it belongs to.
    owner = pc.list_parent_indices(units).to_numpy()
    place = np.arange(len(owner)) - units.offsets.to_numpy()[owner]
    role = (place >= cuts[0][owner]).astype(np.int8) + (place >= cuts[1][owner])
    flat = pc.list_flatten(units)
    pieces = []
    for number, size in enumerate((cuts[0], cuts[1] - cuts[0], n - cuts[1])):
        lists = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(size)], flat.filter(pa.array(role == number)))
        pieces.append(pc.binary_join(lists, pa.scalar("", pa.large_string())))

    before, behind, between = pieces[0], pieces[2], pieces[1]
    prefix, suffix, middle = (pa.scalar(mark, pa.large_string()) for mark in marks)
    join = lambda *parts: pc.binary_join_element_wise(*parts, pa.scalar("", pa.large_string()))
    psm, spm = join(prefix, before, suffix, behind, middle, between), join(suffix, behind, prefix, before, middle, between)

    plain = (n == 0) | (batch["draw2"].to_numpy() % 100 >= plain_from)
    for mark in marks:
        plain |= pc.match_substring(text, mark).to_numpy(zero_copy_only=False)
    first = batch["draw3"].to_numpy() % 100 < suffix_first
    form = np.where(plain, "plain", np.where(first, "spm", "psm"))
    output = pc.if_else(pa.array(plain), text, pc.if_else(pa.array(first), spm, psm))
    return pa.record_batch({
        "doc_id": batch["doc_id"], "n": pa.array(n, pa.int64()), "form": pa.array(form, pa.string()),
        "prefix_chars": pa.array(cuts[0], pa.int64(), mask=plain), "middle_chars": pa.array(cuts[1] - cuts[0], pa.int64(), mask=plain),
        "output": output.cast(pa.string()),
    })


def code_points(text: pa.LargeStringArray) -> pa.LargeListArray:
    """Each text as a list of its code points. They lie one after the other in the same buffer, which is not copied."""
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    used = np.frombuffer(data or b"", np.uint8)[: offsets[-1]]
    starts = np.flatnonzero((used[offsets[0] :] & 0xC0) != 0x80) + offsets[0]
    each = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, offsets[-1]]), data)
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), each)


def infilling_examples(spark, folder: str) -> DataFrame:
    """Every document's example, as digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
