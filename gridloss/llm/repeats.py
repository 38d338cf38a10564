"""Finding and removing token windows that occur more than once in a corpus, with bounded tasks.

1. All windows are filed under content-chosen anchors, one row per stretch of windows.
2. Anchors met once are dropped: none of their windows can repeat, unless the
   stretch repeats within itself.
3. Equal stretches become one row that counts its copies, so a passage copied a
   million times costs as much as one copied twice.
4. The tokens of each distinct stretch are fetched once, and the stretches of an
   anchor meet in one task, where a suffix structure finds equal windows.  Where
   an anchor has more different stretches than a task should hold, its windows
   are filed anew under longer anchors beforehand, up to whole windows.
5. What was found goes back to every copy of a stretch.

Null texts count as empty.  Rows that agree in id and text share their findings
and still count as two documents; documents without an id come last in order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloss.llm.corpus import saved, text_or_empty
from gridloss.llm.windows import stretches

_LAST = (1 << 63) - 1
_DOCUMENT = ["text_hash", "n_bytes"]
_STRETCH = pa.schema(
    [
        ("text_hash", pa.int64()),
        ("n_bytes", pa.int32()),
        ("doc_order", pa.int64()),
        ("start", pa.int32()),
        ("windows", pa.int32()),
        ("anchor", pa.int64()),
        ("content", pa.int64()),
        ("inner", pa.bool_()),
    ]
)
_STRETCH_DDL = (
    "text_hash long, n_bytes int, doc_order long, start int, windows int, anchor long, content long, inner boolean"
)
_RUN = pa.struct(
    [("skip", pa.int32()), ("windows", pa.int32()), ("first_doc", pa.int64()), ("first_start", pa.int32())]
)
_RUN_DDL = "struct<skip:int,windows:int,first_doc:long,first_start:int>"


@dataclass(frozen=True)
class Windows:
    """What a token is, how many make a window, and how equal windows are found.

    ``tokens`` turns the UTF-8 bytes of a text into an array; ``kept`` puts the
    tokens that a mask leaves together again.  ``first_equal`` maps (tokens,
    ascending window starts, window) to the index of the first equal window.
    ``task_tokens`` bounds what one anchor may bring into a task.
    """

    tokens: Callable[[bytes], np.ndarray]
    kept: Callable[[bytes, np.ndarray], bytes]
    first_equal: Callable[[np.ndarray, np.ndarray, int], np.ndarray]
    window: int
    gram: int
    task_tokens: int = 2_000_000


def keyed(docs: DataFrame) -> DataFrame:
    """Text and all other columns (as the struct ``doc``), with keys that tell documents apart."""
    text = text_or_empty()
    return docs.select(
        F.struct(*[c for c in docs.columns if c != "text"]).alias("doc"),
        text.alias("text"),
        F.coalesce("doc_id", F.lit(_LAST)).cast("long").alias("doc_order"),
        F.xxhash64("doc_id", text).alias("text_hash"),
        F.octet_length(text).alias("n_bytes"),
    )


def text_slices(batches: Iterator[pa.RecordBatch], most: int = 1 << 20):
    """Slices of the batches with about ``most`` bytes of text, or one row, and their texts in UTF-8."""
    for batch in batches:
        ends, begin = np.cumsum(batch.column("n_bytes").to_numpy(), dtype=np.int64), 0
        while begin < len(ends):
            done = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, done + most, "right")))
            part = batch.slice(begin, end - begin)
            yield part, part.column("text").cast(pa.binary()).to_pylist()
            begin = end


def whole_groups(batches: Iterator[pa.RecordBatch], column: str, most: int) -> Iterator[pa.Table]:
    """Tables of whole groups from batches sorted by ``column``, cut after about ``most`` bytes."""
    held, size, last = [], 0, None
    for batch in batches:
        keys = batch.column(column).to_numpy()
        edges = (np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()
        each, begin = batch.nbytes / max(1, len(keys)), 0
        for edge in [0, *edges] if held and len(keys) and keys[0] != last else edges:
            if size + (edge - begin) * each >= most:
                yield pa.Table.from_batches([*held, batch.slice(begin, edge - begin)])
                held, size, begin = [], 0, edge
        if begin < len(keys):
            held.append(batch.slice(begin))
            size += (len(keys) - begin) * each
            last = keys[-1]
    if held:
        yield pa.Table.from_batches(held)


def _hashes(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    raw, size, digest = memoryview(tokens.tobytes()), tokens.itemsize, xxhash.xxh3_64_intdigest
    spans = zip((starts * size).tolist(), (ends * size).tolist(), strict=True)
    return np.array([digest(raw[a:b]) for a, b in spans], np.uint64).view(np.int64)


def _cut(documents: DataFrame, how: Windows) -> DataFrame:
    """One row per stretch of windows."""

    def cut(batches):
        for part, texts in text_slices(batches):
            arrays = [how.tokens(t) for t in texts]
            bounds = np.concatenate(([0], np.cumsum([len(a) for a in arrays])))
            tokens = np.concatenate(arrays)
            starts, counts, anchors, inner = stretches(tokens, bounds, how.window, how.gram)
            owner = np.searchsorted(bounds, starts, "right") - 1
            content = _hashes(tokens, starts, starts + counts + how.window - 1)
            columns = [part.column(c).take(pa.array(owner)) for c in (*_DOCUMENT, "doc_order")]
            columns += [pa.array(x.astype(np.int32)) for x in (starts - bounds[owner], counts)]
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, (anchors, content, inner))], schema=_STRETCH)

    return documents.select("text", *_DOCUMENT, "doc_order").mapInArrow(cut, _STRETCH_DDL)


def _with_cuts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents that hold ``wanted`` stretches, with the list of those."""
    cuts = wanted.groupBy(*_DOCUMENT).agg(
        F.collect_list(F.struct("start", "windows", "anchor", "content", "copies")).alias("cuts")
    )
    return documents.select("text", *_DOCUMENT, "doc_order").dropDuplicates(_DOCUMENT).join(cuts, _DOCUMENT)


def _cut_again(documents: DataFrame, wanted: DataFrame, how: Windows, gram: int) -> DataFrame:
    """The windows of the ``wanted`` stretches, filed under anchors of ``gram`` tokens."""

    def cut(batches):
        for part, texts in text_slices(batches):
            for i, text in enumerate(texts):
                tokens, same = how.tokens(text), [part.column(c)[i].as_py() for c in (*_DOCUMENT, "doc_order")]
                pieces = [(c["start"], c["start"] + c["windows"] + how.window - 1) for c in part.column("cuts")[i].as_py()]
                begins = np.array([a for a, _ in pieces])
                bounds = np.concatenate(([0], np.cumsum([b - a for a, b in pieces])))
                tokens = np.concatenate([tokens[a:b] for a, b in pieces])
                starts, counts, anchors, inner = stretches(tokens, bounds, how.window, gram)
                content = _hashes(tokens, starts, starts + counts + how.window - 1)
                owner = np.searchsorted(bounds, starts, "right") - 1
                columns = [np.full(len(starts), x) for x in same] + [starts - bounds[owner] + begins[owner], counts, anchors, content, inner]
                arrays = [pa.array(c).cast(f.type) for c, f in zip(columns, _STRETCH, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema=_STRETCH)

    return _with_cuts(documents, wanted.withColumn("copies", F.lit(1))).mapInArrow(cut, _STRETCH_DDL)


def _with_tokens(documents: DataFrame, distinct: DataFrame, how: Windows) -> DataFrame:
    """The distinct stretches with their tokens."""
    names = ["anchor", "content", "copies", "doc_order", "start", "tokens"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def fetch(batches):
        for part, texts in text_slices(batches):
            out = [[] for _ in names]
            orders = part.column("doc_order").to_pylist()
            for text, order, cuts in zip(texts, orders, part.column("cuts").to_pylist(), strict=True):
                tokens = how.tokens(text)
                for c in cuts:
                    piece = tokens[c["start"] : c["start"] + c["windows"] + how.window - 1].tobytes()
                    row = (c["anchor"], c["content"], c["copies"], order, c["start"], piece)
                    for values, x in zip(out, row, strict=True):
                        values.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out, types, strict=True)], names)

    return _with_cuts(documents, distinct).mapInArrow(
        fetch, "anchor long, content long, copies long, doc_order long, start int, tokens binary"
    )


def _runs(group: pa.Table, how: Windows) -> pa.RecordBatch:
    """Which windows of these stretches occur more than once, and where first."""
    group = group.sort_by([("doc_order", "ascending"), ("start", "ascending")]).combine_chunks()
    raw = [np.frombuffer(x, how.tokens(b"").dtype) for x in group.column("tokens").to_pylist()]
    sizes = np.array([len(x) for x in raw])
    windows = sizes - how.window + 1
    owner = np.repeat(np.arange(len(raw)), windows)
    index = np.arange(len(owner))
    skip = index - (np.cumsum(windows) - windows)[owner]
    first = how.first_equal(np.concatenate(raw), (np.cumsum(sizes) - sizes)[owner] + skip, how.window)
    copies = np.bincount(first, group.column("copies").to_numpy()[owner], len(first))
    kept = np.flatnonzero(copies[first] >= 2)
    cut = np.ones(len(kept), bool)
    joined = np.diff(kept) == 1  # a run goes on while both it and its first occurrence do
    for x in (owner, owner[first], first - index):
        joined &= x[kept[1:]] == x[kept[:-1]]
    cut[1:] = ~joined
    at = np.flatnonzero(cut)
    head = kept[at]
    source = first[head]
    order, start = (group.column(c).to_numpy()[owner[source]] for c in ("doc_order", "start"))
    values = [skip[head], np.diff(np.append(at, len(kept))), order, start + skip[source]]
    items = pa.StructArray.from_arrays(
        [pa.array(v.astype(f.type.to_pandas_dtype())) for v, f in zip(values, _RUN, strict=True)], fields=list(_RUN)
    )
    ends = np.concatenate(([0], np.cumsum(np.bincount(owner[head], minlength=len(raw))))).astype(np.int32)
    keys = [group.column(c).combine_chunks() for c in ("anchor", "content")]
    keys = [k.chunk(0) if isinstance(k, pa.ChunkedArray) else k for k in keys]
    return pa.RecordBatch.from_arrays([*keys, pa.ListArray.from_arrays(pa.array(ends), items)], ["anchor", "content", "runs"])


def _distinct(rows: DataFrame) -> DataFrame:
    """Equal stretches as one row: how many there are, and where the first stands."""
    first = F.min(F.struct("doc_order", "start", *_DOCUMENT, "windows"))
    counted = rows.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), first.alias("first"))
    return counted.select("anchor", "content", "copies", "first.*")


def _meeting(rows: DataFrame) -> DataFrame:
    """Stretches whose anchor is met more than once."""
    meetings = F.sum(F.when(F.col("inner"), 2).otherwise(1)).alias("meetings")
    met = rows.groupBy("anchor").agg(meetings).where("meetings > 1").select("anchor")
    return rows.join(met, "anchor", "left_semi")


def repeated_windows(documents: DataFrame, how: Windows) -> DataFrame:
    """Windows of ``documents`` (made by ``keyed``) that occur more than once.

    One row per run of windows: its document's keys and order, ``start`` and
    ``windows``, and where its first window occurs first (``first_doc``, ``first_start``).
    """
    rows, gram = _meeting(saved(_cut(documents, how), "stretches")), how.gram
    size = F.sum(F.col("windows") + F.lit(how.window - 1)).alias("tokens")
    while True:
        rows = saved(rows, "meeting-stretches")
        distinct = saved(_distinct(rows), "distinct-stretches")
        crowded = distinct.groupBy("anchor").agg(size).where(F.col("tokens") > how.task_tokens).select("anchor")
        crowded = saved(crowded, "crowded-anchors")
        if gram == how.window or crowded.isEmpty():
            break
        gram = (gram + how.window + 1) // 2
        again = saved(_cut_again(documents, rows.join(crowded, "anchor", "left_semi"), how, gram), "stretches-cut-again")
        rows = rows.join(crowded, "anchor", "left_anti").unionByName(_meeting(again))

    def find(batches):
        for group in whole_groups(batches, "anchor", how.task_tokens):
            yield _runs(group, how)

    found = (
        _with_tokens(documents, distinct, how)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(find, f"anchor long, content long, runs array<{_RUN_DDL}>")
        .where(F.size("runs") > 0)
    )
    found = saved(found, "repeated-stretches")
    runs = rows.drop("windows").join(found, ["anchor", "content"]).select(*rows.drop("windows").columns, F.inline("runs"))
    return runs.select(
        *_DOCUMENT, "doc_order", (F.col("start") + F.col("skip")).alias("start"), "windows", "first_doc", "first_start"
    )


def without_windows(documents: DataFrame, runs: DataFrame, how: Windows) -> DataFrame:
    """Remove every token covered by a window in ``runs``.

    Returns ``doc`` (all columns but the text), ``kept`` (the remaining text in
    UTF-8), ``n_tokens`` and ``removed``, the maximal spans of removed tokens.
    """
    spans = runs.groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("start", "windows")).alias("spans"))
    item = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def apply(batches):
        for part, texts in text_slices(batches):
            kept, counts, removed = [], [], []
            for text, found in zip(texts, part.column("spans").to_pylist(), strict=True):
                tokens = how.tokens(text)
                depth = np.zeros(len(tokens) + 1, np.int32)
                for s in found or ():
                    depth[s["start"]] += 1
                    depth[s["start"] + s["windows"] + how.window - 1] -= 1
                mask = np.cumsum(depth[:-1]) == 0
                edges = np.flatnonzero(np.diff(np.concatenate(([1], mask, [1])).astype(np.int8))).tolist()
                kept.append(how.kept(text, mask))
                counts.append(len(tokens))
                removed.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(kept, pa.binary()), pa.array(counts, pa.int32()), pa.array(removed, pa.list_(item))],
                ["doc", "kept", "n_tokens", "removed"],
            )

    doc = documents.schema["doc"].dataType.simpleString()
    return (
        documents.join(spans, _DOCUMENT, "left")
        .select("doc", "text", "n_bytes", "spans")
        .mapInArrow(apply, f"doc {doc}, kept binary, n_tokens int, removed array<struct<start:int,end:int>>")
    )
