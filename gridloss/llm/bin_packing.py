"""Packing documents whole into as few sequences as possible.

Pieces are packed in partitions of bounded size by best-fit decreasing.  A lower
bound certifies how few sequences a partition could do with; partitions that miss
it exchange their pieces and are packed again.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read, saved
from gridloss.llm.packing import byte_bpe
from gridloss.llm.repeats import keyed, text_slices

_PLACED = "id long, length int, sequence_id long, offset int, loose boolean"


def fewest_bins(lengths: np.ndarray, size: int, steps: int = 16) -> int:
    """A number of bins of ``size`` that no packing of ``lengths`` can beat.

    Dual feasible functions change lengths so that whatever fits into one bin still
    does; the changed total over ``size`` is then a lower bound.  Taken together are
    those that round lengths near a whole bin up and equally short ones to nothing,
    and those that round to multiples of ``size / k``.
    """
    x, counts = np.arange(size + 1), np.bincount(lengths, minlength=size + 1)
    short = np.arange(size // 2 + 1)[:, None]
    cut = np.where(x > size - short, size, np.where(x < short, 0, x))
    best = -(-(cut @ counts).max() // size)
    for k in range(1, steps + 1):
        scaled = cut * (k + 1)
        rounded = np.where(scaled % size == 0, cut * k, scaled // size * size)
        best = max(best, -(-(rounded @ counts).max() // (size * k)))
    return int(best)


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's bin and its place there: longest pieces first, each into the fullest bin that has room.

    Equal pieces are placed together, so the work hardly grows with their number.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: dict[int, list[np.ndarray]] = {}  # bins by the room they have left
    some, made, at = 0, 0, 0  # bit r of `some`: there are bins with room r
    while at < len(order):
        length = int(lengths[order[at]])
        end = at + int(np.searchsorted(-lengths[order[at:]], -length, "right"))
        while at < end:
            fits = some >> length
            if fits:
                left = length + (fits & -fits).bit_length() - 1
                open_bins = room[left].pop()
                if not room[left]:
                    some ^= 1 << left
            else:
                left = size
                open_bins = np.arange(made, made + -(-(end - at) // (size // length)))
                made += len(open_bins)
            each = left // length
            used = min(len(open_bins), -(-(end - at) // each))
            number = min(end - at, used * each)
            nth = np.arange(number)
            bins[order[at : at + number]] = open_bins[nth // each]
            offsets[order[at : at + number]] = size - left + nth % each * length
            at += number
            last = number - (used - 1) * each
            for some_bins, rest in (
                (open_bins[: used - 1], left - each * length),
                (open_bins[used - 1 : used], left - last * length),
                (open_bins[used:], left),
            ):
                if len(some_bins) and rest:
                    room.setdefault(rest, []).append(some_bins)
                    some |= 1 << rest
    return bins, offsets


def _pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    def cut(batches):
        encoding = byte_bpe(tokenizer)
        for part, texts in text_slices(batches, 1 << 19):
            owner, piece, start, length, ids = [], [], [], [], []
            for i, text in enumerate(texts):
                every = np.array([*encoding.encode(text.decode(), allowed_special="all"), end_id], "<u4")
                bounds = [0, *range((len(every) - 1) % size + 1, len(every) + 1, size)]
                for nth, (begin, end) in enumerate(zip(bounds, bounds[1:])):
                    owner.append(i)
                    piece.append(nth)
                    start.append(begin)
                    length.append(end - begin)
                    ids.append(every[begin:end].tobytes())
            columns = [pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(ids, pa.binary())]
            doc = part.column("doc").take(pa.array(owner, pa.int64()))
            yield pa.RecordBatch.from_arrays([doc, *columns], ["doc", "piece", "start", "length", "ids"])

    rows = keyed(docs).select("doc", "text", "n_bytes")
    kind = rows.schema["doc"].dataType.simpleString()
    pieces = rows.mapInArrow(cut, f"doc {kind}, piece int, start long, length int, ids binary")
    return saved(pieces.withColumns({"ids_crc32": F.crc32("ids"), "id": F.monotonically_increasing_id()}), "pieces")


def _place(pieces: DataFrame, size: int, partitions: int, turn: int) -> DataFrame:
    """Pack every partition by itself; ``loose`` marks the pieces that should be packed with others."""

    def place(table: pa.Table) -> pa.Table:
        ids, lengths = table["id"].to_numpy(), table["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, size)
        first = np.empty(bins.max() + 1, np.int64)
        first[bins[offsets == 0]] = ids[offsets == 0]
        if len(first) > fewest_bins(lengths, size):
            loose = np.ones(len(ids), bool)
        else:  # as few as can be; only the emptiest one may take in more
            loose = bins == np.bincount(bins, lengths).argmin()
        columns = {"id": ids, "length": lengths, "sequence_id": first[bins], "offset": offsets.astype(np.int32), "loose": loose}
        return pa.table(columns)

    part = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(partitions))
    return saved(pieces.select("id", "length", part.alias("part")).groupBy("part").applyInArrow(place, _PLACED), "placed")


def pack_whole(
    docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2, most: int = 1 << 15, rounds: int = 4
) -> DataFrame:
    """Pack documents into few sequences of at most ``size`` tokens, cutting only longer ones.

    ``tokenizer`` is a byte-level BPE in a ``tokenizers`` JSON file that all
    executors can open; ``end_id`` closes each document.  A document of more than
    ``size`` tokens is cut into pieces of ``size``, of which the first may be
    shorter.  A null text is empty and yields the end id alone.

    Each partition holds about ``most`` pieces.  Those of partitions with more
    sequences than their lower bound, and of the emptiest sequence of every other
    one, are dealt anew and packed again, until that saves nothing or ``rounds`` have passed.

    Returns, per piece, ``doc`` (the other columns), ``piece`` (from 0), ``start``,
    ``length``, ``ids`` (unsigned little-endian 32-bit) with their ``ids_crc32``,
    ``sequence_id`` and ``offset``.
    """
    pieces = _pieces(docs, tokenizer, size, end_id)
    short = pieces.where(F.col("length") < size)
    partitions = -(-short.count() // most) or 1
    done, now = [], _place(short, size, partitions, 0)
    sequences = lambda placed: placed.where("offset = 0").count()
    for turn in range(1, rounds + 1):
        if partitions == 1:
            break
        loose = now.where("loose")
        partitions = -(-loose.count() // most) or 1
        again = _place(loose, size, partitions, turn)
        if sequences(again) >= sequences(loose):
            break
        done.append(now.where("not loose"))
        now = again
    for placed in done:
        now = now.union(placed)
    found = pieces.join(now.select("id", "sequence_id", "offset"), "id", "left")
    return found.select(
        "doc", "piece", "start", "length", "ids", "ids_crc32", F.coalesce("sequence_id", "id").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset")
    )


def whole_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces in as few sequences of 1,024 tokens as possible, with a checksum of their ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_whole(read(spark, root, "documents", "doc_id", "text"), tokenizer)
    return pieces.select(
        "doc.doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", F.col("offset").cast("long").alias("offset")
    )
