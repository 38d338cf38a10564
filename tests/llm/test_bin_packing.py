"""Packing whole documents: bounds and best fit against plain versions, pieces against the tokenizer library."""

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridloss.llm.bin_packing import best_fit_decreasing, fewest_bins, pack_whole, whole_documents

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_best_fit(lengths, size):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= length
        else:
            rooms.append(size - length)
    return sorted(rooms)


def fewest(lengths, size):
    """The least number of bins, by trying every packing."""

    @lru_cache(None)
    def best(left):
        if not left:
            return 0
        first, rest, found = left[0], left[1:], len(left)
        for chosen in range(1 << len(rest)):
            inside = [x for i, x in enumerate(rest) if chosen >> i & 1]
            if first + sum(inside) <= size:
                found = min(found, 1 + best(tuple(x for i, x in enumerate(rest) if not chosen >> i & 1)))
        return found

    return best(tuple(sorted(lengths)))


@pytest.mark.parametrize("seed", range(40))
def test_best_fit_and_its_bound(seed):
    r = random.Random(seed)
    size = r.choice([10, 12, 37])
    lengths = np.array([r.randint(1, r.choice([size, size // 2])) for _ in range(r.randint(1, 400))])
    bins, offsets = best_fit_decreasing(lengths, size)
    inside = defaultdict(list)
    for b, o, n in zip(bins, offsets, lengths):
        inside[b].append((o, n))
    for placed in inside.values():
        placed.sort()
        assert [o for o, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
    assert sorted(size - sum(n for _, n in placed) for placed in inside.values()) == plain_best_fit(lengths.tolist(), size)
    few = lengths[:8].tolist()
    assert -(-sum(few) // size) <= fewest_bins(np.array(few), size) <= fewest(few, size)


def test_the_bound_sees_more_than_the_total():
    assert fewest_bins(np.array([6, 6, 6]), 10) == 3  # no two fit together
    assert fewest_bins(np.array([4, 4, 4, 4, 4, 4, 4]), 11) == 4  # two to a bin


def texts():
    r = random.Random(8)
    words = ["one", " two", " thé", "\n", "日本", " of", "<|endoftext|>", "  "]
    made = ["".join(r.choice(words) for _ in range(r.randint(0, 90))) for _ in range(500)]
    return [None, "", "a", " x" * 63, " x" * 64, " x" * 20000, *made]


@pytest.mark.parametrize("most", [100, 1 << 15])
def test_pieces_hold_each_id_once(spark, most):
    rows = [(i // 2 if i % 9 else None, t, 1, "x") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int, ids string").repartition(3)
    library, size = Tokenizer.from_file(BYTE_BPE), 64
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
        expected += [(doc_id or -1, i, a, np.array(ids[a:b], "<u4").tobytes()) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = pack_whole(docs, BYTE_BPE, size, most=most).collect()
    assert sorted((r.doc.doc_id or -1, r.piece, r.start, bytes(r.ids)) for r in found) == sorted(expected)
    sequences = defaultdict(list)
    for r in found:
        assert r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) and r.doc.ids == "x"
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(placed)])]
        assert [o for o, _ in sorted(placed)] == ends[:-1] and ends[-1] <= size
    bound = fewest_bins(np.array([r.length for r in found]), size)
    assert bound <= len(sequences) <= bound + (2 if most > 1000 else 8)
    alone = pack_whole(docs, BYTE_BPE, size, most=most, rounds=0)
    assert len(sequences) <= alone.select("sequence_id").distinct().count() - (most < 1000)  # exchanging saves some


def test_no_documents_and_the_stored_ones(spark, sf001):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_whole(none, BYTE_BPE).count() == 0
    found = whole_documents(spark, sf001)
    assert found.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    assert found.where("piece = 0").count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
