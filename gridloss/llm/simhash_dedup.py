"""Near-duplicate documents by SimHash fingerprints, found with vantage-point trees over ranges of their bits."""

from __future__ import annotations

from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.blocks import dealt
from gridloss.llm.components import connected_components, merge
from gridloss.llm.corpus import read, saved
from gridloss.llm.repeats import keyed, text_slices, whole_groups

_KEYS = ["text_hash", "n_bytes"]


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles, with A-Z lower-cased.

    A bit is 1 if it is set in over half of the shingles' XXH64 values (seed 42);
    repeated shingles count each time.  Fewer words than ``shingle`` make one
    shingle; no words give 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    begins = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
    size = min(shingle, len(words))
    spans = zip(begins[:-size].tolist(), (begins[size:] - 1).tolist(), strict=True)
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, keys of the document and ``fingerprint`` (its bits as a signed long) of every row."""

    def scan(batches):
        for part, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64)
            columns = [part.column(c) for c in ("doc_id", *_KEYS)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found)], ["doc_id", *_KEYS, "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = keyed(docs).select("doc.doc_id", "text", *_KEYS)
    return rows.mapInArrow(scan, f"doc_id {kind}, text_hash long, n_bytes int, fingerprint long")


def bit_ranges(max_bits: int, parts: int, joined: int = 1) -> tuple[list[tuple[tuple[int, int], ...]], int]:
    """The bit ranges (shift, width) that each tree looks at, and the search radius within them.

    The bits are cut into ``parts`` ranges, and each choice of ``joined`` of them gets a
    tree.  However ``max_bits`` differing bits are spread, some choice holds no more of
    them than if they were spread evenly, so searching every tree with that radius finds all pairs.
    """
    edges = [64 * i // parts for i in range(parts + 1)]
    each, more = divmod(max_bits, parts)
    ranges = [(a, b - a) for a, b in pairwise(edges)]
    return list(combinations(ranges, joined)), each * joined + max(0, joined + more - parts)


def ranges_for(count: int, max_bits: int, comparisons: int = 16) -> tuple[int, int]:
    """``parts`` and ``joined`` that give radius 0 and, for evenly spread fingerprints, at most so many comparisons each.

    Larger tables join more ranges: each tree then tells more values apart, and there are more trees (at most 256).
    """
    joined = 1
    trees = lambda joined: comb(max_bits + joined, joined)
    while trees(joined) * count > comparisons * 2 ** (64 * joined / (max_bits + joined)) and trees(joined + 1) <= 256:
        joined += 1
    return max_bits + joined, joined


def vantage_points(nodes: np.ndarray, level: int, width: int, seed: int) -> np.ndarray:
    """The vantage points of some nodes of one level: bits that look random but are the same everywhere."""
    mixed = nodes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed << 8) + level + 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed >> np.uint64(64 - width)


def vantage_leaves(values: np.ndarray, width: int, radius: int, depth: int, seed: int = 0):
    """Pass ``values`` of ``width`` bits down a vantage-point tree of ``depth`` levels.

    Every node has a vantage point and a distance; nearer values go left.  A value
    is stored in one leaf.  As a query it also visits each branch that the triangle
    bound can't exclude: those beyond a boundary within ``radius``.  Returns, for
    each visit, the value's index, the leaf, and whether the value is stored there.
    """
    index, leaf, home = np.arange(len(values)), np.zeros(len(values), np.int64), np.ones(len(values), bool)
    for level in range(depth):
        far = np.bitwise_count(values[index] ^ vantage_points(leaf, level, width, seed)).astype(np.int64)
        middle = width // 2
        left, right = far - radius <= middle, far + radius > middle
        index = np.concatenate((index[left], index[right]))
        home = np.concatenate(((home & (far <= middle))[left], (home & (far > middle))[right]))
        leaf = np.concatenate((leaf[left] * 2, leaf[right] * 2 + 1))
    return index, leaf, home


def tree_visits(values: np.ndarray, trees: list[tuple[tuple[int, int], ...]], radius: int, depth: int):
    """For each tree: the key of each leaf visited, the value's index, and whether it is stored there.

    Within radius 0 only equal values match, so each value then has a leaf to itself.
    """
    for tree, ranges in enumerate(trees):
        part, width = np.zeros(len(values), np.uint64), 0
        for shift, size in ranges:
            part |= ((values >> np.uint64(shift)) & np.uint64((1 << size) - 1)) << np.uint64(width)
            width += size
        index, leaf, home = np.arange(len(values)), part, np.ones(len(values), bool)
        if radius:
            index, leaf, home = vantage_leaves(part, width, radius, depth, tree)
        yield (leaf.astype(np.uint64) ^ np.uint64(tree << 56)).view(np.int64), index, home


def near_pairs(stored: np.ndarray, queries: np.ndarray, max_bits: int, tile: int = 1024):
    """Index arrays of the pairs at most ``max_bits`` apart, a tile at a time."""
    for a in range(0, len(stored), tile):
        for b in range(0, len(queries), tile):
            far = np.bitwise_count(stored[a : a + tile, None] ^ queries[None, b : b + tile])
            left, right = np.nonzero(far <= max_bits)
            yield left + a, right + b


def search_trees(count: int, max_bits: int = 4, parts: int | None = 3, depth: int | None = None):
    """The trees for ``count`` fingerprints: their bit ranges, the search radius and the levels of vantage points.

    By default a leaf holds about a thousand values: deeper trees compare less, but a query visits more of their leaves.
    """
    trees, radius = bit_ranges(max_bits, parts) if parts else bit_ranges(max_bits, *ranges_for(count, max_bits))
    return trees, radius, min(max(count.bit_length() - 10, 1) if depth is None else depth, 48)


def near_links(values: DataFrame, max_bits: int = 4, parts: int | None = 3, leaf_rows: int = 20_000, depth: int | None = None) -> DataFrame:
    """Links (``left``, ``right``) that connect all distinct ``fingerprint`` s at most ``max_bits`` apart.

    Each of ``parts`` bit ranges has a vantage-point tree of ``depth`` levels (see ``search_trees``).
    A value is stored in one leaf and sought in every leaf that may hold a near one, so leaves
    overlap at their boundaries.  With ``max_bits + 1`` ranges or more, or None for as many as suit
    the table (``ranges_for``), near values agree in a whole range, and equal ranges are all that is compared.
    Each leaf of each tree is compared by itself.  A leaf with more than
    ``leaf_rows`` rows is dealt over a grid of blocks, so no task holds it whole.
    A task returns a spanning forest of the pairs it finds, not the pairs.
    """
    count = values.count()
    trees, radius, levels = search_trees(count, max_bits, parts, depth)

    def route(batches):
        for batch in batches:
            every = batch.column("fingerprint").to_numpy().view(np.uint64)
            for keys, index, home in tree_visits(every, trees, radius, levels):
                columns = (keys, every[index].view(np.int64), home)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "fingerprint", "stored"])

    visits = values.mapInArrow(route, "key long, fingerprint long, stored boolean").withColumn("asks", F.lit(True))

    def compare(batches):
        for table in whole_groups(batches, "block", 1 << 20):
            block, stored = table.column("block").to_numpy(), table.column("stored").to_numpy()
            every = table.column("fingerprint").to_numpy()
            edges = np.concatenate(([0], np.flatnonzero(np.diff(block)) + 1, [len(block)])).tolist()
            out = []
            for a, b in pairwise(edges):
                if b - a < 2 or every[a:b].min() == every[a:b].max():
                    continue
                distinct, places = np.unique(every[a:b], return_inverse=True)
                roots, kept = np.arange(len(distinct)), stored[a:b]
                have, asked = np.unique(places[kept]), np.unique(places[~kept])
                for left, right in near_pairs(distinct[have].view(np.uint64), distinct[asked].view(np.uint64), max_bits):
                    merge(roots, have[left], asked[right])
                below = np.flatnonzero(roots != np.arange(len(roots)))
                out.append((distinct[below], distinct[roots[below]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["left", "right"])

    return dealt(visits, "fingerprint", leaf_rows).mapInArrow(compare, "left long, right long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns, for every row, ``doc_id``, its keys, ``fingerprint``, ``group`` (the
    same for all of a group and for no other) and ``component_id``, the smallest ``doc_id`` of its group (null only if all are).
    Null and empty texts have fingerprint 0 and are linked like any other.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    values = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(near_links(values.select("fingerprint"), max_bits))
    member = values.join(groups, values["fingerprint"] == groups["node"], "left")
    member = member.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    member = member.join(least, "component").select("fingerprint", F.col("component").alias("group"), "component_id")
    return rows.join(member, "fingerprint")


def one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest ``doc_id``."""
    found = near_duplicates(docs, shingle, max_bits)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *_KEYS)
    first = found.groupBy("group").agg(F.min(order).alias("first"))
    kept = keyed(docs).join(first.select("first.text_hash", "first.n_bytes"), _KEYS, "left_semi")
    kept = kept.dropDuplicates(_KEYS)  # rows that repeat exactly share their keys
    return kept.select(*["text" if c == "text" else f"doc.{c}" for c in docs.columns])


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its near-duplicate group."""
    found = near_duplicates(read(spark, root, "documents", "doc_id", "text"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")
