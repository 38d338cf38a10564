"""Removing long word passages that an earlier document already has, by suffix trees."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm import suffix_tree
from gridloss.llm.corpus import read
from gridloss.llm.repeats import Windows, keyed, repeated_windows, without_windows


def _words(text: bytes) -> np.ndarray:
    """64-bit hashes of the words, which ASCII white space separates."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)


def _kept_words(text: bytes, mask: np.ndarray) -> bytes:
    words = text.split()
    return b" ".join(words if mask.all() else [words[i] for i in np.flatnonzero(mask).tolist()])


def word_windows(window: int = 50, task_tokens: int = 2_000_000) -> Windows:
    """Windows of words; anchors are a fifth as long."""
    return Windows(_words, _kept_words, suffix_tree.first_equal, window, max(1, window // 5), task_tokens)


def remove_repeated_passages(docs: DataFrame, window: int = 50, task_tokens: int = 2_000_000) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a document with a smaller id.

    Suffixes meet by shared prefixes in memory-sized groups; the internal nodes of
    their suffix trees at ``window`` words or deeper are the repeats.  Windows are
    judged on the input, not on what is left.  Rows with the same ``doc_id`` do
    not remove each other's words; null texts have none.

    Returns ``doc`` (the other columns), ``kept`` (remaining words joined by one
    space), ``n_tokens`` (words before) and ``removed`` (spans of words).
    """
    how = word_windows(window, task_tokens)
    documents = keyed(docs)
    runs = repeated_windows(documents, how).where("first_doc < doc_order")
    return without_windows(documents, runs, how)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words, how many an earlier document has in a 50-word passage, and a digest of the rest."""
    out = remove_repeated_passages(read(spark, root, "documents", "doc_id", "text"))
    return out.select("doc.doc_id", F.col("n_tokens").cast("long").alias("n_words"), removed_tokens(), F.sha2("kept", 256).alias("kept_sha256"))


def removed_tokens():
    """Number of tokens in the removed spans."""
    total = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return total.alias("n_removed")
