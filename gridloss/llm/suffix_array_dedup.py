"""Removing long byte strings that occur more than once, by suffix arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm import suffix_array
from gridloss.llm.corpus import read
from gridloss.llm.repeats import Windows, keyed, repeated_windows, without_windows
from gridloss.llm.substring_dedup import removed_tokens


def _bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _kept_bytes(text: bytes, mask: np.ndarray) -> bytes:
    return text if mask.all() else np.frombuffer(text, np.uint8)[mask].tobytes()


def _kept_characters(text: bytes, mask: np.ndarray) -> bytes:
    """As ``_kept_bytes``, but a character stays whole if any of its bytes stays."""
    if mask.all():
        return text
    character = np.cumsum((_bytes(text) & 0xC0) != 0x80) - 1
    return _kept_bytes(text, (np.bincount(character, mask) > 0)[character])


def byte_windows(length: int = 200, task_tokens: int = 2_000_000, characters: bool = False) -> Windows:
    """Windows of bytes; anchors are about a third as long."""
    return Windows(_bytes, _kept_characters if characters else _kept_bytes, suffix_array.first_equal, length, max(1, length * 8 // 25), task_tokens)


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, keep_first: bool = True, task_tokens: int = 2_000_000, characters: bool = False
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts elsewhere.

    Longest-previous-factor lengths of ``length`` or more point from each repeat to an
    earlier one and so to the first.  With ``keep_first`` the first occurrence
    (smallest document id, then place) stays; otherwise all occurrences go.  The
    same document may hold both.  Strings are judged on the input, not on what is
    left.  Null texts are empty; of equal rows with ``keep_first`` none is later.
    With ``characters`` a character that is only partly covered stays in ``kept``.

    Returns ``doc`` (the other columns), ``kept`` (remaining bytes), ``n_tokens``
    (bytes before) and ``removed`` (spans of bytes).
    """
    how = byte_windows(length, task_tokens, characters)
    documents = keyed(docs)
    runs = repeated_windows(documents, how)
    if keep_first:
        runs = runs.where("first_doc < doc_order or first_doc = doc_order and first_start < start")
    return without_windows(documents, runs, how)


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: bytes, how many lie in a 200-byte string found elsewhere too, and a digest of the rest."""
    out = remove_repeated_strings(read(spark, root, "documents", "doc_id", "text"), keep_first=False)
    return out.select(
        "doc.doc_id",
        F.col("n_tokens").cast("long").alias("n_bytes"),
        removed_tokens(),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
