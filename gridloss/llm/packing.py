"""Packing tokenised documents into sequences without padding and without mixing documents."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read
from gridloss.llm.repeats import keyed, text_slices

#: How byte-level BPE vocabularies of this family split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> tiktoken.Encoding:
    """The byte-level BPE in a ``tokenizers`` JSON file whose ids follow its merges.

    ``tiktoken`` gives the same ids as ``tokenizers`` several times faster.  The
    file's added tokens are its special tokens.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, added = stored["model"]["vocab"], stored["added_tokens"]
    if any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip")):
        raise ValueError("added tokens that depend on the text around them are not supported")
    # such files write bytes as characters: printable ones as themselves, the rest from U+0100 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if all(c in byte for c in token)}
    special = {token["content"]: token["id"] for token in added}
    ranks = {token: i for token, i in ranks.items() if i not in special.values()}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def binary_lengths(n: int, longest: int) -> list[int]:
    """``n`` as a sum of powers of two: as many ``longest`` as fit, then the rest's binary digits."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 1024, end_id: int = 0) -> DataFrame:
    """Split every document into pieces whose lengths are powers of two, each a sequence of its own.

    Pieces of one length form a bucket from which batches can be drawn: no
    sequence needs padding or holds two documents.  ``tokenizer`` is a byte-level
    BPE in a ``tokenizers`` JSON file that all executors can open; ``end_id``
    closes each document.  A null text is empty and yields the end id alone.  An
    added token of the file, such as ``<|endoftext|>``, is one id wherever a text holds it.

    Returns, per piece, ``doc`` (the other columns), ``start``, ``length`` (the
    bucket), ``ids`` (unsigned little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique) and ``offset`` (0).  Needs no shuffle.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def split(batches):
        encoding = byte_bpe(tokenizer)
        for part, texts in text_slices(batches, 1 << 19):
            owner, start, length, total, ids = [], [], [], [], []
            for i, text in enumerate(texts):
                every = np.array([*encoding.encode(text.decode(), allowed_special="all"), end_id], "<u4").tobytes()
                n, at = len(every) // 4, 0
                for size in binary_lengths(n, longest):
                    owner.append(i)
                    start.append(at)
                    length.append(size)
                    total.append(n)
                    ids.append(every[4 * at : 4 * (at + size)])
                    at += size
            columns = [pa.array(x, pa.int64()) for x in (start, length, total)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc").take(pa.array(owner, pa.int64())), *columns, pa.array(ids, pa.binary())],
                ["doc", "start", "length", "doc_tokens", "ids"],
            )

    rows = keyed(docs).select("doc", "text", "n_bytes")
    kind = rows.schema["doc"].dataType.simpleString()
    pieces = rows.mapInArrow(split, f"doc {kind}, start long, length long, doc_tokens long, ids binary")
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store pieces in one folder for each length, for training jobs that read length by length."""
    pieces.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces of at most 1,024 tokens, with a checksum of their ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read(spark, root, "documents", "doc_id", "text"), tokenizer)
    return pieces.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
