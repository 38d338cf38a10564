"""Packing and SentencePiece encoding against the tokenizer libraries, over made-up texts."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from gridloss.llm.packing import binary_lengths, byte_bpe, pack, write_buckets
from gridloss.llm.sentence_pieces import encode_documents

SCHEMA = "doc_id long, text string, ids string, start int"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def texts():
    r = random.Random(4)
    parts = ["a", "the", " ", "  ", "\n", "é", "日", "😀", "▁", "ing", "<s>", "<|endoftext|>", "0", "\x00", "\t", "'s", "́", " ", " "]
    made = ["".join(r.choice(parts) for _ in range(r.randint(0, 90))) for _ in range(300)]
    long = [" ".join("".join(r.choice("abcdefé") for _ in range(r.randint(1, 9))) for _ in range(n)) for n in (9000, 700, 60)]
    return [None, "", " ", " " * 70, "a" * 3000, *made, *long, long[1]]


def frame(spark):
    return spark.createDataFrame([(i // 2 if i % 50 else None, t, "x", 1) for i, t in enumerate(texts())], SCHEMA).repartition(3)


def test_binary_lengths():
    for n in (1, 1023, 1024, 1025, 5000):
        sizes = binary_lengths(n, 1024)
        assert sum(sizes) == n and all(s & (s - 1) == 0 for s in sizes) and len(set(sizes[n // 1024 :])) == len(sizes) - n // 1024


def test_added_tokens_are_one_id():
    library, encoding = Tokenizer.from_file(BYTE_BPE), byte_bpe(BYTE_BPE)
    text = "one  <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext"
    ids = encoding.encode(text, allowed_special="all")
    assert ids == library.encode(text, add_special_tokens=False).ids and ids.count(50256) == 3


def test_pieces_hold_each_id_once(spark, workdir):
    library = Tokenizer.from_file(BYTE_BPE)
    expected = sorted(np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for t in texts())
    pieces = pack(frame(spark), BYTE_BPE, 256)
    rows, whole = pieces.collect(), defaultdict(list)
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in sorted(rows, key=lambda r: r.sequence_id):  # a document's pieces follow each other
        assert r.length in {1 << b for b in range(9)} and len(r.ids) == 4 * r.length and r.offset == 0
        key = len(whole) - 1 if r.start else len(whole)
        whole[key].append(bytes(r.ids))
        assert sum(len(x) for x in whole[key]) == 4 * (r.start + r.length) <= 4 * r.doc_tokens
    assert sorted(b"".join(x) for x in whole.values()) == expected
    write_buckets(pieces, f"{workdir}/buckets")
    assert spark.read.parquet(f"{workdir}/buckets").where("length = 256").count() == sum(r.length == 256 for r in rows)
    assert zlib.crc32(b"") == 0 and pack(frame(spark).limit(0), BYTE_BPE).count() == 0


def test_encoding_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    expected = []
    for t in texts():
        ids = [*library.encode(t or ""), library.eos_id()]
        expected.append((len(ids), " ".join(map(str, ids)), hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    got = [(r.n_tokens, bytes(r.ids).decode(), hashlib.sha256(r.decoded).hexdigest()) for r in encode_documents(frame(spark), PIECES).collect()]
    assert sorted(got) == sorted(expected)
    assert encode_documents(frame(spark).limit(0), PIECES).count() == 0
