"""The columns that jobs over stored tables return, against plain computations over made-up rows."""

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from gridloss.llm.embedding_dedup import embedding_groups
from gridloss.llm.packing import packed_documents
from gridloss.llm.sentence_pieces import encoded_documents
from gridloss.llm.substring_dedup import repeated_passages
from gridloss.llm.suffix_array_dedup import remove_repeated_strings, repeated_strings
from gridloss.llm.warc import archived_pages


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def texts() -> dict[int, str | None]:
    """Invented documents that share passages of 70 words; one is null, one empty, two are equal."""
    r = random.Random(6)
    words = lambda n: [("".join(r.choice("abcdefgé") for _ in range(r.randint(2, 7)))) for _ in range(n)]
    shared = [words(70) for _ in range(3)]
    made = [words(r.randint(0, 40)) + r.choice(shared) * (i % 3 > 0) + words(r.randint(0, 90)) for i in range(30)]
    rows = [None, "", "one\ttwo  ", *map(" ".join, made), "  \n".join(shared[0]), " ".join(made[1])]
    return dict(enumerate(rows, 7))


@pytest.fixture()
def root(spark, workdir):
    spark.createDataFrame(list(texts().items()), "doc_id long, text string").repartition(3).write.parquet(f"{workdir}/documents.parquet")
    return workdir


def result(table, *columns):
    """Rows by their first column, which no two rows may share."""
    rows = table.select(*columns).collect()
    found = {r[0]: tuple(r[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_passages_of_fifty_words(spark, root):
    seen, expected = set(), {}
    for doc, text in texts().items():
        words = (text or "").split()
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {i + k for i, w in enumerate(windows) if w in seen for k in range(50)}
        seen.update(windows)
        expected[doc] = (len(words), len(gone), sha(" ".join(w for i, w in enumerate(words) if i not in gone).encode()))
    assert sum(n > 0 for _, n, _ in expected.values()) > 10
    assert result(repeated_passages(spark, root), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_strings_of_two_hundred_bytes(spark, root):
    raw = {doc: (text or "").encode() for doc, text in texts().items()}
    count = Counter(t[i : i + 200] for t in raw.values() for i in range(len(t) - 199))
    expected = {}
    for doc, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - 199):
            if count[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        expected[doc] = (len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha(kept))
    assert max(n for _, _, n, _ in expected.values()) > 0
    assert result(repeated_strings(spark, root), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_characters_are_not_cut_in_two(spark):
    shared = "é" * 10 + "".join(map(chr, range(0x4E00, 0x4E50)))
    # the second text continues with a character whose first byte only is shared
    docs = spark.createDataFrame([(1, shared + "é."), (2, "x" + shared + "è,")], "doc_id long, text string")
    got = {r.doc.doc_id: (r.kept, r.removed) for r in remove_repeated_strings(docs, characters=True).collect()}
    assert bytes(got[1][0]).decode() == shared + "é." and not got[1][1]
    assert bytes(got[2][0]).decode() == "xè," and got[2][1][0].end == len(("x" + shared).encode()) + 1


def test_packed_pieces(spark, root):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed_documents(spark, root).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts().keys()
    for doc, text in texts().items():
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 0], 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start : at], "<u4").tobytes())
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024


def test_sentence_pieces(spark, root):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    expected = {}
    for doc, text in texts().items():
        ids = [*library.encode(text or ""), library.eos_id()]
        expected[doc] = (len(ids), sha(" ".join(map(str, ids)).encode()), sha(library.decode(ids).encode()))
    assert result(encoded_documents(spark, root), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_archived_pages(spark, workdir):
    html = [None, "", "short", "short", "<p>é</p>" * 40, "<p>é</p>" * 40, "x" * 99, "x" * 99, "x" * 100, "x" * 100, "<p>é</p>" * 40]
    rows = [(50 - i, f"http://site.example/{i} a", h) for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{workdir}/pages.parquet")
    expected = {}
    for page, _, h in rows:
        payload = (h or "").encode()
        first = min(p for p, _, other in rows if (other or "") == (h or "")) if len(payload) >= 100 else page
        expected[page] = (len(payload), sha(payload), "response" if first == page else "revisit", None if first == page else first)
    got = archived_pages(spark, workdir)
    assert result(got, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def test_embedding_groups(spark, workdir):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 32))
    vectors = np.concatenate((centres, centres[:8] + rng.normal(size=(8, 32)) / 20, centres[:3], 2 * centres[:2]))
    rows = [(100 - i, v) for i, v in enumerate(vectors.tolist())] + [(3, None), (4, [0.0] * 32), (5, [float("nan")] * 32), (6, [None] * 32)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{workdir}/embeddings.parquet")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9  # copies of one centre are all close to each other
    expected = {i: (0, i, True) for i in (3, 4, 5, 6)}
    for i, row in enumerate(near):
        least = 100 - int(np.flatnonzero(row).max())
        expected[100 - i] = (int(row.sum()) - 1, least, least == 100 - i)
    assert result(embedding_groups(spark, workdir), "vec_id", "n_links", "component_id", "kept") == expected
