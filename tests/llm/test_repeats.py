"""Removal of repeated word and byte windows against plain dictionaries over made-up texts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from gridloss.llm.substring_dedup import remove_repeated_passages
from gridloss.llm.suffix_array_dedup import remove_repeated_strings

SCHEMA = "doc_id long, text string, anchor string, kept int, start int"


def corpus(seed: int):
    """Invented documents with shared passages, copies, odd white space, and rows that repeat."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    passages = [[word() for _ in range(30)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "one"), (None, "x " * 60), (3, "x " * 90), (4, " \t" + "y\x0bz\n" * 40)]
    for i in range(5, 60):
        words = []
        for _ in range(r.randint(1, 6)):
            words += r.choice(passages)[r.randint(0, 9) :] if r.random() < 0.4 else [word() for _ in range(r.randint(1, 40))]
        rows.append((i, r.choice([" ", "  "]).join(words)))
    rows += [(60 + i, rows[20 + i % 3][1]) for i in range(12)] + [rows[30], rows[31], (33, "other text")]
    r.shuffle(rows)
    return [(d, t, "a", 1, 2) for d, t in rows]


def spans(mask):
    edges = [i for i in range(len(mask) + 1) if (i < len(mask) and mask[i]) != (i > 0 and mask[i - 1])]
    return list(zip(edges[::2], edges[1::2], strict=True))


def covered(n, starts, window):
    mask = [False] * n
    for s in starts:
        mask[s : s + window] = [True] * window
    return mask


@pytest.mark.parametrize("task_tokens", [2_000_000, 60])
def test_passages_of_earlier_documents_go(spark, task_tokens):
    rows = corpus(1)
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), 12, task_tokens).collect()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in rows]
    order = [1 << 63 if d is None else d for d, *_ in rows]
    first = {}
    for d, w in zip(order, words, strict=True):
        for i in range(len(w) - 11):
            first[tuple(w[i : i + 12])] = min(d, first.get(tuple(w[i : i + 12]), d))
    expected = []
    for (d, *_), o, w in zip(rows, order, words, strict=True):
        mask = covered(len(w), [i for i in range(len(w) - 11) if first[tuple(w[i : i + 12])] < o], 12)
        expected.append((str(d), len(w), str(spans(mask)), " ".join(x for x, m in zip(w, mask, strict=True) if not m)))
    assert any(x[2] != "[]" for x in expected)
    found = [(str(r.doc.doc_id), r.n_tokens, str([tuple(s) for s in r.removed]), bytes(r.kept).decode()) for r in got]
    assert sorted(found) == sorted(expected)


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("task_tokens", [2_000_000, 300])
def test_strings_found_elsewhere_go(spark, keep_first, task_tokens):
    rows = corpus(2)
    got = remove_repeated_strings(spark.createDataFrame(rows, SCHEMA).repartition(3), 40, keep_first, task_tokens)
    texts = [(t or "").encode() for _, t, *_ in rows]
    order = [1 << 63 if d is None else d for d, *_ in rows]
    count, first = Counter(), {}
    for d, t in zip(order, texts, strict=True):
        for i in range(len(t) - 39):
            count[t[i : i + 40]] += 1
            first[t[i : i + 40]] = min((d, i), first.get(t[i : i + 40], (d, i)))
    expected = []
    for (d, *_), o, t in zip(rows, order, texts, strict=True):
        repeats = [i for i in range(len(t) - 39) if count[t[i : i + 40]] > 1 and (not keep_first or first[t[i : i + 40]] < (o, i))]
        mask = covered(len(t), repeats, 40)
        kept = bytes(b for b, m in zip(t, mask, strict=True) if not m)
        expected.append((str(d), len(t), str(spans(mask)), hashlib.sha256(kept).hexdigest()))
    found = [(str(r.doc.doc_id), r.n_tokens, str([tuple(s) for s in r.removed]), hashlib.sha256(r.kept).hexdigest()) for r in got.collect()]
    assert sorted(found) == sorted(expected)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(none).count() == remove_repeated_strings(none).count() == 0
