"""Secret spans against plain Python.  All credentials here are made up for the test."""

import hashlib
import random
import re
from collections import Counter
from math import log2

from gridloss.llm.secret_scan import ALLOWED, ALLOWED_WORDS, masked, scan, secrets

SCHEMA = "doc_id long, text string, spans string, start int"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def known(text):
    spans = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return spans + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]


def by_entropy(text):
    for m in re.finditer("[A-Za-z0-9+/_=-]{20,}", text):
        if any(re.search(a.replace("^(?i)", "(?i)^"), m[0]) for a in ALLOWED):
            continue
        least = next((b for p, b in (("[0-9]+", 3.0), ("[0-9A-F]+", 3.3), ("[A-Za-z]+", 3.9)) if re.fullmatch(p, m[0])), 3.8)
        bits = [-sum(c / 20 * log2(c / 20) for c in Counter(m[0][i : i + 20]).values()) for i in range(len(m[0]) - 19)]
        word = re.compile("|".join(ALLOWED_WORDS), re.I)
        high = [i for i, b in enumerate(bits) if b >= least - 1e-9 and not any(w.start() < i + 20 and w.end() > i for w in word.finditer(m[0]))]
        if high:
            yield m.start() + high[0], 3, m.start() + high[-1] + 20, "entropy"


def texts():
    r = random.Random(6)
    some = lambda letters, n: "".join(r.choices(letters, k=n))
    parts = [
        lambda: r.choice(["token", "PassWord", "api_key", "apikey", "secret", "passwd", "ſecret"]),
        lambda: r.choice(["=", " = ", ": ", "\" : '", " ", "\n", ".", "é", "😀", "-"]),
        lambda: some("0123456789abcdef", r.randint(1, 45)),
        lambda: "AKIA" + some("ABCXYZ019", r.randint(0, 24)),
        lambda: some("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", r.randint(3, 60)),
        lambda: some("0123456789", r.randint(3, 40)),
        lambda: r.choice(["Example", "/example/", "0123456789", "-abcdefghijk="]),
        lambda: "123e4567-e89b-12d3-a456-426614174000 and " + "ab" * 15,
    ]
    made = ["".join(r.choice(parts)() for _ in range(r.randint(0, 14))) for _ in range(300)]
    return [None, "", "token", "token=", "token: token: abcdefgh", "plain words only " * 5000, *made, made[5], "secret=a1b2c3d4 é " * 300]


def test_spans_and_masked_texts(spark):
    rows = [(i // 2 if i % 40 else None, t, "x", 1) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected, clean = [], []
    for _, t, *_ in rows:
        base = known(t or "")
        more = [s for s in by_entropy(t or "") if not any(b[0] <= s[0] and b[2] >= s[2] for b in base)]
        spans = sorted(base + more)
        expected.append(str((t, spans)))
        at, out = 0, ""
        for a, _, b, _ in spans:
            out += (t[at:a] + "[secret]") if a >= at else ""
            at = max(at, b)
        clean.append(str(t and out + t[at:]))
    assert any("entropy" in e for e in expected)
    assert sorted(str((x.doc.text, [tuple(s) for s in x.spans])) for x in scan(docs).collect()) == sorted(expected)
    assert masked(docs).columns == docs.columns
    assert sorted(str(x.text) for x in masked(docs).collect()) == sorted(clean)
    assert masked(docs.limit(0)).count() == 0


def test_allowed_words_hide_only_themselves(spark):
    key = "q7Zt0XvB3mKd9RfW1sLp5NcY8hJg"  # made up for the test
    texts = [f"/example/{key}", f"my-example-id={key}", f"{key}_0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "x7Q-example-Zt0XvB3mKd9R"]
    rows = masked(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert all(key[:20] not in r.text and "[secret]" in r.text for r in rows[:3])
    assert [r.text for r in rows[3:]] == texts[3:]
    assert "example" in rows[0].text and "example" in rows[1].text and "0123456789" in rows[2].text


def test_a_text_full_of_secrets(spark):
    text = " é ".join(f"token=made-up{i:05}" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert masked(docs).first().text == " é ".join(["[secret]"] * 20_000)


def test_stored_documents(spark, workdir):
    rows = list(enumerate(texts()))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    names = ["assign", "access", "hex"]
    for r in secrets(spark, workdir).collect():
        text = rows[r.doc_id][1] or ""
        base = sorted(known(text))
        more = [s for s in by_entropy(text) if not any(b[0] <= s[0] and b[2] >= s[2] for b in base)]
        line = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[3] == n for s in base) for n in names]
        assert r.base_sha256 == hashlib.sha256(line(base).encode()).hexdigest()
        assert r.spans == line(sorted(base + more))
