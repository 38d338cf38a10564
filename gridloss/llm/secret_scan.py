"""Finding credentials in texts by their form and by the entropy of their characters.

Everything runs as Spark SQL expressions.  Positions count code points from 0;
ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloss.llm.corpus import read

_NAMES = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "password|passwd|secret|token|api_?key")
#: Secrets known by their form, by kind.  An assigned value needs ``LEAST_VALUE`` characters;
#: shorter ones still use up their text, so nothing inside them matches again.
FORMS = {
    "assign": rf"""({_NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
LEAST_VALUE = 6

#: Strings whose entropy is measured, and the length of the sliding window.
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy of a window in bits a character, by the characters of the whole candidate.
CLASSES = {"^[0-9]+$": 3.0, "^[0-9A-F]+$": 3.3, "^[A-Za-z]+$": 3.9}
OTHER_CLASS = 3.8
#: Candidates that look random but are none: UUIDs, folders, dates.
ALLOWED = [
    r"^(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"^/?([a-z_-]+/)+[a-z_-]*$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9TZ-]*$",
]
#: Signs of alphabets and examples, in any case.  No window that touches one counts; the rest of the candidate does.
ALLOWED_WORDS = ["abcdefghijk", "0123456789", "example"]

_FOUND = "array<struct<start:int,match:string>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however many elements a lambda in it looks at."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` makes of 0 and all earlier elements, for each element of an array of numbers.

    The array is cut into as many blocks as each has elements, and every block is run
    through by itself, so no long array is built anew for each element.
    """

    def through(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    def blocks(every: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(every))), F.lit(1)).cast("int")
        cut = lambda n: F.transform(F.sequence(F.lit(0), F.size(every), n), lambda at: through(F.slice(every, at + 1, n)))
        return _let(size, cut)

    def joined(parts: Column) -> Column:
        before = through(F.transform(parts, lambda p: F.element_at(p, -1)))
        own = lambda p, start: F.transform(F.slice(p, F.lit(1), F.size(p) - 1), lambda x: join(start, x))
        return F.flatten(F.zip_with(parts, F.slice(before, F.lit(1), F.size(parts)), own))

    return _let(_let(values, blocks), joined)


def _matches(text: Column, pattern: str) -> Column:
    """Start and text of every match, leftmost first.  The lengths of what lies between give the places."""
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    pairs = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def placed(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: p["gap"] + F.coalesce(F.char_length(p["match"]), F.lit(0)))
        start = lambda p, before: F.struct((before + p["gap"]).alias("start"), p["match"].alias("match"))
        return F.zip_with(pairs, _running(lengths, lambda a, b: a + b), start)

    found = F.filter(_let(pairs, placed), lambda x: x["match"].isNotNull())  # nothing follows the last gap
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(_FOUND))


def high_entropy(candidate: Column, least: Column) -> Column:
    """First start and last end of the windows of ``candidate`` whose entropy reaches ``least``, else nulls.

    Windows that hold a space don't count.
    Sliding by one character changes two counts.  With c log2 c tabulated for all
    counts, the entropy follows from the change of their sum.
    """
    terms = F.array(*[F.lit(c * log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(candidate, ""), F.ascii)
    left = F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), F.slice(codes, F.lit(1), F.size(codes) - WINDOW))
    moves = F.transform(
        F.arrays_zip(codes.alias("new"), left.alias("old")), lambda x, i: F.struct(i.alias("i"), x["new"].alias("new"), x["old"].alias("old"))
    )
    start = F.struct(
        F.array_repeat(F.lit(0), 128).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    def slide(now: Column, move: Column) -> Column:
        counts, new, old = now["counts"], move["new"], move["old"]
        gained, lost = F.get(counts, new), F.get(counts, old)
        change = F.when(new == old, 0.0).otherwise(
            F.get(terms, gained + 1) - F.get(terms, gained) + F.coalesce(F.get(terms, lost - 1) - F.get(terms, lost), F.lit(0.0))
        )
        total = now["sum"] + change
        after = F.transform(counts, lambda c, i: c + (i == new).cast("int") - F.coalesce((i == old).cast("int"), F.lit(0)))
        spaces = F.get(counts, F.lit(32)) + (new == 32).cast("int") - F.coalesce((old == 32).cast("int"), F.lit(0))
        high = (move["i"] >= WINDOW - 1) & (spaces == 0) & (F.lit(log2(WINDOW)) - total / WINDOW >= least - 1e-9)
        return F.struct(
            after.alias("counts"),
            total.alias("sum"),
            F.when(now["first"].isNull() & high, move["i"] - (WINDOW - 1)).otherwise(now["first"]).alias("first"),
            F.when(high, move["i"] + 1).otherwise(now["last"]).alias("last"),
        )

    return F.aggregate(moves, start, slide, lambda end: F.struct(end["first"].alias("first"), end["last"].alias("last")))


def _entropy_spans(text: Column) -> Column:
    """(start, end) of the random-looking part of every candidate string that no allowed pattern explains."""

    def measured(x: Column) -> Column:
        least = F.lit(OTHER_CLASS)
        for pattern, bits in reversed(CLASSES.items()):
            least = F.when(x["match"].rlike(pattern), bits).otherwise(least)
        rest = x["match"]
        for word in ALLOWED_WORDS:
            rest = F.regexp_replace(rest, f"(?i){word}", " " * len(word))
        return F.struct(x["start"].alias("start"), high_entropy(rest, least).alias("part"))

    allowed = "|".join(f"({p})" for p in ALLOWED)
    unknown = F.filter(_matches(text, CANDIDATE), lambda x: ~x["match"].rlike(allowed))
    return F.filter(F.transform(unknown, measured), lambda x: x["part"]["first"].isNotNull())


def _span(kind: str, start: Column, end: Column) -> Column:
    """Sorts by start, then by kind in the order listed."""
    place = [*FORMS, "entropy"].index(kind)
    return F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(kind).alias("kind"))


def _spans(kind: str, matches: Column) -> Column:
    return F.transform(matches, lambda x: _span(kind, x["start"], x["start"] + F.char_length(x["match"])))


def of_kind(kind: str) -> Column:
    """How many of ``spans`` have this kind."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def scan(docs: DataFrame) -> DataFrame:
    """Find the secrets in every whole text; a null text has none.

    Returns ``doc`` (all columns of ``docs``) and ``spans``, sorted: ``start``, ``end``
    and ``kind`` of each.  Kinds are those of ``FORMS``, and ``entropy`` for other
    strings with a window of high entropy.
    """
    text = F.coalesce("doc.text", F.lit(""))
    rows = docs.select(F.struct("*").alias("doc"))
    found = {kind: _matches(text, pattern) for kind, pattern in FORMS.items()}
    long_enough = lambda x: F.char_length(F.regexp_extract(x["match"], FORMS["assign"], 2)) >= LEAST_VALUE
    found["assign"] = F.filter(found["assign"], long_enough)
    spans = [_spans(kind, v) for kind, v in found.items()]
    random = F.transform(
        _entropy_spans(text), lambda x: _span("entropy", x["start"] + x["part"]["first"], x["start"] + x["part"]["last"])
    )

    def new(every: Column) -> Column:
        """Leaves out what lies within a secret of known form: one that starts no later and ends no earlier."""
        ends = F.transform(every, lambda s: F.when(s["kind"] == "entropy", 0).otherwise(s["end"]))
        keep = lambda s, reach: F.when((s["kind"] != "entropy") | (s["end"] > reach), s)
        return F.filter(F.zip_with(every, _running(ends, F.greatest), keep), lambda s: s.isNotNull())

    return rows.select("doc", _let(F.array_sort(F.concat(*spans, random)), new).alias("spans"))


def masked(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every secret; overlapping ones get one mark.  All rows stay."""
    text = F.col("doc.text")
    piece = lambda whole, begin, start, end: F.substring(whole, start - begin + 1, end - start)

    def kept(spans: Column) -> Column:
        """(start, end) of what lies before, between and after the secrets."""
        ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        gaps = F.zip_with(spans, ends, lambda s, reach: F.struct(reach.alias("start"), s["start"].alias("end")))
        return F.filter(gaps, lambda g: g["start"] <= g["end"])

    def cut(gaps: Column) -> Column:
        """Finding a place means counting characters from the left, so each block of pieces is cut out first."""
        size = F.ceil(F.sqrt(F.size(gaps))).cast("int")

        def block(some: Column) -> Column:
            begin, end = F.get(some, F.lit(0))["start"], F.element_at(some, -1)["end"]
            part = piece(text, F.lit(0), begin, end)
            return _let(part, lambda p: F.array_join(F.transform(some, lambda g: piece(p, begin, g["start"], g["end"])), mark))

        blocks = lambda n: F.transform(F.sequence(F.lit(0), F.size(gaps) - 1, n), lambda at: _let(F.slice(gaps, at + 1, n), block))
        return F.array_join(_let(size, blocks), mark)

    last = F.char_length(text)
    after = F.struct(last.alias("start"), F.lit(0).alias("place"), last.alias("end"), F.lit("end").alias("kind"))
    clean = F.when(F.size("spans") > 0, _let(_let(F.concat("spans", F.array(after)), kept), cut)).otherwise(text)
    return scan(docs).select(*[clean.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each known form, a digest of where they are, and all spans found."""
    found = scan(read(spark, root, "documents", "doc_id", "text"))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc.doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in FORMS],
        F.sha2(F.array_join(F.transform(known, line), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", line), ",").alias("spans"),
    )
