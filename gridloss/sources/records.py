"""Parse and check meter-reading records posted as JSON text.

Each body is parsed once into a string map (JSON numbers keep their text), so
checking a record is a chain of column expressions with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIRED = ["meter_id", "energy_consumed_kwh", "timestamp"]
OPTIONAL_NUMBERS = ["expected_consumption_kwh", "voltage_v", "current_a", "power_factor"]
DEFAULT_SOURCE = "manual"

# a decimal number, optionally signed, with an optional exponent
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# date, 'T' or space, time, optional fraction, optional 'Z' or +HH:MM / -HH:MM
TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

READING_COLUMNS = [
    "meter_id", "timestamp", "energy_consumed_kwh", "expected_consumption_kwh", "voltage_v",
    "current_a", "power_factor", "reading_source",
]


def _number(text: Column) -> tuple[Column, Column]:
    """(is a number, value) of a JSON value's text."""
    t = F.trim(text)
    ok = t.rlike(NUMBER_PATTERN)
    return ok, F.when(ok, t.cast("double"))


def parse_time(text: Column) -> Column:
    """UTC timestamp of an ISO-like time; NULL when it does not parse."""
    t = F.trim(text)
    date = F.regexp_extract(t, TIME_PATTERN, 1)
    clock = F.regexp_extract(t, TIME_PATTERN, 2)
    frac = F.regexp_extract(t, TIME_PATTERN, 3)
    zone = F.regexp_extract(t, TIME_PATTERN, 4)
    micros = F.rpad(F.substring(frac, 2, 6), 6, "0")
    offset = F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone)
    text_utc = F.concat(date, F.lit("T"), clock, F.lit("."), micros, offset)
    return F.when(
        t.rlike(TIME_PATTERN),
        F.try_to_timestamp(text_utc, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )


def validate_records(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of every post, or the first reason it is rejected.

    Reasons in checking order: ``invalid_json``, ``missing_field:<key>`` for
    meter_id, energy_consumed_kwh and timestamp, ``invalid_number:energy_consumed_kwh``,
    ``invalid_timestamp``, then ``invalid_number:<key>`` for the optional numbers.
    ``keep`` names further columns of the posts to carry.
    """
    strict = {"allowSingleQuotes": "false"}
    # the parser ignores what follows a complete value, so a mark behind the body must be reached
    marked = F.from_json(F.concat(F.lit("["), "body", F.lit(',"end"]')), "array<string>", strict)
    whole = (F.size(marked) == 2) & (F.get(marked, F.lit(1)) == "end")
    m = F.when(whole, F.from_json("body", "map<string,string>", strict))
    df = posts.select("post_id", "received_at", *keep, m.alias("_m"))

    def val(k: str) -> Column:
        return F.col("_m").getItem(k)

    energy_ok, energy = _number(val("energy_consumed_kwh"))
    ts = parse_time(val("timestamp"))
    checks: list[tuple[Column, str]] = [(F.col("_m").isNull(), "invalid_json")]
    checks += [(val(k).isNull(), f"missing_field:{k}") for k in REQUIRED]
    checks += [(~energy_ok, "invalid_number:energy_consumed_kwh"), (ts.isNull(), "invalid_timestamp")]
    optional = {}
    for k in OPTIONAL_NUMBERS:
        raw = val(k)
        empty = raw.isNull() | (F.trim(raw) == "")
        ok, value = _number(raw)
        checks.append((~empty & ~ok, f"invalid_number:{k}"))
        optional[k] = F.when(~empty, value)
    reason = None
    for cond, label in checks:
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    parsed = {
        "meter_id": val("meter_id"),
        "timestamp": ts,
        "energy_consumed_kwh": energy,
        **optional,
        "reading_source": F.coalesce(val("reading_source"), F.lit(DEFAULT_SOURCE)),
    }
    out = df.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return out.select(
        "post_id",
        "received_at",
        "reject_reason",
        *keep,
        *[F.when(ok, c).alias(n) for n, c in parsed.items()],
    ).select(
        "post_id", "received_at", "reject_reason", "meter_id", "timestamp", "energy_consumed_kwh",
        *OPTIONAL_NUMBERS, "reading_source", *keep,
    )
