"""Secrets in text: known forms of credentials, and strings that a battery of tests cannot tell from random ones.

Long strings without spaces are tested against the alphabet of their likely encoding: are the characters uniform, do runs
above and below the middle of the alphabet have random lengths, and are neighbours uncorrelated? Random strings have
p-values spread evenly from 0 to 1, text has them near 0. Counted over the distinct strings of the whole corpus for each
encoding and length, this shows from which p-value on few of them are text; only those are reported.
"""

from __future__ import annotations

import re
from math import erfc, exp, log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskqa.llm.batches import add_column, read_table, unused_name

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGNED = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_KEY = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
STRING = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
KINDS = ("assign", "access", "hex", "random")
# Encodings from the smallest alphabet to the largest; the first that has all characters of a string is taken.
ALPHABETS = {
    "decimal": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "abcdefghijklmnopqrstuvwxyz0123456789",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
LENGTH_BANDS = (20, 24, 32, 48, 96)
BINS = 20
# Share of text that the reported strings of an encoding and length may hold.
FALSE_SHARE = 0.05
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"
REDACTED = "[secret]"


def randomness(string: str) -> tuple[str, float] | None:
    """The string's encoding with its length band, and the p-value of the tests together; None without an encoding.

    Strings without digits, as most long words are, count as encodings of their own, so that words do not hide keys.
    """
    encoding = next((name for name, own in ALPHABETS.items() if not set(string) - set(own)), None)
    if encoding is None or encoding == "decimal":  # plain numbers are no credentials
        return None
    alphabet = ALPHABETS[encoding]
    at, n, a = [alphabet.index(c) for c in string], len(string), len(alphabet)
    chi = sum(at.count(v) ** 2 for v in set(at)) * a / n - n
    uniform = upper_tail((chi - (a - 1)) / sqrt(2 * (a - 1) * (n - 1) / n))
    high = [v >= a / 2 for v in at]
    ones, changes = sum(high), sum(x != y for x, y in zip(high, high[1:], strict=False))
    runs, spread = 2 * ones * (n - ones) / n, 2 * ones * (n - ones) * (2 * ones * (n - ones) - n) / (n * n * (n - 1))
    lengths = 2 * upper_tail(abs(changes - runs) / sqrt(spread)) if spread > 0 else 0.0
    mean = sum(at) / n
    power = sum((v - mean) ** 2 for v in at)
    serial = sum((x - mean) * (y - mean) for x, y in zip(at, at[1:], strict=False)) / power if power else 1.0
    neighbours = 2 * upper_tail(abs(serial + 1 / n) * sqrt(n))
    x = -sum(log(max(p, 1e-300)) for p in (uniform, lengths, neighbours))  # Fisher's combination of three p-values
    band = max(b for b in LENGTH_BANDS if b <= n)
    digits = "" if any(c in ALPHABETS["decimal"] for c in string) else " without digits"
    return f"{encoding}{digits} {band}", exp(-x) * (1 + x + x * x / 2)


def upper_tail(z: float) -> float:
    return erfc(z / sqrt(2)) / 2


def long_strings(text: str) -> bool:
    """Whether any word is long enough for a key; a quick test that spares most texts the slower patterns."""
    return max(map(len, text.split()), default=0) >= LENGTH_BANDS[0]


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind's number and end of each credential of a known form, in order."""
    spans, lower = [], text.lower()
    if any(word in lower for word in ASSIGNED):
        spans += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if long_strings(text):
        spans += [(m.start(), k, m.end()) for k, form in ((1, ACCESS_KEY), (2, HEX_KEY)) for m in form.finditer(text)]
    return sorted(spans)


def tested_strings(text: str) -> list[tuple[int, int, str, float]]:
    """Start, end, encoding with length band, and p-value of each long string."""
    found = STRING.finditer(text) if long_strings(text) else ()
    return [(m.start(), m.end(), *told) for m in found if (told := randomness(m[0]))]


def random_spans(text: str, least: dict[str, float], known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Strings outside the known spans whose p-value reaches the least one for their encoding and length."""
    found = [(start, 3, end) for start, end, kind, p in tested_strings(text) if p >= least.get(kind, 2.0)]
    return [(a, k, b) for a, k, b in found if not any(start < b and a < end for start, _, end in known)]


def least_p_values(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """For each encoding and length band, the p-value from which on at most ``FALSE_SHARE`` of the corpus's strings are text.

    The upper half of the p-values, which text hardly reaches, shows how many strings are random. A string counts once
    however often the corpus repeats it.

    Few strings leave that number uncertain. Above the lowest bin, where nearly all text lies, the largest likely number
    is taken, so that a key is found even if it is the only one of its kind; for the lowest bin, the smallest.
    """

    def compute(texts: pa.Array) -> list[list[dict]]:
        return [
            [{"string": t[a:b], "kind": kind, "bin": min(int(p * BINS), BINS - 1)} for a, b, kind, p in tested_strings(t or "")]
            for t in texts.to_pylist()
        ]

    tested = add_column(docs.select(F.col(text).alias("text")), "text", "tested", "array<struct<string: string, kind: string, bin: int>>", compute)
    distinct = tested.select(F.explode("tested").alias("t")).select("t.kind", "t.bin", F.xxhash64("t.string").alias("hash")).distinct()
    counts: dict[str, list[int]] = {}
    for row in distinct.groupBy("kind", "bin").count().collect():  # encodings x bands x bins
        counts.setdefault(row["kind"], [0] * BINS)[row["bin"]] = row["count"]
    least = {}
    for kind, own in counts.items():
        upper = sum(own[BINS // 2 :])
        for b in range(BINS // 2 + 1):  # the last one always fits
            n, likely = sum(own[b:]), upper + 2 * sqrt(upper + 1) if b else upper - sqrt(upper)
            if n - likely * (BINS - b) / (BINS - BINS // 2) <= FALSE_SHARE * n:
                least[kind] = b / BINS
                break
    return least


def find_secrets(docs: DataFrame, *, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with column ``into``: kind, start and end (in characters, end exclusive) of each secret, by start.

    Spans of different kinds may overlap. Null and empty texts have none. An existing column ``into`` is replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(least_p_values(docs, text))

    def compute(texts: pa.Array) -> list[list[dict]]:
        out = []
        for t in texts.to_pylist():
            known = known_spans(t or "")
            spans = sorted(known + random_spans(t or "", held.value, known))
            out.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
        return out

    return add_column(docs, text, into, SPANS, compute)


def redact_secrets(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; overlapping secrets become one."""
    columns, spans, parts = docs.columns, unused_name(docs, "secrets"), unused_name(docs, "parts")
    found = find_secrets(docs, text=text, into=spans)
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("bigint").alias("at"))

    def cut(done, span):
        before = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        kept = F.when(span["start"] >= done["at"], F.concat(done["kept"], before, F.lit(REDACTED))).otherwise(done["kept"])
        return F.struct(kept.alias("kept"), F.greatest(done["at"], span["end"]).alias("at"))

    found = found.withColumn(parts, F.when(F.size(spans) > 0, F.aggregate(spans, start, cut)))
    clean = F.concat(F.col(parts)["kept"], F.expr(f"substring(`{text}`, cast(`{parts}`.at + 1 as int))"))
    return found.withColumn(text, F.coalesce(clean, text)).select(*(f"`{c}`" for c in columns))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of credentials of each known form, and the places of all secrets."""
    found = find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(told(known), 256).alias("base_sha256"), told(F.col("secrets")).alias("spans"))
