"""Find credentials in text: known shapes, and strings too random to be words."""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdant.llm.tables import text_or_empty
from verdant.session import read_table

# Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")
SPANS_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)

_ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
MIN_ASSIGNED = 6
# A run that is too short fails as a whole, so the least length can stand in the pattern.
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile(r"[0-9a-f]{24,}")

# Strings in which windows of WINDOW characters are measured.
WINDOW = 20
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
_UNBROKEN = re.compile(r"[A-Za-z0-9]{20,}")
_DIGIT, _LETTER = re.compile("[0-9]"), re.compile("[A-Za-z]")
# Bits per character from which a window counts as random.  The fewer characters a string
# draws on, the fewer bits it can reach: of random strings with 20 characters, 97 to 99 in a
# hundred reach those of their class.  Words joined by separators reach as many, so strings
# with separators need more.
LEAST_BITS = (
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[0-9A-Z]+"), 3.3),
    (re.compile(r"[0-9a-z]+"), 3.4),
    (re.compile(r"[0-9A-Za-z]+"), 3.6),
    (re.compile(r".+"), 3.9),
)
# Random-looking strings that are no secrets: UUIDs, dates, addresses, alphabets and documented sample keys.
_ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"|(?:https?|www)[/.]|0?1234567890?|(?i:abcdefgh" + "".join(f"{x}?" for x in "ijklmnopqrstuvwxyz") + ")"
    r"|[A-Za-z0-9+/]{30}EXAMPLEKEY|(?<![A-Za-z0-9])[A-Za-z0-9]*EXAMPLE[A-Za-z0-9]*"
)


def random_spans(text: str, start: int, least_bits: float) -> Iterator[tuple[int, int]]:
    """Merged windows of ``text`` with at least ``least_bits`` of Shannon entropy per character.

    With counts c in a window of w characters, the entropy is
    log2(w) - sum(c * log2(c)) / w.  Moving on by one character changes two
    counts, so the sum is updated instead of computed anew.  ``start`` is added
    to the positions.
    """
    weight = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]
    most = (log2(WINDOW) - least_bits) * WINDOW
    counts: dict[str, int] = {}
    total, begin, end = 0.0, None, 0
    for i, char in enumerate(text):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += weight[min(c + 1, WINDOW)] - weight[c]
        if i >= WINDOW - 1:
            if total <= most + 1e-9:
                if begin is not None and i - WINDOW + 1 > end:
                    yield start + begin, start + end
                    begin = None
                begin, end = i - WINDOW + 1 if begin is None else begin, i + 1
            gone = text[i - WINDOW + 1]
            counts[gone] -= 1
            total += weight[counts[gone]] - weight[counts[gone] + 1]
    if begin is not None:
        yield start + begin, start + end


def entropy_spans(text: str, start: int) -> list[tuple[int, int]]:
    """Random spans of a candidate, apart from its allowed parts; ``start`` is added to the positions.

    What is left between allowed parts is measured as a whole, and so is each
    unbroken run in it, as a key can stand in a path or behind a prefix.
    """
    edges = [0, *(x for m in _ALLOWED.finditer(text) for x in m.span()), len(text)]
    found = []
    for a, b in zip(edges[::2], edges[1::2]):
        for begin, end in {(a, b), *(m.span() for m in _UNBROKEN.finditer(text, a, b))}:
            part = text[begin:end]
            if len(part) >= WINDOW and _DIGIT.search(part) and _LETTER.search(part):
                bits = next(bits for kind, bits in LEAST_BITS if kind.fullmatch(part))
                found += random_spans(part, start + begin, bits)
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(found):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def scan(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of ``text`` in code points, by start and then kind."""
    lower, found = text.lower(), []
    if any(name in lower for name in ("passw", "secret", "token", "api")):
        found += [("assign", *m.span()) for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [("access", *m.span()) for m in _ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX_RUN.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if _DIGIT.search(m[0]) and _LETTER.search(m[0]):
            found += [("entropy", *span) for span in entropy_spans(m[0], m.start())]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


@F.pandas_udf(SPANS_TYPE)
def _scanned(texts: pd.Series) -> pd.Series:
    return texts.map(lambda x: [dict(zip(("kind", "start", "end"), span)) for span in scan(x)])


@F.pandas_udf(T.StringType())
def _redacted(texts: pd.Series) -> pd.Series:
    def redact(text: str) -> str:
        kept, at = [], 0
        for kind, start, end in scan(text):
            if start >= at:
                kept += [text[at:start], f"[{kind} removed]"]
            at = max(at, end)
        return "".join([*kept, text[at:]])

    return texts.map(redact)


def secret_spans(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``, the spans found in each whole text.

    A null or empty text has none.  Repeated rows give repeated results.
    """
    return docs.select("doc_id", _scanned(text_or_empty()).alias("secrets"))


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Put a marker in the place of every secret; all rows and columns stay, null texts too."""
    text = F.when(F.col("text").isNotNull(), _redacted(text_or_empty()))
    return docs.withColumn("text", text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each known shape it holds, a digest of those, and all spans."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return secret_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_listed(F.filter(spans, lambda x: x["kind"] != "entropy")), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
