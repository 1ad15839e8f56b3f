"""Number spellings of delivered lines, whether or not other fields of the line are plain numbers."""

from __future__ import annotations

import math

import pytest

from verdant.operators.ingest import classify_lines
from verdant.schema import RECORD_COLUMNS

# Made up for the test: spellings of one field, with the number or None where it is rejected.
SPELLINGS = {
    "1.": 1.0, "+.5": 0.5, "-2e3": -2000.0, "1E-3": 0.001, " 7 ": 7.0, "inf": math.inf, "1e999": math.inf,
    "1d": None, "0x1p3": None, "1..2": None, "1-2": None, "e5": None, ".": None, "": None, "-nan": None, "1_0": None,
}


@pytest.mark.parametrize("other", ["1.5", " 1.5"])
def test_number_spellings(spark, other):
    place = RECORD_COLUMNS.index("elevation")
    lines = []
    for i, text in enumerate(SPELLINGS):
        fields = [other] * len(RECORD_COLUMNS)
        fields[place] = text
        lines.append((i, "\t" + ",".join(fields) + "\r\n"))
    found = {r.line_id: r for r in classify_lines(spark.createDataFrame(lines, "line_id long, value string")).collect()}
    for i, want in enumerate(SPELLINGS.values()):
        assert (found[i].elevation, found[i].outcome) == (want, "valid" if want is not None else "bad_number")
        assert found[i].sepal_length == 1.5
