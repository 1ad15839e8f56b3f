"""Lines that never arrived, against a statement that lists every expected number."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from oracle import assert_same

from verdant.plans import sessions


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_gaps_of_stored_sessions(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = sessions.lost_line_gaps(spark, data_dir)
    assert found.count() > 0
    assert_same(found, data_dir, sessions.UNARRIVED_NUMBERS_SQL)


@pytest.mark.parametrize("block_numbers", [1, 3, 100])
def test_gaps_do_not_depend_on_blocks(spark, block_numbers):
    at = lambda n: datetime(2026, 3, 2) + timedelta(seconds=n)
    numbers = {1: [2, 3, 6, 7, 8, 15], 2: [1, 2, 3], 3: [], 4: [], 5: [4], 6: []}
    arrived = spark.createDataFrame(
        [(s, n, at(n)) for s, ns in numbers.items() for n in ns], "session_id long, seq_no long, received_at timestamp_ntz"
    )
    sent = {1: 17, 2: 3, 3: 5, 4: None, 5: 2, 6: 0}
    given = spark.createDataFrame([(s, 7, n) for s, n in sent.items()], "session_id long, feed_id int, lines_sent long")
    found = {
        (r.session_id, r.first_missing, r.last_missing, r.missing, r.received_before, r.received_after)
        for r in sessions.number_gaps(arrived, given, block_numbers).collect()
    }
    assert found == {
        (1, 1, 1, 1, None, at(2)),
        (1, 4, 5, 2, at(3), at(6)),
        (1, 9, 14, 6, at(8), at(15)),
        (1, 16, 17, 2, at(15), None),
        (3, 1, 5, 5, None, None),
        (5, 1, 3, 3, None, at(4)),
    }
