"""Names of species against SQL, and on made-up spellings."""

from __future__ import annotations

import pytest
from oracle import assert_same

from verdant.plans import species


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_stored_spellings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(species.unify_species_names(spark, data_dir), data_dir, species.SPELLINGS_SQL)


def test_made_up_spellings(spark):
    stored = ["Rosa alba"] * 2 + ["rosa  alba", " ROSA\talba ", "Élan b", "ÉLAN B", "", " \t", None, "Elan b"]
    sent = ["rosa alba"] * 9 + ["new one", "New one", "New one", None, ""]
    frames = [spark.createDataFrame([(s,) for s in rows], "species string") for rows in (stored, sent)]
    got = {r.spelling: (r.name, r.specimens, r.records) for r in species.name_spellings(*frames).collect()}
    assert got == {
        "Rosa alba": ("Rosa alba", 2, 0),
        "rosa  alba": ("Rosa alba", 1, 0),
        " ROSA\talba ": ("Rosa alba", 1, 0),
        "rosa alba": ("Rosa alba", 0, 9),
        "Élan b": ("ÉLAN B", 1, 0),
        "ÉLAN B": ("ÉLAN B", 1, 0),
        "Elan b": ("Elan b", 1, 0),
        "new one": ("New one", 0, 1),
        "New one": ("New one", 0, 2),
        "": (None, 1, 1),
        " \t": (None, 1, 0),
    }


def test_conditions_on_records_do_not_repeat_the_parsing(spark, small):
    plan = species.unify_species_names(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == plan.count("Relation [line_id")
