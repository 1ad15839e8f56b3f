"""Drift of streamed clusters from their centres, checked against a NumPy version."""

from __future__ import annotations

import math

import numpy as np
import pytest

import bruteforce as bf
from verdant.schema import FEATURES
from verdant.session import fresh_dir
from verdant.streaming import feeds as stream_feeds
from verdant.streaming import scoring as stream_scoring


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_cluster_drift_by_drain(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = stream_feeds.ingest_feed_records(spark, data_dir).toPandas()
    mean, std = bf.scaler(data_dir)
    C = bf.centres(data_dir)
    X = bf.scale(records[FEATURES].to_numpy(dtype=float), mean, std)
    a = bf.nearest(X, C)
    drains = records["drain_no"].to_numpy()
    want = {}
    for d in np.unique(drains):
        for c in np.unique(a[drains == d]):
            rows = X[(drains == d) & (a == c)]
            m = rows.mean(axis=0)
            want[(int(d), int(c))] = (len(rows), m, float(np.sqrt(((m - C[c]) ** 2).sum())), float(((rows - C[c]) ** 2).sum(axis=1).mean()))
    got = stream_scoring.cluster_drift_by_drain(spark, data_dir).collect()
    assert len(got) == len(want) > 0
    for r in got:
        n, m, drift, msd = want[(r["drain_no"], r["cluster_id"])]
        assert r["rows"] == n and r["model_version"] == 0
        assert np.allclose(r["mean"], m, rtol=1e-9, atol=1e-9)
        assert math.isclose(r["drift"], drift, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r["mean_sq_distance"], msd, rel_tol=1e-9, abs_tol=1e-9)


def test_first_deliveries_are_parsed_once(spark, small):
    plan = stream_scoring.stream_score_deduplicated(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1


def test_dedupe_state_holds_each_text_once(spark, small):
    out = fresh_dir(spark, "dedupe")
    stream_feeds.dedupe_stream(stream_feeds.feed_stream(spark, small), out)
    state = spark.read.format("statestore").load(f"{out}/_checkpoint")
    assert state.schema["value"].dataType.simpleString().count("value:string") == 1
    assert state.count() == stream_feeds.read_deduped(spark, out).count() > 0
