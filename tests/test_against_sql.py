"""Each batch and stream job gives the same rows as its reference SQL.

The SQL runs in DuckDB over the same Parquet tables.  Both the small clean
tables and the odd tables (nulls, repeated rows, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from verdant.plans import feeds, preparation, scoring
from verdant.streaming import feeds as stream_feeds

CASES = [
    (feeds.clean_feed_lines, feeds.CLEANED_LINES_SQL),
    (stream_feeds.ingest_feed_records, feeds.VALID_RECORDS_SQL),
    (stream_feeds.quarantine_feed_lines, feeds.REJECTED_LINES_SQL),
    (feeds.reject_reason_summary, feeds.OUTCOMES_PER_FEED_SQL),
    (stream_feeds.stream_rejects_by_batch, feeds.OUTCOMES_PER_DRAIN_SQL),
    (feeds.late_line_report, feeds.LATE_DELIVERIES_SQL),
    (feeds.feed_health_by_feed, feeds.FEED_HEALTH_SQL),
    (feeds.feed_activity_hourly, feeds.HOURLY_TRAFFIC_SQL),
    (feeds.drain_summary, feeds.DRAIN_SIZES_SQL),
    (stream_feeds.dedupe_deliveries, feeds.FIRST_DELIVERIES_SQL),
    (preparation.seeded_shuffle, preparation.SHUFFLE_POSITIONS_SQL),
    (preparation.split_train_stream, preparation.SPLIT_SIDES_SQL),
    (preparation.split_summary, preparation.SPLIT_COUNTS_SQL),
    (preparation.feature_vectors, preparation.FEATURE_VECTORS_SQL),
    (preparation.feature_quarantine, preparation.UNUSABLE_SPECIMENS_SQL),
    (preparation.scaler_statistics, preparation.TRAINING_STATISTICS_SQL),
    (preparation.csv_roundtrip, preparation.SPECIMENS_SQL),
    (preparation.read_split_csv, preparation.TRAIN_SIDE_SPECIMENS_SQL),
    (scoring.standardized_features, scoring.STANDARDIZED_SQL),
    (scoring.assign_clusters, scoring.ASSIGNMENTS_SQL),
    (scoring.clustering_cost, scoring.CENTRE_COSTS_SQL),
    (scoring.cluster_migration, scoring.CLUSTER_PAIRS_SQL),
    (scoring.cluster_label_contingency, scoring.LABEL_COUNTS_SQL),
    (scoring.dominant_labels, scoring.MAJORITY_LABELS_SQL),
    (scoring.rows_with_dominant, scoring.ROWS_WITH_MAJORITY_SQL),
    (scoring.relabel_clusters, scoring.MAPPED_LABELS_SQL),
    (scoring.label_index, scoring.LABEL_RANKS_SQL),
    (scoring.evaluation_frame, scoring.EVALUATION_ROWS_SQL),
    (scoring.label_metrics_majority, scoring.MAJORITY_METRICS_SQL),
    (scoring.label_metrics_index, scoring.INDEX_METRICS_SQL),
    (scoring.purity, scoring.PURITY_SQL),
    (scoring.per_label_report, scoring.PER_LABEL_SQL),
    (scoring.silhouette_score, scoring.SILHOUETTE_BY_VERSION_SQL),
    (scoring.label_silhouette, scoring.LABEL_SILHOUETTE_SQL),
    (scoring.segment_summary, scoring.SEGMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)
