"""Label agreement and silhouette for clusterings, optionally per group.

Every label metric is derived from one contingency table of
(group, cluster, label) counts, so the only pass over the rows is the
aggregation that builds it; the rest works on cluster-by-label sized data.
``by`` names grouping columns such as ``model_version`` or ``drain_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.sources.models import collect_bounded

# Above this many (group, cluster) pairs the silhouette statistics are joined
# to the rows instead of being inlined as literals.
MAX_INLINE_CLUSTERS = 16


def contingency(df: DataFrame, label: str = "species", cluster: str = "cluster_id", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (group, cluster, label); rows with a NULL label are left out."""
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(*by, cluster, label)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dominant_labels(ct: DataFrame, label: str = "species", cluster: str = "cluster_id", by: Sequence[str] = ()) -> DataFrame:
    """Each cluster's majority label from a contingency table.

    Ties go to the smallest label in UTF-8 byte order (Spark's string order).
    Also returns the cluster's labelled row count.
    """
    return ct.groupBy(*by, cluster).agg(
        F.min_by(label, F.struct(-F.col("n"), F.col(label))).alias("dominant_class"),
        F.max("n").alias("max_count"),
        F.sum("n").alias("labelled"),
    )


def label_index(counts: DataFrame, label: str = "species", count: str = "count", by: Sequence[str] = ()) -> DataFrame:
    """Number labels from 0 by falling count, equal counts by ascending label.

    Works on a label-count table (one row per group and label), so the window
    sorts distinct labels, not data rows.
    """
    w = Window.partitionBy(*by).orderBy(F.col(count).desc(), F.col(label).asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def _majority_per_label(ct: DataFrame, label: str, cluster: str, by: Sequence[str]) -> DataFrame:
    """Per (group, true label): t, p and tp when clusters predict their majority label."""
    dom = dominant_labels(ct, label, cluster, by)
    pred = dom.groupBy(*by, F.col("dominant_class").alias(label)).agg(
        F.sum("labelled").alias("p"), F.sum("max_count").alias("tp")
    )
    truth = ct.groupBy(*by, label).agg(F.sum("n").alias("t"))
    return truth.join(pred, [*by, label], "left").select(
        *by,
        label,
        "t",
        F.coalesce("p", F.lit(0)).alias("p"),
        F.coalesce("tp", F.lit(0)).alias("tp"),
    )


def _index_per_label(ct: DataFrame, label: str, cluster: str, by: Sequence[str]) -> DataFrame:
    """Per (group, true label index j): t, p (rows in cluster j) and tp."""
    counts = ct.groupBy(*by, label).agg(F.sum("n").alias("t"))
    idx = label_index(counts, label, "t", by)
    per_cluster = ct.groupBy(*by, cluster).agg(F.sum("n").alias("p"))
    hits = ct.join(idx.select(*by, label, "label_index"), [*by, label]).where(
        F.col(cluster).cast("double") == F.col("label_index")
    ).select(*by, "label_index", F.col("n").alias("tp"))
    return (
        idx.join(per_cluster.withColumn("label_index", F.col(cluster).cast("double")).drop(cluster), [*by, "label_index"], "left")
        .join(hits, [*by, "label_index"], "left")
        .select(*by, label, "t", F.coalesce("p", F.lit(0)).alias("p"), F.coalesce("tp", F.lit(0)).alias("tp"))
    )


def _weighted(per_label: DataFrame, by: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*by)
    n = F.sum("t").over(w)
    return (
        per_label.withColumn("N", n)
        .groupBy(*by)
        .agg(
            F.first("N").alias("n"),
            (F.sum("tp") / F.first("N")).alias("accuracy"),
            F.sum((F.col("t") / F.col("N")) * (F.col("tp") / F.col("t"))).alias("weighted_recall"),
            F.sum((F.col("t") / F.col("N")) * (2.0 * F.col("tp") / (F.col("t") + F.col("p")))).alias("weighted_f1"),
        )
        .select(*by, F.col("n").cast("long").alias("n"), "accuracy", "weighted_recall", "weighted_f1")
    )


def label_metrics(
    ct: DataFrame,
    label: str = "species",
    cluster: str = "cluster_id",
    by: Sequence[str] = (),
    align: str = "majority",
) -> DataFrame:
    """Accuracy, weighted recall and weighted F1 from a contingency table.

    ``align='majority'`` predicts each cluster's majority label;
    ``align='index'`` compares raw cluster ids with label frequency indexes.
    """
    if align == "majority":
        per = _majority_per_label(ct, label, cluster, by)
    elif align == "index":
        per = _index_per_label(ct, label, cluster, by)
    else:
        raise ValueError(f"unknown align {align!r}")
    return _weighted(per, by)


def per_label_report(ct: DataFrame, label: str = "species", cluster: str = "cluster_id", by: Sequence[str] = ()) -> DataFrame:
    """Support, predictions, tp/fp/fn and precision/recall/F1 per true label."""
    per = _majority_per_label(ct, label, cluster, by)
    t, p, tp = F.col("t"), F.col("p"), F.col("tp")
    return per.select(
        *by,
        label,
        t.cast("long").alias("support"),
        p.cast("long").alias("predicted"),
        tp.cast("long").alias("tp"),
        (p - tp).cast("long").alias("fp"),
        (t - tp).cast("long").alias("fn"),
        F.when(p > 0, tp / p).alias("precision"),
        (tp / t).alias("recall"),
        (2.0 * tp / (t + p)).alias("f1"),
    )


def purity(ct: DataFrame, label: str = "species", cluster: str = "cluster_id", by: Sequence[str] = ()) -> DataFrame:
    """Share of labelled rows whose cluster's majority label is their own."""
    dom = dominant_labels(ct, label, cluster, by)
    agg = dom.groupBy(*by).agg(F.sum("labelled").alias("n"), F.sum("max_count").alias("matched"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.col("matched").cast("long").alias("matched"),
        F.coalesce(F.try_divide(F.col("matched"), F.col("n")), F.lit(0.0)).cast("double").alias("purity"),
    )


# ---------------------------------------------------------------------------
# Silhouette on squared Euclidean distances, without a pairwise join.
#
# For a cluster C with count N, coordinate sums Y and sum of squared norms Q,
# the mean squared distance from x to the rows of C is
#     D(x, C) = |x|^2 + Q/N - 2 (x . Y) / N.
# a = D(x, own) * N_own / (N_own - 1), b = min over other clusters of D(x, C),
# s(x) = 0 when N_own = 1 or a = b, else (b - a) / max(a, b).
# ---------------------------------------------------------------------------


def _cluster_stats(df: DataFrame, xs: Sequence[Column], cluster: str, by: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("N")]
    aggs += [F.sum(x).alias(f"Y{i}") for i, x in enumerate(xs)]
    aggs.append(F.sum(reduce(add, [x * x for x in xs])).alias("Q"))
    return df.groupBy(*by, cluster).agg(*aggs)


def _s_value(a: Column, b: Column, n_own: Column) -> Column:
    return (
        F.when(b.isNull(), F.lit(None).cast("double"))
        .when(n_own == 1, F.lit(0.0))
        .when(a == b, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )


def silhouette(
    df: DataFrame,
    xs: Sequence[Column],
    cluster: str = "cluster_id",
    by: Sequence[str] = (),
) -> DataFrame:
    """Mean silhouette per group: columns (*by, n, clusters, silhouette).

    silhouette is NULL when the group has fewer than two non-empty clusters.
    Two passes over the rows: per-cluster statistics, then the mean of s(x).
    Small statistics (few groups and clusters) are inlined as literals; larger
    ones are joined to the rows on the group key, which adaptive execution
    broadcasts or shuffles by their measured size.
    """
    xs = list(xs)
    by = list(by)
    stats = _cluster_stats(df, xs, cluster, by)
    rows = stats.limit(MAX_INLINE_CLUSTERS + 1).collect()
    if len(rows) <= MAX_INLINE_CLUSTERS:
        return _silhouette_inline(df, xs, cluster, by, rows)
    return _silhouette_joined(df, xs, cluster, by, stats)


def _silhouette_inline(df, xs, cluster, by, rows) -> DataFrame:
    groups: dict[tuple, list] = {}
    for r in rows:
        groups.setdefault(tuple(r[b] for b in by), []).append(r)
    norm = reduce(add, [x * x for x in xs])
    a_cases, b_cases, n_cases = [], [], []
    for g, members in groups.items():
        in_group = reduce(and_, [F.col(b).eqNullSafe(v) for b, v in zip(by, g)], F.lit(True))
        for r in members:
            n = int(r["N"])
            dot = reduce(add, [x * F.lit(float(r[f"Y{i}"])) for i, x in enumerate(xs)])
            d = F.greatest(norm + F.lit(float(r["Q"]) / n) - F.lit(2.0) * dot / F.lit(float(n)), F.lit(0.0))
            own = in_group & (F.col(cluster) == F.lit(r[cluster]))
            other = in_group & (F.col(cluster) != F.lit(r[cluster]))
            a_cases.append((own, d * F.lit(n / (n - 1)) if n > 1 else F.lit(0.0)))
            n_cases.append((own, F.lit(n)))
            b_cases.append(F.when(other, d))
    a = _case(a_cases)
    n_own = _case(n_cases)
    b = F.least(*b_cases) if len(b_cases) > 1 else (b_cases[0] if b_cases else F.lit(None).cast("double"))
    scored = df.select(*by, F.col(cluster), _s_value(a, b, n_own).alias("_s"))
    return _finish(scored, cluster, by)


def _case(cases: list[tuple[Column, Column]]) -> Column:
    expr = None
    for cond, val in cases:
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr if expr is not None else F.lit(None)


def _silhouette_joined(df, xs, cluster, by, stats) -> DataFrame:
    key = by if by else ["_all"]
    if not by:
        df = df.withColumn("_all", F.lit(0))
        stats = stats.withColumn("_all", F.lit(0))
    dim = len(xs)
    packed = stats.groupBy(*key).agg(
        F.collect_list(
            F.struct(
                F.col(cluster).alias("c"),
                F.col("N").alias("N"),
                F.array(*[F.col(f"Y{i}") for i in range(dim)]).alias("Y"),
                F.col("Q").alias("Q"),
            )
        ).alias("_cs")
    )
    norm = reduce(add, [x * x for x in xs])
    joined = df.select(*key, F.col(cluster), *[x.alias(f"_x{i}") for i, x in enumerate(xs)], norm.alias("_nn")).join(packed, key)
    xcols = [F.col(f"_x{i}") for i in range(dim)]

    def dist(c):
        dot = reduce(add, [xcols[i] * c["Y"][i] for i in range(dim)])
        return F.greatest(F.col("_nn") + c["Q"] / c["N"] - F.lit(2.0) * dot / c["N"], F.lit(0.0))

    ds = F.transform("_cs", lambda c: F.struct(c["c"].alias("c"), c["N"].alias("N"), dist(c).alias("D")))
    staged = joined.select(*key, F.col(cluster), ds.alias("_ds"))
    own = F.filter("_ds", lambda d: d["c"] == F.col(cluster)).getItem(0)
    others = F.transform(F.filter("_ds", lambda d: d["c"] != F.col(cluster)), lambda d: d["D"])
    n_own = own["N"]
    a = F.when(n_own > 1, own["D"] * n_own / (n_own - 1)).otherwise(F.lit(0.0))
    b = F.array_min(others)
    scored = staged.select(*key, F.col(cluster), _s_value(a, b, n_own).alias("_s"))
    out = _finish(scored, cluster, key)
    return out.drop("_all") if not by else out


def _finish(scored: DataFrame, cluster: str, by: Sequence[str]) -> DataFrame:
    agg = scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(cluster).alias("clusters"),
        F.avg("_s").alias("_mean"),
    )
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        F.col("clusters").cast("int").alias("clusters"),
        F.when(F.col("clusters") >= 2, F.col("_mean")).alias("silhouette"),
    )


def group_quality(
    scored: DataFrame,
    by: Sequence[str],
    label: str = "species",
    cluster: str = "cluster_id",
    vector: str = "scaled",
    dim: int = 7,
    with_index: bool = True,
) -> DataFrame:
    """Per group: rows, clusters, silhouette and label agreement.

    Majority labels and label indexes are taken within each group, so each
    group (a micro-batch, a model version) is judged on its own rows.
    """
    xs = [F.col(vector).getItem(i) for i in range(dim)]
    sil = silhouette(scored.select(*by, cluster, vector), xs, cluster, by)
    ct = contingency(scored, label, cluster, by)
    maj = label_metrics(ct, label, cluster, by, "majority")
    out = sil.select(*by, F.col("n").alias("rows"), "clusters", "silhouette").join(maj.drop("n"), list(by), "left")
    if with_index:
        idx = label_metrics(ct, label, cluster, by, "index").select(
            *by, F.col("accuracy").alias("accuracy_index"), F.col("weighted_f1").alias("weighted_f1_index")
        )
        out = out.join(idx, list(by), "left")
    return out
