"""Judge URLs by a list of rules, and by the path templates of their host where no rule fits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.llm.tables import stored
from verdant.session import read_table

# (verdict, host and path): a rule holds for its host and all subdomains.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

# Levels of a path that templates tell apart, and the share of a branch below which a segment becomes a wildcard.
LEVELS, LEAST_SHARE = 4, 0.05
# Labels that the overall rate counts for, the rate from which a template is rejected,
# and the standard errors within which the labels of similar branches count as alike.
SMOOTHING, REJECTED_FROM, SIMILAR_WITHIN = 10.0, 0.5, 2.0
WILDCARD = "*"


def url_host(url: Column) -> Column:
    """Host in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path from its first slash up to the query or fragment; empty where the host is missing."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: tuple[tuple[str, str], ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda x: len(x[1]), reverse=True):
        name, _, start = rule.partition("/")
        is_host = (host == name) | host.endswith(f".{name}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(is_host & path.startswith(f"/{start}"), value))
    return F.coalesce(*fits)


def _shape(path: Column) -> Column:
    """Path segments, with numbers, dates and other identifiers as wildcards, and all from LEVELS on as one."""
    variable = r"^([0-9]+|[0-9a-fA-F-]*[0-9][0-9a-fA-F-]{7,})(\.[A-Za-z0-9]+)?$"
    parts = F.filter(F.split(path, "/"), lambda x: x != "")
    parts = F.transform(parts, lambda x: F.when(x.rlike(variable), WILDCARD).otherwise(x))
    return F.when(F.size(parts) > LEVELS, F.concat(F.slice(parts, 1, LEVELS), F.array(F.lit("**")))).otherwise(parts)


def path_templates(shapes: DataFrame) -> DataFrame:
    """Add ``template``, the place of each shape in the tree of its host, and ``member``.

    ``shapes`` holds ``host``, ``shape`` and ``n``, the urls of that shape.  Level
    by level, a segment keeps its own branch if at least a twentieth of the urls
    at that node take it, and shares the wildcard branch otherwise.  ``member`` is
    the first segment that shares one, and empty if none does.
    """
    tree = stored(shapes.withColumns({"template": F.lit(""), "member": F.lit("")}), "url-templates")
    for level in range(LEVELS):
        tree = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        node = ["host", "template"]
        branches = tree.groupBy(*node, "segment").agg(F.sum("n").alias("taken"))
        totals = branches.groupBy(node).agg(F.sum("taken").alias("total"))
        common = branches.join(totals, node).where(F.col("taken") >= LEAST_SHARE * F.col("total"))
        tree = tree.join(common.select(*node, "segment", F.lit(True).alias("is_common")), [*node, "segment"], "left")
        own = F.when((F.col("segment") == "") | F.col("is_common"), F.col("segment"))
        # Each level reads the one above three times, so it is written instead of planned anew.
        template = F.concat("template", F.lit("/"), F.coalesce(own, F.lit(WILDCARD)))
        member = F.when((F.col("member") == "") & own.isNull(), F.col("segment")).otherwise(F.col("member"))
        tree = tree.withColumns({"template": template, "member": member}).drop("segment", "is_common")
        tree = stored(tree, "url-templates")
    return tree


def judged_templates(shapes: DataFrame) -> DataFrame:
    """``host``, ``shape``, ``template``, ``purity`` and ``is_rejected`` for each shape.

    Besides ``n``, ``shapes`` holds how many of its urls have labels (``labelled``)
    and how many of these are bad (``bad``).  Branches of a host that have labels,
    the same kinds of segments and like bad shares are merged and share their
    labels; one that differs stands alone.  The share is smoothed by the rate of
    all labels, so a branch with few labels is not rejected for them, and one
    without any gets that rate.  In a wildcard branch each member counts once,
    however many urls it has, and is then judged by its own labels first: one
    large bad section does not speak for the others.
    """
    tree = path_templates(shapes).withColumn("is_shared", F.col("member") != "")
    node = ["host", "template", "is_shared"]
    sums = [F.sum(x).alias(x) for x in ("labelled", "bad")]
    members = tree.groupBy(*node, "member").agg(*sums)
    weight = F.when(F.col("is_shared"), 1 / F.greatest("labelled", F.lit(1))).otherwise(1.0)
    branches = members.groupBy(node).agg(*(F.sum(F.col(x) * weight).alias(x) for x in ("labelled", "bad")))
    branches = branches.withColumn("kinds", F.regexp_replace("template", r"[^/*]+", "word"))
    alike = branches.groupBy("host", "kinds").agg(F.sum("labelled").alias("in_all"), F.sum("bad").alias("bad_in_all"))
    rate = (F.col("bad_in_all") + 0.5) / (F.col("in_all") + 1)
    distance = F.abs(F.col("bad") - rate * F.col("labelled")) / F.sqrt(rate * (1 - rate) * F.greatest("labelled", F.lit(1.0)))
    is_alike = (F.col("labelled") > 0) & (distance <= SIMILAR_WITHIN)
    alone = F.concat(F.col("is_shared").cast("string"), "template")
    group = F.when(is_alike, F.concat(F.lit("alike"), "kinds")).otherwise(alone)
    branches = branches.join(alike, ["host", "kinds"]).withColumn("branch", group)
    merged = branches.groupBy("host", "branch").agg(*sums)
    bad, labelled = tree.agg(F.sum("bad"), F.sum("labelled")).first()
    smoothed = lambda prior: (F.col("bad") + SMOOTHING * prior) / (F.col("labelled") + SMOOTHING)
    merged = merged.select("host", "branch", smoothed(F.lit((bad or 0) / (labelled or 1))).alias("of_branch"))
    verdicts = branches.select(*node, "branch").join(merged, ["host", "branch"]).drop("branch")
    purity = F.when(F.col("is_shared"), smoothed(F.col("of_branch"))).otherwise(F.col("of_branch"))
    verdicts = members.join(verdicts, node).select(*node, "member", purity.alias("purity"))
    return (
        tree.select("host", "shape", "template", "is_shared", "member")
        .join(verdicts, [*node, "member"])
        .select("host", "shape", "template", "purity", (F.col("purity") >= REJECTED_FROM).alias("is_rejected"))
    )


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``template`` for every row of ``pages``.

    The longest fitting rule decides.  Urls that a rule decides are the labelled
    examples from which the templates of the remaining ones are judged.  A null
    url, or one without a host, has the empty host and is allowed like any other
    that nothing speaks against.  Repeated rows give repeated results.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path")))
    urls = stored(urls.select("page_id", "host", "path", "fit.*", _shape(F.col("path")).alias("shape")), "urls")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count("verdict").alias("labelled"), F.count_if(F.col("verdict") == "block").alias("bad")
    )
    judged = judged_templates(shapes)
    by_template = F.when(F.col("is_rejected"), "block").otherwise("allow")
    return urls.join(judged, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"), "template"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every stored page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
