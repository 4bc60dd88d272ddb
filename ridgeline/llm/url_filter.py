"""Accept or reject URLs by a tree of path templates for each host.

Listed rules decide the URLs they fit, and these labelled URLs teach the rest. Paths become
templates: numbers turn into ``#`` and, below any node whose children are nearly all
different, the child turns into ``*``. Sibling branches whose labels do not differ
significantly share their counts. A template is rejected if its share of blocked URLs,
smoothed towards that of the same template on all hosts, is above a half.

Everything here is a Spark SQL expression or a DataFrame operation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.texts import settled
from ridgeline.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Listed decisions: host with a path's start, and whether its URLs are allowed or blocked.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path starts ``path``."""
    found = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith(f".{rule_host}")
        found.append(F.when(fits & path.startswith(slash + rule_path), rule))
    return F.coalesce(*found, F.lit(None).cast("string"))


def path_templates(shapes: DataFrame, min_children: int, pages_a_child: float) -> DataFrame:
    """Give every (host, shape) its ``template`` with varying segments as ``*``.

    ``shapes`` has host, shape and pages. The tree is built from the root. A node's children
    vary if there are at least ``min_children`` of them with fewer than ``pages_a_child`` pages
    each on average; they become one branch, whose own children are then judged together. Other
    branches move on to where they fork next, and a node of fewer than ``min_children`` shapes is
    finished.
    """
    node = ["host", "done"]
    open_ = shapes.select(
        "host", "shape", "pages", F.array().cast("array<string>").alias("done"), F.split("shape", "/").alias("rest")
    )
    finished = []
    while True:
        branches = open_.groupBy(*node, F.get("rest", F.lit(0)).alias("part")).agg(
            F.count("*").alias("shapes"), F.sum("pages").alias("pages"),
            F.min("rest").alias("low"), F.max("rest").alias("high"),
        )
        children = branches.groupBy(*node).agg(
            F.count("*").alias("children"), F.sum("shapes").alias("shapes"), F.sum("pages").alias("pages")
        )
        varies = (F.col("children") >= min_children) & (F.col("pages") < pages_a_child * F.col("children"))
        moves = branches.select(*node, "part", _common_start("low", "high").alias("common")).join(
            children.select(*node, varies.alias("varies"), (F.col("shapes") < min_children).alias("last")), node
        )
        steps = F.when(F.col("last"), F.size("rest")).when(F.col("varies"), 1).otherwise(F.col("common"))
        kept = F.when(F.col("varies"), F.array(F.lit("*"))).otherwise(F.slice("rest", F.lit(1), steps))
        moved = settled(
            open_.withColumn("part", F.get("rest", F.lit(0))).join(moves, [*node, "part"])
            .select(
                "host", "shape", "pages", F.concat("done", kept).alias("done"),
                F.slice("rest", steps + 1, F.size("rest")).alias("rest"),
            )
        )
        finished.append(moved.where(F.size("rest") == 0))
        open_ = moved.where(F.size("rest") > 0)
        if open_.isEmpty():
            break
    return reduce(DataFrame.unionByName, finished).select(
        "host", "shape", F.array_join("done", "/").alias("template")
    )


def _common_start(low: str, high: str) -> Column:
    """How many first segments the smallest and largest path of a branch share, and so all of it."""
    same = F.zip_with(low, high, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def template_verdicts(
    shapes: DataFrame,
    min_children: int = 8,
    pages_a_child: float = 3.0,
    prior: float = 5.0,
    z: float = 1.96,
) -> DataFrame:
    """``verdict`` for every (host, shape), from the counts pages, blocked and labelled.

    ``prior`` is the weight, in URLs, of the template's purity on all hosts, and ``z`` the
    deviation from which a branch keeps counts of its own instead of its siblings'.
    """
    seen = shapes.agg(F.sum("blocked"), F.sum("labelled")).first()
    rate = ((seen[0] or 0) + 1) / ((seen[1] or 0) + 2)
    templates = path_templates(shapes, min_children, pages_a_child)
    branch = (
        shapes.join(templates, ["host", "shape"]).groupBy("host", "template")
        .agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled"))
    )
    anywhere = branch.groupBy("template").agg(
        ((F.sum("blocked") + prior * rate) / (F.sum("labelled") + prior)).alias("expected")
    )
    parent = F.regexp_replace("template", "[^/]*/?$", "").alias("parent")
    siblings = branch.groupBy("host", parent).agg(
        F.sum("blocked").alias("all_blocked"), F.sum("labelled").alias("all_labelled")
    )
    pooled = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
    n = F.greatest("labelled", F.lit(1))
    differs = F.abs(F.col("blocked") / n - pooled) > z * F.sqrt(pooled * (1 - pooled) / n)
    own = (F.col("labelled") > 0) & differs
    judged = (
        branch.select("*", parent).join(siblings, ["host", "parent"])
        .select(
            "host", "template",
            F.when(own, F.col("blocked")).otherwise(F.col("all_blocked")).alias("blocked"),
            F.when(own, F.col("labelled")).otherwise(F.col("all_labelled")).alias("labelled"),
        )
        .join(anywhere, "template")
        .withColumn("purity", (F.col("blocked") + prior * F.col("expected")) / (F.col("labelled") + prior))
    )
    verdict = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return templates.join(judged, ["host", "template"]).select("host", "shape", verdict.alias("learned"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_column: str = "page_id") -> DataFrame:
    """Return id, host, path, rule and verdict for every row of ``pages`` with its ``url``.

    The longest fitting rule decides; without one, the verdict of the URL's path template
    does. URLs that are NULL or have no ``://`` have an empty host and path and share one
    template. Rows are first reduced to counts for each host and path shape, and the
    verdicts are joined back on those, where Spark splits what a very common shape brings
    together. Repeated rows are judged alike.
    """
    parts = pages.select(id_column, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    split = parts.select(
        "*", longest_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        F.regexp_replace(F.ltrim("path", F.lit("/")), r"\p{N}+", "#").alias("shape"),
    )
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None))
    ruled = split.withColumn("listed", by_rule)
    shapes = settled(ruled.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("listed") == "block").alias("blocked"),
        F.count("listed").alias("labelled"),
    ))
    return ruled.join(template_verdicts(shapes), ["host", "shape"], "left").select(
        id_column, "host", "path", "rule", F.coalesce("listed", "learned").alias("verdict")
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the listed rules and what they teach."""
    return judge_urls(spark.read.parquet(table_path(tables_dir, "pages")), RULES)
