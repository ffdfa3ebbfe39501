"""URL filtering by explicit rules, and by path templates where no rule applies.

The paths of each host form a tree.  Segments that vary are turned into
wildcards, branches whose labels don't differ statistically are merged, and a
template is rejected if the smoothed share of rejected pages is a half or more.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import saved, small

LEAST_PAGES = 20
VARIABLE_SHARE = 0.5
STRENGTH = 5.0
SAME_Z = 1.96
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path up to ``?`` or ``#``; both empty for null and texts without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def rule_for(rules: dict[str, str], host: str = "host", path: str = "path") -> tuple[Column, Column]:
    """The longest rule ``host/path`` that fits a url, and its verdict; null if none fits.

    A rule fits its host and all subdomains, if the path starts with the rule's.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, start = rule.partition("/")
        own = (F.col(host) == name) | F.col(host).endswith("." + name)
        found.append(F.when(own & F.col(path).startswith("/" + start), F.lit(rule)))
    rule = F.coalesce(*found, F.lit(None).cast("string"))
    pairs = [F.lit(x) for pair in rules.items() for x in pair]
    return rule, F.element_at(F.create_map(*pairs), rule) if rules else F.lit(None).cast("string")


def path_templates(pages: DataFrame) -> DataFrame:
    """``(host, shape, template, block_share)`` from ``(host, shape, label)``; the label is 1, 0 or null.

    A shape is a path's segments, those with digits as ``*``.  From the root
    down, a segment becomes ``*`` where more than ``VARIABLE_SHARE`` of at least
    ``LEAST_PAGES`` pages below one parent have a segment of their own.  Branches
    with fewer pages keep their segments, so only the others are looked at level
    by level, down to their last one.
    A template whose share of rejected pages is within ``SAME_Z`` standard
    errors of its parent's counts as part of the parent.  Shares are smoothed
    with that of the same template on all hosts, and this with the share of all
    pages.
    """
    tree = saved(pages.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("label").alias("known"),
                                                    F.coalesce(F.sum("label"), F.lit(0)).alias("bad")), "shapes")
    growing, depth, done = tree.withColumn("template", F.array().cast("array<string>")), 0, []
    while not growing.isEmpty():
        segment = F.get("shape", F.lit(depth))
        depth += 1
        parent = growing.groupBy("host", "template").agg(
            (F.count_distinct(segment) > VARIABLE_SHARE * F.sum("n")).alias("many"), F.sum("n").alias("below"))
        wide = F.col("below") >= LEAST_PAGES
        rest = F.slice("shape", depth, F.greatest(F.size("shape") - depth + 1, F.lit(0)))
        level = saved(growing.join(parent, ["host", "template"]).withColumn("template", F.concat("template", F.when(
            wide & F.col("many") & segment.isNotNull(), F.array(F.lit("*"))).when(
            wide, F.slice("shape", depth, 1)).otherwise(rest))).withColumn(
            "open", wide & (F.size("shape") > depth)).drop("many", "below"), "level")
        done.append(level.where("NOT open").drop("open"))
        growing = level.where("open").drop("open")
    level = saved(reduce(DataFrame.union, done, growing), "templates")

    sums = [F.sum("known").alias("known"), F.sum("bad").alias("bad")]
    every = level.agg(*sums).select((F.coalesce("bad", F.lit(0)) + 1).alias("b"), (F.coalesce("known", F.lit(0)) + 2).alias("k"))
    overall = every.select(F.col("b") / F.col("k")).first()[0]
    smooth = lambda bad, known, prior: (F.coalesce(bad, F.lit(0)) + STRENGTH * prior) / (
        F.coalesce(known, F.lit(0)) + STRENGTH)
    common = level.groupBy("template").agg(*sums).select(
        "template", smooth(F.col("bad"), F.col("known"), F.lit(overall)).alias("common"))
    branch = level.groupBy("host", "template").agg(*sums).withColumn("up", F.slice(
        "template", F.lit(1), F.greatest(F.size("template") - 1, F.lit(0))))
    above = branch.groupBy("host", "up").agg(F.sum("known").alias("up_known"), F.sum("bad").alias("up_bad"))
    joined = branch.join(above, ["host", "up"]).join(common, "template")
    rate = F.try_divide("up_bad", "up_known")
    error = F.sqrt(F.try_divide(rate * (1 - rate), "known"))
    alike = F.abs(F.try_divide("bad", "known") - rate) <= SAME_Z * error
    judged = joined.select("host", "template", F.when(alike, smooth(F.col("up_bad"), F.col("up_known"), F.col("common")))
                           .otherwise(smooth(F.col("bad"), F.col("known"), F.col("common"))).alias("block_share"))
    return level.join(judged, ["host", "template"]).select(
        "host", "shape", F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "block_share")


def judged_pages(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, block_share)`` for each row of ``pages (page_id, url)``.

    The verdict is the rule's, ``allow`` or ``block``.  Pages with a rule are
    the labelled ones from which templates learn to judge the others.
    """
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(rules)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shape = F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    named = parsed.select("*", rule.alias("rule"), verdict.alias("ruled"), shape.alias("shape"))
    label = F.when(F.col("ruled").isNotNull(), (F.col("ruled") == "block").cast("int"))
    templates = small(saved(path_templates(named.select("host", "shape", label.alias("label"))), "judged"))
    return named.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(F.col("block_share") >= 0.5, "block")
                                                      .otherwise("allow")).alias("verdict"), "template", "block_share")
