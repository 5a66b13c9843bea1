"""URL filter: written rules first, then a tree of path templates that learns from labelled URLs.

Per host, the segments of a path that hardly ever repeat (numbers, titles)
become wildcards, which leaves few templates: ``/user/*/photos``.  Templates
form a tree.  Siblings whose labels don't differ measurably are merged, and a
template is rejected if too large a share of its labelled URLs is bad,
smoothed by the shares of the branches above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drydock.llm.tables import settle

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPREAD = 16


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.position(F.lit("://"), url)
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` that fits, or null.

    A rule is a host and the beginning of a path, written as one (``example.org/en/``).
    It fits its host and all subdomains.  The rules are a short, hand-written list.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), -r.index("/"))):
        name, slash, start = rule.partition("/")
        same = (host == name) | host.endswith("." + name)
        fits.append(F.when(same & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _segments(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda s: s != "")


def _join_by_host(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of URLs to few facts about their host.

    Each fact is repeated ``SPREAD`` times, so one host's URLs go to as many tasks.
    """
    copies = facts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("path"), F.lit(SPREAD)).cast("int"))
    return dealt.join(copies, [*keys, "_part"], "left").drop("_part")


def with_templates(urls: DataFrame, min_rows: int = 20, min_share: float = 0.02) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) plus ``template``, the path's segments with wildcards.

    A segment stays as it is if at least ``min_rows`` URLs and a share of
    ``min_share`` of its host's URLs have it at that position.  So a host has
    at most 1 / ``min_share`` fixed segments for each position.
    """
    rows = urls.groupBy("host").agg(F.count("*").alias("rows"))
    found = urls.select("host", F.posexplode(_segments(F.col("path"))).alias("at", "segment"))
    common = found.groupBy("host", F.xxhash64("at", "segment").alias("mark")).agg(F.count("*").alias("n"))
    fixed = (
        common.filter(F.col("n") >= min_rows).join(rows, "host").filter(F.col("n") >= F.col("rows") * min_share)
        .groupBy("host").agg(F.collect_set("mark").alias("fixed"))
    )

    def generalise(segment: Column, at: Column) -> Column:
        return F.when(F.array_contains("fixed", F.xxhash64(at, segment)), segment).otherwise("*")

    return _join_by_host(urls, fixed, ["host"]).withColumn("template", F.transform(_segments(F.col("path")), generalise)).drop("fixed")


def _branch(host: Column, template: Column) -> Column:
    """The name of a template's place in the tree: a hash of the way to it from its host."""
    return F.aggregate(template, F.xxhash64(host), lambda above, segment: F.xxhash64(above, segment))


def template_badness(templates: DataFrame, weight: float = 10.0, distance: float = 1.96) -> DataFrame:
    """(host, leaf, badness): the smoothed share of bad URLs among the labelled ones of each template.

    Takes ``host``, ``leaf`` (see ``_branch``), ``template`` and the numbers of
    its labelled URLs, ``good`` and ``bad``.  A branch is a host and the first
    segments of a template.  Siblings are ordered by their share of bad URLs;
    neighbours whose shares are less than ``distance`` standard errors apart are
    merged.  From the root down, the share of each branch is averaged with the
    one above it, which counts as much as ``weight`` URLs.  A branch without
    labels takes the share above it, the root that of all URLs.
    """
    way = F.aggregate("template", F.array(F.xxhash64("host")), lambda a, s: F.array_append(a, F.xxhash64(F.element_at(a, -1), s)))
    above = F.concat(F.array(F.lit(0).cast("long")), F.slice("way", 1, F.size("way") - 1))
    branches = templates.withColumn("way", way).select(
        "host", "leaf", "good", "bad", F.posexplode(F.arrays_zip(above.alias("above"), F.col("way").alias("branch"))).alias("depth", "b")
    ).select("host", "leaf", "good", "bad", "depth", "b.above", "b.branch")
    counts = branches.groupBy("host", "depth", "above", "branch").agg(F.sum("bad").alias("bad"), F.sum(F.col("good") + F.col("bad")).alias("n"))
    known = counts.filter("n > 0").withColumn("share", F.col("bad") / F.col("n"))
    siblings = Window.partitionBy("host", "depth", "above").orderBy("share", "branch")
    before, rows_before = F.lag("share").over(siblings), F.lag("n").over(siblings)
    pooled = (F.col("bad") + before * rows_before) / (F.col("n") + rows_before)
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / rows_before))
    apart = F.when(F.col("share") - before > distance * error, 1).otherwise(0)
    groups = known.withColumn("apart", apart).withColumn("group", F.sum("apart").over(siblings))
    merged = Window.partitionBy("host", "depth", "above", "group")
    shares = groups.select("host", "branch", F.struct(F.sum("bad").over(merged).alias("bad"), F.sum("n").over(merged).alias("n")).alias("seen"))
    steps = branches.select("host", "leaf", "depth", "branch").join(shares, ["host", "branch"], "left")
    steps = steps.groupBy("host", "leaf").agg(F.array_sort(F.collect_list(F.struct("depth", "seen"))).alias("steps"))
    total = templates.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum(F.col("good") + F.col("bad"))), F.lit(0.0)).alias("all"))

    def average(share: Column, step: Column) -> Column:
        seen = step["seen"]
        return F.when(seen.isNull(), share).otherwise((seen["bad"] + weight * share) / (seen["n"] + weight))

    return steps.crossJoin(F.broadcast(total)).select("host", "leaf", F.aggregate("steps", F.col("all"), average).alias("badness"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", reject_above: float = 0.7) -> DataFrame:
    """The verdict on every URL: that of the longest rule that fits, else that of its path template.

    ``rules`` maps rules (see ``matching_rule``) to 'allow' or 'block'.  The
    URLs that they decide are the labels from which templates learn.  A URL
    without a rule is blocked if its template's ``badness`` exceeds
    ``reject_above``.

    Returns ``key``, host, path, rule, verdict, template and badness, one row
    for each row of ``pages``, repeated ones included; other columns don't
    come along.  A null URL or one without ``://`` has an empty host and path
    and the template ``/``.  Without labels everything is allowed.
    """
    host, path = host_and_path(F.col(url))
    urls = pages.select(F.col(key).alias("key"), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    ruling = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules.items()])
    judged = settle(with_templates(urls.withColumn("ruling", ruling)).withColumn("leaf", _branch(F.col("host"), F.col("template"))))
    templates = judged.groupBy("host", "leaf").agg(
        F.any_value("template").alias("template"), F.count_if(F.col("ruling") == "allow").alias("good"),
        F.count_if(F.col("ruling") == "block").alias("bad"),
    )
    scored = _join_by_host(judged, template_badness(templates), ["host", "leaf"])
    learned = F.when(F.col("badness") > reject_above, "block").otherwise("allow")
    return scored.select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("ruling", learned).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "badness",
    )
