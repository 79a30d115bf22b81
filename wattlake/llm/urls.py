"""Judge urls by hand-kept rules and by path templates learned per host.

The paths of a host form a tree of segments.  Segments that vary from url to
url become wildcards, and so do sibling branches whose urls end as often and
are blocked as often as their siblings'.  What remains are the host's path
templates.  Urls that a rule fits serve as labelled examples; a template is
rejected if its examples are almost all blocked, smoothed by the share of the
whole host that is, so a few examples don't decide alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlake.sources.tables import fresh_output_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a url; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.regexp_extract(url, _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule is a host and the start of a path, as in ``example.net/en/``, and
    fits the host with all its subdomains.
    """
    rule = verdict = F.lit(None).cast("string")
    for name in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, _, rule_path = name.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        rule, verdict = F.when(fits, name).otherwise(rule), F.when(fits, rules[name]).otherwise(verdict)
    return rule, verdict


def _similar(own: str, all_: str, size: str, total: str, tolerance: float) -> Column:
    """Whether a branch's share is within ``tolerance`` of its siblings', widened by what so few urls leave open."""
    n, rest = F.col(size), F.greatest(F.col(total) - F.col(size), F.lit(1))
    a, b = F.col(own) / n, (F.col(all_) - F.col(own)) / rest
    pooled = F.col(all_) / F.col(total)
    return (F.col(total) > n) & (F.abs(a - b) <= tolerance + F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / rest)))


def path_templates(shapes: DataFrame, least_children: int = 20, tolerance: float = 0.1, levels: int = 8) -> DataFrame:
    """Generalise the path shapes of every host to templates.

    ``shapes`` has one row per ``host`` and ``shape`` (segments joined by
    ``/``) with ``n`` urls, of which ``blocked`` are known to be unwanted.  The
    tree is merged from the top down, so branches that became one wildcard
    share the counts of everything below.  A node's children become wildcards
    if there are ``least_children`` or more with two urls each on average or
    fewer, or one by one where a child is similar to its siblings.  The tree
    has ``levels`` levels; the last holds the rest of a longer path as one
    segment.  Returns ``host``, ``shape`` and ``template``.

    Each level is written to the shared folder before the next is counted.
    """
    spark, folder = shapes.sparkSession, fresh_output_dir(shapes.sparkSession, "path_templates")
    rows = shapes.select("host", "shape", "n", "blocked", F.split("shape", "/", levels).alias("segments"), F.lit("").alias("template"))
    for level in range(levels):
        rows = rows.withColumn("segment", F.get("segments", F.lit(level)))
        ends = F.when(F.size("segments") == level + 1, F.col("n")).otherwise(0)
        branches = rows.filter("segment is not null").groupBy("host", "template", "segment").agg(
            F.sum("n").alias("n"), F.sum("blocked").alias("blocked"), F.sum(ends).alias("ending")
        )
        nodes = branches.groupBy("host", "template").agg(
            F.count("*").alias("children"), F.sum("n").alias("all_n"), F.sum("blocked").alias("all_blocked"), F.sum("ending").alias("all_ending")
        )
        varied = (F.col("children") >= least_children) & (F.col("all_n") <= 2 * F.col("children"))
        alike = _similar("blocked", "all_blocked", "n", "all_n", tolerance) & _similar("ending", "all_ending", "n", "all_n", tolerance)
        merged = branches.join(nodes, ["host", "template"]).filter(varied | alike).select("host", "template", "segment", F.lit("*").alias("wildcard"))
        token = F.coalesce("wildcard", "segment")
        longer = F.when(token.isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/" if level else ""), token))
        named = rows.join(merged, ["host", "template", "segment"], "left").select("host", "shape", "n", "blocked", "segments", longer.alias("template"))
        named.write.parquet(f"{folder}/{level}")
        rows = spark.read.parquet(f"{folder}/{level}")
        if rows.filter(F.size("segments") > level + 1).isEmpty():
            break
    return rows.select("host", "shape", "template")


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url", purity: float = 0.8, weight: float = 5.0) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every row.

    ``verdict`` is ``allow`` or ``block``: the longest fitting rule's, or else
    ``block`` where the url's template has a smoothed share of blocked examples
    of at least ``purity``.  The host's own share counts as ``weight`` examples.
    A null or malformed url has an empty host and path and is judged with all
    others of that kind.  Input columns with the names of added ones are replaced.
    """
    host, path = host_and_path(F.col(url_col))
    added = ("host", "path", "rule", "verdict", "template", "purity", "shape")
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in added]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"))
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    # Runs of digits vary in any tree, so they are generalised at once.
    segments = F.filter(F.split("path", "/"), lambda x: x != "")
    shape = F.regexp_replace(F.array_join(segments, "/"), "[0-9]+", "#")
    judged = parts.select("*", rule.alias("rule"), ruled.alias("_ruled"), shape.alias("shape"))
    blocked, labelled = F.count_if(F.col("_ruled") == "block"), F.count("_ruled")
    shapes = judged.groupBy("host", "shape").agg(F.count("*").alias("n"), labelled.alias("labelled"), blocked.alias("blocked"))
    hosts = shapes.groupBy("host").agg((F.sum("blocked") / F.sum("n")).alias("share"))
    counted = shapes.join(path_templates(shapes), ["host", "shape"])
    templates = counted.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("labelled").alias("labelled")).join(hosts, "host")
    smoothed = (F.col("blocked") + weight * F.col("share")) / (F.col("labelled") + weight)
    known = counted.select("host", "shape", "template").join(templates.select("host", "template", smoothed.alias("purity")), ["host", "template"])
    found = F.coalesce("_ruled", F.when(F.col("purity") >= purity, "block").otherwise("allow"))
    return judged.join(known, ["host", "shape"]).select(*kept, "host", "path", "rule", found.alias("verdict"), "template", "purity")
