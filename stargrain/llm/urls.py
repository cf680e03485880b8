"""URL filters: listed rules, and path templates learnt per host.

The paths of a host form a tree. Variable segments (numbers, and names that few of the host's
pages have at that depth) become wildcards, which leaves a bounded number of templates a host.
From the leaves up, siblings whose shares of bad pages don't differ significantly are merged to one
branch, and a branch is rejected when its share of bad pages, smoothed towards its host's and that
towards the share of all hosts, is high.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargrain.llm.text import ascii_lower

RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
# Segments after so many are one wildcard together.
DEPTH = 6
# Parts that the pages of a host are dealt into for a join.
SPLITS = 32


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty without ``://``."""
    after = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(text, after, 1)), F.regexp_extract(text, after, 2)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), or NULL. A rule is a host with a
    path; it fits the host and its subdomains where the path starts with the rule's."""
    found = F.lit(None)
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        value = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def _joined(pages: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of ``pages`` with the few rows that ``facts`` has for each host. These are
    repeated for each part of the host's pages, so that no host is one task's work."""
    repeated = facts.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))
    part = F.pmod(F.xxhash64("id", "path"), F.lit(SPLITS)).cast("int")
    return pages.withColumn("part", part).join(repeated, [*keys, "part"], "left").drop("part")


def _templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``pages`` (host, path, ...) with the path's template."""
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    shaped = F.transform(
        F.slice(segments, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s)
    )
    longer = F.when(F.size(segments) > DEPTH, F.array(F.lit("**"))).otherwise(F.array())
    pages = pages.withColumn("segments", F.concat(shaped, longer))
    nodes = pages.select("host", F.posexplode("segments").alias("depth", "segment"))
    at_depth = nodes.groupBy("host", "depth").agg(F.count("*").alias("pages"))
    frequent = (
        nodes.where("segment not in ('*', '**')")
        .groupBy("host", "depth", "segment")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(at_depth, ["host", "depth"])
        .where(F.col("n") >= min_share * F.col("pages"))
    )
    # At most DEPTH / min_share names a host.
    names = frequent.groupBy("host").agg(
        F.collect_list(F.concat_ws("/", "depth", "segment")).alias("names")
    )
    general = F.transform(
        "segments",
        lambda s, i: F.when(
            (s == "**") | F.array_contains("names", F.concat_ws("/", i, s)), s
        ).otherwise("*"),
    )
    return (
        _joined(pages, names, ["host"])
        .withColumn("names", F.coalesce("names", F.array().cast("array<string>")))
        .withColumn("template", F.array_join(general, "/"))
        .drop("names", "segments")
    )


# Templates of a branch, its known pages and the bad ones among them.
Branch = tuple[list[str], float, float]


def _similar(siblings: list[Branch], z: float) -> list[Branch]:
    """Merges siblings, in the order of their share of bad pages, where one doesn't differ significantly
    from all those that are merged before it together."""
    merged: list[Branch] = []
    for names, n, bad in sorted(siblings, key=lambda s: (s[2] / s[1], s[0])):
        others, n0, bad0 = merged[-1] if merged else ([], n, bad)
        pooled = (bad0 + bad) / (n0 + n)
        if merged and bad / n - bad0 / n0 <= z * (pooled * (1 - pooled) * (1 / n0 + 1 / n)) ** 0.5:
            merged[-1] = (others + names, n0 + n, bad0 + bad)
        else:
            merged.append((names, n, bad))
    return merged


def merge_branches(templates: Sequence[tuple[str, float, float]], z: float) -> list[Branch]:
    """Branches of one host from its templates with their known and bad pages. A node whose
    children all merge is compared with its own siblings in turn; a node that stays split isn't,
    so that its average doesn't hide what differs below it."""
    # Each path ends in None, so that a page and the pages below it are siblings.
    nodes = {(*name.split("/"), None): ([name], n, bad) for name, n, bad in templates}
    split, branches = set(), []
    for depth in range(max(map(len, nodes), default=0), 0, -1):
        families = defaultdict(list)
        for path in [p for p in nodes if len(p) == depth]:
            families[path[:-1]].append(nodes.pop(path))
        for parent, siblings in families.items():
            merged = _similar(siblings, z)
            if len(merged) == 1 and parent not in split:
                nodes[parent] = merged[0]
            else:
                branches += merged
                split.update(parent[:i] for i in range(len(parent) + 1))
    return branches + list(nodes.values())


def _rejected(
    labelled: DataFrame, most_bad: float, prior_pages: float, z: float
) -> DataFrame:
    """(host, template) of rejected branches, from rows (host, template, bad)."""
    counts = labelled.groupBy("host", "template").agg(
        F.count("*").cast("double").alias("n"), F.sum("bad").alias("bad")
    )
    hosts = counts.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("bad").alias("host_bad"))
    overall = hosts.agg((F.sum("host_bad") / F.sum("host_n")).alias("overall"))

    def merged(table: pa.Table) -> pa.Table:
        columns = (table.column(c).to_pylist() for c in ("template", "n", "bad"))
        found = merge_branches(list(zip(*columns)), z)
        rows = [(name, n, bad) for names, n, bad in found for name in names]
        names, n, bad = zip(*rows)
        host = [table.column("host")[0].as_py()] * len(rows)
        return pa.table({"host": host, "template": names, "n": n, "bad": bad})

    branches = counts.groupBy("host").applyInArrow(
        merged, "host string, template string, n double, bad double"
    )
    host_share = (F.col("host_bad") + prior_pages * F.col("overall")) / (
        F.col("host_n") + prior_pages
    )
    share = (F.col("bad") + prior_pages * F.col("host_share")) / (F.col("n") + prior_pages)
    return (
        branches.join(hosts.withColumn("overall", overall.scalar()), "host")
        .withColumn("host_share", host_share)
        .withColumn("share", share)
        .where(F.col("share") > most_bad)
        .select("host", "template", "share")
    )


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Sequence[tuple[str, str]] = RULES,
    most_bad: float = 0.5,
    prior_pages: float = 10.0,
    min_pages: int = 20,
    min_share: float = 0.01,
    z: float = 1.96,
) -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule, verdict (allow or block) and
    template.

    The longest fitting rule decides; elsewhere the page's template does. ``labels`` has the
    columns url and bad (1 or 0) for the pages that are known; rows with a NULL are ignored. Without
    labels, only rules block. A NULL url or one without ``://`` has an empty host and path.
    """
    host, path = host_and_path(F.col(url_col))
    read = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    host, path = host_and_path(F.col("url"))
    known = labels.where("url is not null and bad is not null").select(
        F.lit(None).cast(read.schema["id"].dataType).alias("id"),
        host.alias("host"), path.alias("path"), F.col("bad").cast("double").alias("bad"),
    )
    # Known pages pass through the same tree, marked by their label.
    both = _templates(
        read.withColumn("bad", F.lit(None).cast("double")).unionByName(known), min_pages, min_share
    )
    rejected = _rejected(both.where("bad is not null"), most_bad, prior_pages, z)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (
        _joined(both.where("bad is null"), rejected, ["host", "template"])
        .withColumn("rule", rule)
        .select(
            F.col("id").alias(id_col), "host", "path", F.col("rule.rule").alias("rule"),
            F.coalesce(
                F.col("rule.verdict"),
                F.when(F.col("share").isNotNull(), "block").otherwise("allow"),
            ).alias("verdict"),
            "template",
        )
    )
