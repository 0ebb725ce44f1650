"""Allow or block web pages by rules on host and path, and by the company a host keeps.

A rule covers a host with all its subdomains, below a path; the longest rule that fits decides.  Pages that no rule
covers follow their host's standing in the link graph.  Trust starts at the hosts whose pages the rules allow and flows
along links (personalised PageRank); distrust starts where the rules block and flows against them, to those who link
there.  Both are measured per page, so large and small hosts compare, and a host is blocked when its distrust is high
and clearly exceeds its trust.

Blocked hosts often have no pages in the collection, only links to them.  They are hosts of the graph as well, and start
with the verdict of the rule that covers them as a whole.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadprofile.llm.leakage import ascii_lower
from loadprofile.session import reliable_checkpoint

# (verdict, host, path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))
DAMPING = 0.5  # share of a host's standing that comes over links
TOLERANCE = 0.005
MIN_DISTRUST, MIN_RATIO = 0.25, 2.0
LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: str) -> tuple[Column, Column]:
    """What follows the first ``://``, cut before the path, and the path without query and fragment; else both empty."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def _deciding(host: Column, path: Column, rules, of) -> Column:
    by_length = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = lambda r: ((host == r[1]) | host.endswith("." + r[1])) & path.startswith(r[2])
    return reduce(lambda rest, r: F.when(fits(r), F.lit(of(r))).otherwise(rest), reversed(by_length), F.lit(None).cast("string"))


def host_standing(pages: DataFrame, rules=RULES) -> DataFrame:
    """(host, allow, block): trust and distrust per page of every host, 1 being the mean of a fully seeded graph.

    ``pages`` has ``host``, ``ruled`` (the rules' verdict or NULL) and ``targets`` (hosts that the page links to).  A host
    that links nowhere, or that nobody links to, keeps what it would have passed on.

    Of a host without pages only the links to it are known.  Each page that links to such hosts counts there with the
    share of its links, and gets distrust back by that share, however many others link there.
    """
    found = reliable_checkpoint(pages.groupBy("host").agg(
        F.count("*").cast("double").alias("pages"), *[F.count_if(F.col("ruled") == k).cast("double").alias(k) for k in ("allow", "block")]))
    links = pages.select("host", F.explode("targets").alias("to"), F.try_divide(F.lit(1.0), F.size("targets")).alias("part"))
    links = links.groupBy("host", "to").agg(F.count("*").cast("double").alias("n"), F.sum("part").alias("part"))
    links = reliable_checkpoint(links.join(found.select(F.col("host").alias("to"), F.lit(True).alias("has_pages")), "to", "left"))
    whole = _deciding(F.col("host"), F.lit("/"), rules, lambda r: r[0])
    # Where these hosts link is unknown, so nothing comes back to them: their seed alone makes up their score.
    seed = lambda k: F.when(whole == k, F.col("pages") / (1 - DAMPING)).otherwise(0.0).alias(k)
    others = links.where("has_pages is null").groupBy(F.col("to").alias("host")).agg(F.sum("part").alias("pages"))
    counts = reliable_checkpoint(found.union(others.select("host", "pages", seed("allow"), seed("block"))))
    flows = links.select(F.lit("allow").alias("kind"), "host", "to", "n").union(
        links.select(F.lit("block"), "to", "host", F.when(F.col("has_pages"), F.col("n")).otherwise(F.col("part"))))
    out = flows.groupBy("kind", "host").agg(F.sum("n").alias("total"))
    seeds = reliable_checkpoint(counts.select("host", F.explode(F.create_map(F.lit("allow"), "allow", F.lit("block"), "block")).alias("kind", "seed")))
    stuck = seeds.join(out, ["kind", "host"], "left_anti").select("kind", "host", F.col("host").alias("to"), F.lit(1.0).alias("share"))
    flows = reliable_checkpoint(flows.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("n") / F.col("total")).alias("share")).union(stuck))
    scores = seeds.withColumn("score", F.col("seed").cast("double"))
    # Each step leaves DAMPING of the remaining error.
    for _ in range(math.ceil(math.log(TOLERANCE) / math.log(DAMPING))):
        given = flows.join(scores, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(F.sum(F.col("share") * F.col("score")).alias("given"))
        scores = reliable_checkpoint(seeds.join(given, ["kind", "host"], "left").select(
            "kind", "host", "seed", ((1 - DAMPING) * F.col("seed") + DAMPING * F.coalesce("given", F.lit(0.0))).alias("score")))
    per_kind = lambda k: F.sum(F.when(F.col("kind") == k, F.col("score")))
    return scores.groupBy("host").agg(per_kind("allow").alias("t"), per_kind("block").alias("d")).join(counts, "host").select(
        "host", (F.col("t") / F.col("pages")).alias("allow"), (F.col("d") / F.col("pages")).alias("block"))


def judged(pages: DataFrame, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page; ``pages`` has ``page_id``, ``url`` and ``html``.

    A NULL url, or one without ``://``, has an empty host and path; no rule fits it, and such pages share one standing.
    """
    host, path = host_and_path("url")
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), F.transform(
        F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), 1), ascii_lower).alias("targets"))
    ruled = placed.withColumn("ruled", _deciding(F.col("host"), F.col("path"), rules, lambda r: r[0]))
    standing = host_standing(ruled.select("host", "ruled", "targets"), rules)
    bad = standing.where((F.col("block") >= MIN_DISTRUST) & (F.col("block") > MIN_RATIO * F.col("allow"))).select("host", F.lit("block").alias("by_links"))
    return ruled.drop("targets").join(bad, "host", "left").select(
        "page_id", "host", "path", _deciding(F.col("host"), F.col("path"), rules, lambda r: r[1] + r[2]).alias("rule"),
        F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict"))


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """Per page: its host and path, the rule that decides, and whether to use the page."""
    return judged(spark.read.parquet(f"{root}/pages.parquet"))
