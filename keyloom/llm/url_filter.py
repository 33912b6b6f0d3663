"""URL filtering by rules and by trust that spreads over links between hosts.

Rules allow or block a host, its subdomains and a path below them. Where no rule
fits, the host's standing decides. Hosts that the rules mostly allow are trusted
seeds, hosts that they mostly block are distrusted seeds. Trust flows along links
(personalized PageRank: a trusted host vouches for those it links to), distrust
against them (who links to a bad host is suspect). A host is blocked if its
distrust exceeds both its trust and a threshold.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyloom.session import materialize
from keyloom.sources.tables import read_table

DAMPING = 0.85
TOLERANCE = 1e-4
SEED_SHARE = 0.5
BLOCK_RATIO = 1.0
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/"'?#\s>]+)"""


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "com", "/"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
]


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(``rule``, ``verdict``) of the longest rule that fits, or null. Rules are configuration, so they form one expression."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host)))
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    return F.coalesce(F.lit(None), *[
        F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in longest_first])


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and the number of linking pages (``weight``), for links that leave a host."""
    targets = F.array_distinct(F.regexp_extract_all(F.lower("html"), F.lit(LINK), F.lit(1)))
    return (pages.select(split_url(F.col("url"))[0].alias("source"), F.explode(targets).alias("target"))
            .filter("source != '' AND source != target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("weight")))


def most_rounds(damping: float, tolerance: float) -> int:
    """After how many rounds scores surely move by less than ``tolerance``: by 2 at most at first, then by ``damping`` of that each round."""
    return math.ceil(math.log(tolerance / 2) / math.log(damping)) + 1


def spread(links: DataFrame, seeds: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalized PageRank: ``host`` and ``score``, starting from and returning to the ``seeds``.

    All scores add up to one. What reaches a host without links returns to the seeds.
    Rounds end when scores move by less than ``tolerance`` in total. Without seeds there
    are no scores.
    """
    total = seeds.count()
    if not total:
        return seeds.select("host", F.lit(0.0).alias("score"))
    home = materialize(seeds.select("host", F.lit(1.0 / total).alias("home")), "seeds")
    out = links.groupBy("source").agg(F.sum("weight").alias("out"))
    links = materialize(links.join(out, "source").select("source", "target", (F.col("weight") / F.col("out")).alias("share")), "links")
    scores = home.select("host", F.col("home").alias("score"))
    for _ in range(most_rounds(damping, tolerance)):
        flow = (links.join(scores, links["source"] == scores["host"])
                .groupBy("target").agg(F.sum(F.col("score") * F.col("share") * damping).alias("flow"))
                .withColumnRenamed("target", "host"))
        flow = materialize(flow, "flow")
        kept = flow.agg(F.coalesce(F.sum("flow"), F.lit(0.0))).first()[0]
        new = flow.join(home, "host", "full").select(
            "host", (F.coalesce("flow", F.lit(0.0)) + F.coalesce("home", F.lit(0.0)) * (1 - kept)).alias("new"))
        moved = materialize(new.join(scores, "host", "full").select(
            "host", F.coalesce("new", F.lit(0.0)).alias("score"), F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("score", F.lit(0.0))).alias("change")), "scores")
        scores = moved.select("host", "score")
        if moved.agg(F.sum("change")).first()[0] < tolerance:
            break
    return scores


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, ratio: float = BLOCK_RATIO) -> DataFrame:
    """Allow or block every page by its URL: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``pages`` has ``page_id``, ``url`` and ``html`` (for links; null: none). ``rule`` is
    null where the host's standing decided. A host with no distrust is allowed, and so
    is a page without a host. ``ratio`` is how many times the average seed share of
    all hosts the distrust must reach. Repeated rows are judged alike; other columns
    are ignored.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce(F.col("fit.verdict") == verdict, F.lit(False)).cast("double"))
    hosts = materialize(judged.filter("host != ''").groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")), "hosts")
    links = materialize(host_links(pages), "links")
    floor = ratio / max(1, hosts.count())
    # What later rounds could still move stays below a tenth of the threshold.
    tolerance = min(TOLERANCE, 0.1 * floor * (1 - DAMPING) / DAMPING) if floor > 0 else TOLERANCE
    trust = spread(links, hosts.filter(F.col("allowed") > SEED_SHARE).select("host"), tolerance=tolerance)
    backwards = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = spread(backwards, hosts.filter(F.col("blocked") > SEED_SHARE).select("host"), tolerance=tolerance)
    bad = (distrust.withColumnRenamed("score", "distrust").join(trust.withColumnRenamed("score", "trust"), "host", "left")
           .filter((F.col("distrust") > F.coalesce("trust", F.lit(0.0))) & (F.col("distrust") >= floor)).select("host", F.lit("block").alias("standing")))
    return judged.join(bad, "host", "left").select(
        "page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", "standing", F.lit("allow")).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the ``pages`` table, one row per page."""
    return judge_urls(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
