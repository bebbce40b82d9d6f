"""Verdicts on urls from host rules and from trust and distrust that spread over links between hosts.

Trust starts at hosts whose pages the rules allow and follows links forward (personalised PageRank).
Distrust starts at hosts whose pages the rules block and follows links backward: who links to a
blocked host earns part of its distrust. A host is blocked when its distrust outweighs its trust and is
more than a small part of what its links would bring if every host they lead to were blocked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.sources.sinks import reuse
from signalbook.sources.tables import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:https?:)?//[^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*", 0), CAPITALS, CAPITALS.lower())


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(_after_scheme(url), F.lit("")), r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a parent domain and the path's beginning."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, rest = rule.partition("/")
        found = F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}"), rule).otherwise(found)
    return found


def spread_mass(links: DataFrame, seeds: DataFrame, follow: float = 0.85, rounds: int = 20, settled: float = 1e-4) -> DataFrame:
    """(host, mass): where a walk over ``links(src, dst, n)`` is found that returns to ``seeds(host, mass)``.

    At each step the walk follows a link with chance ``follow``, in proportion to ``n``, and otherwise
    (or where no link leads on) starts anew at a seed. Rounds end when the masses move less than
    ``settled`` in total. Seeds are scaled to one; without seeds the result is empty.
    """
    total = seeds.agg(F.sum("mass")).first()[0]
    if not total:
        return seeds.limit(0)
    seeds = reuse(seeds.select("host", (F.col("mass") / total).alias("mass")))
    out = links.groupBy("src").agg(F.sum("n").alias("all"))
    steps = reuse(links.join(out, "src").select("src", "dst", (F.col("n") / F.col("all")).alias("share")))
    if steps.isEmpty():
        return seeds
    mass = seeds
    for _ in range(rounds):
        moved = mass.join(steps, mass.host == steps.src).groupBy(F.col("dst").alias("host")).agg((follow * F.sum(F.col("mass") * F.col("share"))).alias("mass"))
        restart = 1 - (moved.agg(F.sum("mass")).first()[0] or 0.0)
        following = reuse(moved.unionAll(seeds.select("host", (restart * F.col("mass")).alias("mass"))).groupBy("host").agg(F.sum("mass").alias("mass")))
        change = following.unionAll(mass.select("host", -F.col("mass"))).groupBy("host").agg(F.abs(F.sum("mass")).alias("d")).agg(F.sum("d")).first()[0]
        mass = following
        if change < settled:
            break
    return mass


def received(links: DataFrame, mass: DataFrame) -> DataFrame:
    """(host, mass): what one step over ``links(src, dst, n)`` brings to each host from ``mass(host, mass)``."""
    out = links.groupBy("src").agg(F.sum("n").alias("all"))
    moved = links.join(out, "src").join(mass.withColumnRenamed("host", "src"), "src")
    return moved.groupBy(F.col("dst").alias("host")).agg(F.sum(F.col("mass") * F.col("n") / F.col("all")).alias("mass"))


def url_verdicts(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 tolerance: float = 2.0, benefit: float = 0.1) -> DataFrame:
    """(page_id, host, path, rule, verdict, trust, distrust) for every row of ``pages``.

    ``rules`` maps ``host/path`` prefixes to ``allow`` or ``block``; the longest fitting one decides.
    Other urls follow their host: ``block`` if its distrust exceeds ``tolerance`` times its trust. A host
    without blocked pages of its own is trusted at least with the share ``benefit`` of the distrust that
    would reach it if all hosts were blocked, so one bad link among many good ones does no harm. The
    links are the absolute ``href`` targets in the pages' html. Hosts that no evidence reaches, empty
    hosts included, are allowed. Null urls and urls without ``://`` have an empty host and path.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_col).alias("html"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    target = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    full = F.when(F.col("target").startswith("//"), F.concat(F.lit("http:"), "target")).otherwise(F.col("target"))
    links = reuse(judged.select(F.col("host").alias("src"), target.alias("target")).select("src", url_host(full).alias("dst"))
                  .where("src <> dst and src <> '' and dst <> ''").groupBy("src", "dst").agg(F.count("*").alias("n")))
    seeds = reuse(judged.where("rule is not null").groupBy("host").agg(
        F.count_if(allowed).alias("good"), F.count_if(~allowed).alias("bad")))
    pages_ruled = seeds.agg(F.sum("good"), F.sum("bad")).first()
    trust = spread_mass(links, seeds.where("good > 0").select("host", F.col("good").alias("mass")))
    backward = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    distrust = spread_mass(backward, seeds.where("bad > 0").select("host", F.col("bad").alias("mass")))
    # Every linked host starts with its ruled pages, or with one page if no rule fits any.
    everyone = reuse(links.select(F.explode(F.array("src", "dst")).alias("host")).distinct().join(seeds, "host", "left").select(
        "host", F.coalesce(F.col("good") + F.col("bad"), F.lit(1)).alias("mass")))
    n_started = everyone.agg(F.sum("mass")).first()[0] or 0
    floors = received(backward, spread_mass(backward, everyone)).join(seeds.where("bad > 0"), "host", "left_anti").select(
        "host", (benefit * n_started * F.col("mass")).alias("floor"))
    good, bad = (float(n or 0) for n in pages_ruled)
    hosts = trust.select("host", (good * F.col("mass")).alias("trust"), F.lit(0.0).alias("distrust")).unionAll(
        distrust.select("host", F.lit(0.0), bad * F.col("mass"))).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    trust_of, distrust_of = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(distrust_of > tolerance * F.greatest(trust_of, F.coalesce("floor", F.lit(0.0))), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_host).when(allowed, "allow").otherwise("block")
    return judged.drop("html").join(hosts.join(floors, "host", "left"), "host", "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), trust_of.alias("trust"), distrust_of.alias("distrust"))


RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page under the standing rules."""
    return url_verdicts(read_table(spark, data_dir, "pages"), RULES)
