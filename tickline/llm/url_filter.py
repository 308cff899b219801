"""Allow or block URLs by rules, and by a tree of path templates where no rule fits.

The paths of each host form a tree.  Segments that vary from page to page
(ids, dates, slugs) become wildcards, so that thousands of paths share one
template.  The URLs that a rule decides serve as labelled examples for every
branch above them.  A branch that blocks about as often as the branch above it
is merged with that branch; any other is smoothed by it, and the host by what
the same template does on other hosts.  So a template without examples follows
its nearest relatives.  Everything is DataFrame operations; the tree is built
from counts, not from URLs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import materialize

#: Verdict for each host and path prefix; a host stands for its subdomains too.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
FEW_PAGES = 20
PRIOR_PAGES = 10.0
DIFFERENT = 2.0
BLOCK_PURITY = 0.5

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """Host in small letters, and path; both empty without ``://``."""
    text = F.coalesce(F.col(url), F.lit(""))
    return F.translate(F.regexp_extract(text, _URL, 1), _CAPITALS, _SMALL), F.regexp_extract(text, _URL, 2)


def longest_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits columns host and path, else null."""
    def fits(rule: str) -> Column:
        host, slash, rest = rule.partition("/")
        return F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + rest)

    longest = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest), F.lit(None).cast("string"))


def path_templates(branches: DataFrame) -> DataFrame:
    """Replace the segments that vary within a host by ``*``.

    ``branches`` has host, shape (a path whose segments with digits are
    already ``*``) and pages.  Segments at one depth of a host are names, and
    stay, if there are few different ones for so many pages: fewer than the
    square root of the pages.  Among more, only those stay that have as many
    pages themselves.  Where a host has too few pages to tell, names that many
    hosts use at that depth stay too.  Returns host, shape and template.
    """
    segments = branches.select("host", "shape", "pages", F.posexplode(F.split("shape", "/")).alias("depth", "segment"))
    values = materialize(segments.where("segment not in ('', '*')").groupBy("host", "depth", "segment").agg(F.sum("pages").alias("pages")))
    places = values.groupBy("host", "depth").agg(F.sum("pages").alias("all_pages"), F.count(F.lit(1)).alias("different"))
    n_hosts = branches.agg(F.count_distinct("host")).first()[0]
    shared = values.groupBy("depth", "segment").agg(F.count(F.lit(1)).alias("hosts")).where((F.col("hosts") > 1) & (F.col("hosts") * F.col("hosts") >= n_hosts))
    few = F.col("different") * F.col("different") < F.col("all_pages")
    common = (F.col("pages") > 1) & (F.col("pages") * F.col("pages") >= F.col("all_pages"))
    known = (F.col("all_pages") < FEW_PAGES) & F.col("hosts").isNotNull()
    names = values.join(places, ["host", "depth"]).join(shared, ["depth", "segment"], "left").where(few | common | known).select("host", "depth", "segment", F.lit(True).alias("name"))
    kept = F.when(F.col("name") | (F.col("segment") == ""), F.col("segment")).otherwise("*")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("depth", kept.alias("segment")))), lambda x: x["segment"])
    grouped = segments.join(names, ["host", "depth", "segment"], "left").groupBy("host", "shape").agg(parts.alias("parts"))
    return grouped.select("host", "shape", F.array_join("parts", "/").alias("template"))


def _smoothed(blocked: Column, known: Column, prior: Column) -> Column:
    return (blocked + PRIOR_PAGES * prior) / (known + PRIOR_PAGES)


def _down_the_tree(nodes: Column, prior: Column) -> Column:
    """Purity at the end of a path through a host's tree; ``nodes`` has known and blocked of each branch with examples, from the host on.

    Each branch is smoothed by the one above it, and the host by ``prior``.  A
    branch that blocks about as often as the one above is merged with it.
    """
    def enter(above: Column, node: Column) -> Column:
        rate = node["blocked"] / node["known"]
        spread = F.sqrt(F.greatest(above["rate"] * (1 - above["rate"]), F.lit(0.01)) / node["known"])
        own = F.struct(_smoothed(node["blocked"], node["known"], above["purity"]).alias("purity"), rate.alias("rate"))
        return F.when(F.abs(rate - above["rate"]) <= DIFFERENT * spread, above).otherwise(own)

    return F.aggregate(nodes, F.struct(prior.alias("purity"), F.lit(None).cast("double").alias("rate")), enter)["purity"]


def template_purity(branches: DataFrame) -> DataFrame:
    """How likely each template is to be blocked: host, shape, template, purity.

    ``branches`` has host, shape, pages, known (pages that a rule decides) and
    blocked (those that it blocks).  Examples count for every branch above
    them, so a template without any is judged by its nearest relatives on the
    host, and by other hosts only as far as those are few.
    """
    placed = materialize(branches.join(path_templates(branches), ["host", "shape"]))
    totals = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    known, blocked = branches.agg(*totals).first()
    overall = F.lit(((blocked or 0) + 1) / ((known or 0) + 2))
    pooled = placed.groupBy("template").agg(*totals).select("template", _smoothed(F.col("blocked"), F.col("known"), overall).alias("prior"))
    parts = F.split("template", "/")
    line = F.posexplode(F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.xxhash64(F.slice(parts, 1, n)))).alias("depth", "node")
    templates = placed.groupBy("host", "template").agg(*totals)
    nodes = templates.where("known > 0").select("host", "known", "blocked", line).groupBy("host", "node").agg(*totals)
    above = templates.select("host", "template", line).join(nodes, ["host", "node"]).groupBy("host", "template").agg(F.array_sort(F.collect_list(F.struct("depth", "known", "blocked"))).alias("nodes"))
    purity = F.when(F.col("nodes").isNull(), F.col("prior")).otherwise(_down_the_tree(F.col("nodes"), F.col("prior")))
    judged = templates.join(above, ["host", "template"], "left").join(pooled, "template").select("host", "template", purity.alias("purity"))
    return placed.select("host", "shape", "template").join(judged, ["host", "template"])


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Give every row of ``pages`` a verdict on its url.

    Adds host, path, rule (the longest that fits, else null), verdict (allow
    or block: the rule's, else the template's), template and purity (smoothed
    share of blocked examples) in place of columns of the same names.  A url
    that is null or lacks ``://`` has an empty host and path, and is judged
    like other empty ones.  Without any example every template is even odds,
    which allows.
    """
    host, path = url_parts()
    verdict = reduce(lambda c, r: c.when(F.col("rule") == r, rules[r]), rules, F.when(F.lit(False), F.lit(""))).otherwise(F.lit(None).cast("string"))
    made = ("host", "path", "rule", "verdict", "shape", "template", "purity")
    parsed = (
        pages.drop(*made).withColumn("host", host).withColumn("path", path).withColumn("rule", longest_rule(rules)).withColumn("verdict", verdict)
        .withColumn("shape", F.regexp_replace("path", r"[^/]*[0-9][^/]*", "*"))
    )
    branches = parsed.groupBy("host", "shape").agg(
        F.count(F.lit(1)).alias("pages"), F.count("rule").alias("known"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    judged = parsed.join(template_purity(materialize(branches)), ["host", "shape"])
    by_template = F.when(F.col("purity") > BLOCK_PURITY, "block").otherwise("allow")
    kept = [c for c in pages.columns if c not in made]
    return judged.select(*kept, "host", "path", "rule", F.coalesce("verdict", by_template).alias("verdict"), "template", "purity")


def url_report(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every crawled page's url."""
    judged = judge_urls(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity", "url")
