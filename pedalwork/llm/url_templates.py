"""Allow or block URLs by rules and, where no rule fits, by their path template.

Each host's paths form a tree of segments. Segments that vary, because they hold digits or
because nearly every path has another value in their place, become wildcards; what remains
is a path's template. Segments that a rule names keep their names, so that a rule for one branch
doesn't judge the others. Labelled URLs, and those that a rule decides, label their templates.
Branches of one host whose labels don't differ statistically are merged, and a template is
rejected if the share of blocked URLs among its labelled ones, smoothed towards a half, is high
enough. Everything is a DataFrame expression over URLs alone.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.llm.urls import host_of, path_of
from pedalwork.session import read_table

VARIED = 0.5  # different values per path from which on a place in a path is variable
FIRST_PATHS = 5  # paths with no new value that each place is taken to have beforehand
PRIOR = 5.0  # labelled URLs that the even share taken beforehand counts for
PURITY = 0.8  # smoothed share of blocked URLs from which on a template is rejected
SIMILAR = 1.96  # standard errors within which two shares of blocked URLs count as equal
PARTS = 16  # tasks that share the paths of one place or template


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str  # allow or block


#: Which parts of the web a crawl takes.
RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)


def longest_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct ``(length, rule, rule_verdict)``, or NULL.

    A rule fits its host and all subdomains if the path begins with the rule's path.
    """
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(
                F.lit(len(rule.host + rule.path)).alias("length"),
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("rule_verdict"),
            ),
        )
        for rule in rules
    ]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<length:int,rule:string,rule_verdict:string>")


def _join_few(paths: DataFrame, few: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join paths with a table of few rows per key; the paths of a common key are dealt to ``PARTS`` tasks."""
    part = F.pmod(F.xxhash64("host", "path"), F.lit(PARTS)).cast("int")
    copies = few.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return paths.withColumn("part", part).join(copies, [*keys, "part"], how).drop("part")


def path_templates(paths: DataFrame, named: frozenset[str] = frozenset()) -> DataFrame:
    """The template of each distinct ``(host, path)``: ``host, path, template``.

    Segments in ``named`` always keep their names.
    """
    wild = F.lit("*")
    segments = F.array_remove(F.split("path", "/"), "")
    shape = F.transform(segments, lambda s: F.when(s.rlike("[0-9]") & ~s.isin(*named), wild).otherwise(s))
    # A place in the tree is a host and the path down to it; the hash stands for both.

    def places(own: Column) -> Column:
        return F.transform(
            own,
            lambda segment, i: F.struct(
                i.alias("level"), segment.alias("segment"), F.xxhash64("host", F.slice(own, F.lit(1), i)).alias("place")
            ),
        )

    step = F.explode_outer(F.transform(F.array(shape), places)[0])  # the path is split once, as a lambda's argument
    steps = paths.select("host", "path", step.alias("step")).select("host", "path", "step.*")
    free = (F.col("segment") != "*") & ~F.col("segment").isin(*named)
    values = steps.filter(free).groupBy("place", "segment").agg(F.count(F.lit(1)).alias("n"))
    varied = F.count(F.lit(1)) / (F.sum("n") + FIRST_PATHS) >= VARIED
    variable = values.groupBy("place").agg(varied.alias("varied")).filter("varied")
    segment = F.when(free & F.col("varied"), wild).otherwise(F.col("segment"))
    ordered = F.array_sort(F.collect_list(F.struct("level", segment.alias("segment"))))
    whole = F.concat(F.lit("/"), F.array_join(F.transform(ordered, lambda s: s["segment"]), "/"))
    return _join_few(steps, variable, ["place"], "left").groupBy("host", "path").agg(whole.alias("template"))


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """A verdict per template from rows ``host, template, blocked`` (1, 0, or NULL: no label)."""
    counts = labelled.groupBy("host", "template").agg(F.count("blocked").alias("n"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"))
    # Branches of equal depth on one host whose shares don't differ from their pool's are merged.
    pool = Window.partitionBy("host", F.size(F.split("template", "/")))
    n, bad = F.sum("n").over(pool), F.sum("bad").over(pool)
    share = bad / F.greatest(n, F.lit(1))
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-9)) / F.greatest(F.col("n"), F.lit(1)))
    similar = (F.col("n") > 0) & (F.abs(F.col("bad") / F.greatest(F.col("n"), F.lit(1)) - share) <= SIMILAR * error)
    merged = counts.select(
        "host", "template", F.when(similar, n).otherwise(F.col("n")).alias("n"), F.when(similar, bad).otherwise(F.col("bad")).alias("bad")
    )
    purity = (F.col("bad") + PRIOR / 2) / (F.col("n") + PRIOR)
    return merged.select(
        "host", "template", purity.alias("purity"), F.when(purity >= PURITY, "block").otherwise("allow").alias("template_verdict")
    )


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """Per row of ``pages``: ``page_id, host, path, rule, verdict, template, purity``.

    The longest fitting rule decides; other URLs get their template's verdict. ``labelled`` has
    example URLs in ``url`` and 1 for blocked or 0 for allowed in ``blocked``; they count for their
    templates, whether or not ``pages`` holds them. Of contradicting labels of one path, blocked
    counts. A template without labels is allowed. A NULL URL or one without ``://`` has an empty host
    and path and the template ``/``. Repeated rows give repeated results; other columns are ignored.
    """
    place = host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")
    placed = pages.select("page_id", *place)
    known = placed.select("host", "path", F.lit(None).cast("int").alias("blocked"))
    if labelled is not None:
        known = known.union(labelled.select(*place, F.col("blocked").cast("int")))
    fit = longest_rule(F.col("host"), F.col("path"), rules)
    paths = known.groupBy("host", "path").agg(F.max("blocked").alias("label")).withColumn("fit", fit)
    ruled = F.when(F.col("fit").isNotNull(), (F.col("fit.rule_verdict") == "block").cast("int"))
    paths = paths.select("host", "path", "fit.rule", "fit.rule_verdict", F.coalesce(ruled, "label").alias("blocked"))
    named = frozenset(segment for rule in rules for segment in rule.path.split("/") if segment)
    templates = paths.join(path_templates(paths, named), ["host", "path"])
    judged = _join_few(templates, template_verdicts(templates), ["host", "template"])
    return placed.join(judged, ["host", "path"]).select(
        "page_id", "host", "path", "rule", F.coalesce("rule_verdict", "template_verdict").alias("verdict"), "template", "purity"
    )


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
