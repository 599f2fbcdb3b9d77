"""Judging URLs by rules and, where none fits, by the template of their path.

Each host has a tree of path segments. Segments that vary, by their digits or because a
place has very many of them, become wildcards, and what follows is counted below the
wildcard. Pages that rules judge label the tree, and so does what other pages hold: one
with next to no prose speaks against its template. Walking down from the host, a branch whose
labels are statistically like those above it is merged with them; one that differs has a
purity of its own, smoothed by what is above. One without labels says nothing, whatever its
siblings are. A template whose purity of bad pages is high is rejected, with all pages that
share it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwatch.storage import ensure_checkpoint_dir

#: A place with more different segments than this has a wildcard.
MOST_BRANCHES = 24
#: Segments below the host that the tree has; what is deeper counts as one more, a wildcard.
TREE_DEPTH = 6
#: A page with fewer words outside its navigation is one without prose.
PROSE_WORDS = 12
#: Labelled pages that what stands above a branch counts for.
SMOOTHING = 4.0
#: Standard errors by which a branch's labels differ from those above it.
DIFFERENCE = 2.0
REJECTED = 0.8
#: The purity of a branch that no labelled page belongs to.
NEUTRAL = 0.5


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host with its subdomains, from a path on."""

    verdict: str
    host: str
    path: str

    @classmethod
    def of(cls, verdict: str, place: str) -> Rule:
        host, slash, path = place.partition("/")
        return cls(verdict, host, slash + path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for a null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def _rule_for(rules: Sequence[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits ``host`` and ``path``; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = (F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)
        result = rule.verdict if value == "verdict" else rule.host + rule.path
        found = F.when(fits & F.col("path").startswith(rule.path), result).otherwise(found)
    return found


def has_prose(html: Column, words: int = PROSE_WORDS) -> Column:
    """Whether a page has ``words`` words or more beside markup, scripts and navigation; null for null."""
    hidden = r"(?is)<(script|style|title|nav|footer)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
    return F.regexp_count(F.regexp_replace(html, hidden, " "), F.lit(r"\S+")) >= words


def _templates(places: DataFrame) -> DataFrame:
    """(``host``, ``segments``, ``template``): wildcards where a place has too many segments.

    The tree is built from the host down, so that what follows a wildcard is counted for all
    that it stands for. Each level is checkpointed, as the next one reads it twice.
    """
    known = places.select("host", "segments", F.array().cast("array<string>").alias("template"))
    deepest = places.agg(F.max(F.size("segments"))).first()[0] or 0
    for at in range(min(deepest, TREE_DEPTH + 1)):
        # The path starts with a slash, so the first segment is empty.
        segment = F.get("segments", F.lit(at))
        wide = (
            known.groupBy("host", "template").agg(F.count_distinct(segment).alias("branches"))
            .filter(F.col("branches") > MOST_BRANCHES).select("host", "template", F.lit(True).alias("wide"))
        )
        step = F.when(segment.isNull(), F.array()).when(F.col("wide"), F.array(F.lit("*"))).otherwise(F.array(segment))
        known = known.join(wide, ["host", "template"], "left").select(
            "host", "segments", F.concat("template", step).alias("template")
        ).checkpoint()
    deeper = F.when(F.size("segments") > TREE_DEPTH + 1, F.array(F.lit("*"))).otherwise(F.array())
    return known.withColumn("template", F.concat("template", deeper))


def _purities(labelled: DataFrame) -> DataFrame:
    """(``host``, ``template``, ``purity``) from templates with their ``pages`` and ``blocked`` pages labelled."""
    total = labelled.agg(F.sum("blocked").alias("b"), F.sum("pages").alias("n")).first()
    overall = ((total["b"] or 0) + 1) / ((total["n"] or 0) + 2)
    branches = F.expr("transform(sequence(0, size(template)), k -> slice(template, 1, k))")
    steps = labelled.select("host", "template", "pages", "blocked", F.explode(branches).alias("branch"))
    counts = steps.groupBy("host", "branch").agg(F.sum("pages").alias("n"), F.sum("blocked").alias("b"))
    walk = F.aggregate(
        F.array_sort("counts"),
        F.lit(overall),
        lambda p, c: F.when(c.n == 0, F.lit(NEUTRAL)).when(
            # Few labels can't differ by much, but they must point the same way.
            (F.abs(c.b - c.n * p) > DIFFERENCE * F.sqrt(c.n * p * (1 - p)) + 0.5) | ((2 * c.b > c.n) != (p > 0.5)),
            (c.b + SMOOTHING * p) / (c.n + SMOOTHING),
        ).otherwise(p),
    )
    return (
        steps.join(counts, ["host", "branch"])
        .groupBy("host", "template")
        .agg(F.collect_list(F.struct(F.size("branch").alias("depth"), "n", "b")).alias("counts"))
        .select("host", "template", walk.alias("purity"))
    )


def judge(pages: DataFrame, rules: Sequence[Rule], good: Column | None = None) -> DataFrame:
    """Every page's ``host``, ``path``, the ``rule`` that fits it best and the ``verdict``.

    Of rules that fit, the longest wins. Without one the page is blocked if its template's
    ``purity`` is at least ``REJECTED``, else allowed, as are all pages of a template without
    any labelled page; ``purity`` is null under a rule. ``good`` says of a page that no rule
    fits whether it is worth having, such as ``has_prose``; null says nothing.
    Repeated rows are judged each; other columns are ignored.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), (F.lit(None) if good is None else good).cast("boolean").alias("good"))
    # A segment with a digit varies; what follows its dot, such as .html, stays.
    segments = F.transform(F.split("path", "/"), lambda s: F.regexp_replace(s, r"[^.]*[0-9][^.]*", "*"))
    read = read.select(
        *("page_id", "host", "path", "good"),
        *(_rule_for(rules, "rule").alias("rule"), _rule_for(rules, "verdict").alias("ruled"), segments.alias("segments")),
    )
    bad = F.coalesce(F.col("ruled") == "block", ~F.col("good"))
    places = read.groupBy("host", "segments").agg(F.count(bad).alias("pages"), F.count_if(bad).alias("blocked"))
    places = places.checkpoint()
    known = _templates(places)
    labelled = places.join(known, ["host", "segments"]).groupBy("host", "template").agg(
        F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked")
    )
    of_place = known.join(_purities(labelled), ["host", "template"]).select("host", "segments", "purity")
    verdict = F.coalesce("ruled", F.when(F.col("purity") >= REJECTED, "block").otherwise("allow"))
    open_ = read.filter("ruled is null").join(of_place, ["host", "segments"])
    closed = read.filter("ruled is not null").withColumn("purity", F.lit(None).cast("double"))
    columns = ["page_id", "host", "path", "rule", verdict.alias("verdict"), "purity"]
    return closed.select(*columns).union(open_.select(*columns))
