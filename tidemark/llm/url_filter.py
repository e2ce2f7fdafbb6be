"""Classify URLs using hand-written rules and path templates learned per host.

A host's paths form a prefix tree of segments. Numbers and IDs are first replaced by placeholders.
Then, level by level, a node's rare children collapse into a wildcard if there are enough of them,
and children with statistically similar labels are merged so that their subtrees pool their counts.
Each leaf is a *template*, which is rejected if its smoothed bad-page rate is high.

Only built-in Spark functions are used. Pages are pre-aggregated by path shape, and no step
collects a whole host into a single task.
"""

import re
import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from tidemark.llm.corpus import stage
from tidemark.operators.skew import skew_join_aggregate

ALLOW, BLOCK = "allow", "block"

# Keywords that flag a page as spam when they appear in its visible text.
SPAM_WORDS = (
    "adult",
    "bets",
    "betting",
    "casino",
    "jackpot",
    "pills",
    "porn",
    "spam",
    "viagra",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ID_PATTERN = r"(?<![0-9A-Za-z])(?=[A-Fa-f-]{0,16}[0-9])[0-9A-Fa-f][0-9A-Fa-f-]{15,}+"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str


class TemplateSettings(NamedTuple):
    """Settings for inferring and scoring path templates.

    A branch with fewer than `min_pages` pages is rare, and `min_variants` or more rare siblings
    collapse into a wildcard. Branches with at least `min_labelled` labels are merged if they are
    within `max_z` standard errors of their pooled rate. A template's bad-page rate (its purity) is
    smoothed towards its host's with a pseudo-count of `prior_weight`, and the host's likewise
    towards the corpus rate. A template is rejected if its purity is at least `max_purity`.

    All paths are processed together for the first `max_depth` levels, and deeper paths continue
    separately. This affects performance only, not the resulting templates.
    """

    min_pages: int = 3
    min_variants: int = 5
    min_labelled: int = 3
    max_z: float = 2.0
    max_depth: int = 8
    prior_weight: float = 2.0
    max_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity` for each page.

    `is_bad` is the page's label, or null if unknown. The longest matching rule sets the verdict,
    with ties going to the first listed. If no rule matches, the page is blocked when its template
    is rejected. Templates with no labelled pages are never rejected. A `url` that is null or has no
    `://` gets an empty host and path. Duplicate rows and rows without an ID are counted as usual.
    """
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    urls = stage(
        pages.select(
            "page_id",
            translate(host, string.ascii_uppercase, string.ascii_lowercase).alias(
                "host"
            ),
            path.alias("path"),
            is_bad.alias("is_bad"),
        )
    ).withColumn(
        "shape",
        regexp_replace(regexp_replace("path", _ID_PATTERN, "{id}"), "[0-9]+", "{n}"),
    )
    rule = _longest_matching_rule(rules)
    is_rejected = (col("n_labelled") > 0) & (col("purity") >= settings.max_purity)
    return skew_join_aggregate(
        urls, _infer_templates(urls, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        coalesce(rule["verdict"], when(is_rejected, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "template",
        "purity",
    )


def looks_like_spam(html_col: str, words: Sequence[str] = SPAM_WORDS) -> Column:
    """Flag pages whose text contains a spam keyword or a high density of symbol runs.

    This is a weak label for pages that have no better one. It is noisy for individual pages, which
    scoring whole templates compensates for. Returns null for null input.
    """
    text = regexp_replace(html_col, "<[^<>]*+>", " ")
    has_spam_word = text.rlike(rf"(?i)(?:^|\W)(?:{'|'.join(map(re.escape, words))})\b")
    return has_spam_word | (
        regexp_count(text, lit("[#$%&*!]{2,}+")) * 50 > length(text)
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    host = col("host")
    path = col("path")
    rule_type = "struct<name: string, verdict: string>"
    candidates = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(rule_type),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*candidates, lit(None).cast(rule_type))


def _sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _infer_templates(urls: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each (`host`, `shape`) to its `template` and the template's `n_labelled` and `purity`."""
    shapes = stage(
        urls.groupBy("host", "shape")
        .agg(count("*"), count("is_bad"), count_if("is_bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
        .withColumn("segments", split("shape", "/"))
        .withColumn("template", lit(""))
    )
    max_segments, _, n_labelled, n_bad = shapes.agg(
        F.max(size("segments")), *_sums()
    ).first()
    for level in range(1, max_segments or 0):
        if level > settings.max_depth:
            shapes = stage(
                _complete_templates(shapes.withColumn("level", lit(level)), settings)
            )
            break
        shapes = stage(_extend_templates(shapes, level, settings))

    def smooth_rate(prior: Column) -> Column:
        pseudo_count = settings.prior_weight
        return (col("n_bad") + pseudo_count * prior) / (
            col("n_labelled") + pseudo_count
        )

    global_rate = lit((n_bad or 0) / (n_labelled or 1))
    host_priors = (
        shapes.groupBy("host")
        .agg(*_sums())
        .select("host", smooth_rate(global_rate).alias("prior"))
    )
    templates = skew_join_aggregate(
        shapes.groupBy("host", "template").agg(*_sums()), host_priors, "host"
    )
    templates = templates.withColumn("purity", smooth_rate(col("prior")))
    return skew_join_aggregate(
        shapes.select("host", "shape", "template"), templates, ["host", "template"]
    )


def _complete_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Complete each template from its `level` onwards, copying segments that cannot be merged."""
    level = col("level")
    n_segments = size("segments")
    is_incomplete = level < n_segments
    stop_level = least("fork", n_segments)
    extended_template = concat_ws(
        "/", "template", F.slice("segments", level + 1, stop_level - level)
    )
    completed = [shapes.where(~is_incomplete)]
    while not (shapes := shapes.where(is_incomplete)).isEmpty():
        advanced = skew_join_aggregate(
            shapes, _next_branch_levels(shapes, settings), ["host", "template"], "left"
        )
        advanced = stage(
            advanced.withColumn("template", extended_template).withColumn(
                "level", stop_level
            )
        )
        shapes = _extend_templates(advanced.drop("fork"), level, settings)
        shapes = stage(shapes.withColumn("level", level + 1))
        completed.append(shapes.where(~is_incomplete))
    return reduce(lambda acc, df: acc.unionByName(df), completed).drop("level")


def _next_branch_levels(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Find the first level below each node with enough distinct segments to wildcard or merge."""
    node_keys = ["host", "template"]
    return (
        shapes.select(
            *node_keys,
            "level",
            "n_pages",
            posexplode("segments").alias("fork", "segment"),
        )
        .where(col("fork") >= col("level"))
        .groupBy(*node_keys, "fork", "segment")
        .agg((F.sum("n_pages") >= settings.min_pages).alias("is_common"))
        .groupBy(*node_keys, "fork")
        .agg(count("*").alias("n_variants"), count_if("is_common").alias("n_common"))
        .where((col("n_variants") >= settings.min_variants) | (col("n_common") > 1))
        .groupBy(*node_keys)
        .agg(F.min("fork").alias("fork"))
    )


def _extend_templates(
    shapes: DataFrame, level: int | Column, settings: TemplateSettings
) -> DataFrame:
    """Append to each template its segment at `level`, or the pattern that segment merges into."""
    node_keys = ["host", "template"]
    n_labelled = col("n_labelled")
    n_bad = col("n_bad")
    shapes = shapes.withColumn("segment", get("segments", level))
    kind = (
        when(col("n_pages") < settings.min_pages, "rare")
        .when(n_labelled < settings.min_labelled, "unknown")
        .when(2 * n_bad >= n_labelled, "bad")
        .otherwise("good")
    )
    branches = (
        shapes.dropna(subset="segment").groupBy(*node_keys, "segment").agg(*_sums())
    )
    branches = branches.withColumn("kind", kind)
    sibling_stats = branches.groupBy(*node_keys, "kind").agg(
        count("*").alias("siblings"),
        F.min("segment").alias("first"),
        try_divide(F.sum(n_bad), F.sum(n_labelled)).alias("pooled"),
    )

    expected_bad = n_labelled * col("pooled")
    within_max_z = (n_bad - expected_bad) ** 2 <= settings.max_z**2 * expected_bad * (
        1 - col("pooled")
    )
    is_wildcard = (col("kind") == "rare") & (col("siblings") >= settings.min_variants)
    is_mergeable = (
        col("kind").isin("good", "bad") & (col("siblings") > 1) & within_max_z
    )
    pattern = when(is_wildcard, "*").when(
        is_mergeable, format_string("{%s|...}", "first")
    )
    merged_segments = (
        skew_join_aggregate(branches, sibling_stats, [*node_keys, "kind"])
        .select(*node_keys, "segment", pattern.alias("step"))
        .dropna(subset="step")
    )
    extended_template = concat_ws("/", "template", coalesce("step", "segment"))
    return (
        skew_join_aggregate(shapes, merged_segments, [*node_keys, "segment"], "left")
        .withColumn("template", extended_template)
        .drop("segment", "step")
    )
