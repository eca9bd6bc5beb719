"""Filter URLs with rules and a learned tree of path templates, using only built-in functions.

Sites serve similar pages under similar paths, so a few labels generalise to other URLs with the
same template. Each host's tree is built level by level: variable segments become wildcards, and
sibling branches with similar label distributions are merged to pool their labels. All counting
uses aggregations, so a skewed host with a third of the crawl does not overload a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    least,
    lit,
    min_by,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tagtide.llm.columns import ascii_lower, or_empty
from tagtide.operators.joins import lookup
from tagtide.workspace import stage, stage_result

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_EXTENSION = r"(\.[A-Za-z][A-Za-z0-9]{0,4})?\z"
_NUMBER = r"\A[0-9]+" + _EXTENSION
_HEX_ID = r"\A(?=[^0-9]*[0-9])[0-9A-Fa-f-]{8,}" + _EXTENSION
_NODE_KEY_COLUMNS = ["host", "template"]


class Rule(NamedTuple):
    """An allow or block rule for the prefix `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class Settings:
    """Parameters for generalising segments, merging branches and blocking templates."""

    # Maximum tree depth; the remainder of a deeper path becomes its last segment.
    depth: int = 6
    # Minimum URLs under its parent for a segment to stay literal, and minimum labels to merge it.
    min_support: int = 5
    # Branches can merge if their bad-label rates differ by at most this many standard errors.
    max_z: float = 1.96
    # The prior rate of bad URLs, and its weight as a pseudo-count of labels.
    prior: float = 0.1
    prior_weight: float = 2.0
    # A template is blocked if its smoothed bad-label rate reaches this threshold.
    min_purity: float = 0.8


class TemplateTree(NamedTuple):
    """The literal branches at each level, and the label counts per template and host."""

    settings: Settings
    levels: Sequence[DataFrame]
    templates: DataFrame
    hosts: DataFrame


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `rule_verdict` for each row of `pages`.

    The host follows the first `://` and has A-Z lower-cased; the path ends before `?` or `#`. Both
    are empty if `url` is null or has no `://`. The longest matching rule applies, with ties going
    to the longer host, then to a blocking rule. If no rule matches, the last two columns are
    null. All other columns of `pages` are ignored.
    """
    host, path = (
        regexp_extract(or_empty("url"), _HOST_AND_PATH, group) for group in (1, 2)
    )
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("host", ascii_lower(col("host")))
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.verdict != BLOCK)
    )
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted_rules
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return urls.withColumns({"rule": best_match[0], "rule_verdict": best_match[1]})


def learn_templates(
    urls: DataFrame, is_bad: Column, settings: Settings = Settings()
) -> TemplateTree:
    """Build the template tree from all `urls` (`host`, `path`); `is_bad` is null if unlabelled.

    Duplicate rows are counted once per occurrence.
    """
    label = is_bad.cast("boolean").alias("is_bad")
    templated = _init_templates(stage(urls.select("host", "path", label)), settings)
    levels = []
    for level in range(templated.agg(F.max(size("segments"))).first()[0] or 0):
        levels.append(
            stage_result(
                urls.sparkSession, partial(_learn_branches, templated, level, settings)
            )
        )
        templated = _descend(templated, level, levels[-1])
    counts = count("is_bad").alias("labels"), count_if("is_bad").alias("bad")
    templates = stage(
        templated.filter("is_bad IS NOT NULL").groupBy(_NODE_KEY_COLUMNS).agg(*counts)
    )
    hosts = templates.groupBy("host").agg(
        F.sum("labels").alias("host_labels"), F.sum("bad").alias("host_bad")
    )
    return TemplateTree(settings, levels, templates, stage(hosts))


def classify_urls(urls: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add a `verdict` to the output of `apply_rules`, using the template if no rule matched.

    `template` and `purity` explain the tree's prediction. Purity is the template's bad-label rate,
    smoothed towards that of the host's other templates, which in turn is smoothed towards the
    prior. An unlabelled template therefore inherits its host's rate, and an unknown host is
    allowed. A purity equal to `min_purity` blocks the URL. Empty input gives empty output.
    """
    settings = tree.settings
    templated = _init_templates(
        urls.select("page_id", "host", "path", "rule", "rule_verdict"), settings
    )
    for level in range(settings.depth):
        templated = _descend(
            templated, level, tree.levels[level] if level < len(tree.levels) else None
        )
    with_counts = lookup(
        lookup(templated, tree.templates, _NODE_KEY_COLUMNS, "left"),
        tree.hosts,
        ["host"],
        "left",
    )

    def smooth_rate(
        bad_count: Column, label_count: Column, prior: Column | float
    ) -> Column:
        return (bad_count + settings.prior_weight * prior) / (
            label_count + settings.prior_weight
        )

    bad_count = zeroifnull("bad")
    label_count = zeroifnull("labels")
    other_counts = (
        zeroifnull("host_bad") - bad_count,
        zeroifnull("host_labels") - label_count,
    )
    purity = smooth_rate(
        bad_count, label_count, smooth_rate(*other_counts, settings.prior)
    )
    template_verdict = when(purity >= settings.min_purity, BLOCK).otherwise(ALLOW)
    return with_counts.select(
        *("page_id", "host", "path", "rule"),
        coalesce("rule_verdict", template_verdict).alias("verdict"),
        "template",
        purity.alias("purity"),
    )


def _init_templates(urls: DataFrame, settings: Settings) -> DataFrame:
    segments = F.slice(split("path", "/", settings.depth + 1), 2, settings.depth)
    return urls.withColumns({"segments": segments, "template": lit("")})


def _descend(walked: DataFrame, level: int, branches: DataFrame | None) -> DataFrame:
    """Extend each template with its segment's branch, or with a wildcard if none matches."""
    df = walked.withColumn("segment", get("segments", level))
    step = _wildcard(col("segment"))
    if branches is not None:
        df = lookup(df, branches, [*_NODE_KEY_COLUMNS, "segment"], "left")
        step = coalesce("step", step)
    return df.withColumn("template", concat_ws("/", "template", step)).select(
        walked.columns
    )


def _wildcard(segment: Column) -> Column:
    kind = (
        when(segment.rlike(_NUMBER), "{n}")
        .when(segment.rlike(_HEX_ID), "{id}")
        .otherwise("*")
    )
    extension = regexp_extract(segment, _EXTENSION, 1)
    return when(segment == "", "").otherwise(concat(kind, extension))


def _learn_branches(walked: DataFrame, level: int, settings: Settings) -> DataFrame:
    """Return a level's literal segments, each with the `step` that represents it in templates."""
    segment = get("segments", level)
    branches = stage(
        walked.filter(
            (segment != "") & ~segment.rlike(_NUMBER) & ~segment.rlike(_HEX_ID)
        )
        .groupBy(*_NODE_KEY_COLUMNS, segment.alias("segment"))
        .agg(
            count("*").alias("urls"),
            count("is_bad").alias("labels"),
            avg(col("is_bad").cast("int")).alias("rate"),
        )
        .filter(col("urls") >= settings.min_support)
    )
    has_min_labels = col("labels") >= settings.min_support
    unmerged = branches.filter(~has_min_labels).select(
        *_NODE_KEY_COLUMNS, "segment", col("segment").alias("step")
    )
    candidates = branches.filter(has_min_labels)
    return (
        unmerged
        if candidates.isEmpty()
        else unmerged.unionByName(_merged(candidates, settings.max_z))
    )


def _merged(branches: DataFrame, max_z: float) -> DataFrame:
    """Merge each branch with its lowest- or highest-rate sibling if a z-test finds no difference.

    Testing only against the two extremes avoids pairwise sibling comparisons and prevents a clean
    branch from merging transitively with a bad one through intermediate branches.
    """
    stats = struct("segment", "labels", "rate")
    extremes = branches.groupBy(_NODE_KEY_COLUMNS).agg(
        min_by(stats, struct("rate", -col("labels"), "segment")).alias("clean"),
        min_by(stats, struct(-col("rate"), -col("labels"), "segment")).alias("worst"),
    )
    flat_columns = [
        col(f"{prefix}.{field}").alias(f"{prefix}_{field}")
        for prefix in ("clean", "worst")
        for field in ("segment", "labels", "rate")
    ]
    z_clean = _z_score("clean")
    z_worst = _z_score("worst")
    merge_target = (
        when(least(z_clean, z_worst) > max_z, col("segment"))
        .when(z_clean <= z_worst, col("clean_segment"))
        .otherwise(col("worst_segment"))
    )
    with_extremes = lookup(
        branches,
        stage(extremes.select(*_NODE_KEY_COLUMNS, *flat_columns)),
        _NODE_KEY_COLUMNS,
    )
    members = with_extremes.select(
        *_NODE_KEY_COLUMNS, "segment", merge_target.alias("partner")
    )
    first, last = F.min("segment"), F.max("segment")
    step = when(first == last, first).otherwise(format_string("{%s..%s}", first, last))
    steps = stage(
        members.groupBy(*_NODE_KEY_COLUMNS, "partner").agg(step.alias("step"))
    )
    return lookup(members, steps, [*_NODE_KEY_COLUMNS, "partner"]).drop("partner")


def _z_score(prefix: str) -> Column:
    """Compute the two-proportion z-statistic between a branch and one of its extreme siblings."""
    n, rate = col("labels"), col("rate")
    other_n = col(f"{prefix}_labels")
    other_rate = col(f"{prefix}_rate")
    pooled_rate = (rate * n + other_rate * other_n) / (n + other_n)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * (1 / n + 1 / other_n))
    return zeroifnull(try_divide(F.abs(rate - other_rate), standard_error))
