"""Allow or block pages using URL rules and host reputation scores from the link graph.

Trust propagates along links from trusted hosts, as a personalised PageRank (Gyöngyi et al., 2004).
Distrust propagates along reversed links from blocked hosts (Krishnan and Raj, 2006), because a host
controls its outbound links but not its inbound links.

Each iteration propagates the seed mass by one hop, and a host's score is the cumulative mass it has
received. Once the distribution changes only by a constant decay factor, the remaining iterations
form a geometric series, which is summed in closed form (Kamvar et al., 2003).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    every,
    exists,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tallyfit.functions.columns import column
from tallyfit.llm.rows import DocumentFields, unique_column_prefix
from tallyfit.operators.joins import Lookup
from tallyfit.storage import Workspace, store

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANCHOR_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'<>\s]+)"""
)
_PAGE_FIELDS = DocumentFields("page_id", "html")
_CHANNELS = ("trust", "distrust")
_NODE_KEYS = ("channel", "host")


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationConfig:
    """Score propagation settings and the distrust threshold for blocking a host.

    The scores in each channel sum to its number of seeds, so ``min_distrust`` is a fraction of one
    blocked seed's initial mass. Propagation stops when the error bound is at most ``tolerance``
    times the total mass.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.05

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "spreading needs a damping below 1 and a positive tolerance"
            )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame,
    seeds: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``trust``, ``distrust`` and ``verdict`` to every page.

    The longest matching rule applies, and block rules win ties. If no rule matches, ``rule`` is
    null and the page is blocked if :func:`compute_trust_scores` blocks its host. A null URL, or one
    without ``://``, has an empty host and path and is allowed. Duplicate rows are preserved.
    ``decided_by`` is ``rule``, ``seed``, ``propagation``, or ``default`` for an unreached host.
    A URL or page of any length is matched in a single scan.
    """
    temp_col = unique_column_prefix(pages)
    url = column(url_col).cast("string")
    nested_df = pages.select(
        struct("*").alias("page"), url.alias("url"), extract_host(url).alias("host")
    )
    score_lookup = Lookup(compute_trust_scores(links, seeds, config), ["host"])
    scored_df = score_lookup.attach(nested_df, ["url"]).withColumn(
        "path", extract_path(col("url"))
    )
    scored_df = scored_df.withColumn(
        "rule", _match_rule(col("host"), col("path"), rules)
    )
    host_verdict = when(col("blocked"), "block").otherwise("allow")
    result_exprs = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("rule.name"),
        **{channel: coalesce(channel, lit(0.0)) for channel in _CHANNELS},
        "verdict": coalesce("rule.verdict", host_verdict),
        "decided_by": expr(
            "CASE WHEN rule IS NOT NULL THEN 'rule' WHEN seed THEN 'seed'"
            " WHEN NOT seed THEN 'propagation' ELSE 'default' END"
        ),
    }
    result_struct = struct(
        *(value.alias(key) for key, value in result_exprs.items())
    ).alias(temp_col)
    output_cols = {key: col(temp_col)[key] for key in result_exprs}
    return (
        scored_df.select("page.*", result_struct)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return ``(source, target)`` hosts for each anchor with a host. Null HTML yields no rows."""
    url, html = (column(name).cast("string") for name in (url_col, html_col))
    source_df = pages.select(extract_host(url).alias("source"), html.alias("html"))
    targets = explode(regexp_extract_all("html", lit(_ANCHOR_HOST_PATTERN))).alias(
        "target"
    )
    return source_df.select("source", targets).withColumn(
        "target", _ascii_lower(col("target"))
    )


def infer_duplicate_title_links(
    pages: DataFrame,
    weight: float,
    fields: DocumentFields = _PAGE_FIELDS,
    url_col: str = "url",
) -> DataFrame:
    """Link each host with a duplicate title to the host of the lowest-id page with that title.

    Mirrors and scrapers rarely link to their source. A title shared by two hosts produces one link
    with the full ``weight``. With more hosts the weight is split evenly, so a common title such as
    "Home" has little effect. Pages without a host or title are skipped, and null ids sort last.
    """
    title = trim(regexp_extract(fields.text, "(?i)<title>([^<]*)", 1)).alias("title")
    source = extract_host(column(url_col).cast("string")).alias("source")
    titles_df = pages.select(fields.id.alias("id"), source, title).filter(
        "'' NOT IN (title, source)"
    )
    host_titles_df = store(
        titles_df.groupBy("title", "source").agg(F.min("id").alias("id"))
    )
    origins_df = host_titles_df.groupBy("title").agg(
        F.min(struct(isnull("id"), "id", "source"))["source"].alias("target"),
        try_divide(lit(float(weight)), count("*") - 1).alias("weight"),
    )
    links_df = Lookup(store(origins_df.filter("weight > 0")), ["title"]).attach(
        host_titles_df, ["source"]
    )
    return links_df.filter("source != target").select("source", "target", "weight")


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    url_col: str = "url",
) -> DataFrame:
    """Derive ``(host, trusted)`` seeds for a crawl that has no host allowlist or blocklist.

    A host is blocked if its name contains one of ``blocked_words`` as a whole word or the rules
    block most of its pages. Otherwise it is trusted if the rules allow most of its pages.
    """
    url = column(url_col).cast("string")
    urls_df = pages.select(
        extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    verdict = _match_rule(col("host"), col("path"), rules)["verdict"]
    majority_df = urls_df.groupBy("host").agg(
        (2 * count_if(verdict == "allow") > count("*")).alias("allow"),
        (2 * count_if(verdict == "block") > count("*")).alias("block"),
    )
    has_blocked_word = exists(
        split("host", "[^a-z]+"), lambda word: word.isin(*blocked_words)
    )
    is_blocked = col("block") | has_blocked_word
    return majority_df.filter(is_blocked | col("allow")).select(
        "host", (~is_blocked).alias("trusted")
    )


def compute_trust_scores(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``(host, trust, distrust, blocked, seed)`` for every host that propagation reaches.

    ``links`` has columns ``(source, target)`` and ``seeds`` has ``(host, trusted)``. Both are
    deduplicated; self-loops and rows with a null or empty host are ignored. A host seeded as both
    trusted and blocked is blocked. Seeds keep their verdict, and any other host is blocked if its
    distrust is at least ``min_distrust`` and exceeds its trust. Mass at dangling nodes is
    redistributed to the seeds.

    Links may have a ``weight``, capped at 1, that scales the mass they propagate. Duplicate links
    use the maximum weight, and a null weight defaults to 1.
    """
    with Workspace(links.sparkSession) as workspace:
        arcs = _arcs(links, workspace)
        seeds_by_host = seeds.filter("host != '' AND trusted IS NOT NULL").groupBy(
            "host"
        )
        channel = when(every("trusted"), "trust").otherwise("distrust").alias("channel")
        initial_state = ("true AS seed", "0D AS passed", "0D AS before", "1D AS mass")
        flow = workspace.store(
            seeds_by_host.agg(channel).selectExpr(*_NODE_KEYS, *initial_state)
        )
        score_aggs = (
            _sum_for_channel(name, col("score")).alias(name) for name in _CHANNELS
        )
        is_blocked_seed = F.max(when(col("seed"), col("channel") == "distrust")).alias(
            "blocked"
        )
        scores_df = (
            _propagate_scores(flow, arcs, config, workspace)
            .groupBy("host")
            .agg(*score_aggs, is_blocked_seed)
        )
        is_distrusted = (col("distrust") >= config.min_distrust) & expr(
            "distrust > trust"
        )
        scores_df = scores_df.withColumn("seed", isnotnull("blocked"))
        return store(
            scores_df.withColumn("blocked", coalesce("blocked", is_distrusted))
        )


def _arcs(links: DataFrame, workspace: Workspace) -> DataFrame:
    """Build ``(channel, host, next, weight, degree)`` edges, reversed for the distrust channel."""
    valid_links_df = links.filter("source != target AND source != '' AND target != ''")
    weight = expr("least(double(weight), 1D)" if "weight" in links.columns else "1D")
    edges_df = valid_links_df.groupBy("source", "target").agg(
        F.max(weight).alias("weight")
    )
    stack_expr = "stack(2, 'trust', source, target, 'distrust', target, source) AS (channel, host, next)"
    arcs = workspace.store(edges_df.selectExpr(stack_expr, "weight"))
    degrees_df = workspace.store(
        arcs.groupBy(*_NODE_KEYS).agg(count("*").alias("degree"))
    )
    weighted_df = workspace.store(Lookup(degrees_df, _NODE_KEYS).attach(arcs, ["next"]))
    workspace.release(arcs, degrees_df)
    return weighted_df


def _propagate_scores(
    flow: DataFrame, arcs: DataFrame, config: PropagationConfig, workspace: Workspace
) -> DataFrame:
    """Iterate until the error bound is within tolerance, then add each node's ``score``.

    If an iteration scales the active mass by ``decay`` up to an L1 deviation of ``drift``, geometric
    extrapolation leaves a residual of ``drift / (1 - decay)``. Without extrapolation, the residual
    is all of the active mass.
    """
    damping = config.damping
    n_seeds = active_mass = cumulative_mass = _channel_sums(flow, col("mass"))
    while True:
        prev_flow = flow
        flow = workspace.store(_stepped(flow, arcs, damping))
        workspace.release(prev_flow)
        prev_mass = active_mass
        active_mass = _channel_sums(flow, col("mass"))
        decay = active_mass / np.where(prev_mass > 0, prev_mass, 1)
        drift = _channel_sums(
            flow, F.abs(col("mass") - _select_by_channel(decay) * col("before"))
        )
        residual = np.minimum(active_mass, drift / (1 - decay))
        series_factor = np.where(residual < active_mass, 1 / (1 - decay), 1)
        total_mass = cumulative_mass + active_mass * series_factor
        if all(residual * damping / (1 - damping) <= config.tolerance * total_mass):
            score = col("passed") + col("mass") * _select_by_channel(series_factor)
            scale = _select_by_channel(
                n_seeds / np.where(total_mass > 0, total_mass, 1)
            )
            return flow.withColumn("score", score * scale)
        cumulative_mass = cumulative_mass + active_mass


def _stepped(flow: DataFrame, arcs: DataFrame, damping: float) -> DataFrame:
    """Propagate mass by one hop. Edges of high-degree hosts are salted if the join shuffles."""
    mass_lookup = Lookup(
        flow.filter("mass > 0").select(*_NODE_KEYS, "mass"), _NODE_KEYS
    )
    contribution = (expr("mass * weight / degree") * damping).alias("mass")
    messages_df = mass_lookup.attach(arcs, ["next"]).select(
        "channel", col("next").alias("host"), contribution
    )
    state_df = flow.selectExpr(
        *_NODE_KEYS, "seed", "passed + mass AS passed", "mass AS before"
    )
    sums = (
        zeroifnull(F.sum(name)).alias(name) for name in ("passed", "before", "mass")
    )
    return (
        state_df.unionByName(messages_df.filter("mass > 0"), allowMissingColumns=True)
        .groupBy(*_NODE_KEYS)
        .agg(F.max("seed").alias("seed"), *sums)
    )


def _sum_for_channel(channel: str, value: Column) -> Column:
    return zeroifnull(F.sum(when(col("channel") == channel, value)))


def _channel_sums(flow: DataFrame, value: Column) -> np.ndarray:
    return np.array(
        flow.agg(*(_sum_for_channel(channel, value) for channel in _CHANNELS)).first()
    )


def _select_by_channel(values: np.ndarray) -> Column:
    trust, distrust = values.tolist()
    return when(col("channel") == "trust", trust).otherwise(distrust)


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the ``name`` and ``verdict`` of the highest-priority matching rule, or null."""
    cases = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        cases.append(
            when(is_match, struct(lit(rule.host + rule.path), lit(rule.verdict)))
        )
    return coalesce(*cases, lit(None)).cast("struct<name: string, verdict: string>")
