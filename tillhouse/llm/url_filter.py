"""URL filtering with allowlist and blocklist rules that propagate to aliases.

Redirects and canonical links identify two URLs as the same page. Treated as undirected edges, they form connected
components of aliases. A page that matches no rule is blocked if any of its aliases is blocked.
"""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.frames import materialize_result, unpack_columns, pack_columns
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import create_literal_df
from tillhouse.operators.joins import lookup_join, lookup_join_all
from tillhouse.sources.scratch import materialize

# Hosts with at most this many rules have them collected into one array, which is scanned for each URL.
LISTED_RULES = 128

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Also match comments and scripts so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)


def build_url_rules(
    spark: SparkSession, *, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """A table of ``host``, ``path`` and ``verdict`` from rules such as ``example.com/de/``."""
    parsed = [(rule.partition("/"), "block") for rule in block] + [
        (rule.partition("/"), "allow") for rule in allow
    ]
    rows = [(host, slash + path, verdict) for (host, slash, path), verdict in parsed]
    return create_literal_df(spark, rows, "host string, path string, verdict string")


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Extract the ``source`` and ``target`` of every canonical link and meta refresh redirect in ``html``.

    Relative targets are resolved against the page's ``url``. Pages with no URL or no HTML produce no links.
    """
    tags = pages.select(
        "url",
        F.explode(F.regexp_extract_all("html", F.lit(_LINK_TAG_PATTERN), 1)).alias(
            "tag"
        ),
    )
    canonical = F.when(
        _extract_attribute("rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
        _extract_attribute("href"),
    )
    redirect_url = F.regexp_extract(
        _extract_attribute("content"),
        r"""(?i)^[\s\d.]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)""",
        1,
    )
    refresh = F.when(
        F.lower(_extract_attribute("http-equiv")) == "refresh", redirect_url
    )
    target = F.replace(
        F.btrim(F.coalesce(canonical, refresh), F.lit(string.whitespace)),
        F.lit("&amp;"),
        F.lit("&"),
    )
    links = tags.filter("tag <> ''").select(
        F.col("url").alias("source"), target.alias("target")
    )
    return links.filter("source IS NOT NULL AND target <> ''").withColumn(
        "target", _resolve_url("target", "source")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    allow_covers_aliases: bool = True,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` columns based on each row's ``url``.

    A rule matches its host and all subdomains by path prefix. The longest matching rule applies, and allow rules
    win ties. A URL that matches no rule is allowed unless ``links`` (``source`` and ``target`` rows from
    :func:`extract_page_links`, crawler redirects, or both) connect it to a blocked URL. The lexicographically
    smallest such URL becomes its ``blocked_alias``. An explicit allow takes precedence: it always applies to the
    URLs it matches and, with ``allow_covers_aliases``, also stops blocks from propagating through their component.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. If the URL is
    null or has no ``://``, both are empty and the row is allowed. Alias comparison ignores the scheme and fragment.
    Duplicate rows get the same verdict, and rules or links that contain a null are ignored.
    """
    rule_index = _RuleIndex(rules)
    blocked = materialize_result(
        pages.sparkSession,
        lambda: _find_blocked_aliases(links, rule_index, allow_covers_aliases),
    )
    matched = rule_index.applied(
        pack_columns(
            pages, *_extract_host_and_path("url"), _url_key("url").alias("address")
        )
    )
    classified = lookup_join(matched, blocked, "address", "left").withColumns(
        {
            "verdict": F.expr(
                "coalesce(verdict, IF(blocked_alias IS NULL, 'allow', 'block'))"
            ),
            "blocked_alias": F.expr("IF(rule IS NULL, blocked_alias, NULL)"),
        }
    )
    return unpack_columns(
        classified, "host", "path", "rule", "verdict", "blocked_alias"
    )


class _RuleIndex:
    """Rules indexed by host. Each URL needs one lookup per distinct domain depth (label count) in the rules.

    Rules for a *hot* host, such as one serving pages for millions of users, are not collected into an array.
    Instead, its URL paths are truncated to each distinct rule path length and the prefixes are used as join keys.
    """

    def __init__(self, rules: DataFrame) -> None:
        valid_rules = (
            rules.select(_ascii_lower(F.col("host")).alias("host"), "path", "verdict")
            .dropna()
            .filter("host <> ''")
        )
        entry_expr = "struct(length(host || path) AS size, bool_or(verdict = 'allow') AS allows, host || path AS rule, path)"
        entries = materialize(
            valid_rules.groupBy("host", "path").agg(F.expr(f"{entry_expr} AS entry"))
        )
        host_stats = entries.groupBy("host").agg(
            F.expr("count(*) AS count"), F.expr("collect_set(length(path)) AS lengths")
        )
        self._crowded = materialize(
            host_stats.filter(f"count > {LISTED_RULES}").drop("count")
        )
        self._entries = entries.toDF("domain", "beginning", "entry")

        small_host_entries = lookup_join(entries, self._crowded, "host", "anti")
        by_host = small_host_entries.groupBy("host").agg(
            F.collect_list("entry").alias("rules")
        )
        self._by_host = materialize(by_host.withColumn("labels", _count_host_labels()))
        depths = (
            self._by_host.select("labels")
            .union(self._crowded.select(_count_host_labels()))
            .distinct()
        )
        self._depths = sorted(row.labels for row in depths.collect()) or [1]

    def applied(self, urls: DataFrame) -> DataFrame:
        """Add ``rule`` and ``verdict`` based on ``host`` and ``path``; both are null if no rule matches."""
        domains = urls.withColumns(
            {f"domain_{n}": F.substring_index("host", ".", -n) for n in self._depths}
        )
        lookups = {
            f"domain_{n}": self._by_host.filter(f"labels = {n}").selectExpr(
                f"host domain_{n}", f"rules rules_{n}"
            )
            for n in self._depths
        }
        if not self._crowded.isEmpty():
            lookups["host", "path"] = self._among_crowded(
                domains.select("host", "path", F.explode(F.array(*lookups)))
            )
        rule_arrays = ", ".join(
            f"coalesce({lookup.columns[-1]}, array())" for lookup in lookups.values()
        )
        best_match_expr = f"array_max(filter(concat({rule_arrays}), entry -> startswith(path, entry.path))) AS best"
        verdict_expr = "CASE best.allows WHEN true THEN 'allow' WHEN false THEN 'block' END AS verdict"
        matched = lookup_join_all(domains, lookups, "left").selectExpr(
            *urls.columns, best_match_expr
        )
        return matched.selectExpr(*urls.columns, "best.rule", verdict_expr)

    def _among_crowded(self, urls: DataFrame) -> DataFrame:
        """Return each URL's best matching hot-host rule in ``rules``, given (host, path, domain suffix) rows."""
        hot_urls = lookup_join(
            urls.toDF("host", "path", "domain"),
            self._crowded.toDF("domain", "lengths"),
            "domain",
        )
        prefixes_expr = "explode(transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))) AS beginning"
        matches = lookup_join(
            hot_urls.selectExpr("host", "path", "domain", prefixes_expr),
            self._entries,
            ("domain", "beginning"),
        )
        return materialize(
            matches.groupBy("host", "path").agg(F.expr("array(max(entry)) AS rules"))
        )


def _count_host_labels() -> Column:
    return F.size(F.split("host", r"\."))


def _find_blocked_aliases(
    links: DataFrame, rule_index: _RuleIndex, allow_covers_aliases: bool
) -> DataFrame:
    """Return ``address`` and ``blocked_alias`` for every URL in a component that a block propagates through."""
    pairs = links.select(
        _url_key("source").alias("source"), _url_key("target").alias("target")
    )
    edges = materialize(pairs.filter("source <> target").distinct())
    addresses = edges.selectExpr("explode(array(source, target)) AS address").distinct()
    nodes = materialize(addresses.withColumn("node", F.monotonically_increasing_id()))
    indexed_edges = lookup_join_all(
        edges,
        {"source": nodes.toDF("source", "a"), "target": nodes.toDF("target", "b")},
    )
    members = materialize(
        nodes.join(connected_components(indexed_edges), "node").select(
            "address", "label"
        )
    )

    urls = members.withColumn("url", F.concat(F.lit("://"), "address"))
    matched = rule_index.applied(
        urls.select("address", "label", *_extract_host_and_path("url"))
    )
    components = matched.groupBy("label").agg(
        F.expr("min(address) FILTER (WHERE verdict = 'block') AS blocked_alias"),
        F.expr(f"{allow_covers_aliases} AND bool_or(verdict <=> 'allow') AS spared"),
    )
    blocked = components.filter("blocked_alias IS NOT NULL AND NOT spared")
    return lookup_join(members, blocked, "label").select("address", "blocked_alias")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _extract_host_and_path(url: str) -> tuple[Column, Column]:
    return _ascii_lower(_extract_url_part(url, 1)).alias("host"), _extract_url_part(
        url, 2
    ).alias("path")


def _url_key(url: str) -> Column:
    """Build a page's join key from its host, path and query. The key is null if the URL has no host."""
    host = _ascii_lower(_extract_url_part(url, 1))
    path = F.coalesce(F.nullif(_extract_url_part(url, 2), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(host, F.lit("")), path, _extract_url_part(url, 3))


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract("tag", rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return F.regexp_replace(value, """^["']""", "")


def _resolve_url(target: str, base: str) -> Column:
    """Resolve ``target`` against ``base`` as a browser would, normalizing ``.`` and ``..`` path segments."""

    def with_base_prefix(pattern: str) -> Column:
        return F.concat(F.regexp_extract(base, pattern, 0), target)

    link = F.col(target)
    base_dir = F.regexp_extract(base, r"^.*?://[^/?#]*(?:[^?#]*(?=/))?", 0)
    absolute_url = (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), with_base_prefix(r"^[^:]*:"))
        .when(link.startswith("/"), with_base_prefix(r"^.*?://[^/?#]*"))
        .when(link.startswith("?"), with_base_prefix(r"^[^?#]*"))
        .when(link.startswith("#"), with_base_prefix(r"^[^#]*"))
        .otherwise(F.concat(base_dir, F.lit("/"), target))
    )
    origin, path, suffix = (
        F.regexp_extract(absolute_url, r"(?s)^(.*?://[^/?#]*)/?([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, r"/[^/]*\z", "")
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent_path)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    return F.concat(origin, F.aggregate(segments, F.lit(""), apply_segment), suffix)
