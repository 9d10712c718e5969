"""Rule-based URL filtering that propagates blocks to the aliases of a blocked URL.

Addresses connected by redirects or canonical links serve the same content. They form the connected components of
a link graph, and blocking any address blocks its whole component, except for addresses that a rule explicitly
allows. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creaseline.llm.expressions import ascii_lower, bind_once
from creaseline.operators.components import connected_components
from creaseline.operators.lookup import Lookup, join_lookups
from creaseline.sources.workspace import checkpoint

ALLOW, BLOCK = "allow", "block"

# Capture groups: scheme, host, path, query.
_URL_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)(\?[^#]*)?"
# Comments and scripts are matched only so that their contents are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?\s*canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?[;,]\s*url\s*=\s*["']?([^"'\s]+)"""
# (pattern, replacement) pairs that strip the parts of an address that don't affect the content served.
_CANONICALIZATION_RULES = (
    (r"^(?:[^/]*@)?(?:(?:www|m)\.(?=[^/.]+\.[^/]))?([^/]+?)\.?(?::80|:443)?/", "$1/"),
    (r"^([^?]*/)index\.(?:html?|php)(?![^?])", "$1"),
    (r"(?<=[?&])(?:utm_\w++|fbclid|gclid)=[^&]*+&?", ""),
    (r"[?&]\z", ""),
)


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Rules such as ``("block", "example.org/es/")`` as the table (action, host, path) that :func:`decide` takes."""
    pairs = F.lit([list(rule) for rule in rules]).cast("array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(F.explode(pairs).alias("pair"))
    host = "substring_index(pair[1], '/', 1)"
    return pairs_df.selectExpr(
        "pair[0] AS action",
        f"{host} AS host",
        f"substr(pair[1], length({host}) + 1) AS path",
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    usual_redirects: bool = True,
) -> DataFrame:
    """Return the ``host``, ``path``, matching ``rule`` and ``verdict`` for each row of ``pages`` (page_id, url, html).

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence; ties go to allow
    rules, then to the longer host. A page with no matching rule is blocked if one of its aliases is blocked, with
    that alias's rule in ``alias_rule``; otherwise it is allowed. ``alias_group`` is the first address among the
    page's aliases. Links come from canonical and refresh tags and from the optional crawl log ``redirects``
    (url, target); their endpoints need not be in ``pages``. With ``usual_redirects``, each page is also assumed to
    redirect to its address without user info, default port, mirror prefix, index file and tracking parameters.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases, and is allowed. Null or
    empty HTML has no links, and long HTML is not truncated. Duplicate rows are preserved. Rules with a null field, an
    empty host or an unknown action are ignored, as are extra columns. Empty input returns no rows.
    """
    pages = checkpoint(
        pages.select(
            "page_id", "url", _extract_declared_aliases(F.col("html")).alias("targets")
        )
    )
    links = pages.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.select(
        _url_to_address(F.col("url")).alias("a"),
        _url_to_address(_resolve_url("url", "target")).alias("b"),
    )
    if usual_redirects:
        links = links.union(
            pages.select(_url_to_address(F.col("url")).alias("a")).withColumn(
                "b", bind_once(F.col("a"), _canonicalize_address)
            )
        )
    aliases = connected_components(links)
    rule_index = _RuleIndex(rules)

    blocked_nodes = rule_index.best_rule(
        aliases.table, F.concat(F.lit("://"), "node")
    ).filter(F.col("action") == BLOCK)
    blocked_components = Lookup.saved(
        blocked_nodes.groupBy("component").agg(F.min("rule").alias("rule")), "component"
    )
    page_rules = rule_index.best_rule(pages.select("page_id", "url"), F.col("url"))
    page_rules = page_rules.withColumn("address", _url_to_address(F.col("url")))
    page_rules = join_lookups(
        page_rules, aliases.by("address", alias_group="component")
    )
    page_rules = join_lookups(
        page_rules, blocked_components.by("alias_group", alias_rule="rule")
    )
    verdict = F.coalesce(
        "action", F.when(F.isnotnull("alias_rule"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    inherited_rule = F.when(F.isnull("rule"), F.col("alias_rule")).alias("alias_rule")
    return page_rules.select(
        "page_id", "host", "path", "rule", verdict, inherited_rule, "alias_group"
    )


class _RuleIndex:
    """Matches rules using only equi-joins, so the cost per page doesn't grow for hosts with many rules and pages."""

    def __init__(self, rules: DataFrame):
        valid_rules = rules.filter(
            F.col("action").isin(ALLOW, BLOCK)
            & (F.col("host") != "")
            & F.isnotnull("path")
        )
        deduped = valid_rules.groupBy(
            ascii_lower(F.col("host")).alias("host"), "path"
        ).agg(F.min("action").alias("action"))
        self._rules = Lookup.saved(deduped, "host", "path")
        hosts = self._rules.table.groupBy("host").agg(
            F.collect_set(F.length("path")).alias("path_lengths")
        )
        self._hosts = Lookup(hosts, "host", size_in_bytes=self._rules.size)
        self._most_labels = (
            self._rules.table.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1
        )

    def best_rule(self, df: DataFrame, url: Column) -> DataFrame:
        """Add the ``host`` and ``path`` of ``url``, and the best-matching ``rule`` and its ``action``."""
        df = df.withColumns(
            {"host": _extract_host(url), "path": _extract_url_part(url, 3)}
        )
        domains = df.select(
            "host", "path", F.explode(self._domains(F.col("host"))).alias("domain")
        )
        prefixes = join_lookups(
            domains, self._hosts.by("domain", path_lengths="path_lengths")
        ).withColumn(
            "prefix",
            F.explode(
                F.transform("path_lengths", lambda length: F.left("path", length))
            ),
        )
        matched = join_lookups(
            prefixes, self._rules.by("domain", "prefix", action="action")
        ).filter(F.isnotnull("action"))
        rule = F.concat("domain", "prefix").alias("rule")
        precedence = F.struct(
            F.length(rule), F.col("action") == ALLOW, F.length("domain"), rule, "action"
        )
        best_matches = matched.groupBy("host", "path").agg(
            F.max(precedence).alias("best")
        )
        rule_lookup = Lookup.saved(
            best_matches.select("host", "path", "best.rule", "best.action"),
            "host",
            "path",
        )
        return join_lookups(
            df, rule_lookup.by("host", "path", rule="rule", action="action")
        )

    def _domains(self, host: Column) -> Column:
        """Return the host's domain suffixes, from one label up to the maximum label count of any rule."""

        def build_suffixes(labels: Column) -> Column:
            counts = F.sequence(
                F.lit(1), F.least(F.size(labels), F.lit(self._most_labels))
            )
            return F.transform(
                counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
            )

        return bind_once(F.split(host, r"\."), build_suffixes)


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))


def _extract_host(url: Column | str) -> Column:
    return ascii_lower(_extract_url_part(url, 2))


def _url_to_address(url: Column) -> Column:
    """Convert a URL to a graph node id by dropping its scheme and fragment. Return null if it has no host."""

    def build_address(full_url: Column) -> Column:
        path = F.coalesce(
            F.nullif(_extract_url_part(full_url, 3), F.lit("")), F.lit("/")
        )
        return F.concat(
            F.nullif(_extract_host(full_url), F.lit("")),
            path,
            _extract_url_part(full_url, 4),
        )

    return bind_once(url, build_address)


def _canonicalize_address(address: Column) -> Column:
    """Strip the parts of an address that servers commonly remove with a redirect."""
    for pattern, replacement in _CANONICALIZATION_RULES:
        address = F.regexp_replace(address, pattern, replacement)
    return address


def _extract_declared_aliases(html: Column) -> Column:
    """Extract the unresolved targets of the page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            F.regexp_extract(tag, _CANONICAL_PATTERN, 1),
            F.regexp_extract(tag, _REFRESH_PATTERN, 1),
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(
            F.regexp_extract_all(html, F.lit(_LINK_TAG_PATTERN)), extract_target
        ),
        "",
    )


def _resolve_url(base_col: str, target_col: str) -> Column:
    """Resolve the link in ``target_col`` to an absolute URL, relative to the page URL in ``base_col``."""
    link = F.col(target_col)
    base_path = _extract_url_part(base_col, 3)
    link_path = F.regexp_extract(link, "^[^?#]*", 0)
    base_dir = F.left(
        base_path, F.length(base_path) - F.length(F.substring_index(base_path, "/", -1))
    )
    merged_path = (
        F.when(link_path == "", base_path)
        .when(link.startswith("/"), link_path)
        .otherwise(F.concat(F.when(base_dir == "", "/").otherwise(base_dir), link_path))
    )
    suffix = F.when(link.rlike("^(#|$)"), _extract_url_part(base_col, 4)).otherwise(
        F.substr(link, F.length(link_path) + 1)
    )
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .otherwise(
            F.concat(
                F.lit("://"),
                _extract_url_part(base_col, 2),
                _remove_dot_segments(merged_path),
                suffix,
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        child = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
