"""Allow or block pages by URL, propagating blocks to the aliases of a blocked URL.

Redirects and canonical links indicate that two URLs refer to the same page. They form the edges of
a graph in which each connected component is one page. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tickloom.llm.components import connected_components
from tickloom.llm.corpus import staged
from tickloom.llm.expressions import let, lower_ascii, null_to_empty, quoted
from tickloom.operators.salting import salted_lookup_join

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|fbclid|gclid|ref)(=|$)"
# Also match comments and scripts so that tags inside them are skipped.
_LINK_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?i)^\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(null_to_empty(url), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the lowercased text between the first `://` and the path; empty without `://`."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the URL path, excluding the query and fragment."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Strip the scheme, default port, trailing slash, tracking parameters and fragment.

    Return null if the URL has no host.
    """
    host = nullif(regexp_replace(extract_host(url), r":(80|443)\z", ""), lit(""))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    path = regexp_replace(extract_path(url), r"/\z", "")
    return concat(host, path, lit("?"), array_join(parameters, "&"))


def _match_longest_rule(url: Column, rules: Sequence[UrlRule]) -> Column:
    """Return the `rule` and `verdict` of the longest matching rule. Allow rules win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a rule allows or blocks: {sorted(invalid_verdicts)}")

    def find_first_match(parts: Column) -> Column:
        matches = [
            when(
                parts[0].endswith(f".{rule.host.lower()}")
                & parts[1].startswith(rule.path),
                struct(lit(rule.host + rule.path), lit(rule.verdict)),
            )
            for rule in sorted(
                rules, key=lambda rule: (-len(rule.host + rule.path), rule)
            )
        ]
        return coalesce(*matches, lit(None)).cast(
            "struct<rule: string, verdict: string>"
        )

    return let(
        array(concat(lit("."), extract_host(url)), extract_path(url)), find_first_match
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|\S*)""", 1)
    return trim(regexp_replace(value, "^[\"']", ""))


def _extract_link_target(tag: Column) -> Column:
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)")
    is_refresh = lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    refresh_target = trim(
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1)
    )
    target = when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh, refresh_target
    )
    return replace(target, lit("&amp;"), lit("&"))


def _resolve_url(target: Column, base: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL."""

    def apply_dot_segment(directory: Column, segment: Column) -> Column:
        parent = regexp_replace(directory, r"(?<=/)[^/]*/\z", "")
        return when(segment == "..", parent).otherwise(directory)

    origin = concat(lit("http://"), extract_host(base))
    leading_dots = r"^(?:\.\.?/)*+"
    dot_segments = split(regexp_extract(target, leading_dots, 0), "/")
    base_dir = concat(regexp_replace(extract_path(base), r"/[^/]*\z", ""), lit("/"))
    directory = aggregate(dot_segments, base_dir, apply_dot_segment)
    suffix = regexp_replace(target, leading_dots, "")
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit("http:"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.startswith("?"), concat(origin, extract_path(base), target))
        .when(target.startswith("#"), base)
        .otherwise(concat(origin, directory, suffix))
    )


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return `url` and `target` for each canonical link and meta refresh redirect in `html`."""
    tags = F.filter(
        regexp_extract_all("html", lit(_LINK_TAG_PATTERN), 1),
        lambda tag: tag.rlike("(?i)canonical|refresh"),
    )
    # Use explode_outer because a plain explode makes Spark scan the HTML twice.
    target = explode_outer(transform(tags, _extract_link_target))
    links = pages.select("url", target.alias("target"))
    absolute_url = _resolve_url(col("target"), col("url"))
    return links.filter(col("target") != "").select("url", absolute_url.alias("target"))


def _propagate_blocked_urls(
    pages: DataFrame, links: DataFrame, rules: Sequence[UrlRule]
) -> DataFrame:
    """Return every `address` in a connected component that contains a blocked URL.

    `blocked_by` is the lexicographically smallest rule that blocks a URL in the component.
    """
    url, rule = col("url"), col("rule")
    endpoints = links.select(explode(array("url", "target")))
    blocked = (
        pages.select("url")
        .union(endpoints)
        .select(
            normalize_url(url).alias("node"),
            _match_longest_rule(url, rules).alias("rule"),
        )
        .filter((rule["verdict"] == "block") & col("node").isNotNull())
        .groupBy("node")
        .agg(F.min(rule["rule"]).alias("blocked_by"))
    )
    components = connected_components(
        links.select(normalize_url(url), normalize_url(col("target")))
    )
    seeds = staged(blocked.join(components, "node", "left"), "blocked")
    in_graph = col("component").isNotNull()
    min_rule = F.min("blocked_by").alias("blocked_by")
    blocked_components = seeds.filter(in_graph).groupBy("component").agg(min_rule)
    aliases = salted_lookup_join(
        components, blocked_components, ["component"], spread_by="node"
    ).dropna()
    addresses = aliases.unionByName(seeds.filter(~in_graph))
    return addresses.select(col("node").alias("address"), "blocked_by")


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `inherited_rule` to pages.

    `pages` must have `page_id`, `url` and `html` columns.

    The longest matching rule takes precedence, so an explicitly allowed URL stays allowed
    regardless of its aliases. A page with no matching rule is blocked if a rule blocks any of its
    aliases, even one that only appears as a link target; `inherited_rule` then names that rule.
    All other pages are allowed.

    URLs are aliases if they are equal after `normalize_url`, or are connected by any chain of links
    from `extract_declared_links` or `redirects`, a crawler log with `url` and `target` columns.

    A null URL, or one without `://`, has an empty host and path, no aliases, and is allowed. Null
    HTML yields no links. Duplicate rows are preserved.
    """
    links = extract_declared_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    blocked = _propagate_blocked_urls(pages, staged(links, "links"), rules)

    url = col("url")
    passthrough_columns = pages.drop(
        "host", "path", "rule", "verdict", "inherited_rule"
    ).columns
    columns_by_alias = {
        f"carried_{index}": name for index, name in enumerate(passthrough_columns)
    }
    keyed_pages = pages.select(
        *(quoted(name).alias(alias) for alias, name in columns_by_alias.items()),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        _match_longest_rule(url, rules).alias("own"),
        null_to_empty(normalize_url(url)).alias("address"),
        xxhash64("page_id", "url").alias("spread"),
    )
    inherited_rule = when(col("own").isNull(), col("blocked_by"))
    inherited_verdict = when(inherited_rule.isNull(), "allow").otherwise("block")
    return salted_lookup_join(
        keyed_pages, blocked, ["address"], spread_by="spread"
    ).select(
        *(col(alias).alias(name) for alias, name in columns_by_alias.items()),
        "host",
        "path",
        "own.rule",
        coalesce("own.verdict", inherited_verdict).alias("verdict"),
        inherited_rule.alias("inherited_rule"),
    )
