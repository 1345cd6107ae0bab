"""URL blocklists and allowlists that follow redirects and canonical links, using only DataFrame operations.

A blocked site is often reachable through another URL. Redirects and canonical links identify
addresses of the same resource, and the connected components of those links propagate a decision
about one address to all its aliases.

An *address* is a normalized URL: no scheme or fragment, and an ASCII-lowercased host.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adloom.llm.components import connected_components
from adloom.llm.expressions import ascii_lower, null_to_empty
from adloom.operators.keyed import broadcast_if_few
from adloom.workspace import materialize, create_scratch_folder

ALLOW, BLOCK = "allow", "block"

# Query parameters that only track the traffic source, and host prefixes that only select a layout.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|msclkid|ref|referrer)(=|$)"
MIRROR_PREFIX_PATTERN = r"^(www|m|amp)\.(?=[^.]+\.)"

_ATTRIBUTE_ASSIGNMENT_PATTERN = r"""\s*=\s*["']?"""
_TARGET_URL_PATTERN = r"""([^\s"'<>]+)"""
_CANONICAL_LINK_PATTERN = rf"(?i)<link\b(?=[^<>]*\srel{_ATTRIBUTE_ASSIGNMENT_PATTERN}canonical\b)[^<>]*?\shref{_ATTRIBUTE_ASSIGNMENT_PATTERN}{_TARGET_URL_PATTERN}"
_META_REFRESH_PATTERN = rf"(?i)<meta\b(?=[^<>]*\shttp-equiv{_ATTRIBUTE_ASSIGNMENT_PATTERN}refresh\b)[^<>]*?\burl{_ATTRIBUTE_ASSIGNMENT_PATTERN}{_TARGET_URL_PATTERN}"


def build_rule_table(
    spark: SparkSession, block: Iterable[str] = (), allow: Iterable[str] = ()
) -> DataFrame:
    """Rules written like ``example.com/de/`` as a table of ``host``, ``path`` and ``action``."""
    parsed_rules = [
        (*rule.partition("/"), action)
        for action, rules in ((BLOCK, block), (ALLOW, allow))
        for rule in rules
    ]
    rules = [
        F.struct(F.lit(host), F.lit(slash + path), F.lit(action))
        for host, slash, path, action in parsed_rules
    ]
    rule_array = F.array(*rules).cast(
        "array<struct<host: string, path: string, action: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rule_array))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign each page an allow or block ``verdict``, with the ``rule`` or ``alias_rule`` that determined it.

    ``pages`` has ``page_id``, ``url`` and ``html``. ``rules`` has the schema of :func:`build_rule_table`
    and may be any size. A rule matches its host and all subdomains by path prefix. The longest matching
    rule applies, and allow wins ties. A page with no matching rule is blocked if an alias is blocked
    and none is explicitly allowed. Aliases are linked by the crawl's ``redirects`` (``url``,
    ``target``), by canonical links and meta refreshes in the HTML, and by differing only in
    tracking parameters or a mirror prefix. ``alias_group`` is the minimum address in the group.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed.
    Null HTML contributes no links, and HTML is never truncated. Every input row produces one output
    row, even with a duplicate or null id. Rules without a host or action and redirects with a null
    endpoint are ignored, and a null rule path matches every path. Other columns are ignored. Empty
    input produces empty output, and without rules all pages are allowed.
    """
    address = F.col("address")
    declared_urls = F.array(
        *[
            F.regexp_extract(null_to_empty("html"), pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        ]
    )
    parsed_pages = materialize(
        pages.select(
            "page_id",
            _normalize_url(F.col("url")).alias("address"),
            F.array_remove(declared_urls, "").alias("declared"),
        )
    )
    targets = F.array_append(
        F.transform("declared", lambda target: _resolve_link(address, target)),
        _strip_mirror_and_tracking(address),
    )
    links = parsed_pages.select(
        address.alias("source"), F.explode(targets).alias("target")
    )
    if redirects is not None:
        links = links.union(
            redirects.select(
                _normalize_url(F.col("url")), _normalize_url(F.col("target"))
            )
        )
    links = links.filter((F.col("source") != "") & (F.col("target") != ""))
    aliases = connected_components(links).toDF("address", "alias_group")

    with create_scratch_folder(pages.sparkSession) as folder:
        addresses = parsed_pages.select("address").unionByName(
            aliases, allowMissingColumns=True
        )
        address_rules = materialize(_with_best_rule(addresses, rules), folder)
        # Allow sorts before block, and so takes precedence in a group.
        inherited_rule = F.min(F.struct("action", "rule")).alias("inherited")
        group_rules = materialize(
            address_rules.dropna().groupBy("alias_group").agg(inherited_rule), folder
        )
        with_aliases = address_rules.filter(F.col("alias_group").isNotNull()).join(
            broadcast_if_few(group_rules), "alias_group", "left"
        )
        without_aliases = address_rules.filter(
            F.col("alias_group").isNull() & F.col("rule").isNotNull()
        )
        decisions = materialize(
            with_aliases.unionByName(without_aliases, allowMissingColumns=True)
        )
    return parsed_pages.join(broadcast_if_few(decisions), "address", "left").select(
        "page_id",
        _extract_host(address).alias("host"),
        _path(address).alias("path"),
        "rule",
        F.coalesce("action", "inherited.action", F.lit(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("inherited.rule")).alias("alias_rule"),
        "alias_group",
    )


def _with_best_rule(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct ``address`` with its ``alias_group`` and best-matching ``rule`` and ``action``, if any."""
    rules = rules.filter((F.col("host") != "") & F.col("action").isNotNull()).select(
        ascii_lower(F.col("host")).alias("domain"),
        null_to_empty("path").alias("prefix"),
        "action",
    )
    domain_depth = F.size(F.split("domain", r"\."))
    invalid_action_expr = F.when(~F.col("action").isin(ALLOW, BLOCK), F.col("action"))
    rule_count, max_depth, invalid_action = rules.agg(
        F.count("*"), F.max(domain_depth), F.max(invalid_action_expr)
    ).first()
    if invalid_action is not None:
        raise ValueError(
            f"a rule's action must be {ALLOW!r} or {BLOCK!r}, not {invalid_action!r}"
        )

    address = F.col("address")
    parent_domains = [
        F.substring_index(_extract_host(address), ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    ]
    matches_rule = (F.col("parent") == F.col("domain")) & _path(address).startswith(
        F.col("prefix")
    )
    rule = F.concat("domain", "prefix")
    precedence = F.when(
        rule.isNotNull(), F.struct(-F.length(rule), "action", rule.alias("rule"))
    )
    return (
        addresses.withColumn(
            "parent", F.explode(F.array_distinct(F.array(*parent_domains)))
        )
        .join(broadcast_if_few(rules, rule_count), matches_rule, "left")
        .groupBy("address")
        .agg(F.max("alias_group").alias("alias_group"), F.min(precedence).alias("best"))
        .select("address", "alias_group", "best.rule", "best.action")
    )


def _normalize_url(url: Column) -> Column:
    pattern = r"://([^/?#]*)([^#]*)"
    return null_to_empty(
        F.concat(
            ascii_lower(F.regexp_extract(url, pattern, 1)),
            F.regexp_extract(url, pattern, 2),
        )
    )


def _extract_host(address: Column) -> Column:
    return F.regexp_extract(address, r"^[^/?]*", 0)


def _path(address: Column) -> Column:
    return F.regexp_extract(address, r"^[^/?]*([^?]*)", 1)


def _strip_mirror_and_tracking(address: Column) -> Column:
    """Remove the mirror prefix and tracking parameters from an address."""
    parameters = F.split(F.regexp_extract(address, r"(?s)\?(.*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda parameter: ~parameter.rlike(TRACKING_PARAMETER_PATTERN)
        ),
        "&",
    )
    host_and_path = F.concat(
        F.regexp_replace(_extract_host(address), MIRROR_PREFIX_PATTERN, ""),
        _path(address),
    )
    return F.concat_ws("?", host_and_path, F.when(query != "", query))


def _resolve_link(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the page address ``base``."""
    link = F.substring_index(F.replace(href, F.lit("&amp;"), F.lit("&")), "#", 1)
    base_dir = F.when(link.startswith("/"), "").otherwise(
        F.regexp_extract(_path(base), r"(?s)^(.*)/", 1)
    )
    segments = F.split(
        F.concat_ws("/", base_dir, F.regexp_extract(link, r"^/?([^?]*)", 1)), "/"
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return (
        F.when(link == "", base)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), _normalize_url(link))
        .when(link.startswith("//"), _normalize_url(F.concat(F.lit(":"), link)))
        .when(link.startswith("?"), F.concat(_extract_host(base), _path(base), link))
        .otherwise(
            F.concat(_extract_host(base), path, F.regexp_extract(link, r"\?.*", 0))
        )
    )
