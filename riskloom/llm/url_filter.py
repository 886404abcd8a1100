"""Apply URL allow/block rules and propagate blocks to URL aliases, using only built-in Spark functions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.corpus import text_or_empty, temp_column_name, with_struct_fields
from riskloom.llm.scratch import ScratchDir, keep, look_up

# Query parameters used only for traffic attribution.
TRACKING_PARAM_PATTERN = r"(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    url: str = "url",
    html: str | None = "html",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_through`` to every page.

    ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or ``block``). A rule matches its host and
    all subdomains if its path is a prefix of the URL's path. The longest match is reported in ``rule``
    and determines the verdict; allow rules win ties. A null rule path matches every path, and a rule
    without a host or a valid action is ignored.

    URLs are aliases if they are in the same connected component of the undirected link graph. Edges
    come from ``redirects`` (``source``, ``target``), canonical links and meta refresh tags in ``html``,
    and inferred canonical URLs (see ``infer_canonical_url``). A URL with no matching rule is blocked if
    an alias is blocked by a rule, reported in ``blocked_through``, and no alias is explicitly allowed.
    Aliases do not have to appear in ``pages``.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Null HTML contributes no links. Duplicate rows get the same result, and empty input gives empty output.
    """
    with ScratchDir(pages.sparkSession, "url-filter") as scratch:
        html_text = text_or_empty(html) if html else F.lit("")
        raw_links = pages.select(
            text_or_empty(url).alias("source"),
            extract_declared_targets(html_text).alias("targets"),
        )
        if redirects is not None:
            raw_links = raw_links.union(
                redirects.select(
                    text_or_empty("source"), F.array(text_or_empty("target"))
                )
            )
        links = scratch.store(_resolve_links(raw_links)).frame

        urls = links.select(
            F.explode(F.array("source", "target")).alias("url")
        ).distinct()
        url_rules = _join_best_rule(urls, rules, scratch).withColumn(
            "node", _normalize_url(F.col("url"))
        )
        components = connected_components(
            links.select(
                _normalize_url(F.col("source")), _normalize_url(F.col("target"))
            ),
            scratch,
        )
        url_components = look_up(
            scratch.store(url_rules).frame, components, ["node"]
        ).withColumn("root", F.coalesce("root", "node"))
        blocked_components = (
            url_components.filter("rule IS NOT NULL")
            .groupBy("root")
            .agg(
                F.bool_or("allowed").alias("excused"),
                F.min("rule").alias("blocked_through"),
            )
            .filter("NOT excused")
        )
        annotated_urls = look_up(
            url_components, scratch.store(blocked_components.drop("excused")), ["root"]
        )
        join_key = temp_column_name(pages)
        verdicts = annotated_urls.filter(
            "rule IS NOT NULL OR blocked_through IS NOT NULL"
        ).select(
            F.col("url").alias(join_key),
            F.struct("rule", "allowed", "blocked_through").alias(f"{join_key}found"),
        )
        verdicts = keep(verdicts, "url-verdicts")

    rule_match = F.col(f"{join_key}found")
    result = F.struct(
        extract_host(F.col(join_key)).alias("host"),
        extract_path(F.col(join_key)).alias("path"),
        rule_match.rule.alias("rule"),
        F.when(rule_match.isNull() | rule_match.allowed, "allow")
        .otherwise("block")
        .alias("verdict"),
        F.when(rule_match.rule.isNull(), rule_match.blocked_through).alias(
            "blocked_through"
        ),
    )
    return with_struct_fields(
        look_up(pages.withColumn(join_key, text_or_empty(url)), verdicts, [join_key]),
        result,
    ).drop(join_key, f"{join_key}found")


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lowercasing ASCII letters."""
    return _ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def infer_canonical_url(url: Column) -> Column:
    """Return the HTTPS URL without a ``www.`` or ``m.`` prefix, trailing slash, index file or tracking parameters."""
    host = F.regexp_replace(extract_host(url), r"^(www|m)\.(?=[^.]+\.)", "")
    path = F.regexp_replace(extract_path(url), r"/(index\.html?)?\z", "")
    query_params = F.filter(
        F.split(_extract_query(url), "&"),
        lambda param: ~param.rlike(f"^{TRACKING_PARAM_PATTERN}"),
    )
    query = F.nullif(F.array_join(query_params, "&"), F.lit(""))
    return F.concat_ws(
        "?",
        F.concat(F.lit("https://"), host, F.when(path == "", "/").otherwise(path)),
        query,
    )


def extract_declared_targets(html: Column) -> Column:
    """Extract the unresolved targets of canonical links and meta refresh tags, ignoring comments and scripts."""
    skip_pattern = r"<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
    tags = F.regexp_extract_all(
        html, F.lit(rf"(?is){skip_pattern}|(<(?:link|meta)\s[^<>]*>)"), 1
    )

    def extract_attribute(tag: Column, name: str) -> Column:
        value = F.regexp_extract(
            tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", 1
        )
        return F.btrim(value, F.lit("\"' \t\r\n"))

    def extract_target(tag: Column) -> Column:
        refresh_url = F.regexp_extract(
            extract_attribute(tag, "content"),
            r"""(?i)[;,]\s*(?:url\s*=\s*)?["']?([^"']*)""",
            1,
        )
        return F.when(
            extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|$)"),
            extract_attribute(tag, "href"),
        ).when(F.lower(extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)

    references = F.transform(
        F.filter(tags, lambda tag: tag.rlike("(?i)canonical|refresh")), extract_target
    )
    return F.transform(
        references, lambda reference: F.replace(reference, F.lit("&amp;"), F.lit("&"))
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve a reference against its base URL. Return null if it is empty, fragment-only or like ``mailto:``."""
    origin = F.regexp_extract(base, "(?s)^.*?://[^/?#]*", 0)
    base_dir = F.regexp_extract(extract_path(base), "(?s)^(.*)/", 1)
    relative_path = F.regexp_replace(reference, r"^(?:\./)++", "")
    levels_up = (
        F.length(F.regexp_extract(relative_path, r"^(?:\.\./)*+", 0)) / 3
    ).cast("int")
    parent_dir = F.substring_index(base_dir, "/", 1)
    depth = F.regexp_count(base_dir, F.lit("/")) + 1 - levels_up
    parent_dir = F.when(
        depth > 1, F.array_join(F.slice(F.split(base_dir, "/"), 1, depth), "/")
    ).otherwise(parent_dir)
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike(r"^([A-Za-z][A-Za-z0-9+.-]*:|#|\z)"), None)
        .when(reference.startswith("//"), F.concat(F.lit("https:"), reference))
        .when(reference.startswith("/"), F.concat(origin, reference))
        .when(
            reference.startswith("?"), F.concat(origin, extract_path(base), reference)
        )
        .otherwise(
            F.concat(
                origin,
                parent_dir,
                F.lit("/"),
                F.substr(relative_path, 3 * levels_up + 1),
            )
        )
    )


def _resolve_links(raw_links: DataFrame) -> DataFrame:
    """Return ``(source, target)`` edges, with at least one row for every source that has a host."""
    source = F.col("source")
    targets = F.array_append(
        F.transform("targets", lambda target: resolve_url(source, target)),
        infer_canonical_url(source),
    )
    links = raw_links.filter(extract_host(source) != "").select(
        "source", F.explode(targets).alias("target")
    )
    return links.filter(extract_host(F.col("target")) != "")


def _join_best_rule(
    urls: DataFrame, rules: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Return ``(url, rule, allowed)``. Host suffixes are the join key, so this scales to millions of rules."""
    valid_rules = scratch.store(
        rules.filter("host != '' AND action IN ('allow', 'block')").select(
            _ascii_lower(F.col("host")).alias("ending"),
            text_or_empty("path").alias("prefix"),
            (F.col("action") == "allow").alias("allowed"),
        )
    )
    (max_labels,) = valid_rules.frame.selectExpr(
        "coalesce(max(size(split(ending, '[.]'))), 1)"
    ).first()
    parsed_urls = urls.select(
        "url",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
    )
    host_suffixes = F.array(
        *[
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, max_labels + 1)
        ]
    )
    candidates = parsed_urls.withColumn(
        "tried", F.explode(F.array_distinct(host_suffixes))
    )
    matches = candidates.join(
        valid_rules.for_join(),
        F.expr("tried = ending AND startswith(path, prefix)"),
        "left",
    )
    best_rule = F.expr(
        "max(struct(length(ending || prefix) AS size, allowed, ending || prefix AS rule))"
    )
    return (
        matches.groupBy("url")
        .agg(best_rule.alias("best"))
        .select("url", "best.rule", "best.allowed")
    )


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to a comparison key that ignores the scheme, user info, default port and fragment."""
    host = F.regexp_replace(
        F.substring_index(extract_host(url), "@", -1), r"\.?(:80|:443)?\z", ""
    )
    return F.concat(
        host,
        F.regexp_replace(extract_path(url), r"^/\z", ""),
        F.lit("?"),
        _extract_query(url),
    )


def _extract_query(url: Column) -> Column:
    return F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
