"""Apply allow and block rules to URLs and propagate the verdicts to their aliases.

A blocklist is easily bypassed by an alternative URL for the same page. Redirects and canonical links
identify such aliases, so their connected components are equivalence classes of URLs. A verdict on
one member is propagated to the members that match no rule themselves.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    when,
)

from chatweir.llm.corpus import ascii_lower
from chatweir.llm.urls import normalize_url, extract_aliases, extract_host, extract_path
from chatweir.operators.graphs import connected_components
from chatweir.operators.joins import join_lookup, join_salted, with_group_totals
from chatweir.session import materialize_as_table, scratch_tables

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a few ``(action, host, path)`` rules. Prefer reading long lists from a table."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    rows = rows.cast("array<struct<action string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, alias_class, blocked_by)`` for each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. ``rules`` holds any number of ``(action, host, path)``
    rows, each matching its host and all subdomains by path prefix. The longest matching rule applies,
    and ``allow`` wins ties. Aliases come from the pages' canonical links and refresh tags, and from
    two-column ``redirects`` of absolute URLs, such as a crawler's log. Aliases need not have been crawled.

    A page with no matching rule is blocked if its ``alias_class`` contains a blocked URL and no explicitly
    allowed one; ``blocked_by`` then holds the blocked URL's rule. Otherwise the page is allowed.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no alias. Null HTML declares
    no aliases, and HTML is never truncated. Every row is classified, including duplicates and rows with a
    null id. Rules without a host or a known action are ignored; a null path matches all paths. Other columns
    are ignored, regardless of name. Empty ``pages`` gives an empty result, and empty ``rules`` allows all pages.
    """
    with scratch_tables(pages.sparkSession) as store:
        targets = extract_aliases(col("url"), col("html")).alias("targets")
        crawled = store(
            pages.select(
                monotonically_increasing_id().alias("row"), "page_id", "url", targets
            )
        )
        links = crawled.select("url", explode("targets").alias("target"))
        if redirects is not None:
            links = links.union(redirects)

        linked_urls = links.select(
            explode(array("url", "target")).alias("url")
        ).distinct()
        url_rules = materialize_as_table(
            _with_matching_rule(
                crawled.drop("targets").unionByName(linked_urls, True), rules
            )
        )
        components = connected_components(
            links.select(normalize_url(col("url")), normalize_url(col("target")))
        )

    joined = join_salted(
        url_rules.filter("row is not null"),
        _resolve_alias_verdicts(components, url_rules),
        ["address"],
        "row",
        "left",
    )
    inherited_rule = when(col("action").isNull(), col("blocked_by"))
    verdict = coalesce(
        "action", when(inherited_rule.isNotNull(), BLOCK).otherwise(ALLOW)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "alias_class",
        inherited_rule.alias("blocked_by"),
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Parse each ``url`` and look up its ``rule`` and ``action`` with an equi-join on host suffixes."""
    rules = rules.filter(col("action").isin(ALLOW, BLOCK) & (col("host") != "")).select(
        "action",
        ascii_lower(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
    )
    max_labels = rules.agg(F.max(_label_count(col("suffix")))).first()[0] or 1
    url = col("url")
    parsed = urls.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "address": normalize_url(url),
        }
    ).drop("url")
    depths = sequence(lit(1), least(_label_count(col("host")), lit(max_labels)))
    suffix = expr("substring_index(host, '.', -depth)")
    suffixes = parsed.withColumn("depth", explode(depths)).withColumn("suffix", suffix)
    matches = join_lookup(
        suffixes,
        rules,
        ["suffix"],
        "left",
        col("path").startswith(col("prefix")),
        "address",
    )

    rule = concat("suffix", "prefix")
    precedence = struct(
        length(rule), col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy(*parsed.columns).agg(F.max(precedence).alias("best"))
    return best_matches.select(*parsed.columns, "best.rule", "best.action")


def _label_count(host: Column) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _resolve_alias_verdicts(components: DataFrame, url_rules: DataFrame) -> DataFrame:
    """Return ``(address, alias_class, blocked_by)`` for each address that has an alias."""
    class_aggs = [
        bool_or("allowed").alias("class_allowed"),
        F.min("blocked_by").alias("class_rule"),
    ]
    verdicts = (
        url_rules.filter("rule is not null")
        .groupBy("address")
        .agg(
            bool_or(col("action") == ALLOW).alias("allowed"),
            F.min(when(col("action") == BLOCK, col("rule"))).alias("blocked_by"),
        )
    )
    members = (
        components.toDF("address", "alias_class")
        .join(verdicts, "address", "left")
        .fillna({"allowed": False})
    )
    blocked_by = when(~col("class_allowed"), col("class_rule")).alias("blocked_by")
    return with_group_totals(members, ["alias_class"], class_aggs, "address").select(
        "address", "alias_class", blocked_by
    )
