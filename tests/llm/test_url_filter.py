import random
import re
from collections import Counter
from urllib.parse import urljoin

from pyspark.sql.functions import lit

from chatweir.llm import jobs
from chatweir.llm.url_filter import classify_urls, create_rules_df
from chatweir.llm.urls import extract_aliases, resolve_url
from tests.llm.corpora import read_sample_rows, table

# All URLs in these tests are synthetic.
BLOCKED = "https://example.net/fr/1"
ALLOWED = "https://www.example.com/en/1"


def make_pages_df(spark, rows):
    return table(spark, rows, "page_id bigint, url string, html string")


def make_canonical_link(url):
    return f'<link rel="canonical" href="{url}">'


def expected_rule_match(url, rules=jobs.URL_RULES):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(suffix + prefix), action == "allow", suffix + prefix, action)
        for action, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, True, None, "allow"))[2:]


def test_rules_match_brute_force_on_edge_case_urls(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://",
            "http://com",
            "http://com/",
            "http://notcom/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://awww.example.com/en/",
            "http://a.www.example.com/en/",
        ),
        *(
            "http://example.com/EN/",
            "http://example.com/en",
            "http://example.com:80/en/",
            "http://É.net/es/",
        ),
        *(
            "http://a.net?x=/es/",
            "http://a.net#/fr/",
            "x?u=http://a.net/fr/?b#c",
            "http://a.net/es/\n://b.com/",
        ),
        "http://" + "a." * 50_000 + "net/fr/",
    ]
    rows = [(n, url, None) for n, url in enumerate(urls)]
    rows += [
        (None, BLOCKED, ""),
        (99, BLOCKED, "<" * 500_000),
        (99, BLOCKED, "<" * 500_000),
    ]
    result = classify_urls(
        make_pages_df(spark, rows), create_rules_df(spark, jobs.URL_RULES)
    ).collect()
    assert Counter(row[:5] for row in result) == Counter(
        (page_id, *expected_rule_match(url)) for page_id, url, _ in rows
    )


def test_url_verdicts_job_classifies_every_page(spark, sample_dir):
    expected = [
        (page_id, *expected_rule_match(url))
        for page_id, url in read_sample_rows(sample_dir, "pages", "page_id", "url")
    ]
    assert sorted(
        row[:5] for row in jobs.url_verdicts(spark, sample_dir).collect()
    ) == sorted(expected)


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    rows = [
        (1, "http://short.org/a", '<META HTTP-EQUIV=Refresh CONTENT="0; URL=/b#top">'),
        (2, "https://short.org/b", "x" * 300_000 + make_canonical_link(BLOCKED)),
        (3, "https://a.net/es/2", make_canonical_link("//mirror.org")),
        (4, "https://MIRROR.org/", None),
        (
            5,
            "https://both.org/",
            make_canonical_link("https://a.net/es/5") + make_canonical_link(ALLOWED),
        ),
        (6, "https://a.net/es/5", None),
        (7, ALLOWED, None),
        (8, "https://logged.org/", None),
        (
            9,
            "https://quoted.org/",
            f"<!-- {make_canonical_link(BLOCKED)} --><script>'{make_canonical_link(BLOCKED)}'</script>",
        ),
        (10, "https://short.org/b?other", None),
        (11, None, make_canonical_link(BLOCKED)),
    ]
    redirect_rows = [("http://logged.org", "https://short.org/a"), (None, BLOCKED)]
    redirects_df = spark.createDataFrame(redirect_rows, "source string, target string")
    result = classify_urls(
        make_pages_df(spark, rows), create_rules_df(spark, jobs.URL_RULES), redirects_df
    ).collect()
    assert {row.page_id for row in result if row.verdict == "block"} == {
        1,
        2,
        3,
        4,
        6,
        8,
    }
    inherited_blocks = {row.page_id: row.blocked_by for row in result if row.blocked_by}
    assert inherited_blocks == {1: "net/fr/", 2: "net/fr/", 4: "net/es/", 8: "net/fr/"}


def test_block_propagates_through_long_chains_and_large_star_graphs(spark):
    chain = [f"https://chain.org/{n}" for n in random.Random(0).sample(range(60), 60)]
    rows = [
        (n, url, make_canonical_link(target))
        for n, (url, target) in enumerate(zip(chain, [*chain[1:], BLOCKED]))
    ]
    rows += [
        (n, f"https://star.org/{n}", make_canonical_link(chain[0]))
        for n in range(60, 3000)
    ]
    result = classify_urls(
        make_pages_df(spark, rows), create_rules_df(spark, jobs.URL_RULES)
    )
    assert result.groupBy("verdict", "alias_class").count().collect() == [
        ("block", "chain.org/0", 3000)
    ]


def test_allow_takes_precedence_on_ties_and_invalid_rules_are_ignored(spark):
    rules = [
        ("block", "A.org", "/"),
        ("allow", "a.org", "/"),
        ("block", "b.org", None),
        ("drop", "org", "/"),
    ]
    rules += [("block", None, "/"), ("block", "", "")]
    rows = [
        (1, "http://a.org/", None),
        (2, "http://b.org", None),
        (3, "http://c.org/", None),
        (4, None, None),
    ]
    result = (
        classify_urls(make_pages_df(spark, rows), create_rules_df(spark, rules))
        .orderBy("page_id")
        .select("rule", "verdict")
    )
    assert result.collect() == [
        ("a.org/", "allow"),
        ("b.org", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "g?y#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "/a/../g",
        "x://y/z",
    ]
    cases = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    cases_df = spark.createDataFrame(cases, "base string, reference string")
    resolved_df = cases_df.select(resolve_url(cases_df.base, cases_df.reference))
    assert [row[0] for row in resolved_df.collect()] == [
        urljoin(*case) for case in cases
    ]


def test_only_canonical_links_and_redirects_are_aliases(spark):
    html = """<link rel=stylesheet href=/s.css><a rel="canonical" href="/a"><meta http-equiv="refresh" content="30">
        <link href='/p?a=1&amp;b=2' REL='alternate canonical' /><link rel="canonical" href="mailto:x@example.org">
        <meta content="5;url='next'" http-equiv="refresh">"""
    aliases = (
        spark.range(1)
        .select(extract_aliases(lit("http://h/d/e"), lit(html)))
        .first()[0]
    )
    assert aliases == ["http://h/p?a=1&b=2", "http://h/d/next"]


def test_handles_empty_pages_and_empty_rules(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), create_rules_df(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages_df(spark, [(1, BLOCKED, "")]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )
