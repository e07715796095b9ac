"""Tests for URL rule matching, link extraction and block propagation to aliases. All URLs are synthetic."""

import random
from urllib.parse import urljoin

import pytest

from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.made_up import assert_columns_preserved, with_conflicting_columns
from tillhouse.llm import url_filter
from tillhouse.llm.url_filter import classify_urls, extract_page_links, build_url_rules
from tillhouse.operators.frames import create_literal_df


def collect_url_verdicts(spark, urls, links=(), **options) -> list:
    rules_df = build_url_rules(
        spark,
        block=["net/", "example.com/de/", "tie.org/"],
        allow=["Example.net/en/", "tie.org/"],
    )
    pages_df = with_conflicting_columns(
        create_literal_df(spark, zip(urls), "url string"), "verdict"
    )
    return classify_urls(
        pages_df,
        rules_df,
        create_literal_df(spark, links, "source string, target string"),
        **options,
    ).collect()


def test_longest_matching_rule_applies_to_edge_case_urls(spark):
    long_host = "a." * 20_000 + "net"
    expected = [
        (
            "HTTP://Blog.EXAMPLE.net/en/A?x=/de/#y",
            "blog.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://É.example.com/de/://net/",
            "É.example.com",
            "/de/://net/",
            "example.com/de/",
            "block",
        ),
        ("http://tie.org/\n", "tie.org", "/\n", "tie.org/", "allow"),
        (f"://{long_host}/", long_host, "/", "net/", "block"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/de/")),
    ]
    rows = collect_url_verdicts(spark, [row[0] for row in expected])
    assert sort_rows(
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ) == sort_rows(expected)
    assert_columns_preserved(rows)
    assert collect_url_verdicts(spark, []) == []


@pytest.mark.parametrize("allow_covers_aliases", [True, False])
def test_blocks_propagate_through_connected_components(
    spark, as_if_large, allow_covers_aliases
):
    rng = random.Random(3)
    rule_verdicts = {f"http://a.com/{n}": None for n in range(150)} | {
        f"http://a.net/{n}": "block" for n in range(12)
    }
    rule_verdicts |= {f"http://example.net/en/{n}": "allow" for n in range(6)}
    links = [tuple(rng.sample(sorted(rule_verdicts), 2)) for _ in range(85)] + [
        ("http://a.net/0", "http://example.net/en/0")
    ]
    rule_verdicts |= {f"http://chain.com/{n}": None for n in range(61)} | {
        "http://unlisted.net/": "block"
    }
    links += [(f"http://chain.com/{n}", f"http://chain.com/{n + 1}") for n in range(60)]
    links += [
        ("http://chain.com/60", "http://unlisted.net/"),
        ("http://a.com/0", "http://a.net/0"),
    ]

    components = {url: {url} for url in rule_verdicts}
    for a, b in links:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    def get_expected_row(url: str) -> tuple:
        is_exempt = (
            rule_verdicts[url]
            or allow_covers_aliases
            and any(rule_verdicts[alias] == "allow" for alias in components[url])
        )
        blocked_alias = (
            None
            if is_exempt
            else min(
                (
                    alias[7:]
                    for alias in components[url]
                    if rule_verdicts[alias] == "block"
                ),
                default=None,
            )
        )
        return (
            url,
            rule_verdicts[url] or ("block" if blocked_alias else "allow"),
            blocked_alias,
        )

    urls = sorted(rule_verdicts.keys() - {"http://unlisted.net/"})
    unnormalized_links = [
        (a.replace("http", "HTTPS") + "#top", b.replace("chain", "Chain"))
        for a, b in links
    ]
    edge_case_links = [
        (None, urls[0]),
        ("no url", "http://a.net/1"),
        ("no url", "http://a.com/1"),
        (urls[0], urls[0]),
    ]
    rows = collect_url_verdicts(
        spark,
        urls,
        unnormalized_links * 2 + edge_case_links,
        allow_covers_aliases=allow_covers_aliases,
    )
    assert sorted((row.url, row.verdict, row.blocked_alias) for row in rows) == [
        get_expected_row(url) for url in urls
    ]


def test_link_extraction_and_resolution_match_browser_behavior(spark):
    base_url = "https://a.com/x/y/z.html?q=/1#f"
    targets = [
        "http://b.com/",
        "//b.com/p",
        "/p?a=1&b=2",
        "p",
        "../p/./q",
        "../../../p",
        "..",
        "?page=2",
        "#top",
    ]
    pages = [
        (base_url, f'<LINK href="{target.replace("&", "&amp;")}" rel="Canonical">')
        for target in targets
    ]
    pages += [
        (
            base_url,
            "x" * 100_000
            + """<meta content="0; URL='/moved'" http-equiv=refresh><link rel=canonical href=/too>""",
        ),
        ("http://a.com", "<link rel='canonical' href=' p '>"),
        (
            base_url,
            '<!-- <link rel=canonical href=/no> --><script>"<link rel=canonical href=/no>"</script>',
        ),
        (
            base_url,
            '<link rel=stylesheet href=/no><meta http-equiv=refresh content="30"><link rel=canonical>',
        ),
        (None, "<link rel=canonical href=/no>"),
        (base_url, None),
    ]
    expected = [
        (base_url, urljoin(base_url, target)) for target in (*targets, "/moved", "/too")
    ]
    actual = collect_sorted_rows(
        extract_page_links(create_literal_df(spark, pages, "url string, html string"))
    )
    assert actual == sorted([*expected, ("http://a.com", "http://a.com/p")])


@pytest.mark.parametrize("listed_rules", [0, 12])
def test_verdicts_match_brute_force_for_hosts_with_many_rules(
    spark, monkeypatch, as_if_large, listed_rules
):
    monkeypatch.setattr(url_filter, "LISTED_RULES", listed_rules)
    rng = random.Random(8)
    hosts = ["test", "a.test", "b.a.test", "c.test"]

    def generate_path() -> str:
        return ("/" + "".join(rng.choices("xé/", k=5)))[: rng.randrange(7)]

    rules = [
        (host, generate_path(), rng.choice(["allow", "block"]))
        for host in rng.choices(hosts, [1, 20, 6, 1], k=150)
    ]
    host_path_pairs = [
        (rng.choice([*hosts, "d.b.a.test", "other"]), generate_path())
        for _ in range(300)
    ]

    def get_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_match = max(
            ((len(h + p), v == "allow", h + p, v) for h, p, v in matching_rules),
            default=(None, "allow"),
        )
        return host, path, *best_match[-2:]

    pages_df = create_literal_df(
        spark,
        [(f"http://{host}{path}",) for host, path in host_path_pairs],
        "url string",
    )
    rules_df = create_literal_df(
        spark, rules, "host string, path string, verdict string"
    )
    classified_df = classify_urls(
        pages_df, rules_df, create_literal_df(spark, [], "source string, target string")
    )
    assert collect_sorted_rows(
        classified_df, "host", "path", "rule", "verdict"
    ) == sort_rows(get_expected_row(*pair) for pair in host_path_pairs)
