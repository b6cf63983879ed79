import re
from collections import Counter
from itertools import product

import pytest

from millpond.llm import queries, url_filter
from millpond.llm.url_filter import classify_urls, create_rules_df
from tests.llm.corpus import table, with_conflicting_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string"
COLUMNS = ["page_id", "host", "path", "rule", "verdict"]

# All of these URLs are synthetic test data.
RULES = [
    *queries.URL_RULES,
    ("allow", "A.example.com", "/de/x"),
    ("block", "b.example.org", ""),
    ("allow", "é.net", "/É"),
    ("block", "org", "/fr/"),
]
HOSTS = [
    "net",
    "Example.NET",
    "a.example.com",
    "notexample.net",
    "x.b.example.org",
    "É.net",
    "é.net",
]
HOSTS += ["", ".net", "net."]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/1",
    "/de/x.html",
    "/de/y",
    "/fr/?/en/",
    "/Été",
    "?/en/",
    "#/",
    "/en/\n#a",
]
EDGE_CASE_URLS = [None, "", "example.net/en/", "://", "a://b://net/", "http://net:80/"]
EDGE_CASE_URLS += ["x://" + "a." * 5000 + "net" + "/b" * 9999]


def compute_reference_verdict(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    path = re.split("[?#]", without_scheme[len(host) :])[0]
    host = host.encode().lower().decode()
    matching_rules = [
        (len(domain + prefix), verdict == "block", domain.lower() + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain.lower()}") and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


@pytest.mark.parametrize(
    "prefix_bytes", [4, 0], ids=["short prefixes", "all prefixes collide"]
)
def test_verdicts_match_brute_force_reference(spark, monkeypatch, prefix_bytes):
    monkeypatch.setattr(url_filter, "HASH_PREFIX_BYTES", prefix_bytes)
    pages = list(
        enumerate(
            [
                *(f"https://{host}{path}" for host, path in product(HOSTS, PATHS)),
                *EDGE_CASE_URLS,
            ]
        )
    )
    pages += [pages[1], (None, "http://net/")]
    rules = create_rules_df(
        spark, [*RULES, *RULES, ("block", None, "/"), (None, "com", "/")]
    )
    classified = classify_urls(
        with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)), rules
    )
    assert to_multiset(classified, *COLUMNS) == Counter(
        (page_id, *compute_reference_verdict(url, RULES)) for page_id, url in pages
    )
    assert to_multiset(classified, "digest") == {("own digest",): len(pages)}


def test_empty_rules_use_default_and_empty_input_returns_no_rows(spark):
    classified = classify_urls(
        table(spark, [(1, "http://a/b")], PAGES_SCHEMA),
        create_rules_df(spark, []),
        default="block",
    )
    assert to_multiset(classified, *COLUMNS) == {(1, "a", "/b", None, "block"): 1}
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), create_rules_df(spark, RULES)
        ).count()
        == 0
    )


@pytest.mark.parametrize("rule", [("maybe", "net", "/"), ("block", "net", "/" * 3000)])
def test_invalid_rule_raises(spark, rule):
    with pytest.raises(ValueError, match="1 rules"):
        classify_urls(table(spark, [], PAGES_SCHEMA), create_rules_df(spark, [rule]))


def test_query_prunes_html_column_and_avoids_python_udfs(spark, data_root, capsys):
    pages = (
        queries.read_corpus_table(spark, f"{data_root}/sf0.01", "pages")
        .select("page_id", "url")
        .collect()
    )
    classified = queries.url_verdicts(spark, f"{data_root}/sf0.01")
    assert to_multiset(classified) == Counter(
        (page_id, *compute_reference_verdict(url, queries.URL_RULES))
        for page_id, url in pages
    )
    classified.explain("formatted")
    assert not re.search(
        "html|Python|Arrow|Pandas|RDD|NestedLoop", capsys.readouterr().out
    )
