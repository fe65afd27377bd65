"""Tests for URL rules and the path-template tree, using synthetic hosts."""

from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import sort_rows, collect_rows
from wattledger.llm.corpus import read_corpus_table
from wattledger.llm.queries import URL_RULES, url_verdicts
from wattledger.llm.url_filter import UrlRule, classify_urls

PAGE_SCHEMA = "page_id bigint, url string, spam boolean"


def reference_match_rule(url: str | None, rules) -> tuple:
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    best_rule = max(
        matching_rules, key=lambda r: (len(r.host + r.path), r.verdict), default=None
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule.verdict if best_rule else "allow",
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        *("https://A.Example.ORG/en/12?x=/es/", "http://example.org/en/2", "x://org/"),
        *("http://example.org/ES/", "http://example.org:80/es/"),
        *("http://badexample.org/es/", "http://example.org"),
        *(
            "http://a.com/de/#/fr/",
            "http://a.com/fr/\nx",
            "http://É.com?u=http://b.com/de/",
        ),
        *(
            "http://tie.net/a",
            "example.org/es/",
            "",
            None,
            "://",
            "http://a.net" + "/deep" * 3000,
        ),
    ]
    pages = [
        (i, url, None) for i, url in [*enumerate(urls), (0, urls[0]), (None, None)]
    ]
    rules = [UrlRule("block", "net", "/a"), *URL_RULES, UrlRule("allow", "net", "/a")]
    classified_df = classify_urls(create_documents_df(spark, pages, PAGE_SCHEMA), rules)
    expected = sort_rows(
        (page_id, *reference_match_rule(url, rules)) for page_id, url, _ in pages
    )
    assert (
        collect_rows(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_templates_generalize_paths_merge_branches_and_block_spam(any_size):
    slugs = iter(generate_text(1, 500).split())
    labeled_urls = [
        *((f"blog.test/post/{n}", False) for n in range(400)),
        *((f"blog.test/tag/{next(slugs)}", True) for _ in range(30)),
        ("blog.test/misc/1", True),
        *((f"blog.test/misc/{n}", None) for n in range(2, 5)),
        # None of these branches has enough labels to be blocked on its own.
        *((f"shop.test/{name}/{n}", True) for name in "abcdefgh" for n in range(3)),
        *((f"shop.test/item/{n}", False) for n in range(100)),
        # These two branches have the same overall spam rate but opposite labels per subpath.
        *(
            (f"wiki.test/en/{page}", page == "talk")
            for page in ("talk", "read")
            for _ in range(30)
        ),
        *(
            (f"wiki.test/fr/{page}", page == "read")
            for page in ("talk", "read")
            for _ in range(30)
        ),
    ]
    unlabeled_cases = {
        "blog.test/tag/never-seen": ("block", "/~2/*"),
        "blog.test/post/98765?ref=1": ("allow", "/post/<n>"),
        "other.test/tag/never-seen": ("allow", "/*/*"),
        "shop.test/c/77": ("block", "/~2/<n>"),
        "shop.test/item/0123456789abcdef0123": ("allow", "/item/*"),
        "shop.test/d/7": ("allow", "/~2/<n>"),
        "wiki.test/en/talk": ("block", "/en/talk"),
        "wiki.test/fr/talk": ("allow", "/fr/talk"),
        "blog.test/misc/9": ("allow", "/~2/<n>"),
    }
    pages = [(i, f"https://{url}", None) for i, url in enumerate(unlabeled_cases)]
    pages += [
        (100 + i, f"https://{url}", spam) for i, (url, spam) in enumerate(labeled_urls)
    ]
    rules = [UrlRule("allow", "shop.test", "/d/7")]
    classified_df = classify_urls(
        create_documents_df(any_size, pages, PAGE_SCHEMA), rules, F.col("spam")
    )
    verdicts = collect_rows(classified_df, "page_id", "verdict", "template")
    assert len(verdicts) == len(pages)
    assert [row[1:] for row in verdicts[: len(unlabeled_cases)]] == list(
        unlabeled_cases.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_documents_df(spark, [], PAGE_SCHEMA)).isEmpty()


def test_query_applies_rules_and_limits_learned_blocks_to_spam_hosts(spark, warehouse):
    data_dir = warehouse("sf0.1")
    urls = dict(
        collect_rows(read_corpus_table(spark, data_dir, "pages"), "page_id", "url")
    )
    verdicts = collect_rows(
        url_verdicts(spark, data_dir), "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[:4] for row in verdicts] == [
        (i, *reference_match_rule(urls[i], URL_RULES)[:3]) for i in urls
    ]
    learned_blocks = [
        row
        for row in verdicts
        if row[4] != reference_match_rule(urls[row[0]], URL_RULES)[3]
    ]
    assert learned_blocks and all(
        rule is None and "-" in host for _, host, _, rule, _ in learned_blocks
    )
