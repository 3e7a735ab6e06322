from ridgeline.llm.queries import url_verdicts
from ridgeline.llm.url_filter import Rule, judge_urls, segment, word_counts

# URLs are made up for the tests.
RULES = [Rule("com", "/", "allow"), Rule("shop.com", "/ads/", "block"), Rule("www.shop.com", "/ads/", "allow")]


def test_names_are_split_into_their_most_probable_words():
    counts = {"cheap": 50, "pills": 40, "pill": 10, "she": 30, "ap": 1}
    assert segment("cheappills", counts, 131) == ["cheap", "pills"]
    assert segment("cheapzzz", counts, 131) == ["cheap", "zzz"]


def test_rules_first_and_words_for_the_rest(spark):
    urls = [
        ("http://Shop.COM/ads/1?x", "shop.com", "/ads/1", "shop.com/ads/", "block"),
        ("https://www.shop.com/ads/", "www.shop.com", "/ads/", "www.shop.com/ads/", "allow"),
        ("https://a.www.shop.com/ads/#t", "a.www.shop.com", "/ads/", "www.shop.com/ads/", "allow"),
        ("https://notshop.com/ads/", "notshop.com", "/ads/", "com/", "allow"),
        ("https://com", "com", "", None, None),
        (None, "", "", None, None),
        ("shop.com/ads/", "", "", None, None),
    ]
    urls += [(f"http://cheappills{i}.shop.com/ads/{i}", f"cheappills{i}.shop.com", f"/ads/{i}", "shop.com/ads/", "block") for i in range(20)]
    urls += [(f"http://daily-news.com/text/{i}", "daily-news.com", f"/text/{i}", "com/", "allow") for i in range(20)]
    urls += [("http://cheappills.org/ads/7", "cheappills.org", "/ads/7", None, "block"), ("http://dailynews.org/text/7", "dailynews.org", "/text/7", None, "allow")]
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    lexicon = word_counts(spark.createDataFrame([("Cheap pills, daily news. Cheap news!",), (None,)], "text string"))
    rows = {r.page_id: r for r in judge_urls(pages, RULES, lexicon).collect()}
    assert len(rows) == len(urls)
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        r = rows[i]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict or (verdict is None and r.verdict in ("allow", "block"))
    assert judge_urls(pages.limit(0), RULES, lexicon).count() == 0
    assert {r.verdict for r in judge_urls(pages, [], lexicon.limit(0)).collect()} == {"allow"}


def test_words_of_page_bodies_split_host_names(spark, scratch):
    html = "<title>Page</title><style>pillscheap{}</style><body><p>Cheap pills.</p><p>Pills, cheap!</p></body>"
    urls = ["http://cheappills.net/es/"] * 20 + ["http://dailynews.com/"] * 30 + ["http://pillscheap.org/"]
    spark.createDataFrame([(i, u, html) for i, u in enumerate(urls)], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert url_verdicts(spark, scratch).where("page_id = 50").first().verdict == "block"
