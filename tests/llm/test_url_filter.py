from foldwise.llm.jobs import URL_RULES
from foldwise.llm.url_filter import judge_urls, path_templates
from foldwise.session import work_folder


def judged(spark, urls, rules, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as rule", "3 as salt")
    return {r.page_id: r for r in judge_urls(pages, rules, work_folder(spark, "urls"), **options).collect()}


def test_the_longest_rule_decides(spark):
    cases = [("http://Example.COM/en/1?x=/fr/", "example.com", "/en/1", "example.com/en/", "block"),
             ("https://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("https://blog.www.example.com/en/#a", "blog.www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
             ("http://a.net/es", "a.net", "/es", None, "allow"), ("http://a.net/es/1", "a.net", "/es/1", "net/es/", "block"),
             ("http://a.com", "a.com", "", None, "allow"), ("x://y.com/://z.net/es/", "y.com", "/://z.net/es/", "com/", "allow"),
             ("http://ÄB.net?/es/", "Äb.net", "", None, "allow"), (None, "", "", None, "allow"), ("a.com/en/", "", "", None, "allow"),
             ("", "", "", None, "allow")]
    found = judged(spark, [c[0] for c in cases], URL_RULES)
    assert [(c[0], *[found[i][k] for k in ("host", "path", "rule", "verdict")]) for i, c in enumerate(cases)] == cases
    assert judged(spark, [], URL_RULES) == {} and judged(spark, ["http://a.b/c"], {})[0].verdict == "allow"


def test_pure_templates_are_rejected_and_mixed_ones_are_not(spark):
    # Invented addresses. Rules cover some users only; the pages of others are of the same templates.
    users = "abcdefghijklmnopqrst"
    urls = [f"http://shop.org/user{name}/{part}/{n}" for part in ("offers", "about") for name in users for n in range(5)]
    rules = {f"shop.org/user{name}/offers/": False for name in users[:15]} | {f"shop.org/user{name}/about/": True for name in users[:15]}
    found = judged(spark, urls, rules)
    offer, about = found[99], found[199]
    assert (offer.rule, offer.template, offer.verdict) == (None, "/*/offers/*", "block")
    assert (about.rule, about.template, about.verdict) == (None, "/*/about/*", "allow")


def test_a_few_labels_reject_nothing(spark):
    urls = [f"http://a.org/x/{n}" for n in range(30)] + [f"http://b.org/{n}" for n in range(300)]
    found = judged(spark, urls, {"a.org/x/7": False, "b.org/": True})
    assert found[7].verdict == "block" and found[8].verdict == "allow"


def test_segments_keep_their_names_only_if_they_differ(spark):
    rows = [("h", f"/{part}/{n}", outcome) for part, outcome in (("good", False), ("bad", True), ("mixed", None), ("rare", True))
            for n in range(5 if part == "rare" else 50)]
    tree = path_templates(spark.createDataFrame(rows, "host string, path string, blocked boolean"), work_folder(spark, "tree"))
    assert {(r["shape"], r["template"], r["pages"]) for r in tree.collect()} == {
        ("/good/0", "/good/*", 50), ("/bad/0", "/bad/*", 50), ("/mixed/0", "/mixed/*", 50), ("/rare/0", "/*/*", 5)}
