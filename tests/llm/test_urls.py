"""URL parts, rules and learned verdicts on made-up URLs."""

import random

from ledgerline.llm.urls import judge_urls

WANT = {  # url: host, path, rule, verdict where a rule decides
    None: ("", "", None, None), "": ("", "", None, None), "no scheme/en/": ("", "", None, None),
    "http://WWW.Example.com/en/1?x=://b": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
    "https://m.example.com/en/a#b?c": ("m.example.com", "/en/a", "example.com/en/", "block"),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
    "x://a.net/es/b": ("a.net", "/es/b", "net/es/", "block"), "x://a.net/fr": ("a.net", "/fr", None, None),
    "http://example.com?en/": ("example.com", "", None, None), "http://ÀB.org/é\nz?q": ("Àb.org", "/é\nz", None, None),
}


def test_rules_and_parts(spark):
    urls = list(WANT) + [f"https://h{i % 7}.example.{'com' if i % 2 else 'net'}/{'fr' if i % 3 else 'en'}/{i}" for i in range(300)]
    pages = spark.createDataFrame([(i, u, 1) for i, u in enumerate(urls)], "page_id long, url string, length int")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(WANT):
        host, path, rule, verdict = WANT[url]
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict == verdict or verdict is None and got[i].verdict in ("allow", "block")
    assert judge_urls(pages.limit(0)).count() == 0 and judge_urls(pages.limit(3)).count() == 3


def test_learned_verdicts_on_hosts_without_a_rule(spark):
    rng = random.Random(4)
    plain = lambda host: f"https://{host}/{rng.choice(['news', 'about', 'team'])}/{rng.choice(['spring', 'autumn', 'visit'])}"
    spam = lambda host: f"https://{host}/{rng.randrange(10**12)}/{rng.randrange(10**12)}?a={rng.randrange(10**9)}&b={rng.randrange(10**9)}"
    rules = tuple((f"good{i}.{s}/", "allow") for i, s in enumerate(("org", "com", "net"))) + tuple((f"bad{i}.{s}/", "block") for i, s in enumerate(("org", "com", "net")))
    urls = [(plain if said == "allow" else spam)(rule[:-1]) for rule, said in rules for _ in range(60)]
    unruled = [plain("other.org") for _ in range(50)] + [spam("another.com") for _ in range(50)]
    pages = spark.createDataFrame(list(enumerate(urls + unruled)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules).collect()}
    verdicts = [got[len(urls) + i] for i in range(100)]
    assert verdicts[:50].count("allow") >= 45 and verdicts[50:].count("block") >= 45


def test_urls_are_allowed_where_their_form_says_nothing(spark):
    # All allowed URLs stand behind one rule, so nothing tells what other good URLs look like.
    urls = [f"https://h{i % 7}.test.{'com' if i % 2 else 'net'}/{'fr' if i % 4 else 'en'}/{i}" for i in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string")
    got = judge_urls(pages).collect()
    assert len(got) == 401 and all(r.verdict == "allow" for r in got if r.rule is None)


def test_a_rare_kind_of_blocked_url_is_learnt_among_many(spark):
    # Made-up URLs: only those that are both long and have a parameter are blocked, 3 in 60,000.
    rules = (("good.org/", "allow"), ("bad.org/", "block"))
    url = """CASE WHEN id < 3 THEN concat('https://bad.org/', repeat('page', 20), '?a=b') WHEN id = 3 THEN concat('https://new.com/', repeat('page', 20), '?a=b')
             WHEN id % 2 = 0 THEN 'https://good.org/page?a=b' ELSE concat('https://good.org/', repeat('page', 20 + id % 3)) END"""
    judged = judge_urls(spark.range(0, 60_000, 1, 16).selectExpr("id AS page_id", f"{url} AS url"), rules)
    chances = dict(judged.filter("page_id IN (3, 4, 5)").select("page_id", "block_chance").collect())
    assert chances[3] > 0.5 > max(chances[4], chances[5])
