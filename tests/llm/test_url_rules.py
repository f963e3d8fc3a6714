import random
import re

from pyspark.sql import functions as F

from stowage.llm.url_rules import BLOCKED_WORDS, SECTIONS, index_rules, judge_pages, judge_urls, rule_table
from tests.llm.rows import frame, ordered

PAGE = "page_id long, url string, html string"


def addresses(n=400):
    """Invented URLs, of hosts and paths that share most of their words."""
    draw = random.Random(3)
    hosts = ["example.com", "www.example.com", "a.www.example.com", "WWW.Example.com", "notexample.com", "com", "x.net", "m.casino-win.org"]
    hosts += ["spam.org:80", "xads.org", "ads.org", "example.com.org", "net", "übel.net", ""]
    paths = ["", "/", "/en", "/en/", "/en/1", "/EN/1", "/es/a.html", "/fr/", "/x/en/", "/free-bets/1", "/freebets", "//en/", "/en/\n2", "/fr/casino"]
    tails = ["", "?q=/en/", "#/en/", "?spam", "#spam", "?a=http://example.com/en/"]
    return [draw.choice(["http://", "https://", "://", ""]) + draw.choice(hosts) + draw.choice(paths) + draw.choice(tails) for _ in range(n)]


def parts(url):
    _, mark, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0] if mark else ""
    address = rest[len(host) :].partition("#")[0]
    lowered = "".join(c.lower() if c.isascii() else c for c in host)
    return lowered, address.partition("?")[0], lowered + address


def test_pages_are_judged_as_by_trying_each_rule(spark):
    rows = [(i, url, None) for i, url in enumerate(addresses())]
    rows += [(900, None, None), (901, "", None), rows[3], (None, "http://example.com/en/1", "x"), (902, "http://" + "a" * 100_000 + ".com/", None)]
    expected = []
    for page_id, url, _ in rows:
        host, path, address = parts(url)
        fits = [s for s in SECTIONS if f".{host}".endswith("." + s.partition("/")[0]) and path.startswith("/" + s.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        listed = set(re.split("[^A-Za-z0-9]", address)) & set(BLOCKED_WORDS)
        expected.append((page_id, host, path, rule, SECTIONS[rule] if rule else "block" if listed else "allow"))
    pages = frame(spark, rows, PAGE).withColumn("verdict", F.lit("another column")).withColumn("word", F.lit(1))
    got = judge_pages(pages, SECTIONS, BLOCKED_WORDS)
    assert ordered(got.drop("pattern").collect()) == ordered(expected)
    assert {r[4] for r in expected} == {"allow", "block"} and {r[3] for r in expected} == {*SECTIONS, None}


def as_regex(pattern):
    anchored = pattern.startswith("||")
    marks = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    body = "".join(marks.get(c, re.escape(c)) for c in pattern[2 * anchored :])
    return re.compile((r"\A(?:[^/?]*\.)?" if anchored else "") + body, re.DOTALL)


def test_any_pattern_fits_what_its_regular_expression_fits(spark):
    patterns = ["*", "en", "/en", "/en/", "||example.com", "||example.com^", "||net^*^a.", "exam*com/", "^ads^", "asino", "*ads*", "||com/*1", "?q=", "[a-z]", "||com^en^", "||übel.", "(", "\\", "$1", "||"]
    urls = addresses()
    for some in (patterns[1:], patterns):
        rules = rule_table(spark, [(p, "block" if len(p) % 2 else "allow", i % 3) for i, p in enumerate(some)])
        rank = {p: (i % 3, len(p), p) for i, p in enumerate(some)}
        got = {r["url"]: r["pattern"] for r in judge_urls(frame(spark, [(u,) for u in urls], "url string"), rules).collect()}
        assert got == {u: max((p for p in some if as_regex(p).search(parts(u)[2])), key=rank.get, default=None) for u in urls}


def test_rules_are_filed_under_their_rarest_word(spark):
    urls = frame(spark, [("http://example.com/en/",)] * 5 + [("http://other.com/en/",)], "url string")
    rules = rule_table(spark, [("||example.com/en/", "block", 0), ("||com/", "block", 0), ("*ads*", "block", 0), ("^never^en^", "block", 0)])
    filed = {r["pattern"]: r["word"] for r in index_rules(rules, urls).collect()}
    assert filed == {"||example.com/en/": "example", "||com/": "com", "*ads*": "", "^never^en^": "never"}


def test_no_pages_and_no_rules(spark):
    pages = frame(spark, [(1, "http://example.com/", None)], PAGE)
    assert judge_pages(pages.limit(0), SECTIONS, BLOCKED_WORDS).count() == 0
    none = rule_table(spark, [("x", "block", 0)]).limit(0)
    assert [tuple(r) for r in judge_urls(pages, none).collect()] == [("http://example.com/", None, None, None)]
