import time

import pytest

from stowage.llm.html_text import extract_main_text, main_text

ARTICLE = [
    "A title for the page",
    "The first paragraph is long enough to count, has commas, and says what the article is about.",
    "one",
    "two & more",
    "The second paragraph follows after a list, and it too, is long enough to count for something.",
    "short",
]
BODY = (
    f"<p>{ARTICLE[1]}</p><ul><li>one<li>two &amp;\n more</ul><p>The second   paragraph <a href=x>follows</a> after a list, and"
    "<br>it too, is long enough to count for something.<p>short"
)
# Everything around the article is made up to look like common page furniture.
AROUND = """<!doctype html><html><head><title>T</title><style>p{x:1}</style><script>var a = "<p>not text, not text, not text</p>";</script>
</head><body class="has-sidebar"><header class=top><h2>Site name, motto, and more words than one needs</h2></header>
<nav><a href=/>Home</a></nav><div id="cookie-notice"><p>We use cookies, as everybody does, to follow you around.</p></div>
%s<div class="comments"><p>Great article, thank you, I liked it, and will come again!</p><p>Me too, really, I did, all of it, very much.</p></div>
<form><label>Your name, please, and your address, and your age</label><input></form><aside>Related, linked, and promoted</aside>
<div class=adBox hidden>Buy this, and that, and more of it, now, today!</div><footer>&copy; the owner, all rights reserved, of course</footer></body></html>"""


@pytest.mark.parametrize(
    "inner",
    [
        f"<article><h1>{ARTICLE[0]}</h1>{BODY}</article>",
        f"<main><article><header><h1>{ARTICLE[0]}</h1></header><div class=text>{BODY}</div></article></main>",
        f"<div id=wrap><h1>{ARTICLE[0]}</h1><div class='post-content'>{BODY}</div></div>",
        f"<article><h1>{ARTICLE[0]}</h1><p><b>{BODY[3:]}</article>",
        f"<div class='content-with-sidebar'><h1>{ARTICLE[0]}</h1>{BODY}</div>",
        f"<div class='post ad-free comments-open'><h1>{ARTICLE[0]}</h1>{BODY}</div>",
        f"<article><h2 class=section-header>{ARTICLE[0]}</h2>{BODY}</article>",
        f"<div class=widget><div id=related hidden><h1>{ARTICLE[0]}</h1>{BODY}</div></div>",
    ],
)
def test_the_article_alone_is_kept(inner):
    assert main_text(AROUND % inner) == "\n".join(ARTICLE)


def test_a_form_around_the_page_is_no_form():
    page = AROUND.replace("<header", "<form action=/><header", 1).replace("</footer>", "</footer></form>")
    inner = f"<div id=wrap><h1>{ARTICLE[0]}</h1><div class='post-content'>{BODY}</div></div>"
    assert main_text(page % inner) == "\n".join(ARTICLE)


def test_many_comments_do_not_outweigh_the_article():
    comments = "".join(f"<article class=comment><p>Comment {i}, which is long, and says a lot, but not much.</article>" for i in range(200))
    page = AROUND % f"<article><h1>{ARTICLE[0]}</h1>{BODY}</article><section id=comments>{comments}</section>"
    assert main_text(page) == "\n".join(ARTICLE)


@pytest.mark.parametrize("part", ["<b></i>", "<b></i></b></b>", "<div><i></b>", "<b><hr>x", "<li><b>x", "</p><a>x", "<header>"])
def test_time_follows_the_length_of_broken_pages(part):
    def seconds(n):
        begun = time.process_time()
        main_text("<b>" + part * n + "end")
        return time.process_time() - begun

    assert min(seconds(40_000) for _ in range(2)) < 40 * max(min(seconds(4_000) for _ in range(3)), 0.005)


def test_neighbouring_articles_are_kept():
    parts = [f"Part {i} of the text is long enough to count, has commas, and goes on for a while." for i in range(3)]
    articles = f"<article><p>{parts[0]}<p>{parts[1]}</article><article><div><div><p>{parts[2]}</div></div></article>"
    assert main_text(AROUND % articles) == main_text(AROUND % f"<main>{articles}</main>") == "\n".join(parts)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("<p>x &lt;b&gt; &#228;&nbsp;&hellip;</p>", "x <b> ä …"),
        ("<script>alert(1)</script>", ""),
        ("<!-- <p>hidden</p> --><p>seen</p>", "seen"),
        ("</div></p></b><p>stray ends</p>", "stray ends"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<div class=ad>A short notice, longer than the article.</div><article>brief</article>", "brief"),
        ("<form><p>A short page in a form.</form>", "A short page in a form."),
        ("<table><tr><td>a<td>b<tr><td>c</table>", "a b\nc"),
    ],
)
def test_odd_pages(html, text):
    assert main_text(html) == text


def test_long_texts_are_whole():
    paragraphs = [f"Paragraph {i}, with some, commas." for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</article>") == "\n".join(paragraphs)


def test_column_is_added_or_replaced(spark):
    pages = spark.createDataFrame([(1, "<p>one</p>", "old"), (1, None, None)], "page_id long, html string, text string")
    assert [r["text"] for r in extract_main_text(pages).orderBy("html", ascending=False).collect()] == ["one", ""]
    assert extract_main_text(pages.limit(0)).count() == 0
