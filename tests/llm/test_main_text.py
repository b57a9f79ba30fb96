"""The article of a page, and nothing around it."""

from tallyho.llm import main_text
from tables import read

LONG = "A sentence of the story that goes on for a while, as sentences in articles do, with commas. "
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/b>News</a></ul></nav>
<div class="cookie-notice">We use cookies</div>%s
<aside>Popular</aside><div id="comments"><p>First comment, quite long and full of words, like an article.</p></div>
<form>Sign up <input></form><script>var x = "<p>no</p>";</script><footer>Imprint</footer></body></html>"""


def test_article_without_its_surroundings():
    article = f"<article><h2>Title</h2><p>{LONG}</p><p>A &amp; B&nbsp;&eacute;<br>next\n\t line</p><p>{LONG}<p>End.</article>"
    text = main_text.main_text(PAGE % article)
    assert text == " ".join(f"Title {LONG}A & B é next line {LONG}End.".split())


def test_page_without_article_element():
    body = f"<div class=wrap><div class=c1><h2>Title</h2><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div></div>"
    assert main_text.main_text(PAGE % body) == " ".join(f"Title {LONG} Short. {LONG}".split())


def test_layout_that_names_a_side_part():
    side = '<div class="sidebar"><p>Popular stories</p></div>'
    for name in ("content-sidebar-wrap", "has-sidebar", "no-sidebar"):
        for tag in ("article", "main", "div"):
            body = f'<div class="{name}"><{tag}><p>{LONG}</p><p>Short.</p><p>{LONG}</p></{tag}>{side}</div>'
            assert main_text.main_text(PAGE % body) == " ".join(f"{LONG} Short. {LONG}".split()), (name, tag)


def test_text_after_an_unclosed_notice():
    for before, after in ((f'<p class="notice">Note<p>{LONG}', ""), (f'<p class="notice">Note<div>{LONG}</div>', ""),
                          (f'<ul><li class="notice">Note<ul><li>more</ul><li>{LONG}', "</ul>"),
                          (f'<dl><dt class="notice">Note<dd>{LONG}', "</dl>"),
                          (f'<table><tr><td class="notice">Note<td>{LONG}', "</table>"),
                          (f'<table><tr class="notice"><td>Note<tr><td>{LONG}', "</table>")):
        page = f"<article><p>{LONG}</p>{before}<p>{LONG}{after}</article>"
        assert main_text.main_text(page) == " ".join((LONG * 3).split()), before


def test_comments_in_articles_stay_out():
    comments = f'<div id="comments"><article class="comment"><p>{LONG * 9}</p></article></div>'
    assert main_text.main_text(f"<main><article><p>{LONG}</p></article>{comments}</main>") == LONG.strip()


def test_form_around_the_whole_page():
    story = f"<div><h2>Title</h2><p>{LONG}</p><p>{LONG}</p></div>"
    for body in (story, f"<article>{story}</article>"):
        page = f"<body><form id=aspnet><nav>Menu</nav>{body}<input><button>Send</button></form></body>"
        assert main_text.main_text(page) == f"Title {LONG}{LONG}".strip()


def test_all_articles_with_dense_text():
    teaser = "<article><a href=/>More</a> <a href=/>news</a></article>"
    articles = f"<article><p>{LONG * 3}</p></article><article><p>{LONG * 2}</p></article>"
    assert main_text.main_text(f"<div>{articles}</div>{teaser * 9}") == (LONG * 5).strip()


def test_broken_markup():
    assert main_text.main_text("") == ""
    assert main_text.main_text("plain &lt;text&gt; only") == "plain <text> only"
    assert main_text.main_text(f"<p>{LONG}<b>bold</p></div></div><p>{LONG}") == " ".join(f"{LONG}bold {LONG}".split())
    assert main_text.main_text("<div>" * 3000 + LONG) == LONG.strip()
    assert main_text.main_text("<nav>only a menu</nav>") == ""


def test_all_pages_give_a_row(spark):
    pages = read(spark, "pages", "odd")
    rows = main_text.page_texts(pages).collect()
    assert len(rows) == pages.count()
    assert all(row.n_chars == len(row.text) and row.text == " ".join(row.text.split()) for row in rows)
    assert main_text.page_texts(pages.limit(0)).count() == 0
