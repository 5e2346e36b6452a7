from __future__ import annotations

from tiermart.llm.pages import extract_pages, main_text, page_texts

# Made-up pages.
PROSE = "A sentence with enough words to be read as prose and not as a menu, whatever stands around it."
ARTICLE = f"<h1>A &amp; B</h1><p>{PROSE}<br>More\n  of <b>it</b>.<p>Short.</p><ul><li>First<li>Second</ul>"
TEXT = f"A & B\n\n{PROSE} More of it.\n\nShort.\n\nFirst\n\nSecond"
MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"
AROUND = f"""<header>The site's name</header>{MENU}<div class="cookie-notice">{PROSE}</div><form><label>Name</label><input></form>
<script>var t = "</p><p>";</script><style>p {{ margin: 0 }}</style><!-- {PROSE} -->"""
BEHIND = f'<section id="comments"><p>{PROSE}</p></section><aside>{PROSE}</aside><footer>&copy; us</footer>'


def test_article_alone_is_left_of_a_page():
    assert main_text(f"<html><head><title>T</title></head><body>{AROUND}<article>{ARTICLE}</article>{BEHIND}</body></html>") == TEXT


def test_article_without_its_own_element():
    soup = f'<body><div class="top"><ul><li><a>One</a></li><li><a>Two</a></li></ul></div><div><div>{ARTICLE}</div>{BEHIND}</div></body>'
    assert main_text(soup) == TEXT


def test_comments_inside_the_article_and_its_own_header_line():
    page = f"<main><article><header>{'<h1>A &amp; B</h1>'}<span>by me</span></header><p>{PROSE}</p>{BEHIND}</article></main>"
    assert main_text(page) == f"A & B\n\n{PROSE}"


def test_broken_pages_are_read_as_far_as_they_go():
    assert main_text(f"{MENU[:-6]}<article>{ARTICLE}") == TEXT  # the menu never ends, nor does the article
    assert main_text(f"<article>{ARTICLE}</article><a href='") == TEXT
    assert main_text(f'<div class="page with-sidebar"><article>{ARTICLE}</article></div>') == TEXT
    for odd in (None, "", "   ", "<b", "<p>", "<!-- <p>x</p>", "<script>x", "</p></div>"):
        assert main_text(odd) == ""
    assert main_text("just text") == "just text"


def test_long_and_malformed_pages_take_linear_time():
    for part in ("<div>", "<p>", "<", "a<b ", "<!-- ", "</div><nav>", '<a x="', "&", "</script"):
        main_text(part * 30_000)
    assert main_text(f"<article>{f'<p>{PROSE}</p>' * 20_000}</article>").count("\n\n") == 19_999


def test_every_row_returns_its_text(spark, tmp_path):
    pages = [(1, "u", f"<article>{ARTICLE}</article>", "clash"), (1, None, f"<article>{ARTICLE}</article>", None), (2, "u", None, None), (None, "v", "", "x")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    frame.write.parquet(f"{tmp_path}/pages.parquet")
    got = page_texts(spark, str(tmp_path)).collect()
    expected = [(1, "u", TEXT, len(TEXT)), (1, None, TEXT, len(TEXT)), (2, "u", "", 0), (None, "v", "", 0)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert extract_pages(frame.limit(0)).count() == 0
