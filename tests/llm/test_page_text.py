"""Main text of made-up pages and of the pages table."""

import html
import re

from lakesync.llm.page_text import extract_pages, main_text
from lakesync.sources.tables import read_table

LONG = "This is the story of a town by the sea, and of the people that live in it with their boats and nets. "


def test_menus_adverts_and_comments_go():
    page = (
        f"<html><head><title>t</title><script>var a='<p>';</script></head><body><nav><a href=x>Home</a></nav>"
        f"<div class='ad'>{LONG}</div><div><h1>A &amp; B</h1><p>{LONG}<b>x<br>y</b><p>Short.</div>"
        f"<div class=comments><p>{LONG}</div><form>{LONG}</form><footer>{LONG}</footer></body></html>"
    )
    assert main_text(page) == f"A & B\n{LONG}x y\nShort."
    assert main_text(None) == main_text("") == main_text("<p") == ""


def test_articles_are_extracted_whole(spark, data_root):
    pages = read_table(spark, f"{data_root}/sf0.01", "pages")
    pages_by_id = {r.page_id: r.html for r in pages.collect()}
    for row in extract_pages(pages).collect():
        article = re.search(r"<article>(.*)</article>", pages_by_id[row.page_id], re.S).group(1)
        blocks = (" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert row.text == "\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_names_for_the_layout_do_not_hide_the_article():
    for names in ("content has-sidebar", "no-ads", "site-header", "widget"):
        assert main_text(f"<div class='{names}'><article><p>{LONG}</p></article></div>") == LONG.strip()
    assert main_text(f"<div class='content has-sidebar no-ads'><p>{LONG}</p></div>") == LONG.strip()
    for start in ("<nav>", "<aside>", "<footer>", "<div class=comments>", "<div class='related-posts'>"):
        assert main_text(f"{start}<article><p>{LONG}</p></article>") == ""
    assert main_text(f"<div class='cookie-notice'><p>{LONG}</p></div>") == ""


def test_link_lists_without_a_class():
    links = "<p>More</p><ul>" + "<li><a href=x>Another page of this site</a></li>" * 5 + "</ul><p>Yet more</p>"
    title = "<h1><a href=x>A town by the sea</a></h1>"
    want = f"A town by the sea\n{LONG.strip()}"
    for tag in ("main", "article", "div"):
        kept = want if tag != "div" else LONG.strip()
        assert main_text(f"<{tag}>{title}<p>{LONG}</p><p></p>{links}</{tag}>") == kept
    assert main_text(f"<main>{links}</main>") == ""


def test_tags_that_html_lets_authors_leave_out():
    assert main_text(f"<head><title>t</title><meta charset=utf-8><p>{LONG}</p>") == LONG.strip()
    assert main_text(f"<title>The title</title><h1>A town</h1><p>{LONG}</p>") == f"A town\n{LONG.strip()}"
    assert main_text(f"<p>{LONG}</p><svg><svg><text>1</text></svg><text>Axis</text></svg><p>{LONG}</p>") == f"{LONG.strip()}\n{LONG.strip()}"


def test_a_form_around_the_page():
    assert main_text(f"<form><div>Search</div><article><p>{LONG}</p></article></form>") == LONG.strip()
    assert main_text(f"<form><nav><a href=x>Home</a></nav><div><p>{LONG}</p></div></form>") == LONG.strip()
    assert main_text(f"<form><p>{LONG}</p></form><p>{LONG}</p>") == LONG.strip()


def test_languages_without_stop_words():
    for text in ("Рыбаки выходят в море до рассвета, когда ветер ещё слаб, а лодки стоят у причала. " * 3, "渔民在黎明前出海，那时风还很弱，船停在码头边。" * 5):
        page = f"<div><a href=x>Дом</a> <a href=x>Новости</a></div><div><p>{text}</p></div>"
        assert main_text(page) == text.strip()


def test_links_and_lists_inside_the_text():
    linked = "The report is out, and it says more about the nets than all those before it: <a href=x>" + "Nets of the northern coast " * 4 + "</a>"
    alone = "<a href=x>The whole report</a>"
    flour = "Flour 500 g, butter 250 g, sugar 125 g, salt, vanilla, three eggs, yeast, milk"
    for start in ("<article>", "<div>"):
        text = main_text(f"{start}<p>{LONG}</p><p>{linked}</p><p>{flour}</p><p>{LONG}</p>")
        assert text.split("\n") == [LONG.strip(), re.sub("<[^>]*>", "", linked).strip(), flour, LONG.strip()]
    assert "The whole report" in main_text(f"<article><p>{LONG}</p><p>{alone}</p><p>{LONG}</p></article>")


def test_odd_rows(spark):
    rows = [(1, "u", None), (None, None, ""), (2, "u", f"<p>{LONG * 20_000}</p>"), (2, "u", f"<p>{LONG}</p>"), (2, "u", f"<p>{LONG}</p>")]
    pages = spark.createDataFrame([(*r, "x", 1) for r in rows], "page_id long, url string, html string, text string, n_chars int")
    found = sorted(((r.page_id or 0, r.n_chars) for r in extract_pages(pages).collect()))
    assert found == [(0, 0), (1, 0), (2, len(LONG) - 1), (2, len(LONG) - 1), (2, 20_000 * len(LONG) - 1)]
    assert extract_pages(pages.limit(0)).count() == 0
