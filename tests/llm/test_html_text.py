"""Main text of pages: pages built from known blocks, and broken markup."""

from __future__ import annotations

import time

import pytest

from visitspark.llm import html_text

PARTS = ["Title &amp; more", "A  first\n<b>bold</b> par&shy;agraph&nbsp;here", "Short.", "x < y &lt;b&gt; <a href='/a>b'>link</a>"]
TEXT = "Title & more\nA first bold par\xadagraph here\nShort.\nx < y <b> link"


@pytest.mark.parametrize("around", ["<article>{}</article>", "<main><div>{}</div></main>", "<div class='content'>{}</div>"])
@pytest.mark.parametrize("end", ["</body></html>", ""])
def test_only_the_main_text(around, end):
    body = f"<h1>{PARTS[0]}</h1>" + "".join(f"<p>{p}" for p in PARTS[1:])
    page = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p><p>no';</script></head><body>"
            "<header>Site name</header><nav><ul><li><a>Menu</a></li><li>Other</li></ul></nav><!-- <p>no</p> -->"
            "<div class='ad'>Buy <div>this</div> now</div><div id=cookie-notice>We use cookies</div>"
            + around.format(body) + "<aside>Side</aside><section class='comments'><article>I think</article></section>"
            "<form>Name <input></form><footer>&copy; me</footer>" + end)
    assert html_text.main_text(page) == TEXT


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("plain text", "plain text"), ("<p>a<p>b", "a\nb"), ("<script>x", ""), ("<!-- open <p>x", ""),
    ("<nav>a</nav>", ""), ("<div class=ad>never closed<article><p>text</p></article>", "text"), ("a<br>b", "a b"),
    ("<p>1 < 2</p>", "1 < 2"), ("<p>" + "w " * 90000, ("w " * 90000).strip())])
def test_odd_pages(page, text):
    assert html_text.main_text(page) == text


STORY = [f"Paragraph {i} of a story that is long enough to be told from a menu." for i in range(6)]


def test_story_outside_an_article():
    """One teaser marked as an article does not replace the story beside it."""
    page = "<div>" + "".join(f"<p>{p}</p>" for p in STORY) + "</div><article><p>Another story</p></article>"
    assert html_text.main_text(page).split("\n")[:6] == STORY


@pytest.mark.parametrize("box", ["<div class=newsletter>{}</div>", "<div>{}</div>"])
@pytest.mark.parametrize("around", ["<div>{}</div>", "<article>{}</article>"])
def test_story_parted_by_a_box(around, box):
    links = "".join(f"<p><a href='/{i}'>Link {i}</a></p>" for i in range(9))
    page = around.format("".join(f"<p>{p}</p>" for p in STORY[:2]) + box.format(links) + "".join(f"<p>{p}</p>" for p in STORY[2:]))
    found = html_text.main_text(page).split("\n")
    assert [p for p in found if p in STORY] == STORY
    assert ("Link 4" in found) == ("article" in around and "newsletter" not in box)


def test_menus_without_a_name_are_left_out():
    menu = "".join(f"<li><a href='/{i}'>Products {i}</a> </li>" for i in range(9))
    items = "".join(f"<li>{i} eggs</li>" for i in range(9))
    found = html_text.main_text(f"<ul>{menu}</ul><p>{STORY[0]}</p><ul>{items}</ul><p>End").split("\n")
    assert "Products 4" not in found and found[-11:] == [STORY[0], *(f"{i} eggs" for i in range(9)), "End"]
    assert len(html_text.main_text(menu).split("\n")) == 9


@pytest.mark.parametrize("tag", [
    'div style="overflow:hidden"', 'div aria-hidden="false"', 'div title="the hidden valley"', 'div class="side-by-side"', 'h2 id="search"',
    'section id="comments-on-policy"', "div data-role='search'", "div class='two-columns share-of-voice'"])
def test_attributes_of_article_text(tag):
    name = tag.split()[0]
    page = f"<article><p>{STORY[0]}</p><{tag}>{STORY[1]}</{name}><p>{STORY[2]}</p></article>"
    assert html_text.main_text(page).split("\n") == STORY[:3]


@pytest.mark.parametrize("tag", ["div hidden", "div class='box share-buttons'", "div id=newsletter-signup", "ul role=navigation", "div class=ad"])
def test_boxes_in_an_article(tag):
    page = f"<article><p>{STORY[0]}</p><{tag}>{STORY[1]}</{tag.split()[0]}><p>{STORY[2]}</p></article>"
    assert html_text.main_text(page).split("\n") == [STORY[0], STORY[2]]


def test_lines_beside_an_article():
    story = "".join(f"<p>{p}</p>" for p in STORY)
    page = f"<div>News for everybody, every day, since nineteen hundred</div><article>{story}</article><div>All rights reserved</div>"
    assert html_text.main_text(page).split("\n") == STORY


@pytest.mark.parametrize("part", ["<p ", "<a href='x' ", "<!", "<p title=\"", "<", "<p><b>"])
def test_markup_that_is_never_closed(part):
    start = time.process_time()
    html_text.main_text(part * 100_000)
    assert time.process_time() - start < 2


def test_every_page_gives_one_row(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    out = html_text.extracted_pages(spark, odd)
    assert out.columns == ["page_id", "url", "text", "n_chars"]
    rows = out.collect()
    assert len(rows) == pages.count() and all(r.n_chars == len(r.text) for r in rows)
    assert html_text.extract_main_text(pages.where("1 = 0")).count() == 0
