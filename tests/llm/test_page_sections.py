"""Sections, titles and templates that sound like page furniture.  All pages are made up."""

from __future__ import annotations

import pytest

from stockflow.llm.main_text import extract, main_texts

BODY = "<p>Enough prose to be an article of its own.</p>"
TEXT = "Enough prose to be an article of its own."


@pytest.mark.parametrize("name", ["search", "related-work", "comments", "social-impact"])
def test_sections_named_after_their_headings_stay(name):
    title = name.replace("-", " ").capitalize()
    for part in (f"<h2 id={name}>{title}</h2><p>Part.</p>",
                 f"<section id={name}><h2>{title}</h2><p>Part.</p></section>"):
        page = f"<body><article>{BODY}{part}<h2>End</h2><p>Last.</p></article></body>"
        assert extract(page, None) == f"{TEXT} {title} Part. End Last."


@pytest.mark.parametrize("block", [
    "<section id=comments><h2>Comments</h2><p>Nice!</p></section>", "<div class='comment-list'><p>Nice!</p></div>",
    "<div id=share-buttons>Tweet</div>", "<div class=related-posts><a href=x>More</a></div>", "<div class=search-box>Find</div>",
    "<ul class='social share'><li>Post</ul>", "<div class=ad-leaderboard>buy</div>", "<div class=menu><a>m</a></div>",
])
def test_furniture_inside_the_article_goes(block):
    assert extract(f"<body><article>{BODY}{block}</article></body>", None) == TEXT


def test_a_share_price_is_no_share_button():
    assert extract(f"<body><article>{BODY}<div class='share-price'>12.50</div></article></body>", None) == f"{TEXT} 12.50"


def test_title_in_a_header_beside_the_text():
    page = ("<body><header class=site-header><h1>Site</h1></header><header class='entry-header'><h1>Title</h1><p>by me</p>"
            f"</header><div class='entry-content'>{BODY}</div><footer>f</footer></body>")
    assert extract(page, None) == f"Title {TEXT}"


def test_a_host_with_twelve_templates(spark):
    """One page of the rarest template has a longer stray block, which only the vote tells apart."""
    kinds, pages = "abcdefghijkl", []
    for k, kind in enumerate(kinds):
        for n in range(6 + k):
            stray = f"<div class=extra><p>{'Stray words. ' * 20}</p></div>" if n == 5 and not k else ""
            pages.append((len(pages), "https://one.example/x", f"<body><div class=post-{kind}><p>Text {n}.</p></div>{stray}</body>"))
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {r.text for r in main_texts(frame).collect()} == {f"Text {n}." for n in range(17)}
