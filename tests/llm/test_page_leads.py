"""Titles and introductions next to a container with most of the text.  All pages are made up."""

from __future__ import annotations

from stockflow.llm.main_text import extract


def test_title_and_lead_stay_with_a_long_body():
    body = "Long text. " * 50
    page = f"<body><div class=post><h2><a href=x>Title</a></h2><p>Lead.</p><div class=body><p>{body}</p></div></div></body>"
    assert extract(page, None) == f"Title Lead. {body.strip()}"
    page = f"<body><p>Before the list.</p><ul><li>{body}</li></ul></body>"
    assert extract(page, None) == f"Before the list. {body.strip()}"
