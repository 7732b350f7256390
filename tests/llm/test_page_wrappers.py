"""Articles inside wrappers whose names sound like page furniture.  All pages are made up."""

from __future__ import annotations

import pytest

from stockflow.llm.main_text import extract

STORY = "<p>A story of some length that fills the page.</p><p>It has a second part.</p>"
TEXT = "A story of some length that fills the page. It has a second part."


@pytest.mark.parametrize("page", [
    f"<div class=elementor-widget-container>{STORY}</div>",
    f"<div class=content-sidebar-wrap><main>{STORY}</main><div class=sidebar>Other things</div></div>",
    f"<div class=content-sidebar-wrap><article>{STORY}</article></div><div class='cookie notice'>We bake</div>",
    f"<div class=comments-open><article>{STORY}</article><div class=comment-list>{'Nice! ' * 40}</div></div>",
    f"<div class=content-sidebar-wrap>{STORY}<div class=ad-box>buy</div></div>",
])
def test_a_name_does_not_rule_out_the_article(page):
    assert extract(f"<body>{page}</body>", None) == TEXT


def test_the_host_decides_on_a_wrapper():
    page = "<body><div class=content-sidebar-wrap><p>Short.</p></div><p>Much longer text outside of it.</p></body>"
    assert extract(page, ["body/div.content-sidebar-wrap"]) == "Short."
