"""Articles in common page layouts, and markup that breaks the rules. All pages are made up for these tests."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from usagelens.llm.page_text import main_text

FIRST = "The old bridge over the river was closed on Monday after heavy rain, and the town now waits for the engineers to return."
SECOND = "Nobody was hurt, said the mayor, who hopes that the bridge can open again before the market takes place in early spring."
ARTICLE = f"<h1>Bridge closed</h1><p>{FIRST}</p><p>{SECOND}</p>"
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
TEXT = f"Bridge closed\n{FIRST}\n{SECOND}"

LAYOUTS = {
    "no end of head": f"<html><head><title>News</title><meta charset=utf-8><body><nav>{MENU}</nav><article>{ARTICLE}</article>",
    "no head tags": f"<!doctype html><title>News</title><article>{ARTICLE}</article><footer>All rights reserved</footer>",
    "unclosed advert": f"<body><p class=ad>Buy new boots now<div><h1>Bridge closed</h1><p>{FIRST}<p>{SECOND}</div>",
    "form around the page": f"<body><form action=/ method=post><nav>{MENU}</nav><div>{ARTICLE}</div><footer>All rights reserved</footer></form>",
    "has-sidebar": f"<body><div class='has-sidebar'>{ARTICLE}<div class=sidebar>{MENU}</div></div>",
    "social-history": f"<body><nav>{MENU}</nav><div class='post social-history'>{ARTICLE}</div>",
    "entry header": f"<body><header class='site-header'>{MENU}</header><header class='entry-header'><h1>Bridge closed</h1></header>"
                    f"<div class=entry><p>{FIRST}</p><p>{SECOND}</p></div>",
    "unknown declaration": f"<body><![foo[x]]><![if !IE]><article>{ARTICLE}</article><![endif]>",
    "conditional comment": f"<head><!--[if IE]><p>Old browser</p><![endif]--></head><body><article>{ARTICLE}</article>",
    "unclosed list items": f"<body><ul class=menu><li class=ad>Buy boots<li>More</ul><article>{ARTICLE}</article>",
    "comments": f"<body><article>{ARTICLE}</article><section class='comment-list'><p>{'What a pity, I liked that bridge so much. ' * 5}</p></section>",
}


@pytest.mark.parametrize("name", LAYOUTS)
def test_layout_gives_its_article(name):
    assert main_text(LAYOUTS[name]) == TEXT


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["<", ">", "<!", "<![", "]]>", "<!--", "-->", "<?", "</", "/>", "<p", "<td>", "<li>", "</ul>", "<head>", "<script>", "</script>",
                                 "<form class='x", "=", "'", '"', "&#x110000;", "&amp", "&#0;", "word ", "\x00", "\n", "CDATA[", "DOCTYPE"]), max_size=30))
def test_no_markup_raises(parts):
    main_text("".join(parts))
