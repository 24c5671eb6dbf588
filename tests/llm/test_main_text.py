"""Main texts of pages in several layouts. All pages are made up for the tests."""

import pytest

from ratingsforge.llm.main_text import main_text

BODY = "<p>" + "</p><p>".join(["A long paragraph of the story, with commas, and an end."] * 12) + "</p>"
TEXT = " ".join(["A long paragraph of the story, with commas, and an end."] * 12)
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/b'>More</a></li></ul>"


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_heading_and_lead_outside_the_body_stay(outer):
    page = f"<body>{MENU}<{outer}><h1>Heading</h1><p>The lead, in short.</p><div>{BODY}</div></{outer}></body>"
    assert main_text(page) == f"Heading The lead, in short. {TEXT}"


@pytest.mark.parametrize("wrapper", ["div class='content has-sidebar'", "div class='no-sidebar'", "form id='page'"])
def test_wrappers_named_after_their_layout_stay(wrapper):
    side = "<div class='sidebar'><p>Not this, nor that, ever.</p></div>"
    page = f"<body>{MENU}<{wrapper}><div>{BODY}</div>{side}</{wrapper.split()[0]}></body>"
    assert main_text(page) == TEXT


def test_long_comments_are_no_wrapper():
    page = f"<body><div><p>{'The story, told in full. ' * 20}</p></div><div id='comments'>{BODY * 2}</div></body>"
    assert main_text(page) == ("The story, told in full. " * 20).strip()


def test_names_mark_only_what_they_say():
    prose = "A paragraph with prose, as articles have. It goes on, and then it ends. " * 3
    parts = {"related-work": True, "share-price": True, "has-sidebar": True, "related-links": False, "comments": False, "cookie-notice": False, "post-footer": False}
    page = "".join(f"<div class='{name}'><p>{name} {prose}</p></div>" for name in parts)
    text = main_text(f"<body><article><h1>Title</h1><p>{prose}</p>{page}</article></body>")
    assert {name: f"{name} A paragraph" in text for name in parts} == parts and text.startswith("Title A paragraph")


def test_time_grows_with_the_depth_of_the_page():
    assert main_text("<div>" * 5000 + "Deep down, there is text.") == "Deep down, there is text."
