"""Main text of hand-written pages that the training pages' generator does not lay out."""

from __future__ import annotations

import pytest

from epiweave.llm import main_text
from epiweave.llm.labelled_pages import labelled_pages

# The pages and their words are made up for the test.
LINES = [f"The harbour office opened again on Monday after two weeks of repairs {w}." for w in ("today", "there", "here")]
ARTICLE = "<h1>Harbour opens</h1>" + "".join(f"<p>{line}</p>" for line in LINES)
LONG = "".join("<p>" + " ".join(LINES) + "</p>" for _ in range(6))
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/c>Contact</a></li></ul>"


@pytest.fixture(scope="module")
def field():
    return main_text.train(labelled_pages())


@pytest.mark.parametrize("page", [
    f"<html><body>{ARTICLE}</body></html>",
    f"<div class=zq1>{MENU}</div><div class=zq2>{ARTICLE}</div><div class=zq3>&copy; 2020 Harbour Ltd</div>",
    f"<body><form id=aspnetForm><div>{MENU}</div>{ARTICLE}</form></body>",
    f"<nav>{MENU}</nav><form>{ARTICLE}</form><footer><p>Made by us</p></footer>",
    f"<body class='footer-dark has-sidebar'><nav>{MENU}</nav>{ARTICLE}</body>",
    f"<body class=footer-dark>{ARTICLE}<footer>Made by us</footer></body>",
    f"<table><tr><td><a href=/>Home</a><br><a href=/n>News</a></td><td>{ARTICLE}</td></tr></table>",
    f"<table><tr><td>{MENU}</td><td>{ARTICLE}</td></tr></table>",
    f"<article>{ARTICLE}<form><label>Your mail</label><p>Get our letter every week by mail.</p></form></article>",
    f"<div>{ARTICLE}</div><div class=comments><p>I do not believe that this is true at all.</p></div>",
])
def test_short_articles_survive_without_names_in_forms_and_under_page_wide_classes(field, page):
    assert main_text.main_text(page, field).split("\n") == ["Harbour opens", *LINES]


def test_long_article_inside_a_form(field):
    page = f"<nav>{MENU}</nav><form>{LONG}</form><footer><p>Made by us</p></footer>"
    assert main_text.main_text(page, field).split("\n") == [" ".join(LINES)] * 6


def test_deep_nesting_describes_each_block_by_a_bounded_number_of_elements():
    blocks = main_text.leaf_blocks("".join(f"<div class=a{i}>word {i}</i>" for i in range(2000)))
    assert [text for _, text, _ in blocks] == [f"word {i}" for i in range(2000)]
    assert max(len(ancestors) for ancestors, _, _ in blocks) <= 2 * main_text.NEST


def test_repeated_pages_and_empty_tables(spark, field):
    rows = spark.createDataFrame([(1, "u", f"<body>{ARTICLE}")] * 2, "page_id long, url string, html string")
    assert [r.text.split("\n")[1:] for r in main_text.extract(rows, field).collect()] == [LINES, LINES]
    assert main_text.extract(rows.where("page_id = 0"), field).count() == 0
