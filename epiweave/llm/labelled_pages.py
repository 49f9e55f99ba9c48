"""Labelled web pages to train the main-text extractor on.

Pages are laid out from the parts below in the ways that sites commonly use. Every block carries
its label: 1 for the article itself, 0 for all that surrounds it. The words are made up; only
markup, length, punctuation and links tell the parts apart.
"""

from __future__ import annotations

import random

# Containers of the article, from the outside in.
ARTICLES = ["article", "main", "main|article", "div.content", "div#content|div.post", "div.article-body", "div.entry-content",
            "section.story", "div.page|div.main-content", "div#main|article.post", "div.text", "div.wrapper|div.body", "form", "form|div.content"]
# Containers of pages that name nothing; a blank one is an article without any.
PLAIN = ["", "", "", "div", "div", "div|div", "form", "form|div", "form|table|tr|td", "table|tr|td", "table|tbody|tr|td", "center", "section", "main", "article"]
TITLES = ["h1", "h1", "header|h1", "h2", "div.headline", "h1.title"]
PARAGRAPHS = ["p", "p", "p", "p", "p", "p", "h2", "h3", "ul|li", "ol|li", "blockquote", "blockquote|p", "div", "pre", "section|p", "table|tr|td", "figure|figcaption"]
# Inline elements, such as links and labels, are no containers.
# What stands around an article, as (markup, words, links): from, to and the share of linked parts.
AROUND = {
    "before": [("nav|ul|li", 1, 3, 1), ("header|div.logo", 1, 4, 1), ("header|nav", 1, 3, 1), ("header|p", 3, 12, 0.2), ("div.menu|ul|li", 1, 3, 1),
               ("div.ad", 3, 25, 0.2), ("div.ads|p", 3, 25, 0.3), ("div.advert", 3, 25, 0.3), ("div.banner", 4, 20, 0.3), ("div.cookie-notice", 8, 30, 0.2),
               ("div.cookie-banner|p", 8, 30, 0.2), ("div.notice", 5, 25, 0.1), ("div.breadcrumbs", 2, 6, 1), ("div#header|div", 2, 8, 0.6),
               ("form.search", 1, 4, 0), ("ul.nav|li", 1, 3, 1), ("div.consent|p", 8, 30, 0.1), ("div.topbar", 2, 10, 0.5), ("div.alert", 5, 25, 0.1)],
    "inside": [("div.ad", 3, 25, 0.3), ("div.share", 1, 5, 0.8), ("aside", 5, 40, 0.3), ("aside|p", 5, 40, 0.2), ("div.related|ul|li", 3, 10, 1),
               ("div.newsletter|form|p", 5, 20, 0), ("form", 1, 5, 0), ("div.promo", 4, 25, 0.4), ("div.sponsored|p", 4, 25, 0.3),
               ("section.comments|div.comment|p", 3, 50, 0), ("div#comments|article.comment|p", 3, 50, 0), ("div.comments|ul|li", 3, 50, 0), ("footer|p", 3, 15, 0.3)],
    "after": [("footer", 3, 25, 0.2), ("footer|p", 3, 25, 0.3), ("footer|ul|li", 1, 3, 1), ("div.footer|p", 3, 25, 0.3), ("div#footer", 3, 25, 0.3), ("aside|p", 5, 40, 0.2),
              ("aside.sidebar|ul|li", 2, 10, 1), ("div.sidebar|div", 3, 30, 0.4), ("div#sidebar|p", 3, 40, 0.3), ("section#comments|h2", 1, 3, 0),
              ("section#comments|div.comment|p", 3, 50, 0), ("div.comments|p", 3, 50, 0), ("section.comments|article|p", 3, 50, 0), ("ol.comment-list|li.comment|p", 3, 50, 0),
              ("div.reader-comments|p", 3, 50, 0), ("div.related", 3, 10, 1), ("div.copyright", 3, 10, 0), ("form.subscribe|p", 4, 20, 0), ("div.widget|p", 3, 30, 0.4),
              ("div.popup|p", 5, 30, 0.2), ("div.modal|p", 5, 30, 0.2), ("div.disclaimer", 5, 30, 0)],
}

# What stands around the article where nothing is named.
PLAIN_AROUND = {
    "before": [("ul|li", 1, 3, 1), ("div|ul|li", 1, 3, 1), ("div", 1, 6, 1), ("p", 1, 6, 1), ("table|tr|td", 1, 3, 1), ("table|tbody|tr|td", 1, 8, 1), ("table|tr|td|ul|li", 1, 3, 1),
               ("nav", 1, 8, 1), ("nav|ul|li", 1, 3, 1), ("header", 1, 6, 0.5), ("header|p", 1, 10, 0.2), ("form", 1, 3, 0)],
    "inside": [("ul|li", 2, 8, 1), ("aside|p", 5, 40, 0.2), ("form", 1, 5, 0), ("form|p", 3, 12, 0), ("footer|p", 3, 15, 0.3)],
    "after": [("footer", 3, 25, 0.2), ("footer|p", 3, 25, 0.3), ("aside|p", 5, 40, 0.2), ("ul|li", 1, 8, 1), ("div|ul|li", 1, 3, 1), ("div", 1, 8, 1), ("p", 1, 8, 1),
              ("table|tr|td", 1, 6, 1), ("form", 1, 5, 0), ("form|p", 3, 12, 0)],
}
RIGHTS = ["div", "p", "center", "footer", "footer|p", "table|tr|td"]  # where a copyright line stands
PAGE_WIDE = ["body.footer-dark", "body.has-sidebar.nav-open", "body.no-comments", "body.home.ads", "body.menu-left", "body#page", "body.header-fixed"]

Block = tuple[tuple[str, ...], str, float, int]


def _text(r: random.Random, least: int, most: int) -> str:
    words = ["".join(r.choices("aeiounrstl", k=r.randint(2, 9))) for _ in range(r.randint(least, most))]
    return " ".join(words).capitalize() + r.choice([".", ".", "."] if most > 12 else ["", "", "."])


def labelled_pages(pages: int = 800, seed: int = 11) -> list[list[Block]]:
    """Pages as lists of blocks: (ancestors, text, share of linked text, label).

    Three in eight pages give their parts no names, and one in six has classes that hold for the whole page.
    """
    r, found = random.Random(seed), []
    for _ in range(pages):
        page: list[Block] = []
        plain = r.random() < 3 / 8
        parts, containers = (PLAIN_AROUND, PLAIN) if plain else (AROUND, ARTICLES)

        def around(where: str, outer: tuple[str, ...], most: int, page: list[Block] = page, parts: dict = parts) -> None:
            for markup, least, longest, linked in r.sample(parts[where], r.randint(0, most)):
                for _ in range(r.randint(1, 6) if "li" in markup or "comment" in markup else r.randint(1, 2)):
                    page.append((outer + tuple(markup.split("|")), _text(r, least, longest), float(r.random() < linked), 0))

        def inner(outer: tuple[str, ...], markup: str) -> tuple[str, ...]:
            return outer + tuple(filter(None, markup.split("|")))

        outer = ("html", r.choice(PAGE_WIDE) if r.random() < 1 / 6 else "body") + r.choice([(), (), ("div",) if plain else ("div.wrapper",), ("form",) if plain else ("div#page",)])
        around("before", outer, 2 if plain else 4)
        article = inner(outer, r.choice(containers))
        titled = not plain or r.random() < 0.65
        if titled:
            page.append((inner(article, r.choice(TITLES[:4] if plain else TITLES)), _text(r, 1, 12), 0.0, 1))
        longest = r.choice([15, 40, 90])
        for _ in range(r.choice([0 if titled else 1, 1, 2, 3, 5, 12, 25])):
            short = r.random() < 0.3 and not plain
            page.append((inner(article, r.choice(PARAGRAPHS)), _text(r, *((1, 6) if short else (8 if plain else 1, longest))), float(r.random() < 0.03), 1))
            if r.random() < 0.04:
                around("inside", article, 1)
        around("inside", article, 1)
        around("after", outer, 2 if plain else 4)
        if plain and r.random() < 0.4:
            page.append((inner(outer, r.choice(RIGHTS)), "© " + _text(r, 2, 8), 0.0, 0))
        found.append(page)
    return found
