"""Labelled pages for training the main-text extractor, written by rule.

The pages are made up. Each puts an article among the furniture of common page templates, marked
by elements on some pages and by class names on others, so that neither is needed alone. Pages
labelled by hand can be used in their place or beside them.
"""

from __future__ import annotations

import random

#: Ways to mark up the furniture around an article: (opening tag, closing tag).
NAVIGATION = [("<nav>", "</nav>"), ('<div class="menu">', "</div>"), ('<ul id="nav-list">', "</ul>"),
              ('<div class="breadcrumb">', "</div>"), ('<div role="navigation">', "</div>")]
HEADERS = [("<header>", "</header>"), ('<div id="header">', "</div>"), ('<div class="site-header">', "</div>"),
           ('<div class="masthead">', "</div>")]
FOOTERS = [("<footer>", "</footer>"), ('<div id="footer">', "</div>"), ('<div class="copyright">', "</div>")]
SIDEBARS = [("<aside>", "</aside>"), ('<div class="sidebar">', "</div>"), ('<div class="related-posts">', "</div>"),
            ('<div id="widget">', "</div>"), ('<div class="share social">', "</div>")]
NOTICES = [('<div class="cookie-notice">', "</div>"), ('<div class="notice">', "</div>"),
           ('<div class="banner">', "</div>"), ('<div id="consent" role="dialog">', "</div>"),
           ('<div class="newsletter popup">', "</div>"), ('<div class="alert">', "</div>")]
ADVERTS = [('<div class="ad">', "</div>"), ('<div class="ads">', "</div>"), ('<div class="advert">', "</div>"),
           ('<div class="sponsored promo">', "</div>"), ('<div id="advertisement">', "</div>"), ("<ins>", "</ins>")]
FORMS = [("<form>", "</form>"), ('<form class="search">', "</form>")]
COMMENTS = [('<div id="comments">', "</div>"), ('<section class="comments">', "</section>"),
            ('<ol class="comment-list">', "</ol>"), ('<div class="reader-comment reply">', "</div>")]
ARTICLES = [("<article>", "</article>"), ("<main>", "</main>"), ('<div class="content">', "</div>"),
            ('<div class="post entry">', "</div>"), ('<div id="article-body">', "</div>"),
            ("<main><article>", "</article></main>"), ('<section class="story text">', "</section>"), ("<div>", "</div>")]


def labelled_pages(count: int = 300, seed: int = 11) -> list[tuple[str, list[str]]]:
    """``count`` pages as (html, the texts of the article's blocks)."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        made = ["".join(draw.choices("aeinorstlmdu", k=draw.randint(2, 9))) for _ in range(draw.randint(least, most))]
        return " ".join(made)

    def sentence(least: int, most: int) -> str:
        return words(least, most).capitalize() + draw.choice("....!?")

    def links(tag: str) -> str:
        return "".join(f'<{tag}><a href="/{i}">{words(1, 3)}</a></{tag}>' for i in range(draw.randint(2, 7)))

    def furniture(kind: list[tuple[str, str]], chance: float) -> str:
        if draw.random() > chance:
            return ""
        begin, end = draw.choice(kind)
        if kind is NAVIGATION:
            inside = links("li")
        elif kind is FORMS:
            inside = f"<label>{words(1, 3)}</label><input><button>{words(1, 2)}</button>"
        elif kind is FOOTERS:
            inside = f"&copy; {words(1, 4)} &middot; {draw.choice([sentence(3, 12), words(2, 5)])}"
        elif kind is COMMENTS:
            inside = "".join(f"<p>{sentence(3, 30)}</p>" for _ in range(draw.randint(1, 5)))
        elif kind is SIDEBARS and draw.random() < 0.5:
            inside = f"<h3>{words(1, 3)}</h3><ul>{links('li')}</ul>"
        else:
            inside = draw.choice(["{}", "<p>{}</p>", "<h2>{}</h2>"]).format(draw.choice([sentence(3, 25), words(1, 6)]))
        return begin + inside + end

    pages = []
    for _ in range(count):
        main: list[str] = []

        def block(tag: str, text: str) -> str:
            main.append(text)
            return f"<{tag}>{text}</{tag}>"

        title = words(2, 10).capitalize()
        body = block("h1", title)
        if draw.random() < 0.3:
            body = f"<header>{body}</header>"
        for _ in range(draw.randint(1, 12)):
            kind = draw.random()
            if kind < 0.75:
                body += block("p", sentence(1, 80))
            elif kind < 0.83:
                body += block(draw.choice(["h2", "h3"]), words(1, 6))
            elif kind < 0.9:
                body += "<ul>" + "".join(block("li", sentence(1, 15)) for _ in range(draw.randint(1, 4))) + "</ul>"
            elif kind < 0.95:
                body += block(draw.choice(["blockquote", "pre", "td", "figcaption"]), sentence(3, 30))
            else:
                body += furniture(draw.choice([ADVERTS, SIDEBARS, FORMS, NOTICES]), 1)
        begin, end = draw.choice(ARTICLES)
        before = furniture(NOTICES, 0.3) + furniture(HEADERS, 0.5) + furniture(NAVIGATION, 0.8)
        before += furniture(FORMS, 0.2) + furniture(ADVERTS, 0.5) + furniture(SIDEBARS, 0.2)
        after = furniture(ADVERTS, 0.3) + furniture(COMMENTS, 0.4) + furniture(SIDEBARS, 0.4) + furniture(FORMS, 0.2)
        after += furniture(FOOTERS, 0.9) + furniture(NOTICES, 0.2)
        head = f"<head><title>{title}</title></head>"
        pages.append((f"<html>{head}<body>{before}{begin}{body}{end}{after}</body></html>", main))
    return pages
