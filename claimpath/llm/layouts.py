"""Training pages for main-text extraction, laid out around passages of real pages.

Web pages carry no labels for their main text, so labelled ones are made: the
passages of sampled pages are set into page layouts of many kinds, whose parts
are known to be main text or not.  ``data-main`` marks the parts; the
extraction never uses that attribute as a feature.
"""

from __future__ import annotations

from html import escape
from random import Random

MAIN = ["article", "main", "div class='content'", "div id='content'", "div class='post-body'",
        "div class='entry-content'", "div class='article-text'", "section class='story'",
        "div class='post'", "div role='main'", "div class='text'", "div"]
MENU = ["nav", "ul class='menu'", "div class='navigation'", "div id='nav'", "div class='navbar'",
        "div class='breadcrumbs'", "ul class='toc-links'", "div role='navigation'", "div class='pagination'"]
HEAD = ["header", "div id='header'", "div class='site-header'", "div class='masthead'", "div class='top-bar'"]
FOOT = ["footer", "div id='footer'", "div class='site-footer'", "div class='copyright'",
        "div role='contentinfo'"]
SIDE = ["aside", "div class='sidebar'", "div id='sidebar'", "div class='widget'", "div class='related'",
        "section class='related-posts'", "div class='recommended'", "div class='author-box'",
        "div class='share social'", "div class='tags'", "div class='newsletter signup'"]
NOTICE = ["div class='cookie-notice'", "div id='cookie-banner'", "div class='notice'",
          "div class='popup modal'", "div class='alert'", "div class='gdpr consent'", "p class='notice'",
          "div class='subscribe'", "div class='disclaimer'"]
ADVERT = ["div class='ad'", "div class='ads'", "div class='advert'", "div class='advertisement'",
          "div class='sponsored'", "div class='promo'", "div id='banner-ad'", "aside class='ad'",
          "p class='ad'", "div class='banner'"]
TALK = ["div class='comments'", "section id='comments'", "ol class='comment-list'", "div class='comment'",
        "div class='replies'", "div id='disqus_thread'", "section class='discussion'",
        "div class='reader-comments'", "ul class='responses'"]


def _wrap(kind: str, inside: str, main: int | None = None) -> str:
    mark = "" if main is None else f" data-main={main}"
    return f"<{kind}{mark}>{inside}</{kind.split()[0]}>"


def laid_out(passages: list[str], other: list[str], rng: Random) -> str:
    """A page with ``passages`` as its main text and pieces of ``other`` around it."""
    def some(low=1, high=3):
        return [escape(rng.choice(other)) for _ in range(rng.randint(low, high))]

    def links():
        words = [w for t in some(1, 2) for w in t.split()][:rng.randint(3, 12)]
        items = [f"<a href='/{i}'>{w}</a>" for i, w in enumerate(words)]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 \
            else " | ".join(items)

    def prose(items):
        tag = rng.choice(["p", "p", "p", "div", ""])
        return "".join(f"<{tag}>{t}</{tag}>" if tag else t for t in items)

    def extra(kinds):
        return _wrap(rng.choice(kinds), links() if rng.random() < 0.25 else prose(some()), 0)

    def form():
        return "<form data-main=0><label>" + some(1, 1)[0][:40] + "</label><input><button>Send</button></form>"

    def talk():
        return _wrap(rng.choice(TALK), "".join(
            f"<{t}>{prose(some(1, 2))}</{t}>" for t in [rng.choice(["div class='comment'", "li", "div"])
                                                       .split()[0]] * rng.randint(1, 5)), 0)

    body = []
    for i, text in enumerate(passages):
        text = escape(text)
        if i == 0 and rng.random() < 0.8:
            body.append(f"<h1>{text[:120]}</h1>")
        elif rng.random() < 0.06:
            body.append(f"<h2>{text[:60]}</h2>")
        elif rng.random() < 0.06:
            body.append("<ul>" + "".join(f"<li>{t}</li>" for t in text.split(". ")) + "</ul>")
        elif rng.random() < 0.05:
            body.append(f"<blockquote>{text}</blockquote>")
        elif rng.random() < 0.05:
            body.append(f"<table><tr><td>{text[:40]}</td><td>{text[40:90]}</td></tr></table>")
        elif rng.random() < 0.1:
            body.append(f"<p><b>{text}<br>")
        else:
            body.append(f"<p>{text}</p>")
    for make in (lambda: extra(ADVERT), lambda: extra(SIDE), talk, form, lambda: extra(NOTICE)):
        if rng.random() < 0.15:
            body.insert(rng.randint(1, len(body)), make())
    parts = [_wrap(rng.choice(MAIN), "".join(body), 1)]
    for chance, make in ((0.8, lambda: _wrap(rng.choice(MENU), links(), 0)), (0.4, lambda: extra(HEAD)),
                         (0.4, lambda: extra(ADVERT)), (0.3, lambda: extra(NOTICE))):
        if rng.random() < chance:
            parts.insert(rng.randint(0, len(parts) - 1), make())
    for chance, make in ((0.4, lambda: extra(SIDE)), (0.35, talk), (0.25, form), (0.2, lambda: extra(ADVERT)),
                         (0.2, lambda: extra(NOTICE)), (0.85, lambda: extra(FOOT))):
        if rng.random() < chance:
            parts.append(make())
    inside = "".join(parts)
    for kind in rng.sample(["div id='page'", "div class='wrapper'", "div class='container'", "div"],
                           rng.randint(0, 2)):
        inside = _wrap(kind, inside)
    return f"<html><head><title>t</title></head><body>{inside}</body></html>"
