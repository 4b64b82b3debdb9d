"""Made-up page layouts with known article text, to teach the block labeller."""

from __future__ import annotations

import random

#: In made-up pages this sign opens every piece of article text.
MARK = "\x01"
ARTICLE = ("article", "main", "div class=content", "div id=main-content", "section class='post entry'", "div role=main",
           "div class=article-body", "div", "td")
BESIDES = ("aside", "div class=sidebar", "div id=sidebar", "section class='related posts'", "div class=widget")
ADVERTS = ("div class=ad", "div class='ad banner'", "div class=advert", "div class=sponsored", "div id=promo", "aside class=ads")
NOTICES = ("div class='cookie notice'", "div id=cookie-banner", "div role=alert", "div class=notice", "p class=disclaimer",
           "div class=newsletter")
COMMENTS = ("section class=comments", "div id=comments", "ol class=comment-list", "div class='user comments'")
HEADS = ("header", "div class=header", "div id=site-header", "div class=top")
FEET = ("footer", "div class=footer", "div id=footer", "div role=contentinfo")
MENUS = ("nav", "div class=menu", "ul class=navigation", "div class=breadcrumb", "nav class=pagination")


def _wrap(opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def make_page(rng: random.Random, words: list[str]) -> str:
    """A page of a random layout over the given words."""
    def say(least: int, most: int) -> str:
        return " ".join(rng.choices(words, k=rng.randint(least, most)))

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href=x>{say(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def own(tag: str, least: int, most: int) -> str:
        return f"<{tag}>{MARK}{say(least, most)}</{tag}>"

    body = [own("h1", 2, 12)] * (rng.random() < 0.9)
    for _ in range(rng.choice((0, 1, 2, 4, 8, 14))):
        kind = rng.random()
        body.append(own("h2", 1, 6) if kind < 0.1 else f"<ul>{own('li', 2, 12)}{own('li', 2, 12)}</ul>" if kind < 0.18
                    else own("blockquote", 4, 30) if kind < 0.22 else own("p", 1, rng.choice((8, 40, 150))))
        if rng.random() < 0.08:
            body.append(_wrap(rng.choice(ADVERTS), say(2, 25)))
    body = body or [own("p", 1, 60)]
    before = [_wrap(rng.choice(HEADS), f"<div>{say(1, 8)}</div>") if rng.random() < 0.4 else "",
              _wrap(rng.choice(MENUS), links(rng.randint(2, 8))),
              _wrap(rng.choice(NOTICES), say(3, 30)) if rng.random() < 0.4 else "",
              _wrap(rng.choice(ADVERTS), say(2, 30)) if rng.random() < 0.6 else ""]
    after = [_wrap(rng.choice(BESIDES), f"<h3>{say(1, 4)}</h3>{links(3)}<p>{say(3, 30)}</p>") if rng.random() < 0.4 else "",
             _wrap("form", f"<label>{say(1, 4)}</label><input><button>{say(1, 2)}</button>") if rng.random() < 0.3 else "",
             _wrap(rng.choice(COMMENTS), "".join(f"<div class=comment><p>{say(2, 40)}</p></div>" for _ in range(rng.randint(1, 5))))
             if rng.random() < 0.35 else "",
             _wrap(rng.choice(NOTICES + ADVERTS), say(3, 30)) if rng.random() < 0.3 else ""]
    rng.shuffle(after)
    if rng.random() < 0.3:
        before.append(after.pop())
    return f"<html><body>{''.join(before)}{_wrap(rng.choice(ARTICLE), ''.join(body))}{''.join(after)}{_wrap(rng.choice(FEET), say(2, 20))}"
