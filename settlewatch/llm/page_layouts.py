"""Made-up web pages with known main text, to train the block labeller.

Layouts are drawn at random from the markup that sites commonly use around an article: with and
without telling class names, with parts missing, and in varying order. Words are drawn from a given list.
"""

from __future__ import annotations

import random

CHROME = {
    "menu": (("nav", "ul", "div", "header"), ("nav", "menu", "navbar", "breadcrumb", "topbar", "navigation")),
    "header": (("header", "div"), ("header", "masthead", "site-header", "banner", "logo", "tagline")),
    "notice": (("div", "section", "aside", "p"), ("cookie", "notice", "consent", "alert", "popup", "gdpr", "message")),
    "advert": (("div", "aside", "section", "p"), ("ad", "ads", "advert", "sponsored", "promo", "adsbygoogle", "sponsor")),
    "form": (("form", "div"), ("form", "newsletter", "subscribe", "search", "login", "signup")),
    "sidebar": (("aside", "div"), ("sidebar", "widget", "related", "popular", "recommended", "trending", "share")),
    "comments": (("section", "div", "ol"), ("comments", "comment", "replies", "responses", "disqus", "discussion")),
    "footer": (("footer", "div"), ("footer", "site-footer", "copyright", "legal", "bottom", "colophon")),
}
#: Words that such parts often begin with.
OPENINGS = {
    "notice": "this site uses cookies|we value your privacy|please accept|by continuing you agree",
    "advert": "advertisement|sponsored|buy now|special offer|ad:",
    "form": "subscribe|sign up|search|log in|your email",
    "sidebar": "related|most read|popular posts|share this|follow us|see also",
    "comments": "comments|leave a reply|reply|posted by|says",
    "footer": "copyright|© 2024|all rights reserved|privacy policy|terms of use|contact",
    "menu": "home|about|news|contact|menu",
    "header": "welcome|home|menu",
}
PLAIN_NAMES = ("box", "row", "col", "wrap", "inner", "block", "c1", "x7", "section", "container")
MAIN_NAMES = ("content", "post", "article", "entry", "main", "story", "article-body", "post-content", "text")


class PageWriter:
    """Writes random pages as lists of (html, whether it is main text) parts."""

    def __init__(self, words: list[str], seed: int):
        self.words, self.random = words, random.Random(seed)

    def _text(self, least: int, most: int) -> str:
        count = self.random.randint(least, most)
        return " ".join(self.random.choices(self.words, k=count)).capitalize() + self.random.choice(("", ".", "."))

    def _open(self, tag: str, names: tuple[str, ...], named: float) -> str:
        pick = self.random.random()
        if pick < named:
            return f'<{tag} {self.random.choice(("class", "class", "id"))}="{self.random.choice(names)}">'
        return f'<{tag} class="{self.random.choice(PLAIN_NAMES)}">' if pick < named + 0.1 else f"<{tag}>"

    def _chrome(self, kind: str) -> list[tuple[str, bool]]:
        tags, names = CHROME[kind]
        opening = self.random.choice(OPENINGS[kind].split("|")) + " " if self.random.random() < 0.5 else ""
        tag = self.random.choice(tags)
        named = 0.6 if tag in ("nav", "header", "footer", "aside", "form") else 1.0
        if kind == "menu" or (kind in ("sidebar", "footer") and self.random.random() < 0.4):
            links = "".join(f'<li><a href="/">{opening * (i == 0)}{self._text(1, 4)}</a></li>' for i in range(self.random.randint(2, 8)))
            inner = [(f"<ul>{links}</ul>", False)]
        elif kind == "form":
            inner = [(f"<label>{opening}{self._text(1, 5)}</label><input><button>{self._text(1, 2)}</button>", False)]
        elif kind == "comments":
            inner = [(f"<h3>{opening}{self._text(1, 3)}</h3>", False)]
            inner += [(f"<p>{self._text(3, 60)}</p>", False) for _ in range(self.random.randint(1, 5))]
        else:
            wrap = "{}" if tag == "p" else self.random.choice(("{}", "{}", "<p>{}</p>", "<h3>{}</h3>"))
            inner = [(wrap.format(opening + self._text(2, 30)), False) for _ in range(self.random.randint(1, 2))]
        return [(self._open(tag, names, named), False), *inner, (f"</{tag}>", False)]

    def _article(self) -> list[tuple[str, bool]]:
        tag = self.random.choice(("article", "article", "main", "div", "section", ""))
        named = 0.5 if tag in ("article", "main") else 0.9
        parts = [(self._open(tag, MAIN_NAMES, named), False)] if tag else []
        if self.random.random() < 0.8:
            wrap = "<header>{}</header>" if tag and self.random.random() < 0.15 else "{}"
            parts.append((wrap.format(f"<h1>{self._text(1, 14)}</h1>"), True))
        for _ in range(self.random.randint(1, 14) if self.random.random() < 0.9 else self.random.randint(15, 60)):
            pick = self.random.random()
            if pick < 0.76:
                wrap = self.random.choice(("<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"))
                parts.append((wrap.format(self._text(1, 90)), True))
            elif pick < 0.85:
                wrap = self.random.choice(("<h2>{}</h2>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<td>{}</td>"))
                parts.append((wrap.format(self._text(1, 12)), True))
            elif pick < 0.9:
                parts += [(f"<li>{self._text(1, 15)}</li>", True) for _ in range(self.random.randint(2, 5))]
            else:
                parts += self._chrome(self.random.choice(("advert", "notice", "sidebar", "form")))
        if tag and self.random.random() < 0.15:
            parts += self._chrome("comments")
        return [*parts, (f"</{tag}>", False)] if tag else parts

    def page(self) -> list[tuple[str, bool]]:
        """The parts of one page, in order."""
        above = [k for k in ("menu", "header", "notice", "advert", "form", "sidebar") if self.random.random() < 0.45]
        below = [k for k in ("comments", "sidebar", "advert", "form", "notice", "footer") if self.random.random() < 0.45]
        self.random.shuffle(above)
        parts = [part for kind in above for part in self._chrome(kind)]
        parts += self._article() if self.random.random() < 0.97 else []
        return parts + [part for kind in below for part in self._chrome(kind)]
