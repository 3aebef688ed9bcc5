"""Made-up page layouts whose main text is known, for teaching the page text model.

Words are invented and only their number matters.  ``data-main`` marks the
element that holds the main text; it is never a feature of the model.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

MAIN_CLASSES = ["article", "post-content", "entry", "story body", "main-text", "content", "article-body", "page", ""]
# Kinds of page furniture, each with class or id names that sites give them.
FURNITURE = {
    "menu": ["nav", "menu", "navbar", "main-menu", "breadcrumb", "topnav"],
    "header": ["header", "site-header", "masthead", "top-bar", "branding"],
    "footer": ["footer", "site-footer", "bottom", "copyright", "colophon"],
    "sidebar": ["sidebar", "side", "widget", "related", "more-stories", "trending"],
    "notice": ["cookie", "cookie-notice", "consent", "gdpr", "banner", "popup", "alert"],
    "advert": ["ad", "ads", "advert", "sponsored", "promo", "ad-slot"],
    "form": ["newsletter", "subscribe", "search", "login", "signup"],
    "comments": ["comments", "comment", "comment-list", "replies", "discussion", "disqus"],
    "share": ["share", "social", "tags", "author-links"],
}
TAGS = {"menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside", "form": "form", "comments": "section"}
INSIDE_MAIN = ("advert", "share", "form", "sidebar", "notice", "comments")


def _words(rng: random.Random, low: int, high: int) -> str:
    return " ".join("abcdefg"[: rng.randint(1, 7)] for _ in range(rng.randint(low, high)))


def _links(rng: random.Random, count: int) -> str:
    return "<ul>" + "".join(f'<li><a href="/">{_words(rng, 1, 4)}</a></li>' for _ in range(count)) + "</ul>"


def _furniture(rng: random.Random, kind: str) -> str:
    tag = TAGS.get(kind, "div") if rng.random() < 0.6 else "div"
    name = rng.choice(FURNITURE[kind])
    names = f'{rng.choice(["class", "id"])}="{name}"' if rng.random() < 0.9 or tag == "div" else ""
    if kind in ("menu", "share"):
        inner = _links(rng, rng.randint(2, 9))
    elif kind == "comments":
        inner = "".join(f'<div class="comment"><b>{_words(rng, 1, 2)}</b><p>{_words(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 5)))
    elif kind == "form":
        inner = f"<p>{_words(rng, 2, 12)}</p><input><button>{_words(rng, 1, 2)}</button>"
    elif kind == "sidebar":
        inner = f"<h3>{_words(rng, 1, 4)}</h3>" + (_links(rng, rng.randint(2, 6)) if rng.random() < 0.6 else f"<p>{_words(rng, 5, 50)}</p>")
    elif kind == "header":
        inner = f"<h1>{_words(rng, 1, 4)}</h1>" if rng.random() < 0.5 else f'<a href="/">{_words(rng, 1, 3)}</a><p>{_words(rng, 2, 9)}</p>'
    else:
        inner = _words(rng, 3, 30) if rng.random() < 0.5 else f"<p>{_words(rng, 3, 40)}</p>"
    return f"<{tag} {names}>{inner}</{tag}>"


def _main(rng: random.Random) -> str:
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p>{_words(rng, 1, 120)}</p>")
        elif kind < 0.82:
            parts.append(f"<h2>{_words(rng, 1, 8)}</h2>")
        elif kind < 0.88:
            parts.append("<ul>" + "".join(f"<li>{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
        elif kind < 0.93:
            parts.append(f'<p>{_words(rng, 5, 40)} <a href="/">{_words(rng, 1, 4)}</a> {_words(rng, 5, 40)}</p>')
        elif kind < 0.96:
            parts.append(f"<blockquote><p>{_words(rng, 5, 40)}</p></blockquote>")
        else:
            parts.append(f"<table><tr><td>{_words(rng, 1, 5)}</td><td>{_words(rng, 1, 5)}</td></tr></table>")
        if rng.random() < 0.12:
            parts.append(_furniture(rng, rng.choice(INSIDE_MAIN)))
    name = rng.choice(MAIN_CLASSES)
    tag = rng.choice(["article", "article", "main", "div", "section"]) if name else rng.choice(["article", "main", "div"])
    return f'<{tag} class="{name}" data-main="1">{"".join(parts)}</{tag}>'


def layouts(count: int = 400, seed: int = 5) -> Iterator[str]:
    """``count`` pages, the same ones on every call."""
    rng = random.Random(seed)
    for _ in range(count):
        before = [_furniture(rng, k) for k in ("notice", "header", "menu", "advert") if rng.random() < 0.5]
        after = [_furniture(rng, k) for k in ("share", "comments", "sidebar", "advert", "form", "footer", "notice") if rng.random() < 0.45]
        page = "".join(before) + _main(rng) + "".join(after)
        for _ in range(rng.randint(0, 2)):
            page = f'<div class="{rng.choice(["wrapper", "container", "page", "site", ""])}">{page}</div>'
        yield f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{page}</body></html>"
