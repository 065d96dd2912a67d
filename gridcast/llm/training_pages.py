"""Invented pages with known main text, in many layouts, to train the extractor on.

Every page is put together from parts by a seeded random choice. Elements of the main
text and those around it carry the attribute ``data-main``, which the extractor never
reads as a feature.
"""

from __future__ import annotations

import random

MAIN_NAMES = (
    "article", "article-body", "article-content", "blog-post", "body-text", "content", "content-body", "entry",
    "entry-content", "main", "main-content", "page-content", "post", "post-body", "post-content", "story", "story-body", "text",
)
#: Parts around the main text: tags they use and names they carry.
AROUND = {
    "menu": ("nav div ul", "nav navbar menu navigation breadcrumb breadcrumbs topnav main-nav site-menu tabs pagination"),
    "header": ("header div", "header site-header masthead top-bar page-header branding logo"),
    "footer": ("footer div", "footer site-footer page-footer copyright bottom legal colophon"),
    "sidebar": ("aside div section", "sidebar aside side-bar widget right-column related related-posts recommended popular trending more-stories"),
    "notice": ("div section", "notice cookie cookie-notice cookie-banner consent gdpr alert banner disclaimer popup modal overlay"),
    "advert": ("div aside ins section", "ad ads advert advertisement ad-slot sponsor sponsored promo promotion banner-ad adsbox"),
    "form": ("form div", "form search search-form newsletter subscribe signup login contact-form"),
    "comments": ("section div ol", "comments comment comment-list reader-comments discussion replies responses disqus respond"),
    "share": ("div ul", "share social social-links share-buttons tags meta byline-tools tools"),
}


def _words(r: random.Random, low: int, high: int) -> str:
    words = ["".join(r.choice("aeiou") + r.choice("nrstldm") for _ in range(r.randint(1, 4))) for _ in range(r.randint(low, high))]
    return " ".join(w + ("." if r.random() < 0.1 else "," if r.random() < 0.06 else "") for w in words).capitalize() + "."


def _around(r: random.Random, kind: str) -> str:
    tags, names = (part.split() for part in AROUND[kind])
    tag = r.choice(tags)
    attribute = f' {r.choice(("class", "id"))}="{r.choice(names)}"' if r.random() < 0.85 or tag in ("div", "section", "ul", "ol") else ""
    links = "".join(f'<li><a href="#">{_words(r, 1, 3)}</a></li>' for _ in range(r.randint(2, 8)))
    prose = "".join(f"<p>{_words(r, 4, 50)}</p>" for _ in range(r.randint(1, 4)))
    inner = {
        "menu": links if tag in ("ul", "ol") else f"<ul>{links}</ul>",
        "header": r.choice((f'<a href="/">{_words(r, 1, 3)}</a>', f"<h1>{_words(r, 1, 4)}</h1><p>{_words(r, 2, 8)}</p>")),
        "footer": r.choice((f"&copy; {_words(r, 2, 14)}", f"<p>{_words(r, 4, 20)}</p><ul>{links}</ul>")),
        "sidebar": r.choice((f"<h3>{_words(r, 1, 3)}</h3><ul>{links}</ul>", f"<h2>{_words(r, 1, 4)}</h2>{prose}", _words(r, 5, 40))),
        "notice": r.choice((_words(r, 5, 30), f"<p>{_words(r, 5, 30)}</p><button>{_words(r, 1, 1)}</button>")),
        "advert": r.choice((_words(r, 3, 25), prose, f'<a href="#">{_words(r, 3, 12)}</a>')),
        "form": f"<label>{_words(r, 1, 3)}</label><input><p>{_words(r, 2, 15)}</p><button>{_words(r, 1, 2)}</button>",
        "comments": "".join(f'<div class="{r.choice(("comment", "reply", "item"))}"><p>{_words(r, 3, 60)}</p></div>' for _ in range(r.randint(1, 5))),
        "share": f"<ul>{links}</ul>" if tag == "div" else links,
    }[kind]
    return f"<{tag}{attribute}>{inner}</{tag}>"


def _main_part(r: random.Random) -> str:
    kind = r.random()
    if kind < 0.72:
        return f"<p data-main>{_words(r, 1, 120)}</p>"
    if kind < 0.82:
        return f"<h{(n := r.randint(2, 4))} data-main>{_words(r, 1, 10)}</h{n}>"
    if kind < 0.9:
        return "<ul data-main>" + "".join(f"<li data-main>{_words(r, 2, 25)}</li>" for _ in range(r.randint(2, 6))) + "</ul>"
    if kind < 0.95:
        return f"<blockquote data-main><p data-main>{_words(r, 5, 50)}</p></blockquote>"
    return f"<table data-main><tr data-main><td data-main>{_words(r, 1, 6)}</td><td data-main>{_words(r, 1, 6)}</td></tr></table>"


def training_page(r: random.Random) -> str:
    """One page; its layout, names and amounts of text are drawn anew."""
    parts = [_main_part(r) for _ in range(r.randint(0, 14))]
    for kind in r.sample(("advert", "share", "comments", "notice", "sidebar", "form"), r.randint(0, 2)):
        parts.insert(len(parts) if kind == "comments" else r.randint(0, len(parts)), _around(r, kind))
    title = f"<h1 data-main>{_words(r, 2, 12)}</h1>"
    tag = r.choice(("article", "article", "main", "div", "div", "section"))
    name = f' class="{r.choice(MAIN_NAMES)}"' if tag in ("div", "section") or r.random() < 0.4 else ""
    main = f"<{tag}{name} data-main>{title}{''.join(parts)}</{tag}>"
    for _ in range(r.randint(0, 2)):
        outer = r.choice(("div", "main", "section"))
        beside = _around(r, "sidebar") if r.random() < 0.4 else ""
        main = f'<{outer} class="{r.choice(("wrapper", "container", "page", "row", "layout", "site"))}" data-main>{main}{beside}</{outer}>'
    before = [_around(r, k) for k in ("notice", "header", "menu", "advert", "form") if r.random() < 0.5]
    after = [_around(r, k) for k in ("share", "comments", "sidebar", "advert", "notice", "footer") if r.random() < 0.5]
    return f"<html data-main><body data-main>{''.join(before)}{main}{''.join(after)}</body></html>"
