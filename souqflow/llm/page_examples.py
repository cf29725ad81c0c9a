"""Labelled example pages from which the main-text model learns when no others are given.

Pages are put together from the parts below. ``data-main`` marks an element that holds main text, and
``data-other`` one inside it that doesn't. ``{w}`` stands for a few words, ``{s}`` for a sentence and
``{p}`` for a paragraph; the words mean nothing.
"""

from __future__ import annotations

import random
import re

ARTICLES = """
<article data-main>{body}</article>
<article id="story" data-main>{body}</article>
<article class="post hentry" data-main>{body}</article>
<main><article class="story" data-main>{body}</article></main>
<main id="main" role="main" data-main>{body}</main>
<div class="article-body" data-main>{body}</div>
<div class="container"><div id="content"><div class="entry-content" data-main>{body}</div></div></div>
<div class="wrapper"><div class="row"><div class="col"><section class="article text" data-main>{body}</section></div></div></div>
<div class="page"><div itemprop="articleBody" class="content" data-main>{body}</div></div>
<table><tr><td class="text" data-main>{body}</td></tr></table>
<div id="main-content"><div class="post-body" data-main>{body}</div></div>
<div><div data-main>{body}</div></div>
""".split("\n")[1:-1]

BODIES = """
<h1>{w}</h1><p>{p}</p><p>{s}</p><p>{p}</p>
<h1>{s}</h1><p><b>{s}<br><p>{p}</p><p>{w}.</p><p><b>{p}<br><p>{s}</p>
<h1>{w}</h1><p>{w}</p>
<h1>{w}</h1><p><b>{w}
<p>{w}</p>
<p>{w}</p><p>{w}</p><p>{s}</p>
{w}
<header><h1>{w}</h1></header><p>{p}</p><h2>{w}</h2><p>{p}</p><ul><li>{s}</li><li>{w}</li><li>{s}</li></ul><p>{s}</p>
<h2 class="title">{w}</h2><div>{p}</div><div>{s}</div><blockquote><p>{s}</p></blockquote><p>{p}</p>
{p}<br><br>{p}<p>{s}
<h1>{w}</h1><p>{s} <a href="/x">{w}</a> {s}</p><figure><img src="a"><figcaption>{s}</figcaption></figure><p>{p}</p>
<h1>{w}</h1><p>{p}</p><pre>{s}</pre><table><tr><th>{w}</th><td>{w}</td></tr><tr><th>{w}</th><td>{s}</td></tr></table><p>{p}</p>
<h1>{w}</h1><section><h3>{w}</h3><p>{p}</p></section><section><h3>{w}</h3><p>{s}</p><ol><li>{s}</li><li>{p}</li></ol></section>
""".split("\n")[1:-1]

INSIDE = """
<div class="share social" data-other><a href="/x">{w}</a><a href="/x">{w}</a></div>
<div class="ad" data-other>{s}</div>
<aside class="related" data-other><h3>{w}</h3><ul><li><a href="/x">{s}</a></li><li><a href="/x">{s}</a></li></ul></aside>
<form class="newsletter subscribe" data-other><label>{s}</label><input name="a"><button>{w}</button></form>
<div class="advert sponsored" data-other><p>{s}</p></div>
<nav class="toc" data-other><ol><li><a href="/x">{w}</a></li><li><a href="/x">{w}</a></li></ol></nav>
<div class="tags meta" data-other><a href="/x">{w}</a>, <a href="/x">{w}</a></div>
<button data-other>{w}</button>
<div class="comments" id="comments" data-other><h3>{w}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></div>
<footer data-other>{s}</footer>
""".split("\n")[1:-1]

BEFORE = """
<nav><ul><li><a href="/x">{w}</a></li><li><a href="/x">{w}</a></li><li><a href="/x">{w}</a></li></ul></nav>
<header><a href="/x">{w}</a><p>{s}</p></header>
<header class="site-header masthead"><h1>{w}</h1><nav class="menu"><a href="/x">{w}</a> <a href="/x">{w}</a></nav></header>
<div id="header"><div class="logo">{w}</div><ul class="navigation navbar"><li><a href="/x">{w}</a></li><li>{w}</li></ul></div>
<div class="cookie-notice consent banner" role="dialog"><p>{s} {s}</p><button>{w}</button></div>
<div class="notice alert" role="alert">{s}</div>
<div class="ad">{s}</div>
<div class="ads advertisement"><p>{s}</p></div>
<div class="promo promotion sponsor"><h3>{w}</h3><p>{s}</p></div>
<div class="breadcrumb breadcrumbs"><a href="/x">{w}</a> / <a href="/x">{w}</a> / {w}</div>
<form class="search" role="search"><label>{w}</label><input type="text"><select><option>{w}<option>{w}</select><button>{w}</button></form>
<form id="login" action="/x"><p>{s}</p><input type="text"></form>
<div class="popup modal overlay" hidden><h2>{w}</h2><p>{s}</p></div>
<a class="skip" href="/x">{w}</a>
<div class="gdpr privacy cookies"><p>{p}</p></div>
<div class="topbar toolbar">{w}</div>
""".split("\n")[1:-1]

AFTER = """
<footer>&copy; {w} &middot; {s}</footer>
<footer class="site-footer"><p>{s}</p><ul><li><a href="/x">{w}</a></li></ul></footer>
<div id="footer" class="copyright legal">&copy; {w}. {s}</div>
<aside><h3>{w}</h3><p>{s}</p></aside>
<aside class="sidebar"><div class="widget"><h4>{w}</h4><p>{p}</p></div><div class="widget"><ul><li><a href="/x">{s}</a></li></ul></div></aside>
<div id="sidebar" role="complementary"><h3>{w}</h3><p>{s}</p><p>{s}</p></div>
<section id="comments" class="comments"><h2>{w}</h2><p>{p}</p><p>{s}</p></section>
<section class="comment-list"><article class="comment"><header>{w}</header><p>{p}</p></article><article class="comment"><p>{s}</p></article></section>
<ol class="commentlist replies"><li class="comment reply"><p>{p}</p></li><li class="comment"><p>{s}</p></li></ol>
<div class="discussion responses"><div class="user">{w}</div><p>{p}</p><div class="user">{w}</div><p>{s}</p></div>
<div class="related recommended more"><h3>{w}</h3><a href="/x">{s}</a><a href="/x">{s}</a></div>
<form class="comment-form" id="respond"><p>{s}</p><textarea>{w}</textarea><button>{w}</button></form>
<form><p>{s}</p><p>{p}</p><input name="a"></form>
<div class="author bio profile"><p>{s}</p></div>
<div class="pagination pager"><a href="/x">{w}</a> <a href="/x">{w}</a></div>
<div class="disclaimer terms"><p>{p}</p></div>
<div class="ad sponsored">{p}</div>
<div class="newsletter signup subscribe"><p>{s}</p></div>
""".split("\n")[1:-1]


def labelled_pages(pages: int = 600, seed: int = 1) -> list[str]:
    """Example pages with every part above in many neighbourhoods."""
    r = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(r.choices("aeionrstlu", k=r.randint(2, 9))) for _ in range(r.randint(low, high)))

    def fill(part: re.Match) -> str:
        if part[0] == "{w}":
            return words(1, 5)
        return " ".join(words(2, 16).capitalize() + r.choice("...?!") for _ in range(1 if part[0] == "{s}" else r.randint(2, 9)))

    out = []
    for _ in range(pages):
        body = r.choice(BODIES)
        for part in r.sample(INSIDE, r.choice([0, 0, 1, 2])):
            at = r.choice([m.start() for m in re.finditer("<(?:p|h2|div|section)>", body)] + [len(body)])
            body = body[:at] + part + body[at:]
        page = "".join([*r.sample(BEFORE, r.randint(0, 4)), r.choice(ARTICLES).replace("{body}", body),
                        *r.sample(AFTER, r.randint(0, 4))])
        out.append("<!DOCTYPE html><html><body>" + re.sub(r"\{[wsp]\}", fill, page) + "</body></html>")
    return out
