"""Labelled web pages to train the extraction model on.

Pages are put together at random from common building blocks of sites. The attribute
data-main marks where the main text begins ("1") and where it is interrupted ("0").
"""

from __future__ import annotations

import random

_WORDS = "time water people place year house light river letter music season market story garden paper city road stone winter field".split()

BEFORE = [
    '<header data-main="0"><h1>{t}</h1><nav><a href="/">{t}</a></nav></header>',
    '<header data-main="0"><h1>{t}</h1></header>',
    '<header data-main="0"><a href="/">{t}</a><p>{s}</p></header>',
    '<div id="header" data-main="0"><h1>{t}</h1><p>{s}</p></div>',
    '<div class="site-header masthead" data-main="0"><div class="logo">{t}</div></div>',
    '<nav data-main="0"><ul>{links}</ul></nav>',
    '<div class="main-menu" data-main="0"><ul>{links}</ul></div>',
    '<ul id="menu" data-main="0">{links}</ul>',
    '<div class="breadcrumbs" data-main="0"><a href="/">{t}</a> &gt; <a href="/a">{t}</a></div>',
    '<div class="cookie-notice" data-main="0"><p>{s} {s}</p><button>{t}</button></div>',
    '<div role="alert" class="notice" data-main="0">{s}</div>',
    '<div class="ad" data-main="0">{s}</div>',
    '<div class="advertisement banner" data-main="0"><p>{s}</p><a href="/x">{t}</a></div>',
    '<div class="box" data-main="0"><a href="/">{t}</a> <a href="/b">{t}</a></div>',
    '<form class="search" data-main="0"><label>{t}</label><input></form>',
]
AFTER = [
    '<aside data-main="0"><h3>{t}</h3><p>{s}</p><ul>{links}</ul></aside>',
    '<div id="sidebar" data-main="0"><h3>{t}</h3><p>{p}</p><ul>{links}</ul></div>',
    '<div class="widget related-posts" data-main="0"><h4>{t}</h4><ul>{links}</ul><p>{s}</p></div>',
    '<section id="comments" data-main="0"><h3>{t}</h3>{remarks}</section>',
    '<div class="comments" data-main="0"><h2>{t}</h2><ol class="comment-list">{remarks}</ol></div>',
    '<div id="discussion" data-main="0"><div><b>{t}</b><p>{p}</p></div><div><b>{t}</b><p>{p}</p></div></div>',
    '<div class="reader-comments" data-main="0"><p>{p}</p><p>{s}</p><p>{p}</p></div>',
    '<form data-main="0"><p>{s}</p><label>{t}</label><input><p>{s}</p></form>',
    '<div class="newsletter" data-main="0"><h3>{t}</h3><p>{s}</p></div>',
    '<div class="share social" data-main="0"><a href="/s">{t}</a> <a href="/u">{t}</a></div>',
    '<div class="sponsored promo" data-main="0"><h4>{t}</h4><p>{s} {s}</p></div>',
]
END = [
    '<footer data-main="0">&copy; {t} &middot; {s}</footer>',
    '<footer data-main="0"><p>{p}</p><ul>{links}</ul></footer>',
    '<div id="footer" data-main="0"><p>{s}</p><p>{t}</p></div>',
    '<div class="site-footer" data-main="0"><ul>{links}</ul><p class="copyright">{s}</p></div>',
]
CONTAINERS = [
    '<article data-main="1">{}</article>',
    '<main data-main="1"><article>{}</article></main>',
    '<main data-main="1">{}</main>',
    '<div class="post" data-main="1">{}</div>',
    '<div id="content" data-main="1">{}</div>',
    '<div class="wrapper"><div class="entry-content" data-main="1">{}</div></div>',
    '<div class="row"><div class="story article-body" data-main="1">{}</div></div>',
    '<div><div data-main="1">{}</div></div>',
    '<div class="c1" data-main="1">{}</div>',
    '<div class="wrap"><div class="box left" data-main="1">{}</div></div>',
    '<div id="page"><div class="col-8" data-main="1">{}</div></div>',
]
TITLES = ["<h1>{t}</h1>", "<header><h1>{t}</h1><p>{t}</p></header>", "<h1>{s}</h1><h2>{t}</h2>", "<h2>{t}</h2>", ""]
BODY = [
    "<p>{p}</p>", "<p>{p}</p>", "<p>{p} {p}</p>", "<p>{s}</p>", "<p>{t}.</p>", "<h2>{t}</h2><p>{p}</p>", "<div>{p}</div>",
    "<ul><li>{s}</li><li>{t}</li><li>{s}</li></ul>", "<ol><li>{p}</li><li>{s}</li></ol>", "<blockquote><p>{s}</p></blockquote>", "<pre>{t}</pre>",
    "<table><tr><td>{t}</td><td>{t}</td></tr><tr><td>{t}</td><td>{s}</td></tr></table>",
    '<figure><img src="a.png"><figcaption>{s}</figcaption></figure>', '<section><h3>{t}</h3><p>{p}</p><p>{s}</p></section>',
    '<p>{s} <a href="/more">{t}</a> {s}</p>',
]


def _fill(part: str, rng: random.Random) -> str:
    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(_WORDS, k=rng.randint(low, high))).capitalize()

    for mark, make in {
        "{remarks}": lambda: "".join(rng.choice(['<li class="comment"><p>{p}</p></li>', '<div class="comment"><b>{t}</b><p>{s}</p></div>', "<li><p>{p}</p></li>"])
                                     for _ in range(rng.randint(1, 8))),
        "{links}": lambda: "".join('<li><a href="/l">{t}</a></li>' for _ in range(rng.randint(2, 9))),
        "{p}": lambda: " ".join(words(5, 20) + "." for _ in range(rng.randint(2, 9))),
        "{s}": lambda: words(3, 14) + ".",
        "{t}": lambda: words(1, 6),
    }.items():
        while mark in part:
            part = part.replace(mark, make(), 1)
    return part


def labelled_pages(count: int = 400, seed: int = 5) -> list[str]:
    """Whole pages with data-main marks, the same for the same arguments."""
    rng, pages = random.Random(seed), []
    for _ in range(count):
        body = [rng.choice(BODY) for _ in range(rng.randint(1, rng.choice([3, 6, 12])))]
        inside = rng.sample([*AFTER, *BEFORE[-5:], END[0]], rng.choice([0, 0, 1, 2, 3, 4]))
        for part in inside:
            body.insert(rng.randint(1, len(body)), part)
        main = rng.choice(CONTAINERS).replace("{}", rng.choice(TITLES) + "".join(body))
        parts = [*rng.sample(BEFORE, rng.randint(0, 4)), main, *rng.sample(AFTER, rng.randint(0, 3)), *rng.sample(END, rng.randint(0, 1))]
        pages.append(_fill("<html><body>" + "".join(parts) + "</body></html>", rng))
    return pages
