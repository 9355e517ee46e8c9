"""Labelled web pages to train the main-text tagger on.

The pages are made up: common layouts, filled with invented words.  ``{m}``
stands for main text and ``{o}`` for anything else; capitals (``{M}``, ``{O}``)
make whole sentences, small letters a few words.
"""

from __future__ import annotations

import random
from functools import lru_cache

from shoplake.llm.page_text import BlockTagger, blocks

TOPS = [
    "<nav><ul>{li}{li}{li}{li}</ul></nav>",
    "<header><a href='/'>{o}</a><nav>{a}{a}{a}</nav></header>",
    "<header><h1>{o}</h1><p>{O}</p></header>",
    "<div id='top-menu'><ul>{li}{li}{li}</ul></div>",
    "<div class='breadcrumb'>{a} &gt; {a} &gt; {o}</div>",
    "<div class='cookie-notice'><p>{O}</p><button>{o}</button></div>",
    "<div role='navigation'>{a}{a}{a}</div>",
    "<form action='/search'><label>{o}</label><input name='q'><button>{o}</button></form>",
    "<div class='ad'>{O}</div>",
    "<div class='alert'>{O}</div>",
    "",
]
MAINS = [
    "<article>{body}</article>",
    "<main><article>{body}{inner}{body}</article></main>",
    "<main>{body}</main>",
    "<div class='content'>{body}{inner}</div>",
    "<div id='post-body'>{body}</div>",
    "<section class='entry'>{body}</section>",
    "<div role='main'>{body}{inner}{body}</div>",
    "<div><div>{body}</div></div>",
    "<table><tr><td>{a}<br>{a}</td><td>{body}</td></tr></table>",
    "<article><header><h1>{m}</h1><p class='byline'>{o}</p></header>{body}<footer>{o}</footer></article>",
    "{body}",
]
BODIES = [
    "<h1>{m}</h1><p>{M}</p><p>{M} {M}</p><p>{M}</p>",
    "<h1>{m}</h1><p><b>{M}<br><p>{M} {M}</p>",
    "<h2>{m}</h2><p>{M}</p><ul><li>{m}</li><li>{M}</li><li>{m}</li></ul><p>{M}</p>",
    "<p>{M} <a href='/x'>{m}</a> {M}</p><blockquote>{M}</blockquote><p>{m}</p>",
    "<h1>{m}</h1><p>{m}</p>",
    "<h1>{m}</h1><h3>{m}</h3><p>{M}</p><pre>{m}</pre><p>{M}</p><table><tr><th>{m}</th><td>{m}</td></tr></table>",
    "<h1>{m}</h1><div>{M}</div><div>{M} {M}</div>",
    "<p>{M}</p>",
]
INNERS = [
    "<div class='ad'>{O}</div>",
    "<aside><h3>{o}</h3><p>{O}</p></aside>",
    "<div class='newsletter-signup'><p>{O}</p><form><input><button>{o}</button></form></div>",
    "<div class='share'>{a}{a}</div>",
    "<div class='related'><h3>{o}</h3><ul>{li}{li}</ul></div>",
    "",
    "",
]
ENDS = [
    "<footer>&copy; {o} &middot; {O}</footer>",
    "<footer><p>{O}</p>{a}{a}</footer>",
    "<div class='footer'><p>&copy; {o}</p></div>",
    "<section id='comments'><h2>{o}</h2><div class='comment'><b>{o}</b><p>{O}</p></div>"
    "<div class='comment'><p>{O} {O}</p></div></section>",
    "<div class='comments'><ul><li><p>{O}</p></li><li><p>{O}</p></li></ul></div>",
    "<div id='disqus_thread'><article class='comment'><p>{O} {O}</p></article></div>",
    "<aside class='sidebar'><h3>{o}</h3><ul>{li}{li}{li}</ul><p>{O}</p></aside>",
    "<div id='sidebar'><h4>{o}</h4><p>{O}</p></div>",
    "<div class='sponsored'><p>{O}</p></div>",
    "<form class='contact'><label>{o}</label><textarea>{o}</textarea><p>{O}</p><button>{o}</button></form>",
    "<div class='cookie-consent'><p>{O}</p></div>",
    "",
]
SYLLABLES = "ba co du fe gi ho ju ka le mi no pu ra so ti vu".split()


def labelled_page(rng: random.Random) -> tuple[list[list[str]], list[bool]]:
    """Features of a page's blocks and whether each is main text.

    Words of main text begin with x, all others do not."""

    def words(initial: str, n: int) -> str:
        return " ".join(initial + "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))

    def fill(layout: str) -> str:
        parts = {
            "body": lambda: fill(rng.choice(BODIES)),
            "inner": lambda: fill(rng.choice(INNERS)),
            "li": lambda: f"<li><a href='/{rng.random()}'>{words('y', rng.randint(1, 3))}</a></li>",
            "a": lambda: f"<a href='/{rng.random()}'>{words('y', rng.randint(1, 3))}</a> ",
            "m": lambda: words("x", rng.randint(1, 12)),
            "o": lambda: words("y", rng.randint(1, 5)),
            "M": lambda: words("x", rng.randint(3, 70)) + rng.choice([".", ".", "?", "!", ""]),
            "O": lambda: words("y", rng.randint(3, 40)) + rng.choice([".", ".", "!", ""]),
        }
        out, rest = "", layout
        while rest:
            plain, brace, rest = rest.partition("{")
            name, _, rest = rest.partition("}")
            out += plain + (parts[name]() if brace else "")
        return out

    ends = rng.sample(ENDS, rng.randint(0, 4))
    tops = rng.sample(TOPS, rng.randint(0, 4))
    page = "<html><body>" + "".join(map(fill, [*tops, rng.choice(MAINS), *ends])) + "</body></html>"
    found = blocks(page)
    return [b.features for b in found], [b.text.lstrip("©·> ").startswith("x") for b in found]


@lru_cache(maxsize=1)
def default_tagger(pages: int = 600, seed: int = 5) -> BlockTagger:
    """A tagger trained on ``pages`` made-up pages."""
    rng = random.Random(seed)
    return BlockTagger.train([p for p in (labelled_page(rng) for _ in range(pages)) if p[0]])
