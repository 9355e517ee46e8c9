"""Extract the main text of web pages.

A page becomes the chain of its text blocks, the leaves of its element tree.  A
linear-chain conditional random field labels every block as main text or not,
from the tags, classes and roles of its ancestors and from its text, and from
its neighbours' labels.  Viterbi decoding finds the best labelling of a page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shoplake.llm.tables import by_bytes

#: A value after an equals sign.  Only there does a quote begin one, which may
#: hold a closing bracket; any other quote is a character like others.
VALUE = r"""=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+)"""
#: A comment, a declaration or a tag with its attributes.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|(?:{VALUE}|=))*+)>", re.S
)
#: An attribute: its whole name and, if it has one, its value.
ATTRIBUTE = re.compile(rf"(=?[^\s/>=]+)(?:\s*{VALUE})?")
#: Elements whose content is text but never shown as such.
RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "textarea", "title", "noscript", "template", "iframe", "svg")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a block; all others start a new one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span"
    " strike strong sub sup time tt u var wbr label".split()
)
#: A start tag that ends an open element of the same group.
IMPLIED_END = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
               "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Blocks that end an open paragraph.
ENDS_P = frozenset(
    "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main"
    " nav ol p pre section table ul".split()
)
#: Parts of class names, ids and roles, by what they say about a block.
HINTS = {
    "menu": "nav menu breadcrumb crumbs pagination pager toc tabs",
    "edge": "header footer masthead banner topbar bottom copyright colophon legal",
    "side": "sidebar aside widget related recommended popular trending rail promo teaser more",
    "ad": "ad ads advert advertisement sponsor sponsored adsense outbrain taboola",
    "notice": "cookie consent notice gdpr alert popup modal overlay newsletter subscribe signup paywall",
    "comment": "comment comments disqus reply replies respond discussion thread",
    "form": "form login search signin contact",
    "share": "share social follow byline author meta tags tag date",
    "main": "article content post entry story main body text prose page",
}
HINT_OF = {word: kind for kind, words in HINTS.items() for word in words.split()}
NAME_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    text: str
    features: list[str]


@dataclass(frozen=True)
class Element:
    """An open element, with what its ancestors and itself say about their text."""

    tag: str = ""
    hidden: bool = False
    told: frozenset[str] = frozenset(["bias"])
    leaf: str = "none"

    def open(self, tag: str, attributes: str) -> Element:
        hints, hidden = _attributes(attributes) if attributes else (frozenset(), False)
        new = {"hint " + h for h in hints} | ({"in " + tag} if tag in TELLING else set())
        told = self.told if new <= self.told else self.told | new
        return Element(tag, self.hidden or hidden, told, self.leaf if tag in INLINE else tag)


def blocks(source: str) -> list[Block]:
    """The visible text blocks of a page in order, with their features.

    The page is read once, from start to end."""
    stack = [Element()]
    opened: Counter[str] = Counter()
    found: list[Block] = []
    parts: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split()) if parts else ""
        if text and not stack[-1].hidden:
            found.append(Block(text, _features(stack[-1], text, linked)))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            if any(e.tag == "a" for e in stack[-3:]):
                linked += len(text)

    def leave(depth: int) -> None:
        opened.subtract(e.tag for e in stack[depth:])
        del stack[depth:]

    at, last = 0, source.rfind(">") + 1
    # No tag ends after the last bracket, so none is looked for there.
    while m := MARKUP.search(source, at, last):
        add(source[at : m.start()])
        at = m.end()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(source)
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag not in INLINE:
                close()
            if opened[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        if tag in RAW:
            # Of these, only an svg can close itself; a slash that ends an
            # unquoted value does not.
            if tag != "svg" or not ATTRIBUTE.sub("", m[3]).endswith("/"):
                end = RAW[tag].search(source, at)
                at = end.end() if end else len(source)
            if tag not in INLINE:
                close()
            continue
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE:
            close()
            ends = IMPLIED_END.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
            for depth in range(len(stack) - 1, max(0, len(stack) - 12), -1):
                if stack[depth].tag in ends:
                    leave(depth)
                    break
                if stack[depth].tag not in INLINE and stack[depth].tag != "p":
                    break
        if tag not in VOID and not m[3].endswith("/"):
            stack.append(stack[-1].open(tag, m[3]))
            opened[tag] += 1
    add(source[at:])
    close()
    return found


@lru_cache(maxsize=4096)
def _attributes(text: str) -> tuple[frozenset[str], bool]:
    """Hints in an element's attributes, and whether they hide it."""
    hints, hidden = set(), False
    for name, value in ATTRIBUTE.findall(text):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            hidden = True
        elif name == "style":
            hidden |= bool(re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value))
        elif name in ("class", "id", "role"):
            hints.update(HINT_OF[w] for w in NAME_PARTS.findall(value) if w in HINT_OF)
    return frozenset(hints), hidden


#: Ancestors that tell what a block is for.
TELLING = frozenset(
    "nav header footer aside form button select article main section ul ol table figure figcaption blockquote"
    " pre h1 h2 h3 h4 h5 h6 p li td th dl address body head label fieldset details".split()
)


def _features(around: Element, text: str, linked: int) -> list[str]:
    found = {*around.told, "leaf " + around.leaf}
    size = len(text)
    found.add("size " + ("1" if size < 20 else "2" if size < 60 else "3" if size < 160 else "4"))
    share = linked / size
    found.add("links " + ("none" if share == 0 else "some" if share < 0.5 else "most"))
    if text[-1] in ".!?…。\"'”»)":
        found.add("ends as sentence")
    if "©" in text or "(c)" in text[:20].lower():
        found.add("copyright")
    return sorted(found)


class BlockTagger:
    """A linear-chain conditional random field with two labels per block.

    ``weights`` has a row per feature and a column per label (0 other, 1 main
    text); ``steps`` scores a label after another."""

    def __init__(self, index: dict[str, int], weights: np.ndarray, steps: np.ndarray):
        self.index, self.weights, self.steps = index, weights, steps
        self.rows = dict(zip(index, (weights[:, 1] - weights[:, 0]).tolist(), strict=True))

    def decode(self, chain: Sequence[list[str]]) -> list[bool]:
        """The labelling of highest probability, by Viterbi's algorithm."""
        (s00, s01), (s10, s11) = self.steps.tolist()
        rows, back = self.rows, []
        other = main = 0.0
        for i, features in enumerate(chain):
            gain = sum(rows.get(f, 0.0) for f in features)
            if i:
                back.append((main + s10 > other + s00, main + s11 > other + s01))
                other, main = max(other + s00, main + s10), max(other + s01, main + s11)
            main += gain
        label, out = main > other, []
        for choice in reversed(back):
            out.append(label)
            label = choice[label]
        return [*reversed([*out, label])] if chain else []

    @classmethod
    def train(
        cls, pages: Sequence[tuple[Sequence[list[str]], Sequence[bool]]], rounds: int = 150, ridge: float = 0.02
    ) -> BlockTagger:
        """Fit to labelled pages: each the features of its blocks and whether
        they are main text.  Gradient ascent on the conditional likelihood,
        with forward and backward sums over all pages at once."""
        index = {f: i for i, f in enumerate(sorted({f for chain, _ in pages for fs in chain for f in fs}))}
        n, longest = len(pages), max(len(chain) for chain, _ in pages)
        hot = np.zeros((n, longest, len(index)), np.float32)
        gold, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
        for p, (chain, labels) in enumerate(pages):
            for b, fs in enumerate(chain):
                hot[p, b, [index[f] for f in fs]] = 1
            gold[p, : len(chain)], real[p, : len(chain)] = labels, True
        flat = hot.reshape(-1, len(index))
        target = np.eye(2)[gold] * real[..., None]
        both = real[:, 1:] & real[:, :-1]
        pairs = np.einsum("pbi,pbj->ij", target[:, :-1], target[:, 1:] * both[..., None])
        weights, steps = np.zeros((len(index), 2)), np.zeros((2, 2))
        speed = [np.zeros_like(weights), np.zeros_like(steps)]
        add = lambda x, axis: np.log(np.exp(x - x.max(axis, keepdims=True)).sum(axis)) + x.max(axis)
        for _ in range(rounds):
            score = (flat @ weights.astype(np.float32)).reshape(n, longest, 2).astype(float)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[:, 0] = score[:, 0]
            for b in range(1, longest):
                new = add(ahead[:, b - 1, :, None] + steps, 1) + score[:, b]
                ahead[:, b] = np.where(real[:, b, None], new, ahead[:, b - 1])
            for b in range(longest - 2, -1, -1):
                new = add(steps + (score[:, b + 1] + behind[:, b + 1])[:, None, :], 2)
                behind[:, b] = np.where(real[:, b + 1, None], new, 0)
            total = add(ahead[:, -1], 1)[:, None, None]
            single = np.exp(ahead + behind - total) * real[..., None]
            double = np.exp(
                ahead[:, :-1, :, None] + steps + (score[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None]
            ) * both[..., None, None]
            gradients = [
                flat.T @ (target - single).reshape(-1, 2).astype(np.float32) - ridge * n * weights,
                pairs - double.sum((0, 1)) - ridge * n * steps,
            ]
            for value, past, gradient in zip((weights, steps), speed, gradients, strict=True):
                past += gradient**2
                value += 0.3 * gradient / np.sqrt(past + 1e-8)
        return cls(index, weights, steps)


def main_text(source: str, tagger: BlockTagger) -> str:
    """The page's main blocks, one per line."""
    found = blocks(source)
    keep = tagger.decode([b.features for b in found])
    return "\n".join(b.text for b, main in zip(found, keep, strict=True) if main)


def extract_text(
    pages: DataFrame, tagger: BlockTagger, id_cols: Sequence[str] = ("page_id", "url"), html_col: str = "html"
) -> DataFrame:
    """Returns ``id_cols``, text and n_chars (its code points) for every row.

    The text is empty for NULL and empty pages and for those without main
    text.  Broken markup is read as far as it goes."""
    schema = StructType(
        [*(pages.schema[c] for c in id_cols), StructField("text", StringType()), StructField("n_chars", LongType())]
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, len(id_cols)):
            texts = [main_text(p.as_py() or "", tagger) for p in batch.column(len(id_cols))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=schema.names,
            )

    return pages.select(*id_cols, F.col(html_col).cast("string")).mapInArrow(extract, schema)
