"""The main text of web pages, without what surrounds it.

A page is cut into blocks: the texts between the tags that start or end a paragraph,
heading, list item or other box. A linear-chain conditional random field labels them as
main text or not, from the elements around each block, the words in their classes and
ids, the look of the text and the label before it. It learns from labelled pages.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments, then tags; quoted attribute values may hold ">". A tag cut off by the end of the page counts.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*?)(?:>|\Z)""", re.S)
NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements that are no text to read.
HIDDEN = {"script", "style", "title", "template", "svg", "iframe", "object", "textarea", "canvas"}
#: Elements without an end tag.
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that stand within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that a new one of their kind ends, and the lists or tables that keep them apart.
ENDED_BY_NEXT = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "tr": {"table"}, "td": {"tr", "table"},
                 "th": {"tr", "table"}}
NO_FEATURES: frozenset[str] = frozenset()


def _looks(text: str, linked: int) -> list[str]:
    """Features of a block's own text."""
    words = text.count(" ") + 1
    found = ["any", f"words{min(words.bit_length(), 6)}", f"linked{round(3 * linked / len(text))}"]
    if text[-1] in ".!?…:;\"”»":
        found.append("sentence")
    if "©" in text:
        found.append("copyright")
    return found


def blocks(page: str) -> Iterator[tuple[str, list[str]]]:
    """Each block of a page as its text, with single spaces, and its features."""
    # The open elements: name, and the features of all elements up to it.
    stack: list[tuple[str, frozenset[str]]] = [("", NO_FEATURES)]
    opened: dict[str, int] = {}
    texts: list[str] = []
    linked = at = 0

    def close(name: str) -> None:
        while opened.get(name):
            last = stack.pop()[0]
            opened[last] -= 1
            if last == name:
                break

    while True:
        tag = MARKUP.search(page, at)
        piece = page[at:tag.start() if tag else len(page)]
        if piece:
            texts.append(html.unescape(piece) if "&" in piece else piece)
            if opened.get("a"):
                linked += len(piece)
        name = tag[2].lower() if tag and tag[2] else ""
        if not tag or name and name not in INLINE:
            text = " ".join("".join(texts).split())
            if text:
                own = next((n for n, _ in reversed(stack) if n not in INLINE), "")
                yield text, [*stack[-1][1], f"on {own}", *_looks(text, min(linked, len(text)))]
            texts, linked = [], 0
        if not tag:
            return
        at = tag.end()
        if not name:
            continue
        if tag[1]:
            close(name)
        elif name in HIDDEN:
            end = re.compile(f"</{re.escape(name)}[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br":
            texts.append(" ")
        elif name not in EMPTY:
            if name not in INLINE:
                close("p")
            for open_name, _ in reversed(stack) if name in ENDED_BY_NEXT and opened.get(name) else ():
                if open_name == name:
                    close(name)
                if open_name == name or open_name in ENDED_BY_NEXT[name]:
                    break
            around, new = stack[-1][1], set()
            if name not in INLINE:
                new.add(f"in {name}")
                new.update(f"named {w.lower()}" for value in NAMED.findall(tag[3]) for w in WORD.findall("".join(value)))
            stack.append((name, around if new <= around else around | new))
            opened[name] = opened.get(name, 0) + 1


@dataclass(frozen=True)
class BlockModel:
    """Log odds of main text by feature, and of each label after another (0 other, 1 main text)."""

    weights: dict[str, float]
    follows: list[list[float]]

    def main_blocks(self, page: str) -> list[str]:
        """The blocks that the likeliest labelling (Viterbi) takes as main text."""
        texts, back = [], []
        other, main = 0.0, 0.0
        (oo, om), (mo, mm) = self.follows
        for text, features in blocks(page):
            score = sum(self.weights.get(f, 0.0) for f in features)
            texts.append(text)
            back.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        label, kept = main > other, []
        for i in range(len(texts) - 1, -1, -1):
            if label:
                kept.append(texts[i])
            label = back[i][label]
        return kept[::-1]


def train(labelled: Iterable[tuple[str, str]], steps: int = 250, shrink: float = 1e-3) -> BlockModel:
    """Fit the model to pages given with their main text, one block a line.

    All pages are held in memory: pass a bounded sample, some hundred pages are enough.
    The likelihood of the labels is raised by gradient steps; ``shrink`` keeps weights small.
    """
    pages = []
    for page, text in labelled:
        main = set(text.split("\n"))
        pages.append([(features, t in main) for t, features in blocks(page)])
    names = {f: i for i, f in enumerate(sorted({f for p in pages for features, _ in p for f in features}))}
    # Blocks are rows of x; the chains run down the columns of the other tables, one for each page.
    at = np.array([(t, p) for p, page in enumerate(pages) for t in range(len(page))]).T
    x = np.zeros((at.shape[1], len(names)))
    for row, features in enumerate(features for page in pages for features, _ in page):
        x[row, [names[f] for f in features]] = 1
    longest = max(map(len, pages))
    y, there = np.zeros((longest, len(pages)), int), np.zeros((longest, len(pages)))
    y[*at], there[*at] = [label for page in pages for _, label in page], 1
    pair_there = there[1:]
    pairs = np.array([[(pair_there * (y[:-1] == a) * (y[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    weights, follows = np.zeros(len(names)), np.zeros((2, 2))
    moments = [np.zeros(len(names) + 4), np.zeros(len(names) + 4)]
    for step in range(1, steps + 1):
        scores = np.zeros((*y.shape, 2))
        scores[*at, 1] = x @ weights
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            forward[t] += np.logaddexp.reduce(forward[t - 1][:, :, None] + follows, 1)
            forward[t] = np.where(there[t][:, None] > 0, forward[t], forward[t - 1])
        for t in range(longest - 2, -1, -1):
            after = np.logaddexp.reduce(follows + (scores[t + 1] + backward[t + 1])[:, None, :], 2)
            backward[t] = np.where(there[t + 1][:, None] > 0, after, 0)
        total = np.logaddexp.reduce(forward[-1], 1)
        main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total) * there
        both = np.exp(forward[:-1][..., None] + follows + (scores + backward)[1:][:, :, None, :] - total[:, None, None])
        gradient = np.concatenate([(y - main)[*at] @ x,
                                   (pairs - (both * pair_there[..., None, None]).sum((0, 1))).ravel()]) / len(pages)
        gradient -= shrink * np.concatenate([weights, follows.ravel()])
        moments = [0.9 * moments[0] + 0.1 * gradient, 0.99 * moments[1] + 0.01 * gradient ** 2]
        change = 0.1 * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, follows = weights + change[:-4], follows + change[-4:].reshape(2, 2)
    return BlockModel({f: float(weights[i]) for f, i in names.items()}, follows.tolist())


# Made-up page parts to learn from: opening tags of boxes that hold the main text, and of boxes that don't.
MAIN_BOXES = ("<article>", "<main>", "<div class=content>", '<div class="post-body">', '<div id="entry">', "<section class='story'>",
              '<article class="post">', "<main id=main><article>", '<div class="article-text">', "<div>", "")
LINK_BOXES = ("<nav>", '<div class="menu">', '<ul class="navigation">', '<div class="breadcrumbs">', "<aside>", '<div id="sidebar">',
              '<div class="related">', '<div class="share social">', "<header>", "<footer>", '<div class="tags">', "<div>")
TEXT_BOXES = ("<header>", '<div class="site-header">', "<footer>", '<div id="footer">', "<aside>", '<div class="sidebar widget">',
              '<div class="ad">', '<div class="ads banner">', '<div class="advert sponsored">', '<div class="promo">',
              '<div class="cookie-notice">', '<div class="notice alert">', '<div class="consent popup">', "<noscript>", "<form>",
              '<form class="newsletter subscribe">', '<div class="login search">', '<section id="comments">',
              '<section class="comments"><article class="comment">', '<ol class="comment-list"><li class="comment">',
              '<div class="reply">', '<div class="advertisement">', '<div class="disclaimer">')


def labelled_pages(count: int = 400, seed: int = 0) -> list[tuple[str, str]]:
    """Made-up pages with their main text, in layouts that many sites share."""
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeioubcdlmnrstv", k=rng.randint(1, 9))) for _ in range(rng.randint(least, most)))

    def prose(most: int = 60) -> str:
        return " ".join(words(1, 12).capitalize() + rng.choice("...!?") for _ in range(rng.randint(1, max(1, most // 12))))

    def closing(box: str) -> str:
        return "".join(f"</{name}>" for name in reversed(re.findall(r"<(\w+)", box)))

    def around() -> str:
        if rng.random() < 0.5:
            box, item = rng.choice(LINK_BOXES), rng.choice(("<li><a href=x>{}</a></li>", "<a href=x>{}</a><br>", "<p><a href=x>{}</a></p>"))
            inside = "".join(item.format(words(1, 4)) for _ in range(rng.randint(1, 8)))
        else:
            box, item = rng.choice(TEXT_BOXES), rng.choice(("{}", "<p>{}</p>", "<h3>{}</h3><p>{}</p>", "<label>{}</label><button>{}</button>"))
            inside = "".join(re.sub("{}", lambda _: rng.choice((words(1, 6), prose(), prose(200))), item) for _ in range(rng.randint(1, 3)))
            if "foot" in box:
                inside = f"&copy; {words(1, 3)} &middot; {inside}"
        return box + inside + closing(box)

    pages = []
    for _ in range(count):
        box, text, inside = rng.choice(MAIN_BOXES), [], []
        for i in range(rng.randint(1, 14)):
            tag = rng.choice(("h1", "h2")) if i == 0 else rng.choices(("p", "h2", "li", "blockquote", "td", "pre"), [20, 2, 2, 1, 1, 1])[0]
            plain = tag[0] == "h" or rng.random() < 0.2  # table rows, code, verse
            text.append(words(1, 9 if tag[0] == "h" else 30) if plain else prose(rng.choice((12, 60, 300))))
            inside.append(f"<{tag}>{text[-1]}</{tag}>")
            if rng.random() < 0.05:
                inside.append(around())
        parts = [*(around() for _ in range(rng.randint(0, 4))), box + "".join(inside) + closing(box),
                 *(around() for _ in range(rng.randint(0, 4)))]
        pages.append((f"<html><head><title>{text[0]}</title></head><body>{''.join(parts)}</body></html>", "\n".join(text)))
    return pages


def add_main_text(pages: DataFrame, model: BlockModel, column: str = "html", out: str = "text") -> DataFrame:
    """Add the main text of each page: its blocks in order, one a line.

    White space within a block, line breaks included, becomes one space, and character
    references are decoded. The text is empty for NULL or empty pages and those without
    main text. Other columns stay, but for one already named ``out``.
    """
    def texts(values: pd.Series) -> pd.Series:
        return pd.Series(["\n".join(model.main_blocks(v)) for v in values], dtype=object)

    return pages.withColumn(out, F.pandas_udf(texts, StringType())(F.coalesce(column, F.lit(""))))
