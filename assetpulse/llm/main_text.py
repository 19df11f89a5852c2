"""Main text of web pages by a recurrent network over their blocks.

A page is cut into leaf blocks of text. Each block is described by the tags it
lies in and by its words, both hashed. A bidirectional LSTM reads the blocks
of a page in order, so that what surrounds a block counts as much as the block
itself, and says which ones belong to the article.

The network learns from page plans: sequences of blocks as sites of many kinds
lay them out, filled with words of a bounded sample of the pages at hand.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*+)>|<(/?)([a-z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Tags that stand inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Tags without content, and tags that end when the next of their kind begins.
EMPTY = frozenset("area base col embed hr input link meta param source track".split())
ENDED = frozenset("p li dt dd tr td th option".split())
PATH, WORDS = 64, 32
WIDTH = PATH + WORDS + 4
HIDDEN = 16


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int


def tag_names(tag: str, attributes: str) -> tuple[str, ...]:
    """A tag and the words of its class, id and role."""
    found = " ".join(m.strip("\"'") for m in NAMES.findall(attributes)) if "=" in attributes else ""
    return (tag, *re.findall(r"[a-z]+", found.lower()))


def leaf_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, references decoded, white space made single."""
    out: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    links, linked, at = 0, 0, 0

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            out.append(Block(tuple(n for _, names in stack for n in names), text, linked))
        parts.clear()
        linked = 0

    for m in TOKEN.finditer(page):
        if m.start() > at:
            parts.append(piece := page[at:m.start()])
            linked += len(piece) * (links > 0)
        at = m.end()
        tag = (m[3] or m[6] or "").lower()
        if not tag:
            continue
        ending = m[2] or m[5]
        if tag in INLINE:
            if tag == "a":
                links = 0 if ending else 1
            elif tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if ending:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
        elif tag not in EMPTY:
            if stack and stack[-1][0] in ENDED and (tag == stack[-1][0] or stack[-1][0] == "p"):
                stack.pop()
            stack.append((tag, tag_names(tag, m[4] or m[7] or "")))
    parts.append(page[at:])
    close()
    return out


def place(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def described(blocks: list[Block], paths: dict, places: dict) -> np.ndarray:
    """One vector per block; the two stores keep what was hashed before."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    for i, (row, block) in enumerate(zip(out, blocks)):
        if (path := paths.get(block.path)) is None:
            path = np.zeros(PATH, np.float32)
            for name in set(block.path):
                path[place(name, PATH)] = 1
            if len(paths) < 100_000:
                paths[block.path] = path
        row[:PATH] = path
        words = block.text.split(" ")
        found = []
        for word in words:
            if (p := places.get(word)) is None:
                p = place(word.lower(), WORDS)
                if len(places) < 300_000:
                    places[word] = p
            found.append(p)
        row[PATH:-4] = np.bincount(found, minlength=WORDS) / len(words)
        row[-4:] = (np.log1p(len(words)) / 5, min(1.0, block.linked / len(block.text)),
                    block.text[-1] in ".!?…:\"”»", i / len(blocks))
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.normal(0, 1, shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {f"{name}{way}": value for way in (0, 1) for name, value in (
            ("x", draw(WIDTH, 4 * HIDDEN)), ("h", draw(HIDDEN, 4 * HIDDEN)), ("b", np.zeros(4 * HIDDEN, np.float32)))}
        self.weights |= {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def read(self, x: np.ndarray, mask: np.ndarray, way: int, keep: list | None = None) -> np.ndarray:
        """States of one direction; ``x`` is time by page by feature."""
        w = self.weights
        given = x @ w[f"x{way}"] + w[f"b{way}"]
        state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
        for t in (range(len(x) - 1, -1, -1) if way else range(len(x))):
            gates = given[t] + state @ w[f"h{way}"]
            opened, new = sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            i, f, o = np.split(opened, 3, 1)
            before, last = cell, state
            cell = (f * cell + i * new) * mask[t]
            state = o * np.tanh(cell)
            out[t] = state
            if keep is not None:
                keep.append((t, i, f, o, new, before, last, cell))
        return out

    def scores(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        both = np.concatenate([self.read(x, mask, 0), self.read(x, mask, 1)], 2)
        return (both @ self.weights["out"] + self.weights["bias"])[:, :, 0]

    def slopes(self, x: np.ndarray, mask: np.ndarray, goal: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over all blocks."""
        w, kept = self.weights, ([], [])
        both = np.concatenate([self.read(x, mask, way, kept[way]) for way in (0, 1)], 2)
        error = (sigmoid(both @ w["out"] + w["bias"]) - goal[:, :, None]) * mask / mask.sum()
        out = {"out": np.einsum("tbh,tbo->ho", both, error), "bias": error.sum((0, 1))}
        back = error @ w["out"].T
        for way in (0, 1):
            given = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
            to_state = to_cell = np.zeros((x.shape[1], HIDDEN), np.float32)
            to_h = np.zeros_like(w[f"h{way}"])
            for t, i, f, o, new, before, last, cell in reversed(kept[way]):
                to_state = to_state + back[t, :, way * HIDDEN:(way + 1) * HIDDEN]
                tanh = np.tanh(cell)
                to_cell = (to_cell + to_state * o * (1 - tanh**2)) * mask[t]
                given[t] = np.concatenate([to_cell * new * i * (1 - i), to_cell * before * f * (1 - f),
                                           to_state * tanh * o * (1 - o), to_cell * i * (1 - new**2)], 1)
                to_h += last.T @ given[t]
                to_state, to_cell = given[t] @ w[f"h{way}"].T, to_cell * f
            out |= {f"x{way}": np.einsum("tbx,tbg->xg", x, given, optimize=True), f"h{way}": to_h, f"b{way}": given.sum((0, 1))}
        return out


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages side by side, time first, and a mask of the blocks that exist."""
    x = np.zeros((max(map(len, pages)), len(pages), WIDTH), np.float32)
    mask = np.zeros((*x.shape[:2], 1), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


#: How sites mark up articles and what stands around them: paths of tags and names, then words often found there.
ARTICLES = ("article", "main", "main article", "div content", "div post", "div entry content", "div article body",
            "section story", "div main", "div main content", "div text", "article post content", "")
AROUND = (
    ("nav ul li|nav|div nav ul li|div menu ul li|header nav ul li|ul menu li|div breadcrumb|nav ol li", 0.95, 3,
     "Home News About Contact Login Search Menu"),
    ("header|header div|div header|header h|div logo|div top header", 0.3, 5, "Welcome Search Subscribe Login"),
    ("aside|aside div|div sidebar|div sidebar ul li|aside ul li|div widget|div related ul li|aside p|div sidebar p", 0.5, 9,
     "Related Popular Recent Posts More Tags"),
    ("div ad|div ads|div advert|div advertisement|div sponsored|aside ad|div banner|div promo|div ad p", 0.2, 12,
     "Advertisement Sponsored Buy now Offer"),
    ("div cookie|div cookie notice|div notice|div consent|div gdpr p|div alert|div popup|div newsletter|div notice p", 0.1, 14,
     "We use cookies Accept privacy policy settings"),
    ("form|form div|div form|form p|form fieldset|div search form|form button|form select option", 0.0, 4,
     "Name Email Submit Search Send Password"),
    ("div comments|div comment|section comments div comment|ol comment list li|div comments p|ul comments li p|div replies p"
     "|section comments p|div comment body p", 0.05, 16, "Reply said Comment likes ago"),
    ("footer|footer p|div footer|footer ul li|div copyright|footer div|div bottom footer", 0.3, 10,
     "© Copyright · All rights reserved Privacy Terms Imprint"),
)
FIRST, LAST = (0, 1, 3, 4, 5, 2), (5, 6, 2, 3, 4, 7)


def page_plan(random: np.random.Generator, words: list[str]) -> tuple[list[Block], list[int]]:
    """The blocks of one invented page, and which of them are its article."""
    blocks, goal = [], []
    outer = ("html", "body", *(("div", *random.choice(["wrapper", "page", "container", "site"], 1)) if random.random() < 0.4 else ()))

    def say(n: int, hints: str = "") -> str:
        text = [words[k] for k in random.integers(0, len(words), max(1, n))]
        for hint in random.permutation(hints.split())[:random.integers(0, 4)]:
            text[random.integers(len(text))] = str(hint)
        return " ".join(text) + ("." if n > 4 else "")

    def around(kind: int, inside: tuple[str, ...] = ()) -> None:
        paths, links, length, hints = AROUND[kind]
        path = str(random.choice(paths.split("|")))
        many = random.integers(2, 9) if "li" in path.split() or kind == 6 else random.integers(1, 3)
        for _ in range(many):
            text = say(int(random.integers(1, 2 * length + 1)), hints)
            blocks.append(Block((*outer, *inside, *path.split()), text, len(text) * int(random.random() < links)))
            goal.append(0)

    for kind in FIRST:
        if random.random() < (0.85 if kind == 0 else 0.35):
            around(kind)
    article = (*str(random.choice(ARTICLES)).split(),)
    for k in range(int(random.integers(1, 25))):
        tag = "h h1" if k == 0 and random.random() < 0.8 else str(random.choice(
            ["p", "p", "p", "p", "p", "p", "h2", "ul li", "blockquote", "blockquote p", "pre", "table tr td", "h3", "div"]))
        size = 10 if tag[0] == "h" else int(random.integers(1, 120) if random.random() < 0.7 else random.integers(1, 8))
        blocks.append(Block((*outer, *article, *tag.replace("h h1", "h1").split()), say(size), 0))
        goal.append(1)
        if random.random() < 0.03:
            around(int(random.choice([2, 3, 4, 5])), article)
    for kind in LAST:
        if random.random() < (0.85 if kind == 7 else 0.35):
            around(kind, article if kind == 6 and random.random() < 0.3 else ())
    return blocks, goal


def train(words: list[str], plans: int = 1_000, rounds: int = 10, size: int = 50, rate: float = 0.01) -> Labeller:
    """Fit the network to invented pages filled with ``words``."""
    random, model = np.random.default_rng(5), Labeller()
    paths, places = {}, {}
    pages = [(described(blocks, paths, places), np.array(goal, np.float32))
             for blocks, goal in (page_plan(random, words or ["word"]) for _ in range(plans))]
    pages.sort(key=lambda p: len(p[1]))
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for _ in range(rounds):
        for start in random.permutation(range(0, plans, size)):
            part = pages[start:start + size]
            x, mask = padded([p for p, _ in part])
            goal = np.zeros(x.shape[:2], np.float32)
            for k, (_, labels) in enumerate(part):
                goal[:len(labels), k] = labels
            step += 1
            for k, slope in model.slopes(x, mask, goal).items():
                first, second = moments[k]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                model.weights[k] -= (rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return model


def extract(pages: DataFrame, sample: int = 200) -> DataFrame:
    """Return page_id, url, text and n_chars for every page.

    ``pages`` needs page_id, url and html. The text holds the article's blocks
    in page order with an empty line between them; it is empty where the html is
    null, empty or has no article. The network's words come from ``sample``
    pages.
    """
    seen = pages.select("html").where("html is not null").limit(sample).collect()
    words = [w for row in seen for block in leaf_blocks(row["html"]) for w in block.text.split(" ")]
    model = pages.sparkSession.sparkContext.broadcast(train(words).weights)

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labeller = Labeller()
        labeller.weights = model.value
        paths, places = {}, {}
        for batch in batches:
            texts = [""] * len(batch)
            blocks = [leaf_blocks(page or "") for page in batch["html"]]
            order = sorted((k for k, b in enumerate(blocks) if b), key=lambda k: len(blocks[k]))
            while order:  # pages of like length together, fewer of the long ones
                longest = len(blocks[order[-1]])
                size = max(1, min(256, 20_000 // longest))
                part, order = order[-size:], order[:-size]
                x, mask = padded([described(blocks[k], paths, places) for k in part])
                chosen = labeller.scores(x, mask) > 0
                for column, k in enumerate(part):
                    texts[k] = "\n\n".join(b.text for b, yes in zip(blocks[k], chosen[:, column]) if yes)
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts,
                                "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(
        extracted, "page_id long, url string, text string, n_chars long")


def texts_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
