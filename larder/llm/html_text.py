"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks: the text between the tags that start or end a line. A
bidirectional LSTM reads for every block a vector of its tag path and one of its hashed words,
and decides for each whether it belongs to the article, knowing the whole page.

It learns from pages that say where their article is: blocks inside ``article`` or ``main`` are
text, those in navigation, advertisements, forms and the like are not. Containers that a corpus
may not show in the sample, such as reader comments, are added to the training pages.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 200
HIDDEN = 12
PATH_SIZE, WORDS_SIZE = 48, 16

# Tags that start and end blocks.
BLOCK_TAGS = frozenset("""address article aside blockquote body button dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre
section select summary table tbody td textarea tfoot th thead title tr ul""".split())
# Tags, and words of class and id attributes, that mark what is not the article.
OTHER_TAGS = frozenset("aside button dialog footer form head header menu nav select textarea".split())
OTHER_CLASSES = frozenset("""ad ads advert advertisement banner breadcrumb comment comments cookie footer header
menu nav newsletter notice popup promo related share sidebar social sponsor subscribe widget""".split())
ARTICLE_MARKS = frozenset("article main content story post".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def split_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page with text, in order: the path of tags (and their class and id words)
    above each, and its text with references decoded and white space turned into single spaces."""
    blocks, stack, text, at = [], [], [], 0

    def flush() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        if words:
            blocks.append((tuple(mark for marks in stack for mark in marks), words))
        text.clear()

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        flush()
        if m[2]:
            last = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if last is not None:
                del stack[last:]
            continue
        if stack and stack[-1][0] == "p" or stack and stack[-1][0] == tag and tag in ("li", "dt", "dd", "option", "tr", "td"):
            stack.pop()  # ended by what follows
        if tag != "hr":
            names = " ".join(filter(None, (x for g in _NAMES.findall(m[4]) for x in g))) if m[4] else ""
            stack.append((tag, *(f".{w}" for w in re.findall(r"[a-z]+", names.lower()))))
    text.append(page[at:])
    flush()
    return blocks


def marked_as_text(path: tuple[str, ...]) -> bool:
    """Whether a block's path says that it is part of the article."""
    inside = max((i for i, m in enumerate(path) if m.lstrip(".") in ARTICLE_MARKS), default=-1)
    other = {m for m in path if m in OTHER_TAGS or m[0] == "." and m[1:] in OTHER_CLASSES}
    return inside >= 0 and not other


@lru_cache(maxsize=1 << 16)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    v = np.zeros(PATH_SIZE, np.float32)
    v[[zlib.crc32(m.encode()) % PATH_SIZE for m in path]] = 1
    return v


def block_vectors(blocks: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    """A row per block: tag path, then hashed words and the block's length."""
    out = np.zeros((len(blocks), PATH_SIZE + WORDS_SIZE + 1), np.float32)
    for row, (path, text) in zip(out, blocks):
        words = text.split(" ")
        row[:PATH_SIZE] = _path_vector(path)
        row[PATH_SIZE:-1] = np.bincount([hash_word(w) for w in words], minlength=WORDS_SIZE) / len(words)
        row[-1] = np.log1p(len(words)) / 5
    return out


@lru_cache(maxsize=1 << 18)
def hash_word(word: str) -> int:
    return zlib.crc32(word.lower().encode("utf-8", "replace")) % WORDS_SIZE


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (block, page, feature), and for each page the order that reverses it."""
    longest = max(map(len, pages))
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    back = np.tile(np.arange(longest)[:, None], len(pages))
    for i, page in enumerate(pages):
        x[:len(page), i] = page
        back[:len(page), i] = np.arange(len(page))[::-1]
    return x, back


def _run(x: np.ndarray, w: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of an LSTM that reads ``x`` from the first block to the last."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    own, gates_in = w[x.shape[2] + 1:], x @ w[:x.shape[2]] + w[x.shape[2]]
    states = np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t, z in enumerate(gates_in):
        z = z + h @ own
        i, f, o = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(z[:, 3 * HIDDEN:])
        before, c = (h, c), f * c + i * g
        if keep is not None:
            keep.append((i, f, o, g, *before, np.tanh(c)))
        states[t] = h = o * np.tanh(c)
    return states


def _gradient(x: np.ndarray, w: np.ndarray, kept: list, d_states: np.ndarray) -> np.ndarray:
    """Gradient of the loss by ``w``, from that by the states."""
    own, out = w[x.shape[2] + 1:], np.zeros_like(w)
    dh = dc = np.zeros_like(d_states[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, h_before, c_before, squashed = kept[t]
        dh = dh + d_states[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f), dh * squashed * o * (1 - o),
                             dc * i * (1 - g**2)], axis=1)
        out += np.concatenate([x[t].T @ dz, dz.sum(axis=0, keepdims=True), h_before.T @ dz])
        dh, dc = dz @ own.T, dc * f
    return out


def _both_ways(x, back, forward, backward, kept=(None, None)):
    pages = np.arange(x.shape[1])
    return np.concatenate([_run(x, forward, kept[0]), _run(x[back, pages], backward, kept[1])[back, pages]], axis=2)


def label_blocks(model: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, whether each of its blocks is text of the article."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    while order:
        some = order[-max(1, min(512, 50_000 // len(pages[order[-1]]))):]
        del order[-len(some):]
        x, back = _batch([pages[i] for i in some])
        score = _both_ways(x, back, *model[:2]) @ model[2][:-1] + model[2][-1]
        for n, i in enumerate(some):
            out[i] = score[:len(pages[i]), n] > 0
    return out


def _with_other_containers(blocks: list, rng: np.random.Generator) -> list:
    """The page with some blocks moved into containers that are not part of an article."""
    out = []
    for path, text in blocks:
        out.append((path, text))
        if rng.random() < 0.15:
            mark = sorted(OTHER_TAGS | {f".{c}" for c in OTHER_CLASSES})[rng.integers(len(OTHER_TAGS | OTHER_CLASSES)) - 1]
            out.append(((*path[:rng.integers(2, 4)], *(("div", mark) if mark[0] == "." else (mark,)), "p"), text))
    return out


def train_labeller(pages: list[str], steps: int = 150, seed: int = 0) -> list[np.ndarray]:
    """Fit the labeller on pages that mark their article."""
    rng = np.random.default_rng(seed)
    sequences = [b for p in pages for b in [split_blocks(p)] if any(marked_as_text(path) for path, _ in b)]
    sequences = [_with_other_containers(b, rng) for b in sequences]
    size = PATH_SIZE + WORDS_SIZE + 1
    model = [rng.normal(0, 0.1, (size + 1 + HIDDEN, 4 * HIDDEN)).astype(np.float32) for _ in range(2)]
    model.append(np.zeros(2 * HIDDEN + 1, np.float32))
    model[2][:-1] = rng.normal(0, 0.1, 2 * HIDDEN)
    if not sequences:
        model[2][:] = [*[0] * (2 * HIDDEN), 1]
        return model
    data = sorted(((block_vectors(b), np.array([marked_as_text(p) for p, _ in b], np.float32)) for b in sequences),
                  key=lambda d: len(d[0]))
    means, squares = [np.zeros_like(w) for w in model], [np.zeros_like(w) for w in model]
    for step in range(1, steps + 1):
        at = rng.integers(0, max(1, len(data) - 31))
        some = data[at:at + 32]
        x, back = _batch([v for v, _ in some])
        y, real = np.zeros(x.shape[:2], np.float32), np.zeros(x.shape[:2], np.float32)
        for i, (_, labels) in enumerate(some):
            y[:len(labels), i], real[:len(labels), i] = labels, 1
        kept, pages_at = ([], []), np.arange(x.shape[1])
        states = _both_ways(x, back, *model[:2], kept)
        error = (_sigmoid(states @ model[2][:-1] + model[2][-1]) - y) * real / real.sum()
        d_states = error[:, :, None] * model[2][:-1]
        gradients = [_gradient(x, model[0], kept[0], d_states[:, :, :HIDDEN]),
                     _gradient(x[back, pages_at], model[1], kept[1], d_states[back, pages_at, HIDDEN:]),
                     np.append(np.einsum("tb,tbh->h", error, states), error.sum())]
        for w, g, m, s in zip(model, gradients, means, squares):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            w -= 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                 training_pages: int = TRAINING_PAGES) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row: the blocks of the article,
    one per line.

    The labeller is trained on at most ``training_pages`` pages, those with the smallest hashes
    of their ids, that mark their article and are shorter than 100,000 characters; without any,
    every block counts as text. A null or
    empty page has an empty text. Repeated rows are treated alike, other columns ignored."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    marked = rows.where("html RLIKE '(?i)<(article|main)' AND length(html) < 100000")
    order = [F.xxhash64("page_id"), F.col("page_id")]
    # Ids first: the best pages of every partition would be more than the driver can hold.
    chosen = marked.select("page_id").orderBy(*order).limit(training_pages)
    sample = (marked.join(F.broadcast(chosen), "page_id", "left_semi")
              .orderBy(*order, F.xxhash64("html")).limit(training_pages).select("html"))
    model = train_labeller([r["html"] for r in sample.collect()])

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            blocks = [split_blocks(page or "") for page in frame.pop("html")]
            labels = label_blocks(model, [block_vectors(b) for b in blocks])
            text = ["\n".join(t for (_, t), keep in zip(b, k) if keep) for b, k in zip(blocks, labels)]
            yield frame.assign(text=text, n_chars=[len(t) for t in text])

    kind = dict(rows.dtypes)
    return rows.mapInPandas(extract, f"page_id {kind['page_id']}, url {kind['url']}, text string, n_chars long")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
