"""Main text of web pages, by a recurrent network that labels blocks.

A page is read as a sequence of text blocks. Each block is a vector: hashed
names of the elements around it, hashed words, its length, links and
punctuation, and what part of the page's text stands in the same container. A
bidirectional LSTM in numpy reads the sequence both ways, so every block is
judged in the context of the whole page, and the blocks taken for article text
are joined.

The network is trained on made-up layouts, filled with blocks of the pages at
hand: texts that several pages share stand for menus and notices, the others
for articles. Some layouts use names that sites commonly give to such parts, the
others invented names or none, so that the network learns to tell an article
by what it looks like. No labelled pages are needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from random import Random
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.batches import SpanHasher, find_words, lower_ascii
from podium.llm.html_blocks import Block, page_blocks
from podium.llm.tables import read_table, sample_by_hash

PATH_SIZE, WORD_SIZE, OTHER_SIZE = 128, 16, 12
HIDDEN = 16
BATCH_BLOCKS = 4096

#: Elements that sites put around article text, and around everything else.
ARTICLE_NAMES = ("article", "main", "div content", "div main-content", "div article-body", "div post", "div entry-content",
                 "section story", "div text", "article post", "main content", "div page-content", "section article")
OTHER_NAMES = ("nav", "header", "footer", "aside", "form", "nav menu", "ul menu", "div menu", "div navbar", "div sidebar",
               "aside sidebar", "div ad", "div ads", "div advert", "div advertisement", "div sponsored", "div banner",
               "div promo", "div cookie", "div cookie-notice", "div notice", "div alert", "div popup", "div consent",
               "div newsletter", "div subscribe", "form search", "div login", "div comments", "section comments",
               "div comment", "ol comment-list", "div responses", "div replies", "div related", "div recommended",
               "div share", "div social", "div breadcrumbs", "div footer", "div header", "div copyright", "div legal",
               "div tags", "div widget", "div pagination", "div toolbar", "dialog", "div disclaimer")
#: Those that pages have even where all other names are their own.
PLAIN_NAMES = ("footer", "header", "aside", "div ad")
COMMENT_NAMES = ("div comments", "section comments", "div comment", "ol comment-list", "div responses", "div replies")


#: Elements that hold text within a container.
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table tbody thead tr td th figure figcaption".split())


@lru_cache(maxsize=65536)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed words and letter triples of the names of all elements around a block."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for name in path:
        tag, *names = name.lower().split()
        vector[crc32(f"<{tag}>".encode()) % PATH_SIZE] = 1
        for word in names:
            for piece in "".join(c if c.isalpha() else " " for c in word).split():
                for gram in {piece, *(f"^{piece}$"[i:i + 4] for i in range(len(piece) - 1))}:
                    vector[crc32(gram.encode()) % PATH_SIZE] += 0.5
    return vector


def _container(path: tuple[str, ...]) -> tuple[str, ...]:
    end = len(path)
    while end and path[end - 1].split()[0] in TEXT_TAGS:
        end -= 1
    return path[:end]


def _context(page: Sequence[Block]) -> np.ndarray:
    """How each block's container compares with the page: its share of text, links, size, and the block's place."""
    numbers: dict[tuple[str, ...], int] = {}
    container = np.array([numbers.setdefault(_container(b.path), len(numbers)) for b in page])
    length, linked = np.array([[len(b.text), b.linked] for b in page], float).T
    chars, links, blocks = (np.bincount(container, w, len(numbers))[container] for w in (length, linked, np.ones(len(page))))
    share = chars / length.sum()
    return np.stack([share, share >= share.max(), links / chars, np.log1p(chars / blocks) / 6, np.log1p(blocks) / 3,
                     np.arange(len(page)) / len(page)], axis=1)


def block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """One row of inputs for each block of all pages; words are counted over the whole text."""
    blocks = [b for page in pages for b in page]
    texts = [b.text.encode("utf-8", "replace") for b in blocks]
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    data = lower_ascii(np.frombuffer(b"".join(texts), np.uint8))
    words = find_words(data, offsets)
    bucket = (SpanHasher(data).spans(words.start, words.end) % np.uint64(WORD_SIZE)).astype(np.int64)
    counts = np.bincount(words.text * WORD_SIZE + bucket, minlength=len(blocks) * WORD_SIZE).reshape(-1, WORD_SIZE)
    n_words = counts.sum(axis=1)
    length = np.array([len(b.text) for b in blocks])
    other = np.stack([np.log1p(n_words) / 4, np.log1p(length) / 6, np.array([b.linked for b in blocks]) / length,
                      np.array([b.text[-1] in ".!?:;\"”" for b in blocks]), n_words < 4, n_words > 40], axis=1)
    return np.concatenate([np.stack([_path_vector(b.path) for b in blocks]), counts / np.maximum(n_words, 1)[:, None],
                           other, np.concatenate([_context(page) for page in pages])], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """Bidirectional LSTM with one output: the chance that a block is article text."""

    def __init__(self, seed: int = 0):
        draw, size = np.random.default_rng(seed), PATH_SIZE + WORD_SIZE + OTHER_SIZE
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype(np.float32)
        self.weights = {"input": normal(2, size, 4 * HIDDEN, scale=0.1), "state": normal(2, HIDDEN, 4 * HIDDEN, scale=0.2),
                        "bias": np.zeros((2, 4 * HIDDEN), np.float32), "output": normal(2 * HIDDEN, scale=0.3),
                        "direct": np.zeros(size + 1, np.float32)}
        self.weights["bias"][:, HIDDEN:2 * HIDDEN] = 1  # forget gates begin open

    def _run(self, x: np.ndarray, lengths: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Hidden states of both directions, one row for each row of x (pages one after another)."""
        steps, pages = int(lengths.max()), len(lengths)
        first = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        page = np.repeat(np.arange(pages), lengths)
        place = np.arange(len(x)) - first[page]
        hidden = np.zeros((len(x), 2 * HIDDEN), np.float32)
        for way in (0, 1):
            at = place if way == 0 else lengths[page] - 1 - place
            given = np.zeros((steps, pages, 4 * HIDDEN), np.float32)
            given[at, page] = x @ self.weights["input"][way] + self.weights["bias"][way]
            h, c = np.zeros((2, pages, HIDDEN), np.float32)
            states = np.zeros((steps, pages, HIDDEN), np.float32)
            kept = []
            for t in range(steps):
                gates = given[t] + h @ self.weights["state"][way]
                i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
                g = np.tanh(gates[:, 3 * HIDDEN:])
                previous, c = (h, c), f * c + i * g
                h = o * np.tanh(c)
                states[t] = h
                if trace is not None:
                    kept.append((i, f, o, g, c, *previous))
            hidden[:, way * HIDDEN:(way + 1) * HIDDEN] = states[at, page]
            if trace is not None:
                trace.append((at, page, kept))
        return hidden

    def _chance(self, x: np.ndarray, hidden: np.ndarray) -> np.ndarray:
        direct = self.weights["direct"]
        return _sigmoid(hidden @ self.weights["output"] + x @ direct[:-1] + direct[-1])

    def label(self, x: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The chance of every block, for pages of the given numbers of blocks (over 0)."""
        return self._chance(x, self._run(x, lengths))

    def gradients(self, x: np.ndarray, lengths: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through time."""
        trace: list = []
        hidden = self._run(x, lengths, trace)
        error = ((self._chance(x, hidden) - wanted) / len(x)).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in self.weights.items()}
        grads["output"] = hidden.T @ error
        grads["direct"] = np.append(x.T @ error, error.sum())
        for way, (at, page, kept) in enumerate(trace):
            outer = np.zeros((len(kept), len(lengths), HIDDEN), np.float32)
            outer[at, page] = error[:, None] * self.weights["output"][way * HIDDEN:(way + 1) * HIDDEN]
            inner = np.zeros((len(kept), len(lengths), 4 * HIDDEN), np.float32)
            dh, dc = np.zeros((2, len(lengths), HIDDEN), np.float32)
            for t in range(len(kept) - 1, -1, -1):
                i, f, o, g, c, h_before, c_before = kept[t]
                dh = dh + outer[t]
                squashed = np.tanh(c)
                dc = dc + dh * o * (1 - squashed ** 2)
                inner[t] = np.concatenate([dc * g * i * (1 - i), dc * c_before * f * (1 - f),
                                           dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
                grads["state"][way] += h_before.T @ inner[t]
                dh, dc = inner[t] @ self.weights["state"][way].T, dc * f
            flat = inner[at, page]
            grads["input"][way] = x.T @ flat
            grads["bias"][way] = flat.sum(axis=0)
        return grads


class Texts(NamedTuple):
    """Texts to fill layouts with: those of articles, and those that several pages share."""

    article: Sequence[str]
    shared: Sequence[str]


class _Layout:
    """A page of random layout: its blocks, and which of them are article text."""

    def __init__(self, draw: Random, texts: Texts):
        self.draw, self.texts = draw, texts
        self.blocks: list[Block] = []
        self.wanted: list[bool] = []
        self.named = draw.random() < .6  # whether names tell what parts are
        shell = () if draw.random() < .1 else ("html", "body")
        if draw.random() < .5:
            shell = (*shell, "div " + draw.choice(["page", "wrapper", "container", "site"]))
        self._others(shell, 4)
        article = (*shell, self._name(ARTICLE_NAMES)) if draw.random() < .9 else shell  # or straight in the page
        if draw.random() < .2:
            article = (*article, self._name(ARTICLE_NAMES))
        self._article(article)
        self._others(shell, 4)

    def _invented(self) -> str:
        word = "".join(self.draw.choices("abcdefghiklmnoprstuvwz", k=self.draw.randrange(2, 9)))
        return self.draw.choice(["div", "div", "section"]) + (f" {word}" if self.draw.random() < .8 else "")

    def _name(self, known: Sequence[str]) -> str:
        return self.draw.choice(known) if self.named and self.draw.random() < .9 else self._invented()

    def _text(self, pool: Sequence[str], most_words: int | None = None) -> str:
        text = pool[self.draw.randrange(len(pool))]
        return text if most_words is None else " ".join(text.split()[:self.draw.randrange(1, most_words + 1)])

    def _add(self, path: tuple[str, ...], tag: str, text: str, article: bool, linked: bool = False) -> None:
        inner = {"li": ("ul", "li"), "text": ()}.get(tag, (tag,))
        self.blocks.append(Block((*path, *inner), text, len(text) if linked else 0))
        self.wanted.append(article)

    def _article(self, path: tuple[str, ...]) -> None:
        draw, short = self.draw, self.draw.random() < .3
        if draw.random() < .15:  # hardly more than a heading
            for tag in ("h1", *draw.choices(["p", "text"], k=draw.randrange(0, 3))):
                self._add(path, tag, self._text(self.texts.article, 6), True)
            return
        if draw.random() < .8:
            self._add(path, draw.choice(["h1", "h1", "h2"]), self._text(self.texts.article, 12), True)
        for _ in range(draw.randrange(1, 4)):
            for _ in range(draw.randrange(1, 3 if short else 10)):
                self._add(path, draw.choice(["p", "p", "p", "p", "text", "blockquote"]),
                          self._text(self.texts.article, 25 if short or draw.random() < .15 else None), True)
            if draw.random() < .3:
                self._add(path, draw.choice(["h2", "h3"]), self._text(self.texts.article, 6), True)
                for _ in range(draw.randrange(2, 9) if draw.random() < .6 else 0):
                    self._add(path, "li", self._text(self.texts.article, 9), True)
            if draw.random() < .3:
                self._others(path, 1)

    def _others(self, path: tuple[str, ...], most: int) -> None:
        for _ in range(self.draw.randrange(0, most + 1)):
            self.draw.choice([self._menu, self._menu, self._notice, self._notice, self._comments])(path)

    def _menu(self, path: tuple[str, ...]) -> None:
        path = (*path, self._name(OTHER_NAMES))
        tag = self.draw.choice(["li", "text", "p", "div"])
        for _ in range(self.draw.randrange(2, 9)):
            self._add(path, tag, self._text(self.texts.shared, 4), False, linked=self.draw.random() < .95)

    def _notice(self, path: tuple[str, ...]) -> None:
        """An advert, a notice, a footer, a form: a few short texts."""
        path = (*path, self.draw.choice(PLAIN_NAMES) if self.draw.random() < .5 else self._name(OTHER_NAMES))
        for _ in range(self.draw.randrange(1, 4)):
            pool = self.texts.shared if self.draw.random() < .5 else self.texts.article
            self._add(path, self.draw.choice(["text", "text", "p", "h3"]), self._text(pool, 18), False,
                      linked=self.draw.random() < .3)

    def _comments(self, path: tuple[str, ...]) -> None:
        """Readers' comments: who, when, and some text, again and again."""
        path, item = (*path, self._name(COMMENT_NAMES)), self._invented()
        if self.draw.random() < .6:
            self._add(path, "h3", self._text(self.texts.shared, 3), False)
        tags, linked, reply = self.draw.choices(["text", "p", "h4"], k=2), self.draw.random() < .5, self.draw.random() < .5
        for _ in range(self.draw.randrange(1, 8)):
            here = (*path, item)
            self._add(here, tags[0], self._text(self.texts.article, 2), False, linked=linked)
            self._add(here, "p", self._text(self.texts.article, 50), False)
            if reply:
                self._add(here, tags[1], self._text(self.texts.shared, 2), False, linked=True)


def train_labeller(texts: Texts, rounds: int = 700, pages: int = 24, seed: int = 7) -> BlockLabeller:
    """Train on rounds batches of made-up pages by Adam."""
    draw, layouts, model = np.random.default_rng(seed), Random(seed), BlockLabeller(seed)
    article = texts.article or ["A line of text."]
    texts = Texts(article, texts.shared or article)
    mean = {k: np.zeros_like(v) for k, v in model.weights.items()}
    square = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, rounds + 1):
        made = [page for page in (_Layout(layouts, texts) for _ in range(pages)) if page.blocks]
        x = block_features([page.blocks for page in made])
        x[:, :PATH_SIZE] *= draw.random((len(x), PATH_SIZE)) > .03  # no single name may decide alone
        grads = model.gradients(x, np.array([len(page.blocks) for page in made]), np.concatenate([page.wanted for page in made]))
        rate = 0.02 * min(1, 2 * (1 - step / (rounds + 1)))
        for k, g in grads.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            model.weights[k] -= (rate * (mean[k] / (1 - 0.9 ** step)) /
                                 (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return model


def main_texts(model: BlockLabeller, pages: Sequence[str | None]) -> list[str]:
    """The article text of each page: its blocks in page order, one a line."""
    blocks = [page_blocks(html) if html else [] for html in pages]
    texts = [""] * len(pages)
    order = sorted((i for i, b in enumerate(blocks) if b), key=lambda i: len(blocks[i]))
    while order:
        count = max(1, min(len(order), BATCH_BLOCKS // len(blocks[order[0]])))
        while count > 1 and count * len(blocks[order[count - 1]]) > 2 * BATCH_BLOCKS:
            count //= 2
        chosen, order = order[:count], order[count:]
        lengths = np.array([len(blocks[i]) for i in chosen])
        chance = model.label(block_features([blocks[i] for i in chosen]), lengths)
        for i, own in zip(chosen, np.split(chance, np.cumsum(lengths)[:-1])):
            texts[i] = "\n".join(b.text for b, p in zip(blocks[i], own) if p >= 0.5)
    return texts


def extract_pages(pages: DataFrame, sample_pages: int = 200) -> DataFrame:
    """page_id, url, text and n_chars (characters of text) of every page.

    Texts to fill the training layouts come from sample_pages pages at most,
    those whose ids hash lowest. Null and empty pages, and pages without an
    article, have an empty text. Repeated rows are extracted each.
    """
    sample = sample_by_hash(pages.where("html is not null and page_id is not null").select("page_id", "html"),
                            "page_id", sample_pages)
    model = train_labeller(sample_texts(sample))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                texts = pa.array(main_texts(model, rows.column(2).to_pylist()), pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns[:2], texts], ["page_id", "url", "text"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return (pages.select("page_id", "url", "html").mapInArrow(extract, schema)
            .withColumn("n_chars", F.length("text").cast("long")))


def sample_texts(pages: DataFrame) -> Texts:
    """The whole texts of all blocks of some pages, those that two pages or more share apart."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text for html in batch.column(0).to_pylist() for text in {b.text for b in page_blocks(html)}]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])

    found = pages.select("html").mapInArrow(cut, "text string").groupBy("text").count().orderBy("text").collect()
    return Texts([r.text for r in found if r["count"] == 1], [r.text for r in found if r["count"] > 1])


def extract_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_pages(read_table(spark, source_dir, "pages"))
