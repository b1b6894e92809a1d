"""Main text of web pages by a recurrent labeller of their blocks.

A bidirectional LSTM reads a page's blocks in order, each as the vectors of its tag path
and of its hashed words, so every block is judged in the context of the whole page.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.llm.page_blocks import Block, blocks_of, composed_page
from creditlake.sources.tables import read_table

NAME_BUCKETS, WORD_BUCKETS = 1024, 1024
NAME_SIZE, WORD_SIZE, HIDDEN = 16, 4, 16
#: Places for blocks in a batch of pages, each padded to the longest; a longer page is read alone.
BATCH_PLACES = 20_000
SAMPLE_PAGES = 200
TRAINING_PAGES, STEPS, BATCH, RATE = 2_000, 500, 40, 0.01


@dataclass
class Grid:
    """Blocks of several pages, laid out by place and page. Buckets count from the names' on."""

    buckets: np.ndarray
    owner: np.ndarray
    share: np.ndarray
    facts: np.ndarray
    place: np.ndarray
    page: np.ndarray
    mask: np.ndarray


def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % size


def grid(pages: list[list[Block]]) -> Grid:
    blocks = [b for page in pages for b in page]
    bags = [[_bucket(n, NAME_BUCKETS) for n in b.path] for b in blocks]
    words = [[NAME_BUCKETS + _bucket(w.lower(), WORD_BUCKETS) for w in b.text.split(" ")] for b in blocks]
    sizes = [len(bag) for pair in zip(bags, words) for bag in pair]
    buckets = np.array([x for pair in zip(bags, words) for bag in pair for x in bag], np.int64)
    lengths = np.array([len(page) for page in pages])
    page = np.repeat(np.arange(len(pages)), lengths)
    place = np.arange(len(blocks)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    mask = np.zeros((max(lengths, default=0), len(pages), 1))
    mask[place, page] = 1
    facts = np.array([(np.log1p(len(b.text)) / 8, b.linked / max(1, len(b.text))) for b in blocks]).reshape(-1, 2)
    share = np.repeat(1 / np.maximum(sizes, 1), sizes)
    return Grid(buckets, np.repeat(np.arange(len(sizes)) // 2, sizes), share, facts, place, page, mask)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


class BlockLabeller:
    """The network. ``weights``: vectors of names and words, both directions, and the output."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = NAME_SIZE + WORD_SIZE + 2
        table = rng.normal(0, 0.3, (NAME_BUCKETS + WORD_BUCKETS, NAME_SIZE + WORD_SIZE))
        table[:NAME_BUCKETS, NAME_SIZE:] = table[NAME_BUCKETS:, :NAME_SIZE] = 0
        gates = [rng.normal(0, 0.2, (size + HIDDEN + 1, 4 * HIDDEN)) for _ in range(2)]
        self.weights = [table, *gates, rng.normal(0, 0.2, (2 * HIDDEN + 1, 1))]

    def inputs(self, g: Grid) -> np.ndarray:
        vectors = np.zeros((len(g.facts), NAME_SIZE + WORD_SIZE))
        for d in range(vectors.shape[1]):
            vectors[:, d] = np.bincount(g.owner, self.weights[0][g.buckets, d] * g.share, len(vectors))
        x = np.zeros((*g.mask.shape[:2], vectors.shape[1] + 2))
        x[g.place, g.page] = np.concatenate((vectors, g.facts), 1)
        return x

    def read(self, x: np.ndarray, mask: np.ndarray, gates: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
        """Hidden states in reading order; what isn't a block leaves the state at zero.

        What each step computed is only kept for ``learning``.
        """
        h = c = np.zeros((x.shape[1], HIDDEN))
        states, steps = np.zeros((*x.shape[:2], HIDDEN)), []
        for t in range(len(x)):
            seen = np.concatenate((x[t], h, np.ones((len(h), 1))), 1)
            z = seen @ gates
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            new, before = np.tanh(z[:, 3 * HIDDEN :]), c
            c = (f * c + i * new) * mask[t]
            h = states[t] = o * np.tanh(c) * mask[t]
            if learning:
                steps.append((seen, i, f, o, new, before, c))
        return states, steps

    def unread(self, pull: np.ndarray, steps: list, mask: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of one direction's gates and inputs, from those of its states."""
        slope, dx = np.zeros_like(gates), np.zeros((*pull.shape[:2], gates.shape[0] - HIDDEN - 1))
        dh = dc = np.zeros(pull.shape[1:])
        for t in range(len(pull) - 1, -1, -1):
            seen, i, f, o, new, before, c = steps[t]
            dh = (dh + pull[t]) * mask[t]
            dc = (dc + dh * o * (1 - np.tanh(c) ** 2)) * mask[t]
            dz = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * np.tanh(c) * o * (1 - o), dc * i * (1 - new**2)), 1)
            slope += seen.T @ dz
            back = dz @ gates.T
            dx[t], dh, dc = back[:, : dx.shape[2]], back[:, dx.shape[2] : -1], dc * f
        return slope, dx

    def logits(self, g: Grid, learning: bool = False) -> tuple[np.ndarray, tuple]:
        x = self.inputs(g)
        ahead, one = self.read(x, g.mask, self.weights[1], learning)
        back, two = self.read(x[::-1], g.mask[::-1], self.weights[2], learning)
        both = np.concatenate((ahead, back[::-1], np.ones((*x.shape[:2], 1))), 2)[g.place, g.page]
        return (both @ self.weights[3])[:, 0], (both, one, two)

    def gradients(self, g: Grid, main: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all blocks."""
        logits, (both, one, two) = self.logits(g, learning=True)
        error = ((_sigmoid(logits) - main) / len(main))[:, None]
        pull = np.zeros((*g.mask.shape[:2], 2 * HIDDEN))
        pull[g.place, g.page] = (error @ self.weights[3].T)[:, :-1]
        ahead, dx = self.unread(pull[:, :, :HIDDEN], one, g.mask, self.weights[1])
        back, dx_back = self.unread(pull[::-1, :, HIDDEN:], two, g.mask[::-1], self.weights[2])
        dv = (dx + dx_back[::-1])[g.place, g.page][:, :-2]
        table = np.zeros_like(self.weights[0])
        for d in range(dv.shape[1]):
            table[:, d] = np.bincount(g.buckets, dv[g.owner, d] * g.share, len(table))
        table[:NAME_BUCKETS, NAME_SIZE:] = table[NAME_BUCKETS:, :NAME_SIZE] = 0
        return [table, ahead, back, both.T @ error]

    def train(self, pages: list[list[Block]], seed: int = 12) -> BlockLabeller:
        """Adam over ``STEPS`` batches of similar length."""
        rng = np.random.default_rng(seed)
        pages = sorted(pages, key=len)
        mean, spread = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights]
        for step in range(1, STEPS + 1):
            first = rng.integers(0, max(1, len(pages) - BATCH))
            batch = pages[first : first + BATCH]
            slopes = self.gradients(grid(batch), np.array([b.main for page in batch for b in page], float))
            for w, m, v, slope in zip(self.weights, mean, spread, slopes):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= RATE * (1 - step / (STEPS + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self

    def main_text(self, htmls: list[str | None]) -> list[str]:
        """Each page's blocks of main text in page order, joined by one space."""
        pages = [blocks_of(html) for html in htmls]
        out = [""] * len(pages)
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = order[-max(1, BATCH_PLACES // longest) :]
            del order[-len(some) :]
            kept = iter(self.logits(grid([pages[i] for i in some]))[0] > 0)
            for i in some:
                out[i] = " ".join([b.text for b in pages[i] if next(kept)])
        return out


def trained_labeller(words: list[str]) -> BlockLabeller:
    """A labeller that learned from composed pages filled with ``words``."""
    rng = np.random.default_rng(13)
    return BlockLabeller().train([composed_page(words or ["word"], rng) for _ in range(TRAINING_PAGES)])


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``: the main text of each whole page.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, comments,
    scripts and styles. Null, empty and textless pages give an empty string. Pages have no
    labels to learn from: the labeller trains on composed layouts, filled with the words of
    about ``SAMPLE_PAGES`` of the pages. An existing column ``text`` is replaced.
    """
    html = F.col(f"`{html_col}`")
    total = max(1, pages.count())
    sample = pages.where(F.pmod(F.xxhash64(html), F.lit(1 << 20)) < max(1, int(SAMPLE_PAGES / total * (1 << 20)))).select(html)
    words = sorted({w for (page,) in sample.toLocalIterator() for b in blocks_of(page) for w in b.text.split()})
    model = pages.sparkSession.sparkContext.broadcast(trained_labeller(words))

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.value.main_text(batch.tolist()), dtype=object)

    return pages.withColumn("text", main_text(html))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
