"""Extract the main text of web pages with a linear-chain conditional random field.

Every page is a sequence of leaf blocks.  The model weighs features of a block's ancestors and
text, and how likely main text follows main text; the best labelling of the whole sequence is
found by the Viterbi algorithm.  So a short line inside an article survives and a sentence in an
advert does not.

The model is trained on labelled pages.  ``made_up_pages`` builds some from common page layouts
with invented words, for users without labelled pages of their own.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.llm.html_blocks import blocks

LabelledPage = list[tuple[frozenset[str], bool]]

#: Page parts around and inside articles, where {} is text, for the made-up pages.
_MAIN_PARTS = ["<p>{}</p>"] * 8 + ["<p>{}", "<h2>{}</h2>", "<h3>{}</h3>", "<blockquote><p>{}</p></blockquote>",
                                   "<ul><li>{}</li><li>{}</li></ul>", "<pre>{}</pre>", "<p><b>{}<br>", "<div>{}</div>",
                                   "<table><tr><td>{}</td><td>{}</td></tr></table>", "<p><a href='/x'>{}</a> {}</p>"]
_WRAPPERS = ["<article>{}</article>"] * 3 + ["<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>",
                                             "<div id='main'><div class='post-body'>{}</div></div>", "<div class='page'>{}</div>",
                                             "<div>{}</div>", "<section class='entry'>{}</section>"]
_OTHER_PARTS = ["<nav><ul><li><a href='/a'>{}</a></li><li><a href='/b'>{}</a></li></ul></nav>", "<header>{}</header>",
                "<header><h1>{}</h1><p>{}</p></header>", "<footer>&copy; {}</footer>", "<footer><p>{}</p><p>{}</p></footer>",
                "<aside><h3>{}</h3><p>{}</p></aside>", "<div class='ad'>{}</div>", "<div class='sponsored'><p>{}</p></div>",
                "<div class='menu'><a href='/c'>{}</a><a href='/d'>{}</a></div>", "<div class='sidebar'><p>{}</p><p>{}</p></div>",
                "<div id='cookie-notice'><p>{}</p><button>{}</button></div>", "<form><label>{}</label><button>{}</button></form>",
                "<div class='newsletter'><p>{}</p></div>", "<div class='share'><a href='/e'>{}</a></div>",
                "<section class='comments'><h3>{}</h3><p>{}</p><p>{}</p></section>", "<div class='hidden'>{}</div>",
                "<div class='footer'>{}</div>", "<div class='header'><p>{}</p></div>", "<ul><li><a href='/f'>{}</a></li></ul>",
                "<div id='comments'><div class='comment'><p>{}</p></div></div>", "<div class='related'><a href='/g'>{}</a></div>"]


@dataclass
class BlockModel:
    """Scores of main text over other text, per feature, and of label pairs (before, after)."""

    weights: dict[str, float]
    steps: np.ndarray

    def main_blocks(self, features: list[frozenset[str]]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other = main = 0.0
        back = []
        for i, block in enumerate(features):
            score = sum(self.weights.get(f, 0.0) for f in block)
            if i:
                back.append((main + mo > other + oo, main + mm >= other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += score
        label, labels = main >= other, []
        for step in reversed(back):
            labels.append(label)
            label = step[label]
        return [label, *reversed(labels)] if features else []


def main_text(pages: DataFrame, model: BlockModel, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """Extract the main text of every page: id column and ``text``.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by an empty line.  Pages that are NULL, empty or have no main text give an empty text.
    Whole pages are read, however broken their markup.  Repeated rows get equal texts.  Other
    columns are ignored.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series) -> pd.Series:
        return pd.Series([extract(page or "", shared.value) for page in htmls], dtype=object)

    return pages.select(F.col(id_col), extracted(F.col(html_col)).alias("text"))


def extract(page: str, model: BlockModel) -> str:
    found = blocks(page)
    return "\n\n".join(b.text for b, main in zip(found, model.main_blocks([b.features for b in found])) if main)


def fit_blocks(pages: list[LabelledPage], rounds: int = 200, penalty: float = 0.002) -> BlockModel:
    """Maximise the likelihood of the labels of all pages by gradient ascent."""
    pages = [p for p in pages if p]
    names = {f: i for i, f in enumerate(sorted({f for page in pages for block, _ in page for f in block}))}
    longest = max(map(len, pages))
    x = np.zeros((len(pages), longest, len(names)))
    gold, real = np.zeros((len(pages), longest)), np.zeros((len(pages), longest))
    for p, page in enumerate(pages):
        for i, (block, label) in enumerate(page):
            x[p, i, [names[f] for f in block]] = 1
            gold[p, i], real[p, i] = label, 1
    both = np.stack([1 - gold, gold], axis=2)
    seen = np.einsum("pia,pib,pi->ab", both[:, :-1], both[:, 1:], real[:, 1:])
    weights, steps, speed = np.zeros(len(names)), np.zeros((2, 2)), 2.0
    momentum, step_momentum = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(rounds):
        unary = np.stack([np.zeros_like(gold), x @ weights], axis=2)
        chance, pairs = _marginals(unary, steps, real)
        slope = np.einsum("pi,pif->f", (gold - chance) * real, x) / real.sum() - penalty * weights
        momentum = 0.9 * momentum + slope
        step_momentum = 0.9 * step_momentum + (seen - pairs) / real.sum() - penalty * steps
        weights, steps = weights + speed * momentum, steps + speed * step_momentum
    return BlockModel(dict(zip(names, weights.tolist())), steps)


def _marginals(unary: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text per block, and expected numbers of label pairs, by forward-backward."""
    n = unary.shape[1]
    ahead, behind = unary.copy(), np.zeros_like(unary)
    for i in range(1, n):
        ahead[:, i] += np.logaddexp.reduce(ahead[:, i - 1, :, None] + steps, axis=1)
    for i in range(n - 2, -1, -1):
        after = np.logaddexp.reduce(steps + (unary[:, i + 1] + behind[:, i + 1])[:, None, :], axis=2)
        behind[:, i] = after * real[:, i + 1, None]
    total = np.logaddexp.reduce(ahead + behind, axis=2)
    pairs = np.exp(ahead[:, :-1, :, None] + steps + (unary + behind)[:, 1:, None, :] - total[:, :-1, None, None])
    return np.exp((ahead + behind)[:, :, 1] - total), (pairs * real[:, 1:, None, None]).sum(axis=(0, 1))


def made_up_pages(count: int = 400, seed: int = 1) -> list[LabelledPage]:
    """Labelled blocks of invented pages: an article with other parts before, in and after it."""
    draw = random.Random(seed)
    pages = []
    for _ in range(count):
        main: set[str] = set()

        def fill(part: str, words: int, is_main: bool) -> str:
            for _ in range(part.count("{}")):
                text = _made_up_text(draw, draw.randint(1, words))
                main.update([text] if is_main else [])
                part = part.replace("{}", text, 1)
            return part

        parts = [fill("<h1>{}</h1>", 12, True)] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 9)):
            parts.append(fill(draw.choice(_MAIN_PARTS), draw.choice([3, 15, 80]), True))
            if draw.random() < 0.1:
                parts.append(fill(draw.choice(_OTHER_PARTS[5:]), 20, False))
        around = [[fill(draw.choice(_OTHER_PARTS), 25, False) for _ in range(draw.randint(0, 4))] for _ in range(2)]
        body = "".join(around[0]) + draw.choice(_WRAPPERS).replace("{}", "".join(parts)) + "".join(around[1])
        page = f"<html><head><title>{_made_up_text(draw, 6)}</title></head><body>{body}</body></html>"
        pages.append([(b.features, any(m in b.text for m in main)) for b in blocks(page)])
    return pages


def _made_up_text(draw: random.Random, words: int) -> str:
    text = " ".join("".join(draw.choices("abcdefghilmnoprstuv", k=draw.randint(3, 9))) for _ in range(words))
    return text.capitalize() + draw.choice([".", ".", ""])
