"""Main text of web pages: a recurrent network labels every block of a page as article or not.

The network reads a page's blocks in both directions, so that each is judged by the whole page. A block is
described by its tag path, its words (both hashed) and a few measures. The weights are trained here in
numpy on pages laid out from a small set of page parts and filled with words of the given pages.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.html_blocks import Block, blocks_of
from cardlake.llm.sampling import hash_sample

PATH_SIZE, WORD_SIZE, HIDDEN = 256, 64, 24
INPUT = PATH_SIZE + WORD_SIZE + 4
MARK = "\x01"  # begins the article's blocks in training pages


@lru_cache(maxsize=1 << 12)
def _path_bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % PATH_SIZE


@lru_cache(maxsize=1 << 16)
def _word_bucket(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % WORD_SIZE


def features(blocks: list[Block]) -> np.ndarray:
    out = np.zeros((len(blocks), INPUT), np.float32)
    for row, block in zip(out, blocks):
        row[[_path_bucket(word) for word in block.path]] = 1
        words = block.text.lower().split()
        row[PATH_SIZE:-4] = np.bincount([_word_bucket(word) for word in words], minlength=WORD_SIZE) / len(words)
        row[-4:] = np.log1p(len(words)) / 5, block.linked / len(block.text), block.text[-1] in ".!?", 1
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list]:
    """An LSTM over x (time, page, input): its outputs, and what the way back needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    inputs, outputs, trace = x @ w, [], []
    for t in range(len(x)):
        z = inputs[t] + h @ u
        gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
        keep, take, give = np.split(gates, 3, axis=1)
        before, c = c, keep * c + take * new
        trace.append((h, before, c, keep, take, give, new))
        h = give * np.tanh(c)
        outputs.append(h)
    return np.stack(outputs), trace


def _back(x: np.ndarray, u: np.ndarray, trace: list, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of w and u from those of the outputs."""
    dz, du = np.zeros((*pull.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
    dh = dc = np.zeros_like(pull[0])
    for t in reversed(range(len(x))):
        h, before, c, keep, take, give, new = trace[t]
        dh, bent = dh + pull[t], np.tanh(c)
        dc = dc + dh * give * (1 - bent**2)
        dz[t] = np.concatenate([dc * before * keep * (1 - keep), dc * new * take * (1 - take),
                                dh * bent * give * (1 - give), dc * take * (1 - new**2)], axis=1)
        du += h.T @ dz[t]
        dh, dc = dz[t] @ u.T, dc * keep
    return np.tensordot(x, dz, ((0, 1), (0, 1))), du


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(forward, backward, places): padded pages in both directions, and where a block's partner lies."""
    sizes = np.array([len(p) for p in pages])
    x = np.zeros((sizes.max(), len(pages), INPUT), np.float32)
    for k, page in enumerate(pages):
        x[:len(page), k] = page
    mirror = np.abs(sizes[None] - 1 - np.arange(sizes.max())[:, None])  # rows past a page's end are never read
    mirror = np.minimum(mirror, sizes.max() - 1)
    return x, np.take_along_axis(x, mirror[:, :, None], 0), mirror


def probabilities(pages: list[np.ndarray], weights: dict[str, np.ndarray]) -> list[np.ndarray]:
    """The chance of each block of each page to be part of the article."""
    x, back, mirror = _batch(pages)
    left, right = _run(x, weights["w1"], weights["u1"])[0], _run(back, weights["w2"], weights["u2"])[0]
    both = np.concatenate([left, np.take_along_axis(right, mirror[:, :, None], 0)], axis=2)
    chance = _sigmoid(both @ weights["v"] + weights["b"])
    return [chance[:len(p), k] for k, p in enumerate(pages)]


def train(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 6, rate: float = 0.01, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to (features, labels) of pages."""
    rng = np.random.default_rng(seed)
    shapes = {"w1": (INPUT, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN), "w2": (INPUT, 4 * HIDDEN), "u2": (HIDDEN, 4 * HIDDEN), "v": (2 * HIDDEN,), "b": (1,)}
    weights = {k: (rng.standard_normal(s) * 0.1).astype(np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(rounds):
        order = rng.permutation(len(pages))
        for low in range(0, len(order), 32):
            chosen = [pages[i] for i in order[low:low + 32]]
            x, back, mirror = _batch([p for p, _ in chosen])
            left, trace1 = _run(x, weights["w1"], weights["u1"])
            right, trace2 = _run(back, weights["w2"], weights["u2"])
            both = np.concatenate([left, np.take_along_axis(right, mirror[:, :, None], 0)], axis=2)
            error = _sigmoid(both @ weights["v"] + weights["b"])
            for k, (_, y) in enumerate(chosen):
                error[:len(y), k] -= y
                error[len(y):, k] = 0
            error /= sum(len(y) for _, y in chosen)
            pull = error[:, :, None] * weights["v"]
            turned = np.take_along_axis(pull[:, :, HIDDEN:], mirror[:, :, None], 0)
            for k, (_, y) in enumerate(chosen):
                turned[len(y):, k] = 0
            grads = {"v": np.tensordot(error, both, ((0, 1), (0, 1))), "b": error.sum(keepdims=True).reshape(1)}
            grads["w1"], grads["u1"] = _back(x, weights["u1"], trace1, pull[:, :, :HIDDEN])
            grads["w2"], grads["u2"] = _back(back, weights["u2"], trace2, turned)
            step += 1
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return weights


#: Around the article: (tag, names to pick a class from, kind of content).
AROUND = (("nav", ("", "menu", "navbar", "breadcrumb"), "links"), ("header", ("", "site-header", "masthead", "banner"), "short"),
          ("aside", ("", "sidebar", "widget", "related"), "mixed"), ("footer", ("", "site-footer", "copyright"), "short"),
          ("div", ("menu", "navigation", "nav", "topbar", "breadcrumbs"), "links"), ("div", ("header", "masthead"), "short"),
          ("div", ("sidebar", "widget", "related-posts", "recommended"), "mixed"), ("div", ("footer", "site-footer", "legal"), "short"),
          ("div", ("ad", "ads", "advert", "sponsored", "promo", "banner-ad"), "text"), ("section", ("ads", "promo", "sponsored"), "text"),
          ("div", ("cookie-notice", "notice", "consent", "gdpr", "alert", "popup", "modal"), "text"), ("form", ("", "search", "newsletter", "login"), "form"),
          ("div", ("newsletter", "subscribe", "share", "social"), "mixed"), ("section", ("comments", "responses", "discussion"), "comments"),
          ("div", ("comments", "comment-list", "disqus"), "comments"))
#: What can stand inside the article without being part of it.
INSIDE = tuple(a for a in AROUND if a[0] in ("aside", "form") or a[2] in ("text", "comments"))
ARTICLE = (("article", ""), ("main", ""), ("article", "post"), ("div", "article-body"), ("div", "post-content"), ("div", "entry-content"),
           ("div", "content"), ("div", "story"), ("section", "article"), ("div", "main-content"))


def training_page(words: list[str], draw: random.Random) -> str:
    """A page laid out at random; the blocks of its article begin with MARK."""
    def text(low: int, high: int) -> str:
        return " ".join(draw.choices(words, k=draw.randint(low, high))).capitalize() + draw.choice(("", ".", ".", "."))

    def part(kind: tuple) -> str:
        tag, names, content = kind
        name = draw.choice(names)
        items = {"links": lambda: "<ul>" + "".join(f'<li><a href="#">{text(1, 3)}</a></li>' for _ in range(draw.randint(2, 8))) + "</ul>",
                 "short": lambda: draw.choice(("&copy; {}", "<p>{}</p>", "<h2>{}</h2>", "{}")).format(text(2, 12)),
                 "text": lambda: draw.choice(("{}", "<p>{}</p>")).format(text(3, 40)),
                 "mixed": lambda: f"<h3>{text(1, 4)}</h3>" + "".join(f'<p><a href="#">{text(3, 12)}</a></p>' for _ in range(draw.randint(1, 4))) + draw.choice(("", f"<p>{text(5, 30)}</p>")),
                 "form": lambda: f"<label>{text(1, 5)}</label><input><button>{text(1, 2)}</button>" + draw.choice(("", f"<p>{text(4, 15)}</p>")),
                 "comments": lambda: "".join(f'<div class="comment"><p>{text(3, 60)}</p></div>' for _ in range(draw.randint(1, 5)))}
        return f"<{tag}" + (f' class="{name}"' if name else "") + f">{items[content]()}</{tag}>"

    body = [f"<h1>{MARK}{text(3, 12)}</h1>"] if draw.random() < 0.9 else []
    for _ in range(draw.choice((1, 2, 4, 8, 15))):
        long = MARK + text(*draw.choice(((1, 4), (5, 30), (30, 120))))
        body.append(draw.choice((f"<p>{long}</p>",) * 6 + (f"<p><b>{long}<br>", f"<h2>{MARK}{text(1, 8)}</h2>", f"<blockquote>{long}</blockquote>",
                                                            f"<ul><li>{long}</li><li>{MARK}{text(2, 20)}</li></ul>", f"<div>{long}</div>", f"<pre>{long}</pre>")))
        if draw.random() < 0.08:
            body.append(part(draw.choice(INSIDE)))
    tag, name = draw.choice(ARTICLE)
    article = f"<{tag}" + (f' class="{name}"' if name else "") + f">{''.join(body)}</{tag}>"
    before, after = ([part(draw.choice(AROUND)) for _ in range(draw.randint(0, 4))] for _ in range(2))
    middle = "".join(before) + article + "".join(after)
    return f"<html><body>{draw.choice(('{}', '<div>{}</div>', '<div class=\"page wrapper\">{}</div>')).format(middle)}</body></html>"


def fit_labeller(pages: DataFrame, sample_pages: int = 200, training_pages: int = 1200) -> dict[str, np.ndarray]:
    """Train on `training_pages` laid-out pages with the words of about `sample_pages` given ones."""
    draw = random.Random(11)
    rows = hash_sample(pages.filter("html is not null").select("html"), sample_pages, "html").collect()
    words = sorted({w for r in rows for b in blocks_of(r.html) for w in b.text.lower().replace(MARK, "").replace("<", "").replace("&", "").split()[:200]}) or ["word"]
    made = []
    for _ in range(training_pages):
        blocks = blocks_of(training_page(words, draw))
        labels = np.array([b.text.startswith(MARK) for b in blocks], np.float32)
        for b in blocks:
            b.text = b.text.removeprefix(MARK) or "."
        made.append((features(blocks), labels))
    return train(made)


def extract_text(pages: DataFrame, html_col: str = "html", weights: dict[str, np.ndarray] | None = None) -> DataFrame:
    """(page_id, url, text, n_chars) of every page: the blocks labelled as article, two line ends between them.

    Pages that are null, empty or without an article have an empty text. Malformed markup is read as browsers do, as
    comments or text, and never ends the job; repeated rows are extracted one by one.
    """
    weights = weights or fit_labeller(pages.select(F.col(html_col).alias("html")))

    @F.pandas_udf("string")
    def main_text(rows: pd.Series) -> pd.Series:
        return pd.Series(list(_texts(rows.tolist(), weights)), dtype=object)

    return (pages.select("page_id", "url", main_text(F.col(html_col)).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def _texts(rows: list[str | None], weights: dict[str, np.ndarray], together: int = 64) -> Iterator[str]:
    for low in range(0, len(rows), together):
        pages = [blocks_of(html) for html in rows[low:low + together]]
        out = [""] * len(pages)
        order = sorted((k for k, p in enumerate(pages) if p), key=lambda k: len(pages[k]))
        for part in _batches(order, [len(p) for p in pages]):
            chances = probabilities([features(pages[k]) for k in part], weights)
            for k, chance in zip(part, chances):
                out[k] = "\n\n".join(b.text for b, c in zip(pages[k], chance) if c >= 0.5)
        yield from out


def _batches(order: list[int], sizes: list[int], most_pages: int = 16, most_blocks: int = 4096) -> Iterator[list[int]]:
    """Pages in order of their size, a few together; all of a batch are padded to its longest."""
    part: list[int] = []
    for k in order:
        if part and (len(part) == most_pages or (len(part) + 1) * sizes[k] > most_blocks):
            yield part
            part = []
        part.append(k)
    if part:
        yield part
