"""Main text of web pages by a recurrent block labeller.

A page is read as a sequence of blocks: runs of text between tags that start a new line.
Each block is described by the tags and class names above it and by its words, both hashed,
and a bidirectional LSTM labels every block with the whole page in view. The labeller is
trained on pages composed at random from the parts that web pages are made of, so it
needs no labelled data.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from kredo.sources.tables import read_table

PATH_SIZE, WORD_SIZE = 384, 64
PATH_NAMES = 128  # names farther above a block would weigh less than a millionth
INPUTS = PATH_SIZE + WORD_SIZE + 4
HIDDEN = 16

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# The head counts as empty: what it may hold is silent or void, and anything else starts the body.
VOID = frozenset("area base br col embed head hr img input link meta param source track wbr".split())
SILENT = frozenset("script style noscript template title svg math iframe object canvas audio video select "
                   "textarea".split())
CODE = frozenset(("script", "style", "iframe"))
PLAIN = CODE | {"title", "textarea", "noscript"}
CLOSED_BY = {name: frozenset(others.split()) for name, others in {
    "p": "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre "
         "section table ul",
    "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th tr", "th": "td th tr", "option": "option"}.items()}
# A quote holds a value together only right after an equals sign. A tag without an end lasts to the end of the page.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)"""
                 r"""((?:=\s*+(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*+)|[^>])*+)(?:>|\Z)""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
PART = re.compile(r"[a-z]+")
SCRIPT_PART = re.compile(r"<!--(?!-?>)|-->|<(/?)script(?=[\s/>])[^>]*>?", re.I)
CLOSING = {name: re.compile(("" if name in PLAIN else "<!--.*?-->|") + rf"(</{name}(?=[\s/>])[^>]*>?)", re.I | re.S)
           for name in SILENT - {"script"}}


@lru_cache(maxsize=1 << 18)
def _bucket(word: str, size: int) -> int:
    return zlib.crc32(word.encode("utf-8", "surrogatepass")) % size


def _end_of_silent(html: str, name: str, start: int) -> int | None:
    """Where the silent element whose content begins at ``start`` ends, or None if it is never closed.

    Nothing in it is read as a tag but its own closing tag. A script within a comment
    of a script is part of that comment.
    """
    if name != "script":
        return next((found.end() for found in CLOSING[name].finditer(html, start) if found[1]), None)
    comment = inner = False
    for part in SCRIPT_PART.finditer(html, start):
        if part[1] is None:
            comment, inner = part[0] != "-->", inner and part[0] != "-->"
        elif not part[1]:
            inner = comment
        elif inner:
            inner = False
        else:
            return part.end()
    return None


def blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    """The text blocks of a page: the names above each, its text and how many of its characters are linked.

    Names are tags and the words of class, id and role. Tags that are never closed
    end where HTML ends them. White space is one space, and blocks without text are left out.
    Scripts, styles and frames that are never closed last to the end of the page; of other
    silent elements without an end only the tag is skipped.
    """
    html = html or ""
    found: list[tuple[tuple[str, ...], str, int]] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    open_names: Counter[str] = Counter()
    never_closed: set[str] = set()
    linked, position = 0, 0

    def end_block() -> None:
        nonlocal text, linked
        whole = " ".join(unescape("".join(text)).split())
        if whole:
            names: list[str] = []
            for _, above in reversed(open_tags):
                names += reversed(above)
                if len(names) >= PATH_NAMES:
                    break
            found.append((tuple(names[PATH_NAMES - 1::-1]), whole, min(linked, len(whole))))
        text, linked = [], 0

    while tag := TAG.search(html, position):
        run = html[position:tag.start()]
        text.append(run)
        if any(name == "a" for name, _ in open_tags[-3:]):
            linked += len(run)
        position = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        if tag[1]:
            nearest = len(open_tags) - 3 if name in INLINE else 0 if open_names[name] else len(open_tags)
            depth = next((n for n in range(len(open_tags) - 1, max(nearest, 0) - 1, -1) if open_tags[n][0] == name), None)
            while depth is not None and len(open_tags) > depth:
                open_names[open_tags.pop()[0]] -= 1
            continue
        if name in SILENT:
            if name in never_closed or name in ("svg", "math") and tag[3].endswith("/"):
                continue
            end = _end_of_silent(html, name, position)
            if end is None:
                never_closed.add(name)
                end = len(html) if name in CODE else position
            position = end
        elif name not in VOID:
            while open_tags and (open_tags[-1][0] in INLINE and name not in INLINE
                                 or name in CLOSED_BY.get(open_tags[-1][0], ())):
                open_names[open_tags.pop()[0]] -= 1
            words = [word for values in NAMES.findall(tag[3]) for word in PART.findall("".join(values).lower())]
            open_tags.append((name, (name, *words) if name not in INLINE else ()))
            open_names[name] += 1
    text.append(html[position:])
    end_block()
    return found


@lru_cache(maxsize=1 << 14)
def _path_vector(names: tuple[str, ...]) -> np.ndarray:
    """Hashed names above a block, those close to it counting more."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for height, name in enumerate(reversed(names)):
        vector[_bucket(name, PATH_SIZE)] += 0.9 ** height
    return vector


def block_vectors(page: list[tuple[tuple[str, ...], str, int]]) -> np.ndarray:
    """One row per block: its path, the share of each hashed word, its length and how much is linked."""
    rows = np.zeros((len(page), INPUTS), np.float32)
    for row, (names, text, linked) in zip(rows, page):
        words = text.lower().split()
        row[:PATH_SIZE] = _path_vector(names)
        counts = np.bincount([_bucket(word, WORD_SIZE) for word in words], minlength=WORD_SIZE)
        row[PATH_SIZE:-4] = counts / np.sqrt(counts @ counts)
        row[-4:] = 1, np.log1p(len(words)) / 4, linked / len(text), text[-1] in ".!?:"
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """Weights of two LSTMs, one for each reading direction, and of the layer that labels a block."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray

    def _read(self, x: np.ndarray, direction: int) -> tuple[np.ndarray, list]:
        """Hidden states ``(time, page, HIDDEN)`` of one direction, and what learning needs of each step."""
        steps, pages, _ = x.shape
        projected = x @ self.inputs[direction]
        h = c = np.zeros((pages, HIDDEN), np.float32)
        states, memory = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps)[::-1 if direction else 1]:
            gates = projected[t] + h @ self.recurrent[direction]
            keep = _sigmoid(gates[:, :3 * HIDDEN])
            new, old, out = keep[:, :HIDDEN], keep[:, HIDDEN:2 * HIDDEN], keep[:, 2 * HIDDEN:]
            value, before = np.tanh(gates[:, 3 * HIDDEN:]), (h, c)
            c = old * c + new * value
            h = out * np.tanh(c)
            states[t] = h
            memory.append((t, new, old, out, value, c, *before))
        return states, memory

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """How likely each block is main text, for pages ``(time, page, INPUTS)`` of equal length."""
        both = np.concatenate([self._read(x, 0)[0], self._read(x, 1)[0]], axis=2)
        return _sigmoid(both @ self.output[:-1] + self.output[-1])

    def gradients(self, x: np.ndarray, main: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slopes of the mean log loss against the labels ``main``, by all three sets of weights."""
        read = [self._read(x, 0), self._read(x, 1)]
        both = np.concatenate([read[0][0], read[1][0]], axis=2)
        error = (_sigmoid(both @ self.output[:-1] + self.output[-1]) - main) / main.size
        d_output = np.append(np.tensordot(both, error, ([0, 1], [0, 1])), error.sum()).astype(np.float32)
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        for direction, (_, memory) in enumerate(read):
            d_states = error[..., None] * self.output[direction * HIDDEN:(direction + 1) * HIDDEN]
            d_h = d_c = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, new, old, out, value, c, h_before, c_before in reversed(memory):
                d_h = d_h + d_states[t]
                seen = np.tanh(c)
                d_c = d_c + d_h * out * (1 - seen ** 2)
                d_gates = np.concatenate([d_c * value * new * (1 - new), d_c * c_before * old * (1 - old),
                                          d_h * seen * out * (1 - out), d_c * new * (1 - value ** 2)], axis=1)
                d_inputs[direction] += x[t].T @ d_gates
                d_recurrent[direction] += h_before.T @ d_gates
                d_h, d_c = d_gates @ self.recurrent[direction].T, d_c * old
        return d_inputs, d_recurrent, d_output


MAIN_FRAMES = ("<article>{}</article>", "<main>{}</main>", "<div class='content'>{}</div>", "<div id='main-content'>{}</div>",
               "<div class='post-body entry'>{}</div>", "<section class='article-text'>{}</section>", "<div class='story'>{}</div>",
               "<main><article class='post'>{}</article></main>", "<div role='main'>{}</div>", "<div>{}</div>",
               "<td class='text'>{}</td>", "<div itemprop='articleBody' class='body'>{}</div>")
OTHER_FRAMES = {
    "menu": ("<nav>{}</nav>", "<div class='menu'>{}</div>", "<ul id='navigation'>{}</ul>", "<div class='breadcrumb nav'>{}</div>",
             "<div role='navigation'>{}</div>", "<div class='navbar top'>{}</div>"),
    "header": ("<header>{}</header>", "<div id='header'>{}</div>", "<div class='site-header masthead'>{}</div>",
               "<div role='banner' class='logo'>{}</div>"),
    "footer": ("<footer>{}</footer>", "<div id='footer'>{}</div>", "<div class='site-footer copyright'>{}</div>",
               "<div role='contentinfo'>{}</div>"),
    "side": ("<aside>{}</aside>", "<div class='sidebar'>{}</div>", "<div id='related'>{}</div>", "<div class='widget popular'>{}</div>",
             "<div class='share social'>{}</div>", "<section class='recommended'>{}</section>"),
    "notice": ("<div class='cookie-notice'>{}</div>", "<div id='consent'>{}</div>", "<div class='alert notice'>{}</div>",
               "<div class='banner gdpr'>{}</div>", "<div class='popup modal'>{}</div>"),
    "advert": ("<div class='ad'>{}</div>", "<div class='ads banner'>{}</div>", "<div id='sponsored'>{}</div>",
               "<aside class='advert'>{}</aside>", "<div class='promo'>{}</div>", "<div class='advertisement'>{}</div>"),
    "form": ("<form>{}</form>", "<form class='newsletter subscribe'>{}</form>", "<div class='login'><form>{}</form></div>"),
    "comments": ("<div class='comments'>{}</div>", "<section id='comments'>{}</section>", "<div id='disqus'>{}</div>",
                 "<ol class='comment-list'>{}</ol>", "<div class='responses discussion'>{}</div>"),
}
PHRASES = {
    "menu": "home about contact news products services blog login search archive help", "header": "menu welcome search sign in",
    "footer": "copyright all rights reserved privacy policy terms imprint contact", "side": "related read more popular share follow",
    "notice": "cookies we use accept consent privacy website agree settings", "advert": "advertisement sponsored buy now offer sale",
    "form": "email name password subscribe send submit newsletter your", "comments": "reply says comment posted likes report ago",
}


MARK = "\ue000"


def sample_page(rng: np.random.Generator) -> list[tuple[tuple[str, ...], str, int, int]]:
    """The blocks of a page composed at random, each with 1 if it is main text and else 0."""
    def words(n: int, mark: str = "") -> str:
        made = ["".join(map(chr, rng.integers(97, 123, rng.integers(1, 11)))) for _ in range(n)]
        return mark + " ".join(made).capitalize() + rng.choice([".", "", "!", "..."], p=[0.8, 0.12, 0.04, 0.04])

    def filler(kind: str) -> str:
        if rng.random() < 0.35:
            return words(int(rng.integers(1, 30)))
        n = int(rng.integers(1, 9))
        texts = [words(int(rng.integers(1, 25 if kind in ("comments", "side", "notice", "advert") else 5))) for _ in range(n)]
        known = PHRASES[kind].split()
        texts = [f"{text} {' '.join(rng.choice(known, rng.integers(1, 5)))}" if rng.random() < 0.4 else text for text in texts]
        if kind in ("menu", "footer", "side") and rng.random() < 0.8:
            texts = [f"<a href='#'>{text}</a>" for text in texts]
            return "<ul>" + "".join(f"<li>{text}</li>" for text in texts) + "</ul>" if rng.random() < 0.7 else "".join(
                f"<span>{text}</span> " for text in texts)
        tag = rng.choice(["p", "div", "span", "li"])
        return "".join(f"<{tag}>{text}</{tag}>" for text in texts)

    def frame(kind: str) -> str:
        return str(rng.choice(OTHER_FRAMES[kind])).format(filler(kind))

    body = [f"<h1>{words(int(rng.integers(1, 12)), MARK)}</h1>"] if rng.random() < 0.7 else []
    for _ in range(int(rng.integers(1, 22))):
        text = words(int(np.exp(rng.uniform(0, 5))), MARK)
        tag = str(rng.choice(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td", "div"]))
        text = f"<b>{text}" if rng.random() < 0.1 else text.replace(" ", " <a href='#'>link</a> ", 1) if rng.random() < 0.15 else text
        body.append(f"<{tag}>{text}" + (f"</{tag}>" if rng.random() < 0.9 else ""))
        if rng.random() < 0.04:
            body.append(frame(str(rng.choice(["advert", "side", "form"]))))
    main = str(rng.choice(MAIN_FRAMES)).format("".join(body))
    above = [frame(kind) for kind in ("notice", "header", "menu", "advert", "side") if rng.random() < 0.5]
    below = [frame(kind) for kind in ("side", "comments", "form", "advert", "notice", "footer") if rng.random() < 0.45]
    wrap = str(rng.choice(["{}", "{}", "<div id='page'>{}</div>", "<div class='container wrapper'>{}</div>"]))
    page = wrap.format("".join([*above, main, *below]))
    return [(names, text.replace(MARK, ""), linked, int(MARK in text)) for names, text, linked in blocks(page)]


def side_by_side(pages: list[np.ndarray]) -> np.ndarray:
    """Pages of block vectors as ``(time, page, INPUTS)``; shorter ones end in zeros, which no LSTM remembers."""
    joined = np.zeros((max(map(len, pages)), len(pages), INPUTS), np.float32)
    for n, page in enumerate(pages):
        joined[:len(page), n] = page
    return joined


@cache
def trained_labeller(pages: int = 1200, passes: int = 6, at_once: int = 25, rate: float = 0.01, seed: int = 0) -> BlockLabeller:
    """Train on ``pages`` composed pages by Adam; the same settings give the same labeller."""
    rng = np.random.default_rng(seed)
    sample = [page for page in (sample_page(rng) for _ in range(pages)) if page]
    sample.sort(key=len)
    batches = []
    for start in range(0, len(sample), at_once):
        part = sample[start:start + at_once]
        x = side_by_side([block_vectors([block[:3] for block in page]) for page in part])
        main = np.zeros(x.shape[:2], np.float32)
        for n, page in enumerate(part):
            main[:len(page), n] = [block[3] for block in page]
        batches.append((x, main))
    weights = [rng.normal(0, 0.1, shape).astype(np.float32)
               for shape in ((2, INPUTS, 4 * HIDDEN), (2, HIDDEN, 4 * HIDDEN), (2 * HIDDEN + 1,))]
    speed, size = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for turn in range(passes):
        for n in rng.permutation(len(batches)):
            step += 1
            slopes = BlockLabeller(*weights).gradients(*batches[n])
            for w, slope, v, s in zip(weights, slopes, speed, size):
                v += 0.1 * (slope - v)
                s += 0.001 * (slope ** 2 - s)
                w -= rate * (1 - turn / passes) * v / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return BlockLabeller(*weights)


def main_texts(htmls: list[str | None], labeller: BlockLabeller, most_blocks: int = 8192) -> list[str]:
    """The main text of each page: its blocks labelled so, in order, joined by one space.

    Pages of similar length are read side by side, up to ``most_blocks`` blocks at a time.
    A null, empty or text-free page has an empty text.
    """
    pages = [blocks(html) for html in htmls]
    order = sorted((n for n, page in enumerate(pages) if page), key=lambda n: len(pages[n]))
    texts = [""] * len(pages)
    while order:
        count = max(1, min(64, len(order), most_blocks // len(pages[order[-1]])))
        together, order = order[-count:], order[:-count]
        likely = labeller.probabilities(side_by_side([block_vectors(pages[n]) for n in together]))
        for place, n in enumerate(together):
            texts[n] = " ".join(text for (_, text, _), p in zip(pages[n], likely[:, place]) if p >= 0.5)
    return texts


def extract_text(pages: DataFrame, labeller: BlockLabeller, at_once: int = 512) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``, from its whole ``html``."""
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, at_once):
                batch = whole.slice(start, at_once)
                texts = main_texts(batch.column("html").to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                                 ["page_id", "url", "text"])

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(run, rows.withColumnRenamed("html", "text").schema)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every stored page and its length."""
    return extract_text(read_table(spark, sf_dir, "pages"), trained_labeller()).withColumn(
        "n_chars", F.length("text").cast("long"))
