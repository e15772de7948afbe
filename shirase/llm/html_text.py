"""Main text of web pages: blocks of text labelled in page order by a conditional random field."""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shirase.llm.common import table

#: Marks the elements of a labelled page whose text belongs to the main text, or with "no" doesn't.
LABEL = "data-main"

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)"""
    r"""|<(?P<raw>script|style|template|title|textarea|noscript|svg|iframe|select)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role|data-main)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
#: Elements that begin a text of their own; all others, <br> included, are part of the text around them.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section summary table tbody td"
    " tfoot th thead tr ul".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: What closes an open element of the same kind without an end tag.
REPEATED = frozenset("p li dt dd tr td th option".split())


@dataclass(slots=True)
class Block:
    """A text, the names of the elements, classes and ids around it, and how much of it is in links."""

    text: str
    around: tuple[str, ...]
    tag: str
    linked: float
    main: bool


@dataclass(slots=True)
class _Element:
    tag: str
    around: tuple[str, ...]
    main: bool


def _opened(tag: str, attributes: str, parent: _Element) -> _Element:
    names, main = [], parent.main
    if tag in BLOCKS and tag not in ("div", "html", "body", "p"):
        names.append(tag)
    if attributes:
        for kind, *values in _NAMES.findall(attributes):
            value = "".join(values).lower()
            if kind.lower() == LABEL:
                main = value != "no"
            else:
                names += ["." + x for x in _WORD.findall(value)]
    return _Element(tag, parent.around + tuple(names) if names else parent.around, main)


def blocks(page: str) -> list[Block]:
    """The texts of a page between the bounds of its block elements, white space made single spaces."""
    out: list[Block] = []
    stack = [_Element("", (), False)]
    parts: list[str] = []
    links = [0, 0]  # open links; characters in links

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag = next((x.tag for x in reversed(stack) if x.tag in BLOCKS), "")
            out.append(Block(text, stack[-1].around, tag, min(1.0, links[1] / len(text)), stack[-1].main))
        parts.clear()
        links[1] = 0

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if links[0]:
                links[1] += len(text)

    at = 0
    for found in _MARKUP.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        if not (tag := found["tag"]):
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close()
        if found["end"]:
            if any(x.tag == tag for x in stack):
                while (gone := stack.pop()).tag != tag:
                    links[0] -= gone.tag == "a"
                links[0] -= tag == "a"
        elif tag not in EMPTY:
            if tag in BLOCKS:
                over = "p" if tag not in REPEATED else tag
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag == over:
                        links[0] -= sum(x.tag == "a" for x in stack[i:])
                        del stack[i:]
                        break
                    if stack[i].tag in BLOCKS:
                        break
            stack.append(_opened(tag, found["attributes"], stack[-1]))
            links[0] += tag == "a"
    add(page[at:])
    close()
    return out


def features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    length = "1" if words < 4 else "4" if words < 12 else "12" if words < 30 else "30"
    linked = "none" if block.linked == 0 else "some" if block.linked < 0.5 else "most"
    sentence = "sentence" if block.text[-1] in ".!?…\"'”»。" else "phrase"
    own = [f"words:{length}", f"links:{linked}", sentence, f"tag:{block.tag}", f"{sentence} {length} {linked}"]
    if block.text[0] == "©" or "©" in block.text[:40]:
        own.append("copyright")
    return [*own, *block.around]


@dataclass
class ConditionalRandomField:
    """Scores of each feature for main text, and of main text or not after each of the two."""

    weights: dict[str, float]
    steps: list[list[float]]  # [label before][label]
    start: list[float]

    def labels(self, page: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together."""
        if not page:
            return []
        back, other, main = [], 0.0, 0.0
        for i, block in enumerate(page):
            score = sum(self.weights.get(x, 0.0) for x in features(block))
            if i == 0:
                other, main = self.start[0], self.start[1] + score
                continue
            to_other = (other + self.steps[0][0], main + self.steps[1][0])
            to_main = (other + self.steps[0][1], main + self.steps[1][1])
            back.append((to_other[1] > to_other[0], to_main[1] > to_main[0]))
            other, main = max(to_other), max(to_main) + score
        out = [main > other]
        for before in reversed(back):
            out.append(before[out[-1]])
        return out[::-1]


def fit(pages: list[str], rounds: int = 300) -> ConditionalRandomField:
    """A model of pages whose main text is marked by LABEL, by gradient ascent on the chance of their labels."""
    parsed = [x for x in map(blocks, pages) if x]
    names = {x: i for i, x in enumerate(sorted({f for page in parsed for b in page for f in features(b)}))}
    longest = max(map(len, parsed))
    x = np.zeros((longest, len(parsed), len(names)), np.float32)
    y, real = np.zeros((longest, len(parsed)), int), np.zeros((longest, len(parsed)), bool)
    for p, page in enumerate(parsed):
        for i, block in enumerate(page):
            y[i, p], real[i, p] = block.main, True
            for f in features(block):
                x[i, p, names[f]] += 1
    weights, steps, start = np.zeros(len(names)), np.zeros((2, 2)), np.zeros(2)
    state = [np.zeros(len(names) + 6), np.zeros(len(names) + 6)]
    for k in range(1, rounds + 1):
        score = x @ weights.astype(np.float32)
        emit = np.stack([np.zeros_like(score), score], axis=-1).astype(float)
        forward, backward = np.zeros((2, longest, len(parsed), 2))
        forward[0] = emit[0] + start
        for i in range(1, longest):
            after = np.logaddexp(forward[i - 1, :, :1] + steps[0], forward[i - 1, :, 1:] + steps[1]) + emit[i]
            forward[i] = np.where(real[i][:, None], after, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            after = backward[i + 1] + emit[i + 1]
            before = np.logaddexp(after[:, :1] + steps[:, 0], after[:, 1:] + steps[:, 1])
            backward[i] = np.where(real[i + 1][:, None], before, backward[i + 1])
        total = np.logaddexp(forward[-1, :, 0], forward[-1, :, 1])
        chance = np.exp(forward + backward - total[:, None]) * real[:, :, None]
        pairs = np.exp(
            forward[:-1, :, :, None] + steps + (emit[1:] + backward[1:])[:, :, None, :] - total[:, None, None]
        ) * real[1:, :, None, None]
        told = np.zeros((2, 2))
        np.add.at(told, (y[:-1][real[1:]], y[1:][real[1:]]), 1)
        gradient = np.concatenate(
            [
                np.einsum("ip,ipf->f", (y * real - chance[:, :, 1]).astype(np.float32), x) - 0.1 * weights,
                (told - pairs.sum(axis=(0, 1)) - 0.1 * steps).ravel(),
                np.bincount(y[0], minlength=2) - chance[0].sum(axis=0) - 0.1 * start,
            ]
        )
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        change = 0.05 * state[0] / (1 - 0.9**k) / (np.sqrt(state[1] / (1 - 0.99**k)) + 1e-8)
        weights += change[: len(names)]
        steps += change[len(names) : -2].reshape(2, 2)
        start += change[-2:]
    return ConditionalRandomField({f: float(weights[i]) for f, i in names.items()}, steps.tolist(), start.tolist())


def labelled_pages(count: int = 400, seed: int = 7) -> list[str]:
    """Made-up pages in common layouts, their main text marked; the words mean nothing."""
    rng = random.Random(seed)
    pick = rng.choice

    def words(least: int, most: int) -> str:
        return " ".join("".join(pick(("ba", "ne", "ti", "or", "lu", "sa", "ken", "mo")) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(least, most)))

    def sentences(least: int, most: int) -> str:
        return " ".join(words(2, 16).capitalize() + pick(("." * 8 + "!?")) for _ in range(rng.randint(least, most)))

    def links(tag: str) -> str:
        return "".join(f"<{tag}><a href='/x'>{words(1, 4)}</a></{tag}>" for _ in range(rng.randint(2, 8)))

    def part(names: str, inner: str) -> str:
        """An element that stands for itself, or a div with such a class or id."""
        name = pick(names.split())
        if name in BLOCKS and rng.random() < 0.6:
            return f"<{name}>{inner}</{name}>"
        return f"<div {pick(('class', 'id'))}='{name}'>{inner}</div>"

    def aside() -> str:
        """What may stand inside or beside an article, but isn't part of it."""
        kind = rng.randrange(7)
        if kind == 0:
            return part("ad ads advert advertisement banner sponsored promo", pick((sentences(1, 3), f"<p>{sentences(1, 2)}</p>", f"<a href='/'>{words(2, 8)}</a>")))
        if kind == 1:
            return part("comments comment replies discussion respond feedback user-feedback reader-comments responses", f"<h3>{words(1, 2)}</h3>" + "".join(f"<{t}>{sentences(1, 4)}</{t}>" for t in [pick(("p", "div", "li"))] * rng.randint(1, 5)))
        if kind == 2:
            return part("form newsletter subscribe signup login search", f"<p>{sentences(1, 1)}</p><label>{words(1, 2)}</label><input name=q><button>{words(1, 2)}</button>")
        if kind == 3:
            return part("aside sidebar widget related recommended more", f"<h3>{words(1, 3)}</h3>" + pick((f"<ul>{links('li')}</ul>", f"<p>{sentences(1, 3)}</p>")))
        if kind == 4:
            return part("cookie cookies notice consent gdpr alert disclaimer modal popup", f"<p>{sentences(1, 3)}</p><button>{words(1, 1)}</button>")
        if kind == 5:
            return part("share social tags meta breadcrumb breadcrumbs byline", pick((links("span"), words(1, 5))))
        return part("nav menu pagination pager toc", f"<ul>{links('li')}</ul>")

    def article() -> str:
        out = [f"<h1>{words(2, 12)}{pick(('', '.'))}</h1>"] if rng.random() < 0.9 else []
        if rng.random() < 0.15:  # text in a plain element, with line breaks for paragraphs
            body = pick(("<br>", "<br><br>", "<br/>\n")).join(sentences(1, 4) for _ in range(rng.randint(1, 8)))
            return "".join(out) + pick((body, f"<div>{body}</div>", f"<div>{body}</div><div>{sentences(1, 5)}</div>"))
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            text = sentences(1, pick((1, 3, 8)))
            if kind < 0.06:
                out.append(f"<h2>{words(1, 6)}</h2>")
            elif kind < 0.1:
                out.append("<ul>" + "".join(f"<li>{pick((sentences(1, 1), words(2, 9)))}</li>" for _ in range(rng.randint(2, 5))) + "</ul>")
            elif kind < 0.14:
                out.append(f"<blockquote>{text}</blockquote>")
            elif kind < 0.2:
                out.append(f"<div {LABEL}=no>{aside()}</div>")
            elif kind < 0.3:
                out.append(f"<p>{text} <a href='/y'>{words(1, 3)}</a> {sentences(1, 1)}</p>")
            elif kind < 0.35:
                out.append(f"<p>{words(1, 14)}</p>")
            else:
                out.append(f"<p>{text}" + pick(("</p>", "")))
        return "".join(out)

    def page() -> str:
        top = [part("nav header menu navbar topbar masthead", pick((f"<ul>{links('li')}</ul>", links("span"), f"<h2>{words(1, 3)}</h2><p>{words(2, 6)}</p>")))]
        top += [aside() for _ in range(rng.randint(0, 2))]
        name = pick("article article article main main section content post entry story text body wrap page container".split())
        whole = f"<{name} {LABEL}>{article()}</{name}>" if name in ("article", "main", "section") else f"<div class='{name}' {LABEL}='yes'>{article()}</div>"
        if rng.random() < 0.1:
            whole = f"<div {LABEL}='yes'>{article()}</div>"
        end = [aside() for _ in range(rng.randint(0, 3))]
        end.append(part("footer footer bottom copyright", pick(("&copy; ", "", "© ")) + pick((words(2, 6), sentences(1, 3), words(1, 3) + " &middot; " + sentences(1, 2)))))
        return "<html><body>" + "".join(top + [whole.replace(f" {LABEL}>", f" {LABEL}='yes'>")] + end) + "</body></html>"

    return [page() for _ in range(count)]


@cache
def default_model() -> ConditionalRandomField:
    return fit(labelled_pages())


def main_text(page: str, model: ConditionalRandomField) -> str:
    found = blocks(page)
    return "\n".join(b.text for b, main in zip(found, model.labels(found), strict=True) if main)


def extract_text(pages: DataFrame, model: ConditionalRandomField) -> DataFrame:
    """The pages, all columns, with the main text of their html in `text`.

    Blocks of text stand in page order, one per line, their character references decoded and
    their white space single spaces. A null or empty html, and one without main text, gives an empty text.
    """

    def texts(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x or "", model) for x in column.to_pylist()], pa.string())

    return pages.withColumn("text", F.arrow_udf(texts, "string")("html"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of all pages."""
    found = extract_text(table(spark, sf_dir, "pages").select("page_id", "url", "html"), default_model())
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
