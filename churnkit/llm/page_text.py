"""Main text of HTML pages, by a decision tree over flat text blocks.

A page is cut into blocks of text at block-level tags.  Each block has its number of words and
the share of them inside links, the same of the blocks before and after it, and what the markup
around it says: inside an article, or inside a part such as a menu, footer, form, advert or
comment section.  A tree trained on the labelled blocks below says which are main text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnkit.llm.words import in_slices

FEATURES = ("words", "links", "words before", "links before", "words after", "links after", "heading", "article", "aside")

#: Labelled blocks, made up after common page layouts: the features in order (links in percent), then 1 for main text.
#: A line stands for every combination of the values that it lists.
LABELLED = """
1,5,20,90    0,20  0,5,60,200  0,100  0,5,60,200  0,100  0,1  1    0  1
3,9,30       100   0,5,60      0,100  0,5,60      0,100  0    1    0  0
1,6,30,90    0,100 2,60        0,100  2,60        0,100  0,1  0,1  1  0
10,60,150    0,20  0,3,60      0,100  0,3,60      0,100  0,1  0    0  1
1,3,5,9      0,20  2,5,12,60   0,20   0,2,12,60   0,100  0,1  0    0  1
1,3,5,9      0,20  0,2,12,60   0,100  2,5,12,60   0,20   0,1  0    0  1
1,3,9        0     0,3,8       100    0,3,8       100    0    0    0  0
2,6,30,90    80,100 0,3,60     0,100  0,3,60      0,100  0,1  0    0  0
"""

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td
    tfoot th thead tr ul""".split())
CONTAINERS = frozenset("""article aside blockquote button details dialog div dl fieldset figure footer form header label
    main menu nav ol section span table ul""".split())
ASIDE_TAGS = frozenset("aside button dialog fieldset footer form header label menu nav".split())
ASIDE_NAMES = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer disqus footer header login masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo promotion recommended related replies reply search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
#: Words that say a name speaks of the page around a part, not of the part itself: "has-sidebar", "no-header".
ABOUT_OTHERS = frozenset("has hide is layout no not with without".split())
WHOLE_PAGE = frozenset("article body html main".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+(?<=/)>"  # empty; of the elements below only svg can close itself
    r"|<(script|style|title|textarea|template|noscript|iframe|select|svg|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
VALUES = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s>]+)")
INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)


def _is_aside(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in ASIDE_TAGS and not (tag == "header" and inside_article):
        return True
    if not attributes:
        return False
    if "hidden" in VALUES.sub(" ", attributes).lower().split() or INVISIBLE.search(attributes):
        return True
    names: set[str] = set()
    for value in NAMES.findall(attributes) if tag not in WHOLE_PAGE else ():
        for name in value.lower().strip("\"'").split():
            parts = set(re.split(r"[^a-z]+", name))
            names |= parts if not parts & ABOUT_OTHERS else set()
    if names & ARTICLE_NAMES:
        names -= {"header", "footer"} if tag.startswith("h") else {"header"}
    return bool(names & ASIDE_NAMES)


def flat_blocks(page: str) -> tuple[list[str], np.ndarray]:
    """Text blocks of a page in order, and their features."""
    texts, rows = [], []
    open_tags: list[tuple[str, bool, bool]] = []  # name, inside an article, inside an aside
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    links = linked = 0
    heading = aside = False

    def close() -> None:
        nonlocal parts, linked
        words = html.unescape("".join(parts)).split()
        if words:
            _, inside, beside = open_tags[-1] if open_tags else ("", False, False)
            texts.append(" ".join(words))
            rows.append((len(words), 100 * min(linked / len(words), 1), heading, inside, beside or aside))
        parts, linked = [], 0

    at = 0
    for token in TOKEN.finditer(page):
        text = page[at : token.start()]
        at = token.end()
        if text:
            parts.append(text)
            linked += len(text.split()) if links else 0
        tag = (token[3] or "").lower()
        if tag == "a":
            links = not token[2]
        elif tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            close()
            links, heading, aside = 0, tag in ("h1", "h2", "h3") and not token[2], False
        if not tag or tag in ("br", "a"):
            continue
        if token[2]:
            while n_open[tag]:
                name = open_tags.pop()[0]
                n_open[name] -= 1
                if name == tag:
                    break
        else:
            _, inside, beside = open_tags[-1] if open_tags else ("", False, False)
            beside_now = _is_aside(tag, token[4], inside or tag == "article")
            if tag in CONTAINERS and not token[4].endswith("/"):
                n_open[tag] += 1
                open_tags.append((tag, inside or tag in ("article", "main"), beside or beside_now))
            elif tag in BLOCKS:
                aside = beside_now
    parts.append(page[at:])
    close()
    own = np.array(rows, dtype=float).reshape(len(rows), 5)
    around = np.zeros((len(rows) + 2, 2))
    around[1:-1] = own[:, :2]
    return texts, np.hstack([own[:, :2], around[:-2], around[2:], own[:, 2:]])


def grow_tree(features: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A binary classification tree by Gini impurity: a label, or (feature, threshold, at most, above)."""
    share, best = labels.mean(), None
    if depth and 0 < share < 1:
        for k in range(features.shape[1]):
            values = np.unique(features[:, k])
            for threshold in (values[1:] + values[:-1]) / 2:
                low = features[:, k] <= threshold
                impurity = sum(part.sum() * (p := labels[part].mean()) * (1 - p) for part in (low, ~low))
                if best is None or impurity < best[0] - 1e-12:
                    best = impurity, k, threshold, low
    if best is None:
        return bool(share >= 0.5)
    _, k, threshold, low = best
    return k, threshold, grow_tree(features[low], labels[low], depth - 1), grow_tree(features[~low], labels[~low], depth - 1)


def classify(tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    k, threshold, at_most, above = tree
    low = features[:, k] <= threshold
    out = np.empty(len(features), dtype=bool)
    out[low], out[~low] = classify(at_most, features[low]), classify(above, features[~low])
    return out


@cache
def trained_tree():
    lines = [[map(float, values.split(",")) for values in line.split()] for line in LABELLED.strip().splitlines()]
    rows = np.array([row for line in lines for row in product(*line)])
    return grow_tree(rows[:, :-1], rows[:, -1])


def main_text(page: str | None) -> str:
    """Main text of a page: its blocks joined by line feeds; empty for a null page or one without any."""
    if not isinstance(page, str):
        return ""
    texts, features = flat_blocks(page)
    return "\n".join(text for text, main in zip(texts, classify(trained_tree(), features), strict=True) if main)


@F.pandas_udf(StringType())
def extract_main_text(pages: pd.Series) -> pd.Series:
    """Main text of each page of a column; see ``main_text``."""
    return in_slices(pages, lambda part: pd.DataFrame({"text": [main_text(page) for page in part]}))["text"]
