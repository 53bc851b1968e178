"""Main text of web pages by belief propagation over the page's tree.

Every block element is a node that is either main text or not.  A node's tag,
class words and text give evidence, and each label depends on the parent's.
Sum-product messages run up and down the tree and give each node's exact
probability.  Both kinds of potential are counted from labelled pages.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import arrow_schema
from tempora.llm.html_layouts import labelled_pages
from tempora.session import table_path

#: Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary "
    "table tbody td textarea tfoot th thead tr ul".split())
#: Elements whose text is never shown as text.
HIDDEN = frozenset("head iframe math noscript object script style svg template title".split())
#: Elements that can stand in a page's head; any other one ends it, and so does text.
IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: An open element of the second kind ends where one of the first begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
_LISTS = frozenset({"ul", "ol", "dl", "table", "select"})
_SPACE, _CUE = re.compile(r"\s+"), re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """Block elements in page order with their parents, evidence and runs of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.evidence, self.marks = [-1], [[]], [None]
        self.letters, self.linked = [0], [0]
        self.runs: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("", 0)]
        self.hidden, self.in_link, self.fresh = [], False, True
        self.feed(html)
        self.close()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if self.hidden == ["head"] and tag not in IN_HEAD:
            self.hidden.clear()
        if tag in HIDDEN and tag not in VOID:
            self.hidden.append(tag)
        if self.hidden:
            if tag != "body":
                return
            self.hidden.clear()
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.handle_data(" ")
        if tag not in BLOCKS:
            return
        self._end_implied(tag)
        self.fresh, self.in_link = True, False
        if tag in VOID:
            return
        given = dict(attrs)
        words = _CUE.findall(" ".join(str(given.get(a) or "") for a in ("class", "id", "role")).lower())
        mark = next((m for m in ("keep", "drop") if m in given), None)
        if tag == "body":  # the root stands for it, also where a page has none
            self.marks[0] = mark
            return
        self.parents.append(self.open[-1][1])
        self.evidence.append([f"tag:{tag}", *(f"cue:{w}" for w in sorted({w.removesuffix("s") for w in words}))])
        self.marks.append(mark)
        self.letters.append(0)
        self.linked.append(0)
        self.open.append((tag, len(self.parents) - 1))

    def handle_startendtag(self, tag, attrs):
        if tag in VOID or tag in BLOCKS:
            self.handle_starttag(tag, attrs)

    def _end_implied(self, tag: str) -> None:
        if self.open[-1][0] == "p":
            self.open.pop()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in ENDS.get(tag, ()):
                del self.open[at:]
                return
            if self.open[at][0] in _LISTS:
                return

    def handle_endtag(self, tag):
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag):]
            return
        if tag == "a":
            self.in_link = False
        if tag in BLOCKS:
            self.fresh = True
            for at in range(len(self.open) - 1, 0, -1):
                if self.open[at][0] == tag:
                    del self.open[at:]
                    return

    def handle_data(self, data):
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if self.hidden:
            return
        node = self.open[-1][1]
        if self.fresh or not self.runs:
            self.runs.append((node, []))
            self.fresh = False
        self.runs[-1][1].append(data)
        size = len(data) - data.count(" ")
        self.letters[node] += size
        self.linked[node] += size * self.in_link

    def features(self) -> list[list[str]]:
        """Evidence per node, with the amount of its own text and the share in links."""
        return [[*e, f"text:{min(n.bit_length(), 9)}:{2 * k > n}"] if n else e
                for e, n, k in zip(self.evidence, self.letters, self.linked)]


class ContentModel:
    """Potentials of the tree model: ``emit[feature][label]`` and ``pass_on[parent label][label]``; label 1 is main text."""

    def __init__(self, emit: dict[str, tuple[float, float]], pass_on: list[list[float]], root: list[float]):
        self.emit, self.pass_on, self.root = emit, pass_on, root

    def marginals(self, parents: list[int], features: list[list[str]]) -> list[float]:
        """Probability that each node is main text; parents stand before their children."""
        own = []
        for names in features:
            a = b = 1.0
            for name in names:
                p, q = self.emit.get(name, (1.0, 1.0))
                a, b = a * p, b * q
            own.append((a, b))
        up = [(1.0, 1.0)] * len(own)  # product of the messages from a node's children
        sent = list(up)
        (t00, t01), (t10, t11) = self.pass_on
        for i in range(len(own) - 1, 0, -1):
            a, b = own[i][0] * up[i][0], own[i][1] * up[i][1]
            m, n = t00 * a + t01 * b, t10 * a + t11 * b
            sent[i] = m, n = m / (m + n), n / (m + n)
            x, y = up[parents[i]]
            x, y = x * m, y * n
            up[parents[i]] = x / (x + y), y / (x + y)
        belief = []
        for i, parent in enumerate(parents):
            if parent < 0:
                a, b = self.root
            else:
                p, q = belief[parent][0] / max(sent[i][0], 1e-300), belief[parent][1] / max(sent[i][1], 1e-300)
                a, b = p * t00 + q * t10, p * t01 + q * t11
            a, b = a * own[i][0] * up[i][0], b * own[i][1] * up[i][1]
            belief.append((a / (a + b), b / (a + b)))
        return [b for _, b in belief]


def train(pages: Iterable[str]) -> ContentModel:
    """Count potentials from pages whose elements carry ``keep`` and ``drop`` marks."""
    seen: list[Counter] = [Counter(), Counter()]
    moves, totals = [[1.0, 1.0], [1.0, 1.0]], [0, 0]
    for page in pages:
        tree, labels = PageTree(page), []
        for parent, mark, names in zip(tree.parents, tree.marks, tree.features()):
            label = int(mark == "keep") if mark else labels[parent] if parent >= 0 else 0
            labels.append(label)
            totals[label] += 1
            seen[label].update(names)
            if parent >= 0:
                moves[labels[parent]][label] += 1
    emit = {name: tuple((seen[k][name] + 0.5) / (totals[k] + 1) for k in (0, 1)) for name in seen[0] | seen[1]}
    return ContentModel(emit, [[x / sum(row) for x in row] for row in moves], [0.5, 0.5])


def main_text(html: str | None, model: ContentModel) -> str:
    """Blocks of main text in page order, one per line, with white space collapsed."""
    if not html:
        return ""
    tree = PageTree(html)
    keep = model.marginals(tree.parents, tree.features())
    blocks = (_SPACE.sub(" ", "".join(parts)).strip() for node, parts in tree.runs if keep[node] > 0.5)
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, labelled: Iterable[str] | None = None) -> DataFrame:
    """Main text of every row (``page_id, url, html``) as ``page_id, url, text``.

    A null or empty page, and one without main text, gives an empty text.
    Unclosed and stray tags are read as browsers do.  Repeated rows stay; other
    columns are dropped.  ``labelled`` replaces the pages that train the model.
    """
    model = train(labelled_pages() if labelled is None else labelled)
    out = "page_id bigint, url string, text string"
    schema = arrow_schema(out)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), model) for html in batch["html"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], schema=schema)

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(extract, out)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    found = extract_main_text(spark.read.parquet(table_path(base, "pages")))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
