"""Find benchmark questions in a corpus, also with other numbers, names and units.

Both sides become templates: numbers, units and names turn into typed slots.
Windows of template words are matched by hash.  Where windows of an item line
up with a text, the names must agree: wherever the item repeats a name, the
text must repeat its own.  Numbers and units may change one by one, since equal
numbers in a question often stand for different things.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempora.llm.common import WordTable, arrow_schema, window_hashes
from tempora.session import table_path

TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?\n]+")
#: Words that count as a unit when they follow a number.
UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons ounce ounces "
    "pound pounds ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day "
    "days week weeks month months year years dollar dollars cent cents euro euros percent meter meters metre metres "
    "kilometer kilometers centimeter centimeters degree degrees watt watts volt volts".split())
NUMBER_WORDS = frozenset("one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand".split())
WORD, NUMBER, UNIT, NAME, STOP, END = range(6)
#: Template codes below this are slots; those of words are hashes with this bit set.
IS_WORD = 8
WINDOW, LEAST_WORDS = 8, 5
#: Stands between texts that are searched together.
END_CODE = xxhash.xxh3_64_intdigest("")
#: Texts that are searched together.
TEXTS = 64
FOUND = "doc_id bigint, item_id bigint, matched_words int, share double, slots_changed boolean"
#: Windows of benchmark items that go to the tasks at once; a larger benchmark takes several passes.
WINDOWS_PER_PASS = 2_000_000


def _describe(token: str) -> tuple[int, int]:
    """(hash of the lower-case token, kind as far as the token alone tells)."""
    low = token.lower()
    if not token:
        kind = END
    elif not token[0].isalnum():
        kind = STOP
    elif token[0].isdigit() or low in NUMBER_WORDS:
        kind = NUMBER
    elif low in UNITS:
        kind = UNIT
    else:
        kind = NAME if token[0].isupper() and token[1:].islower() else WORD
    return xxhash.xxh3_64_intdigest(low), kind


class Template(NamedTuple):
    """Tokens as codes, in three views; in templates, every slot of a kind has the same small code."""

    plain: np.ndarray  #: template in which a sentence's first word is a plain word
    opened: np.ndarray  #: template in which it is a name if it looks like one
    values: np.ndarray  #: what stands in each place of the templates
    tokens: np.ndarray  #: all words and numbers as they are
    places: np.ndarray  #: place of each token in the templates


class Templates:
    """Turns tokens into templates; an empty token ends a text."""

    def __init__(self):
        self.tokens = WordTable(_describe, 2, np.uint64)

    def __call__(self, tokens: list[str]) -> Template:
        values, kinds = self.tokens.numbers(tokens).T
        before = np.concatenate([np.array([END], np.uint64), kinds[:-1]])
        kinds = np.where((kinds == UNIT) & (before != NUMBER), WORD, kinds)
        said = kinds != STOP
        keep = said & ~((kinds == NAME) & (before == NAME))  # a full name is one slot
        first = ((kinds == NAME) & (before >= STOP))[keep]
        tokens, places = values[said], np.cumsum(keep)[said] - 1
        values, kinds = values[keep], kinds[keep]
        opened = np.where(kinds == WORD, values | np.uint64(IS_WORD), kinds).astype(np.uint64)
        return Template(np.where(first, values | np.uint64(IS_WORD), opened), opened, values, tokens, places)


class WindowIndex:
    """Places of windows in benchmark items, by hash."""

    def __init__(self, hashes: list[np.ndarray], items: list[int], starts: list[np.ndarray]):
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.items = np.repeat(items, [len(s) for s in starts])[order]
        self.starts = np.concatenate(starts)[order]
        # Most windows of a text are in no item; one look at this table tells so.
        self.mask = np.uint64((1 << (16 * len(joined)).bit_length()) - 1)
        self.known = np.zeros(int(self.mask) + 1, bool)
        self.known[self.hashes & self.mask] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(place in the text, item, place in the item) of all windows that an item shares."""
        at = np.flatnonzero(self.known[hashes & self.mask])
        first, last = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        counts = last - first
        entries = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return np.repeat(at, counts), self.items[entries], self.starts[entries]


class Benchmark:
    """Windows of benchmark items, ready for lookups by hash.

    Windows with enough plain words are matched as templates.  What these
    leave out, such as short items and lists of numbers or names, is matched
    word for word.
    """

    def __init__(self, items: list[tuple[int, str | None]]):
        templates, self.items = Templates(), []
        found: dict[tuple[str, int], tuple[list, list, list]] = defaultdict(lambda: ([], [], []))
        for item_id, text in items:
            item = templates(TOKEN.findall(text or ""))
            if not len(item.tokens):
                continue
            covered = np.zeros(len(item.values), bool)
            for view in ("plain", "opened"):
                codes = getattr(item, view)
                if len(codes) >= WINDOW:
                    starts = np.flatnonzero(np.convolve(codes >= IS_WORD, np.ones(WINDOW, int), "valid") >= LEAST_WORDS)
                    self._add(found[view, WINDOW], window_hashes(codes, WINDOW), starts)
                    if view == "plain":
                        covered[np.add.outer(starts, np.arange(WINDOW))] = True
            covered[0] = False  # how the first word reads depends on what a text has before it
            size = min(WINDOW, len(item.tokens))
            starts = np.flatnonzero(np.convolve(~covered[item.places], np.ones(size, int), "valid"))
            self._add(found["tokens", size], window_hashes(item.tokens, size), starts)
            self.items.append((item_id, item))
        self.indexes = [(*key, WindowIndex(*parts)) for key, parts in found.items()]

    def _add(self, parts: tuple[list, list, list], hashes: np.ndarray, starts: np.ndarray) -> None:
        for part, value in zip(parts, (hashes[starts], len(self.items), starts)):
            part.append(value)

    def matches(self, text: Template, least_share: float) -> Iterator[tuple]:
        """(number of the text, item id, matched words, share, whether a slot has another value) of items in texts."""
        covered: dict[tuple[int, int], np.ndarray] = {}  # two rows per item: places found, and found with their own values
        for view, size, index in self.indexes:
            codes = getattr(text, view)
            at, items, starts = index.find(window_hashes(codes, size))
            if not len(at):
                continue
            texts = np.searchsorted(np.flatnonzero((text.tokens if view == "tokens" else text.values) == END_CODE), at)
            aligned: dict[tuple[int, int, int], list[int]] = defaultdict(list)
            for number, item, shift, start in zip(texts.tolist(), items.tolist(), (at - starts).tolist(), starts.tolist()):
                aligned[number, item, shift].append(start)
            for (number, item, shift), starts in aligned.items():
                own = self.items[item][1]
                words = np.unique(np.add.outer(starts, np.arange(size)))
                if view == "tokens":
                    words = same = own.places[words]
                else:
                    values, others = own.values[words], text.values[words + shift]
                    names = getattr(own, view)[words] == NAME
                    pairs = set(zip(values[names].tolist(), others[names].tolist()))
                    if len(pairs) > len({name for name, _ in pairs}):
                        continue  # one name of the item stands for several in the text
                    same = words[values == others]
                masks = covered.setdefault((number, item), np.zeros((2, len(own.values)), bool))
                masks[0, words] = True
                masks[1, same] = True
        for (number, item), (mask, same) in covered.items():
            if mask.mean() >= least_share:
                yield number, self.items[item][0], int(mask.sum()), float(mask.mean()), bool((mask & ~same).any())


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    """Items in parts of at most ``WINDOWS_PER_PASS`` characters' worth of windows."""
    part, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").distinct().toLocalIterator():
        part.append((row[0], row[1]))
        size += len(row[1] or "") // 2
        if size > WINDOWS_PER_PASS:
            yield part
            part, size = [], 0
    yield part


def find_contaminated(docs: DataFrame, benchmark: DataFrame, least_share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item of which it holds at least ``least_share`` of the words.

    ``slots_changed`` tells that numbers, units or names differ.  Texts and
    items that are null or empty match nothing.  Items of fewer than eight
    words only match as a whole and word for word.  Shorter overlaps with
    other items, such as common phrases, are left alone.  Each
    part of the benchmark has a bounded size and goes to every task, so the
    corpus is never shuffled; a larger benchmark takes more passes.
    """
    schema = arrow_schema(FOUND)

    def search(items: list[tuple[int, str | None]]):
        known = Benchmark(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            templates = Templates()
            for batch in batches:
                rows = []
                for at in range(0, batch.num_rows, TEXTS):
                    ids, texts = (column.to_pylist() for column in batch.slice(at, TEXTS).columns)
                    tokens = [token for text in texts for token in (*TOKEN.findall(text or ""), "")]
                    rows += [(ids[number], *match) for number, *match in known.matches(templates(tokens), least_share)]
                columns = zip(*rows) if rows else [[]] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, FOUND)

    return reduce(DataFrame.unionAll, map(search, _parts(benchmark)))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other numbers, names and units."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return find_contaminated(docs, spark.read.parquet(table_path(base, "benchmark")))
