"""Find benchmark items that stand in documents, with some characters changed.

An item may differ from a passage in up to a twentieth of its characters.  Cut
into one piece more than that, at least one piece must stand in the passage
unchanged.  One automaton searches each text for all pieces at once; around a
hit, the edit distance of the whole item is computed with a bit per character.

Letter case and the amount of white space don't count.  Very short items, too
short for any change, must stand between word bounds, so that no part of a
longer word passes for one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlake.llm.shipping import ship_package
from carlake.plans.workspace import shared_dir

ERRORS = 0.05
#: Items with fewer words and characters than these must stand between word bounds.
SHORT_WORDS, SHORT_CHARS = 5, 20
#: Characters of items searched in one pass over the documents.
BLOCK_CHARS = 8_000_000
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no blanks between words.
_UNSPACED = re.compile("[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u3007\u3040-\u30FF\u3400-\u9FFF"
                       "\uF900-\uFAFF\U00020000-\U0003FFFF]")


def plain(text: str | None) -> str:
    """Lower case, with single blanks."""
    return " ".join((text or "").lower().split())


def _in_word(c: str) -> bool:
    """Whether the character belongs to a word that blanks or signs set off."""
    return unicodedata.category(c)[0] in "LMN" and not _UNSPACED.match(c)


def at_bounds(text: str, start: int, end: int) -> bool:
    """Whether neither end of this part of the text cuts a word."""
    return not any(0 < i < len(text) and _in_word(text[i - 1]) and _in_word(text[i]) for i in (start, end))


def best_match(item: str, text: str, limit: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to any part of ``text`` and where that part ends.

    Myers' algorithm: a column of the distance table is two bit vectors, of the
    rows where the distance rises and where it falls.
    """
    n = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, last = (1 << n) - 1, 1 << (n - 1)
    up, down, distance = full, 0, n
    best: tuple[int, int] | None = None
    for j, c in enumerate(text):
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(across | up)), up & across
        if rise & last:
            distance += 1
        elif fall & last:
            distance -= 1
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~((same | down) | rise)), rise & (same | down)
        if distance <= limit and (best is None or distance < best[0]):
            best = (distance, j + 1)
    return best


class ItemSearch:
    """Finds all items of a block in a text."""

    def __init__(self, items: list[str]):
        self.items = items
        self._short = [len(i) < SHORT_CHARS and len(i.split()) < SHORT_WORDS for i in items]
        self._pieces: ahocorasick.Automaton | None = None

    def __reduce__(self):
        return ItemSearch, (self.items,)

    def _automaton(self) -> ahocorasick.Automaton:
        places: dict[str, list[tuple[int, int]]] = {}
        for i, item in enumerate(self.items):
            parts = int(len(item) * ERRORS) + 1
            cuts = [len(item) * k // parts for k in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                places.setdefault(item[a:b], []).append((i, b))
        found = ahocorasick.Automaton()
        for piece, where in places.items():
            found.add_word(piece, where)
        found.make_automaton()
        return found

    def find(self, text: str | None) -> list[dict[str, int]]:
        """For each item in the text, the place that is most like it."""
        if not self.items:
            return []
        if self._pieces is None:
            self._pieces = self._automaton()
        text, starts = plain(text), {}
        for end, where in self._pieces.iter(text):
            for i, offset in where:
                if self._short[i] and (i in starts or not at_bounds(text, end + 1 - offset, end + 1)):
                    continue
                starts.setdefault(i, set()).add(end + 1 - offset)
        found = []
        for i, places in starts.items():
            item = self.items[i]
            limit, best, reached = int(len(item) * ERRORS), None, -1
            for start in sorted(places):
                if text.startswith(item, max(start, 0)) and start >= 0:
                    best = (0, start + len(item))
                    break
                if start <= reached:  # the last stretch covers this place too
                    continue
                left = max(0, start - limit)
                right = start + len(item) + 3 * limit
                reached = start + limit
                match = best_match(item, text[left:right], limit)
                if match and (best is None or match[0] < best[0]):
                    best = (match[0], left + match[1])
            if best:
                found.append({"item": i, "distance": best[0], "start": max(0, best[1] - len(item)), "end": best[1]})
        return found


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str]]]:
    ids, items, size = [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = plain(row["text"])
        if not item:
            continue
        ids.append(row["item_id"])
        items.append(item)
        size += len(item)
        if size >= BLOCK_CHARS:
            yield ids, items
            ids, items, size = [], [], 0
    yield ids, items


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each row as struct ``doc`` with ``hits``, an array of the benchmark items in its text.

    A hit has ``item_id``, ``distance`` (edits) and ``start`` and ``end`` in the text
    in lower case with single blanks.  The items are searched in blocks of
    bounded size, with a pass over the documents for each, so that a worker never holds
    more than one block.  Null texts and null or empty items match nothing.  Repeated items are each
    reported.
    """
    ship_package(docs.sparkSession)
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    shared = None
    for ids, items in _blocks(benchmark):
        if shared:
            rows = rows.checkpoint()
            shared.destroy()
        shared = docs.sparkSession.sparkContext.broadcast((ids, ItemSearch(items)))
        hits = _hits_of(shared)(F.col("doc.text"))
        rows = rows.select("doc", (F.concat("hits", hits) if "hits" in rows.columns else hits).alias("hits"))
    return rows


def _hits_of(shared):
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()),
                               ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<item_id: long, distance: int, start: int, end: int>>")
    def search(text: pa.Array) -> pa.Array:
        ids, items = shared.value
        return pa.array([[{"item_id": ids[h["item"]], "distance": h["distance"], "start": h["start"],
                           "end": h["end"]} for h in items.find(t)] for t in text.to_pylist()], kind)
    return search


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    return find_items(docs, benchmark).where(F.size("hits") == 0).select("doc.*")
