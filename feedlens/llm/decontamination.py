"""Benchmark passages in documents, found within an edit budget."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feedlens.llm.texts import keep_texts, map_texts

BREAKS = re.compile(r"[\W_]+")


def plain(text: str | None) -> str:
    """Lower-case words and numbers, single spaces between them."""
    return BREAKS.sub(" ", (text or "").lower()).strip()


def spaced(text: str) -> bool:
    """Whether a character is part of a word, in a script that puts spaces between words."""
    return text.isalnum() and text < "\u2e80"


def closest_end(pattern: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where that part ends.

    Bit-parallel: ``up`` and ``down`` hold the rows of the current column whose
    distance is one more or one less than the row before.
    """
    last = 1 << (len(pattern) - 1)
    full = (last << 1) - 1
    at: dict[str, int] = {}
    for i, c in enumerate(pattern):
        at[c] = at.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(pattern)
    best, end = distance, 0
    for j, c in enumerate(text, 1):
        same = at.get(c, 0)
        diagonal = ((same & up) + up) ^ up | same | down
        right_up = down | full & ~(diagonal | up)
        right_down = diagonal & up
        if right_up & last:
            distance += 1
        elif right_down & last:
            distance -= 1
        right_up <<= 1
        up = (right_down << 1 | ~(diagonal | right_up)) & full
        down = diagonal & right_up & full
        if distance < best:
            best, end = distance, j
    return best, end


class PassageFinder:
    """Finds test items in texts.

    An item may have one edit per ``letters_per_edit`` characters. It is cut
    into one piece more than that, so at least one piece of any match is
    unchanged; all pieces are looked up at once, and each hit is verified on the
    text around it. An item shorter than twice that many characters must be there
    word for word.
    """

    def __init__(self, items: list[tuple[int, str]], letters_per_edit: int) -> None:
        self.items = [(item, plain(text)) for item, text in items]
        self.letters_per_edit = letters_per_edit
        self.pieces = ahocorasick.Automaton()
        found: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text) in enumerate(self.items):
            count = self.budget(text) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                if stop > start:
                    found.setdefault(text[start:stop], []).append((n, stop))
        for piece, places in found.items():
            self.pieces.add_word(piece, places)
        if found:
            self.pieces.make_automaton()

    def budget(self, text: str) -> int:
        edits = len(text) // self.letters_per_edit
        return edits if edits > 1 else 0

    def whole_words(self, text: str, start: int, stop: int) -> bool:
        """Whether a part of the text neither begins nor ends inside a word."""
        return not (start and spaced(text[start - 1]) and spaced(text[start])
                    or stop < len(text) and spaced(text[stop - 1]) and spaced(text[stop]))

    def find(self, text: str | None) -> list[tuple]:
        """(item id, edits, matched characters' end, passage) for each item in the text, at its best place."""
        text = plain(text)
        best: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for end, places in self.pieces.iter(text) if len(self.pieces) else ():
            for n, stop in places:
                pattern = self.items[n][1]
                budget = self.budget(pattern)
                start = end + 1 - stop
                if not budget:
                    if self.whole_words(text, start, end + 1):
                        best[n] = 0, end + 1
                    continue
                # Hits of one copy start within the budget of each other.
                place = start // (budget + 1)
                if (n, place) in tried or best.get(n, (1, 0))[0] == 0:
                    continue
                tried.add((n, place))
                low = max(0, (place - 1) * (budget + 1))
                edits, at = closest_end(pattern, text[low:(place + 2) * (budget + 1) + len(pattern)])
                if edits <= budget and (n not in best or edits < best[n][0]):
                    best[n] = edits, low + at
        return [(self.items[n][0], edits, end, text[max(0, end - len(self.items[n][1])):end])
                for n, (edits, end) in sorted(best.items())]


def searchable(text: str | None, min_bytes: int) -> bool:
    """Whether an item says enough to tell a leak: in UTF-8, Chinese takes three bytes a character."""
    return len(plain(text).encode("utf-8", "replace")) >= min_bytes


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str, min_bytes: int,
                block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The test items in blocks of about ``block_bytes``, so each block's automaton fits in a task."""
    items = benchmark.where(F.octet_length(text_col) >= min_bytes).select(
        F.col(item_col).alias("item"), F.col(text_col).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // block_bytes)
    block = F.pmod(F.xxhash64("text"), F.lit(n))
    for i in range(n):
        part = [(r["item"], r["text"]) for r in items.where(block == i).collect()]
        yield sorted((x for x in part if searchable(x[1], min_bytes)), key=repr)


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", letters_per_edit: int = 16,
                  min_bytes: int = 15, block_bytes: int = 2_000_000) -> DataFrame:
    """One row per document and test item it contains: ids, ``edits`` and the ``passage``.

    Texts are compared as lower-case words. An item is found if a part of the
    text differs from it by at most one edit per ``letters_per_edit`` characters;
    one of fewer than twice as many must be there word for word. Items whose words
    take fewer than ``min_bytes`` bytes, such as a lone "yes", are too common to
    tell a leak and are left out (see ``searchable``), as are null ones; null and
    empty texts contain nothing.
    The benchmark is a given set of questions; it is searched for in blocks of
    ``block_bytes``, each against all documents. Repeated rows repeat.
    """
    item_type = benchmark.schema[item_col].dataType
    found = ArrayType(StructType([StructField(item_col, item_type), StructField("edits", LongType()),
                                  StructField("end", LongType()), StructField("passage", StringType())]))
    out = None
    for items in [*item_blocks(benchmark, item_col, item_text_col, min_bytes, block_bytes)] or [[]]:
        def start(items=items):
            finder = PassageFinder(items, letters_per_edit)
            names = found.elementType.names
            return lambda texts: [[[dict(zip(names, x, strict=True)) for x in finder.find(t)] for t in texts]]

        part = map_texts(docs, {id_col: F.col(id_col)}, text_col, start, [StructField("found", found)])
        part = part.select(id_col, F.explode("found").alias("found")).select(
            id_col, f"found.`{item_col}`", "found.edits", "found.passage")
        out = part if out is None else out.unionByName(part)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", letters_per_edit: int = 16, min_bytes: int = 15,
                      block_bytes: int = 2_000_000) -> DataFrame:
    """The rows, with all columns, that contain no test item (see ``find_passages``)."""
    for items in item_blocks(benchmark, item_col, item_text_col, min_bytes, block_bytes):
        def start(items=items):
            finder = PassageFinder(items, letters_per_edit)
            return lambda texts: [not finder.find(t) for t in texts]

        docs = keep_texts(docs, text_col, start)
    return docs
