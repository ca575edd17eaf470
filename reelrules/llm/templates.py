"""Benchmark decontamination by question templates.

Two kinds of windows of a benchmark item are looked up in the documents. Windows of its words find copied
stretches, whatever numbers they hold. In windows of its template, numbers, names and units are replaced by typed
placeholders, so a question that was re-used with other values still matches. Matches at neighbouring shifts
belong together: words that were put in or left out move the rest of an item, but do not hide it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from reelrules.llm.text import Slice, Spans, Words, frugal, id_and_text, mix, slices, words

# Words of letters, digits and bytes beyond ASCII.
BETWEEN = np.ones(256, bool)
BETWEEN[48:58] = BETWEEN[65:91] = BETWEEN[97:123] = BETWEEN[128:] = False
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
# What may stand between the words of one name.
_WITHIN_NAME = np.isin(np.arange(256), list(b" -'"))

# Units of measure and money that count as such after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ton tons ounce ounces pound "
         "pounds ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week "
         "weeks month months year years percent dollar dollars euro euros cent cents usd eur gbp degree degrees").split()
# Words that are no names, although they have a capital where they open a sentence.
COMMON = ("a about after all also although an and another any are as at because before both but by can could did do "
          "does during each either every few find first for from given had has have he her here his how however i if in "
          "into is it its last let many more most my next no not now of on once one only or other our out over she "
          "should since so some such than that the their then there these they this those through to two under until "
          "up was we were what when where whether which while who whose why will with without would yet you your").split()
NUMBER, NAME, UNIT = (np.uint64(x) for x in (101, 102, 103))
# Bytes of the benchmark's text that are broadcast at a time; a larger benchmark takes more scans of the documents.
AT_ONCE = 4 << 20
# Pairs of matching windows that are compared at a time, if they are of several documents.
PAIRS = 1 << 20
# Items with fewer words are no questions: they only count where they are the whole document.
LEAST = 4


def _hash_words(names: list[str]) -> np.ndarray:
    data = [x.encode() for x in names]
    return np.sort(words(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)])).hashes)


_UNIT_HASHES, _COMMON_HASHES = _hash_words(UNITS), _hash_words(COMMON)


@dataclass
class Template:
    """Words of several texts, and the tokens of their templates: a word or a placeholder each.

    Token ``i`` stands for the words ``starts[i]`` to ``starts[i + 1]``; ``first`` has each text's first token.
    ``values`` has the hash of a placeholder's (last) word, 0 for ordinary words.
    """

    words: Words
    starts: np.ndarray
    first: np.ndarray
    shape: np.ndarray
    values: np.ndarray

    def windows(self, length: int, exact: bool) -> tuple[np.ndarray, np.ndarray]:
        """First position and hash of each window of words (``exact``) or of tokens.

        Windows of tokens without a placeholder say no more than those of words; those with fewer than four
        ordinary words, or fewer than placeholders, say too little.
        """
        first, codes = (self.words.first, self.words.hashes) if exact else (self.first, self.shape)
        at = np.arange(len(codes))
        at = at[at + length <= np.repeat(first[1:], np.diff(first))]
        if not exact:
            slots = np.append(0, np.cumsum(self.values != 0))
            slots = slots[at + length] - slots[at]
            at = at[(slots > 0) & (length - slots >= np.maximum(slots, 4))]
        return at, Spans(mix(codes))(at, at + length)


def template(part: Slice) -> Template:
    """The words and templates of a slice's texts."""
    data = part.data.copy()
    if len(data) > 2:  # a point or comma within a number belongs to it
        inner = np.flatnonzero(np.isin(data[1:-1], list(b".,")) & _DIGIT[data[:-2]] & _DIGIT[data[2:]]) + 1
        data[inner] = 48
    found = words(data, part.offsets, lower=True, between=BETWEEN)
    n = len(found.hashes)
    if not n:
        none = np.zeros(0, np.uint64)
        return Template(found, np.zeros(1, np.int64), found.first, none, none)
    head = data[found.starts]
    number = _DIGIT[head]
    follow = data[np.minimum(found.starts + 1, len(data) - 1)]
    capital = (head >= 65) & (head <= 90) | (head == 0xC3) & (follow >= 0x80) & (follow <= 0x9E)
    unit = np.append(False, number[:-1]) & np.isin(found.hashes, _UNIT_HASHES)
    name = capital & ~unit & ~np.isin(found.hashes, _COMMON_HASHES)
    breaks = np.append(0, np.cumsum(~_WITHIN_NAME[data]))
    more = np.append(False, name[1:] & name[:-1] & (breaks[found.starts[1:]] == breaks[found.ends[:-1]]))
    more[found.first[found.first < n]] = False
    starts = np.append(np.flatnonzero(~more), n)
    shape = np.select([number, unit, name], [NUMBER, UNIT, NAME], found.hashes)
    values = np.where(number | unit | name, found.hashes, np.uint64(0))
    return Template(found, starts, np.searchsorted(starts, found.first), shape[starts[:-1]], values[starts[1:] - 1])


class Items:
    """The windows of benchmark items, and how much of an item a text holds."""

    def __init__(self, ids: pa.Array, part: Slice, size: int, share: float, run: int):
        self.ids, self.size, self.share, self.run = ids, size, share, run
        self.all = template(part)
        self.hashes, columns, self.base = {}, [], {}
        total = 0
        for exact in (True, False):
            first = self.all.words.first if exact else self.all.first
            counts = np.diff(first)
            # Edits leave no long window of a short item whole.
            sizes = np.where(exact & (counts >= size) & (counts < 2 * size), size // 2, np.minimum(counts, size))
            owner = np.repeat(np.arange(len(counts)), counts)
            for length in np.unique(sizes[counts > 0]).tolist():
                at, found = self.all.windows(length, exact)
                keep = sizes[owner[at]] == length
                at, found = at[keep], found[keep]
                order = np.argsort(found, kind="stable")
                at = at[order]
                self.hashes[length, exact], self.base[length, exact] = found[order], total
                total += len(at)
                begin, end = (at, at + length) if exact else (self.all.starts[at], self.all.starts[at + length])
                columns.append(np.stack([owner[at], begin, end, np.full(len(at), -1) if exact else at, np.full(len(at), length)]).astype(np.int32))
        self.windows = np.concatenate(columns, axis=1) if columns else np.zeros((5, 0), np.int32)

    def search(self, part: Slice) -> Iterator[tuple[int, int, float, bool]]:
        """Text, item, share of the item's words and whether the values are its own, for each place with an item."""
        text = template(part)
        hits = []
        for (length, exact), known in self.hashes.items():
            at, found = text.windows(length, exact)
            low = np.searchsorted(known, found)
            keep = np.flatnonzero(known[np.minimum(low, len(known) - 1)] == found) if len(known) else np.zeros(0, np.int64)
            at, low, high = at[keep], low[keep], np.searchsorted(known, found[keep], "right")
            word = at if exact else text.starts[at]
            hits.append(np.stack([np.searchsorted(text.words.first, word, "right") - 1, word, at, low + self.base[length, exact], high - low]))
        hits = np.concatenate(hits, axis=1) if hits else np.zeros((5, 0), np.int64)
        hits = hits[:, np.argsort(hits[0], kind="stable")]
        sums, start = np.cumsum(hits[4]), 0
        while start < hits.shape[1]:
            stop = np.searchsorted(sums, (sums[start - 1] if start else 0) + PAIRS, "right")
            stop = np.searchsorted(hits[0], hits[0, min(stop, hits.shape[1] - 1)]) if stop < hits.shape[1] else stop
            stop = stop if stop > start else np.searchsorted(hits[0], hits[0, start], "right")
            yield from self._places(text, hits[:, start:stop])
            start = stop

    def _places(self, text: Template, hits: np.ndarray) -> Iterator[tuple[int, int, float, bool]]:
        counts = hits[4]
        window = np.arange(counts.sum()) + np.repeat(hits[3] - np.cumsum(counts) + counts, counts)
        owner, word, at = np.repeat(hits[:3], counts, axis=1)
        item, begin, end, token, length = self.windows[:, window].astype(np.int64)
        shift = word - begin
        order = np.lexsort((shift, item, owner))
        owner, at, item, begin, end, token, length, shift = (x[order] for x in (owner, at, item, begin, end, token, length, shift))
        first = self.all.words.first
        n = np.diff(first)[item]
        new = np.append(True, (owner[1:] != owner[:-1]) | (item[1:] != item[:-1]) | (np.diff(shift) > n[1:] // 2))
        cuts = np.flatnonzero(new)
        most = np.add.reduceat(end - begin, cuts)
        enough = most >= np.minimum(n[cuts], self.size + 1)
        for low, high in zip(cuts[enough], np.append(cuts[1:], len(item))[enough]):
            i, total, zero = item[low], n[low], first[item[low]]
            near = slice(low, high)
            exact = token[near] < 0
            same, covered = (_inside(total, begin[near][x] - zero, end[near][x] - zero) for x in (exact, slice(None)))
            if not self._enough(covered):
                continue
            if total < LEAST and text.words.first[owner[low] + 1] - text.words.first[owner[low]] != total:
                continue
            agree, own = self._values(text, i, same, at[near][~exact], token[near][~exact], length[near][~exact])
            # Names only have to agree where the copied words alone don't prove it.
            if agree or self._enough(same):
                yield owner[low], i, covered.sum() / total, own

    def _enough(self, covered: np.ndarray) -> bool:
        """Whether these words of an item are all of it, a long run, or a large share."""
        held = covered.sum()
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered, [0]])))
        return held == len(covered) or max(edges[1::2] - edges[::2], default=0) >= self.run or held > self.size and held >= self.share * len(covered)

    def _values(self, text: Template, item: int, same: np.ndarray, at: np.ndarray, token: np.ndarray, length: np.ndarray) -> tuple[bool, bool]:
        """Whether the item's names stand for one name each in most places, and whether all values are its own."""
        low, high = self.all.first[item:item + 2]
        start = self.all.starts[low:high] - self.all.words.first[item]
        values, names = self.all.values[low:high], self.all.shape[low:high] == NAME
        step = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        slot, value = np.repeat(token, length) + step - low, text.values[np.repeat(at, length) + step]
        there = np.where(same[start], values, np.uint64(0))
        open_ = (values[slot] != 0) & ~same[start[slot]]
        slot, value = slot[open_], value[open_]
        if len(slot):
            # Each placeholder's value in most of the windows.
            pairs, times = np.unique(np.stack([slot.astype(np.uint64), value]), axis=1, return_counts=True)
            order = np.argsort(times, kind="stable")
            there[pairs[0, order].astype(np.int64)] = pairs[1, order]
        seen = there != 0
        own = bool((there[seen] == values[seen]).all())
        if own:
            return True, True
        places = agreeing = 0
        for name in np.unique(values[names & seen]):
            times = np.unique(there[seen & names & (values == name)], return_counts=True)[1]
            if times.sum() > 1:
                places, agreeing = places + times.sum(), agreeing + times.max()
        return not places or 2 * agreeing > places, False


def _inside(length: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``length`` words lie in one of the spans."""
    change = np.bincount(begin, minlength=length + 1) - np.bincount(end, minlength=length + 1)
    return np.cumsum(change[:-1]) > 0


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", size: int = 8, share: float = 0.5, run: int = 13) -> DataFrame:
    """Documents that hold benchmark items, with their own or other values.

    One row a document and item: ``doc_id``, ``item_id``, ``share`` of the item's words that were found together,
    and ``same_values``: whether numbers, names and units are the benchmark's own. An item counts if ``share`` of
    its words and more than one window of ``size`` words are found, or ``run`` words in a row, or all of a shorter
    one. Items of fewer than four words only count where they are the whole document. Where copied words alone don't
    reach that, an item's names must stand for one name each in most places. Null and empty texts hold nothing, and neither do
    documents or items with a null id. Rows with equal ids count as one document.
    """
    items = id_and_text(benchmark, item_id, item_text).where("doc_id is not null and text != ''")
    rows = id_and_text(docs, doc_id, text).where("doc_id is not null")
    kinds = [x.schema["doc_id"].dataType.simpleString() for x in (rows, items)]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, share double, same_values boolean"
    chunks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // AT_ONCE)
    found = docs.sparkSession.createDataFrame([], schema)
    for chunk in range(chunks):
        table = items.where(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)) == chunk).toArrow().combine_chunks()
        for batch in table.to_batches():
            whole = next(slices(batch, "text", 1 << 62))
            found = found.union(_search(rows, Items(batch.column("doc_id"), whole, size, share, run), schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("same_values").alias("same_values"))


def _search(rows: DataFrame, items: Items, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(items)

    @frugal
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                found = list(shared.value.search(part))
                if found:
                    owner, item, share, own = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[part.rows].take(pa.array(owner)), shared.value.ids.take(pa.array(item)),
                         pa.array(share, pa.float64()), pa.array(own, pa.bool_())], ["doc_id", "item_id", "share", "same_values"])

    return rows.mapInArrow(find, schema)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return contaminated(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
