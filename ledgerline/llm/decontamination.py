"""Find benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of five
template words are joined between documents and benchmark. A question counts as found where enough
of its windows line up in a document and its placeholders map consistently: one value of the
question stands for one value of the document throughout. Words added or left out inside the question
move its parts apart by a few places, so parts that lie up to ``SLACK_WORDS`` apart count together.

Placeholders alone prove nothing, as all tables of numbers look alike. So the windows with ordinary words
must line up as well, unless the values are the question's own.

Each text is read in two ways, as a capital at the start of a sentence may or may not begin a name. The
plain reading takes such words as they are, and each name word by itself. The named reading takes them for
names, and a run of name words for one name, so that names of any length fit. Either reading may find a question.

A question of fewer than five words is one window of its whole length. It must occur word for word, as so few
words with placeholders would fit most texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.shared import WordHasher, mixed, per_batch, saved, text_pieces, unused_name

WINDOW_WORDS = 5
SLACK_WORDS = 8
FILTER_BITS = 22
UNITS = ("%", "percent", "g", "kg", "mg", "lb", "lbs", "oz", "pounds", "ounces", "grams", "kilograms", "mm", "cm", "m", "km",
         "in", "ft", "inches", "feet", "yards", "meters", "metres", "miles", "kilometers", "kilometres", "l", "ml", "liters",
         "litres", "gallons", "s", "min", "h", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars",
         "cents", "euros", "usd", "eur", "mph", "kmh", "degrees", "celsius", "fahrenheit", "watts", "volts")

_PLAIN, _NUMBER, _NAME, _UNIT = range(4)
_BYTES = np.arange(256)
_DIGIT = (_BYTES >= 0x30) & (_BYTES <= 0x39)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_SMALL = ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LETTER = _UPPER | _SMALL | (_BYTES == 0x25)
_SENTENCE_END = np.isin(_BYTES, [ord(c) for c in ".!?:\n\""])
_POINT = np.isin(_BYTES, [ord(c) for c in ".,"])
_HASHES = (np.arange(1, 5).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


class Templates:
    """Turns texts into template words: a hash and a kind for each word, and the hash of its own value."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        units = [unit.encode() for unit in UNITS]
        ends = np.cumsum([len(unit) for unit in units])
        self.units = np.sort(self.hasher(np.frombuffer(b"".join(units), np.uint8), np.concatenate(([0], ends[:-1])), ends))

    def __call__(self, data: np.ndarray, offsets: np.ndarray):
        data = data.copy()  # lower-cases accented Latin letters; ASCII letters keep their case, which tells names
        data[1:] += 0x20 * ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)).astype(np.uint8)
        digit = _DIGIT[data]
        inside = digit | _LETTER[data]
        inside[1:-1] |= _POINT[data[1:-1]] & digit[:-2] & digit[2:]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        edge[0] = edge[-1] = True
        switch = np.ones(len(data), bool)
        switch[1:] = digit[1:] != digit[:-1]
        switch[1:] &= ~(_POINT[data[1:]] | _POINT[data[:-1]])  # a number and its unit are two words, 1,000.5 is one
        starts = np.flatnonzero(inside & (edge[:-1] | switch | np.concatenate(([True], ~inside[:-1]))))
        stops = inside & (edge[1:] | np.concatenate((switch[1:], [True])) | np.concatenate((~inside[1:], [True])))
        ends = np.flatnonzero(stops) + 1
        values = self.hasher(data, starts, ends)
        first, second = data[starts], data[np.minimum(starts + 1, ends - 1)]
        blank = np.flatnonzero((data != 0x20) | edge[:-1])
        before = blank[np.maximum(np.searchsorted(blank, starts) - 1, 0)] if len(starts) else starts
        opens = edge[starts] | _SENTENCE_END[data[before]] | (edge[before] & (data[before] == 0x20))
        kinds = np.where(_DIGIT[first], _NUMBER, np.where(_UPPER[first] & _SMALL[second] & ~opens, _NAME, _PLAIN))
        unit = np.zeros(len(starts), bool)
        unit[1:] = (kinds[:-1] == _NUMBER) & ~edge[starts[1:]] & np.isin(values[1:], self.units)
        kinds[unit] = _UNIT
        return values, kinds, np.searchsorted(starts, offsets), opens, _UPPER[first]


def _named(values: np.ndarray, kinds: np.ndarray, first: np.ndarray, opens: np.ndarray, upper: np.ndarray):
    """The named reading of template words: values, kinds and the number of the first word of each text."""
    kinds = np.where(opens & upper & (kinds == _PLAIN), _NAME, kinds)
    name = kinds == _NAME
    begins = np.ones(len(kinds), bool)
    begins[1:] = ~(name[1:] & name[:-1]) | opens[1:]
    at = np.flatnonzero(begins)
    if len(at) < len(kinds):
        place = np.arange(len(kinds)) - at[np.cumsum(begins) - 1]
        values = np.add.reduceat(np.where(place > 0, mixed(values + place.astype(np.uint64)), values), at)
    return values, kinds[at], np.searchsorted(at, first)


def _matching(ids: pa.Array, key: str, named: bool, values: np.ndarray, kinds: np.ndarray, first: np.ndarray,
              wanted: np.ndarray | None, width: int = WINDOW_WORDS) -> pa.RecordBatch:
    """The windows of one reading of some texts; without ``wanted``, short ones only where they are the whole text."""
    words = np.where(kinds == _PLAIN, values, _HASHES[kinds])
    count = max(len(words) - width + 1, 0)
    hashes = np.full(count, named, np.uint64)
    for k in range(width if count else 0):
        hashes = mixed(hashes + words[k:k + count])
    text = np.searchsorted(first, np.arange(count), "right") - 1
    keep = np.arange(count) + width <= first[text + 1]
    if wanted is None and width < WINDOW_WORDS:
        keep &= np.diff(first)[text] == width
    if wanted is not None:
        slots = hashes >> np.uint64(64 - FILTER_BITS)
        keep &= (wanted[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
    at = np.flatnonzero(keep)
    span = at[:, None] + np.arange(width)
    fixed = kinds[span] == _PLAIN if len(at) else np.zeros((0, width), bool)
    slots = np.where(fixed, np.uint64(0), values[span] if len(at) else np.uint64(0)).astype(np.uint64).view(np.int64)
    return pa.record_batch({
        key: ids.take(pa.array(text[at])), "named": pa.array(np.full(len(at), named)), "place": at - first[text[at]],
        "template": hashes[at].view(np.int64),
        "slots": pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * width, pa.int32()),
                                          pa.array(slots.reshape(-1)))})


def _windows(key: str, wanted: np.ndarray | None, short: list[int]):
    """Worker function: the template windows of each text, or those whose hash may be among the wanted ones."""
    def start():
        templates = Templates()

        def handle(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in text_pieces(batch):
                words = templates(data, offsets)
                for named, (values, kinds, first) in enumerate((words[:3], _named(*words))):
                    yield _matching(rows.column(key), key, bool(named), values, kinds, first, wanted)
                values, kinds, first = words[:3]
                for width in short:
                    yield _matching(rows.column(key), key, False, values, np.full_like(kinds, _PLAIN), first, wanted, width)
        return handle
    return per_batch(start)


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.75) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, coverage and reworded.

    ``coverage`` is the share of the item's windows that line up in the document; ``reworded`` tells
    that numbers, names or units differ. A fixed-size filter of the benchmark's windows goes to the
    executors, so that only windows that may match are shuffled; the join then decides.

    Null texts and texts without words match nothing. Equal items are all reported.
    """
    shape = "{} long, named boolean, place long, template long, slots array<long>"
    items = saved(benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
                  .mapInArrow(_windows("item_id", None, list(range(1, WINDOW_WORDS))), shape.format("item_id")), "items")
    filled = items.select(F.expr(f"shiftrightunsigned(template, {64 - FILTER_BITS})").alias("slot")).distinct().toPandas().slot
    wanted = np.zeros(1 << FILTER_BITS, bool)
    wanted[filled.to_numpy(np.int64)] = True
    wanted = np.packbits(wanted, bitorder="little")
    short = [row.width for row in items.select(F.size("slots").alias("width")).distinct().collect() if row.width < WINDOW_WORDS]
    found = (documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .mapInArrow(_windows("doc_id", wanted, short), shape.format("doc_id")))
    plain = F.array_contains("slots", 0)
    sizes = items.groupBy("item_id", "named").agg(F.countDistinct("place").alias("windows"),
                                                  F.countDistinct(F.when(plain, F.col("place"))).alias("plain_windows"))
    sides = items.select("item_id", "named", F.col("place").alias("item_place"), "template", F.col("slots").alias("item_slots"),
                         plain.alias("plain"))
    matches = (found.join(sides, ["template", "named"]).withColumn("shift", F.col("place") - F.col("item_place"))
               .withColumn("values", F.expr("filter(arrays_zip(item_slots, slots), x -> x.slots <> 0)")))
    consistent = "size(values) = size(array_distinct(values.item_slots))"
    parts = (matches.groupBy("doc_id", "item_id", "named", "shift")
             .agg(F.collect_set("item_place").alias("lined_up"),
                  F.collect_set(F.when(F.col("plain"), F.col("item_place"))).alias("plain"),
                  F.collect_set(F.when(F.col("item_slots") == F.col("slots"), F.col("item_place"))).alias("equal"),
                  F.array_distinct(F.flatten(F.collect_set("values"))).alias("values")).where(consistent))
    # Each part stands for itself and, in two overlapping rows of sections, together with its neighbours.
    near = F.expr(f"array(array(0L, shift), array(1L, floor(shift / {SLACK_WORDS})), "
                  f"array(2L, floor((shift + {SLACK_WORDS // 2}) / {SLACK_WORDS})))")
    passages = (parts.withColumn("section", F.explode(near)).groupBy("doc_id", "item_id", "named", "section")
                .agg(*[F.array_distinct(F.flatten(F.collect_list(name))).alias(name) for name in ("lined_up", "plain", "equal", "values")])
                .where(consistent).join(sizes, ["item_id", "named"]).withColumn("coverage", F.size("lined_up") / F.col("windows")))
    proven = (F.size("plain") >= coverage * F.col("plain_windows")) & (F.col("plain_windows") > 0) | (F.size("equal") >= coverage * F.col("windows"))
    return (passages.withColumn("reworded", F.expr("exists(values, x -> x.item_slots <> x.slots)"))
            .where((F.col("coverage") >= coverage) & proven).groupBy("doc_id", "item_id")
            .agg(F.max("coverage").alias("coverage"),
                 F.expr("coalesce(min(reworded) filter (where named), min(reworded))").alias("reworded")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item, all columns unchanged.

    Rows are judged by id and text together: an id that stands for two texts loses only the one with the item, and a row
    without an id is judged like any other.
    """
    row = unused_name(documents, "row_key")
    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    leaks = saved(benchmark_leaks(keyed.select(F.col(row).alias("doc_id"), "text"), benchmark)
                  .select(F.col("doc_id").alias(row)).distinct(), "leaks")
    return keyed.join(leaks, row, "left_anti").select(documents.columns)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of the table ``benchmark`` found in the table ``documents``."""
    return benchmark_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
