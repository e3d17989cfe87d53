"""Remove lines that repeat, or nearly repeat, an earlier line of the corpus.

Near repeats are found by partition: a line is cut into one segment more than the
edits allowed, so a line within that many edits holds one segment unchanged, at a
place that the two lengths bound. Every line is indexed by its segments and looks up
the few substrings that could match in lines as long as itself or shorter. Long
lines, which may differ by more, are cut into quarters from both ends instead. Lines
that share a segment are compared by a banded, bit-parallel edit distance.

A line needs only one earlier near repeat to go. Each is compared with the earliest
line that shares a segment first, and with the others only if that one is too
different, so a large family of near-equal lines costs a comparison per line. Bits of
the character pairs in a line, of which an edit changes four at most, rule out most lines
that only share a segment.

Variants of one line, each with words changed at other places, share segments without
being near each other. They are told apart by where they leave a line of reference: near
lines do so at about the same place, seen from either end. So only those are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claustro.llm.components import checkpointed, stored
from claustro.llm.corpus import table
from claustro.llm.hashing import as_long, mix, text_slices
from claustro.llm.key_filter import key_filter, passes

#: Near repeats differ by at most one inserted, deleted or replaced character for every EDIT_CHARS of the shorter line,
#: and by MAX_EDITS: enough for a changed number, date or short word, and not for another sentence.
MAX_EDITS, EDIT_CHARS = 3, 20
#: Long lines meet by quarters whose size changes with every so many characters of length.
LENGTH_STEP = 16
#: Shorter lines stay: they are headings, list items and the like.
MIN_CHARS = 20
#: Lines that share a segment meet by the part of their line of reference, of so many, in which they leave it.
PLACES = 64

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(4)
def _powers(size: int, base: int) -> np.ndarray:
    """The first `size` powers of the base, from 1 on."""
    return np.cumprod(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))


@cache
def _spread_codes() -> np.ndarray:
    """A 64-bit number for every code point."""
    return mix(np.arange(1, 0x110001, dtype=np.uint64))


class Lines:
    """The lines of some texts as code points, with hashes of any part of a line."""

    def __init__(self, texts: list[str | None]):
        joined = "\n".join(t or "" for t in texts)
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ends = np.append(np.flatnonzero(codes == 10), len(codes))
        self.codes = codes
        self.start = np.append(0, ends[:-1] + 1)
        self.length = ends - self.start
        self.text = np.searchsorted(np.cumsum([len(t or "") + 1 for t in texts]), self.start, "right")
        size = 1 << len(codes).bit_length()  # few sizes, so that slices share their powers
        self._back = _powers(size, _BASE_INVERSE)
        self._spread = _spread_codes()[codes]
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self._spread * _powers(size, _BASE)[:len(codes)], out=self._sums[1:])

    def part(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Hashes of `length` characters from position `at`."""
        return mix((self._sums[at + length] - self._sums[at]) * self._back[at] + length.astype(np.uint64))

    def pair_bits(self, chosen: np.ndarray) -> np.ndarray:
        """For lines of two characters or more: whether an odd number of their character pairs falls on each of 64 bits."""
        if not len(chosen):
            return np.zeros(0, np.uint64)
        pairs = (self._spread[:-1] * np.uint64(_BASE) + self._spread[1:]) >> np.uint64(58)
        before = np.zeros(len(pairs) + 1, np.uint64)
        np.bitwise_xor.accumulate(np.uint64(1) << pairs, out=before[1:])
        return before[self.start[chosen]] ^ before[self.start[chosen] + self.length[chosen] - 1]


def allowed_edits(length: np.ndarray, max_edits: int | None) -> np.ndarray:
    """Edits that lines of these lengths may differ by from longer ones: max_edits, or by length if that is None."""
    return np.minimum(length // EDIT_CHARS, MAX_EDITS) if max_edits is None else np.full(len(length), max_edits)


def _segments(length: np.ndarray, i: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of segment i when lines of `length` are cut into `count`; the last ones are longer."""
    size, longer = length // count, length % count
    extra = i - (count - longer)
    return i * size + np.maximum(extra, 0), size + (extra >= 0)


def segment_keys(lines: Lines, chosen: np.ndarray, max_edits: int | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys under which lines meet: (role, places in `chosen`, keys).

    Role i from 0 on is a line's own segment i, under which it is indexed and looks up
    lines of its length; role -1 is a lookup only.
    """
    start, length = lines.start[chosen], lines.length[chosen]
    for shorter in range((MAX_EDITS if max_edits is None else max_edits) + 1):
        allowed = allowed_edits(length - shorter, max_edits)
        for edits in np.unique(allowed[allowed >= shorter]).tolist():
            count = edits + 1
            if max_edits is None and edits == MAX_EDITS:
                continue
            fits = np.flatnonzero((allowed == edits) & (length - shorter >= count))
            for i in range(count):
                at, size = _segments(length[fits] - shorter, i, count)
                label = mix(((length[fits] - shorter) * count + i).astype(np.uint64))
                for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                    inside = (at + shift >= 0) & (at + shift + size <= length[fits])
                    key = lines.part(start[fits][inside] + at[inside] + shift, size[inside]) ^ label[inside]
                    yield (i if shorter == shift == 0 else -1), fits[inside], mix(key)
    if max_edits is None:
        yield from _quarter_keys(lines, start, length)


def _quarter_keys(lines: Lines, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The same for lines that may differ by three edits, with few keys.

    Of three edits, one end of the line has at most one. So its outer quarter is
    unchanged, or its inner one is, and moved by a character at most. Quarters are
    measured from their end of the line, in a size that lines of about equal length
    share; a line just over a limit of size also takes the size below.
    """
    size = length // LENGTH_STEP
    for below in (False, True):
        step = (length - MAX_EDITS) // LENGTH_STEP if below else size
        fits = np.flatnonzero((length >= MAX_EDITS * EDIT_CHARS) & ((step < size) | (not below)))
        quarter = step[fits] * (LENGTH_STEP // 4)
        first, end = start[fits], start[fits] + length[fits]
        for i, (at, chars) in enumerate(((first, quarter), (first + quarter, quarter - 1), (first + quarter + 1, quarter - 1),
                                         (end - quarter, quarter), (end - 2 * quarter + 1, quarter - 1), (end - 2 * quarter, quarter - 1))):
            # The inner quarters lack a character, so that looking up one move finds moves both ways.
            place = i - (i in (2, 5))
            label = mix((step[fits] * 8 + place).astype(np.uint64) + np.uint64(1 << 32))
            yield (place + 6 * below if place == i else -1), fits, mix(lines.part(at, chars) ^ label)


def _keys(max_edits: int | None, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            lines = Lines(batch.column("text").to_pylist())
            line = lines.part(lines.start, lines.length)
            long = np.flatnonzero((lines.length >= min_chars) & (lines.length > allowed_edits(lines.length, max_edits)))
            _, first = np.unique(line[long] ^ mix(lines.text[long].astype(np.uint64)), return_index=True)
            chosen = long[first]
            bits = lines.pair_bits(chosen)
            for role, at, key in segment_keys(lines, chosen, max_edits):
                yield pa.RecordBatch.from_arrays(
                    [as_long(key), pa.array(np.full(len(at), role, np.int8)), as_long(line[chosen[at]]),
                     as_long(bits[at]),
                     batch.column("id").take(pa.array(lines.text[chosen[at]]))], ["key", "role", "line", "bits", "id"])

    return run


def _edit_rows(a: list[str], b: list[str], max_edits: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For i from 0 on: what a's first i characters can become, for all pairs a[k], b[k] at once.

    Bit k of row d says that a's first i characters become b's first i + k - max_edits
    with at most d edits, so each row is a band around the diagonal held in one integer.
    Ends when no pair can match any more.
    """
    longest, band = max(map(len, [*a, *b]), default=0), 2 * max_edits + 1

    def grid(texts: list[str], before: int, fill: int) -> np.ndarray:
        out = np.full((longest + 2 * band, len(texts)), fill, np.uint32)
        for k, x in enumerate(texts):
            out[before:before + len(x), k] = np.frombuffer(x.encode("utf-32-le"), np.uint32)
        return out

    left, right = grid(a, 0, 0xFFFFFFFE), grid(b, max_edits, 0xFFFFFFFF)
    rows = [np.full(len(a), ((1 << (d + 1)) - 1) << max_edits, np.uint64) for d in range(max_edits + 1)]
    one = np.uint64(1)
    for i in range(longest + 1):
        yield i, rows
        if not rows[-1].any():
            return
        equal = np.zeros(len(a), np.uint64)
        for k in range(band):
            equal |= (left[i] == right[i + k]).astype(np.uint64) << np.uint64(k)
        above = None
        for d, row in enumerate(rows):
            new = row & equal
            if d:
                new |= before | (before >> one) | above | (above << one)
            before, above, rows[d] = row, new, new


def within_edits(a: list[str], b: list[str], max_edits: int) -> np.ndarray:
    """Which pairs a[k], b[k] are within max_edits edits, all pairs advancing a character at a time."""
    sizes_a, sizes_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    final = (sizes_b - sizes_a + max_edits).clip(0, 2 * max_edits + 1).astype(np.uint64)
    result = np.zeros(len(a), bool)
    for i, rows in _edit_rows(a, b, max_edits):
        done = sizes_a == i
        result[done] = (rows[-1][done] >> final[done]) & np.uint64(1)
    return result & (np.abs(sizes_b - sizes_a) <= max_edits)


def leaving(texts: list[str], reference: list[str], max_edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each text leaves its line of reference: (first, last), as lengths of the reference's beginning.

    The shortest beginning that the text lacks, and the shortest that no beginning of the
    text is within max_edits edits of; one more than the reference has if there is none.
    Of two texts within max_edits edits, neither leaves the reference for the first time
    after the other's last: what one begins with, the other has with these edits.
    """
    none = np.array([len(x) + 1 for x in reference])
    first, last = none.copy(), none.copy()
    for i, rows in _edit_rows(reference, texts, max_edits):
        first[(rows[0] == 0) & (first > i)] = i
        last[(rows[-1] == 0) & (last > i)] = i
    return first, last


def _near(max_edits: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            a, b = batch.column("text").to_pylist(), batch.column("other").to_pylist()
            sizes, near = np.array([len(x) for x in a]), np.zeros(len(a), bool)
            allowed = allowed_edits(np.minimum(sizes, [len(x) for x in b]), max_edits)
            for edits in np.unique(allowed).tolist():
                order = np.flatnonzero(allowed == edits)
                order = order[np.argsort(sizes[order])]
                for part in np.array_split(order, len(order) // 256 + 1):
                    near[part] = within_edits([a[k] for k in part], [b[k] for k in part], edits)
            yield batch.select(["line"]).filter(pa.array(near))

    return run


def _leaving(max_edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts, reference = batch.column("text").to_pylist(), batch.column("other").to_pylist()
            places = np.zeros((4, len(texts)), np.int64)
            order = np.argsort([len(x) for x in reference])
            for part in np.array_split(order, len(order) // 256 + 1):
                a, b = [texts[k] for k in part], [reference[k] for k in part]
                places[:2, part] = leaving(a, b, max_edits)
                places[2:, part] = leaving([x[::-1] for x in a], [x[::-1] for x in b], max_edits)
            size = np.array([len(x) + 2 for x in reference])
            yield pa.RecordBatch.from_arrays(
                [batch.column("line"), batch.column("against"), *map(pa.array, places), *map(pa.array, places[:2] * PLACES // size)],
                ["line", "against", "first", "last", "back_first", "back_last", "place", "last_place"])

    return run


def _wanted_lines(wanted: bytes):
    """The texts of the lines whose hashes a filter lets through, each once per slice of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            lines = Lines(texts)
            line, first = np.unique(lines.part(lines.start, lines.length), return_index=True)
            hits = passes(wanted, line)
            joined = "\n".join(t or "" for t in texts)
            found = [joined[s:s + n] for s, n in zip(lines.start[first[hits]].tolist(), lines.length[first[hits]].tolist())]
            yield pa.RecordBatch.from_arrays([as_long(line[hits]), pa.array(found, pa.string())], ["line", "text"])

    return run


def repeated_lines(docs: DataFrame, max_edits: int | None = None, min_chars: int = MIN_CHARS) -> DataFrame:
    """Lines of `docs` (id, text) that occur, exactly or nearly, in earlier documents: (id, lines), as line hashes.

    Of near-equal lines that first occur in the same document, one stays.
    """
    docs = docs.where(F.col("id").isNotNull())
    kind = docs.schema["id"].dataType.simpleString()
    keys = docs.mapInArrow(_keys(max_edits, min_chars), f"key long, role byte, line long, bits long, id {kind}")
    same = Window.partitionBy("key", "role", "line", "bits").orderBy("id")
    before = Window.partitionBy("key").orderBy("id", "line", "role").rowsBetween(Window.unboundedPreceding, -1)
    me = F.struct("id", "line", "bits")
    # Most keys have a single row, which meets nothing: they go before the rows are put in order.
    shared = keys.repartition("key").withColumn("rows", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("rows > 1").drop("rows")
    ranked = shared.withColumn("copy", F.rank().over(same) > 1)
    first = F.when(~F.col("copy"), me)
    indexed = F.when(F.col("role") >= 0, first)
    # A line that only looks up may have no indexed line before it, but later ones must still find it.
    ranked = (ranked.withColumn("start", F.first(first, True).over(before))
              .withColumn("head", F.when(F.col("role") >= 0, F.col("start")).otherwise(F.first(indexed, True).over(before)))
              .withColumn("last", F.max(indexed).over(Window.partitionBy("key"))))
    met = checkpointed(ranked.where("copy and role = 0 or not copy and (head.line != line or head is null and start is not null and last > "
                                    "struct(id, line, bits))").drop("start", "last"))
    earlier = met.where("not copy")
    near = earlier.where("head is not null")
    wanted = stored(earlier.select("line").union(near.select("head.line")).distinct())
    texts = checkpointed(docs.select("text").mapInArrow(_wanted_lines(key_filter(wanted, "line")), "line long, text string")
                         .join(wanted, "line", "left_semi").dropDuplicates(["line"]))

    most = MAX_EDITS if max_edits is None else max_edits
    alike = lambda a, b: F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= 4 * most

    def with_texts(pairs: DataFrame) -> DataFrame:
        other = texts.select(F.col("line").alias("against"), F.col("text").alias("other"))
        return pairs.distinct().join(texts, "line").join(other, "against").select("line", "against", "text", "other")

    def similar(pairs: DataFrame) -> DataFrame:
        return with_texts(pairs).mapInArrow(_near(max_edits), "line long").distinct()

    found = checkpointed(similar(near.where(alike("bits", "head.bits")).select("line", F.col("head.line").alias("against"))))
    group = Window.partitionBy("key")
    # Groups with a line that is not near their first one, which serves all of them as the line of reference.
    groups = stored(earlier.join(found.withColumn("found", F.lit(True)), "line", "left")
                    .withColumn("open", F.expr("head is not null and found is null"))
                    .withColumn("against", F.min("head").over(group)["line"])
                    .withColumn("several", F.min("line").over(group) != F.max("line").over(group))
                    .withColumn("any_open", F.max("open").over(group))
                    .where("several and any_open").select("key", "role", "line", "bits", "id", "open", "against", F.col("head.line").alias("head")))
    left = with_texts(groups.select("line", "against")).mapInArrow(
        _leaving(most), "line long, against long, first long, last long, back_first long, back_last long, place long, last_place long")
    placed = groups.join(left, ["line", "against"]).withColumn("at", F.explode(F.sequence("place", "last_place")))
    rest = similar(placed.where("open").alias("x").join(
        placed.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.at") == F.col("y.at")) & alike("x.bits", "y.bits") & F.expr(
            "x.at = greatest(x.place, y.place) and x.first <= y.last and y.first <= x.last "
            "and x.back_first <= y.back_last and y.back_first <= x.back_last and (x.role >= 0 or y.role >= 0) "
            "and y.line != x.head and y.line != x.line and struct(y.id, y.line) < struct(x.id, x.line)"))
                   .select("x.line", F.col("y.line").alias("against")))
    gone = near.select("id", "line").distinct().join(found.union(rest), "line", "left_semi").select("id", "line")
    return met.where("copy").select("id", "line").union(gone).groupBy("id").agg(F.collect_set("line").alias("lines"))


def _without(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text").to_pylist()
            lines = Lines(texts)
            line = lines.part(lines.start, lines.length)
            bounds = np.searchsorted(lines.text, np.arange(len(texts) + 1))
            counts, removed, kept = [], [], []
            for k, (text, gone) in enumerate(zip(texts, batch.column("lines"))):
                own, size = line[bounds[k]:bounds[k + 1]], lines.length[bounds[k]:bounds[k + 1]]
                drop = np.ones(len(own), bool)
                drop[np.unique(own, return_index=True)[1]] = False
                if gone.is_valid:
                    drop |= np.isin(own, gone.values.to_numpy(zero_copy_only=False).view(np.uint64))
                drop &= size >= min_chars
                counts.append(len(own) if text is not None else 0)
                removed.append(int(drop.sum()))
                kept.append(text if not drop.any() else "\n".join(x for x, d in zip(text.split("\n"), drop.tolist()) if not d))
            names = [n for n in batch.schema.names if n not in ("text", "lines")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in names), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64()), pa.array(kept, pa.string())], [*names, "n_lines", "n_removed", "kept"])

    return run


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int | None = None,
                        min_chars: int = MIN_CHARS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each document without the lines that occur earlier, exactly or within max_edits edits (None: more for longer lines).

    Returns a row per input row: the id, the columns in `keep`, n_lines, n_removed and
    kept, the text that stays. Earlier means in a document with a smaller id, or before in the same one
    (there, exact repeats only). Lines under min_chars characters always stay.
    Null text stays null and has no lines.
    Rows that share an id count as one document; a row with a null id is cleared of its
    own repeats only.
    """
    rows = docs.select(F.col(id_col).alias("id"), *keep, F.col(text_col).alias("text"))
    schema = rows.drop("text").schema.add("n_lines", "long").add("n_removed", "long").add("kept", "string")
    return (rows.join(repeated_lines(rows.select("id", "text"), max_edits, min_chars), "id", "left")
            .mapInArrow(_without(min_chars), schema).withColumnRenamed("id", id_col))


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its lines, how many of them repeat an earlier line, and the text that stays."""
    return drop_repeated_lines(table(spark, data_dir, "documents"))
