"""Language of a text by a byte convolutional network.

The network reads windows of a fixed number of bytes. Filters of several widths slide
over each window, the strongest response of every filter is kept (max pooling), and a
softmax layer turns these into a probability for each language. A text's languages are
scored by the mean over all of its windows. Training is plain numpy on a bounded sample
of labelled texts; prediction is batched matrix work inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claustro.llm.corpus import table
from claustro.llm.hashing import byte_view, text_slices

#: Bytes in a window; filter widths, and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16
#: Texts of each language that the network is trained on, at most about so many.
TEXTS_PER_LANGUAGE = 400
#: The prediction for texts without a letter.
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """languages; for each width a table (place in filter, byte, filter) and biases; the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each window, and where it is."""
        found, places, span = [], [], windows.shape[1] - max(WIDTHS) + 1
        for f in self.filters:
            total = sum(f[k][windows[:, k:k + span]] for k in range(len(f)))
            at = total.argmax(1)
            places.append(at)
            found.append(np.take_along_axis(total, at[:, None], 1)[:, 0])
        return np.maximum(np.concatenate(found, 1) + self.biases, 0), np.concatenate(places, 1)

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        raw = pooled @ self.weights + self.offsets
        raw = np.exp(raw - raw.max(1, keepdims=True))
        return raw / raw.sum(1, keepdims=True)

    def predictor(self):
        """The scores of windows, from tables of what byte pairs add to all filters, which save most lookups."""
        reach = max(WIDTHS) + max(WIDTHS) % 2
        wide = np.concatenate([np.pad(f, ((0, reach - len(f)), (0, 0), (0, 0))) for f in self.filters], 2)
        high, low = np.divmod(np.arange(1 << 16), 256)
        tables = [wide[k][high] + wide[k + 1][low] for k in range(0, reach, 2)]

        def predict(windows: np.ndarray) -> np.ndarray:
            pairs = np.pad(windows[:, :-1].astype(np.int64) * 256 + windows[:, 1:], ((0, 0), (0, max(WIDTHS) % 2)))
            span = windows.shape[1] - max(WIDTHS) + 1
            total = tables[0][pairs[:, :span]]
            for k, pair in enumerate(tables[1:], 1):
                total += pair[pairs[:, 2 * k:2 * k + span]]
            while total.shape[1] > 1:  # halving is much faster than max(1) on rows this short
                half = (total.shape[1] + 1) // 2
                total = np.maximum(total[:, :half], total[:, -half:])
            return self.scores(np.maximum(total[:, 0] + self.biases, 0))

        return predict


def windows_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up with zeros; each window's text and its bytes in use."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    before = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    out[np.arange(len(data)) + np.repeat(before * WINDOW - offsets[:-1], sizes)] = data
    text = np.repeat(np.arange(len(sizes)), counts)
    used = np.minimum(sizes[text] - (np.arange(len(text)) - before[text]) * WINDOW, WINDOW)
    return out.reshape(-1, WINDOW), text, used


def train(texts: list[str], labels: list[str], epochs: int = 8, seed: int = 1) -> ByteNetwork:
    """Fit the network by Adam on up to four windows from across each text."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    data, offsets = byte_view(pa.array(texts, pa.string()))
    windows, text, used = windows_of(data, offsets)
    chosen = rng.permutation(np.flatnonzero(used >= min(WINDOW, 32)))
    text_order = chosen[np.argsort(text[chosen], kind="stable")]
    nth = np.arange(len(text_order)) - np.searchsorted(text[text_order], text[text_order])
    chosen = text_order[nth < 4]
    x, y = windows[chosen], np.searchsorted(languages, np.array(labels)[text[chosen]])
    total = FILTERS * len(WIDTHS)
    net = ByteNetwork(languages, [rng.normal(0, 0.3 / w, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                      np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                      np.zeros(len(languages), np.float32))
    parts = [*net.filters, net.biases, net.weights, net.offsets]
    state, step = [(np.zeros_like(p), np.zeros_like(p)) for p in parts], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(order), 64):
            batch, step = order[at:at + 64], step + 1
            pooled, places = net.pooled(x[batch])
            error = net.scores(pooled)
            error[np.arange(len(batch)), y[batch]] -= 1
            error /= len(batch)
            back = (error @ net.weights.T) * (pooled > 0)
            slopes = [np.zeros_like(f) for f in net.filters]
            for i, f in enumerate(slopes):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(len(f)):
                    seen = np.take_along_axis(x[batch], places[:, own] + k, 1)
                    np.add.at(f[k], (seen, np.arange(FILTERS)), back[:, own])
            for p, g, (mean, square) in zip(parts, [*slopes, back.sum(0), pooled.T @ error, error.sum(0)], state):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= 0.01 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return net


def labelled_sample(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> list[tuple[str, str]]:
    """About per_language texts (text, lang) of each language, picked by a hash of the text."""
    docs = docs.where("text is not null and lang is not null")
    counts = {r[0]: r[1] for r in docs.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]), F.col("lang"))
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    # A text is cut to 16 stretches' length around its middle; training looks at a few windows of it.
    start = F.greatest(F.lit(1), (F.length("text") / 2 - 2048).cast("int"))
    return [(r[0], r[1]) for r in picked.select(F.col("text").substr(start, F.lit(4096)), "lang")
            .limit(2 * per_language * len(counts)).collect()]


def _predict(net: ByteNetwork | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = net.predictor() if net else None
        for batch in text_slices(batches, "__text", 1 << 18):
            count = batch.num_rows
            label, score = np.full(count, UNDETERMINED, object), np.zeros(count)
            letters = batch.column("__letters").to_numpy(zero_copy_only=False).astype(bool)
            if net and letters.any():
                windows, text, used = windows_of(*byte_view(batch.column("__text")))
                found = np.zeros((count, len(net.languages)))
                for at in range(0, len(windows), 32):
                    part = slice(at, at + 32)
                    np.add.at(found, text[part], predict(windows[part]) * used[part, None])
                found /= np.maximum(found.sum(1, keepdims=True), 1e-9)
                label[letters] = np.array(net.languages, object)[found.argmax(1)][letters]
                score[letters] = found.max(1)[letters].clip(0, 1)
            names = [n for n in batch.schema.names if n not in ("__text", "__letters")]
            yield pa.RecordBatch.from_arrays(
                [batch.column(batch.schema.get_field_index(n)) for n in names] + [pa.array(label, pa.string()), pa.array(score)],
                [*names, "lang_pred", "score"])

    return run


def predict_language(docs: DataFrame, net: ByteNetwork | None, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of docs with lang_pred, the likeliest language, and score, its probability over the whole text.

    A null text or one without a letter gets 'und' and 0, as does every text without a network.
    """
    rows = docs.select(*keep, F.col(text_col).alias("__text"),
                       F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)).alias("__letters"))
    schema = rows.drop("__text", "__letters").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(net), schema)


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training, to measure accuracy on: a fifth of all."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def trained_on(docs: DataFrame) -> ByteNetwork | None:
    """A network fitted to the labelled documents that are not held out; None if there are none."""
    sample = labelled_sample(docs.where(~held_out()))
    return train([t for t, _ in sample], [x for _, x in sample]) if sample else None


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted by a network trained on the documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    return predict_language(docs.withColumn("held_out", held_out()), trained_on(docs), keep=("doc_id", "held_out"))
