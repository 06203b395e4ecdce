"""Language identification with string kernels.

Two texts are compared by the n-grams of bytes that occur in both (a blended
spectrum of several lengths, presence only). A few landmark texts span the
space of the kernel (Nystrom approximation), and one ridge regression for each
language separates it from the rest. Texts are scored in batches by products
of matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from textmill.llm.batches import quoted, with_batch_columns

# Lengths of the n-grams, in bytes, and the number of buckets they are hashed to.
GRAMS = (1, 2, 3, 4)
BUCKET_BITS = 14

# Labelled texts that the model is fitted to, at most about this many, and landmarks among them.
TRAINING_ROWS = 4_000
LANDMARKS = 160

UNDETERMINED = "und"

# Everything in ASCII but letters counts as a space.
LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def presence(texts: pa.Array) -> np.ndarray:
    """For each text, which n-gram buckets occur in it (one row of 0 and 1 a text)."""
    lower = pc.utf8_lower(texts.fill_null(""))
    found = np.zeros((len(lower), 1 << BUCKET_BITS), np.uint8)
    for row, text in zip(found, lower):
        codes = LETTERS[np.frombuffer(text.as_buffer(), np.uint8)]
        gram = np.zeros(len(codes), np.uint32)
        for size in range(1, max(GRAMS) + 1):
            if len(codes) < size:
                break
            gram = gram[:len(codes) - size + 1] * np.uint32(257) + codes[size - 1:]
            if size in GRAMS:
                row[(gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)] = 1
    return found


def kernel(rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The normalised number of buckets that each row shares with each landmark."""
    rows = rows.astype(np.float32)
    size = np.sqrt(rows.sum(1, keepdims=True) * landmarks.sum(1))
    return (rows @ landmarks.T.astype(np.float32)) / np.maximum(size, 1)


@dataclass(frozen=True)
class LanguageModel:
    """Landmark rows, and for each language the weight of every landmark and an offset."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """One column a language: near 1 for its texts and near -1 for others."""
        near = kernel(rows, self.landmarks)
        return near @ self.weights[:-1] + self.weights[-1]


def fit_rows(rows: np.ndarray, labels: list[str], penalty: float = 0.01) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression; every language gets landmarks in turn."""
    languages = sorted(set(labels))
    of = np.array([languages.index(x) for x in labels])
    turn = np.empty(len(of), int)
    for number in range(len(languages)):
        turn[of == number] = np.arange((of == number).sum())
    landmarks = rows[np.lexsort((of, turn))[:LANDMARKS]].astype(np.float32)
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(np.float64))
    on = values > 1e-6 * values.max()
    root = vectors[:, on] / np.sqrt(values[on])
    mapped = np.concatenate([kernel(rows[i:i + 256], landmarks) for i in range(0, len(rows), 256)]) @ root
    mapped = np.column_stack([mapped, np.ones(len(mapped))])
    targets = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
    # Each language weighs the same, however many texts it has.
    weight = (1 / np.bincount(of))[of][:, None]
    ridge = penalty * np.eye(mapped.shape[1]) * len(languages) / len(mapped)
    solved = np.linalg.solve(mapped.T @ (mapped * weight) + ridge, mapped.T @ (targets * weight))
    return LanguageModel(languages, landmarks, np.vstack([root @ solved[:-1], solved[-1:]]).astype(np.float32))


def fit(df: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
        training_rows: int = TRAINING_ROWS, seed: int = 11) -> LanguageModel | None:
    """Fit to about ``training_rows`` texts, shared evenly among the languages.

    Rows are chosen by a hash of their id. Null labels and texts are ignored;
    without any labelled text there is no model.
    """
    labelled = df.where(F.col(quoted(lang)).isNotNull() & F.col(quoted(text)).isNotNull()).select(
        F.col(quoted(lang)).alias("lang"), F.col(quoted(text)).alias("text"),
        F.pmod(F.xxhash64(F.col(quoted(doc_id)), F.lit(seed)), F.lit(1 << 20)).alias("draw"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = training_rows / len(counts)
    limit = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, (1 << 20) * share / n)])
    chosen = labelled.where(F.col("draw") < limit[F.col("lang")]).select("lang", "text")

    def make_worker():
        return lambda texts: [pa.array([np.packbits(presence(texts[i:i + 1])).tobytes()
                                        for i in range(len(texts))], pa.binary())]

    # Bounded by training_rows, at 2 KB each.
    sample = with_batch_columns(chosen, "text", StructType([StructField("bits", BinaryType())]),
                                make_worker, drop=["text"]).collect()
    sample.sort(key=lambda r: (r.lang, bytes(r.bits)))
    order = np.random.default_rng(seed).permutation(len(sample))
    if not len(order):
        return None
    bits = np.frombuffer(b"".join(bytes(sample[i].bits) for i in order), np.uint8)
    return fit_rows(np.unpackbits(bits.reshape(len(sample), -1), axis=1), [sample[i].lang for i in order])


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text",
             drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the language of each whole text as ``lang_pred`` and a ``score`` from 0 to 1.

    A null text, one without a letter, or any text if there is no model gets
    ``und`` and 0. Equal scores go to the first language by name. Columns of
    these names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)

    def make_worker():
        model = sent.value

        def worker(texts: pa.Array) -> list[pa.Array]:
            lettered = np.asarray(pc.match_substring_regex(texts.fill_null(""), r"\pL"))
            names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if model is not None:
                for start in range(0, len(texts), 256):
                    found = model.scores(presence(texts[start:start + 256]))
                    names[start:start + 256] = np.array(model.languages, object)[found.argmax(1)]
                    scores[start:start + 256] = np.clip((found.max(1) + 1) / 2, 0, 1)
            names[~lettered], scores[~lettered] = UNDETERMINED, 0
            return [pa.array(names, pa.string()), pa.array(scores)]

        return worker

    fields = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return with_batch_columns(df, text, fields, make_worker, list(drop))
