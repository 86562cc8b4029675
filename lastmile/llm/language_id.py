"""Language identification from averaged subword embeddings.

A text is lower-cased, everything but letters becomes a blank, and every run of
two to four bytes inside a word (its edges included) is hashed to one of `BUCKETS`
embeddings. The text's vector is their average, a linear softmax layer turns it
into language probabilities, and both layers are trained by stochastic gradient
descent. Because averaging and the softmax layer are linear, a trained model folds
into one score per bucket and language, so scoring a text is a table look-up and a sum.

Confidence is calibrated on texts kept out of training: a temperature makes the
scores honest, and texts below the least confidence at which accepted predictions
reach the wanted precision are marked as not accepted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.samples import labelled_texts
from lastmile.llm.words import text_blocks

BUCKETS = 4096
SUBWORD_BYTES = (2, 3, 4)
UNDETERMINED = "und"

_BLANK = 32
# ASCII letters and every byte of a longer character stay; all other bytes separate words.
_LETTERS = np.full(256, _BLANK, dtype=np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _subwords(block):
    """For each subword length: the bucket of every subword, and where each text's subwords begin."""
    data = _LETTERS[block.data]
    blank = data == _BLANK
    wide = data.astype(np.uint32)
    size = len(data)
    for length in SUBWORD_BYTES:
        count = size - length + 1
        if count <= 0:
            continue
        code = wide[:count].copy()
        for k in range(1, length):
            code |= wide[k : k + count] << np.uint32(8 * k)
        code *= np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x85EBCA77)
        inside = np.ones(count, dtype=bool)
        for k in range(1, length - 1):
            inside &= ~blank[k : k + count]
        inside &= ~(blank[:count] & blank[length - 1 :])
        # Every text ends in a blank, so a subword that runs into the next text has one inside or is cut here.
        for k in range(1, length):
            edges = block.row_starts[1:-1] - k
            inside[edges[(edges >= 0) & (edges < count)]] = False
        at = np.flatnonzero(inside)
        buckets = (code[at] >> np.uint32(20)).astype(np.int64)
        yield buckets, np.searchsorted(at, block.row_starts)


def _prepared(texts: pa.Array) -> pa.Array:
    lowered = pc.utf8_lower(texts.fill_null("") if texts.null_count else texts)
    blank = pa.scalar(" ", type=lowered.type)
    return pc.binary_join_element_wise(blank, lowered, blank, pa.scalar("", type=lowered.type))


def subword_profile(texts: pa.Array) -> np.ndarray:
    """The share of each bucket among a text's subwords: one row per text, zeros for a text without letters."""
    profiles = []
    for block in text_blocks(_prepared(texts)):
        profile = np.zeros((block.n_rows, BUCKETS), dtype=np.float32)
        for buckets, bounds in _subwords(block):
            rows = np.repeat(np.arange(block.n_rows), np.diff(bounds))
            profile += np.bincount(rows * BUCKETS + buckets, minlength=profile.size).reshape(profile.shape)
        profiles.append(profile / np.maximum(profile.sum(axis=1, keepdims=True), 1))
    return np.concatenate(profiles) if profiles else np.zeros((0, BUCKETS), dtype=np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # one row per bucket, one column per language
    bias: np.ndarray
    temperature: float
    least_confidence: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of every language, one row per text."""
        parts = []
        for block in text_blocks(_prepared(texts)):
            total, count = np.zeros((block.n_rows, len(self.languages))), np.zeros(block.n_rows)
            for buckets, bounds in _subwords(block):
                count += np.diff(bounds)
                for k in range(len(self.languages)):
                    sums = np.concatenate([[0.0], np.cumsum(self.scores[:, k][buckets], dtype=np.float64)])
                    total[:, k] += sums[bounds[1:]] - sums[bounds[:-1]]
            parts.append(_softmax((total / np.maximum(count, 1)[:, None] + self.bias) / self.temperature))
        return np.concatenate(parts) if parts else np.zeros((0, len(self.languages)))

    def predict(self, text: Column) -> Column:
        """struct(language, score, accepted) of a whole text.

        A null text, or one without a letter, is `und` with score 0 and not accepted.
        """

        @F.arrow_udf("struct<language:string,score:double,accepted:boolean>")
        def predicted(texts: pa.Array) -> pa.Array:
            chances = self.probabilities(texts)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)
            best = chances.argmax(axis=1)
            score = np.where(has_letter, chances[np.arange(len(best)), best], 0.0)
            names = np.array([*self.languages, UNDETERMINED], dtype=object)[np.where(has_letter, best, len(self.languages))]
            accepted = has_letter & (score >= self.least_confidence)
            return pa.StructArray.from_arrays(
                [pa.array(names, type=pa.string()), pa.array(score), pa.array(accepted)],
                names=["language", "score", "accepted"],
            )

        return predicted.asNondeterministic()(text)


def _descend(profiles: np.ndarray, targets: np.ndarray, n_languages: int, dimensions: int, epochs: int, seed: int):
    """Stochastic gradient descent on the cross-entropy of both layers, with momentum-free decaying steps."""
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, n_languages), np.float32), np.zeros(n_languages, np.float32)
    weights += random.normal(0, 0.1, weights.shape)
    batch, steps = 32, 0
    total_steps = epochs * -(-len(profiles) // batch)
    for _ in range(epochs):
        order = random.permutation(len(profiles))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            rate = 1 - steps / total_steps
            steps += 1
            x = profiles[rows]
            hidden = x @ embeddings
            error = _softmax(hidden @ weights + bias)
            error[np.arange(len(rows)), targets[rows]] -= 1
            error /= len(rows)
            back = error @ weights.T
            weights -= 5 * rate * (hidden.T @ error)
            bias -= 0.5 * rate * error.sum(axis=0)
            embeddings -= 200 * rate * (x.T @ back)
    return embeddings @ weights, bias


def train_language_model(
    documents: DataFrame,
    max_rows: int = 3000,
    dimensions: int = 16,
    epochs: int = 30,
    wanted_precision: float = 0.99,
    seed: int = 11,
) -> LanguageModel:
    """Fit a model on documents with doc_id, text and lang; null texts and languages are left out.

    At most max_rows documents are used, spread evenly over the languages. Their
    bucket profiles are computed on the executors, so what reaches the driver is
    bounded by max_rows * BUCKETS numbers however long the texts are. One text in five
    is kept from training to calibrate confidence. With no labelled text at all the model
    knows no language and predicts `und`.
    """
    from pyspark.sql import Window

    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    languages = [row.lang for row in documents.where("lang IS NOT NULL AND text IS NOT NULL").select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 1.0, 1.0)
    labels = (
        documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", "lang")
        .withColumn("turn", turn)
        .where(F.col("turn") <= max(1, max_rows // len(languages)))
        .select("doc_id", F.col("lang").alias("label"))
    )

    @F.arrow_udf("binary")
    def profiled(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in subword_profile(texts).astype(np.float16)], type=pa.binary())

    rows = labelled_texts(documents, labels, max_rows).select("doc_id", "label", profiled("text").alias("profile")).toPandas()
    rows = rows.sort_values(["doc_id", "label"], ignore_index=True)
    profiles = np.stack([np.frombuffer(x, np.float16) for x in rows["profile"]]).astype(np.float32)
    targets = np.searchsorted(languages, rows["label"])
    kept_out = np.arange(len(rows)) % 5 == 0 if len(rows) >= 50 else np.zeros(len(rows), dtype=bool)
    scores, bias = _descend(profiles[~kept_out], targets[~kept_out], len(languages), dimensions, epochs, seed)
    model = LanguageModel(languages, scores.astype(np.float32), bias.astype(np.float64), 1.0, 0.0)
    if kept_out.any():
        model.temperature, model.least_confidence = _calibrate(
            profiles[kept_out] @ scores + bias, targets[kept_out], wanted_precision
        )
    return model


def _calibrate(logits: np.ndarray, targets: np.ndarray, wanted_precision: float) -> tuple[float, float]:
    """The temperature with the least log loss, and the least confidence that reaches the wanted precision."""

    def loss(temperature: float) -> float:
        chances = _softmax(logits / temperature)[np.arange(len(targets)), targets]
        return float(-np.log(np.maximum(chances, 1e-12)).mean())

    temperature = min(np.geomspace(0.2, 5, 60), key=loss)
    chances = _softmax(logits / temperature)
    confidence, right = chances.max(axis=1), chances.argmax(axis=1) == targets
    order = np.argsort(-confidence, kind="stable")
    precision = np.cumsum(right[order]) / np.arange(1, len(order) + 1)
    enough = np.flatnonzero(precision >= wanted_precision)
    return float(temperature), float(confidence[order[enough[-1]]]) if len(enough) else 1.0
