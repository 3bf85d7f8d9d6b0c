"""Language identification using averaged embeddings of hashed subwords and a linear softmax.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017). Spark
selects and featurises a bounded sample, the driver fits the model with stochastic gradient descent
(SGD), and each task then applies the fixed-size model to its partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import SEED
from nextshelf.kernels.arrays import concat_ranges, start_offsets, to_lists
from nextshelf.llm.documents import with_struct_fields
from nextshelf.llm.kernels.blocks import (
    STRIDE,
    Words,
    read_uint64,
    to_flat_bytes,
    iter_blocks,
    segment_sums,
)
from nextshelf.llm.kernels.calibration import softmax, threshold_for_precision
from nextshelf.llm.workers import WorkerCache
from nextshelf.operators.numbering import top_k_per_group
from nextshelf.sources.scratch import ScratchTable, materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 16

# Subwords per training example, sampled evenly across the whole text.
EXAMPLE_SUBWORDS = 1024

# Each SGD step uses only a few subwords per example so the model also handles short texts.
STEP_EXAMPLES, STEP_SUBWORDS = 32, 32

# Every Nth example is held out for calibration.
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``max_examples`` caps the sample size and is split equally across
    languages. ``precision`` is the target precision for accepted predictions."""

    max_examples: int = 4_000
    dimensions: int = 16
    steps: int = 2_000
    learning_rate: float = 2.0
    precision: float = 0.99
    seed: int = SEED


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. Logits are scaled by ``sharpness * n / (n + half_length)`` for a text
    of n subwords, because a mean over few subwords is less reliable."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_length: float = 0.0
    min_score: float = 0.5

    def probabilities(
        self, mean_embeddings: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        scale = self.sharpness * lengths / np.maximum(lengths + self.half_length, 1)
        return softmax(
            np.einsum("td,dl->tl", mean_embeddings, self.output) * scale[:, None]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        subwords = Subwords(texts)
        lengths = subwords.sum_by_text(np.ones(len(self.embeddings), np.float32))
        sums = np.stack(
            [subwords.sum_by_text(values) for values in self.embeddings.T.copy()],
            axis=1,
        )
        probabilities = self.probabilities(
            sums / np.maximum(lengths, 1)[:, None], lengths
        )
        predictions = np.where(
            lengths > 0, np.take(self.languages, probabilities.argmax(1)), UNDETERMINED
        )
        scores = np.where(predictions == UNDETERMINED, 0.0, probabilities.max(axis=1))
        columns = [predictions, scores, scores < self.min_score]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


class Subwords:
    """Hashed byte n-grams for a block of texts, computed once per distinct lower-cased word."""

    def __init__(self, texts: pa.Array):
        words = Words.of(pc.utf8_lower(texts))
        vocabulary = words.as_strings().cast(pa.string()).dictionary_encode()
        data, offsets = to_flat_bytes(
            pc.binary_join_element_wise("<", vocabulary.dictionary, ">", "")
        )
        n_starts = np.diff(offsets) - 1
        starts = concat_ranges(offsets[:-1], n_starts)
        n_remaining = np.repeat(offsets[1:], n_starts) - starts
        ngrams = [
            read_uint64(data, starts, np.minimum(n_remaining, n)) for n in SUBWORD_BYTES
        ]
        hashed = (
            np.stack(ngrams, axis=1).ravel().byteswap() * STRIDE >> 64 - BUCKET_BITS
        )
        self._buckets = hashed.view(np.int64)
        self._per_word = n_starts * len(SUBWORD_BYTES)
        self._words = np.asarray(vocabulary.indices, np.int64)
        self._per_text = words.counts

    def sum_by_text(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = segment_sums(bucket_values.take(self._buckets), self._per_word)
        return segment_sums(
            word_sums.astype(np.float64).take(self._words), self._per_text
        )

    def draw(self, n: int) -> pa.ListArray:
        """Sample ``n`` buckets from evenly spaced words of each text, in a seeded random order."""
        rng = np.random.default_rng(SEED)
        word_offsets = rng.permutation(n) * self._per_text[:, None] // n
        word_ids = self._words[start_offsets(self._per_text)[:, None] + word_offsets]
        subword_offsets = (rng.random(n) * self._per_word[word_ids]).astype(np.int64)
        sampled = self._buckets[
            start_offsets(self._per_word)[word_ids] + subword_offsets
        ]
        return to_lists(sampled.ravel().astype(np.int32), np.full(len(sampled), n))


def train_language_model(
    labelled: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    Sampling deduplicates the texts and is independent of row order. If there are no usable rows,
    the model predicts ``und`` for every text.
    """
    examples = _sample_per_language(labelled, settings)
    languages, labels = np.unique(examples["lang"].to_pylist(), return_inverse=True)
    if not len(languages):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((2**BUCKET_BITS, 1)), np.zeros((1, 1))
        )
    buckets = pc.list_flatten(examples["buckets"]).to_numpy().reshape(len(labels), -1)
    held_out = examples["rank"].to_numpy() % CALIBRATION_STRIDE == 0
    weights = _run_gradient_descent(
        buckets[~held_out], labels[~held_out], len(languages), settings
    )
    model = LanguageModel(tuple(languages.tolist()), *weights)
    if not held_out.any():
        return model
    return _calibrate(model, buckets[held_out], labels[held_out], settings.precision)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and a ``rejected`` flag.

    Predictions depend only on the full text, so duplicate rows get the same result. Ties go to the
    language that sorts first. Text that is null or has no letters gets ``und`` with score 0 and is
    rejected. Existing columns with these names are overwritten. Empty input gives empty output.
    """
    cached_model = WorkerCache(docs.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(cached_model.value.predict, iter_blocks(batches))

    return with_struct_fields(
        docs, predict(F.when(F.col("text").rlike(LETTER), F.col("text")).otherwise(""))
    )


def _sample_per_language(labelled: DataFrame, settings: LanguageSettings) -> pa.Table:
    """Sample the lowest-hash texts per language, returning ``lang``, ``rank`` and ``buckets``.

    Selection uses hashes alone, so only the sampled texts are shuffled. Hashes are uniform, so only
    about twice a language's quota needs to be ranked, however common the language is.
    """

    @F.arrow_udf("array<int>")
    def sample_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            Subwords(block).draw(EXAMPLE_SUBWORDS) for block in iter_blocks(batches)
        )

    valid = labelled.filter(F.isnotnull("lang") & F.col("text").rlike(LETTER))
    hashed = valid.select(
        "lang", F.xxhash64(F.lit(settings.seed), "text").alias("draw"), "text"
    )
    hashes = materialize(hashed.select("lang", "draw").distinct())
    counts = ScratchTable(hashes.groupBy("lang").count())
    if (n_languages := counts.count) > settings.max_examples:
        raise ValueError(
            f"{n_languages} languages need more than {settings.max_examples} examples"
        )
    quota = settings.max_examples // max(n_languages, 1)
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    candidates = hashes.join(F.broadcast(counts.rows), "lang").filter(
        expected_rank <= 2 * quota + 32
    )
    sampled_hashes = top_k_per_group(candidates, ["lang"], ["draw"], quota)
    texts = hashed.join(F.broadcast(sampled_hashes), ["lang", "draw"]).distinct()
    examples = texts.select(
        "lang", "rank", sample_subwords("text").alias("buckets")
    ).toArrow()
    return examples.sort_by([("lang", "ascending"), ("rank", "ascending")])


def _run_gradient_descent(
    buckets: np.ndarray,
    labels: np.ndarray,
    n_languages: int,
    settings: LanguageSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and output weights with cross-entropy loss and linear learning rate decay."""
    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((2**BUCKET_BITS, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, n_languages)
    )
    for learning_rate in np.linspace(
        settings.learning_rate, 0, settings.steps, endpoint=False
    ):
        row_indices = rng.integers(len(labels), size=STEP_EXAMPLES)
        subword_indices = rng.integers(
            EXAMPLE_SUBWORDS, size=(STEP_EXAMPLES, STEP_SUBWORDS)
        )
        batch_buckets = buckets[row_indices[:, None], subword_indices]
        mean_embeddings = embeddings[batch_buckets].mean(axis=1)
        errors = (
            softmax(mean_embeddings @ output_weights)
            - np.eye(n_languages)[labels[row_indices]]
        )
        updates = (learning_rate / STEP_SUBWORDS * errors @ output_weights.T).astype(
            np.float32
        )
        np.subtract.at(embeddings, batch_buckets, updates[:, None])
        output_weights -= learning_rate / STEP_EXAMPLES * mean_embeddings.T @ errors
    return embeddings, output_weights


def _calibrate(
    model: LanguageModel, buckets: np.ndarray, labels: np.ndarray, precision: float
) -> LanguageModel:
    """Fit the logit scale and rejection threshold on held-out examples at several lengths."""
    sizes = 2 ** np.arange(3, EXAMPLE_SUBWORDS.bit_length())
    mean_embeddings = np.array(
        [model.embeddings[row[:size]].mean(axis=0) for size in sizes for row in buckets]
    )
    lengths, labels = np.repeat(sizes, len(labels)), np.tile(labels, len(sizes))

    def log_loss(candidate: LanguageModel) -> float:
        likelihoods = candidate.probabilities(mean_embeddings, lengths)[
            np.arange(len(labels)), labels
        ]
        return -np.log(np.maximum(likelihoods, 1e-12)).mean()

    grid = product(np.geomspace(0.25, 16, 13), (0, *sizes))
    model = min(
        (replace(model, sharpness=s, half_length=h) for s, h in grid), key=log_loss
    )
    probabilities = model.probabilities(mean_embeddings, lengths)
    scores = probabilities.max(axis=1)
    is_correct = probabilities.argmax(axis=1) == labels
    return replace(
        model, min_score=threshold_for_precision(scores, is_correct, precision)
    )
