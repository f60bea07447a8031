"""A toxicity classifier regularized by counterfactual logit pairing (Garg et al., 2019).

Abuse often names the group it targets, so a plain classifier learns to flag the identity term itself. To counter this,
the identity terms in each labelled sentence are swapped and any change in the logit is penalized. For a linear model,
that change is the logit of the difference between the two feature vectors. The logistic losses of this difference and
its negation sum to a smooth absolute value, so the penalty is just two extra rows for Spark's logistic regression.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kitchenclock.llm.batches import (
    lengths_to_offsets,
    chunk_by_size,
    map_texts,
    sanitize_text,
    ship_package,
    to_list,
)
from kitchenclock.llm.identity_terms import generate_counterfactuals
from kitchenclock.llm.word_features import (
    PREFIX_LENGTHS,
    SUFFIX_LENGTHS,
    extract_word_features,
)
from kitchenclock.sources.storage import materialize, create_scratch_dir

# Critical value of the G-test at p = 0.001.
MIN_G_STATISTIC = 10.83

# The intercept is fitted as the weight of a constant feature, which cancels out in a counterfactual pair.
# A large value leaves the intercept effectively unregularized.
CONSTANT_FEATURE = 10.0

L1_RATIO = 0.8
ROWS_PER_TASK = 10_000

# Counting all features of a text takes several times more memory than looking up a fixed vocabulary.
FEATURE_CHUNK_BYTES = 1024**2


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model over selected features from ``extract_word_features``. Scores depend only on the text."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null or empty texts are scored by the intercept alone."""
        vocabulary = pa.array(self.weights.keys(), pa.string())
        weights = np.array(list(self.weights.values()))

        def compute_logits(texts: pa.Array) -> pa.Array:
            _, rows, columns, values = extract_word_features(texts, vocabulary)
            return pa.array(
                np.bincount(rows, weights[columns] * values, len(texts)), pa.float64()
            )

        return 1 / (
            1 + F.exp(-self.intercept - map_texts(compute_logits, text, "double"))
        )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> DataFrame:
    """Return text and toxic for a hash-based sample of at most ``max_labels`` labels (doc_id, toxic).

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Labels with a null in either column
    are ignored. A document with several labels is toxic if any of them is. Duplicate documents count once.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels)
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .distinct()
        .drop("doc_id")
    )


def train_toxicity_model(
    examples: DataFrame,
    *,
    pairing_weight: float = 1.0,
    n_swaps: int = 3,
    max_features: int = 4096,
    penalty: float = 0.3,
    max_iterations: int = 60,
) -> ToxicityModel:
    """Fit a model on the text and toxic columns, ignoring rows where toxic is null.

    ``pairing_weight`` is the combined weight of a sentence's counterfactuals relative to one labelled text; 0 gives a
    plain classifier. If either class is missing or no feature is discriminative, the model predicts the smoothed base
    rate for every text.
    """
    ship_package()
    examples = examples.select(
        sanitize_text("text").alias("text"), F.col("toxic").cast("boolean")
    ).dropna()
    examples = materialize(examples)
    n_toxic, n_clean = examples.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    feature_names = (
        _select_features(examples, n_toxic, n_clean, max_features)
        if n_toxic and n_clean
        else []
    )
    if not feature_names:
        return ToxicityModel({}, math.log((n_toxic + 1) / (n_clean + 1)))

    margin_vectors = _build_margin_vectors(
        examples, feature_names, pairing_weight, n_swaps if pairing_weight else 0
    )
    n_rows, total_weight = margin_vectors.agg(F.count("*"), F.sum("weight")).first()
    estimator = LogisticRegression(
        weightCol="weight",
        fitIntercept=False,
        standardization=False,
        regParam=penalty / total_weight,
        elasticNetParam=L1_RATIO,
        maxIter=max_iterations,
    )
    model = estimator.fit(
        margin_vectors.repartition(math.ceil(n_rows / ROWS_PER_TASK)).withColumn(
            "label", F.lit(1.0)
        )
    )
    *weights, bias_weight = model.coefficients.toArray().tolist()
    return ToxicityModel(
        {name: w for name, w in zip(feature_names, weights, strict=True) if w},
        bias_weight * CONSTANT_FEATURE,
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> list[str]:
    """Select the features most strongly associated with the label, using a G-test over all examples.

    A feature is dropped if one of its prefixes or suffixes has a stronger association in the same direction. The stem
    then gets the full weight, so inflections unseen in training score as high as the others.
    """
    counts = examples.mapInArrow(_count_features, "name string, toxic long, clean long")
    counts = counts.groupBy("name").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / (toxic + clean))).otherwise(0)
            for n in (toxic, clean)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    scored = counts.withColumn(
        "evidence",
        2 * (split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))),
    )
    top_features = (
        scored.where(F.col("evidence") >= MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "name")
        .limit(max_features)
    )
    top_features = top_features.select(
        "name", toxic * n_clean > clean * n_toxic, "evidence"
    )
    g_stats = {
        (name, indicates_toxic): g_stat
        for name, indicates_toxic, g_stat in top_features.collect()
    }

    def get_affixes(name: str) -> list[str]:
        return [name[: n + 1] for n in PREFIX_LENGTHS] + [
            name[-n - 1 :] for n in SUFFIX_LENGTHS
        ]

    return [
        name
        for (name, indicates_toxic), g_stat in g_stats.items()
        if all(
            g_stats.get((affix, indicates_toxic), 0) <= g_stat
            for affix in get_affixes(name)
        )
    ]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for texts, is_toxic in _iter_labelled_chunks(batches):
        names, rows, columns, _ = extract_word_features(texts)
        clean_counts, toxic_counts = (
            np.bincount(2 * columns + is_toxic[rows], minlength=2 * len(names))
            .reshape(-1, 2)
            .T
        )
        yield pa.record_batch(
            {"name": names, "toxic": toxic_counts, "clean": clean_counts}
        )


def _build_margin_vectors(
    examples: DataFrame, feature_names: list[str], pairing_weight: float, n_swaps: int
) -> DataFrame:
    """Build and materialize (weight, features) rows that are all trained as positive examples.

    The rows are the vectors of toxic texts, the negated vectors of clean texts, and the difference vectors of each
    counterfactual pair in both directions.
    """
    vocabulary = pa.array(feature_names)

    def vectorize_examples(texts: pa.Array, is_toxic: np.ndarray) -> pa.RecordBatch:
        _, rows, columns, values = extract_word_features(texts, vocabulary)
        rows = np.append(rows, np.arange(len(texts)))
        columns = np.append(columns, [len(feature_names)] * len(texts))
        values = np.append(values, [CONSTANT_FEATURE] * len(texts)) * np.where(
            is_toxic[rows], 1, -1
        )
        return _to_sparse_vectors(rows, columns, values, len(feature_names) + 1, 1.0)

    def vectorize_pairs(pairs: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
        _, rows, columns, values = extract_word_features(
            pa.array(pairs).flatten(), vocabulary
        )
        for signs in ([1, -1], [-1, 1]):
            signed_values = values * np.array(signs)[rows % 2]
            yield _to_sparse_vectors(
                rows // 2,
                columns,
                signed_values,
                len(feature_names) + 1,
                pairing_weight / n_swaps,
            )

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, is_toxic in _iter_labelled_chunks(batches):
            yield vectorize_examples(texts, is_toxic)
            if pairs := [
                pair
                for text in to_list(texts)
                for pair in generate_counterfactuals(text, n_swaps)
            ]:
                yield from vectorize_pairs(pairs)

    # Parquet stores VectorUDT as a plain struct, so the structs can be read back as vectors without per-row conversion.
    path = f"{create_scratch_dir(examples.sparkSession, 'margins')}/rows"
    examples.mapInArrow(
        vectorize, f"weight double, features {VectorUDT.sqlType().simpleString()}"
    ).write.parquet(path)
    schema = StructType().add("weight", "double").add("features", VectorUDT())
    return examples.sparkSession.read.schema(schema).parquet(path)


def _to_sparse_vectors(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, size: int, weight: float
) -> pa.RecordBatch:
    """Convert COO entries to Spark's sparse vector layout, summing duplicate entries and dropping all-zero rows."""
    packed_coords, inverse = np.unique(rows << 32 | columns, return_inverse=True)
    sums = np.bincount(inverse, values, len(packed_coords)).astype(np.float64)
    packed_coords = packed_coords[sums != 0]
    sums = sums[sums != 0]
    offsets = pa.array(
        lengths_to_offsets(np.unique(packed_coords >> 32, return_counts=True)[1]),
        pa.int32(),
    )
    n_rows = len(offsets) - 1
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, size, np.int32),
        "indices": pa.ListArray.from_arrays(offsets, packed_coords.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, sums),
    }
    vectors = pa.record_batch(fields).to_struct_array()
    return pa.record_batch(
        {"weight": np.full(n_rows, float(weight)), "features": vectors}
    )


def _iter_labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in chunk_by_size(
            pc.binary_length(batch["text"]), FEATURE_CHUNK_BYTES
        ):
            yield batch["text"][chunk], batch["toxic"][chunk].to_numpy(
                zero_copy_only=False
            )
