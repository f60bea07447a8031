"""Text features for linear models: whole words, plus prefixes and suffixes for robustness to inflection."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kitchenclock.llm.batches import Parts, lengths_to_offsets, split_words

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (4, 5)


class SparseFeatures(NamedTuple):
    """Sparse text-by-feature matrix in COO format, sorted by row and column. Values are 1 + log(count)."""

    names: pa.Array
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def extract_word_features(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> SparseFeatures:
    """Extract word ("<word>"), prefix ("<wor") and suffix ("ords>") features from lowercased alphanumeric tokens.

    If a vocabulary is given, its entries define the columns. String operations run once per distinct word in the chunk.
    """
    words = split_words(texts)
    names, word_indices = _feature_names(words.distinct)
    if vocabulary is None:
        encoded = names.dictionary_encode()
        vocabulary = encoded.dictionary
        columns = encoded.indices
    else:
        columns = pc.index_in(names, vocabulary)
    word_indices = word_indices.filter(columns.is_valid()).to_numpy()
    n_features = np.bincount(word_indices, minlength=len(words.distinct))
    columns_by_word = pa.LargeListArray.from_arrays(
        lengths_to_offsets(n_features),
        columns.drop_null().take(np.argsort(word_indices)),
    )

    packed_coords = (
        np.repeat(words.owners, n_features[words.codes]) << 32
        | columns_by_word.take(words.codes).flatten().to_numpy()
    )
    packed_coords, counts = np.unique(packed_coords, return_counts=True)
    return SparseFeatures(
        vocabulary, packed_coords >> 32, packed_coords & 0xFFFFFFFF, 1 + np.log(counts)
    )


def _feature_names(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the feature names of all words and the index of each feature's source word."""
    tokens = Parts.of(pc.split_pattern_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+"))
    delimited = pc.binary_join_element_wise(
        "<", tokens.distinct.take(tokens.codes).cast(pa.string()), ">", ""
    )
    parent_indices = pa.array(tokens.owners)
    token_lengths = pc.subtract(pc.utf8_length(delimited), 2)
    names = [delimited]
    word_indices = [parent_indices]
    for length, start, stop in [(n, 0, n + 1) for n in PREFIX_LENGTHS] + [
        (n, -n - 1, None) for n in SUFFIX_LENGTHS
    ]:
        is_long_enough = pc.greater_equal(token_lengths, length)
        names.append(
            pc.utf8_slice_codeunits(delimited.filter(is_long_enough), start, stop)
        )
        word_indices.append(parent_indices.filter(is_long_enough))
    return pa.concat_arrays(names), pa.concat_arrays(word_indices)
