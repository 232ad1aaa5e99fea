"""Language identification using prediction by partial matching (PPM).

Each language is modelled as a tree of the byte contexts in its training texts. A byte is encoded in the longest context
in which it was observed, after an escape from every longer one. Escapes use method C with full exclusion (Moffat,
"Implementing the PPM data compression scheme"). The statistics are frozen after training, so each text's code length in
bits is independent of other texts. The language with the shortest code length is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when

from tunehouse.llm.columns import pack_columns, text_bytes, unpack_columns
from tunehouse.llm.sampling import sample_within_budget
from tunehouse.llm.workers import map_batches, ship_library
from tunehouse.operators.frames import summarize

UNDETERMINED = "und"
MAX_ORDER = 6

# An n-gram is a byte and its context, packed into one big-endian integer. The context of a text's first bytes is padded
# with 0xFF, which never occurs in UTF-8.
_START_PADDING = b"\xff" * 7

# Texts are processed in chunks and blocks of roughly these sizes to bound memory usage per task.
_CHUNK_BYTES = 1 << 18
_BLOCK_BYTES = 1 << 21


@dataclass(frozen=True)
class _ContextLevel:
    """One level of a context tree: sorted `grams` and `contexts`, with their code lengths and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The frozen statistics of one language, from the empty context to the longest."""

    levels: Sequence[_ContextLevel]

    @classmethod
    def of(
        cls, max_order_ngrams: np.ndarray, occurrences: np.ndarray, order: int
    ) -> ContextTree:
        levels: list[_ContextLevel] = []
        for depth in range(order + 1):
            ngrams, ngram_ids = np.unique(
                _last_bytes(max_order_ngrams, depth + 1), return_inverse=True
            )
            counts = np.bincount(ngram_ids, occurrences)
            contexts, context_ids, num_successors = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts) + num_successors
            # An escape excludes this context's successors, so the shorter context's probabilities are renormalised.
            excluded_mass = np.bincount(context_ids, np.exp2(-cls(levels).bits(ngrams)))
            escape_weights = num_successors / totals / (1 - excluded_mass)
            levels.append(
                _ContextLevel(
                    ngrams,
                    -np.log2(counts / totals[context_ids]),
                    contexts,
                    -np.log2(escape_weights),
                )
            )
        return cls(levels)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length of each n-gram's last byte. The final fallback is uniform over all 256 bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], depth + 1)
            indices, found = _search_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices[found]]
            pending = pending[~found]
            indices, found = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices[found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """A context tree for each language, sorted by language name."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the code length in bits of each full text (rows) under each language (columns)."""
        lengths = np.zeros((len(texts), len(self.trees)))
        for text_indices, chunks in _iter_ngram_blocks(texts, self.order):
            codes, unique_ngrams = pd.factorize(np.concatenate(chunks), sort=True)
            offsets = np.cumsum([0, *map(len, chunks[:-1])])
            for lang_index, tree in enumerate(self.trees.values()):
                np.add.at(
                    lengths[:, lang_index],
                    text_indices,
                    np.add.reduceat(tree.bits(unique_ngrams)[codes], offsets),
                )
        return lengths

    def identify(
        self, texts: Sequence[bytes]
    ) -> Iterator[tuple[str, float, float | None]]:
        """Yield each text's predicted language, its likelihood normalised over all languages, and the code length."""
        languages = list(self.trees)
        for text, bits in zip(texts, self.code_lengths(texts), strict=True):
            if text and languages:
                best = bits.argmin()
                yield languages[best], 1 / np.exp2(bits[best] - bits).sum(), bits[best]
            else:
                yield UNDETERMINED, 0.0, None


def train_language_model(
    docs: DataFrame, order: int = 3, sample_bytes: int = 32 << 20
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns of `docs`, with contexts of up to `order` bytes.

    Complete, distinct texts are sampled up to `sample_bytes`, split equally across languages. Each tree level has at
    most one node per sampled byte, so this also bounds the model size. Rows with no language or no letters are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")
    ship_library(docs.sparkSession)
    examples = docs.select(col("lang").alias("label"), "text").where(_has_letter())
    sample = sample_within_budget(examples, sample_bytes, cost="octet_length(text)")
    counts = sample.select(
        "label", text_bytes(make_valid_utf8("text")).alias("text")
    ).mapInArrow(
        partial(_count_ngrams, order=order),
        "label string, gram bigint, occurrences bigint",
    )
    counts = summarize(
        counts, ["label", "gram"], occurrences="sum(occurrences)"
    ).toArrow()
    trees = {}
    for lang in sorted(counts["label"].unique().to_pylist()):
        lang_counts = counts.filter(pc.field("label") == lang)
        trees[lang] = ContextTree.of(
            lang_counts["gram"].to_numpy(), lang_counts["occurrences"].to_numpy(), order
        )
    return LanguageModel(trees, order)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the language predicted from each full `text` as `lang_pred`, its `score` (0 to 1) and code length in `bits`.

    Ties go to the first language by name. Text that is null or has no letters gets `und` with score 0 and null bits, as
    does all text if the model has no languages. All rows are preserved, including duplicates. Only `text` is read, and
    existing columns with the output names are replaced.
    """
    text = text_bytes(when(_has_letter(), col("text")))
    prediction = map_batches(
        model.identify, text, "struct<lang_pred: string, score: double, bits: double>"
    )
    return unpack_columns(
        pack_columns(docs, found=prediction).select("row", "found.*"),
        "lang_pred",
        "score",
        "bits",
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _last_bytes(ngrams: np.ndarray, num_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * num_bytes) - 1)


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search `sorted_values` for `targets`, returning the indices and a mask of exact matches."""
    indices = np.searchsorted(sorted_values, targets).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == targets


def _iter_ngram_blocks(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Yield the n-gram ending at each byte of `texts` in blocks of chunks, with each chunk's source text index."""
    text_indices, chunks, block_size = [], [], 0
    for text_index, text in enumerate(texts):
        windows = np.ndarray(
            len(text), ">i8", _START_PADDING + text + b"\0", strides=(1,)
        )
        for start in range(0, len(text), _CHUNK_BYTES):
            text_indices.append(text_index)
            chunks.append(_last_bytes(windows[start : start + _CHUNK_BYTES], order + 1))
            block_size += len(chunks[-1])
            if block_size >= _BLOCK_BYTES:
                yield text_indices, chunks
                text_indices, chunks, block_size = [], [], 0
    if chunks:
        yield text_indices, chunks


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
            for _, chunks in _iter_ngram_blocks(texts, order):
                ngrams, counts = np.unique(np.concatenate(chunks), return_counts=True)
                yield pa.record_batch(
                    {
                        "label": pa.repeat(label, len(ngrams)),
                        "gram": ngrams,
                        "occurrences": counts,
                    }
                )
