"""Filter the web pages in a corpus by URL.

Explicit allow and block rules take precedence. When no rule matches, a logistic regression on hashed character n-grams
of the host and path classifies the URL, which generalizes to unlisted hosts. Inference requires no shuffle.
"""

from __future__ import annotations

import csv
import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tunehouse.llm.columns import pack_columns, text_or_empty, unpack_columns
from tunehouse.llm.hashing import to_bucket_indices, code_points, ngram_hashes
from tunehouse.llm.sampling import sample_within_budget
from tunehouse.llm.workers import map_values

ALLOW, BLOCK = "allow", "block"

_NGRAM_SIZES = (3, 4, 5)
_BUCKET_BITS = 18

# Host and path features use separate halves of the weight vector.
_NUM_WEIGHTS = 2 << _BUCKET_BITS


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a lowercase `host` and its subdomains, limited to paths with the prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket and a bias."""

    weights: np.ndarray
    bias: float

    def block_chance(self, url_parts: dict[str, str]) -> float:
        features, values = _extract_features(url_parts["host"], url_parts["path"])
        return _sigmoid(self.weights[features] @ values + self.bias)


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset of `url` and `verdict` to train on until labels from your own crawl are available.

    It blocks gambling, adult content, drug spam, advertising and tracking, link farms, scams and pirated software. The
    URLs are synthetic and use reserved example domains.
    """
    lines = (
        resources.files(__package__)
        .joinpath("url_labels.csv")
        .read_text("utf-8")
        .splitlines()
    )
    return spark.createDataFrame(pa.Table.from_pylist(list(csv.DictReader(lines))))


def train_url_model(
    labels: DataFrame,
    sample_bytes: int = 1 << 20,
    num_steps: int = 300,
    l2_penalty: float = 1e-4,
) -> UrlModel:
    """Fit an L2-regularized logistic regression, by accelerated gradient descent, to predict whether to block a `url`.

    Training uses at most `sample_bytes` of distinct URLs, half per `verdict`. Rows with nulls or an unknown verdict
    are ignored. With no examples, the model always predicts 0.5 and so blocks nothing.
    """
    valid_labels = labels.filter(col("verdict").isin(ALLOW, BLOCK)).select(
        "url", (col("verdict") == BLOCK).alias("label")
    )
    sample = sample_within_budget(
        valid_labels, sample_bytes, cost="octet_length(url) + 1"
    )
    examples = sorted(
        sample.select(extract_host("url"), extract_path("url"), "label").collect()
    )
    weights = np.zeros(_NUM_WEIGHTS)
    if not examples:
        return UrlModel(weights, 0.0)

    features, values = zip(
        *(_extract_features(host, path) for host, path, _ in examples), strict=True
    )
    row_indices = np.repeat(np.arange(len(examples)), list(map(len, features)))
    active_features, col_indices = np.unique(
        np.concatenate(features), return_inverse=True
    )
    values = np.concatenate(values)
    targets = np.array([example.label for example in examples])

    # The bias is the last parameter. Including it, a row's squared norm is at most 3, so a step size of 4/3 is safe.
    params = lookahead = np.zeros(len(active_features) + 1)
    for step in range(num_steps):
        logits = (
            np.bincount(row_indices, lookahead[col_indices] * values, len(examples))
            + lookahead[-1]
        )
        errors = (_sigmoid(logits) - targets) / len(examples)
        gradient = np.append(
            np.bincount(col_indices, errors[row_indices] * values)
            + l2_penalty * lookahead[:-1],
            errors.sum(),
        )
        params, prev_params = lookahead - 4 / 3 * gradient, params
        lookahead = params + step / (step + 3) * (params - prev_params)
    weights[active_features] = params[:-1]
    return UrlModel(weights, params[-1])


def with_url_verdict(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the matching `rule`, the model's `block_chance` and the `verdict`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, `rule` is null and
    the page is blocked when `block_chance` exceeds `threshold`. A URL that is null or lacks `://` has an empty host and
    path and is scored by the model's bias alone. All rows are preserved, including duplicates. Only `url` is read, and
    existing columns with the output names are replaced.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            rule.fits(host, path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
        )
    ]
    best_match = coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )
    block_probability = map_values(model.block_chance, struct(host, path), "double")
    classified = pack_columns(pages, host=extract_host("url"), path=extract_path("url"))
    classified = classified.withColumns(
        {"won": best_match, "block_chance": block_probability}
    )
    verdict = coalesce(
        "won.verdict", when(col("block_chance") > threshold, BLOCK).otherwise(ALLOW)
    )
    classified = classified.withColumns({"rule": col("won.name"), "verdict": verdict})
    return unpack_columns(classified, "host", "path", "rule", "verdict", "block_chance")


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`, lowercasing only ASCII letters."""
    host = regexp_extract(text_or_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(text_or_empty(url), "://[^/?#]*([^?#]*)", 1)


def _extract_features(host: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of a URL's distinct hashed n-grams.

    Host and path features are L2-normalized separately, so a long path cannot outweigh the host.
    """
    features = [np.empty(0, np.int64)]
    values = [np.empty(0)]
    for part_index, part in enumerate([host, path.lower()]):
        if part:
            hashes = np.concatenate(
                list(
                    ngram_hashes(
                        code_points(f".{part.replace('-', '.')}."), _NGRAM_SIZES
                    )
                )
            )
            buckets = np.unique(to_bucket_indices(hashes, _BUCKET_BITS))
            features.append(buckets + (part_index << _BUCKET_BITS))
            values.append(np.full(len(buckets), 1 / math.sqrt(len(buckets))))
    return np.concatenate(features), np.concatenate(values)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
