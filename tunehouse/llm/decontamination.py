"""Benchmark contamination detection using a size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document. Plain
MinHash cannot measure this, since a short item barely changes the sketch of a long document. Items are therefore
partitioned by size, as in LSH Ensemble (Zhu et al., 2016), and each partition has its own parameters:

- An item's sketch is its k smallest shingle hashes, with k just large enough for the partition's largest size. It
  avoids shingles common to many items, so a document that quotes only their template does not match them all.
- A document's sketch is all its hashes up to the maximum hash in any of the partition's item sketches. It grows with
  the document and shrinks as the items get longer.

Pairs whose sketches share enough hashes become candidates, which are verified against the actual shingles. Only
built-in Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tunehouse.functions.sql_text import literal
from tunehouse.llm.columns import (
    document_key,
    pack_columns,
    unpack_columns,
    explode_ngrams,
)
from tunehouse.llm.sieve import sieved
from tunehouse.operators.frames import filter_not_null, summarize
from tunehouse.operators.skew import LookupTable, lookup
from tunehouse.session import materialize, materialize_with_metrics

_WORDS_SQL = f"regexp_extract_all(lower(text), {literal(r'[\p{L}\p{M}\p{N}]+')}, 0)"

# A shingle found in more items than this is treated as template text, such as an instruction before every question.
_TEMPLATE_ITEM_THRESHOLD = 8


@dataclass(frozen=True)
class ContainmentRule:
    """Match criteria: a document must contain at least `share` of an item's distinct `shingle_words`-word shingles.

    Words are lowercased sequences of letters and digits, so punctuation and formatting are ignored. An item shorter
    than a shingle must occur in full, and one with fewer than `least_words` words is skipped as inconclusive. The
    search finds every short item, and misses a long one exactly at the threshold with probability at most `miss_rate`.
    """

    share: float = 0.5
    shingle_words: int = 5
    least_words: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.least_words) < 1 or not 0 < self.share <= 1:
            raise ValueError(
                "word counts must be positive, and share above 0 and at most 1"
            )
        if not 0 < self.miss_rate < 1:
            raise ValueError("miss_rate must lie between 0 and 1")


def with_benchmark_items(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Add an `items` column with the `item_id` and exact `containment` of each item in the full `text`, sorted by id.

    The `items` DataFrame has `item_id` and `text` columns. Rows with a null in either are ignored, and duplicate ids
    use their highest containment. All rows of `docs` are preserved, including those with a null or duplicate `doc_id`.
    Null or empty text matches nothing. An existing `items` column is replaced.
    """
    matches = _find_contaminated_pairs(docs, items, rule)
    matches_by_doc = summarize(
        matches,
        ["document"],
        found="sort_array(collect_list(struct(item_id, containment)))",
    )
    joined_df = pack_columns(docs, document=document_key()).join(
        matches_by_doc, "document", "left"
    )
    return unpack_columns(
        joined_df.selectExpr("row", "coalesce(found, array()) as items"), "items"
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows in which `with_benchmark_items` finds a match, leaving the rest unchanged."""
    contaminated_keys = materialize(
        _find_contaminated_pairs(docs, items, rule).select("document").distinct(),
        "leaking",
    )
    return unpack_columns(
        lookup(
            pack_columns(docs, document=document_key()),
            contaminated_keys,
            ["document"],
            "anti",
        )
    )


def _find_contaminated_pairs(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the (`document`, `item_id`) pairs whose `containment` is at least `rule.share`."""
    keyed_docs = docs.select(document_key().alias("document"), "text")
    entries = materialize(
        _sketch_items(_drop_template_hashes(_shingle_items(items, rule)), rule), "items"
    )
    # Partitions with the same shingle width have nested document sketches, so the maximum hash covers all in one pass.
    max_hash_by_width = dict(
        summarize(entries, ["width"], ceiling="max(array_max(sketch))").collect()
    )
    if not max_hash_by_width:
        keyed_docs = keyed_docs.limit(0)
        max_hash_by_width = {rule.shingle_words: 0}
    candidates = materialize(
        _find_candidate_pairs(keyed_docs, entries, max_hash_by_width), "candidates"
    )
    verified_pairs = _count_shared_shingles(
        keyed_docs, candidates, entries, max_hash_by_width
    ).filter("shared >= needed")
    return summarize(
        verified_pairs,
        ["document", "item.item_id as item_id"],
        containment="max(shared / size)",
    )


def _shingle_items(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each distinct `item` with its `shingles`, sorted `hashes`, shingle count and match threshold, `needed`."""
    tokenized = filter_not_null(
        items.select("item_id", "text"), "item_id", "text"
    ).selectExpr("item_id", f"{_WORDS_SQL} as words")
    tokenized = tokenized.distinct().filter(f"size(words) >= {rule.least_words}")
    ngrams_expr = "transform(sequence(1, size(words) - width + 1), start -> slice(words, start, width))"
    shingled = tokenized.selectExpr(
        "*", f"least(size(words), {rule.shingle_words}) as width"
    ).selectExpr(
        "struct(item_id, xxhash64(words) as wording) as item",
        "width",
        f"array_distinct(transform({ngrams_expr}, run -> array_join(run, ' '))) as shingles",
        f"sort_array(array_distinct(transform({ngrams_expr}, run -> xxhash64(run)))) as hashes",
    )
    return shingled.selectExpr(
        "*",
        "size(shingles) as size",
        f"int(ceil(size(shingles) * {rule.share}BD)) as needed",
    )


def _drop_template_hashes(items: DataFrame) -> DataFrame:
    """Remove up to `needed` - 1 template hashes from each item's `hashes`, most frequent first."""
    hashes = items.selectExpr("item", "explode(hashes) as hash")
    templates = summarize(hashes, ["hash"], uses="count(*)").filter(
        f"uses > {_TEMPLATE_ITEM_THRESHOLD}"
    )
    templates, metrics = materialize_with_metrics(
        templates, "templates", hashes="count(*)"
    )
    if not metrics["hashes"]:
        return items
    hashes_by_frequency = "sort_array(collect_list(struct(uses, hash)), false).hash"
    item_templates = summarize(
        lookup(hashes, templates, ["hash"]), ["item"], common=hashes_by_frequency
    )
    filtered_hashes = expr(
        "array_except(hashes, slice(coalesce(common, array()), 1, needed - 1))"
    )
    return (
        items.join(item_templates, "item", "left")
        .withColumn("hashes", filtered_hashes)
        .drop("common")
    )


def _sketch_items(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Replace each item's hashes with a `sketch` and add `least_hits`, the minimum sketch overlap for a candidate."""
    # A document that contains an item is missing at most size - needed of its hashes. A longer sketch is therefore
    # guaranteed a hit, and the miss probability of a shorter one decreases with each additional hash.
    partition_size = "shiftleft(1L, int(ceil(log2(size))))"
    guaranteed_size = f"{partition_size} - ceil({partition_size} * {rule.share}BD) + 1"
    probabilistic_size = (
        f"ceil(try_divide(ln({rule.miss_rate}D), ln((size - needed) / size(hashes))))"
    )
    sketch_expr = f"slice(hashes, 1, int(least({guaranteed_size}, {probabilistic_size}))) as sketch"
    sketches = items.selectExpr(
        "item", "width", "shingles", "size", "needed", sketch_expr
    )
    return sketches.selectExpr(
        "*", "greatest(size(sketch) - (size - needed), 1) as least_hits"
    )


def _find_candidate_pairs(
    docs: DataFrame, entries: DataFrame, max_hash_by_width: dict[int, int]
) -> DataFrame:
    """Return the (`document`, `item`) pairs whose sketches share at least `least_hits` hashes."""

    def build_hash_expr(words: Sequence[str]) -> str:
        hash_expr = f"xxhash64({', '.join(words)})"
        return f"if({hash_expr} <= {max_hash_by_width[len(words)]}L, {hash_expr}, null)"

    index = entries.selectExpr("item", "least_hits", "explode(sketch) as hash")
    hits = _matching(
        filter_not_null(
            _explode_shingles(docs, max_hash_by_width, build_hash_expr, "hash"), "hash"
        ),
        index,
        "hash",
    )
    pairs = summarize(
        hits, ["document", "item", "least_hits"], hits="size(collect_set(hash))"
    )
    return pairs.filter("hits >= least_hits").select("document", "item")


def _count_shared_shingles(
    docs: DataFrame, candidates: DataFrame, entries: DataFrame, widths: Collection[int]
) -> DataFrame:
    """Count the shingles `shared` by the item and the document, for candidate pairs only."""
    candidate_items = entries.join(candidates.select("item").distinct(), "item", "semi")
    item_shingles = materialize(
        candidate_items.selectExpr(
            "item", "size", "needed", "explode(shingles) as shingle"
        ),
        "wanted",
    )
    candidate_docs = lookup(docs, candidates.select("document"), ["document"], "semi")
    doc_shingles = _explode_shingles(
        candidate_docs,
        widths,
        lambda words: f"concat_ws(' ', {', '.join(words)})",
        "shingle",
    )
    matched_shingles = _matching(
        doc_shingles, item_shingles.select("shingle").distinct(), "shingle"
    ).distinct()
    matches = lookup(candidates, item_shingles, ["item"]).join(
        matched_shingles, ["document", "shingle"]
    )
    return summarize(matches, ["document", "item", "size", "needed"], shared="count(*)")


def _matching(shingles: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Join corpus `shingles` to an item `index`, prefiltering to reduce the shuffle if it is too large to broadcast."""
    item_lookup = LookupTable.of(materialize(index, "index"))
    return item_lookup.join(
        (
            shingles
            if item_lookup.fits
            else materialize(sieved(shingles, item_lookup.table, key), "sieved")
        ),
        [key],
    )


def _explode_shingles(
    docs: DataFrame,
    widths: Collection[int],
    value: Callable[[Sequence[str]], str],
    name: str,
) -> DataFrame:
    """Emit a row per `document` shingle for each of `widths`; `value` builds the SQL expression from its words."""
    word_cols = [f"word_{i}" for i in range(max(widths))]
    values = ", ".join(value(word_cols[:width]) for width in widths)
    return explode_ngrams(docs, _WORDS_SQL, word_cols, "document").selectExpr(
        "document", f"explode(array({values})) as {name}"
    )
