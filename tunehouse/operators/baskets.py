"""Exact item co-occurrence counting for baskets of any size.

Prefix filtering avoids expanding very large baskets into all their pairs. Two items that share `least` baskets must
share one that is not among either item's `least - 1` largest. Each item's largest baskets are therefore deferred:
candidate pairs are generated from the rest, and the deferred baskets are probed only for those candidates. The
remaining items of a large basket are split into blocks so that pair generation is distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tunehouse.operators.frames import summarize, union_all
from tunehouse.operators.identity import with_ordinal
from tunehouse.operators.ranking import top_per_group
from tunehouse.operators.skew import (
    LookupTable,
    skew_aware_join,
    lookup,
    estimate_partition_count,
)
from tunehouse.session import materialize, materialize_with_metrics

# Baskets with more items than this are treated as large. It also roughly caps the items a task collects per basket.
BLOCK_ITEMS = 256


def co_occurrences(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    least: int,
    partition_cols: Sequence[str] = (),
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return one row per shared basket for each item pair `first` < `second` that shares at least `least` baskets.

    `basket_items` must contain distinct rows of `basket_cols` and `item`. Less frequent pairs may also appear, with
    only some of their baskets. Each distinct value of `partition_cols` is an independent collection of baskets.
    """
    group_cols = [*partition_cols, *basket_cols]
    large_basket_sizes = summarize(basket_items, group_cols, size="count(*)").filter(
        f"size > {block_items}"
    )
    if large_basket_sizes.isEmpty():
        return _pairs_within_blocks(
            _collect_items(basket_items, group_cols), group_cols
        )

    with_sizes = lookup(
        basket_items, materialize(large_basket_sizes, "sizes"), group_cols, "left"
    )
    largest_baskets = top_per_group(
        with_sizes.filter("size is not null"),
        [*partition_cols, "item"],
        [desc("size"), *basket_cols],
        least - 1,
    )
    deferred_items, deferred_metrics = materialize_with_metrics(
        largest_baskets, "held", per_item="max(rank)"
    )
    deferred_items = deferred_items.select(*group_cols, "item")
    remaining_items = materialize(
        basket_items.join(deferred_items, [*group_cols, "item"], "left_anti"), "free"
    )
    initial_pairs = _pairs_by_block(remaining_items, group_cols, block_items)

    # A pair's uncounted baskets were all deferred by one of its items, which bounds how many probing can add.
    pair_counts = summarize(
        initial_pairs, [*partition_cols, "first", "second"], baskets="count(*)"
    )
    candidates = pair_counts.filter(
        f"baskets + {deferred_metrics['per_item'] or 0} >= {least}"
    ).drop("baskets")
    candidates = materialize(candidates, "pairs")

    def probe_deferred(
        deferred_col: str, other_col: str, other_items: DataFrame
    ) -> DataFrame:
        probes = skew_aware_join(
            candidates,
            deferred_items.withColumnRenamed("item", deferred_col),
            [*partition_cols, deferred_col],
        )
        return probes.join(
            other_items.withColumnRenamed("item", other_col),
            [*group_cols, other_col],
            "left_semi",
        )

    # The first probe finds baskets deferred by both items, so the second skips deferred items to avoid duplicates.
    return union_all(
        [
            initial_pairs,
            probe_deferred("first", "second", basket_items),
            probe_deferred("second", "first", remaining_items),
        ]
    )


def top_similar_items(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    least: int,
    k: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each `item`'s top `k` `other` items by basket `jaccard` similarity, requiring `shared` >= `least`.

    Ties in `rank` are broken by ascending item. Only small baskets are expanded into pairs. Items in the same large
    baskets form an equivalence class. An item shares the same number of baskets with every member of a class, except
    those it also co-occurs with in small baskets, so only the `k` + 1 least frequent members need to be considered.
    """
    item_counts = materialize(
        summarize(basket_items, ["item"], baskets="count(*)").filter(
            f"baskets >= {least}"
        ),
        "items",
    )
    large_baskets = (
        summarize(basket_items, basket_cols, size="count(*)")
        .filter(f"size > {block_items}")
        .drop("size")
    )
    large_baskets, metrics = materialize_with_metrics(
        large_baskets, "sizes", large="count(*)"
    )
    small_basket_items = (
        lookup(basket_items, large_baskets, basket_cols, "left_anti")
        if metrics["large"]
        else basket_items
    )
    pairs = summarize(
        _pairs_within_blocks(
            _collect_items(small_basket_items, basket_cols), basket_cols
        ),
        ["first", "second"],
        shared="count(*)",
    )
    if metrics["large"]:
        large_basket_items = lookup(
            lookup(basket_items, large_baskets, basket_cols, "left_semi"),
            item_counts,
            ["item"],
        )
        candidates = _with_large_baskets(
            pairs,
            materialize(large_basket_items, "large"),
            basket_cols,
            least,
            k,
            block_items,
        )
    else:
        candidates = _symmetrize_pairs(pairs.filter(f"shared >= {least}"))

    count_lookup = LookupTable.of(item_counts)
    candidates = materialize(candidates, "offers")
    with_counts = count_lookup.join(candidates, ["item"]).selectExpr(
        "item as owner", "other as item", "shared", "baskets - shared as apart"
    )
    scored = count_lookup.join(with_counts, ["item"]).selectExpr(
        "owner as item",
        "item as other",
        "shared",
        "shared / (apart + baskets) as jaccard",
    )
    return top_per_group(scored, ["item"], [desc("jaccard"), "other"], k)


def frequent_itemsets(
    basket_items: DataFrame,
    basket_cols: Sequence[str],
    least: int,
    longest: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return every set of 2 to `longest` `items`, sorted ascending, that occurs in at least `least` `baskets`.

    Itemsets grow one item at a time: two frequent itemsets that differ only in their last item are joined wherever they
    co-occur. Items are ordered by ascending frequency, so a very common item ends many itemsets but starts none.
    """
    item_counts = summarize(basket_items, ["item as name"], baskets="count(*)").filter(
        f"baskets >= {least}"
    )
    item_lookup = LookupTable.of(
        with_ordinal(item_counts, ["baskets", "name"], "item").drop("baskets")
    )
    occurrences = item_lookup.join(
        basket_items.withColumnRenamed("item", "name"), ["name"]
    ).select(*basket_cols, "item")
    prefix_cols: list[str] = []
    itemsets_by_size = []
    for size in range(2, longest + 1):
        pairs = co_occurrences(
            materialize(occurrences, "occurrences"),
            basket_cols,
            least,
            prefix_cols,
            block_items,
        )
        itemset_cols = [*prefix_cols, "first", "second"]
        frequent = summarize(pairs, itemset_cols, baskets="count(*)").filter(
            f"baskets >= {least}"
        )
        frequent, metrics = materialize_with_metrics(
            frequent, "frequent", sets="count(*)"
        )
        itemsets_by_size.append(
            frequent.selectExpr(f"array({', '.join(itemset_cols)}) as ids", "baskets")
        )
        if size == longest or not metrics["sets"]:
            break
        frequent_occurrences = lookup(
            pairs, frequent.drop("baskets"), itemset_cols, "left_semi"
        )
        occurrences = frequent_occurrences.withColumnsRenamed(
            {"first": f"item_{size - 1}", "second": "item"}
        )
        prefix_cols.append(f"item_{size - 1}")
    with_names = item_lookup.join(
        union_all(itemsets_by_size).selectExpr("*", "explode(ids) as item"), ["item"]
    )
    return summarize(
        with_names, ["ids", "baskets"], items="sort_array(collect_list(name))"
    ).select("items", "baskets")


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "stack(2, first, second, second, first) as (item, other)", "shared"
    )


def _with_large_baskets(
    pairs: DataFrame,
    large_basket_items: DataFrame,
    basket_cols: Sequence[str],
    least: int,
    k: int,
    block_items: int,
) -> DataFrame:
    """Combine small-basket `pairs` with large baskets into (`item`, `other`) candidates with total `shared` counts."""
    hash_exprs = ", ".join(
        f"hex(bit_xor(xxhash64({seed}, {', '.join(basket_cols)})))" for seed in (1, 2)
    )
    classes = summarize(
        large_basket_items,
        ["item", "baskets"],
        kind=f"concat_ws('-', {hash_exprs})",
        large="count(*)",
    )
    classes = LookupTable.of(materialize(classes, "classes"))
    class_baskets = materialize(
        classes.join(large_basket_items, ["item"])
        .select(*basket_cols, "kind")
        .distinct(),
        "class-baskets",
    )

    def add_item_class(df: DataFrame, item_col: str) -> DataFrame:
        joined = classes.join(
            df.selectExpr("*", f"{item_col} as item"), ["item"], "left"
        )
        return joined.selectExpr(
            *df.columns,
            f"struct(coalesce(large, 0) as large, kind) as {item_col}_class",
        )

    # For each small-basket pair, take the class with fewer large baskets and probe the other class for each of them.
    class_pairs = add_item_class(
        add_item_class(materialize(pairs, "pairs"), "first"), "second"
    ).selectExpr(
        *pairs.columns,
        "least(first_class, second_class) as lesser",
        "greatest(first_class, second_class).kind as partner",
    )
    class_pairs = class_pairs.filter(f"shared + lesser.large >= {least}").selectExpr(
        *pairs.columns, "lesser.kind", "partner"
    )
    probes = skew_aware_join(
        class_pairs.select("kind", "partner").distinct(), class_baskets, ["kind"]
    )
    shared_baskets = probes.join(
        class_baskets.withColumnRenamed("kind", "partner"),
        [*basket_cols, "partner"],
        "left_semi",
    )
    with_large_counts = skew_aware_join(
        class_pairs,
        summarize(shared_baskets, ["kind", "partner"], more="count(*)"),
        ["kind", "partner"],
        "left",
    )
    pair_totals = with_large_counts.selectExpr(
        "first", "second", "shared + coalesce(more, 0) as shared"
    )

    class_co_occurrences = co_occurrences(
        class_baskets.withColumnRenamed("kind", "item"),
        basket_cols,
        least,
        block_items=block_items,
    )
    self_pairs = classes.table.selectExpr(
        "kind as item", "kind as other", "large as shared"
    ).distinct()
    related_classes = _symmetrize_pairs(
        summarize(class_co_occurrences, ["first", "second"], shared="count(*)")
    ).unionByName(self_pairs)
    rarest_items = top_per_group(
        classes.table, ["kind"], ["baskets", "item"], k + 1
    ).selectExpr("kind", "item as other")
    related_classes = related_classes.filter(f"shared >= {least}").selectExpr(
        "item as own_kind", "other as kind", "shared"
    )
    class_candidates = related_classes.join(rarest_items, "kind").selectExpr(
        "own_kind as kind", "other", "shared"
    )
    item_candidates = (
        skew_aware_join(classes.table, class_candidates, ["kind"])
        .filter("item != other")
        .select("item", "other", "shared")
    )

    candidates = _symmetrize_pairs(
        pair_totals.filter(f"shared >= {least}")
    ).unionByName(item_candidates)
    return summarize(candidates, ["item", "other"], shared="max(shared)")


def _collect_items(basket_items: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Collect each group's sorted `items`, repartitioning to parallelize pair generation. Groups must be small."""
    repartitioned = basket_items.repartition(
        estimate_partition_count(basket_items), *group_cols
    )
    return summarize(repartitioned, group_cols, items="sort_array(collect_list(item))")


def _pairs_within_blocks(blocks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    exploded = blocks.selectExpr(
        *group_cols, "items", "posexplode(items) as (before, second)"
    )
    return exploded.selectExpr(
        *group_cols, "explode(slice(items, 1, before)) as first", "second"
    )


def _pairs_by_block(
    basket_items: DataFrame, group_cols: Sequence[str], block_items: int
) -> DataFrame:
    block_counts = summarize(
        basket_items, group_cols, blocks=f"ceil(count(*) / {block_items})"
    ).filter("blocks > 1")
    with_block_ids = lookup(basket_items, block_counts, group_cols, "left").selectExpr(
        "*", "pmod(xxhash64(item), coalesce(blocks, 1)) as block"
    )
    blocks = _collect_items(with_block_ids, [*group_cols, "block"])
    # Replicate each block to join it with every earlier block of the same basket.
    replicated_blocks = blocks.filter("block > 0").selectExpr(
        *group_cols, "items as guests", "explode(sequence(0, block - 1)) as block"
    )
    joined_blocks = replicated_blocks.join(blocks, [*group_cols, "block"]).selectExpr(
        *group_cols, "items", "explode(guests) as guest"
    )
    cross_block_pairs = joined_blocks.selectExpr(
        *group_cols, "guest", "explode(items) as item"
    ).selectExpr(
        *group_cols, "least(guest, item) as first", "greatest(guest, item) as second"
    )
    return _pairs_within_blocks(blocks, group_cols).unionByName(cross_block_pairs)
