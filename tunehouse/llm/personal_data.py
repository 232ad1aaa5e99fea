"""Detect personally identifiable information (PII) with regular expressions and learned context patterns.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex. These matches seed Snowball-style
bootstrapping (Agichtein and Gravano, 2000): the words next to known identifiers become context patterns, patterns and
identifiers are scored iteratively over their bipartite graph, and reliable patterns detect identifiers that no regex
covers, such as customer numbers. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr

from tunehouse.functions.sql_text import let, literal
from tunehouse.llm.columns import (
    pack_columns,
    text_digest,
    unpack_columns,
    explode_ngrams,
)
from tunehouse.llm.sieve import sieved
from tunehouse.operators.frames import summarize
from tunehouse.operators.skew import LookupTable, skew_aware_join
from tunehouse.session import materialize, materialize_with_metrics

# PII type for identifiers that are detected only from their context.
LEARNED_PII_TYPE = "identifier"


@dataclass(frozen=True)
class PiiPattern:
    """A regular expression for one PII type, and a SQL predicate that validates each matched `value`."""

    expression: str
    check: str


@dataclass(frozen=True)
class BootstrapConfig:
    """Iteration limit and thresholds for bootstrapping context patterns.

    A pattern is accepted if it occurs next to at least `least_support` distinct known identifiers, their summed
    confidence relative to the number of adjacent candidates reaches `least_reliability`, and at least a
    `least_specificity` fraction of its phrase's occurrences in the corpus are next to a candidate. The specificity
    threshold keeps stop words like "the" from becoming patterns.
    """

    rounds: int = 4
    least_support: int = 3
    least_reliability: float = 0.5
    least_specificity: float = 0.25


_DIGITS = "regexp_replace(value, '[^0-9]', '')"
_LUHN_SUM = (
    f"aggregate(transform(split(reverse({_DIGITS}), ''), (digit, place) -> int(digit) * (1 + place % 2)),"
    " 0, (total, term) -> total + if(term > 9, term - 9, term))"
)

# The possessive quantifiers and lookbehinds do not affect what matches. They prevent quadratic backtracking and stack
# overflows on long runs of letters or digits.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": PiiPattern(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(value, '[.]'), part -> coalesce(try_cast(part as int) <= 255, false))",
    ),
    "card": PiiPattern(
        r"[0-9](?:[ -]?[0-9])++",
        f"length({_DIGITS}) between 13 and 19 and {_LUHN_SUM} % 10 = 0",
    ),
    "phone": PiiPattern(
        r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS}) between 9 and 15"
    ),
}

# Candidate identifiers: groups of digits, or a single token containing a digit or an @.
_CANDIDATE_PATTERN = PiiPattern(
    r"(?<![\w@.+-])(?:\(?[0-9]++(?:[ ().-]{1,2}+[0-9]++){1,7}+(?![\w@])"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[\w@]++(?:[.+-][\w@]++)*+)",
    f"length(value) between 6 and 100 and (contains(value, '@') or length({_DIGITS}) >= 4)",
)

# Decimal sums are order-independent, so scores do not depend on partitioning.
_SCORE_TYPE = "decimal(7, 6)"


def with_pii_spans(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a `spans` column with the PII found in each row's `text`, sorted by position.

    Each span has a `kind`, zero-based `start` and exclusive `end` offsets in code points, a `confidence`, and `reach`,
    the running maximum of `end`. Each type in `PII_PATTERNS` is matched independently, left to right, with confidence
    1; a match that fails validation is dropped without trying a shorter one. Learned spans never overlap other spans.
    `seeds` can supply additional known identifiers in a `value` column.

    All rows are preserved, including duplicates, and identical texts get identical spans. Null or empty text has no
    spans. Only `text` is read, and an existing `spans` column is replaced.
    """
    mentions = materialize(
        _flag_seed_mentions(_extract_mentions(docs), seeds), "mentions"
    )
    learned = _bootstrap_identifiers(
        _build_pattern_graph(docs, mentions, settings), settings
    )
    detected = skew_aware_join(mentions, learned, ["instance"], "left").filter(
        "is_seed or confidence is not null"
    )
    detected = detected.selectExpr(
        "digest",
        "struct(start, end, kind, double(if(is_seed, 1, confidence)) as confidence,"
        " max(end) over (partition by digest order by start, end, kind) as reach) as span",
    )
    spans = materialize(
        summarize(detected, ["digest"], spans="sort_array(collect_list(span))"), "spans"
    )
    joined = skew_aware_join(
        pack_columns(docs, digest=text_digest("text")), spans, ["digest"], "left"
    )
    return unpack_columns(
        joined.withColumn("spans", coalesce("spans", array())), "spans"
    )


def redacted_text() -> Column:
    """Return `text` with each span from `with_pii_spans` replaced by a placeholder for its type, such as `[EMAIL]`."""
    prev_end = "coalesce(get(spans, place - 1).reach, 0)"
    prefix = f"array_join(slice(letters, {prev_end} + 1, greatest(span.start - {prev_end}, 0)), '')"
    masked = f"transform(spans, (span, place) -> if(span.end > {prev_end}, {prefix} || '[' || upper(span.kind) || ']', ''))"
    suffix = "slice(letters, element_at(spans, -1).reach + 1, size(letters))"
    redacted = let(
        "letters", "split(text, '')", f"array_join(concat({masked}, {suffix}), '')"
    )
    return expr(f"if(size(spans) = 0, text, {redacted})")


def _tokenize_sql(text_sql: str) -> str:
    return f"array_remove(split(lower({text_sql}), {literal(r'\P{L}+')}), '')"


def _pattern_matches_sql(pii_type: str, pattern: PiiPattern) -> str:
    """Build SQL for a pattern's matches in `text`, empty if none is valid. Invalid matches only advance the offsets."""
    regex = literal(pattern.expression)
    match_struct = f"""named_struct(
        'kind', '{pii_type}', 'place', place, 'advance', length(gaps[place]) + length(value),
        'mention', if({pattern.check}, named_struct(
            'value', value,
            'before', slice(reverse({_tokenize_sql("gaps[place]")}), 1, 2),
            'after', slice({_tokenize_sql("gaps[place + 1]")}, 1, 2)), null))"""
    matches = let(
        "gaps",
        f"split(text, {regex})",
        f"transform(found, (value, place) -> {match_struct})",
    )
    matches_or_empty = (
        f"if(exists(found, value -> {pattern.check}), {matches}, array())"
    )
    return let("found", f"regexp_extract_all(text, {regex}, 0)", matches_or_empty)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract PII matches and the candidates that do not overlap them, deduplicated by text with a `copies` count."""
    matches_sql = ", ".join(
        _pattern_matches_sql(pii_type, pattern)
        for pii_type, pattern in {
            **PII_PATTERNS,
            LEARNED_PII_TYPE: _CANDIDATE_PATTERN,
        }.items()
    )
    texts = (
        docs.select("text")
        .filter("text rlike '[0-9@]'")
        .withColumn("digest", text_digest("text"))
    )
    matches = texts.selectExpr("digest", f"inline(concat({matches_sql}))")
    matches = summarize(matches, matches.columns, copies="count(*)").repartition(
        "digest"
    )

    # Each window partition holds only the matches from a single text.
    mentions = matches.withColumn(
        "end", expr("int(sum(advance) over (partition by digest, kind order by place))")
    )
    mentions = mentions.filter("mention is not null").withColumn(
        "start", expr("end - length(mention.value)")
    )
    overlaps = (
        f"max(if(kind = '{LEARNED_PII_TYPE}', null, end)) over (partition by digest order by start) > start"
        f" or min(if(kind = '{LEARNED_PII_TYPE}', null, start)) over (partition by digest order by start desc) < end"
    )
    filtered = mentions.withColumn("covered", expr(overlaps)).filter(
        f"kind != '{LEARNED_PII_TYPE}' or covered is not true"
    )
    patterns = """array_compact(array(
        get(mention.before, 0) || ' _', get(mention.before, 1) || ' ' || get(mention.before, 0) || ' _',
        '_ ' || get(mention.after, 0), '_ ' || get(mention.after, 0) || ' ' || get(mention.after, 1)))"""
    return filtered.selectExpr(
        "digest",
        "copies",
        "kind",
        "start",
        "end",
        "lower(mention.value) as instance",
        f"{patterns} as patterns",
    )


def _flag_seed_mentions(mentions: DataFrame, seeds: DataFrame | None) -> DataFrame:
    is_known_type = col("kind") != LEARNED_PII_TYPE
    if seeds is None:
        return mentions.withColumn("is_seed", is_known_type)
    seed_flags = seeds.selectExpr(
        "lower(value) as instance", "true as is_seed"
    ).distinct()
    return skew_aware_join(mentions, seed_flags, ["instance"], "left").withColumn(
        "is_seed", coalesce("is_seed", is_known_type)
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    """Build one edge per co-occurring `pattern` and `instance`, pruning patterns that are too rare or too generic."""
    edges = mentions.selectExpr(
        "explode(patterns) as pattern", "instance", "is_seed", "copies"
    )
    edges = materialize(
        summarize(
            edges, ["pattern", "instance"], is_seed="any(is_seed)", uses="sum(copies)"
        ),
        "edges",
    )
    patterns = summarize(edges, ["pattern"], instances="count(*)", uses="sum(uses)")
    patterns = patterns.filter(f"instances >= {settings.least_support}")
    phrase_hash = expr("xxhash64(array_remove(split(pattern, ' '), '_'))")
    patterns = materialize(patterns.withColumn("phrase", phrase_hash), "patterns")
    eligible = patterns.join(_count_phrases(docs, patterns.select("phrase")), "phrase")
    eligible = eligible.filter(
        f"uses >= {settings.least_specificity} * occurrences"
    ).select("pattern")
    return materialize(skew_aware_join(edges, eligible, ["pattern"], "semi"), "graph")


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count corpus `occurrences` of the given unigram and bigram hashes. May include Bloom filter false positives."""
    ngrams = explode_ngrams(docs, _tokenize_sql("text"), ["word", "next"])
    hashes = ngrams.selectExpr(
        "explode(array(xxhash64(word), if(next is null, null, xxhash64(word, next)))) as phrase"
    )
    lookup = LookupTable.of(phrases)
    hashes = (
        lookup.join(hashes, ["phrase"], "semi")
        if lookup.fits
        else sieved(hashes, lookup.table, "phrase")
    )
    return summarize(hashes, ["phrase"], occurrences="count(*)")


def _bootstrap_identifiers(graph: DataFrame, settings: BootstrapConfig) -> DataFrame:
    """Return each non-seed `instance` matched by accepted patterns, with their highest reliability as `confidence`."""
    learned = graph.selectExpr(
        "instance", f"cast(null as {_SCORE_TYPE}) as confidence"
    ).limit(0)
    prev_total = None
    for _ in range(settings.rounds):
        patterns = summarize(
            skew_aware_join(graph, learned, ["instance"], "left"),
            ["pattern"],
            support="count_if(is_seed or confidence is not null)",
            reliability=f"cast(sum(if(is_seed, 1, confidence)) / (count(*) + 1) as {_SCORE_TYPE})",
        )
        accepted = patterns.filter(
            f"support >= {settings.least_support} and reliability >= {settings.least_reliability}"
        )
        matched = skew_aware_join(graph.filter("not is_seed"), accepted, ["pattern"])
        learned = summarize(matched, ["instance"], confidence="max(reliability)")
        learned, metrics = materialize_with_metrics(
            learned, "learned", total="sum(confidence)"
        )
        if metrics["total"] == prev_total:
            break
        prev_total = metrics["total"]
    return learned
