"""DuckDB reference definitions over an extract's tables, for the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
with recursive worded as (
    select doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') as words
    from documents),
shingles as (
    select distinct doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 1, 1)]), unnest(words[2:])) as shingle
    from worded),
sizes as (select doc_id, count(*) as size from shingles group by doc_id),
shared as (
    select a.doc_id as src, b.doc_id as dst, count(*) as common
    from shingles a join shingles b on a.shingle = b.shingle and a.doc_id != b.doc_id group by all),
links as materialized (
    select src, dst from shared join sizes a on a.doc_id = src join sizes b on b.doc_id = dst
    where 100 * common >= 80 * (a.size + b.size - common)),
reached(doc_id, other) as (
    select doc_id, doc_id from documents union select doc_id, dst from reached join links on src = other)
select doc_id, coalesce(any_value(size), 0) as n_shingles, min(other) as component_id, doc_id = min(other) as kept
from reached left join sizes using (doc_id) group by doc_id"""

BENCHMARK_CONTAINMENT = r"""
with doc_words as (select doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') as words from documents),
item_words as (
    select item_id, row_number() over () as wording, words, least(len(words), 5) as width
    from (select item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') as words from benchmark)
    where item_id is not null and len(words) >= 3),
item_shingles as (
    select distinct item_id, wording, words[start:start + width - 1] as shingle
    from (select *, unnest(range(1, len(words) - width + 2)) as start from item_words)),
doc_runs as (
    select doc_id, list(word) over (partition by doc_id order by place rows between current row and 4 following) as run
    from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from doc_words)),
doc_shingles as (select distinct doc_id, unnest([run, run[:4], run[:3]]) as shingle from doc_runs),
shares as (
    select doc_id, item_id, count(*) / any_value(size) as share
    from doc_shingles join (select *, count(*) over (partition by wording) as size from item_shingles) using (shingle)
    group by doc_id, item_id, wording),
held as (select doc_id, item_id, max(share) as share from shares where share >= 0.5 group by all)
select doc_id, count(item_id) > 0 as contaminated, count(item_id) as n_items, coalesce(max(share), 0) as containment,
    coalesce(string_agg(item_id, ',' order by item_id), '') as items
from documents left join held using (doc_id) group by doc_id"""
