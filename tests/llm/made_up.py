"""Generators for synthetic test texts and tables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

SYLLABLES = {
    "north": "sk or vik ald und bj th st ey".split(),
    "south": "la mi co sa ne ri ón bu ña".split(),
    "east": "ка ро ми то на ве лу жи".split(),
}


def words(seed, num_words, language="north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def make_prose(seed, num_words, language="north") -> str:
    return " ".join(words(seed, num_words, language))


def make_junk_text(seed, num_words) -> str:
    return " ".join(f"{word.upper()}$$$" for word in words(seed, num_words))


def arrow_table(rows, schema) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema=DOCUMENTS_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def numbered(spark, texts):
    """Create a documents DataFrame that uses each text's index as its `doc_id`."""
    return make_df(spark, enumerate(texts))


def with_extra_columns(df, *names):
    """Add dummy columns with the given names, plus some that collide with operators' internal column names."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in (*names, "row", "digest", "document", "id", "odd.name")
        }
    )


def write_extract(output_dir, **tables) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
