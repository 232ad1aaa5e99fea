from collections import Counter

from corpus_pipeline import STAGES
from tests.llm.made_up import (
    with_extra_columns,
    make_junk_text,
    make_prose,
    write_extract,
)
from tunehouse.llm.queries import read_table
from tunehouse.session import materialize


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = make_prose("question", 30)
    texts = [
        (n, make_prose(n, 120) if n < 90 else make_junk_text(n, 120))
        for n in range(120)
    ]
    texts += [
        (200, make_prose(1, 120)),
        (201, make_prose(2, 118)),
        (202, f"{make_prose(202, 300)} {question}"),
        (3, make_prose(3, 120)),
    ]
    texts += [
        (300, None),
        (301, ""),
        (None, make_prose(302, 120)),
        (303, make_prose(303, 80_000)),
    ]
    documents = [
        (n, text, None, ["a", "b", "c", None][index % 4], None)
        for index, (n, text) in enumerate(texts)
    ]
    labels = [(n, int(n < 90), None) for n in range(120)]
    data_dir = write_extract(
        tmp_path,
        documents=documents,
        labels=labels,
        benchmark=[(1, question), (2, None)],
    )

    docs = with_extra_columns(
        read_table(spark, data_dir, "documents"), "score", "kept", "size", "copies"
    )
    input_dtypes, id_counts = docs.dtypes, {}
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes + [("shard", "int"), ("slot", "bigint")] * (
            name == "sharding"
        )
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    assert set(dict(texts)) - set(id_counts["quality_classifier"]) - {300, 301} == set(
        range(90, 120)
    )
    assert id_counts["quality_classifier"] - id_counts["near_dedup"] == {
        3: 1,
        200: 1,
        201: 1,
    }
    assert id_counts["near_dedup"] - id_counts["decontamination"] == {202: 1}
    assert (
        set(id_counts["mixing"]) <= set(id_counts["decontamination"])
        and max(id_counts["mixing"].values()) == 2
    )
    assert id_counts["sharding"] == id_counts["mixing"]
