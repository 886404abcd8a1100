"""End-to-end tests for the corpus pipeline on a synthetic corpus with a test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from riskloom.llm.byte_pairs import BytePairCodec
from riskloom.llm.queries import VOCABULARY
from tests.llm.support import replace_words, random_text

CLEAN_DOCS = {n: random_text(n, 150) for n in range(30)}
# Synthetic text, deliberately garbled for the test.
LOW_QUALITY_DOCS = {
    100 + n: random_text(100 + n, 60).upper().replace(" ", "!! $$$ ") for n in range(15)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    200: CLEAN_DOCS[1].replace(" ", "\n", 3),
    201: replace_words(CLEAN_DOCS[2], 70),
    202: f"{random_text(202, 90)} {random_text(999, 12)}",
}
EDGE_CASE_ROWS = [
    (300, None),
    (301, ""),
    (302, random_text(302, 60_000)),
    (3, CLEAN_DOCS[3]),
    (None, random_text(303, 150)),
]


def write_data_dir(output_dir, rows):
    docs = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    conflicting_columns = dict.fromkeys(
        ["score", "kept", "spans", "row", "n_tokens"],
        pa.array(["theirs"] * len(rows), pa.string()),
    )
    labelled_ids = [*range(20), *range(100, 112), None]
    tables = {
        "documents": docs | conflicting_columns,
        "labels": {
            "doc_id": labelled_ids,
            "quality": [int(doc_id in CLEAN_DOCS) for doc_id in labelled_ids],
        },
        "benchmark": {"item_id": [1, None], "text": [random_text(999, 30), None]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, monkeypatch):
    rows = [
        *(CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS).items(),
        *EDGE_CASE_ROWS,
    ]
    stage_inputs = []

    def spy_on_stage(stage):
        return lambda spark, docs, input_dir: stage_inputs.append(docs) or stage(
            spark, docs, input_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, rows))
    for docs, removed_ids in zip(
        stage_inputs, [[], LOW_QUALITY_DOCS, [200, 301, 3], [201], [202]], strict=True
    ):
        for doc_id in removed_ids:
            rows.remove((doc_id, dict(rows)[doc_id]))
        assert docs.dtypes == stage_inputs[0].dtypes
        assert sorted(map(tuple, docs.collect()), key=str) == sorted(
            ((*row, *["theirs"] * 5) for row in rows), key=str
        )
    decoded_rows = encoded_df.withColumn(
        "text", BytePairCodec.load(VOCABULARY).decode("token_ids").cast("string")
    ).collect()
    assert {row.doc_id: row.text for row in decoded_rows} == {
        doc_id: text or "" for doc_id, text in rows
    }
    assert all(
        row.n_tokens == len(row.token_ids) and row.score == "theirs"
        for row in decoded_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [])).count() == 0
