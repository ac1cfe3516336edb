import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from spendlens.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_packing import (
    BYTE_LEVEL_TOKENIZER_PATH,
    validate_and_count_sequences,
    load_reference_tokenizer,
)
from tests.support import assert_same_rows, collect_rows

BENCHMARK_ITEM = generate_text("item", 30)


def generate_low_quality_text(seed: int) -> str:
    return generate_text(seed, 60).replace(" ", "$$$ ")


def write_corpus(corpus_dir, rows: list[tuple], labels: list[tuple]) -> str:
    def write_table(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")

    write_table("documents", rows, doc_id=pa.int64(), text=pa.string())
    write_table("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_table(
        "benchmark", [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    examples = [
        (n, generate_text(n, 60) if n % 2 else generate_low_quality_text(n))
        for n in range(100, 160)
    ]
    corpus_dir = write_corpus(tmp_path, examples, [(n, n % 2) for n, _ in examples])
    # This credential is fake.
    unredacted, redacted = (
        f"{generate_text(4, 40)} {value}"
        for value in ("password: hunter2222", "<SECRET>")
    )
    clean_rows = [(1, generate_text(1, 3000)), *dict.fromkeys(EDGE_CASE_ROWS[6:12])]
    dropped_rows_by_stage = [
        [(2, generate_low_quality_text(2)), *EDGE_CASE_ROWS[:6], *EDGE_CASE_ROWS[12:]],
        [(10, generate_text(1, 3000)), (11, generate_text(1, 2999)), EDGE_CASE_ROWS[7]],
        [(3, f"{generate_text(3, 100)} {BENCHMARK_ITEM}")],
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (4, unredacted), *sum(dropped_rows_by_stage, [])]
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    schema = docs_df.dtypes
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected = [
            *clean_rows,
            (4, redacted if stage_number == 4 else unredacted),
            *sum(dropped_rows_by_stage[stage_number:], []),
        ]
        assert docs_df.dtypes == schema
        actual = collect_rows(docs_df, "doc_id", "text", "n_chars")
        assert_same_rows(
            actual, [(doc_id, text, len(text)) for doc_id, text in expected]
        )

    packed_df = materialize(corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir))
    assert validate_and_count_sequences(packed_df, 1024) < packed_df.count()
    [[ids]] = collect_rows(packed_df.filter("doc_id = 4"), "ids")
    assert (
        load_reference_tokenizer(BYTE_LEVEL_TOKENIZER_PATH).decode(
            np.frombuffer(ids, "<u4")[:-1].tolist()
        )
        == redacted
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).count() == 0
