"""End-to-end tests for the corpus pipeline. The injected insults and addresses are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, read_sample_rows


def write_corpus(folder: Path, rows: list[tuple], labels: pa.Table) -> str:
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    )
    records = [
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
        | dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    pq.write_table(labels, folder / "labels.parquet")
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path, out):
    sample = [
        (doc_id + 100, *rest)
        for doc_id, *rest in read_sample_rows(
            medium_dir, "documents", "doc_id", "text", "lang"
        )
    ]
    toxic_by_id = {
        doc_id + 100: label
        for doc_id, label in read_sample_rows(medium_dir, "labels", "doc_id", "toxic")
    }
    first, second, third = sorted(
        (row for row in sample if toxic_by_id.get(row[0]) == 0),
        key=lambda row: -len(row[1]),
    )[:3]
    injected = [
        (5_001, first[1][:300] + " you stup1d, w0rthless idiot"),
        (5_002, second[1]),
        (5_003, second[1] + " the end"),
        (5_004, third[1][:300] + " to Xyzzy ann@post.example or +1 (555) 010-9999."),
    ]
    labels = pa.table(
        {"doc_id": list(toxic_by_id), "toxic": list(toxic_by_id.values())}
    )
    batches_df = corpus_pipeline.run(
        spark,
        write_corpus(tmp_path, [*sample, *injected, *EDGE_CASE_ROWS], labels),
        out,
    )

    outputs = [
        pq.read_table(Path(out, name)) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    identified_ids, non_toxic_ids, deduped_ids, sanitised_ids = (
        set(table["doc_id"].to_pylist()) for table in outputs
    )
    assert all(
        table.schema.names == pq.read_schema(tmp_path / "documents.parquet").names
        for table in outputs
    )
    assert identified_ids >= {
        row[0] for row in sample + injected
    } and identified_ids.isdisjoint(range(4))
    assert (
        5_001 not in non_toxic_ids
        and sum(
            toxic_by_id.get(doc_id) == 0 for doc_id in identified_ids - non_toxic_ids
        )
        <= 5
    )
    assert second[0] in deduped_ids and {5_002, 5_003} <= non_toxic_ids - deduped_ids
    assert (
        len(set(outputs[2]["text"].to_pylist())) == len(outputs[2]) == len(outputs[3])
    )

    rows_by_id = {row["doc_id"]: row for row in outputs[3].to_pylist()}
    assert rows_by_id[5_004]["text"].endswith(" to [REMOVED] [EMAIL] or [PHONE].")
    assert all(
        row["n_chars"] == len(row["text"]) and "@" not in row["text"]
        for row in rows_by_id.values()
    )
    assert {
        row[name] for row in rows_by_id.values() for name in CONFLICTING_COLUMN_NAMES
    } == {"mine"}
    assert {row.doc_id for row in batches_df.collect()} == sanitised_ids == deduped_ids
    assert (
        batches_df.filter("size(input_ids) = padded_length").count()
        == batches_df.count()
    )


def test_handles_empty_corpus(spark, tmp_path):
    labels = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}).empty_table()
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], labels)).collect() == []
    )
