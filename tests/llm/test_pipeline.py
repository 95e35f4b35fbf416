"""Tests for the pipeline on injected cases and for behaviour common to all queries. Toxic text is synthetic."""

import re
import zlib
from unittest.mock import Mock

import pytest

import corpus_pipeline
from holdfast import runtime
from holdfast.llm import license_scan, queries, secret_scan
from holdfast.llm.__main__ import main
from holdfast.llm.packing import build_sequences
from holdfast.llm.tables import stored
from tests.helpers import final_plan, running_ahead, sample_dir
from tests.llm.corpus import make_docs, ids_and_texts, edge_case_rows, generate_text

QUERIES = {query.__name__: query for query in (*queries.QUERIES, corpus_pipeline.run)}


def write_corpus(spark, data_dir, documents=(), labels=(), benchmark=()):
    tables = {
        "documents": make_docs(spark, documents),
        "labels": runtime.local_frame(spark, labels, "doc_id long, toxic int"),
        "benchmark": runtime.local_frame(spark, benchmark, "item_id long, text string"),
        "embeddings": runtime.local_frame(
            spark, [], "vec_id long, embedding array<float>"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    footer = "\nsubscribe\nto our\nnewsletter"
    documents = [
        (i, generate_text(i, 60) + (" dunce" if i < 30 else footer)) for i in range(200)
    ]
    documents += [
        (200, generate_text(200, 2000)),
        (201, generate_text(200, 2001)),
        (202, f"{generate_text(202, 50)} {generate_text(999, 30)}"),
    ]
    labels = [(i, int(i < 30)) for i in range(5, 200)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        documents + edge_case_rows(),
        labels,
        [(1, generate_text(999, 30))],
    )

    docs = queries.read_table(spark, data_dir, "documents")
    remaining_ids = set(range(203))
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(30), [], [201], [202]]
    ):
        docs = stored(stage(spark, docs, data_dir), name)
        remaining_ids = remaining_ids - set(removed_ids)
        rows = ids_and_texts(docs)
        assert sorted(i for i, _ in rows if i in range(203)) == sorted(remaining_ids)
    assert [i for i, text in rows if footer in (text or "")] == [30]

    first_pieces = corpus_pipeline.run(spark, data_dir).where("start = 0").collect()
    assert sorted(str(piece.doc_id) for piece in first_pieces) == sorted(
        str(i) for i, _ in rows
    )


def test_packing_stage_persists_token_ids(spark):
    docs = make_docs(
        spark, [(1, generate_text(1, 2000)), (2, generate_text(2, 30)), (3, None)]
    )
    packed_df = stored(corpus_pipeline.pack_sequences(spark, docs, ""), "packing")
    ids_by_sequence = {
        row.sequence_id: row.ids for row in build_sequences(packed_df).collect()
    }
    checksums = {
        (row.doc_id, row.start): row.ids_crc32
        for row in queries.build_packing_plan(docs).collect()
    }
    for piece in packed_df.collect():
        assert (
            ids_by_sequence[piece.sequence_id][
                4 * piece.offset : 4 * (piece.offset + piece.length)
            ]
            == piece.ids
        )
        assert (
            zlib.crc32(piece.ids)
            == piece.ids_crc32
            == checksums.pop((piece.doc_id, piece.start))
        )
    assert not checksums


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("empty"))
    with running_ahead(
        request, lambda name: QUERIES[name](spark, data_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize(
    "module, query",
    [(secret_scan, queries.secret_scan), (license_scan, queries.license_scan)],
)
def test_scans_read_documents_once_and_run_in_jvm(spark, monkeypatch, module, query):
    spy = Mock(wraps=runtime.materialize)
    monkeypatch.setattr(module, "materialize", spy)
    plans = final_plan(query(spark, sample_dir("sf0.001"))) + final_plan(
        *spy.call_args.args
    )
    assert spy.call_count == plans.count("FileScan") == 1
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plans)


def test_cli_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    arguments = [
        "line_dedup",
        "--data",
        sample_dir("sf0.001"),
        "--output",
        str(tmp_path / "result"),
    ]
    main(arguments)
    assert spark.read.parquet(arguments[-1]).count() == 200
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(arguments)
