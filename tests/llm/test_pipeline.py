"""Test the corpus pipeline on synthetic documents with a targeted case for each stage."""

import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from leaksift.sources.folders import shared_root
from leaksift.sources.tables import SCHEMAS
from tests.llm.corpus import generate_prose, add_conflicting_columns
from tests.support.frames import create_arrow_table, create_df, rows


@pytest.fixture
def tables(tmp_path):
    question = generate_prose(random.Random(0), 40)
    pq.write_table(
        create_arrow_table([(1, question)], "item_id long, text string"),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        create_arrow_table([], SCHEMAS["documents"]), tmp_path / "documents.parquet"
    )
    return str(tmp_path), question


def test_each_stage_drops_only_expected_documents(spark, tables):
    rng, (input_dir, question) = random.Random(1), tables
    clean_texts = {
        doc_id: generate_prose(rng, 20_000 if doc_id == 7 else 80)
        for doc_id in [*range(48), None]
    }
    records = [
        (i, f"{clean_texts[i]}\nAll rights reserved.", None, f"site {i % 12}")
        for i in range(1, 48)
    ]
    records += [
        (0, clean_texts[0], "en", None),
        (0, clean_texts[0], "en", None),
        (None, clean_texts[None], "en", "site 1"),
    ]
    cases_by_stage = [
        {100: "buy### " * 90, 101: None, 102: ""},
        {200: "All rights reserved."},
        {300: clean_texts[1].lower(), 301: clean_texts[7] + " More."},
        {400: f"{generate_prose(rng, 100)} {question}"},
    ]
    records += [
        (doc_id, text, "en", "site 2")
        for cases in cases_by_stage
        for doc_id, text in cases.items()
    ]
    duplicates = dict.fromkeys(range(310, 322), clean_texts[2])
    records += [
        (doc_id, text, "en", f"site {doc_id % 12}")
        for doc_id, text in duplicates.items()
    ]
    cases_by_stage[2] |= duplicates

    for (_, stage), cases in zip(corpus_pipeline.STAGES, cases_by_stage):
        result = stage(
            spark,
            add_conflicting_columns(create_df(spark, records, SCHEMAS["documents"])),
            input_dir,
        )
        assert result.dtypes == create_df(spark, [], SCHEMAS["documents"]).dtypes
        input_records, records = records, rows(result)
        assert {record[0] for record in input_records} - {
            record[0] for record in records
        } == set(cases)
    assert len(records) == len(clean_texts)
    assert {doc_id: (text, n_chars) for doc_id, text, _, _, n_chars in records} == {
        doc_id: (text, len(text)) for doc_id, text in clean_texts.items()
    }

    mixed = rows(
        corpus_pipeline.mix_sources(
            spark,
            add_conflicting_columns(create_df(spark, records, SCHEMAS["documents"])),
            input_dir,
        )
    )
    assert all(
        clean_texts[row[0]].startswith(row[1]) and len(row[1].split()) == row[-1]
        for row in mixed
    )
    assert sum(row[-1] for row in mixed) == pytest.approx(
        1.5 * (20_000 + 48 * 80), abs=7
    )


def test_handles_empty_input(spark, tables):
    assert rows(corpus_pipeline.run(spark, tables[0])) == []


def test_full_run_mixes_clean_documents_and_removes_intermediate_output(spark, tables):
    rng, (input_dir, question) = random.Random(2), tables
    clean_texts = {doc_id: generate_prose(rng, 80) for doc_id in range(40)}
    texts = clean_texts | {
        100: "buy### " * 90,
        101: None,
        300: clean_texts[3],
        400: f"{generate_prose(rng, 60)} {question}",
    }
    records = [(doc_id, text, "en", "only site") for doc_id, text in texts.items()]
    pq.write_table(
        create_arrow_table(records, SCHEMAS["documents"]),
        f"{input_dir}/documents.parquet",
    )
    mixed = rows(
        corpus_pipeline.run(spark, input_dir).select("doc_id", "text", "epoch", "taken")
    )
    assert {
        doc_id: text for doc_id, text, epoch, _ in mixed if epoch == 0
    } == clean_texts
    assert sum(taken for *_, taken in mixed) == 1.5 * 40 * 80
    assert not any(
        shared_root(spark).glob(f"{name}-*") for name, _ in corpus_pipeline.STAGES
    )
