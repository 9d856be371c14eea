"""Validate each pipeline stage using the previous stage's output as its input."""

from collections import Counter

import corpus_pipeline
from tarmac.llm.queries import quality_verdicts
from tests.llm import brute_force
from tests.llm.corpora import CONFLICTING_COLUMNS
from tests.support import assert_same_rows, collect_rows


def test_each_stage_produces_expected_output(
    spark, corpus, texts, library_encoding, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        def run(session, docs, folder):
            stage_inputs.append(docs)
            return stage(session, docs, folder)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result_df = corpus_pipeline.run(spark, corpus)
    encoded = collect_rows(result_df.select("doc_id", "round_trips", "token_ids"))
    passthrough_columns = {*CONFLICTING_COLUMNS} & {*stage_inputs[0].columns} - {
        "token_ids",
        "n_tokens",
    }
    assert all(
        row.asDict()[name] == "extra"
        for row in result_df.collect()
        for name in passthrough_columns
    )
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, clean, deduped, near_deduped, mixed = (
        collect_rows(docs.select("doc_id", "text")) for docs in stage_inputs
    )
    assert (
        Counter(mixed)
        <= Counter(near_deduped)
        <= Counter(deduped)
        <= Counter(clean)
        <= Counter(raw)
        == Counter(texts)
    )

    assert not any(brute_force.text_statistics(text)[-1] for _, text in clean)
    passed_df = quality_verdicts(spark, corpus).where("kept").select("doc_id")
    assert_same_rows([row[:1] for row in clean], collect_rows(passed_df))
    assert_same_rows(
        [row[:1] for row in deduped],
        [row[:1] for row in brute_force.exact_duplicates(clean) if row[3]],
    )
    expected_ids = [
        row[:1] for row in brute_force.near_duplicates(deduped, 80) if row[3]
    ]
    assert_same_rows([row[:1] for row in near_deduped], expected_ids)
    assert not texts or 0 < len(mixed) < len(near_deduped)
    expected = [
        (doc_id, True, *library_encoding.encode_ordinary(text))
        for doc_id, text in mixed
    ]
    assert_same_rows(
        [(row.doc_id, row.round_trips, *row.token_ids) for row in encoded], expected
    )
