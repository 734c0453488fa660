"""The pipeline, stage by stage, on documents that are made up for the tests."""

import corpus_pipeline
from hearthlake.storage.scratch import materialize_to_parquet
from tests.llm import brute_force
from tests.llm.support import (
    replace_random_words,
    check_and_get_retained_ids,
    generate_text,
)
from tests.support import collect_dicts

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_produces_expected_output(spark, frame, ranks, rng, tmp_path):
    texts = [generate_text(rng, 150) for _ in range(200)]
    texts += [None, "123 !?", texts[0].upper(), replace_random_words(rng, texts[1], 1)]
    rows = [
        (n, text, "ka" if n % 9 else None, "hot" if n % 10 else None)
        for n, text in enumerate(texts)
    ]
    labels = frame(
        [(n, 1, 0) for n in range(50)] + [(None, None, None)],
        "doc_id long, quality int, toxic int",
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    documents = frame([*rows, rows[5]], DOCUMENT_SCHEMA)
    retained_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents, input_df = (
            materialize_to_parquet(stage(spark, documents, str(tmp_path)), name),
            documents,
        )
        retained_ids[name] = check_and_get_retained_ids(documents, input_df)
    assert retained_ids["language_id"] == sorted([*range(200), 5, 202, 203])
    assert retained_ids["exact_dedup"] == [*range(1, 200), 202, 203]
    assert retained_ids["near_dedup"] == [*range(1, 200), 202]
    assert (
        set(range(10, 200, 10)) < set(retained_ids["source_mixing"])
        and 75 < len(set(retained_ids["source_mixing"])) < 120
    )

    encode = brute_force.build_bpe_encoder(ranks)
    encoded_rows = collect_dicts(
        corpus_pipeline.tokenize(spark, documents, str(tmp_path))
    )
    assert sorted(row["doc_id"] for row in encoded_rows) == sorted(
        set(retained_ids["source_mixing"])
    )
    assert all(
        row["round_trip"] and row["token_ids"] == encode(texts[row["doc_id"]])
        for row in encoded_rows
    )


def test_mixing_retains_all_rows_when_target_weights_are_met(
    spark, frame, rng, tmp_path
):
    documents = frame(
        [(n, generate_text(rng, 30), "ka", f"site {n % 4}") for n in range(80)],
        DOCUMENT_SCHEMA,
    )
    labels = frame(
        [(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert check_and_get_retained_ids(
        corpus_pipeline.mix_sources(spark, documents, str(tmp_path)), documents
    ) == list(range(80))


def test_empty_input_produces_no_tokens(spark, frame, ranks, tmp_path):
    frame([], DOCUMENT_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    frame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .isEmpty()
    )
