import random
from collections import Counter

import corpus_pipeline
from tests.llm.corpus import create_documents_df, apply_random_edits, generate_words
from tripwell.session import materialize


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(0)
    texts = [generate_words(rng, 100) for _ in range(120)]
    clean_rows = [
        (doc_id, " ".join(words), "aa", "ab"[doc_id < 10])
        for doc_id, words in enumerate(texts)
    ]
    clean_rows.append((None, " ".join(generate_words(rng, 20_000)), None, None))
    unidentified_rows = [
        (200, None, "aa", "a"),
        (201, "", None, "a"),
        (202, "λόγος " * 80, None, "a"),
    ]
    exact_duplicates = [(300, "\n".join(texts[0]), "aa", "a"), clean_rows[1]]
    near_duplicates = [(400, " ".join(apply_random_edits(rng, texts[2], 1)), "aa", "a")]
    docs = create_documents_df(
        spark,
        clean_rows + unidentified_rows + exact_duplicates + near_duplicates,
        "lang",
        "source",
    )

    results = [docs]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    *intermediate_dfs, packed_df = results[1:]
    assert all(df.dtypes == docs.dtypes for df in intermediate_dfs)

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    identified_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        count_ids(df.collect()) for df in intermediate_dfs
    )
    assert identified_ids == count_ids(clean_rows + exact_duplicates + near_duplicates)
    assert exact_dedup_ids == count_ids(clean_rows + near_duplicates)
    assert near_dedup_ids == count_ids(clean_rows)
    assert mixed_ids.keys() < near_dedup_ids.keys() and max(mixed_ids.values()) > 1
    assert count_ids(packed_df.where("piece = 0").collect()) == mixed_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_documents_df(spark, [], "lang", "source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    packed_df = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert packed_df.count() == 0 and {"sequence_id", "offset"} < set(packed_df.columns)
