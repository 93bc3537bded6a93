import math
import re
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from starwright.llm import queries
from starwright.llm.quality import filter_by_quality, score_quality, train_quality_model
from starwright.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble, evaluate_rule
from starwright.llm.text_statistics import STATISTIC_NAMES, compute_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    physical_plan,
    random_text,
    load_sample_texts,
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_small_ensemble_learns_interaction_and_spark_scores_match_numpy(spark):
    names = ["a", "b", "c", "noise"]
    features = np.random.default_rng(0).random((4000, 4))
    targets = (
        (features[:, 0] > 0.5) & (features[:, 1] < 0.4) | (features[:, 2] > 0.9)
    ).astype(float)
    model = fit_rule_ensemble(features[:3000], targets[:3000], names)
    assert (
        2 <= len(model.rules) <= 60
        and RuleEnsemble.from_json(model.to_json()) == model
        and " and " in str(model)
    )

    test_features = dict(zip(names, features[3000:].T))
    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, test_features.get) for rule, weight in model.rules
    )
    scores = [
        row[0]
        for row in spark.createDataFrame(pa.table(test_features))
        .select(model.probability())
        .collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert np.mean((log_odds > 0) == targets[3000:]) > 0.97


def compute_text_statistics(*texts):
    return [
        dict(zip(STATISTIC_NAMES, row, strict=True))
        for row in compute_statistics(pa.array(texts, pa.binary()))
    ]


def test_statistics_cover_full_text():
    empty_stats, long_stats = compute_text_statistics(
        b"", b"ab " * 100_000 + b"\n" + b"#" * 299_999
    )
    assert empty_stats == dict.fromkeys(STATISTIC_NAMES, 0)
    assert (
        long_stats["symbols"] == pytest.approx(0.5, abs=1e-5)
        and long_stats["distinct_words"] == 2 / 100_001
    )


def reference_statistics(text):
    """Compute every statistic directly from its definition, using regular expressions."""
    text = text if isinstance(text, bytes) else (text or "").encode()
    words = re.findall(rb"\S+", text)
    lines = re.findall(rb"\S(?:[^\r\n]*\S)?", text)
    char_classes = {
        "lower_case": rb"[a-z]",
        "upper_case": rb"[A-Z]",
        "digits": rb"\d",
        "white_space": rb"\s",
        "stops": rb"[.,;:]",
        "exclamations": rb"[!?]",
        "symbols": rb"[#-&*+<->@\[-`{-~]",
        "non_ascii": rb"[\x80-\xff]",
    }
    return {
        name: len(re.findall(pattern, text)) / (len(text) or 1)
        for name, pattern in char_classes.items()
    } | {
        "log_words": math.log1p(len(words)),
        "word_length": len(text) / (len(words) or 1),
        "distinct_words": len(set(words)) / (len(words) or 1),
        "doubled_words": sum(a == b for a, b in pairwise(words)) / (len(words) or 1),
        "words_per_line": len(words) / (len(lines) or 1),
        "distinct_lines": len(set(lines)) / (len(lines) or 1),
        "finished_lines": sum(line[-1] in b'.?"' for line in lines) / (len(lines) or 1),
    }


@settings(deadline=None, database=None)
@for_all(
    st.lists(
        st.lists(st.sampled_from(b'aaB. ?"\n\r\t\x0b\x0c\x1c\x00\x85\xff')).map(bytes)
    )
)
def test_words_and_lines_do_not_cross_text_boundaries_in_a_batch(texts):
    assert compute_text_statistics(*texts) == [
        pytest.approx(reference_statistics(text)) for text in texts
    ]


def test_sample_document_statistics_and_scores_match_reference(spark, medium_dir):
    texts = load_sample_texts(medium_dir)
    model = queries.build_quality_model(spark, medium_dir)
    encoded = [(text or "").encode() for text in [*texts.values(), *EDGE_CASE_TEXTS]]
    assert compute_text_statistics(*encoded) == [
        pytest.approx(reference_statistics(text)) for text in encoded
    ]

    def reference_score(stats):
        matched_weights = (
            weight
            for rule, weight in model.rules
            if all(
                (stats[name] > threshold) == is_above
                for name, is_above, threshold in rule
            )
        )
        return 1 / (1 + math.exp(-model.intercept - sum(matched_weights)))

    scores = dict(
        queries.quality_scores(spark, medium_dir).select("doc_id", "score").collect()
    )
    assert scores == pytest.approx(
        {
            key: reference_score(reference_statistics(text))
            for key, text in texts.items()
        }
    )


def test_training_and_scoring_handle_edge_case_rows(spark):
    # The all-caps texts are synthetic spam for this test.
    texts = assign_ids(
        [
            *(
                random_text(seed, 50) if seed % 2 else "BUY!! " * seed
                for seed in range(1, 81)
            ),
            *EDGE_CASE_TEXTS,
        ]
    )
    ids, docs = list(texts), documents(spark, texts)
    label_rows = [(key, 1 - i % 2) for i, key in enumerate(ids[:60])]
    label_rows += [*label_rows[:5], (None, 1), (ids[70], None), (5, 1)]
    model = train_quality_model(docs, labels(spark, label_rows), max_rows=50)

    scored = score_quality(docs, model).collect()
    assert len(scored) == docs.count() and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if not row.text}) == 1
    assert {row.doc_id for row in scored if row.predicted} & set(ids[:80]) == set(
        ids[:80:2]
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == sum(
        row.predicted for row in scored
    )
    assert physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_score_is_constant_without_both_label_classes(spark):
    empty_docs = documents(spark, {})
    docs = documents(spark, {1: "a", 2: "b"})
    assert train_quality_model(empty_docs, labels(spark, [])) == RuleEnsemble(0.0)
    assert score_quality(empty_docs, RuleEnsemble(0.0)).isEmpty()
    model = train_quality_model(docs, labels(spark, [(1, 1), (2, 1)]))
    assert {round(row.score, 6) for row in score_quality(docs, model).collect()} == {
        0.75
    }


def test_held_out_labels_are_predicted_and_do_not_leak_into_training(
    spark, medium_dir, tmp_path
):
    label_rows = pq.read_table(f"{medium_dir}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in label_rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0
    }
    scores = collect_by_id(queries.quality_scores(spark, medium_dir))
    assert all(
        scores[row["doc_id"]][0] == (row["doc_id"] in held_out) for row in label_rows
    )
    assert np.mean([scores[key][2] == label for key, label in held_out.items()]) >= 0.95

    flipped = [
        row | {"quality": 1 - row["quality"]} if row["doc_id"] in held_out else row
        for row in label_rows
    ]
    pq.write_table(pa.Table.from_pylist(flipped), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{medium_dir}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert collect_by_id(queries.quality_scores(spark, str(tmp_path))) == scores
