import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest

from starwright.llm import queries, suffix_dedup
from starwright.llm.suffix_dedup import (
    concat_remaining_text,
    remove_duplicate_substrings,
)
from starwright.llm.suffixes import MODULUS, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    assign_ids,
    random_text,
    load_sample_texts,
)


def expected_dedup_results(texts, width):
    """Compute each document's byte length, removed spans and remaining pieces by brute force over all windows."""
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed_mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [match.span() for match in re.finditer(b"x+", removed_mask)]
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id] = (
            len(data),
            spans,
            [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])],
        )
    return results


@pytest.mark.parametrize(("size", "modulus"), [(900, MODULUS), (40, 101)])
def test_sort_suffixes_handles_hash_collisions(size, modulus):
    for seed in range(4):
        text = np.random.default_rng(seed).integers(0, 2, size).astype(np.uint8)
        lengths = np.minimum(size - np.arange(size), 12)
        group_offsets = np.array([0, 1, size // 3, size])
        order, lcp = sort_suffixes(
            text, np.arange(size), lengths, group_offsets, modulus
        )
        suffixes = [text[start : start + 12].tobytes() for start in range(size)]
        for first, end in pairwise(group_offsets):
            assert order[first:end].tolist() == sorted(
                range(first, end), key=suffixes.__getitem__
            )
            expected_lcp = [
                len(os.path.commonprefix([suffixes[a], suffixes[b]]))
                for a, b in pairwise(order[first:end])
            ]
            assert lcp[first:end].tolist() == [-1, *expected_lcp]


def test_removed_spans_match_brute_force(spread_out):
    long_text = random_text(1, 30_000)
    passage = random_text(2, 40)
    line = random_text(3, 11)
    letters = "".join(random.Random(0).choices("abcdefgh", k=300))
    texts = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *(
                letters[:60],
                letters[60:120],
                letters[:120],
                f"<{letters[:99]}>",
                f"<{letters[:100]}>",
            ),
            *(
                long_text,
                long_text,
                long_text[70_000:90_000] + passage + long_text[:500],
            ),
            *(
                "ab" * 40_000,
                "z" + "ab" * 70 + "z" + "abc" * 90,
                "語" * 200,
                "誠" + "語" * 50 + "誤",
            ),
            *(
                f"{random_text(n, n % 9)} {passage} {random_text(n % 5, 30)} {line} {random_text(n, 20)}"
                for n in range(80)
            ),
        ]
    )
    deduped_df = remove_duplicate_substrings(
        documents(spread_out, texts), slice_fragments=8
    )
    expected = expected_dedup_results(texts, 100)
    assert collect_by_id(
        deduped_df.withColumn("text", concat_remaining_text("pieces"))
    ) == {
        doc_id: (*result, "".join(piece.decode(errors="ignore") for piece in result[2]))
        for doc_id, result in expected.items()
    }


@pytest.mark.parametrize("width", [1, 14])
def test_dense_repeats_match_brute_force_with_custom_width(spark, width):
    rng = random.Random(width)
    parts = ["a", "b", "ab" * 9, "b" * 17, "aab" * 7, "c"]
    texts = assign_ids(
        [
            "".join(rng.choices(parts, [30, 30, 1, 1, 1, 1], k=rng.randrange(150)))
            for _ in range(60)
        ]
    )
    assert collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), width, slice_fragments=50)
    ) == expected_dedup_results(texts, width)


def test_common_line_in_distinct_contexts_is_not_expanded_into_windows(
    spark, monkeypatch
):
    window_counts = []
    original_single_windows = suffix_dedup._single_windows

    def spy_single_windows(spans, min_bytes):
        window_counts.append(original_single_windows(spans, min_bytes).count())
        return original_single_windows(spans, min_bytes)

    monkeypatch.setattr(suffix_dedup, "_single_windows", spy_single_windows)
    rng = random.Random(0)
    line = rng.randbytes(40).hex()
    texts = [
        f"{rng.randbytes(50).hex()}{line}{rng.randbytes(50).hex()}" for _ in range(150)
    ]
    texts = assign_ids(
        [*texts, *(text[i : i + 170] for i, text in enumerate(texts[:100]))]
    )
    assert collect_by_id(
        remove_duplicate_substrings(documents(spark, texts), slice_fragments=8)
    ) == expected_dedup_results(texts, 100)
    assert window_counts == [0]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, {})).isEmpty()


def test_repeated_passages_matches_brute_force_on_sample_documents(spark, small_dir):
    assert collect_by_id(queries.repeated_passages(spark, small_dir)) == {
        doc_id: (
            size,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(b"".join(pieces)).hexdigest(),
        )
        for doc_id, (size, spans, pieces) in expected_dedup_results(
            load_sample_texts(small_dir), 100
        ).items()
    }
