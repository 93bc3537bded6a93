from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from starwright.llm.inputs import read_table
from starwright.llm.merkle import DOCUMENT_FIELDS, MerkleManifest, proof_digest
from starwright.llm.queries import verified_documents
from starwright.llm.time_forward import sweep
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    assign_ids,
    random_text,
)
from tests.support import assert_rows

SCHEMA = pa.schema(
    zip(
        DOCUMENT_FIELDS, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    )
)


def digest(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_merkle_tree(nodes, fanout):
    """Return the root hash and each node's proof (its sibling hashes, bottom-up)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[start : start + fanout] for start in range(0, len(nodes), fanout)]
    root, parent_proofs = build_merkle_tree([digest(group) for group in groups], fanout)
    return root, [
        group[:i] + group[i + 1 :] + proof
        for group, proof in zip(groups, parent_proofs)
        for i in range(len(group))
    ]


def reference_proofs(rows, fanout=8):
    """Return (doc_id, leaf, subroot, root, proof digest) for every row."""
    languages = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_hash(row))
    )
    shards = [[row for row in sorted_rows if row[2] == lang] for lang in languages]
    trees = [
        build_merkle_tree([leaf_hash(row) for row in shard], fanout) for shard in shards
    ]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], leaf_hash(row), subroot, root, digest(leaf_proof + shard_proof))
        for shard, (subroot, leaf_proofs), shard_proof in zip(
            shards, trees, shard_proofs
        )
        for row, leaf_proof in zip(shard, leaf_proofs)
    ]


def frame(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_FIELDS, row)) for row in reversed(rows)], SCHEMA
    )
    conflicting_columns = (
        *CONFLICTING_COLUMNS,
        "leaf",
        "label",
        "shard",
        "size",
        "id",
        "epoch",
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit("other") for name in conflicting_columns}
    )


def make_shard_rows(sizes):
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    return [
        ((i * 7919) % 100_003, "web", lang, 1, str(i))
        for i, lang in enumerate(languages)
    ]


def listed(manifest):
    return manifest.proofs().withColumn("proof", proof_digest("proof"))


@pytest.mark.parametrize(
    ("sizes", "fanout"),
    [
        ({"en": 1}, 8),
        ({"en": 513}, 8),
        (
            {
                None: 1,
                "": 8,
                "Z": 9,
                "a": 64,
                "é": 65,
                "￿": 512,
                "🙂": 2,
                "de": 1,
                "fr": 4100,
            },
            8,
        ),
        ({str(i): 1 + i % 3 for i in range(70)} | {"hot": 130}, 2),
    ],
    ids=[
        "one leaf",
        "one shard",
        "trees of all heights",
        "a top tree of several epochs",
    ],
)
def test_digests_and_proofs_match_reference_tree(spread_out, tmp_path, sizes, fanout):
    rows = make_shard_rows(sizes)
    manifest = MerkleManifest.write(
        frame(spread_out, rows), str(tmp_path), fanout=fanout
    )
    assert_rows(listed(manifest), reference_proofs(rows, fanout))


def test_every_edge_case_row_gets_a_leaf_and_verifies(spark, tmp_path):
    rows = [
        (key, None, "en", None, text)
        for key, text in assign_ids([*EDGE_CASE_TEXTS, random_text(1, 200_000)]).items()
    ]
    rows += [
        rows[0],
        rows[0],
        (0, "web", None, 5, "other"),
        (None,) * 5,
        (None, "", "en", -1, ""),
    ]
    docs = frame(spark, rows)
    manifest = MerkleManifest.write(docs, str(tmp_path))
    assert_rows(listed(manifest), reference_proofs(rows))
    assert_rows(manifest.verify(docs).select("verified"), [(True,)] * len(rows))


def test_reopened_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    rows = [(key, "web", "en" if key % 3 else "de", 4, "Text") for key in range(30)]
    root = MerkleManifest.write(frame(spark, rows), str(tmp_path)).root
    changed_row = (1, "web", "en", 4, "text")
    current_df = frame(
        spark, [rows[0], changed_row, *rows[3:], (99, "web", "en", 3, "new")]
    )

    actual = collect_by_id(
        MerkleManifest(spark, str(tmp_path))
        .verify(current_df)
        .select("doc_id", "folded_root", "verified")
    )
    root_if_changed = reference_proofs([rows[0], changed_row, *rows[2:]])[0][3]
    all_verified = {key: (root, True) for key in range(30)}
    assert actual == all_verified | {
        1: (root_if_changed, False),
        2: (None, False),
        99: (None, False),
    }


def test_empty_input_has_no_root(spark, tmp_path):
    manifest = MerkleManifest.write(frame(spark, []), str(tmp_path))
    assert manifest.root is None and manifest.verify(frame(spark, [])).collect() == []


def test_incomplete_manifest_cannot_be_overwritten_or_read(spark, tmp_path):
    (tmp_path / "leaves").mkdir()
    with pytest.raises(FileExistsError):
        MerkleManifest.write(frame(spark, []), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        MerkleManifest(spark, str(tmp_path))


def test_sample_documents_pass_verification(spark, medium_dir):
    table = pq.read_table(
        f"{medium_dir}/documents.parquet", columns=list(DOCUMENT_FIELDS)
    )
    expected = reference_proofs([tuple(row.values()) for row in table.to_pylist()])
    docs = read_table(spark, medium_dir, "documents")
    assert_rows(
        verified_documents(docs, docs), [(*row, row[3], True) for row in expected]
    )


def test_sweep_merges_stored_and_newly_emitted_messages():
    visits = []

    def visit(label, inbox):
        visits.append((label[-1], len(inbox)))
        yield {"label": [0, 0, 0, 5] if label[-1] < 5 else [1, 0, 0, label[-1]]}

    outgoing = list(
        sweep(iter({"label": [0, 0, 0, node]} for node in (1, 1, 2, 5, 7)), visit)
    )
    assert visits == [(1, 2), (2, 1), (5, 3), (7, 1)]
    assert outgoing == [{"label": [1, 0, 0, 5]}, {"label": [1, 0, 0, 7]}]
