"""A Merkle manifest of a dataset: a root digest that commits to every row, and an inclusion proof for each row.

The rows of each shard, such as a language, are the leaves of a tree whose root is the shard's subroot. The subroots
are the leaves of the top tree. Digests are lower-case hex SHA-256, and a node hashes its children's digests as text.

The trees are evaluated by time-forward processing. In the forward pass, each node reads its children's digests
from the queue and sends its own to its parent. It also sends its child list to its own mirrored label, and those
lists form the persisted tree. In the reverse pass, each node receives its proof up to the root, prepends each
child's siblings, and forwards the result to that child. A task holds at most one block of a tree at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    bitwise_not,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    split,
    struct,
    substring_index,
    transform,
)

from starwright.llm.files import require_empty_folder
from starwright.llm.inputs import quoted_col
from starwright.llm.runtime import get_shuffle_partitions, store, workspace, write_table
from starwright.llm.time_forward import Label, Message, MessageQueue, mirror_label
from starwright.operators.frames import literal_table
from starwright.operators.grouping import skew_safe_join
from starwright.operators.ordered import assign_surrogate_keys
from starwright.sources.notes import MetadataStore
from starwright.sources.scratch import make_scratch_folder

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
LEVELS_PER_EPOCH = 2

# A label is (epoch, tree, block, level, index). Shard trees are numbered from 0, and leaves are on level 0.
_TREE, _INDEX = 1, 4
_TOP_TREE_ID = -1
# Destination label for the results of the reverse pass, whose epochs are negative.
_OUTBOX_LABEL = [0]

_HEADER_NAME = "manifest"
_LEAVES_SCHEMA = (
    "doc_id bigint, shard string, leaf string, label array<bigint>, size bigint"
)
_UPWARD_MESSAGE_SCHEMA = (
    "size bigint, senders array<array<bigint>>, digests array<string>"
)
_DOWNWARD_MESSAGE_SCHEMA = (
    "doc_id bigint, leaf string, claimed string, subroot string, steps string"
)


@dataclass(frozen=True)
class _ForestLayout:
    """The dimensions of all trees, used to compute the label of each node's parent."""

    fanout: int
    shards: int
    largest_shard: int

    @property
    def shard_epochs(self) -> int:
        return max(self._epochs_for(self.largest_shard), 1)

    @property
    def epochs(self) -> int:
        return self.shard_epochs + self._epochs_for(self.shards)

    def send_digest(self, label: Label, inbox: list[Message]) -> Iterator[Message]:
        """Send a node's digest to its parent in the forward pass. A leaf's inbox holds only its own digest."""
        _, tree, _, level, index = label
        size = inbox[0]["size"]
        digest = inbox[0]["digests"][0]
        if level:
            inbox.sort(
                key=lambda child: (
                    child["senders"][0][_TREE],
                    child["senders"][0][_INDEX],
                )
            )
            children = {
                column: [child[column][0] for child in inbox]
                for column in ("senders", "digests")
            }
            digest = sha256("".join(children["digests"]).encode()).hexdigest()
            yield {"label": mirror_label(label), **children}

        if size > self.fanout**level:
            parent = self._label(tree, level + 1, index // self.fanout)
        elif tree != _TOP_TREE_ID and self.shards > 1:
            parent = self._label(_TOP_TREE_ID, 1, tree // self.fanout)
            size = self.shards
        else:
            parent = [self.epochs]
        yield {"label": parent, "size": size, "senders": [label], "digests": [digest]}

    def _label(self, tree: int, level: int, index: int) -> Label:
        epoch, height = divmod(level - 1, LEVELS_PER_EPOCH)
        block = index // self.fanout ** (LEVELS_PER_EPOCH - 1 - height)
        return [
            epoch + (self.shard_epochs if tree == _TOP_TREE_ID else 0),
            tree,
            block,
            level,
            index,
        ]

    def _epochs_for(self, num_leaves: int) -> int:
        return next(
            epochs
            for epochs in count()
            if self.fanout ** (epochs * LEVELS_PER_EPOCH) >= num_leaves
        )


class MerkleManifest:
    """A Merkle manifest stored in a folder. ``root`` is None if the manifest has no rows."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._header = MetadataStore(spark, self._folder).read(_HEADER_NAME)
        if not self._header:
            raise FileNotFoundError(f"{folder} holds no complete manifest")
        self.root: str | None = self._header["root"]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        id_column: str = "doc_id",
        shard_column: str = "lang",
        fanout: int = FANOUT,
    ) -> MerkleManifest:
        """Hash the ``fields`` of every row and write the manifest to a new folder.

        Leaves are sorted by id and shards by the bytes of their string value, both ascending with nulls first.
        Every row becomes a leaf, including duplicates and rows with a null id; rows that share an id are sorted
        by leaf digest. Texts are hashed in full, null and empty strings hash differently, and other columns are
        ignored. Nodes are grouped ``fanout`` per parent, allowing a smaller last group, until one node remains.
        """
        if fanout < 2:
            raise ValueError("a node needs room for two children")
        spark = docs.sparkSession
        folder = folder.rstrip("/")
        require_empty_folder(spark, folder)
        with workspace(spark) as materialize:
            hashed = docs.select(
                quoted_col(id_column).cast("bigint").alias("doc_id"),
                quoted_col(shard_column).cast("string").alias("shard"),
                leaf_digest(fields).alias("leaf"),
                monotonically_increasing_id().alias("copy"),
            )
            labelled, layout = _label_leaves(materialize(hashed), fanout)
            leaves = write_table(labelled, f"{folder}/leaves")

        queue = MessageQueue(f"{folder}/nodes", _UPWARD_MESSAGE_SCHEMA)
        queue.attach(
            leaves.selectExpr("label", "size", "array(leaf) AS digests", "0 AS epoch")
        )
        for epoch in range(layout.epochs):
            queue.push(queue.deliver(epoch, layout.send_digest), f"sent_in={epoch}")
        root_row = queue.due(layout.epochs).first()

        header = {
            "fields": list(fields),
            "id_column": id_column,
            "epochs": layout.epochs,
        }
        MetadataStore(spark, folder).write(
            _HEADER_NAME,
            header
            | {
                "root": root_row and root_row.digests[0],
                "top": root_row and root_row.senders[0],
            },
        )
        return cls(spark, folder)

    def proofs(self) -> DataFrame:
        """Return each leaf's inclusion proof as (doc_id, leaf, subroot, root, proof).

        A proof has one step per level from the leaf up to the root. Each step holds the concatenated digests
        of the ``left`` siblings and of the ``right`` siblings.
        """
        return self._send_proofs(self._leaves().select("doc_id", "leaf", "label")).drop(
            "claimed"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return ``proofs`` plus a ``folded_root`` recomputed from each current document and a ``verified`` flag.

        Each leaf is checked against a row with the same digest if one exists, and otherwise against the row with
        the same id and the smallest digest. If neither exists, ``folded_root`` is null. Ids missing from the
        manifest get a row with a null leaf. Both cases fail verification.
        """
        id_column = quoted_col(self._header["id_column"]).cast("bigint").alias("doc_id")
        fields = self._header["fields"]
        # Wrap the id in a struct to make joins on it null-safe.
        current_digests = store(
            docs.select(
                struct(id_column).alias("id"), leaf_digest(fields).alias("leaf")
            )
        )
        manifest_leaves = self._leaves().withColumn("id", struct("doc_id"))
        min_digests = current_digests.groupBy("id").agg(F.min("leaf").alias("smallest"))
        matched = skew_safe_join(
            manifest_leaves,
            current_digests.selectExpr("leaf", "leaf AS equal").distinct(),
            "leaf",
            "left",
        )
        leaves_to_verify = skew_safe_join(matched, min_digests, "id", "left").select(
            "doc_id", "leaf", "label", coalesce("equal", "smallest").alias("claimed")
        )
        recomputed = self._send_proofs(leaves_to_verify).withColumn(
            "folded_root", compute_root_from_proof(col("claimed"), "proof")
        )
        unmatched = min_digests.join(manifest_leaves, "id", "left_anti").select(
            "id.doc_id", self._root_column()
        )
        is_verified = coalesce(col("folded_root") == col("root"), lit(False))
        return (
            recomputed.drop("claimed")
            .unionByName(unmatched, allowMissingColumns=True)
            .withColumn("verified", is_verified)
        )

    def _leaves(self) -> DataFrame:
        return self._spark.read.schema(_LEAVES_SCHEMA).parquet(f"{self._folder}/leaves")

    def _root_column(self) -> Column:
        return lit(self.root).cast("string").alias("root")

    def _send_proofs(self, leaves: DataFrame) -> DataFrame:
        """Run the reverse pass. Proofs are shuffled once per block and reach their leaves within that block's task."""
        spark = self._spark
        queue = MessageQueue(make_scratch_folder(self._spark), _DOWNWARD_MESSAGE_SCHEMA)
        nodes = spark.read.schema(
            f"label array<bigint>, {_UPWARD_MESSAGE_SCHEMA}, epoch bigint"
        ).parquet(f"{self._folder}/nodes")
        seed_messages = [
            (mirror_label(root_label), self.root, "", ~root_label[0])
            for root_label in [self._header["top"]]
            if root_label
        ]
        queue.attach(nodes.select("label", "senders", "digests", "epoch"))
        queue.attach(
            literal_table(
                spark,
                seed_messages,
                "label array<bigint>, subroot string, steps string, epoch bigint",
            )
        )
        queue.attach(
            leaves.withColumns(
                {"label": transform("label", bitwise_not), "epoch": lit(~0)}
            )
        )
        for epoch in reversed(range(1, self._header["epochs"])):
            queue.push(queue.deliver(~epoch, _propagate_proof_suffixes), str(epoch))

        def parse_step(step: Column) -> Column:
            left, right = (substring_index(step, "*", side) for side in (1, -1))
            return struct(left.alias("left"), right.alias("right"))

        proof = transform(array_remove(split("steps", "/"), ""), parse_step).alias(
            "proof"
        )
        leaf_proofs = queue.deliver(~0, _propagate_proof_suffixes)
        return leaf_proofs.select(
            "doc_id", "leaf", "subroot", self._root_column(), proof, "claimed"
        )


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<value>``, or as ``-`` if null."""
    values = (quoted_col(field).cast("string") for field in fields)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof alone, without reading the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda acc, step: sha2(concat(step["left"], acc, step["right"]), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def _label_leaves(hashed: DataFrame, fanout: int) -> tuple[DataFrame, _ForestLayout]:
    """Add each leaf's label and tree ``size``. Ranking is global, so no shard has to fit in a single task."""
    ranked = assign_surrogate_keys(
        hashed, ["shard", "doc_id", "leaf", "copy"], "rank", start=0
    )
    shard_ranges = ranked.groupBy("shard").agg(
        F.min("rank").alias("first"), F.count("*").alias("size")
    )
    trees = assign_surrogate_keys(shard_ranges, ["shard"], "tree", start=0)
    num_shards, max_shard_size = trees.agg(F.count("*"), F.max("size")).first()

    # Salted join: replicate each shard's row once for every salt value its leaves use.
    num_salts = get_shuffle_partitions(hashed.sparkSession)
    join_key = struct("shard", (col("rank") % num_salts).alias("salt")).alias("place")
    salted_trees = trees.withColumn(
        "rank", explode(expr(f"sequence(first, first + least(size, {num_salts}) - 1)"))
    )
    joined = ranked.select("*", join_key).join(
        salted_trees.select(join_key, "tree", "first", "size").hint("shuffle_hash"),
        "place",
    )
    label = f"array(0, tree, (rank - first) div {fanout**LEVELS_PER_EPOCH}, 0, rank - first) AS label"
    return joined.selectExpr("doc_id", "shard", "leaf", label, "size"), _ForestLayout(
        fanout, num_shards, max_shard_size or 0
    )


def _propagate_proof_suffixes(label: Label, inbox: list[Message]) -> Iterator[Message]:
    """Process a node in the reverse pass. Its inbox holds its own stored record and its parent's message.

    ``steps`` is a serialized proof. Each step ends with ``/``, and ``*`` stands in for the node on the path.
    """
    node = {
        column: value
        for message in inbox
        for column, value in message.items()
        if value is not None
    }
    if "leaf" in node:
        yield node | {"label": _OUTBOX_LABEL}
        return
    digests = node["digests"]
    in_top_tree = ~label[_TREE] == _TOP_TREE_ID
    for index, child in enumerate(node["senders"]):
        steps = "".join(
            [*digests[:index], "*", *digests[index + 1 :], "/", node["steps"]]
        )
        yield {
            "label": mirror_label(child),
            "subroot": digests[index] if in_top_tree else node["subroot"],
            "steps": steps,
        }
