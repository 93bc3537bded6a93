"""Time-forward processing (Chiang et al., 1995): evaluate a graph by passing messages from earlier to later nodes.

Nodes are visited in label order, and a priority queue buffers each message until its target node is visited.
A label is a list of integers. The first is the node's epoch, and the first ``BLOCK_PREFIX_LENGTH`` identify its block.
Blocks in the same epoch must not send messages to each other, which lets Spark process them in parallel.

This is an external-memory priority queue. Its runs are Parquet tables partitioned by epoch, and Spark's sort, which
can spill to disk, merges an epoch's messages by label. Only intra-block messages are buffered in the task's heap.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwright.llm.runtime import Batches, map_batches, write_table
from starwright.operators.frames import union_all

BLOCK_PREFIX_LENGTH = 3

Label = list[int]
# A message holds the ``label`` of its target node and any of the queue's payload columns.
Message = dict[str, object]
NodeVisitor = Callable[[Label, list[Message]], Iterable[Message]]

_MESSAGES_PER_BATCH = 1024


class MessageQueue:
    """A queue of messages with a ``label`` and the ``payload`` columns, stored as runs in a new shared ``folder``."""

    def __init__(self, folder: str, payload: str) -> None:
        self._folder = folder
        self._schema = f"label array<bigint>, {payload}"
        self._runs: list[DataFrame] = []

    def attach(self, run: DataFrame) -> None:
        """Register an already persisted run. It must have an ``epoch`` column that matches its labels."""
        self._runs.append(run)

    def push(self, messages: DataFrame, name: str) -> None:
        """Write messages as a new run so that they survive executor loss."""
        messages_with_epoch = messages.withColumn("epoch", col("label")[0])
        self.attach(
            write_table(
                messages_with_epoch, f"{self._folder}/{name}", partition_by="epoch"
            )
        )

    def due(self, epoch: int) -> DataFrame:
        """Return the messages addressed to nodes in ``epoch``. Partition pruning skips all other epochs."""
        return union_all(
            run.where(col("epoch") == epoch).drop("epoch") for run in self._runs
        )

    def deliver(self, epoch: int, visit: NodeVisitor) -> DataFrame:
        """Call ``visit(label, inbox)`` for each node in ``epoch`` with messages. Return the messages for later epochs."""
        sorted_messages = (
            self.due(epoch)
            .repartition(F.slice("label", 1, BLOCK_PREFIX_LENGTH))
            .sortWithinPartitions("label")
        )
        arrow_schema = to_arrow_schema(StructType.fromDDL(self._schema))
        return map_batches(
            sorted_messages,
            _visit_nodes,
            self._schema,
            visit=visit,
            columns=arrow_schema,
        )


def mirror_label(label: Label) -> Label:
    """Convert a node's label between the forward and reverse sweeps. This function is its own inverse."""
    return [~part for part in label]


def sweep(stored_messages: Iterator[Message], visit: NodeVisitor) -> Iterator[Message]:
    """Visit nodes in label order and yield messages sent to other blocks. ``stored_messages`` must be sorted by label."""
    heap, tiebreaker = [], count()

    def enqueue(message: Message | None, from_storage: bool) -> None:
        if message:
            heappush(heap, (message["label"], next(tiebreaker), from_storage, message))

    enqueue(next(stored_messages, None), from_storage=True)
    while heap:
        label, inbox = heap[0][0], []
        while heap and heap[0][0] == label:
            _, _, from_storage, message = heappop(heap)
            inbox.append(message)
            if from_storage:
                enqueue(next(stored_messages, None), from_storage=True)
        for outgoing in visit(label, inbox):
            if outgoing["label"][:BLOCK_PREFIX_LENGTH] == label[:BLOCK_PREFIX_LENGTH]:
                enqueue(outgoing, from_storage=False)
            else:
                yield outgoing


def _visit_nodes(batches: Batches, visit: NodeVisitor, columns: pa.Schema) -> Batches:
    cross_block_messages = sweep(
        (message for batch in batches for message in batch.to_pylist()), visit
    )
    while messages := list(islice(cross_block_messages, _MESSAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(messages, columns)
