"""Format conversations as prefix trees, so that shared leading turns are trained on once.

Conversations arrive in the depth-first order of their prefix tree. A task can therefore build trees
in one pass, tracking only the current path. When a prefix spans several tasks or trees, each one
duplicates the turns it needs.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardveil.llm.arrays import CHUNK_BYTES, lengths_to_offsets, run_offsets
from wardveil.llm.chat_template import ChatTemplate
from wardveil.llm.conversations import group_conversations, turn_fingerprint
from wardveil.llm.corpus import get_column_type
from wardveil.llm.tokenizer import (
    Decoder,
    Encoder,
    broadcast_decoder,
    broadcast_encoder,
)

_INTERVALS = "array<struct<start: int, end: int>>"
_TOKENS_PER_BATCH = 1 << 19

# A conversation's ``conv_id`` and ``part_start``.
ConversationKey = tuple[object, int | None]


@dataclass(frozen=True)
class Turn:
    """The token IDs of one formatted turn, and the slice that contributes to the loss."""

    fingerprint: str
    ids: np.ndarray
    learned: slice


@dataclass
class _Node:
    turn: Turn
    start: int
    position: int
    ancestors: list[tuple[int, int]]
    conversations: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)

    def with_ancestors(self) -> list[tuple[int, int]]:
        """Return the token intervals that a child node attends to, merging adjacent ones."""
        if self.ancestors and self.ancestors[-1][1] == self.start:
            return [*self.ancestors[:-1], (self.ancestors[-1][0], self.end)]
        return [*self.ancestors, (self.start, self.end)]


class PrefixTree:
    """A trie of conversations that share a first turn. They must be added in depth-first order."""

    def __init__(self):
        self.n_tokens = 0
        self.conversations: list[tuple] = []
        self._nodes: list[_Node] = []
        self._path: list[int] = []

    def shared_turns(self, turns: Sequence[Turn]) -> int:
        """Return the length of the common prefix of ``turns`` and the current path."""
        for depth, (node, turn) in enumerate(zip(self._path, turns)):
            if self._nodes[node].turn.fingerprint != turn.fingerprint:
                return depth
        return min(len(self._path), len(turns))

    def add(self, key: ConversationKey, turns: Sequence[Turn]) -> None:
        del self._path[self.shared_turns(turns) :]
        for turn in turns[len(self._path) :]:
            node = _Node(turn, self.n_tokens, 0, [])
            if self._path:
                parent = self._nodes[self._path[-1]]
                node.position = parent.position + len(parent.turn.ids)
                node.ancestors = parent.with_ancestors()
            self._path.append(len(self._nodes))
            self._nodes.append(node)
            self.n_tokens = node.end
        for node in self._path:
            self._nodes[node].conversations += 1
        self.conversations.append((*key, self._path[-1]))

    def row(self) -> dict:
        positions = np.arange(self.n_tokens, dtype=np.int32)
        weights = np.zeros_like(positions)
        for node in self._nodes:
            positions[node.start : node.end] += node.position - node.start
            weights[node.start : node.end][node.turn.learned] = node.conversations
        return {
            "input_ids": np.concatenate([node.turn.ids for node in self._nodes]),
            "position_ids": positions,
            "loss_weights": weights,
            "nodes": [(node.start, node.end, node.ancestors) for node in self._nodes],
            "conversations": self.conversations,
        }


def _tokenize_conversations(
    batches: Iterable[pa.RecordBatch], encoder: Encoder
) -> Iterator[tuple[ConversationKey, list[Turn]]]:
    """Yield each conversation's key and tokenized turns. Tokens never cross a text boundary."""
    for batch in batches:
        offsets = run_offsets(
            lengths_to_offsets(batch["bytes"].to_numpy())[:-1] // CHUNK_BYTES
        )
        for start, end in zip(offsets, offsets[1:]):
            chunk = batch[start:end]
            fingerprints, parts, loss_flags = chunk["turns"].flatten().flatten()
            ids, bounds = encoder.encode(parts.flatten())
            turn_bounds = zip(*(bounds[i::3].tolist() for i in range(4)))
            turns = (
                Turn(
                    fingerprint,
                    ids[a:d].copy(),
                    slice(b - a, c - a) if has_loss else slice(0),
                )
                for fingerprint, has_loss, (a, b, c, d) in zip(
                    fingerprints.to_pylist(), loss_flags.to_pylist(), turn_bounds
                )
            )
            turn_counts = chunk["turns"].value_lengths().to_pylist()
            keys = zip(chunk["conv_id"].to_pylist(), chunk["part_start"].to_pylist())
            for key, n_turns in zip(keys, turn_counts):
                yield key, [next(turns) for _ in range(n_turns)]


def _build_trees(
    conversations: Iterable[tuple[ConversationKey, list[Turn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[PrefixTree]:
    tree = PrefixTree()
    for key, turns in conversations:
        prefix_length = tree.shared_turns(turns)
        n_new_tokens = sum(len(turn.ids) for turn in turns[prefix_length:])
        exceeds_max_tokens = n_new_tokens and tree.n_tokens + n_new_tokens > max_tokens
        if tree.conversations and (
            not prefix_length
            or exceeds_max_tokens
            or len(tree.conversations) >= max_conversations
        ):
            yield tree
            tree = PrefixTree()
        tree.add(key, turns)
    if tree.conversations:
        yield tree


def _batch_rows(
    rows: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group ``(row, token_count)`` pairs into record batches of bounded size."""
    batch, n_tokens = [], 0
    for row, token_count in rows:
        batch.append(row)
        n_tokens += token_count
        if n_tokens >= _TOKENS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_tokens = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)


def _decode_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    learned_roles: Sequence[str] = ("assistant",),
    max_tokens: int = 32_768,
    max_conversations: int = 4096,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one training row per tree.

    - ``input_ids``: the token IDs of the tree's turns in depth-first order, each turn once.
    - ``position_ids``: each token's position within the conversations that contain it.
    - ``loss_weights``: for text from ``learned_roles``, the number of conversations that share it,
      so the loss equals that of the unmerged conversations. 0 elsewhere.
    - ``nodes``: each turn's ``start`` and ``end``, and the intervals of its ``ancestors``. A token
      attends to those intervals and, causally, to its own turn.
    - ``conversations``: each ``conv_id``, its ``part_start`` and the index of its last ``node``.

    A new tree is started when the current one is full, and a conversation over ``max_tokens`` gets
    its own tree. A conversation over ``part_bytes`` (about a million tokens by default) is split at
    turn boundaries into parts, each an independent context. ``part_start`` is the number of turns
    before a part, or null for an unsplit conversation. Partitioning affects which conversations
    share a tree, but not their content.

    Null texts and roles are treated as empty strings. Turns are ordered by ``turn`` (nulls last),
    then by role and text, and duplicate rows become repeated turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no trees.
    """
    encoder = broadcast_encoder(messages.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(
        "input_ids array<int>, position_ids array<int>, loss_weights array<int>,"
        f" nodes array<struct<start: int, end: int, ancestors: {_INTERVALS}>>,"
        f" conversations array<struct<conv_id: {get_column_type(messages, 'conv_id')},"
        " part_start: bigint, node: int>>"
    )
    arrow_schema = to_arrow_schema(schema)

    def build_tree_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trees = _build_trees(
            _tokenize_conversations(batches, encoder.value),
            max_tokens,
            max_conversations,
        )
        return _batch_rows(
            ((tree.row(), tree.n_tokens) for tree in trees), arrow_schema
        )

    def format_turn(message: Column) -> Column:
        return F.struct(
            turn_fingerprint(message).alias("fingerprint"),
            template.parts(message.role, message.text).alias("parts"),
            message.role.isin(*learned_roles).alias("learned"),
        )

    return (
        group_conversations(messages, part_bytes)
        .select(
            "conv_id",
            "part_start",
            "bytes",
            F.transform("messages", format_turn).alias("turns"),
        )
        .mapInArrow(build_tree_batches, schema)
    )


def _decoded(
    batches: Iterable[pa.RecordBatch], decoder: Decoder
) -> Iterator[tuple[dict, int]]:
    for batch in batches:
        for ids, weights, nodes, conversations in zip(*batch.columns):
            ids = ids.values.to_numpy()
            weights = weights.values.to_numpy()
            for conversation in conversations.as_py():
                last_node = nodes[conversation["node"]].as_py()
                spans = (*last_node["ancestors"], last_node)
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in spans]
                )
                formatted, loss_text = map(
                    decoder.decode, (ids[indices], ids[indices[weights[indices] > 0]])
                )
                yield conversation | {
                    "formatted": formatted,
                    "learned": loss_text,
                }, len(indices)


def read_chat_trees(
    trees: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Reconstruct each conversation from the tokens that its last turn attends to.

    Returns ``conv_id``, ``part_start``, the ``formatted`` text, its ``turns`` (``role`` and
    ``text``), and ``learned``: all text with a positive loss weight, unescaped. A split
    conversation has one row per part. The tokenizer must be lossless.
    """
    decoder = broadcast_decoder(trees.sparkSession, tokenizer_path)
    schema = StructType.fromDDL(
        f"conv_id {get_column_type(trees.select(F.inline('conversations')), 'conv_id')},"
        " part_start bigint, formatted string, learned string"
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_rows(_decoded(batches, decoder.value), arrow_schema)

    return (
        trees.select("input_ids", "loss_weights", "nodes", "conversations")
        .mapInArrow(decode_batches, schema)
        .withColumn("turns", template.parse(F.col("formatted")))
        .withColumn("learned", template.unescape(F.col("learned")))
    )
