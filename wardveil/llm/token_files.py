"""Write a corpus as binary token id files with Elias-Fano encoded document boundaries.

The output directory contains ``shards/`` and ``manifest.json``, which is written last. Each shard
is self-contained and can be memory-mapped. Shard layout (little-endian):

    header      8 magic bytes, then five 64-bit integers: bytes per token id, range partition
                number, token offset within that partition, token count, and first doc_id
    ids         concatenated token ids of all documents, as uint16 or uint32
    boundaries  Elias-Fano: the start offset of each document, plus the final end offset
    doc ids     Elias-Fano: each doc_id minus the first; any remaining documents have a null doc_id
    a trailing newline

Shards are written with Spark's text writer, one record per file, hence the ``.txt`` extension.
This supports any file system available to the session, and task retries leave no duplicate files.
Each range partition ends with an empty footer shard whose header stores the partition's token
count. The manifest's partition offsets are computed from the footers alone, which gives every
document a global token offset without a global sort or window.
"""

import json
import struct
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardveil.errors import MissingInputError
from wardveil.functions.lists import array_literal
from wardveil.llm.arrays import split_text_batches, to_binary_array
from wardveil.llm.corpus import lean, text_or_empty
from wardveil.llm.elias_fano import EliasFano, encode_sorted
from wardveil.llm.tokenizer import broadcast_encoder
from wardveil.sources.locations import Location

_MAGIC = b"WVTOKEN1"
_HEADER_FORMAT = "<8s5q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

Batches = Iterator[pa.RecordBatch]


class Shard:
    """Random-access reader for the documents in a shard, backed by bytes or a memory map."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content)
        magic, id_bytes, *position, n_ids, self._first_id = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("not a shard of token ids")
        self.range_no, self.start_in_range = position
        self.ids = np.frombuffer(content, f"<u{id_bytes}", n_ids, _HEADER_BYTES)
        index = content[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = EliasFano(index)
        self._doc_ids = EliasFano(index[self.boundaries.n_bytes :])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``."""
        start, end = self.boundaries.select([index, index + 1])
        return self.ids[start:end]

    def doc_ids(self) -> pa.Array:
        """Return the ``doc_id`` of each document."""
        non_null = (
            self._doc_ids.select(np.arange(len(self._doc_ids))).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [pa.array(non_null), pa.nulls(len(self) - len(non_null), pa.int64())]
        )


def _serialize_shard(
    ids: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray, range_no: int, start: int
) -> bytes:
    first_id = doc_ids[0] if len(doc_ids) else 0
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, ids.itemsize, range_no, start, len(ids), first_id
    )
    deltas = (doc_ids - first_id).view(np.uint64)
    return b"".join(
        [header, ids.tobytes(), encode_sorted(offsets), encode_sorted(deltas)]
    )


def _serialize_footer_shard(range_no: int, n_ids: int) -> bytes:
    return _serialize_shard(
        np.empty(0, "<u2"), np.zeros(1), np.empty(0, np.int64), range_no, n_ids
    )


def _read_shards(directory: Location, closing: bool) -> DataFrame:
    """Read footer shards if ``closing``, else data shards. Filtering by size opens no files."""
    files = directory.spark.read.format("binaryFile").load((directory / "shards").path)
    length = F.col("length")
    footer_size = len(_serialize_footer_shard(0, 0) + b"\n")
    return files.filter(
        length <= footer_size if closing else length > footer_size
    ).select("content")


def _read_range_sizes(directory: Location) -> dict[int, int]:
    """Collect each range partition's token count from its footer (under 100 bytes per task)."""
    footers = (
        Shard(row.content) for row in _read_shards(directory, closing=True).collect()
    )
    return {shard.range_no: shard.start_in_range for shard in footers}


def write_token_files(
    docs: DataFrame,
    output_path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_text_bytes: int = 4 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``output_path`` must not already contain token files, and ``doc_id`` must be an integer. A null
    or empty text produces only ``end_id``. Null doc ids sort last, ties are broken by a hash of the
    text, and duplicate rows are preserved. Documents are never split across shards, regardless of
    length. Other columns are ignored, and an empty input produces files with no documents.
    """
    directory = Location(docs.sparkSession, output_path)
    encoder_broadcast = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def build_shards(batches: Batches) -> Batches:
        n_written = 0
        for batch in split_text_batches(batches, shard_text_bytes):
            encoder = encoder_broadcast.value
            ids, offsets = encoder.encode(batch["text"])
            id_type = "<u2" if max(encoder.n_ids - 1, end_id) < 1 << 16 else "<u4"
            ids = np.insert(ids.astype(id_type), offsets[1:], end_id)
            doc_ids = batch["doc_id"].drop_null().to_numpy()
            range_no = batch["range_no"][0].as_py()
            content = _serialize_shard(
                ids, offsets + np.arange(len(offsets)), doc_ids, range_no, n_written
            )
            n_written += len(ids)
            yield pa.record_batch({"content": [content]})
        if n_written:
            yield pa.record_batch(
                {"content": [_serialize_footer_shard(range_no, n_written)]}
            )

    # The source partition id lets range partitioning split a large group of duplicate rows.
    # Unlike a row number, it is stable across task retries.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    shards_df = (
        docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range_no", F.spark_partition_id())
        .mapInArrow(build_shards, "content binary")
        .select(F.col("content").cast("string"))
    )
    with lean(docs.sparkSession):
        writer = shards_df.write.option("maxRecordsPerFile", 1)
        writer.text((directory / "shards").path, compression="none")
    sizes = _read_range_sizes(directory)
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    *range_starts, n_ids = accumulate(ordered_sizes, initial=0)
    manifest = {"end_id": end_id, "n_ids": n_ids, "range_starts": range_starts}
    (directory / "manifest.json").create_text(json.dumps(manifest))


def _parse_shard_documents(batches: Batches) -> Batches:
    for batch in batches:
        for content in batch["content"]:
            shard = Shard(content.as_buffer())
            offsets = shard.boundaries.select(np.arange(len(shard) + 1)).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(),
                    "range_no": np.full(len(shard), shard.range_no, np.int32),
                    "start": shard.start_in_range + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(shard.ids.astype("<u4"), offsets),
                }
            )


def read_token_files(spark: SparkSession, input_path: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` contains little-endian uint32
    token ids, including the end-of-document token.
    """
    directory = Location(spark, input_path)
    if not (directory / "manifest.json").exists():
        raise MissingInputError(f"{input_path} holds no complete token files")
    range_starts = json.loads((directory / "manifest.json").read_text())["range_starts"]
    documents = _read_shards(directory, closing=False).mapInArrow(
        _parse_shard_documents,
        "doc_id bigint, range_no int, start bigint, n_tokens bigint, ids binary",
    )
    global_offset = F.get(array_literal(range_starts, "bigint"), "range_no") + F.col(
        "start"
    )
    return documents.withColumn("start", global_offset).drop("range_no")
