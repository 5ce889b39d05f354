"""Write a corpus as packed token ID matrices that a trainer can memory-map.

Each shard consists of three NumPy files:

- `<shard>.input_ids.npy`: a matrix with one right-padded training sequence per row.
- `<shard>.cu_seqlens.npy`: cumulative segment lengths starting at 0, in row order and excluding
  padding, as expected by variable-length attention. A segment is a document or a piece of one.
- `<shard>.position_resets.npy`: the row and column where each segment starts and position IDs reset.

The Parquet table `index` records the location of each piece. It is committed last, and only the
shards it references are valid.
"""

from __future__ import annotations

import io
import uuid
from dataclasses import dataclass, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lorehouse.llm.packing import GROUP_BYTES, BestFit, count_groups, map_groups, place
from lorehouse.llm.steps import ship_package
from lorehouse.llm.tokens import Vocabulary, tokenize_and_chunk
from lorehouse.llm.words import positions_in_runs
from lorehouse.session import get_shuffle_partitions
from lorehouse.sources.files import HadoopDirectory

INDEX_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, shard int, row bigint, offset bigint"


@dataclass(frozen=True)
class TokenShard:
    """The arrays that make up one shard."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray

    @classmethod
    def load(cls, directory: str, shard: int) -> TokenShard:
        """Read a shard from a local directory or any URI supported by Arrow."""
        filesystem, root = fs.FileSystem.from_uri(directory)

        def read_array(name: str) -> np.ndarray:
            with filesystem.open_input_stream(
                f"{root}/{shard:06d}.{name}.npy"
            ) as stream:
                return np.load(io.BytesIO(stream.read()))

        return cls(*[read_array(field.name) for field in fields(cls)])

    def save(self, directory: str, shard: int) -> None:
        """Write the shard. Each file is written atomically, and task retries are idempotent."""
        filesystem, root = fs.FileSystem.from_uri(directory)
        filesystem.create_dir(root)
        for field in fields(self):
            temp_path = f"{root}/_{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as stream:
                np.save(stream, getattr(self, field.name))
            filesystem.move(temp_path, f"{root}/{shard:06d}.{field.name}.npy")

    def segment_lengths(self, row: int) -> np.ndarray:
        """Return the length of each segment in a row."""
        first, last = np.searchsorted(self.position_resets[:, 0], [row, row + 1])
        return np.diff(self.cu_seqlens[first : last + 1])

    def position_ids(self, row: int) -> np.ndarray:
        """Return the segment-relative position of each token in a row, excluding padding."""
        return positions_in_runs(self.segment_lengths(row))


def write_token_shards(
    docs: DataFrame,
    directory: str,
    vocabulary: Vocabulary,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Tokenize documents, pack them with best-fit decreasing, write them to a new `directory`, and return the index.

    `end_id` is appended to every document and is also the padding token. Documents are split only if
    they exceed `sequence_length` and are never truncated. An empty or null text yields just `end_id`.
    Duplicate rows and null document IDs are written like any other, and an empty input produces an
    empty index. Token IDs are stored in 16 bits if the vocabulary allows.
    """
    output_dir = HadoopDirectory(docs.sparkSession, directory)
    if output_dir.names():
        raise FileExistsError(f"{directory} is not empty")
    id_type = "<u2" if max(vocabulary.size, end_id + 1) <= 2**16 else "<u4"
    output_url = output_dir.url()

    def write_shard(shard: int, pieces: pa.Table) -> pa.Table:
        lengths = pieces["length"].to_numpy()
        rows, offsets = place(lengths, sequence_length, BestFit)
        input_ids = np.full((rows.max() + 1, sequence_length), end_id, id_type)
        for row, offset, length, ids in zip(
            rows, offsets, lengths, pieces["ids"], strict=True
        ):
            input_ids[row, offset : offset + length] = np.frombuffer(
                ids.as_buffer(), id_type
            )
        order = np.lexsort([offsets, rows])
        resets = np.column_stack([rows, offsets])[order].astype("<i4")
        TokenShard(input_ids, np.append(0, np.cumsum(lengths[order])), resets).save(
            output_url, shard
        )
        location_columns = {
            "shard": np.full(len(rows), shard, np.int32),
            "row": rows,
            "offset": offsets,
        }
        return pa.table(
            {name: pieces[name] for name in ("doc_id", "piece", "start", "length")}
            | location_columns
        )

    pieces = tokenize_and_chunk(
        docs, vocabulary, sequence_length, end_id, id_type=id_type
    )
    index = map_groups(
        pieces, count_groups(docs, group_bytes), write_shard, INDEX_SCHEMA
    )
    index.write.parquet(output_dir.path_of("index"))
    return read_index(docs.sparkSession, directory)


def read_index(spark: SparkSession, directory: str) -> DataFrame:
    """Read the index: one row per piece, with its document span (`start`, `length`) and its shard, row and offset."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        HadoopDirectory(spark, directory).path_of("index")
    )


def read_sequences(spark: SparkSession, directory: str) -> DataFrame:
    """Read the shard files into a DataFrame with one row per sequence.

    `input_ids` holds the unpadded token IDs as little-endian bytes, at the width they were written with.
    `cu_seqlens`, `position_resets` and `doc_ids` describe the sequence's segments.
    """
    ship_package(spark)
    input_url = HadoopDirectory(spark, directory).url()

    def read_shard(index: pa.Table) -> pa.Table:
        index = index.sort_by([("row", "ascending"), ("offset", "ascending")])
        shard = TokenShard.load(input_url, index["shard"][0].as_py())
        rows = np.arange(len(shard.input_ids))
        bounds = np.append(
            np.searchsorted(shard.position_resets[:, 0], rows), index.num_rows
        )
        cu_seqlens = [
            shard.cu_seqlens[first : last + 1] - shard.cu_seqlens[first]
            for first, last in pairwise(bounds)
        ]
        return pa.table(
            {
                "shard": index["shard"].take(bounds[:-1]),
                "row": rows,
                "n_tokens": np.diff(shard.cu_seqlens[bounds]),
                "doc_ids": pa.ListArray.from_arrays(
                    bounds, index["doc_id"].combine_chunks()
                ),
                "cu_seqlens": cu_seqlens,
                "position_resets": pa.ListArray.from_arrays(
                    bounds, shard.position_resets[:, 1]
                ),
                "input_ids": [
                    ids[: ends[-1]].tobytes()
                    for ids, ends in zip(shard.input_ids, cu_seqlens, strict=True)
                ],
            }
        )

    output_schema = (
        "shard int, row bigint, n_tokens bigint, doc_ids array<bigint>, cu_seqlens array<bigint>, "
        "position_resets array<int>, input_ids binary"
    )
    # Set the partition count explicitly: the index is far smaller than its shards, so Spark must not size tasks by it.
    index = read_index(spark, directory).repartition(
        get_shuffle_partitions(spark), "shard"
    )
    return index.groupBy("shard").applyInArrow(read_shard, output_schema)
