"""Storage for a tokenized corpus as a directory of plane-compressed files sorted by document id.

Executors read and write the files on any filesystem that PyArrow supports. Each task attempt writes
to unique file names, and a file is part of the corpus only if the *manifest* lists it. Spark commits
the manifest last, so lost executors and aborted jobs leave orphaned files at worst.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillcast.functions.columns import named
from tillcast.llm.plane_format import Layout, PlaneReader, PlaneWriter
from tillcast.llm.texts import to_binary_array, shared, sanitize_text
from tillcast.session import get_work_partition_count
from tillcast.sources import files

_FILE_SCHEMA = "file string, first_doc_id long, last_doc_id long, part long, n_docs long, n_tokens long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes the corpus in `folder`, which must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        eos_id: int,
        id_col: str = "doc_id",
        text_col: str = "text",
        layout: Layout = Layout(),
        file_tokens: int = 1 << 27,
    ) -> None:
        """Tokenize each text, append `eos_id`, and write files of up to about `file_tokens` tokens.

        A null or empty text is stored as just `eos_id`. Texts are never truncated or split across
        files. Rows with duplicate ids are all written, ordered by text. Rows with a null id cannot
        be ordered and are dropped. Other columns are ignored, and empty input yields an empty
        manifest. Raises `FileExistsError` if the directory already contains a corpus.
        """
        if files.exists(self.spark, self._manifest_path):
            raise FileExistsError(f"{self.folder} already holds a corpus")
        hadoop_fs, hadoop_path = files.get_file_system(self.spark, self.folder)
        hadoop_fs.mkdirs(hadoop_path)
        uri = self._address
        broadcast_encoder = shared(self.spark, encoder)

        def write_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            batches = filter(len, batches)
            for part, first_batch in enumerate(batches):
                file_name = f"{uuid.uuid4().hex}.planes"
                with fs.open_output_stream(f"{base_path}/{file_name}") as stream:
                    writer = PlaneWriter(stream, layout)
                    for batch in chain([first_batch], batches):
                        encoded = broadcast_encoder.value.encode(batch["text"])
                        lengths = encoded.value_lengths().to_numpy()
                        token_ids = encoded.flatten().to_numpy().astype("<u4")
                        token_ids = np.insert(token_ids, lengths.cumsum(), eos_id)
                        writer.append(batch["id"].to_numpy(), lengths + 1, token_ids)
                        if writer.n_tokens >= file_tokens:
                            break
                    writer.finish()
                id_range = {
                    "first_doc_id": writer.doc_ids[0],
                    "last_doc_id": writer.doc_ids[-1],
                }
                counts = {
                    "part": part,
                    "n_docs": len(writer.doc_ids),
                    "n_tokens": writer.n_tokens,
                }
                yield pa.RecordBatch.from_pylist(
                    [{"file": file_name, **id_range, **counts}]
                )

        files_df = (
            docs.select(
                named(id_col).cast("long").alias("id"),
                sanitize_text(text_col).alias("text"),
            )
            .filter("id IS NOT NULL")
            .repartitionByRange(get_work_partition_count(self.spark), "id")
            .sortWithinPartitions("id", "text")
            .mapInArrow(write_files, _FILE_SCHEMA)
        )
        # An unpartitioned window is safe here because there is only one row per file.
        cumulative_tokens = F.sum("n_tokens").over(
            Window.orderBy("first_doc_id", "part")
        )
        manifest_df = files_df.withColumn(
            "start", cumulative_tokens - col("n_tokens")
        ).drop("part")
        manifest_df.write.parquet(self._manifest_path)

    def manifest(self) -> DataFrame:
        """Return `first_doc_id`, `last_doc_id`, `n_docs`, `n_tokens` and `start` for each `file`."""
        return self.spark.read.parquet(self._manifest_path)

    def read(self, first_id: int = -(2**63), last_id: int = 2**63 - 1) -> DataFrame:
        """Read the documents in an inclusive id range, skipping files and blocks outside it.

        Each row has `doc_id`, `start` (its token offset in the whole corpus), `n_tokens`, and `ids`
        (its token ids as unsigned 32-bit little-endian integers).
        """
        uri = self._address

        def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base_path = FileSystem.from_uri(uri)
            for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
                with fs.open_input_file(f"{base_path}/{entry['file']}") as stream:
                    yield from _read_document_batches(
                        PlaneReader(stream), entry["start"], first_id, last_id
                    )

        overlaps = (col("last_doc_id") >= first_id) & (col("first_doc_id") <= last_id)
        files_df = self.manifest().filter(overlaps).select("file", "start")
        return files_df.repartition(get_work_partition_count(self.spark)).mapInArrow(
            read_files, _DOCUMENT_SCHEMA
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/manifest"

    @property
    def _address(self) -> str:
        """The fully qualified URI of `folder`, so PyArrow resolves the same location as Spark."""
        hadoop_fs, hadoop_path = files.get_file_system(self.spark, self.folder)
        return (
            hadoop_fs.makeQualified(hadoop_path)
            .toUri()
            .toASCIIString()
            .replace("s3a:", "s3:", 1)
        )


def _read_document_batches(
    reader: PlaneReader, file_start: int, first_id: int, last_id: int
) -> Iterator[pa.RecordBatch]:
    start_idx = reader.doc_ids.searchsorted(first_id)
    end_idx = reader.doc_ids.searchsorted(last_id, side="right")
    batch_boundaries = np.diff(
        reader.starts[start_idx:end_idx] // _IDS_PER_BATCH, prepend=-1
    )
    for batch_start, batch_end in pairwise(
        [*start_idx + np.flatnonzero(batch_boundaries), end_idx]
    ):
        offsets = reader.starts[batch_start : batch_end + 1]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[batch_start:batch_end],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
        )
