"""Read and write one named file per row.

Spark's built-in writers cannot set file names, and its readers list all files in a single process.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from racetrace.schemas import TEXT, build_schema
from racetrace.session import get_shuffle_partitions
from racetrace.storage.folders import to_arrow_uri

_BYTES_PER_BATCH = 8 << 20


def write_documents(
    documents: DataFrame, folder: str, name_column: str, content_column: str
) -> DataFrame:
    """Lazily write each row's ``content_column`` as UTF-8 to the file named by ``name_column``.

    Returns the rows without ``content_column``. The files are written when that DataFrame is evaluated.

    Tasks write directly to the shared folder, on any file system that Arrow supports. Each file is written to a
    temporary path and renamed once complete, so a retried or aborted task never leaves a partial document under
    the final name.
    """
    folder_uri = to_arrow_uri(documents.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        file_system.create_dir(path)
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        for batch in batches:
            for file_name, text in zip(
                batch[name_column], batch[content_column], strict=True
            ):
                with file_system.open_output_stream(temp_path) as file:
                    file.write(text.as_buffer())
                file_system.move(temp_path, f"{path}/{file_name.as_py()}")
            yield batch.drop_columns([content_column])

    return documents.mapInArrow(write_batches, documents.drop(content_column).schema)


def read_documents(
    file_names: DataFrame, folder: str, name_column: str, content_column: str
) -> DataFrame:
    """Read the UTF-8 file named by each row's ``name_column`` into ``content_column``.

    Tasks open the files directly, so the folder is never listed.
    """
    folder_uri = to_arrow_uri(file_names.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(folder_uri)
        contents, buffered_bytes = [], 0
        for batch in batches:
            for file_name in batch[name_column].to_pylist():
                with file_system.open_input_stream(
                    f"{path}/{file_name}", compression=None
                ) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.record_batch(
                        {content_column: pa.array(contents, pa.string())}
                    )
                    contents, buffered_bytes = [], 0
        if contents:
            yield pa.record_batch({content_column: pa.array(contents, pa.string())})

    repartitioned = file_names.select(name_column).repartition(
        get_shuffle_partitions(file_names.sparkSession), name_column
    )
    return repartitioned.mapInArrow(
        read_batches, build_schema(**{content_column: TEXT})
    )
