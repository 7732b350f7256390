"""Archives of delivered files: the first member of each, as text.

``spark.read.format("binaryFile")`` gives archives as rows with their bytes.  Tasks only unpack
them; headers, fields and statuses are then read as from any other delivered text file
(:mod:`stockflow.sources.text_files`).
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def first_zip_member(data: bytes) -> tuple[str, bytes]:
    """Name and bytes of the first file in a ZIP archive."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        member = next(m for m in archive.infolist() if not m.is_dir())
        return member.filename, archive.read(member)


def unpacked_files(archives: DataFrame, data: str = "archive",
                   unpack: Callable[[bytes], tuple[str, bytes]] = first_zip_member) -> DataFrame:
    """Replace each archive in column ``data`` by ``member``, ``content`` and ``error``.

    An archive counts whole or not at all: one that is null, damaged, empty or not UTF-8 has a
    null ``content``, which the readers of text files report as an empty file, and says why in
    ``error``.  Other kinds of archive need an ``unpack`` function of their own.
    """
    kept = [f for f in archives.schema.fields if f.name != data]
    added = ["member", "content", "error"]

    def unpack_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for raw in batch.pop(data):
                try:
                    name, content = unpack(bytes(raw))
                    found.append((name, content.decode("utf-8"), None))
                except Exception as problem:  # a damaged archive must not stop the others
                    found.append((None, None, f"{type(problem).__name__}: {problem}"))
            batch[added] = pd.DataFrame(found, batch.index, added, dtype=object)
            yield batch

    schema = StructType([*kept, *(StructField(name, StringType()) for name in added)])
    return archives.select(*[f.name for f in kept], data).mapInPandas(unpack_all, schema)
