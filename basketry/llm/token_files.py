"""Write tokenized documents as flat binary files, and read them back.

Each part has three files, all little-endian: ``tokens`` with the ids of its
documents one after the other as unsigned integers, ``offsets`` with a 64-bit
start for each document and the end of the last, and ``ids`` with the 64-bit
document ids. A reader maps them into memory and slices.

Parts hold ranges of ascending document ids. A part only knows its own tokens;
prefix sums over the parts' totals give each part its base in the whole corpus.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.files import create_folder, map_array, open_for_writing
from basketry.llm.tokens import word_cache
from basketry.session import shared_dir

NO_ID = -(2**63)  # a missing document id in the ``ids`` file
READ_AT_ONCE = 10_000  # documents


def write_token_files(
    documents: DataFrame,
    tokenizer: str,
    folder: str,
    end_id: int,
    width: int = 2,
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize ``documents`` into ``folder``; one row per part: (part, file, documents, tokens, base).

    Every document is its text's ids and then ``end_id``, in ascending order of
    document id, missing ids first; a null text is empty. ``width`` is the
    number of bytes of a token id, 2 or 4; an id that does not fit is an error.
    ``folder`` must be one that all executors share. Only parts listed in the
    result count: a task that had to run again leaves its first files unused.
    """
    shared_dir(documents.sparkSession)
    create_folder(folder)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = word_cache(tokenizer), end_id.to_bytes(4, "little")
        part = TaskContext.get().partitionId()
        file = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        outputs, total, count = None, 0, 0
        for frame in frames:
            if not len(frame):
                continue
            outputs = outputs or [open_for_writing(f"{file}.{kind}") for kind in ("tokens", "offsets", "ids")]
            lengths = []
            for encoded in words.encode_all(frame["text"]):
                ids = np.frombuffer(encoded + end, "<u4")
                if width == 2 and ids.max() > 0xFFFF:
                    raise ValueError("a token id needs more than 2 bytes; use width=4")
                outputs[0].write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
            ends = total + np.cumsum(lengths, dtype="<i8")
            outputs[1].write(np.concatenate(([total], ends[:-1])).astype("<i8").tobytes())
            outputs[2].write(frame["id"].to_numpy("<i8").tobytes())
            total, count = int(ends[-1]), count + len(frame)
        if outputs:
            outputs[1].write(np.array([total], "<i8").tobytes())
            for output in outputs:
                output.close()
            yield pd.DataFrame({"part": [part], "file": [file], "documents": [count], "tokens": [total]})

    ordered = (
        documents.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id")
    )
    parts = ordered.mapInPandas(write, "part int, file string, documents long, tokens long").checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def read_token_files(parts: DataFrame, width: int = 2, id_col: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of each document in the files of ``parts``.

    ``start`` is the number of tokens before the document in the whole corpus;
    ``ids_crc32`` is the checksum of its ids as unsigned 32-bit numbers.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                tokens, offsets, ids = (map_array(f"{row.file}.{k}", t) for k, t in (("tokens", f"<u{width}"), ("offsets", "<i8"), ("ids", "<i8")))
                for at in range(0, len(ids), READ_AT_ONCE):
                    bounds = np.array(offsets[at : at + READ_AT_ONCE + 1])
                    known = pd.array(ids[at : at + READ_AT_ONCE], dtype="Int64")
                    known[np.asarray(ids[at : at + READ_AT_ONCE]) == NO_ID] = pd.NA
                    sums = [zlib.crc32(tokens[a:b].astype("<u4").tobytes()) for a, b in zip(bounds, bounds[1:])]
                    yield pd.DataFrame({"id": known, "start": row.base + bounds[:-1], "n_tokens": np.diff(bounds), "ids_crc32": sums})

    # Rows are few and small, but each stands for a whole part: a task for every one.
    spread = parts.repartitionByRange(max(1, parts.count()), "part")
    return spread.mapInPandas(read, "id long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("id", id_col)
