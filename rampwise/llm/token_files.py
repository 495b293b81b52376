"""Store a tokenised corpus as Arrow IPC files of fixed-length sequences that training jobs can memory-map.

Documents are ordered by ``doc_id``, terminated with an end-of-document (EOD) token, and packed across
sequence boundaries. Each row is one sequence:

- ``input_ids``: a fixed-size list of 16-bit token ids, or 32-bit if the vocabulary requires it;
- ``attention_mask``: false only for the padding in a file's last sequence;
- ``end_mask``: true at each document's EOD token, whose id may also occur as an ordinary token;
- ``doc_ids``: the documents that end in this sequence.

The ``index`` table lists the files and is written last, so its presence marks the output as complete.
"""

import json
import os
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rampwise.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from rampwise.llm.batches import broadcast_object, split_batch, sanitized_text
from rampwise.llm.files import (
    create_output_folder,
    repartition_files,
    new_file,
    open_file,
    read_parquet,
)
from rampwise.llm.segments import SegmentCache, rejoin_segments
from rampwise.sources.tables import read_table, table_path
from rampwise.storage import qualify_path, require_complete

INDEX_TABLE = "index"
SEQUENCE_LENGTH = 2048
# The tokenizers library is fastest on strings of a few dozen words.
_SEGMENTS_PER_RUN, _RUNS_PER_CALL = 32, 8
_FILE_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_sequences bigint"


class TextEncoder:
    """Encodes full texts with the tokenizers library, treating special-token strings as ordinary text."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab()
        self.largest_id = max(vocabulary.values())
        # A byte-level vocabulary uses one character per byte, so token length equals byte length.
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        supports_segment_cache = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["normalizer"] is None
            and all(token["special"] for token in config["added_tokens"])
            and not any(
                map(
                    config["model"].get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and set(ByteLevel.alphabet()) <= vocabulary.keys()
        )
        self._cache = SegmentCache(self.largest_id) if supports_segment_cache else None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism because each Spark task has a single core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _ids(self, text: str | tuple[str, ...]) -> list[int]:
        options = {
            "is_pretokenized": isinstance(text, tuple),
            "add_special_tokens": False,
        }
        return self._tokenizer.encode_batch_fast([text], **options)[0].ids

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        strings = pa.array(segments, pa.string())
        runs = rejoin_segments(strings, _SEGMENTS_PER_RUN).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batched(runs, _RUNS_PER_CALL))), np.int32
        )
        _, byte_offsets = from_binary(strings)
        return to_lists(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), byte_offsets),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._cache:
            return self._cache.encode(texts, self._encode_segments)
        return pa.array(list(map(self._ids, texts.to_pylist())), pa.list_(pa.int32()))


@dataclass(frozen=True)
class _SequenceLayout:
    """Packs token ids into fixed-length sequences and groups the sequences into record batches."""

    id_type: type
    end_id: int
    sequence_length: int
    sequences_per_batch: int

    def _batch(
        self, ids: np.ndarray, end_mask: np.ndarray, doc_ids: pa.Array
    ) -> pa.RecordBatch:
        seq_len = self.sequence_length
        padding = (0, -len(ids) % self.sequence_length)
        flat = {
            "input_ids": np.pad(ids, padding, constant_values=self.end_id),
            "attention_mask": np.pad(np.ones(len(ids), bool), padding),
            "end_mask": np.pad(end_mask, padding),
        }
        doc_id_lists = to_lists(
            doc_ids,
            lengths_to_offsets(flat["end_mask"].reshape(-1, seq_len).sum(axis=1)),
        )
        columns = {
            name: pa.FixedSizeListArray.from_arrays(pa.array(values), seq_len)
            for name, values in flat.items()
        }
        metadata = {"sequences_per_batch": str(self.sequences_per_batch)}
        return pa.record_batch(columns | {"doc_ids": doc_id_lists}, metadata=metadata)

    def pack(
        self, documents: Iterable[tuple[pa.Array, pa.ListArray]]
    ) -> Iterator[pa.RecordBatch]:
        """Pack (document ids, token ids) pairs into record batches. Only the last batch may be partial."""
        tokens_per_batch = self.sequence_length * self.sequences_per_batch
        ids = np.zeros(0, self.id_type)
        end_mask = np.zeros(0, bool)
        doc_ids = pa.array([], pa.int64())
        for new_doc_ids, token_lists in documents:
            new_ids, offsets = from_lists(token_lists)
            ids = np.append(
                ids, np.insert(new_ids.astype(self.id_type), offsets[1:], self.end_id)
            )
            end_mask = np.append(
                end_mask, np.insert(np.zeros(len(new_ids), bool), offsets[1:], True)
            )
            doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
            while len(ids) >= tokens_per_batch:
                n_completed = np.count_nonzero(end_mask[:tokens_per_batch])
                yield self._batch(
                    ids[:tokens_per_batch],
                    end_mask[:tokens_per_batch],
                    doc_ids[:n_completed],
                )
                ids = ids[tokens_per_batch:]
                end_mask = end_mask[tokens_per_batch:]
                doc_ids = doc_ids[n_completed:]
        if len(ids):
            yield self._batch(ids, end_mask, doc_ids)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    sequences_per_batch: int = 512,
) -> DataFrame:
    """Tokenise ``docs`` into a new ``folder``, one file per ``doc_id`` range, and return the index.

    A null or empty text produces only the EOD token. Null document ids sort first, ties are broken by text
    hash, and duplicate rows are preserved. Empty input produces an empty index and no token files.
    """
    spark = docs.sparkSession
    text_encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_type = np.uint16 if max(end_id, text_encoder.largest_id) < 2**16 else np.uint32
    layout = _SequenceLayout(id_type, end_id, sequence_length, sequences_per_batch)
    broadcast_encoder, folder = broadcast_object(
        spark, text_encoder
    ), create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in split_batch(batch))
        packed = layout.pack(
            (chunk["doc_id"], broadcast_encoder.value.encode(chunk["text"]))
            for chunk in chunks
        )
        if (first_batch := next(packed, None)) is None:
            return
        filename = f"tokens-{TaskContext.get().partitionId():07d}.arrow"
        index_entry = {
            "file": filename,
            "n_documents": 0,
            "n_tokens": 0,
            "n_sequences": 0,
        }
        with new_file(f"{folder}/{filename}") as stream, pa.ipc.new_file(
            stream, first_batch.schema
        ) as writer:
            for batch in chain([first_batch], packed):
                writer.write_batch(batch)
                index_entry["n_documents"] += batch["end_mask"].flatten().true_count
                index_entry["n_tokens"] += batch["attention_mask"].flatten().true_count
                index_entry["n_sequences"] += len(batch)
        yield pa.RecordBatch.from_pylist([index_entry])

    input_df = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    sorted_df = input_df.orderBy("doc_id", F.xxhash64("text"))
    # An unpartitioned window is safe here because there is only one row per file.
    file_window = Window.orderBy("file")
    index_df = sorted_df.mapInArrow(write_partition, _FILE_SCHEMA).withColumns(
        {
            f"first_{unit}": F.sum(f"n_{unit}s").over(file_window) - F.col(f"n_{unit}s")
            for unit in ("token", "sequence")
        }
    )
    index_df.write.parquet(table_path(folder, INDEX_TABLE))
    return read_table(spark, folder, INDEX_TABLE)


def _iter_document_batches(path: str, first_token: int) -> Iterator[pa.RecordBatch]:
    with open_file(path) as source:
        reader, pending_ids = pa.ipc.open_file(source), np.zeros(0, "<u4")
        for batch in map(reader.get_batch, range(reader.num_record_batches)):
            ids = np.append(pending_ids, batch["input_ids"].flatten().to_numpy())
            doc_ends = (
                np.flatnonzero(
                    batch["end_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + 1
            )
            offsets = np.append(0, len(pending_ids) + doc_ends)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": first_token + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary(ids, offsets * ids.itemsize),
                }
            )
            first_token, pending_ids = first_token + offsets[-1], ids[offsets[-1] :]


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files into one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus, excluding padding. ``ids`` holds little-endian
    unsigned 32-bit integers and includes the EOD token.
    """
    require_complete(spark, table_path(folder, INDEX_TABLE))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _iter_document_batches(**index_entry)

    path_col = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    files_df = repartition_files(
        read_table(spark, folder, INDEX_TABLE).select(
            path_col.alias("path"), "first_token"
        )
    )
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenSequences:
    """Gives data loaders random access to the sequences in a folder, without requiring Spark."""

    def __init__(self, folder: str):
        index = read_parquet(table_path(folder, INDEX_TABLE)).sort_by("file")
        self._paths = [f"{folder}/{filename}" for filename in index["file"].to_pylist()]
        self._firsts = lengths_to_offsets(index["n_sequences"].to_numpy()).tolist()

    def __len__(self) -> int:
        return self._firsts[-1]

    def __getitem__(self, number: int) -> dict[str, pa.Array]:
        """Return one sequence's columns. On a mounted disk these are zero-copy views of the memory-mapped file."""
        number = range(len(self))[number]
        file_idx = bisect_right(self._firsts, number) - 1
        with open_file(self._paths[file_idx]) as source:
            reader = pa.ipc.open_file(source)
            batch_idx, row_idx = divmod(
                number - self._firsts[file_idx],
                int(reader.schema.metadata[b"sequences_per_batch"]),
            )
            batch = reader.get_batch(batch_idx)
        return {name: batch[name][row_idx].values for name in batch.schema.names}
