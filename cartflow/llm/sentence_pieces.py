"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A chunk is a run of word boundary markers plus the word that follows it. If no piece in the model has
a marker after another character, no piece can span two chunks, and a text's token ids are the
concatenation of its chunks' ids. Each distinct chunk in the corpus is therefore tokenized only once.

A per-word join would shuffle many times the corpus size. Instead, documents are bucketed into
blocks, and the lookup table is hash-partitioned. Each block sends each partition one compressed
request listing the distinct chunks it needs, receives their ids in the same order, and reassembles
them by position. A block requests each word only once, regardless of its frequency.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cartflow.llm.arrays import (
    SLICE_BYTES,
    Batches,
    slice_batches,
    lengths_to_offsets,
    slice_by_weight,
)
from cartflow.llm.corpus import document_id, text_or_empty
from cartflow.session import limit_arrow_batches

WORD_BOUNDARY_MARKER = "▁"
BLOCK_BYTES = 16 * 1024 * 1024
# Per-row overhead in a block, excluding the text.
ROW_BYTES = 64
# Vocabulary size grows roughly with the square root of corpus size, so the partition count does too.
PARTITIONS_PER_SQRT_BLOCKS = 4
# A partition's cache is cleared when it exceeds this size, so some chunks may be tokenized again.
CHUNK_CACHE_SIZE = 1_500_000


def encode_documents(
    docs: DataFrame,
    model_path: Path | str,
    block_bytes: int = BLOCK_BYTES,
    also_decode: bool = False,
) -> DataFrame:
    """Return doc_id and token_ids for each row of ``docs``, matching SentencePiece's output for the full text.

    No BOS or EOS tokens are added, and null or empty text yields no tokens. Document ids may be null or
    duplicated, and other columns are ignored. Models whose pieces can span words are rejected.
    ``also_decode`` adds a ``decoded`` text column in the same pass, which needs half as many Python workers.
    """
    model = Path(model_path).read_bytes()
    separator_id = _load_validated_model(model).get_piece_size()
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select(document_id(), text_or_empty())
    (corpus_bytes,) = texts.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()
    num_blocks = (corpus_bytes or 0) // block_bytes + 1
    parts = math.ceil(PARTITIONS_PER_SQRT_BLOCKS * math.sqrt(num_blocks))

    def build_requests(key: tuple, rows: pa.Table) -> pa.Table:
        payloads = [
            zstandard.compress(b" ".join(chunks)) if chunks else None
            for chunks in _Block(rows, parts).by_part()
        ]
        requests = {
            "part": np.arange(parts),
            "block": [key[0]] * parts,
            "chunks": pa.array(payloads, pa.binary()),
        }
        return pa.table(requests).drop_null()

    def assemble_token_ids(rows: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _Block(rows, parts).with_ids(
            _unpack_chunk_ids(
                responses.sort_by("part")["ids"].to_pylist(), separator_id
            )
        )
        if also_decode:
            return encoded.append_column(
                "decoded", pa.chunked_array(_decode(encoded["token_ids"].chunks, model))
            )
        return encoded

    # Blocks are assigned by content hash, so both consumers of this shuffle see identical blocks, even after a retry.
    by_block = (
        texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        )
        .mapInArrow(
            lambda rows: _normalize_and_mark_chunks(rows, model),
            "block bigint, doc_id bigint, marked binary, copies bigint",
        )
        .groupBy("block")
    )
    responses = (
        by_block.applyInArrow(
            build_requests, "part bigint, block bigint, chunks binary"
        )
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(
            lambda batches: _encode_chunks(batches, model),
            "part bigint, block bigint, ids binary",
        )
    )
    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded string" if also_decode else ""
    )
    return by_block.cogroup(responses.groupBy("block")).applyInArrow(
        assemble_token_ids, schema
    )


def decode_token_ids(token_ids: Column | str, model_path: Path | str) -> Column:
    """Decode an array of token ids to text with SentencePiece. A null or empty array yields an empty string."""
    model = Path(model_path).read_bytes()

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode(batches, model)

    return decode(token_ids)


def _decode(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    for batch in batches:
        texts = [
            processor.decode(ids.values.to_numpy().tolist()) if ids.values else ""
            for ids in batch
        ]
        yield pa.array(texts, pa.string())


def _load_validated_model(model: bytes) -> SentencePieceProcessor:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if processor.normalize("a") != f"{WORD_BOUNDARY_MARKER}a" or any(
        WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in pieces
    ):
        raise ValueError(
            "The model must mark the start of every word, and none of its pieces may span two words."
        )
    return processor


def _normalize_and_mark_chunks(batches: Batches, model: bytes) -> Batches:
    """Normalize and compress each text, replacing the first marker of each chunk with a space.

    Duplicate rows within a batch are collapsed into one row with a count, so they are shuffled only once.
    """
    processor = SentencePieceProcessor(model_proto=model)
    compressor = zstandard.ZstdCompressor()
    schema = pa.schema(
        {
            "block": pa.int64(),
            "doc_id": pa.int64(),
            "marked": pa.binary(),
            "copies": pa.int64(),
        }
    )
    for batch in slice_batches(batches):
        rows = []
        for (doc_id, text, block), count in Counter(
            zip(*batch.to_pydict().values())
        ).items():
            normalized = processor.normalize(text).replace(WORD_BOUNDARY_MARKER, " ")
            marked = (
                re.sub("(?<= ) ", WORD_BOUNDARY_MARKER, normalized)
                if "  " in normalized
                else normalized
            )
            rows.append((block, doc_id, compressor.compress(marked.encode()), count))
        yield pa.record_batch(list(zip(*rows)), schema)


def _encode_chunks(batches: Batches, model: bytes) -> Batches:
    """Tokenize requests that are sorted by partition. Each chunk's ids end with an out-of-vocabulary separator id."""
    processor = SentencePieceProcessor(model_proto=model)
    separator_id = processor.get_piece_size()
    id_dtype = np.min_scalar_type(separator_id)
    cache, current_partition = {}, None
    for batch in batches:
        responses = []
        for partition, request in zip(batch["part"].to_pylist(), batch["chunks"]):
            if partition != current_partition or len(cache) > CHUNK_CACHE_SIZE:
                cache, current_partition = {}, partition
            chunks = zstandard.decompress(request.as_py()).decode().split(" ")
            cache_misses = [chunk for chunk in chunks if chunk not in cache]
            # SentencePiece restores the leading marker, except when the chunk is empty.
            for chunk, ids in zip(
                cache_misses, processor.encode(cache_misses, num_threads=1)
            ):
                cache[chunk] = np.array(
                    [
                        *(ids or [processor.piece_to_id(WORD_BOUNDARY_MARKER)]),
                        separator_id,
                    ],
                    id_dtype,
                ).tobytes()
            responses.append(
                zstandard.compress(b"".join([cache[chunk] for chunk in chunks]))
            )
        yield pa.record_batch(
            {
                "part": batch["part"],
                "block": batch["block"],
                "ids": pa.array(responses, pa.binary()),
            }
        )


def _unpack_chunk_ids(responses: list[bytes], separator_id: int) -> pa.ListArray:
    """Decompress a block's responses into one list of token ids per requested chunk."""
    ids = np.frombuffer(
        b"".join(map(zstandard.decompress, responses)), np.min_scalar_type(separator_id)
    )
    lengths = np.diff(np.flatnonzero(ids == separator_id), prepend=-1) - 1
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), ids[ids != separator_id].astype(np.int32)
    )


class _Block:
    """The dictionary-encoded chunks of a block of documents, independent of input row order."""

    def __init__(self, rows: pa.Table, parts: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("marked", "ascending")])
        decompressor = zstandard.ZstdDecompressor()
        encoded_slices = []
        chunk_counts = []
        for start, end in slice_by_weight(
            pc.binary_length(self.rows["marked"]).to_numpy(), SLICE_BYTES // 2
        ):
            texts = map(
                decompressor.decompress, self.rows["marked"][start:end].to_pylist()
            )
            # Every non-empty text starts with a space, so the first element of each split is not a chunk.
            split_texts = pc.split_pattern(pa.array(list(texts), pa.binary()), " ")
            is_chunk = np.ones(len(split_texts.values), bool)
            is_chunk[split_texts.offsets.to_numpy()[:-1]] = False
            encoded_slices.append(
                split_texts.values.dictionary_encode().filter(is_chunk)
            )
            chunk_counts.append(split_texts.value_lengths().to_numpy() - 1)
        chunks = pa.chunked_array(encoded_slices).unify_dictionaries().combine_chunks()
        self.vocabulary = chunks.dictionary
        self.codes = chunks.indices.to_numpy()
        self.offsets = lengths_to_offsets(np.concatenate(chunk_counts))
        partition_ids = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, self.vocabulary.to_numpy(False)), np.int64
            )
            % parts
        )
        self.asked = np.argsort(partition_ids, kind="stable")
        self.part_offsets = lengths_to_offsets(
            np.bincount(partition_ids, minlength=parts)
        )
        # Otherwise Arrow's memory pool retains this memory in every Python worker that has processed a block.
        pa.default_memory_pool().release_unused()

    def by_part(self) -> Iterator[list[bytes]]:
        """Yield the distinct chunks for each partition of the lookup table."""
        for start, end in pairwise(self.part_offsets):
            yield self.vocabulary.take(self.asked[start:end]).to_numpy(False).tolist()

    def with_ids(self, chunk_token_ids: pa.ListArray) -> pa.Table:
        """Return each row with its token ids, given the per-chunk ids in ``by_part`` order."""
        ids_by_code = chunk_token_ids.take(np.argsort(self.asked))
        results = []
        for start, end in slice_by_weight(np.diff(self.offsets), SLICE_BYTES // 8):
            rows = self.rows.slice(start, end - start)
            offsets = self.offsets[start : end + 1]
            ids_by_position = ids_by_code.take(self.codes[offsets[0] : offsets[-1]])
            ids = pa.ListArray.from_arrays(
                ids_by_position.offsets.take(offsets - offsets[0]),
                ids_by_position.values,
            )
            deduplicated = pa.table({"doc_id": rows["doc_id"], "token_ids": ids})
            results.append(
                deduplicated.take(
                    np.repeat(np.arange(len(rows)), rows["copies"].to_numpy())
                )
            )
        return pa.concat_tables(results)
