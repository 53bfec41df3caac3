"""Run each operator with standard settings on a full table in a data directory, reducing large outputs to digests."""

import hashlib
from importlib.resources import files
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cartflow.llm.arrays import Batches
from cartflow.llm.chat_trees import format_as_trees, decode_trees
from cartflow.llm.corpus import tokenizer_file, text_or_empty
from cartflow.llm.embedding_dedup import embedding_components
from cartflow.llm.line_dedup import remove_similar_lines
from cartflow.llm.packing import tokenize_and_split, pack_pieces
from cartflow.llm.pii import mask_personal_data
from cartflow.llm.quality import judge_quality
from cartflow.llm.sentence_pieces import encode_documents
from cartflow.llm.sharding import assign_shards
from cartflow.llm.simhash import simhash_components
from cartflow.llm.substring_dedup import remove_repeated_spans

CHAT_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 0
NUM_SHARDS = 24
# Per-document overhead in a shard, in addition to the text.
RECORD_BYTES = 8
# Kinds of PII that can be detected without a label.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

# DuckDB reference query for ``repeated_span_removal``.
REPEATED_SPAN_REMOVAL_SQL = (
    files(__package__) / "sql/repeated_span_removal.sql"
).read_text(encoding="utf-8")

CHAT_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as prefix trees, decode the tokens, and return counts and digests per conversation."""
    tokenizer = tokenizer_file(CHAT_TOKENIZER)
    parts = decode_trees(format_as_trees(turns, tokenizer), tokenizer).selectExpr(
        "conv_id",
        "part",
        "size(turns) AS n_turns",
        r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS transcript",
        "loss_text",
        "length(formatted) AS formatted_chars",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(_digest_parts, from_arrow_schema(CHAT_DIGEST_SCHEMA))


def _digest_parts(batches: Batches) -> Batches:
    """Hash each conversation incrementally, part by part, so that it never has to fit in memory."""

    def digest_conversation(conv_id: int | None, parts) -> tuple:
        transcript_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            transcript_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["loss_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            transcript_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    conversations = groupby(
        (part for batch in batches for part in batch.to_pylist()),
        lambda part: part["conv_id"],
    )
    for digests in batched(
        (digest_conversation(*conversation) for conversation in conversations), 4096
    ):
        yield pa.record_batch(list(zip(*digests)), CHAT_DIGEST_SCHEMA)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in earlier documents, and return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at a cosine similarity threshold of 0.93."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of at most 2048 tokens and add the CRC-32 of each piece's token ids."""
    pieces = tokenize_and_split(docs, tokenizer_file(PACKING_TOKENIZER), EOS_TOKEN_ID)
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        build_checksummed_pieces(read_corpus_table(spark, data_dir)).drop("token_ids")
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_documents(
        read_corpus_table(spark, data_dir),
        tokenizer_file(SENTENCEPIECE_MODEL),
        also_decode=True,
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and the language/source outlier check."""
    scored_docs = judge_quality(read_corpus_table(spark, data_dir))
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_docs.select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id among its near-duplicates."""
    components = simhash_components(read_corpus_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def similar_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report which lines were removed."""
    deduplicated = remove_similar_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("bigint"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, ordered by a hash that keeps identical texts together."""
    doc_sizes = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + RECORD_BYTES).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.unhex(F.md5(text_or_empty())).alias("digest"),
    )
    assignments = assign_shards(
        doc_sizes,
        NUM_SHARDS,
        F.col("size"),
        group=F.col("digest"),
        order_within=["doc_id"],
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP, card and phone match counts, along with all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return mask_personal_data(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )
