"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the document schema. No stage needs other tables from the data directory ``sf_dir``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.llm.line_dedup import remove_similar_lines
from cartflow.llm.packing import pack_pieces
from cartflow.llm.pii import mask_personal_data
from cartflow.llm.quality import drop_low_quality
from cartflow.llm.queries import build_checksummed_pieces, read_corpus_table
from cartflow.llm.simhash import drop_near_duplicates
from cartflow.session import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are too short, too repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping one per group. Documents with no lines left are kept with empty text."""
    return _rewrite_documents(docs, remove_similar_lines)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and credentials with type-specific placeholders."""
    return _rewrite_documents(docs, mask_personal_data)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and position in a sequence of at most 2048 tokens."""
    packed = pack_pieces(build_checksummed_pieces(docs))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("pii", pii),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as Parquet to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _rewrite_documents(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to the document text and recompute ``n_chars`` if present, preserving other columns."""
    transformed = transform(
        docs.select(
            "doc_id",
            "text",
            F.struct("*").withField("text", F.lit("")).alias("original"),
        )
    )
    updated_doc = F.col("original").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        updated_doc = updated_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return transformed.select(updated_doc.alias("changed")).select("changed.*")
