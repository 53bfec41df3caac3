"""Corpus-wide removal of near-duplicate lines using only DataFrame operations.

Two lines are linked if the Jaccard similarity of their character shingle sets meets the threshold.
MinHash LSH generates candidate pairs, which are verified against the full sets. Union-find groups
the linked lines into connected components, and the first line of each component is kept.

A bucket's pairs are never fully materialized. Each line is compared with the bucket's first line,
which resolves a bucket of near-duplicates in linear time. To avoid missing candidates, lines still
outside the bucket's largest component are then compared with the other components' lines in tiles,
where a bitmap filter (Sandes et al., 2020) prunes pairs that cannot meet the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartflow.llm.corpus import (
    document_key,
    to_keyed_rows,
    releasing_shuffles,
    with_row_fields,
    dedup_order,
)
from cartflow.llm.line_similarity import (
    BITMAP_WORDS,
    LineSimilarity,
    bind_once,
    with_column_evaluated_once,
)
from cartflow.llm.union_find import UnionFind
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.session import checkpoint

WHITESPACE = " \t\v\f\r"
# Maximum number of lines from one bucket that a line is paired with in a single task.
TILE_LINES = 256
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6


@releasing_shuffles
def remove_similar_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove near-duplicate lines from each row's ``text`` and list their zero-based indices in ``removed_lines``.

    Text is split on line feeds and compared without normalization. Each component keeps its first line,
    ordered by document id (nulls last) and then by line number. Blank lines are kept, and a line shorter
    than a shingle counts as one shingle. Null text stays null, and text with all lines removed becomes
    empty. Rows with the same id and text are treated as one document and get the same result. Other
    columns pass through, but an existing ``removed_lines`` column is overwritten.
    """
    keyed_docs = with_column_evaluated_once(
        docs.select("doc_id", "text"), "key", document_key()
    ).drop("doc_id")
    exploded = keyed_docs.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    )
    digest = F.struct(
        F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b")
    )
    hashed_lines = exploded.filter(F.btrim("text", F.lit(WHITESPACE)) != "").withColumn(
        "digest", digest
    )
    occurrences = checkpoint(
        similarity.with_buckets(hashed_lines).withColumn(
            "line", F.monotonically_increasing_id()
        )
    )
    lines = checkpoint(
        summarize(
            occurrences, "digest", "buckets", line=F.min("line"), copies=F.count("*")
        )
    )

    candidate_pairs, members = _generate_candidates(lines)
    texts = _fetch_line_texts(
        _candidate_line_ids(candidate_pairs), occurrences, keyed_docs
    )
    components = UnionFind(_verify_pairs(candidate_pairs, texts, similarity))
    remaining_pairs = _find_cross_component_pairs(
        components.find(members, "line", "component"), texts, similarity
    )
    components.unite(
        _verify_pairs(
            remaining_pairs,
            _candidate_line_ids(remaining_pairs).narrow(texts),
            similarity,
        )
    )

    rows = _find_lines_to_remove(components, lines, occurrences).join(
        to_keyed_rows(docs)
    )
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        _remove_lines(F.col("row.text"), F.col("removed"))
    )
    return rows.select(
        with_row_fields(text=text, removed_lines=F.coalesce("removed", F.array()))
    ).select("row.*")


def _generate_candidates(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pair each bucket's first line with its other lines, and also return those others for buckets larger than two."""
    entries = lines.select("line", F.explode("buckets").alias("bucket"))
    buckets = summarize(
        entries, "bucket", low=F.min("line"), high=F.max("line"), size=F.count("*")
    )
    buckets = checkpoint(buckets.filter("size > 1"))
    # Most buckets have two lines, already given by min and max. Only larger buckets need a join to get their members.
    large_buckets = Lookup(
        buckets.filter("size > 2").select("bucket", "low"), ["bucket"]
    )
    members = checkpoint(large_buckets.join(entries, "inner").filter("line <> low"))
    candidate_pairs = checkpoint(
        buckets.select("low", "high").union(members.select("low", "line")).distinct()
    )
    return candidate_pairs, members.drop("low")


def _candidate_line_ids(pairs: DataFrame) -> Lookup:
    return Lookup.of_keys(pairs.selectExpr("stack(2, low, high) AS line"), "line")


def _fetch_line_texts(
    line_ids: Lookup, occurrences: DataFrame, docs: DataFrame
) -> DataFrame:
    """Fetch the text of candidate lines from their documents, so the text of other lines is never materialized."""
    positions = summarize(
        line_ids.join(occurrences, "left_semi"),
        "key",
        places=F.collect_list(F.array("line", "line_no")),
    )
    matched_docs = Lookup(positions, ["key"]).join(docs, "inner")

    def select_lines(lines: Column) -> Column:
        return F.transform(
            "places", lambda position: F.struct(position[0], lines[position[1]])
        )

    return checkpoint(
        matched_docs.select(F.inline(bind_once(F.split("text", "\n"), select_lines)))
        .toDF("line", "text")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. AQE handles join skew from lines with many candidates."""
    for side in ("low", "high"):
        pairs = pairs.join(texts.toDF(side, f"{side}_text").hint("merge"), side)
    scored_pairs = similarity.with_jaccard(pairs, "low_text", "high_text")
    return scored_pairs.filter(F.col("jaccard") >= similarity.threshold).select(
        "low", "high"
    )


def _find_cross_component_pairs(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs that share a bucket, belong to different components and pass the bitmap filter."""
    members = checkpoint(members)
    component_sizes = summarize(members, "bucket", "component", size=F.count("*"))
    largest = F.max_by("component", "size")
    num_tiles = F.ceil(F.sum("size") / TILE_LINES)
    unresolved_buckets = summarize(
        component_sizes, "bucket", largest=largest, tiles=num_tiles, kinds=F.count("*")
    ).filter("kinds > 1")
    members = Lookup(unresolved_buckets.drop("kinds"), ["bucket"]).join(
        members, "inner"
    )
    lines = Lookup(
        summarize(members, "line", buckets=F.collect_set("bucket")), ["line"]
    )
    bitmaps = similarity.bitmaps(lines.join(texts, "left_semi"))
    members = checkpoint(members.join(lines.table, "line").join(bitmaps, "line"))

    other = F.struct("line", "component", "size", "bits", "buckets").alias("other")
    tiled = members.select(
        "bucket", F.pmod(F.xxhash64("line"), "tiles").alias("tile"), other
    )
    replicated = members.filter("component <> largest").withColumn(
        "tile", F.expr("explode(sequence(0L, tiles - 1))")
    )
    total_size = F.col("size") + F.col("other.size")
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(bits[{word}] ^ other.bits[{word}])"
            for word in range(BITMAP_WORDS)
        )
    )
    passes_filter = (
        hamming_distance * (1 + similarity.threshold)
        <= total_size * (1 - similarity.threshold) + ROUNDING_TOLERANCE
    )
    # Similar lines share several buckets, so emit each pair from its first shared bucket only.
    is_first_bucket = F.expr(
        "bucket = array_min(array_intersect(buckets, other.buckets))"
    )
    pairs = replicated.join(tiled.hint("merge"), ["bucket", "tile"]).filter(
        F.expr("other.component = largest OR other.component < component")
        & F.when(passes_filter, is_first_bucket)
    )
    ordered_pairs = pairs.selectExpr(
        "least(line, other.line) AS low", "greatest(line, other.line) AS high"
    )
    return checkpoint(ordered_pairs.distinct())


def _find_lines_to_remove(
    components: UnionFind, lines: DataFrame, occurrences: DataFrame
) -> Lookup:
    """Return, for each document, the indices of the lines that are not the first in their component."""
    labelled = components.find_linked(lines.drop("buckets"), "line", "root").filter(
        "root IS NOT NULL OR copies > 1"
    )
    component_lookup = Lookup(
        labelled.selectExpr("digest", "coalesce(root, line) AS component"), ["digest"]
    )
    members = checkpoint(
        component_lookup.join(occurrences, "inner").select(
            "component", dedup_order("line_no").alias("place")
        )
    )
    first_occurrences = summarize(members, "component", place=F.min("place"))
    duplicates = members.join(
        first_occurrences.select("place").hint("merge"), "place", "left_anti"
    ).select("place.*")
    return Lookup(
        summarize(duplicates, "key", removed=F.sort_array(F.collect_set("line_no"))),
        ["key"],
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.array_join(bind_once(F.split(text, "\n"), filter_lines), "\n")
