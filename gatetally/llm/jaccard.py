"""Near-duplicate detection by Jaccard similarity of word shingles, using a grouped prefix join.

With shingles ordered by ascending frequency, two similar sets must share one of their first few
shingles, their *prefixes*. Sets with the same size and prefix pass or fail every filter together,
so they are collapsed into a group. Pairs of groups are filtered, and only the remaining pairs are
expanded into members and verified (Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins",
2012).

The join is exact, and identical sets are deduplicated first. Finding connected components does not
require every similar pair: sets are first compared with a few leaders, which connects a large
cluster of near duplicates at one comparison per member, and then with every candidate that is still
in another component. The cost remains quadratic when many sets pass the filters without being
similar. Use :func:`similarity_join` to get the similar pairs (links) themselves. Shingles are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gatetally.functions.measures import zero_if_null
from gatetally.llm.rows import (
    DOC_KEY,
    with_row_struct,
    key_columns,
    restore,
    text_bytes,
)
from gatetally.llm.storage import releasing_shuffles, materialise_table, workspace
from gatetally.llm.words import (
    WHITESPACE_LOWER_TABLE,
    iter_text_chunks,
    to_hash_list_array,
    mix64,
    sorted_unique,
    hash_words,
)
from gatetally.operators.graph import connected_components
from gatetally.operators.joins import HotKeys, lookup_join
from gatetally.sources.scratch import create_scratch_folder

# The prefilter samples this multiple of the fraction of shingles that a similar set may lack.
_SCREENING_MARGIN = 1.7
# Groups that share a prefix shingle are joined in tiles of about this size.
GROUPS_PER_TILE = 256
# When listing all links, larger groups are expanded in parts of about this size.
SETS_PER_PART = 64


class SimilarityJoin(NamedTuple):
    """All similar pairs in a corpus, grouped into classes of documents with identical shingle sets.

    Attributes:
        members: The documents with ``n_shingles``, ``class_id`` and ``n_links``, the number of
            other rows that each is similar to, including its duplicates.
        links: One row per pair of similar classes: ``class_a`` and ``class_b`` in ascending order,
            the ``overlap`` of their sets and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class _Similarity:
    """Predicates for a minimum Jaccard similarity, evaluated in integer arithmetic."""

    least: Fraction

    @classmethod
    def of(cls, threshold: float) -> "_Similarity":
        """Convert ``threshold`` to a fraction so that rounding cannot drop pairs exactly at it."""
        if not 0 < threshold <= 1:
            raise ValueError("a threshold is above 0 and up to 1")
        return cls(Fraction(threshold).limit_denominator(10**6))

    def allows(self, overlap: Column, size: Column) -> Column:
        """Check whether a set that shares ``overlap`` of its shingles can reach the threshold."""
        return overlap * self.least.denominator >= size * self.least.numerator

    def holds(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with ``overlap`` shingles in common meet the threshold."""
        numerator, denominator = self.least.as_integer_ratio()
        return overlap * (numerator + denominator) >= (size + other_size) * numerator

    def possible(self, entry: str, other: str) -> Column:
        """Apply the length and positional filters to two prefix entries for the same shingle."""
        max_overlap = F.least(f"{entry}.remaining", f"{other}.remaining")
        return self.holds(max_overlap, F.col(f"{entry}.size"), F.col(f"{other}.size"))


def iter_shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted hashes.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    word_hashes, text_offsets = hash_words(texts, WHITESPACE_LOWER_TABLE)
    shingles = word_hashes
    for offset in range(1, width):
        shingles = mix64(shingles[:-1]) + word_hashes[offset:]
    for start, end in pairwise(text_offsets.tolist()):
        if end - start >= width:
            yield sorted_unique(shingles[start : end - width + 1])
        else:
            short_text_shingles = (
                [xxh3_64_intdigest(word_hashes[start:end].tobytes())]
                if end > start
                else []
            )
            yield np.array(short_text_shingles, np.uint64)


def near_duplicate_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    Two documents are linked if the Jaccard similarity of their sets of ``width`` consecutive words
    is at least ``threshold``. Words are split on ASCII whitespace, with A-Z lowercased. A document
    without words has no links, and duplicate rows are linked like any other duplicates. Documents
    with null ids are included, but ``component_id`` is null only if all ids in the component are.
    """
    members = _assign_components(docs, width, threshold)
    joined = with_row_struct(docs, *key_columns()).join(members, DOC_KEY)
    return restore(joined, n_shingles=F.col("size"), component_id=F.col("least.doc_id"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id per component of :func:`near_duplicate_components`."""
    members = _assign_components(docs, width, threshold)
    representatives = members.filter(
        "doc_no = least.doc_no and doc_hash = least.doc_hash"
    )
    return restore(
        with_row_struct(docs, *key_columns())
        .dropDuplicates(DOC_KEY)
        .join(representatives, DOC_KEY, "left_semi")
    )


def similarity_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> SimilarityJoin:
    """Return every link behind :func:`near_duplicate_components`, for auditing or threshold tuning.

    Documents with identical sets form one class and are never paired. A cluster of n distinct near
    duplicates still has n^2 / 2 links, which are spread over many tasks; components are far cheaper
    for deduplication. A class is identified by its smallest id, or null if it has none, so
    different texts that share an id can have the same ``class_id``. A document without words forms
    its own class with no links.
    """
    similarity = _Similarity.of(threshold)
    spark = docs.sparkSession
    members_path = f"{create_scratch_folder(spark)}/rows"
    with workspace(spark) as persist_result, releasing_shuffles(spark):
        prefiltered = _prefilter_sets(docs, width, similarity)
        sets = materialise_table(
            _build_full_shingle_sets(docs, prefiltered.filter("to_join"), width)
        )
        candidates = materialise_table(
            _generate_candidate_pairs(_group_by_prefix(sets, similarity), similarity)
        )
        links = materialise_table(_verified(candidates, sets, similarity))
        min_id = F.min("doc_id").alias("class_id")
        row_count = F.sum("count").alias("rows")
        classes = materialise_table(
            prefiltered.groupBy("set_id").agg(min_id, row_count)
        )
        for side in ("a", "b"):
            links = links.join(
                classes.toDF(side, f"{side}_class", f"{side}_rows"), side
            )
        links = persist_result(links)
        members = prefiltered.join(
            materialise_table(_with_link_counts(classes, links)), "set_id"
        )
        members = materialise_table(
            members.select(*DOC_KEY, "size", "class_id", "n_links"), members_path
        )

    n_links = F.when(F.col("size") > 0, F.col("n_links")).otherwise(0)
    joined = with_row_struct(docs, *key_columns()).join(members, DOC_KEY)
    class_ids = F.sort_array(F.array("a_class", "b_class"))
    return SimilarityJoin(
        restore(
            joined,
            n_shingles=F.col("size"),
            class_id=F.col("class_id"),
            n_links=n_links,
        ),
        links.select(
            class_ids[0].alias("class_a"),
            class_ids[1].alias("class_b"),
            "overlap",
            "similarity",
        ),
    )


def _with_link_counts(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``: the other rows in the same class plus all rows in similar classes."""
    endpoints = F.stack(F.lit(2), "a", "b_rows", "b", "a_rows").alias(
        "set_id", "partners"
    )
    neighbour_counts = (
        links.select(endpoints)
        .groupBy("set_id")
        .agg(F.sum("partners").alias("partners"))
    )
    n_links = F.col("rows") - 1 + zero_if_null(F.col("partners"))
    return classes.join(neighbour_counts, "set_id", "left").withColumn(
        "n_links", n_links
    )


def _assign_components(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """Return each ``DOC_KEY`` with its set ``size`` and its component's minimum, ``least``."""
    similarity = _Similarity.of(threshold)
    with workspace(docs.sparkSession) as persist_result, releasing_shuffles(
        docs.sparkSession
    ):
        prefiltered = _prefilter_sets(docs, width, similarity)
        sets = materialise_table(
            _build_full_shingle_sets(docs, prefiltered.filter("to_join"), width)
        )
        labels = _find_components(sets, _group_by_prefix(sets, similarity), similarity)
        labelled = materialise_table(_with_component_labels(prefiltered, labels))
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", *DOC_KEY
        )
        representatives = materialise_table(
            labelled.groupBy("label").agg(F.min(sort_key).alias("least"))
        )
        return persist_result(
            labelled.join(representatives, "label").select(*DOC_KEY, "size", "least")
        )


def _prefilter_sets(docs: DataFrame, width: int, similarity: _Similarity) -> DataFrame:
    """Return each ``DOC_KEY`` with its row ``count``, its ``set_id`` and a ``to_join`` flag.

    Most sets have so many shingles found in no other set that their prefix cannot match anything.
    Counting the shingles in a single hash range across all sets is enough to prove that. For each
    set that cannot be ruled out, one document is flagged for the join, so no link is lost.
    """
    if width < 1:
        raise ValueError("a shingle has at least one word")
    sample_fraction = float(_SCREENING_MARGIN * (1 - similarity.least))
    max_sampled_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                sets = list(iter_shingle_sets(texts, width))
                summary = {
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(
                        [xxh3_128_digest(hashes.tobytes()) for hashes in sets]
                    ),
                    "counted": to_hash_list_array(
                        [hashes[hashes <= max_sampled_hash] for hashes in sets]
                    ),
                }
                keys = {
                    name: batch[name].slice(offset, len(texts))
                    for name in ("doc_id", *DOC_KEY)
                }
                yield pa.record_batch(keys | summary)

    texts = docs.select(F.col("doc_id").cast("bigint"), *key_columns(), text_bytes())
    key_schema = texts.drop("text").schema.toDDL()
    schema = f"{key_schema}, size bigint, digest binary, counted array<bigint>"
    # Use the document key as the digest of an empty set so that empty sets are not deduplicated.
    key_bytes = F.concat_ws(" ", *DOC_KEY).cast("binary")
    digest = F.when(F.col("size") > 0, F.col("digest")).otherwise(key_bytes)
    with workspace(docs.sparkSession) as persist_result:
        summaries = materialise_table(
            texts.mapInArrow(summarise_batches, schema).withColumn("digest", digest)
        )
        distinct_sets = summaries.dropDuplicates(["digest"])
        distinct_sets = materialise_table(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        unshared_counts = (
            distinct_sets.select("set_id", F.explode("counted").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("sets"), F.min("set_id").alias("set_id"))
            .filter("sets = 1")
            .groupBy("set_id")
            .agg(F.count("*").alias("own"))
        )
        max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
        representative_key = F.when(
            similarity.allows(max_overlap, F.col("size")) & (max_overlap > 0),
            F.struct(*DOC_KEY),
        )
        sets = distinct_sets.join(unshared_counts, "set_id", "left").select(
            "digest", "set_id", representative_key.alias("by")
        )
        members = summaries.drop("counted").join(materialise_table(sets), "digest")
        to_join = F.col("by").eqNullSafe(F.struct(*DOC_KEY)).alias("to_join")
        return persist_result(
            members.groupBy("doc_id", *DOC_KEY, "size", "set_id", to_join).count()
        )


def _build_full_shingle_sets(
    docs: DataFrame, representatives: DataFrame, width: int
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_chunks(batch["text"]):
                sets = to_hash_list_array(list(iter_shingle_sets(texts, width)))
                ids = batch.select(["set_id", "size"]).slice(offset, len(texts))
                yield ids.append_column("shingles", sets)

    texts = docs.select(*key_columns(), text_bytes()).join(representatives, DOC_KEY)
    schema = "set_id bigint, size bigint, shingles array<bigint>"
    return texts.select("set_id", "size", "text").mapInArrow(shingle_batches, schema)


def _group_by_prefix(sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Compute each set's ``prefix`` and ``group``.

    A prefix entry holds a ``shingle`` and the number of shingles ``remaining`` from its position
    on. Shingles that occur in only one set would sort first and are omitted, so near duplicates
    with different edits can share a group.
    """
    shingles = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "shingle")
    with workspace(sets.sparkSession) as persist_result:
        shared_shingles = materialise_table(
            shingles.groupBy("shingle").count().filter("count > 1")
        )
        return persist_result(
            shingles.join(shared_shingles, "shingle")
            .withColumn(
                "remaining", F.row_number().over(frequency_window).cast("bigint")
            )
            .filter(similarity.allows(F.col("remaining"), F.col("size")))
            .groupBy("set_id", "size")
            .agg(
                F.sort_array(F.collect_list(F.struct("remaining", "shingle"))).alias(
                    "prefix"
                )
            )
            .withColumn("group", F.xxhash64("size", "prefix"))
        )


def _find_components(
    sets: DataFrame, members: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return the connected component ``label`` for each ``set_id`` in ``members``."""
    leader_pairs = materialise_table(_generate_leader_pairs(members, similarity))
    members = materialise_table(
        _with_component_labels(
            members, _cluster_similar_pairs(leader_pairs, sets, similarity)
        )
    )
    remaining_pairs = _generate_cross_label_pairs(members, similarity).join(
        leader_pairs, ["a", "b"], "left_anti"
    )
    links = _verified(materialise_table(remaining_pairs), sets, similarity)
    merged_labels = connected_components(
        links.selectExpr("a_label as node", "b_label as neighbour")
    )
    return (
        members.select("set_id", F.col("label").alias("node"))
        .join(materialise_table(merged_labels), "node", "left")
        .select("set_id", F.coalesce("label", "node").alias("label"))
    )


def _cluster_similar_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: _Similarity
) -> DataFrame:
    links = _verified(pairs, sets, similarity).selectExpr("a as node", "b as neighbour")
    return connected_components(links).withColumnRenamed("node", "set_id")


def _with_component_labels(members: DataFrame, labels: DataFrame) -> DataFrame:
    joined = members.join(labels, "set_id", "left")
    return joined.withColumn("label", F.coalesce("label", "set_id"))


def _generate_leader_pairs(members: DataFrame, similarity: _Similarity) -> DataFrame:
    """Pair each set with its group's head (smallest set id) and its prefix shingles' leaders.

    A shingle's leader is the head of the group in which it has the earliest position, that is, the
    fewest rarer shingles. Members may all be similar to that leader but not to each other.
    """
    groups = materialise_table(
        members.groupBy("group", "size", "prefix").agg(F.min("set_id").alias("head"))
    )
    entries = groups.select("group", "head", "size", F.inline("prefix"))
    position = (F.col("size") - F.col("remaining")).alias("position")
    earliest_entry = F.min(F.struct(position, "head", "size", "remaining")).alias(
        "leader"
    )
    leaders = entries.groupBy("shingle").agg(
        earliest_entry, F.count("*").alias("groups")
    )
    candidate_heads = (
        entries.alias("entry")
        .join(materialise_table(leaders.filter("groups > 1")), "shingle")
        .filter(similarity.possible("entry", "leader"))
        .select("group", "leader.head")
        .union(groups.select("group", "head"))
    )
    return (
        members.join(materialise_table(candidate_heads.distinct()), "group")
        .filter("head != set_id")
        .select(
            F.least("head", "set_id").alias("a"),
            F.greatest("head", "set_id").alias("b"),
        )
        .distinct()
    )


def _generate_candidate_pairs(members: DataFrame, similarity: _Similarity) -> DataFrame:
    """Return the distinct pairs of sets whose groups pass the filters.

    Large groups are salted so that they are not expanded in a single task.
    """
    group_sizes = materialise_table(members.groupBy("group").count())
    salt = F.pmod(F.xxhash64("set_id"), F.ceil(F.col("count") / SETS_PER_PART))
    salted = materialise_table(
        members.join(group_sizes, "group").withColumn(
            "label", F.xxhash64("group", salt)
        )
    )
    left, right = (
        salted.select("label", F.col("set_id").alias(side)) for side in ("a", "b")
    )
    same_label_pairs = left.join(right, "label").filter("a < b").select("a", "b")
    return same_label_pairs.union(
        _generate_cross_label_pairs(salted, similarity).select("a", "b")
    )


def _generate_cross_label_pairs(
    members: DataFrame, similarity: _Similarity
) -> DataFrame:
    """Return all pairs of sets with different labels whose groups pass the filters.

    For each shingle, groups with the most frequent label are never joined with each other.
    """
    groups = members.select("group", "label", "size", "prefix").distinct()
    entries = groups.select("group", "label", "size", F.inline("prefix"))
    multi_label_shingles = (
        entries.groupBy("shingle", "label")
        .agg(F.count("*").alias("groups"), F.min("size").alias("size"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("labels"),
            F.max_by("label", "groups").alias("commonest"),
            F.min("size").alias("least_size"),
            F.ceil(F.sum("groups") / GROUPS_PER_TILE).alias("tiles"),
        )
        .filter("labels > 1")
    )
    can_meet_threshold = similarity.holds(
        F.col("remaining"), F.col("size"), F.col("least_size")
    )
    entries = materialise_table(
        entries.join(materialise_table(multi_label_shingles), "shingle").filter(
            can_meet_threshold
        )
    )
    tiled_entries = entries.withColumn(
        "tile", F.pmod(F.xxhash64("group", "label"), "tiles")
    )
    replicated_entries = entries.filter("label != commonest").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    group_keys = [
        F.struct(f"{side}.group", f"{side}.label") for side in ("one", "other")
    ]
    group_pairs = (
        replicated_entries.alias("one")
        .join(tiled_entries.alias("other"), ["shingle", "tile"])
        .filter(
            (F.col("one.label") != F.col("other.label"))
            & similarity.possible("one", "other")
        )
        .select(
            F.least(*group_keys).alias("one"), F.greatest(*group_keys).alias("other")
        )
        .distinct()
    )
    group_key = F.struct("group", "label")
    member = F.struct("set_id", "label")
    for side in ("one", "other"):
        side_members = members.select(
            group_key.alias(side), member.alias(f"{side}_set")
        )
        group_pairs = group_pairs.join(side_members, side)
    ordered_pair = {
        "a": F.least("one_set", "other_set"),
        "b": F.greatest("one_set", "other_set"),
    }
    return group_pairs.select(
        *(endpoint["set_id"].alias(name) for name, endpoint in ordered_pair.items()),
        *(
            endpoint["label"].alias(f"{name}_label")
            for name, endpoint in ordered_pair.items()
        ),
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: _Similarity) -> DataFrame:
    """Filter materialised ``pairs`` to similar sets ``a`` and ``b``, adding overlap and similarity.

    A cluster's leader is paired with every member. The rows are so narrow before the shingles are
    joined in that adaptive query execution would miss the skew, so hot keys are split by row count.
    """
    joined = pairs
    hot_keys = HotKeys.of_each(pairs, [["a"], ["b"]])
    for side in ("a", "b"):
        side_sets = sets.toDF(side, f"{side}_size", f"{side}_shingles")
        joined = lookup_join(joined, side_sets, [side], hot=hot_keys)
    overlap = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("bigint")
    a_size, b_size = F.col("a_size"), F.col("b_size")
    jaccard = overlap / (a_size + b_size - overlap)
    similar_pairs = joined.filter(similarity.holds(overlap, a_size, b_size))
    return similar_pairs.select(
        *pairs.columns, overlap.alias("overlap"), jaccard.alias("similarity")
    )
