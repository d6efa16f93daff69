"""Exact Jaccard similarity self-join on word shingles, using PartEnum signatures.

Similar sets differ in only a few shingles. PartEnum (Arasu, Ganti and Kaushik, "Efficient exact set-similarity joins",
2006) hashes the shingles into many parts, and each part into three cells. For every two-cell subset of a part, a
set's signature is the hash of its shingles in those cells. A single difference cannot affect all three subsets, so a
pair that differs in fewer than two shingles per part shares a signature. The number of parts depends on the size band,
and a set also generates signatures for the next band if it could have a match there.

The job has five steps:

1. Deduplicate identical texts and hash-partition the distinct texts into batches.
2. Look up the corpus-wide frequency of each batch's signatures and apply prefix filtering. There are more parts than
   the guarantee requires, so a set can drop its most frequent signatures, which come from boilerplate, without missing
   a match. Most sets have no shared signatures left and need no further processing.
3. For hot signatures, which many sets share, verify each set against a representative and a few of the other sets.
   This merges a large group of near-duplicates in time linear in its size.
4. Generate the remaining candidates, skipping sets that are already connected. A signature whose sets all belong to
   one group is pruned. For the others, only the sets outside the signature's largest group must be compared with all
   of its sets. The remaining sets are packed into blocks and paired with the blocks that may contain a new match, so
   comparisons run in tiles of bounded size.
5. Compute exact intersection sizes per tile and emit a spanning forest instead of all matching pairs. Then merge the
   forests into connected components.

Shingles are compared by their 64-bit hashes. No other step can introduce false negatives or false positives.
"""

from collections import defaultdict
from itertools import combinations, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidegauge.llm.arrow_text import hash_words, splitmix64_finalise, split_words
from tidegauge.llm.components import connected_components, find_component_roots
from tidegauge.llm.exact_dedup import mark_exact_duplicates
from tidegauge.llm.ordering import running_total, write_and_clean_up_shuffles
from tidegauge.sources.folders import create_scratch_dir

CELLS = 3
SUBSETS = list(combinations(range(CELLS), CELLS - 1))
# Band b covers set sizes up to 2**b. The first band is wide so that the shingles of a small set rarely share a cell.
FIRST_BAND = 7
SPARE_PARTS = 1.4

BATCH_BYTES = 2**22
BYTES_PER_ROW = 256
BLOCK_SHINGLES = 2**17
BLOCK_SETS = 256
SLAB_SHINGLES = 2048

# A signature in more sets than this is hot. A set is compared with the representatives of its hottest signatures.
CROWD = 32
REPRESENTATIVES_PER_SET = 2
CROWD_TILES_PER_BLOCK = 4


class SetSignatures(NamedTuple):
    """Signatures for a batch of sets, with one entry per set and size band in which it could have a match."""

    set_index: np.ndarray
    band: np.ndarray
    # Maximum size of the symmetric difference with a matching set in that band.
    differences: np.ndarray
    # Start row of each entry in `signatures`, followed by the end offset of the last entry.
    offsets: np.ndarray
    # One row per part and one column per subset, with -1 for empty subsets.
    signatures: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than `width` words yields one shingle."""
    vocabulary, word_indices, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded = np.insert(
        hash_words(vocabulary)[word_indices], np.repeat(offsets[1:], width), 0
    )
    shingle_hashes = np.zeros(len(padded) - width, np.uint64)
    for position, multiplier in enumerate(
        splitmix64_finalise(np.arange(1, width + 1, dtype=np.uint64)) | 1
    ):
        shingle_hashes += multiplier * padded[position : position - width]
    shingle_hashes = splitmix64_finalise(shingle_hashes)

    sets = []
    for index, (start, end) in enumerate(pairwise(offsets.tolist())):
        shingles = np.sort(
            shingle_hashes[start + index * width :][: max(end - start - width + 1, 1)]
        )
        is_duplicate = shingles[1:] == shingles[:-1]
        sets.append(
            shingles[np.append(True, ~is_duplicate)] if is_duplicate.any() else shingles
        )
    return sets


def compute_signatures(
    sets: list[np.ndarray], percent: int, n_buckets: int
) -> SetSignatures:
    """Compute PartEnum signatures. The upper 32 bits of each identify the bucket used to count its frequency.

    A pair is matched in the band of its larger set. Signature collisions only cost an extra comparison.
    """
    entries = []
    for index, size in enumerate(map(len, sets)):
        max_match_size = size * 100 // percent
        first_band, last_band = (
            max((limit - 1).bit_length(), FIRST_BAND)
            for limit in (size, max_match_size)
        )
        for band in range(first_band, last_band + 1):
            max_differences = (
                (size + min(max_match_size, 2**band))
                * (100 - percent)
                // (100 + percent)
            )
            n_parts = (
                ceil(SPARE_PARTS * 2**band * (100 - percent) / (100 + percent)) + 1
            )
            entries.append((index, size, band, max_differences, n_parts))
    set_index, size, band, max_differences, n_parts = np.array(entries).T
    offsets = np.append(0, np.cumsum(n_parts))

    # Sum the shingle hashes in each cell to get an order-independent hash.
    shingles = np.concatenate([sets[index] for index in set_index])
    cell_index = (shingles >> 32).view(np.int64) * np.repeat(
        CELLS * n_parts, size
    ) >> 32
    cell_sums = np.zeros((offsets[-1], CELLS), np.uint64)
    np.add.at(
        cell_sums.ravel(), np.repeat(CELLS * offsets[:-1], size) + cell_index, shingles
    )

    signatures = np.empty((len(cell_sums), len(SUBSETS)), np.int64, order="F")
    for column, subset in enumerate(SUBSETS):
        subset_sums = sum(cell_sums[:, cell] for cell in subset)
        hashes = splitmix64_finalise(
            subset_sums
            + np.repeat(band * len(SUBSETS) + column, n_parts).view(np.uint64)
        )
        bucketed_hashes = (hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF
        signatures[:, column] = np.where(
            subset_sums != 0, bucketed_hashes.view(np.int64), -1
        )
    return SetSignatures(set_index, band, max_differences, offsets, signatures)


def select_prefix_signatures(
    signatures: np.ndarray, frequency: np.ndarray, max_differences: int
) -> tuple[np.ndarray, bool]:
    """Return a mask of the prefix signatures and whether the prefix is long enough to find every match.

    The prefix takes the rarest signatures until `max_differences` differing shingles can no longer change them all.
    It takes one difference to change a part's first signature and another to also change its last. Any matching set
    therefore shares a signature in the prefix. All sets use the same ordering, so the first signature that the two
    have in common is in both prefixes.
    """
    sentinel = np.iinfo(np.int64).max
    rank = np.where(
        signatures < 0,
        sentinel,
        np.minimum(frequency, 2**30) << 32 | signatures & 0xFFFFFFFF,
    )
    boundary_ranks = np.concatenate([rank.min(axis=1), rank.max(axis=1)])
    cutoff = np.partition(boundary_ranks, max_differences)[max_differences]
    return (rank <= cutoff) & (signatures >= 0), cutoff < sentinel


def select_candidate_signatures(
    entries: SetSignatures, frequency: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each candidate set's index to a two-row array of its shared prefix signatures and their frequencies."""
    # Most sets can be skipped: they have more unique signatures than the allowed differences could account for.
    is_unique = (frequency == 1) & (entries.signatures >= 0)
    min_differences = np.add.reduceat(
        is_unique.any(axis=1).astype(np.int64) + is_unique.all(axis=1),
        entries.offsets[:-1],
    )

    selected = defaultdict(list)
    for entry in np.flatnonzero(min_differences <= entries.differences):
        parts = slice(*entries.offsets[entry : entry + 2])
        is_selected, has_full_prefix = select_prefix_signatures(
            entries.signatures[parts], frequency[parts], entries.differences[entry]
        )
        is_selected &= frequency[parts] > 1
        selected[entries.set_index[entry]].append(
            [entries.signatures[parts][is_selected], frequency[parts][is_selected]]
        )
        if not has_full_prefix:
            # The set may agree with a match only on empty subsets, so add the band's fallback signature.
            selected[entries.set_index[entry]].append([[-entries.band[entry]], [1]])
    return {index: np.concatenate(chunks, axis=1) for index, chunks in selected.items()}


def collect_lists_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct keys and each column grouped into one list per key. `keys` must be sorted."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    offsets = np.append(starts, len(keys))
    return keys[starts], {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def build_signature_table(
    texts: DataFrame, n_batches: int, width: int, percent: int
) -> DataFrame:
    """Return one row per text with `n_shingles` and, for match candidates, `shingles` and shared `signatures`.

    The `anchor` is one of those signatures, chosen by a frequency-weighted min-hash so that similar sets tend to get
    the same one. Signatures are shuffled as one list per batch and bucket, in which a hot signature appears only once.
    """

    def count_batch_signatures(batch: pa.Table) -> pa.Table:
        all_signatures = compute_signatures(
            build_shingle_sets(batch["text"].combine_chunks(), width),
            percent,
            n_batches,
        ).signatures.ravel("K")
        signatures, counts = np.unique(
            all_signatures[all_signatures >= 0], return_counts=True
        )
        buckets, lists = collect_lists_by_key(
            signatures >> 32,
            tags=signatures.astype(np.int32),
            counts=counts.astype(np.int32),
        )
        return pa.table(
            {
                "bucket": buckets,
                "batch": pa.repeat(batch["batch"][0], len(buckets)),
                **lists,
            }
        )

    def aggregate_frequencies(bucket: pa.Table) -> pa.Table:
        tags = pc.list_flatten(bucket["tags"]).combine_chunks()
        tag_index = tags.dictionary_encode().indices.to_numpy()
        frequency = np.bincount(
            tag_index, pc.list_flatten(bucket["counts"]).to_numpy()
        )[tag_index].astype(np.int64)
        is_shared = frequency > 1
        row_index = np.repeat(
            np.arange(len(bucket)), pc.list_value_length(bucket["tags"]).to_numpy()
        )[is_shared]
        signatures = bucket["bucket"][0].as_py() << 32 | tags.to_numpy()[
            is_shared
        ].view(np.uint32).astype(np.int64)
        batch_rows, lists = collect_lists_by_key(
            row_index, signatures=signatures, frequencies=frequency[is_shared]
        )
        return pa.table({"batch": bucket["batch"].take(batch_rows), **lists})

    def build_signature_rows(batch: pa.Table, frequency_table: pa.Table) -> pa.Table:
        sets = build_shingle_sets(batch["text"].combine_chunks(), width)
        entries = compute_signatures(sets, percent, n_batches)
        lookup_index = pc.index_in(
            entries.signatures.ravel("F"),
            pc.list_flatten(frequency_table["signatures"]),
        )
        frequency = (
            pc.list_flatten(frequency_table["frequencies"])
            .take(lookup_index)
            .fill_null(1)
            .to_numpy()
        )

        rows = [{"n_shingles": len(shingles)} for shingles in sets]
        selected = select_candidate_signatures(
            entries, frequency.reshape(entries.signatures.shape, order="F")
        )
        for index, (signatures, frequencies) in selected.items():
            anchor_index = np.argmin(
                splitmix64_finalise(signatures.view(np.uint64)) / frequencies
            )
            rows[index] |= {
                "anchor_frequency": frequencies[anchor_index],
                "anchor": signatures[anchor_index],
                "signatures": signatures,
                "shingles": sets[index].tobytes(),
            }
        types = dict.fromkeys(["n_shingles", "anchor_frequency", "anchor"], pa.int64())
        types |= {"signatures": pa.list_(pa.int64()), "shingles": pa.binary()}
        passthrough = {name: batch[name] for name in ("id", "text_sha256", "copies")}
        return pa.table(
            passthrough
            | {
                name: pa.array([row.get(name) for row in rows], types[name])
                for name in types
            }
        )

    batches = texts.withColumn(
        "batch", F.pmod(F.xxhash64("text_sha256"), F.lit(n_batches))
    ).groupBy("batch")
    signature_frequencies = (
        batches.applyInArrow(
            count_batch_signatures,
            "bucket long, batch long, tags array<int>, counts array<int>",
        )
        .groupBy("bucket")
        .applyInArrow(
            aggregate_frequencies,
            "batch long, signatures array<long>, frequencies array<long>",
        )
    )
    return batches.cogroup(signature_frequencies.groupBy("batch")).applyInArrow(
        build_signature_rows,
        "id long, text_sha256 string, copies long, n_shingles long, anchor_frequency long, anchor long, "
        "signatures array<long>, shingles binary",
    )


def intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Count the shingles shared by each pair of different sets, using a chunked incidence matrix product."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    equals_previous = np.append(False, np.diff(shingles[order]) == 0)
    is_shared = equals_previous | np.roll(equals_previous, -1)
    set_index = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order[is_shared]]
    chunk_index, column = np.divmod(
        np.cumsum(~equals_previous[is_shared]) - 1, SLAB_SHINGLES
    )

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_index, prepend=-1)), len(set_index)]
    ):
        chunk = np.zeros((len(sets), SLAB_SHINGLES), np.float32)
        chunk[set_index[start:end], column[start:end]] = 1
        sizes += (chunk @ chunk.T).astype(np.int64)
    return sizes


def verify_tiles(visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Verify candidates per tile and return each matched set's linked document count and component `root` id.

    Each row of `visits` assigns a `set_number` to the tile keyed by (`low`, `high`), where it is compared with every
    set that has a different `side`.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        shingle_sets = [
            np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
        ]
        size = np.array([len(shingles) for shingles in shingle_sets])
        side = tile["side"].to_numpy()
        overlap = intersection_sizes(shingle_sets)
        adjacency = (100 * overlap >= percent * (size[:, None] + size - overlap)) & (
            side[:, None] != side
        )
        results = {
            "n_links": adjacency @ tile["copies"].to_numpy(),
            "root": tile["id"].take(find_component_roots(adjacency)),
        }
        return pa.table(
            {"set_number": tile["set_number"], "id": tile["id"], **results}
        ).filter(adjacency.any(axis=1))

    scratch_dir = create_scratch_dir(sets.sparkSession, "links")
    (
        visits.join(sets.select("set_number", "id", "copies", "shingles"), "set_number")
        .groupBy("low", "high")
        .applyInArrow(verify_tile, "set_number long, id long, n_links long, root long")
        .write.parquet(scratch_dir)
    )
    return sets.sparkSession.read.parquet(scratch_dir)


def assign_representative_tiles(candidates: DataFrame) -> DataFrame:
    """Assign sets with hot signatures to small tiles, each holding a representative and a random split of its sets."""
    weight = F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS)).alias("room")
    id_hash = F.xxhash64("id").alias("lot")
    postings = candidates.select(
        "set_number", weight, id_hash, F.explode("signatures").alias("held")
    )
    hot_signatures = (
        postings.groupBy("held")
        .agg(
            F.count("*").alias("n_holders"),
            F.min_by("set_number", "lot").alias("representative"),
        )
        .filter(F.col("n_holders") > CROWD)
    )
    frequency_window = Window.partitionBy("set_number").orderBy(
        F.desc("n_holders"), "representative"
    )
    scratch_dir = create_scratch_dir(candidates.sparkSession, "crowds")
    (
        postings.join(hot_signatures, "held")
        .filter(F.col("set_number") != F.col("representative"))
        .groupBy("set_number", "room", "representative")
        .agg(F.max("n_holders").alias("n_holders"))
        .withColumn("choice", F.row_number().over(frequency_window))
        .filter(F.col("choice") <= REPRESENTATIVES_PER_SET)
        .write.parquet(scratch_dir)
    )
    assignments = candidates.sparkSession.read.parquet(scratch_dir)

    n_tiles = F.ceil(F.sum("room") * CROWD_TILES_PER_BLOCK / BLOCK_SHINGLES).alias(
        "n_tiles"
    )
    tile_counts = assignments.groupBy("representative").agg(n_tiles)
    salt = F.pmod(F.xxhash64("set_number", "representative"), "n_tiles").alias("share")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
    return (
        assignments.join(tile_counts, "representative")
        .select("set_number", "representative", salt)
        .union(tile_counts.select("representative", "representative", all_salts))
        .select(
            "set_number",
            F.col("representative").alias("low"),
            F.col("share").alias("high"),
        )
        .withColumn("side", F.col("set_number"))
    )


def assign_cross_group_tiles(candidates: DataFrame) -> DataFrame:
    """Assign sets to tiles so that each pair sharing a signature but not a `group` is compared exactly once."""
    postings = candidates.select(
        "set_number", "group", F.explode("signatures").alias("signature")
    )
    cross_group_signatures = (
        postings.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("main_group"),
            F.count("*").alias("n_groups"),
        )
        .filter(F.col("n_groups") > 1)
    )
    signature_struct = F.struct(
        "signature", (F.col("group") != F.col("main_group")).alias("is_outsider")
    )
    pending_sets = (
        postings.join(cross_group_signatures, "signature")
        .groupBy("set_number")
        .agg(F.collect_list(signature_struct).alias("held"))
    )
    scratch_dir = create_scratch_dir(candidates.sparkSession, "searching")
    set_metadata = candidates.select(
        "set_number", "group", "anchor_frequency", "anchor", "n_shingles"
    )
    pending_sets.join(set_metadata, "set_number").write.parquet(scratch_dir)

    # Co-locate the sets outside a signature's main group, so that a large group's members are replicated to few tiles.
    sets_with_offsets = running_total(
        candidates.sparkSession.read.parquet(scratch_dir),
        [
            F.array_contains("held.is_outsider", True),
            "anchor_frequency",
            "anchor",
            "set_number",
        ],
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_SETS)),
    )
    block = F.floor(F.col("total_before") / BLOCK_SHINGLES).alias("block")
    postings = sets_with_offsets.select("set_number", "group", block, F.inline("held"))
    # Per signature, pair a block with all sets outside the main group, and with the main group too if it has such a set.
    outsider_flags = F.when(F.bool_or("is_outsider"), F.lit([True, False])).otherwise(
        F.lit([True])
    )
    only_group = F.when(F.min("group") == F.max("group"), F.min("group"))
    target_blocks = (
        postings.groupBy("signature", F.col("block").alias("other_block"))
        .agg(outsider_flags.alias("receives"), only_group.alias("only_group"))
        .withColumn("is_outsider", F.explode("receives"))
    )
    # Sets in the same block are compared in that block's diagonal tile.
    side = F.when(
        F.col("block") == F.col("other_block"), F.col("set_number")
    ).otherwise(F.col("block"))
    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    return (
        postings.join(target_blocks, ["signature", "is_outsider"])
        .filter(~F.col("group").eqNullSafe(F.col("only_group")))
        .select("set_number", low.alias("low"), high.alias("high"), side.alias("side"))
        .distinct()
    )


def link_similar_texts(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's integer id, `n_shingles`, `component_id` and, if `count_links` is set, `n_links`.

    Each text is split on ASCII whitespace, ASCII-lowercased and converted to a set of `width`-word shingles. Two rows
    are linked if their Jaccard similarity is at least `percent`. `component_id` is the smallest id in the row's
    connected component, including its own. `n_links` is the number of other rows directly linked to it. Computing it
    requires comparing every pair in a near-duplicate group, which is quadratic in the group's distinct texts.

    Null or empty texts have no shingles and no links. Texts are never truncated. Duplicate rows link to each other,
    and an id with multiple texts merges their components. Rows with a null id are excluded from matching and get null
    results. Other columns are ignored, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    is_valid = F.col("id").isNotNull() & F.col("text").rlike(r"[^\x20\x09-\x0D]")
    default_count = F.when(F.col("id").isNotNull(), F.lit(0).cast("long"))
    skipped_rows = rows.filter(~is_valid).select(
        "id",
        default_count.alias("n_shingles"),
        F.col("id").alias("component_id"),
        default_count.alias("n_links"),
    )

    marked_rows = mark_exact_duplicates(rows.filter(is_valid), id_col="id")
    texts = marked_rows.filter(F.col("kept")).select(
        "id", "text_sha256", F.col("group_size").alias("copies"), "text"
    )
    n_bytes = rows.agg(F.sum(F.octet_length("text") + BYTES_PER_ROW)).first()[0] or 0
    n_batches = max(
        ceil(n_bytes / BATCH_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    scratch_dir = create_scratch_dir(spark, "jaccard")
    sets = build_signature_table(texts, n_batches, width, percent).withColumn(
        "set_number", F.monotonically_increasing_id()
    )
    write_and_clean_up_shuffles(sets, scratch_dir)
    sets = spark.read.parquet(scratch_dir)

    candidates = sets.filter(F.col("anchor").isNotNull())
    known_edges = marked_rows.filter(~F.col("kept")).select(
        "id", F.col("keep_id").alias("root")
    )
    if count_links:
        grouped = candidates.withColumn("group", F.col("set_number"))
    else:
        initial_components = connected_components(
            verify_tiles(
                assign_representative_tiles(candidates), candidates, percent
            ).select("id", "root")
        )
        known_edges = known_edges.union(initial_components)
        with_components = candidates.join(
            initial_components, F.col("id") == F.col("node"), "left"
        )
        grouped = with_components.withColumn("group", F.coalesce("component_id", "id"))
    links = verify_tiles(assign_cross_group_tiles(grouped), candidates, percent)
    components = connected_components(links.select("id", "root").union(known_edges))

    text_results = (
        sets.join(
            links.groupBy("set_number").agg(F.sum("n_links").alias("n_links")),
            "set_number",
            "left",
        )
        .join(components, F.col("id") == F.col("node"), "left")
        .select(
            "text_sha256",
            "n_shingles",
            F.coalesce("component_id", "id").alias("component_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    doc_results = (
        marked_rows.select("id", "text_sha256")
        .join(text_results, "text_sha256")
        .drop("text_sha256")
    )
    result = doc_results.unionByName(skipped_rows).withColumnRenamed("id", id_col)
    return result if count_links else result.drop("n_links")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity of at least 0.75."""
    return link_similar_texts(
        spark.read.parquet(f"{data_dir}/documents.parquet"), width=5, percent=75
    )
