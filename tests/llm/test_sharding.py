import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.llm.documents import (
    make_huge_text,
    make_edge_case_documents,
    write_documents,
)
from tidegauge.llm.sharding import assign_shards, shard_documents, with_hilbert_index


def assert_shards_balanced_and_contiguous(rows, n_shards=16):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    curve_indices = [
        row.curve_index for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert curve_indices == sorted(curve_indices)


def assert_manifest_matches_documents(manifest, documents):
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in documents]
    expected = Counter(
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in manifest) == expected
    )
    assert_shards_balanced_and_contiguous(manifest)


@pytest.mark.parametrize(("n_dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_dimensions, bits):
    axis_columns = {
        f"axis_{axis}": F.shiftright("id", bits * axis) % 2**bits
        for axis in range(n_dimensions)
    }
    points = (
        spark.range(2 ** (bits * n_dimensions))
        .withColumns(axis_columns)
        .withColumn("cell", F.array(*axis_columns))
    )
    curve = sorted(
        with_hilbert_index(points, list(axis_columns), bits)
        .select("curve_index", "cell")
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev[1], curr[1])) == 1
        for prev, curr in pairwise(curve)
    )


def test_sample_corpus_round_trips_through_shard_files(
    spark, corpus_dir, corpus, tmp_path
):
    assert_manifest_matches_documents(
        shard_documents(spark, corpus_dir, str(tmp_path)).collect(), corpus
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 16


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_documents(), make_edge_case_documents()[7:8] * 100, []],
    ids=["odd", "repeated", "empty"],
)
def test_handles_edge_case_and_empty_tables(spark, tmp_path, rows):
    assert_manifest_matches_documents(
        shard_documents(spark, write_documents(tmp_path, rows)).collect(), rows
    )


def test_shards_preserve_locality_regardless_of_dimension_scale(spark):
    name = F.format_string("site-%02d", F.col("id") % 32)
    weight = F.pow(2.0, F.floor(F.col("id") / 32))
    docs = spark.range(1024).select(
        F.col("id").alias("doc_id"), name.alias("name"), weight.alias("weight")
    )
    sharded = assign_shards(docs, [F.col("name"), F.col("weight")])
    distinct_counts = (
        sharded.groupBy("shard")
        .agg(F.count_distinct("name"), F.count_distinct("weight"))
        .collect()
    )
    assert sorted(map(tuple, distinct_counts)) == [(shard, 8, 8) for shard in range(16)]


def reference_hilbert_decode(index, n_dimensions, bits):
    """Return the cell coordinates for a Hilbert index. This is the inverse of `with_hilbert_index`."""
    gray_code = index ^ index >> 1
    bit_offsets = range(n_dimensions - 1, -1, -1)
    cell = [
        sum(
            (gray_code >> level * n_dimensions + offset & 1) << level
            for level in range(bits)
        )
        for offset in bit_offsets
    ]
    for level in range(1, bits):
        low_bits_mask = 2**level - 1
        for axis in reversed(range(n_dimensions)):
            if cell[axis] >> level & 1:
                cell[0] ^= low_bits_mask
            else:
                swap_mask = (cell[0] ^ cell[axis]) & low_bits_mask
                cell[0] ^= swap_mask
                cell[axis] ^= swap_mask
    return tuple(cell)


def reference_quantise(values, n_cells):
    sorted_values = sorted(value for value in values if value is not None)
    n_nulls = len(values) - len(sorted_values)

    def quantise_value(value):
        doubled_midrank = (
            2 * n_nulls
            + bisect_left(sorted_values, value)
            + bisect_right(sorted_values, value)
        )
        return doubled_midrank * n_cells // (2 * len(values))

    return [0 if value is None else quantise_value(value) for value in values]


def test_shard_assignments_match_reference(spark, corpus, tmp_path):
    rows = corpus + make_edge_case_documents()
    bits = 4
    n_shards = 7
    points = [(row["source"], row["lang"], len(row["text"] or "")) for row in rows]
    cells = zip(*[reference_quantise(values, 2**bits) for values in zip(*points)])
    index_by_cell = {
        reference_hilbert_decode(index, 3, bits): index for index in range(8**bits)
    }
    sorted_keys = sorted(
        (index_by_cell[cell], row["doc_id"] is not None, row["doc_id"] or 0)
        for cell, row in zip(cells, rows)
    )
    expected, shard_counts = Counter(), Counter()
    for position, (index, has_id, doc_id) in enumerate(sorted_keys):
        shard = position * n_shards // len(rows)
        expected[doc_id if has_id else None, index, shard, shard_counts[shard]] += 1
        shard_counts[shard] += 1

    docs = spark.read.parquet(
        f"{write_documents(tmp_path, rows)}/documents.parquet"
    ).repartition(5)
    sharded = assign_shards(
        docs,
        [F.col("source"), F.col("lang"), F.zeroifnull(F.length("text"))],
        n_shards,
        bits,
    )
    assert (
        Counter(
            map(
                tuple,
                sharded.select("doc_id", "curve_index", "shard", "slot").collect(),
            )
        )
        == expected
    )


def test_huge_text_round_trips_through_shard_files(spark, tmp_path):
    rows = [*make_edge_case_documents(), {"doc_id": 12, "text": make_huge_text()}]
    assert_manifest_matches_documents(
        shard_documents(
            spark, write_documents(tmp_path, rows), str(tmp_path)
        ).collect(),
        rows,
    )
