"""Tests for the generic operators, using small block and chunk sizes to exercise boundary cases."""

import math
import random
from collections import defaultdict
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from flightloom.operators.components import connected_components
from flightloom.operators.dedupe import bloom_filter_by_key
from flightloom.operators.frames import local_frame
from flightloom.operators.graphs import hop_counts, page_rank
from flightloom.operators.linking import LinkRule, cluster_points, replicate_to_tiles
from flightloom.operators.percentiles import exact_percentiles
from flightloom.operators.sequences import Timeline, adjacent_pairs, with_previous
from flightloom.operators.simplify import simplify_lines
from flightloom.operators.totals import Measure, with_group_totals, with_running_total
from flightloom.schemas import DOUBLE, LONG, STRING, record
from flightloom.session import session_settings
from tests import brute_force
from tests.support import assert_rows, tuples

POINT = record(key=STRING, time=LONG, value=LONG)
EDGE = record(source=LONG, target=LONG)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.fixture
def points(chance) -> list[tuple]:
    """Return sorted points for a dense, a sparse and a single-point key, with negative and positive times."""
    counts = {"dense": 400, "sparse": 40, "single": 1}
    return sorted(
        (key, t, chance.randrange(9))
        for key, n in counts.items()
        for t in chance.sample(range(-200, 400), n)
    )


def split_into_runs(points: list[tuple], max_gap: int) -> list[list[tuple]]:
    runs = []
    for point in points:
        if (
            not runs
            or runs[-1][-1][0] != point[0]
            or point[1] - runs[-1][-1][1] > max_gap
        ):
            runs.append([])
        runs[-1].append(point)
    return runs


def group_by_label(labelled_df) -> set[frozenset]:
    groups = defaultdict(set)
    rows = tuples(labelled_df.select("node", "component"))
    assert len(rows) == len(dict(rows))
    for node, component in rows:
        groups[component].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("block_seconds", [2, 10, 10_000])
def test_runs_are_independent_of_block_size(spark, points, block_seconds):
    timeline = Timeline(
        local_frame(spark, points, POINT),
        ["key"],
        "time",
        behind=3,
        block_seconds=block_seconds,
    )
    continues_run = timeline.gap_before() <= 3
    runs = split_into_runs(points, 3)
    assert_rows(
        timeline.runs(continues_run, {"total": Measure(F.sum, "value")}),
        [
            (run[0][0], run[0][1], run[-1][1], len(run), sum(point[2] for point in run))
            for run in runs
        ],
    )
    labelled_df = timeline.label_runs(continues_run).select(*POINT.names, "run_start")
    assert_rows(labelled_df, [(*point, run[0][1]) for run in runs for point in run])


def test_gap_after_crosses_block_boundaries(spark, points):
    timeline = Timeline(
        local_frame(spark, points, POINT),
        ["key"],
        "time",
        behind=0,
        ahead=5,
        block_seconds=7,
    )
    short_gaps = timeline.annotate(gap=timeline.gap_after()).filter("gap <= 5")
    assert_rows(
        short_gaps,
        [
            (*a, b[1] - a[1])
            for run in split_into_runs(points, 5)
            for a, b in pairwise(run)
        ],
    )


@pytest.mark.parametrize("block_bits", [0, 3, 20])
def test_adjacent_pairs_span_empty_blocks(spark, points, block_bits):
    block = F.shiftright("time", block_bits)
    is_increasing = F.col("value") > F.col("previous.value")
    pairs = adjacent_pairs(
        local_frame(spark, points, POINT), ["key"], ["time"], block, is_increasing
    )
    expected = [
        (a[0], a[1], b[1]) for a, b in pairwise(points) if a[0] == b[0] and b[2] > a[2]
    ]
    assert_rows(
        pairs.select("key", F.col("previous.time").alias("since"), "time"), expected
    )


def test_previous_is_null_only_for_first_row_per_key(spark, points):
    result = with_previous(
        local_frame(spark, points, POINT),
        ["key"],
        ["time"],
        F.shiftright("time", 3),
        F.lit(False),
    )
    assert_rows(
        result,
        [
            (*next(group), None)
            for _, group in groupby(points, key=lambda point: point[0])
        ],
    )


def test_percentiles_are_exact_across_bins(spark, chance):
    rows = [
        (key, 0, chance.choice([5, 5, chance.randrange(-(10**6), 10**6)]))
        for key in "a" * 300 + "bbcccd"
    ]
    percents = {"least": 1, "middle": 50, "high": 95, "greatest": 100}
    expected = []
    for key, group in groupby(rows, key=lambda row: row[0]):
        values = sorted(row[2] for row in group)
        expected.append(
            (
                key,
                *(
                    values[math.ceil(len(values) * percent / 100) - 1]
                    for percent in percents.values()
                ),
            )
        )
    assert_rows(
        exact_percentiles(local_frame(spark, rows, POINT), ["key"], "value", percents),
        expected,
    )


def test_group_totals_are_added_to_every_row(spark):
    df = spark.range(3000).withColumn("key", F.least(F.col("id"), F.lit(2)))
    totals = with_group_totals(
        df,
        "key",
        "id",
        {"size": Measure(F.sum, F.lit(1)), "last": Measure(F.max, "id")},
    )
    assert_rows(
        totals.select("id", "size", "last"),
        [(0, 1, 0), (1, 1, 1), *((n, 2998, 2999) for n in range(2, 3000))],
    )


@pytest.mark.parametrize("bin_bits", [0, 4, 16])
def test_running_totals_are_independent_of_bin_size(spark, points, bin_bits):
    expected = []
    for _, group in groupby(points, key=lambda point: point[0]):
        rows = list(group)
        sums = list(accumulate(point[2] for point in rows))
        expected += [
            (*point, running_total, sums[-1])
            for point, running_total in zip(rows, sums, strict=True)
        ]
    result = with_running_total(
        local_frame(spark, points, POINT), ["key"], "time", "value", bin_bits
    )
    assert_rows(result.select(*POINT.names, "running_total", "total"), expected)


@pytest.mark.parametrize("edges_per_chunk", [7, 10_000])
def test_connected_components_on_chain_star_and_random_graphs(
    spark, chance, edges_per_chunk
):
    edges = [*pairwise(range(200)), *((300, n) for n in range(301, 360)), (999, 999)]
    edges += [
        (chance.randrange(400, 500), chance.randrange(400, 500)) for _ in range(60)
    ]
    result = connected_components(
        local_frame(spark, edges, EDGE), F.col("target"), edges_per_chunk
    )
    nodes = {node for edge in edges for node in edge}
    assert group_by_label(result) == set(
        map(frozenset, brute_force.components(nodes, edges))
    )


@pytest.mark.parametrize("points_per_tile", [10_000, 50, 1])
def test_clusters_points_across_tiles_batches_and_pole(spark, chance, points_per_tile):
    def sample_position() -> tuple[float, float]:
        near_equator = chance.uniform(-0.5, 0.5), chance.uniform(-0.5, 0.5)
        near_pole = chance.uniform(89.5, 90), chance.uniform(-180, 180)
        near_date_line = chance.uniform(0, 0.02), chance.choice([179.99, -179.99])
        return chance.choice([near_equator, near_pole, near_date_line])

    def is_link(a: tuple, b: tuple) -> bool:
        gap = abs(a[2] - b[2])
        return (
            a[1] == b[1]
            and gap <= 100
            and brute_force.great_circle_km(a[3:], b[3:]) <= 3 + gap / 10
        )

    rows = [
        (
            n,
            chance.choice(["a", "a", None]),
            21_300 + chance.randrange(600),
            *sample_position(),
        )
        for n in range(900)
    ]
    clusters = brute_force.components(
        range(900), [(a[0], b[0]) for a, b in combinations(rows, 2) if is_link(a, b)]
    )
    schema = record(node=LONG, key=STRING, time=LONG, latitude=DOUBLE, longitude=DOUBLE)
    points = local_frame(spark, rows, schema).withColumn("weight", F.lit(2))
    rule = LinkRule(max_seconds=100, slack_km=3.0, km_per_second=0.1)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        result = cluster_points(points, ["key"], "time", rule, points_per_tile)
    assert_rows(
        result,
        [
            (node, 2, min(cluster), 2 * len(cluster))
            for cluster in clusters
            for node in cluster
        ],
    )


@pytest.mark.parametrize(
    ("degrees", "seconds"), [(0.01, 19_000), (40, 1)], ids=["one place", "one moment"]
)
def test_dense_region_is_split_into_small_tiles(spark, chance, degrees, seconds):
    rows = [
        (
            "a",
            chance.randrange(seconds),
            *(5 + chance.uniform(0, degrees) for _ in "xy"),
        )
        for _ in range(6000)
    ]
    points = local_frame(
        spark, rows, record(key=STRING, time=LONG, latitude=DOUBLE, longitude=DOUBLE)
    )

    def get_max_tile_size(points_per_tile: int) -> int:
        tiled_df = replicate_to_tiles(
            points, ["key"], "time", LinkRule(300, 3.0, 0.4), points_per_tile
        )
        return tiled_df.groupBy("_cell").count().agg(F.max("count")).first()[0]

    assert get_max_tile_size(10_000) == 6000 and get_max_tile_size(100) < 600


@pytest.mark.parametrize("shape", ["random", "long cycle"])
def test_page_rank_matches_brute_force(spark, chance, shape):
    trips = [(chance.randrange(8), chance.randrange(25)) for _ in range(70)]
    if shape == "long cycle":
        trips += pairwise([0, *range(100, 150), 1])
    edges = (
        local_frame(spark, trips, EDGE)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    assert_rows(page_rank(edges), brute_force.page_rank(trips).items())


def test_hop_counts_match_bfs_on_chain_and_across_bitmasks(spark, chance):
    edges = {
        *pairwise(range(-11, 1)),
        *((chance.randrange(1, 140), chance.randrange(1, 140)) for _ in range(400)),
    }
    neighbours = brute_force.build_adjacency(edges)
    expected = [
        (source, target, hops)
        for source in list(neighbours)
        for target, hops in brute_force.bfs_distances(source, neighbours).items()
        if hops
    ]
    assert_rows(hop_counts(local_frame(spark, edges, EDGE)), expected)


@pytest.mark.parametrize("points_per_span", [40, 10_000])
def test_line_simplification_is_independent_of_span_size(
    spark, chance, points_per_span
):
    lines = {
        "wave": [
            (t, math.sin(t / 30), t / 50 + chance.gauss(0, 0.01))
            for t in range(0, 450, 3)
        ],
        "straight": [(t, t / 128, 0.0) for t in range(100)],
        "tied": [(t, float(t % 2), 0.0) for t in range(43)],
        "point": [(5, 1.0, 1.0)],
        "pair": [(5, 1.0, 1.0), (6, 2.0, 2.0)],
    }
    rows = [(key, line[0][0], *point) for key, line in lines.items() for point in line]
    points = local_frame(
        spark,
        rows,
        record(key=STRING, start=LONG, time=LONG, latitude=DOUBLE, longitude=DOUBLE),
    )
    expected = [
        (key, line[0][0], *p)
        for key, line in lines.items()
        for p in brute_force.douglas_peucker(line, 0.02)
    ]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        simplified_df = simplify_lines(
            points, "key", "start", "time", 0.02, points_per_span
        )
        assert_rows(simplified_df.select(points.columns), expected)


@pytest.mark.parametrize(("words", "most_rows"), [(256, 3000), (1, 100_000)])
def test_bloom_filter_has_no_false_negatives(spark, words, most_rows):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    filtered_df = bloom_filter_by_key(df, keys_df, "id", words)
    assert keys_df.exceptAll(filtered_df).isEmpty() and filtered_df.count() <= most_rows
