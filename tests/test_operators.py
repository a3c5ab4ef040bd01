"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, xxhash64

from creditloom.operators import components, skew
from creditloom.operators.concurrent import run_concurrently
from creditloom.operators.joins import lookup_join
from creditloom.operators.measures import max_measure, total
from creditloom.operators.medians import approximate_medians, exact_medians
from creditloom.operators.point_in_time import (
    MAX_SCHEDULE_CUTOFFS,
    build_cutoff_schedules,
    snap_to_next_cutoff,
    aggregate_before_cutoff,
)
from creditloom.operators.running import running_totals
from creditloom.operators.sampling import draw_per_class
from creditloom.operators.skew import HEAVY_ROWS_SETTING, find_heavy_keys, with_slice_id
from creditloom.operators.streaks import run_lengths
from creditloom.storage import files
from tests.support import (
    collect_by_key,
    get_executed_plan,
    create_df,
    sort_rows,
    collect_sorted_rows,
    session_settings,
)


@pytest.fixture(params=[0, 60, 10**9], ids=["all heavy", "one heavy", "none heavy"])
def any_heavy_keys(spark, request, monkeypatch):
    monkeypatch.setattr(skew, "SLICE_BITS", 2)
    with session_settings(spark, {HEAVY_ROWS_SETTING: request.param}):
        yield


@pytest.fixture
def dice():
    return random.Random(1)


def skewed_key(rng):
    return rng.choice([0, 0, 0, 0, None, *(rng.randrange(30) for _ in range(5))])


def random_coarse_timestamp(rng):
    if rng.random() < 0.1:
        return None
    offset = timedelta(hours=8 * rng.randrange(40), microseconds=rng.randrange(2))
    return datetime(2024, 1, 1) + offset


def test_lookup_join_keeps_unmatched_rows_and_never_matches_null_keys(spark):
    df = create_df(spark, "id int, key int", [(1, 0), (2, None), (3, 9)])
    lookup_df = create_df(
        spark, "key int, name string", [(0, "zero"), (None, "nothing")]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [
        (1, 0, "zero"),
        (2, None, None),
        (3, 9, None),
    ]


def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(60_000, numPartitions=8).withColumns(
        {"key": join_key, "x": F.hash("id")}
    )
    lookup_df = spark.range(60_000).groupBy(F.abs("id").alias("key")).count()
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    agg_exprs = [F.max("x"), F.max("count")]
    with session_settings(spark, settings):
        assert "skew=true" in get_executed_plan(
            lookup_join(skewed_df, lookup_df, "key").agg(*agg_exprs)
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", "left").agg(*agg_exprs)
        )


def test_find_heavy_keys_returns_keys_above_threshold(spark):
    df = create_df(spark, "key long", [[-5]] * 4 + [[1]] * 3 + [[None]] * 9)
    with session_settings(spark, {HEAVY_ROWS_SETTING: 3}):
        assert find_heavy_keys(df, "key") == [-5]


def test_slices_are_size_bounded_and_ordered_for_clustered_values(spark):
    df = spark.range(100_000).selectExpr(
        "0 AS key", "IF(id = 7, 1e30D, -id * 1e-12D) AS value"
    )
    grouped = with_slice_id(df, "key", ["value"]).groupBy("_slice")
    slice_stats = collect_sorted_rows(
        grouped.agg(F.count("*"), F.min("value"), F.max("value"))
    )
    assert max(size for _, size, _, _ in slice_stats) <= 2**skew.SLICE_BITS
    bounds = [bound for _, _, *min_max in slice_stats for bound in min_max]
    assert bounds == sorted(bounds)


def test_running_totals(spark, dice, any_heavy_keys):
    rows = [
        (position, skewed_key(dice), dice.randrange(-5, 9)) for position in range(300)
    ]
    expected, totals_by_key = [], {}
    for position, key, amount in rows:
        if key is not None:
            expected.append((position, key, amount, totals_by_key.get(key)))
            totals_by_key[key] = totals_by_key.get(key, 0) + amount
    df = create_df(
        spark, "place int, key long, amount int", dice.sample(rows, len(rows))
    )
    actual_df = running_totals(df, "key", ["place"], {"before": total(col("amount"))})
    assert collect_sorted_rows(actual_df) == expected


@pytest.mark.parametrize("postpone", [False, True])
def test_aggregate_before_cutoff(spark, dice, any_heavy_keys, postpone):
    cutoff_rows = [
        (n, skewed_key(dice), random_coarse_timestamp(dice))
        for n in range(10 * MAX_SCHEDULE_CUTOFFS)
    ]
    event_rows = [
        (
            skewed_key(dice),
            random_coarse_timestamp(dice),
            dice.choice([None, -3, 1, 20]),
        )
        for _ in range(500)
    ]
    expected = []
    for row_id, key, cutoff in cutoff_rows:
        prior_amounts = [
            amount
            for event_key, event_time, amount in event_rows
            if None not in (key, cutoff, event_time, amount)
            and event_key == key
            and event_time < cutoff
        ]
        expected.append(
            (
                row_id,
                key,
                cutoff,
                sum(prior_amounts) if prior_amounts else None,
                max(prior_amounts, default=None),
            )
        )

    cutoffs_df = create_df(
        spark, "number int, key long, cutoff timestamp_ntz", cutoff_rows
    )
    events_df = create_df(
        spark, "key long, moment timestamp_ntz, amount int", event_rows
    )
    event_time = col("moment")
    if postpone:
        events_df = lookup_join(
            events_df, build_cutoff_schedules(cutoffs_df, "cutoff", "key"), "key"
        )
        event_time = snap_to_next_cutoff("moment")
    measures = {"sum": total(col("amount")), "max": max_measure(col("amount"))}
    assert (
        collect_sorted_rows(
            aggregate_before_cutoff(
                cutoffs_df, "cutoff", events_df, event_time, "key", measures
            )
        )
        == expected
    )


def test_run_lengths(spark, dice, any_heavy_keys):
    statuses = [0] * 12 + [1, None, -1]
    rows = [
        (skewed_key(dice), dice.randrange(300), dice.choice(statuses))
        for _ in range(900)
    ]
    expected_lengths, last_lengths = {}, {}
    for key, position, status in sort_rows(row for row in rows if row[0] is not None):
        last_lengths[key] = last_lengths.get(key, 0) + 1 if status == 0 else 0
        if status == 0:
            expected_lengths[key, position] = last_lengths[key]

    df = create_df(spark, "key long, place int, mark int", rows)
    heavy_keys = find_heavy_keys(df, "key")
    actual = collect_sorted_rows(
        run_lengths(df, "key", ["place", "mark"], col("mark") == 0, heavy_keys)
    )
    assert {
        (key, position): length for key, position, _, length, _ in actual if length
    } == expected_lengths
    assert [(key, length) for key, _, _, length, is_last in actual if is_last] == [
        *last_lengths.items()
    ]


def test_medians(spark, dice):
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "odd": [9.0, 1.0, 5.0],
        "two heaps": [0.0] * 9_000 + [1.0] * 9_000,
        "crowded": [0.5 + dice.random() * 1e-9 for _ in range(30_001)],
        "wide": [dice.lognormvariate(0, 9) for _ in range(30_000)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_df(
        spark, "name string, value double", [*rows, ("empty", None)]
    ).repartition(5)

    exact = collect_by_key(exact_medians(df, "name", "value"))
    assert exact == {
        name: (statistics.median(values),) for name, values in groups.items()
    }

    approximate = collect_by_key(approximate_medians(df, "name", "value"))
    assert approximate.pop("empty") == (0, None)
    for name, (count, median) in approximate.items():
        values = groups[name]
        assert count == len(values) and median in values
        assert sum(value < median for value in values) <= 0.501 * count + 1
        assert sum(value > median for value in values) <= 0.501 * count + 1


def test_stratified_sampling_is_exact_uniform_and_independent_of_partitioning(spark):
    df = spark.range(40_000).select(
        "id", (col("id") % 4 == 0).cast("int").alias("label")
    )

    def collect_sample(source_df, seed=1, purpose="test"):
        is_sampled = draw_per_class(
            source_df, "label", "id", lambda _: {0: 8_000, 1: 1}, seed, purpose
        )
        return collect_sorted_rows(source_df.filter(is_sampled))

    baseline = collect_sample(df)
    assert Counter(label for _, label in baseline) == {0: 8_000, 1: 1}
    assert all(
        1_850 < count < 2_150
        for count in Counter(row_id // 10_000 for row_id, _ in baseline).values()
    )
    assert collect_sample(df.repartition(7).orderBy(desc("id"))) == baseline
    for other_sample in (
        collect_sample(df, seed=2),
        collect_sample(df, purpose="other"),
    ):
        assert len(set(baseline) & set(other_sample)) == pytest.approx(
            8_000**2 / 30_000, rel=0.1
        )


def brute_force_components(edges):
    successors = defaultdict(set)
    for source, target in edges:
        if None not in (source, target):
            successors[source].add(target)

    def find_reachable(start):
        visited, frontier = set(), {start}
        while frontier:
            visited |= frontier
            frontier = {
                target for vertex in frontier for target in successors[vertex]
            } - visited
        return visited

    reachable = {vertex: find_reachable(vertex) for vertex in list(successors)}
    scc_by_vertex = {
        v: [other for other in reachable[v] if v in reachable.get(other, ())]
        for v in reachable
    }
    return sorted(
        (v, min(scc), len(scc)) for v, scc in scc_by_vertex.items() if len(scc) > 1
    )


def test_strongly_connected_components_match_brute_force(spark, dice):
    local_edges = [
        (v, v + dice.randrange(-6, 7)) for v in dice.choices(range(-100, 200), k=450)
    ]
    hub_edges = [(1000, vertex) for vertex in range(150)]
    back_edges = [(vertex + 1, vertex) for vertex in range(2000, 2020, 2)]
    chain_edges = [(vertex, vertex + 1) for vertex in range(2000, 2020)]
    degenerate_edges = [*local_edges[:20], (None, 1), (1, None), (500, 500)]
    edges = [*local_edges, *hub_edges, *back_edges, *chain_edges, *degenerate_edges]
    actual_df = components.strongly_connected_components(
        create_df(spark, "src long, dst long", edges)
    )
    assert collect_sorted_rows(actual_df) == brute_force_components(edges)


@pytest.fixture
def scratch_folders(monkeypatch):
    """Track the scratch folders created during a test; each corresponds to one pass."""
    created_folders = []
    original_factory = files.TemporaryFolder

    def create_tracked_folder(*args):
        created_folders.append(original_factory(*args))
        return created_folders[-1]

    monkeypatch.setattr(files, "TemporaryFolder", create_tracked_folder)
    return created_folders


def test_scc_converges_in_few_passes_on_long_cycle(spark, scratch_folders):
    cycle_df = spark.range(3_000).selectExpr("id AS src", "(id + 1) % 3000 AS dst")
    assert collect_sorted_rows(components.strongly_connected_components(cycle_df)) == [
        (v, 0, 3_000) for v in range(3_000)
    ]
    assert len(scratch_folders) < 40


def test_scc_converges_in_few_passes_with_hub_edges_into_cycle(spark, scratch_folders):
    ranked_vertices = [
        vertex for (vertex,) in spark.range(3_002).orderBy(xxhash64("id")).collect()
    ]
    hub_peer = ranked_vertices.pop()
    hub = ranked_vertices.pop(1)
    cycle = sorted(ranked_vertices)
    edges = [
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((hub, v) for v in [*cycle, hub_peer]),
        (hub_peer, hub),
    ]
    actual_df = components.strongly_connected_components(
        create_df(spark, "src long, dst long", edges)
    )
    hub_component = [(vertex, min(hub, hub_peer), 2) for vertex in (hub, hub_peer)]
    assert collect_sorted_rows(actual_df) == sorted(
        [(vertex, cycle[0], 3_000) for vertex in cycle] + hub_component
    )
    assert len(scratch_folders) < 60
    assert sum(Path(folder.path).exists() for folder in scratch_folders) < 10


def test_scc_returns_no_components_for_acyclic_graph(spark):
    edges_df = create_df(
        spark, "src long, dst long", [(1, 2), (2, 3), (3, 4), (4, 5), (1, 5)]
    )
    assert components.strongly_connected_components(edges_df).isEmpty()


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
