"""Compare skew-safe operators with brute-force results, lowering thresholds for small inputs."""

import math
import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from studydock.operators import graph, ordering, overlap, proximity, skew
from studydock.sources.scratch import Scratch
from tests.build import multiset, make_df, rows


def test_row_numbers_are_consecutive_across_range_partitions(spark, many_partitions):
    words = [f"{n * 7919 % 500:03d}" for n in range(500)]
    df = make_df(spark, "word string", [(word,) for word in words])
    assert (
        ordering.with_range_slices(df, ["word"])
        .select(ordering.SLICE_COLUMN)
        .distinct()
        .count()
        > 1
    )
    assert rows(ordering.with_row_number(df, ["word"], "n"), "n", "word") == multiset(
        *enumerate(sorted(words), 1)
    )


@pytest.mark.parametrize("chance_of_change", [0.0, 0.02, 0.3, 1.0])
def test_merges_consecutive_rows_across_range_partitions(
    spark, many_partitions, chance_of_change
):
    rng, data, value = random.Random(1), [], None
    for position in range(300):
        if rng.random() < chance_of_change:
            value = rng.choice([None, "a", "b"])
        data.append(("hot" if position % 4 else rng.choice("aghz"), position, value))

    expected = []
    for group in {row[0] for row in data}:
        group_rows = (row for row in data if row[0] == group)
        runs = [list(run) for _, run in groupby(group_rows, key=lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        expected += [
            (group, n + 1, run[0][2], len(run), starts[n], starts[n + 1])
            for n, run in enumerate(runs)
        ]
    merged_df = ordering.merge_consecutive_rows(
        make_df(spark, "id string, at int, v string", data), "id", ["at"], "v"
    )
    assert rows(
        merged_df, "id", "spell", "v", "rows", "start.at", "next_start.at"
    ) == multiset(*expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    keys = ["hot"] * 90 + ["warm"] * 30 + ["mild"] * 20 + ["cold", "lone", None]
    large_df = make_df(
        spark, "key string, n int", [(key, n) for n, key in enumerate(keys)]
    )
    small_df = make_df(
        spark, "key string, m int", [("hot", 1), ("hot", 2), ("mild", 3), ("cold", 4)]
    )
    salted_df = skew.with_salt(large_df, skew.find_hot_keys(large_df, ["key"]), ["key"])
    assert max(rows(salted_df, "key", "salt").values()) <= 20
    assert rows(skew.salted_join(large_df, small_df, ["key"], how)) == rows(
        large_df.join(small_df, "key", how)
    )


@pytest.mark.parametrize("chunk", [graph.EDGES_PER_CHUNK, 4])
def test_connected_components_of_chain_star_and_isolated_pairs(
    spark, monkeypatch, setting, chunk
):
    monkeypatch.setattr(graph, "EDGES_PER_CHUNK", chunk)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    nodes = [f"n{n:04d}" for n in range(700)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:400]
    star = nodes[400:640]
    paired_nodes = nodes[640:]
    edges = [*zip(chain, chain[1:], strict=False), *((star[0], node) for node in star)]
    edges += [
        *zip(paired_nodes[::2], paired_nodes[1::2], strict=True),
        (chain[1], chain[0]),
        ("loop", "loop"),
    ]
    components = [
        chain,
        star,
        ["loop"],
        *zip(paired_nodes[::2], paired_nodes[1::2], strict=True),
    ]
    result = graph.connected_components(make_df(spark, "a string, b string", edges))
    assert rows(result) == multiset(
        *(
            (node, min(members), len(members))
            for members in components
            for node in members
        )
    )


@pytest.mark.parametrize("rows_per_salt", [skew.ROWS_PER_SALT, 8])
def test_page_rank_matches_exact_solution(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", rows_per_salt)
    edges = [(0, n, n % 5 + 1) for n in range(1, 40)] + [
        (n, n + 1, 1) for n in range(39, 60)
    ]
    edges += [(61, 62, 1000), (1, 2, 7)]
    weights = np.zeros((63, 63))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(63) - 0.85 * weights / weights.sum(axis=0), np.full(63, 0.15)
    )
    ranks = sorted(
        rows(graph.page_rank(make_df(spark, "a int, b int, weight bigint", edges)))
    )
    assert [weight for _, weight, _ in ranks] == list(weights.sum(axis=0))
    assert [score for _, _, score in ranks] == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("pairs_per_row", [overlap.PAIRS_PER_ROW, 2, 0])
def test_partner_counts_are_exact_for_any_number_of_large_groups(
    spark, monkeypatch, pairs_per_row
):
    monkeypatch.setattr(overlap, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(overlap, "PAIRS_PER_SALT", 50)
    rng = random.Random(4)

    def generate_memberships():
        sizes = [25, 25, 25, *(rng.randrange(5) for _ in range(120))]
        return [
            (n, member)
            for n, size in enumerate(sizes)
            for member in rng.sample(range(60), size)
        ]

    item_rows = generate_memberships()
    partner_rows = generate_memberships()
    cooccurrences = defaultdict(Counter)
    for group, item in item_rows:
        cooccurrences[item].update(
            partner for partner_group, partner in partner_rows if partner_group == group
        )
    expected_top = [
        (item, rank, *pair)
        for item, counts in cooccurrences.items()
        for rank, pair in enumerate(
            sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3], 1
        )
    ]
    items = make_df(spark, "group int, item int", item_rows)
    partners = make_df(spark, "group int, partner int", partner_rows)
    assert rows(overlap.get_top_partners(items, partners, limit=3)) == multiset(
        *expected_top
    )
    assert rows(overlap.count_partners(items, partners)) == multiset(
        *((item, len(counts)) for item, counts in cooccurrences.items() if counts)
    )


def test_many_large_groups_do_not_cause_pair_explosion(spark, monkeypatch):
    pair_counts, original_pairs = [], overlap._pairs

    def pairs_spy(*args):
        pair_counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    monkeypatch.setattr(overlap, "_pairs", pairs_spy)
    # Each side has 200 groups of 1,001 members; adjacent groups share 501 members.
    items = spark.range(200 * 1001).selectExpr(
        "id div 1001 AS group", "500 * group + id % 1001 AS item"
    )
    partners = items.toDF("group", "partner")
    assert rows(overlap.count_partners(items, partners), "partners") == Counter(
        {(1001,): 1000, (1501,): 199 * 499 + 2, (2001,): 198}
    )
    assert rows(
        overlap.get_top_partners(items, partners, 2).filter("item = 1000")
    ) == multiset((1000, 1, 1000, 3), (1000, 2, 500, 2))
    assert sum(pair_counts) <= 2 * 200 * 25


def great_circle_km(a, b) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


@pytest.mark.parametrize("crowd", [proximity.MAX_POINTS_PER_AREA, 6])
def test_proximity_search_handles_dense_areas_antimeridian_and_pole(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(proximity, "MAX_POINTS_PER_AREA", crowd)
    monkeypatch.setattr(proximity, "MAX_POINTS_PER_CELL", 3)
    rng = random.Random(8)

    def generate_coordinates(count: int, stddev: float) -> list[tuple[float, float]]:
        offsets = [(rng.gauss(0, stddev), rng.gauss(0, stddev)) for _ in range(count)]
        city = [(48 + dlat, 11 + dlon) for dlat, dlon in offsets]
        antimeridian = [(dlat - 17, dlon % 360 - 180) for dlat, dlon in offsets]
        pole = [(90 - abs(dlat), rng.uniform(-180, 180)) for dlat, _ in offsets]
        return city + antimeridian + pole

    def make_points_df(coordinates):
        df = make_df(
            spark,
            "id int, lat double, lon double",
            [(n, *lat_lon) for n, lat_lon in coordinates],
        )
        point = proximity.to_cartesian(F.col("lat"), F.col("lon"))
        return df.select("id", (F.col("id") % 2).alias("group"), point.alias("point"))

    probes = list(enumerate([(5.0, 180.0), *generate_coordinates(25, 0.4)]))
    targets = list(enumerate([(5.0, -180.0), *generate_coordinates(120, 0.15)]))
    distances = {
        (p, t): km
        for p, probe_coords in probes
        for t, target_coords in targets
        if p % 2 == t % 2 and (km := great_circle_km(probe_coords, target_coords)) <= 50
    }

    probes_df = make_points_df(probes)
    targets_df = make_points_df(targets)
    result = proximity.search(
        probes_df.drop("id"), targets_df.drop("id"), 50, Scratch(spark)
    )
    matches = result.matches.join(
        probes_df.toDF("probe_id", "group", "probe"), ["group", "probe"]
    )
    pairs = matches.join(result.places, ["group", "place"]).join(
        targets_df, ["group", "point"]
    )
    assert set(rows(pairs, "probe_id", "id")) == set(distances)
    nearest_km = dict(iter(rows(matches.groupBy("probe_id").agg(F.min("km")))))
    assert nearest_km[0] == 0
    assert nearest_km == pytest.approx(
        {
            p: min(km for (probe_id, _), km in distances.items() if probe_id == p)
            for p, _ in distances
        },
        abs=1e-8,
    )
