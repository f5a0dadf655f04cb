"""Test connected components, merge chains and near-duplicate detection against brute force."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallydock.functions.text import normalize_text
from tallydock.operators.graphs import connected_components, resolve_pointer_chains
from tallydock.operators.identity import find_near_duplicates
from tests.support import bag


def test_normalize_text_trims_only_spaces_and_lowercases_unicode(spark):
    names = [" ÉVA  Lo ", "\tTAB", "İLK", "ΟΔΟΣ", "ẞ", " "]
    df = spark.createDataFrame([(name,) for name in names], ["name"])
    normalized_df = df.select(normalize_text(F.col("name")))
    assert bag(normalized_df) == Counter((name.strip(" ").lower(),) for name in names)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(0)
    ids = rng.sample(range(-500, 500), 400)
    chain = ids[:300]
    cycle = ids[300:340]
    star = ids[340:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *((star[0], n) for n in star),
    ]
    expected = {
        node: min(component) for component in (chain, cycle, star) for node in component
    }
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a bigint, b bigint")
    )
    assert bag(components_df) == Counter(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.usefixtures("either_size")
def test_resolves_pointer_chains_of_any_depth(spark):
    targets = {
        **{node: node + 1 for node in range(70)},
        70: None,
        **{node: node + 1 for node in range(100, 133)},
        **{node: 200 + (node + 1) % 7 for node in range(200, 207)},
        **{node: node - 1 for node in range(207, 300)},
        400: 400,
        **dict.fromkeys(range(500, 700), 3),
    }

    def resolve_chain(start):
        node = start
        for hops in range(len(targets) + 1):
            if targets.get(node) is None:
                return start, "resolved" if node in targets else "dangling", node, hops
            node = targets[node]
        return start, "cycle", None, None

    resolved_df = resolve_pointer_chains(
        spark.createDataFrame(targets.items(), "node bigint, target bigint")
    )
    assert bag(resolved_df) == Counter(map(resolve_chain, targets))


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.usefixtures("either_size")
def test_near_duplicates_match_brute_force_comparison(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(120), "".join(rng.choices("aé🚲", k=rng.randrange(1, 6))), n % 2)
        for n in range(160)
    ]
    expected = {}
    for (left_id, left_name, left_block), (
        right_id,
        right_name,
        right_block,
    ) in combinations(sorted(rows), 2):
        distance = edit_distance(left_name, right_name)
        if left_id < right_id and left_block == right_block and distance <= 1:
            expected[left_id, right_id] = min(
                distance, expected.get((left_id, right_id), 1)
            )
    df = spark.createDataFrame(rows, "id bigint, name string, block int")
    pairs_df = find_near_duplicates(df, "id", "name", "block")
    assert bag(pairs_df) == Counter(
        (*pair, distance) for pair, distance in expected.items()
    )


def test_near_duplicates_include_all_pairs_for_skewed_names(spark):
    name_col = F.when(F.col("id") < 1_100, "walk-up").otherwise("walk up")
    pairs_df = find_near_duplicates(spark.range(1_700), "id", name_col, F.lit(0))
    exact_matches = 1_100 * 1_099 // 2 + 600 * 599 // 2
    assert dict(pairs_df.groupBy("distance").count().collect()) == {
        0: exact_matches,
        1: 1_100 * 600,
    }


def test_long_names_are_compared_without_truncation(spark):
    names = enumerate("x" * 3_000 + suffix for suffix in ("ab", "ac", "zz"))
    df = spark.createDataFrame(list(names), "id bigint, name string")
    assert bag(find_near_duplicates(df, "id", "name", F.lit(0))) == {(0, 1, 1): 1}
