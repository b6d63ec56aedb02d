import random

import pytest

from reeltally.operators.identity import resolve_film_identities
from tests.support import make_df, values


def flood_fill(pairs):
    pairs = {pair for pair in pairs if None not in pair}
    expected = []
    while pairs:
        component, previous_size = {min(pairs)}, 0
        while len(component) > previous_size:
            previous_size = len(component)
            codes, titles = map(set, zip(*component))
            component = {
                (code, title)
                for code, title in pairs
                if code in codes or title in titles
            }
        expected += [(code, min(codes), len(codes), len(titles)) for code in codes]
        pairs -= component
    return sorted(expected)


@pytest.mark.parametrize("links_per_task", [60, 100_000])
def test_resolves_long_chains_hot_keys_and_singletons(spark, links_per_task):
    rng = random.Random(2)
    chain_pairs = [
        (f"c{n + step:04}", f"Chain {n}") for n in range(300) for step in (0, 1)
    ]
    hot_key_pairs = [(f"h{n}", "Untitled") for n in range(200)]
    random_pairs = [
        (f"t{rng.randrange(80)}", f"Tangle {rng.randrange(80)}") for _ in range(90)
    ]
    edge_cases = [
        ("", "Tide"),
        ("x", "Tide"),
        ("y", "tide"),
        ("y", None),
        ("z", None),
        (None, "Untitled"),
        ("y", ""),
    ]
    pairs = chain_pairs + hot_key_pairs + random_pairs + edge_cases + edge_cases
    pairs_df = make_df(
        spark,
        [{"item_id": code, "title": title} for code, title in pairs],
        "item_id STRING, title STRING",
    )
    assert values(resolve_film_identities(pairs_df, links_per_task)) == flood_fill(
        pairs
    )
