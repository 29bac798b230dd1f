import random
from itertools import combinations

from pyspark.sql import functions as F

from layover.operators.one_edit import BLOCK_SIZE, deletion_keys, find_one_edit_edges
from tests.support.brute_force import find_connected_components, is_one_edit_apart
from tests.support.results import collect_sorted_rows

ALPHABET = "ab é🚌"


def generate_texts_with_typos():
    """Generate texts and typo variants with lengths and edit positions near key block boundaries."""
    rng, texts = random.Random(3), set()
    for length in [
        1,
        2,
        8,
        BLOCK_SIZE - 2,
        BLOCK_SIZE - 1,
        BLOCK_SIZE,
        BLOCK_SIZE + 1,
        2 * BLOCK_SIZE - 1,
        2 * BLOCK_SIZE,
    ]:
        for pos in {
            0,
            length // 2,
            min(BLOCK_SIZE - 1, length),
            min(BLOCK_SIZE, length),
            length - 1,
            length,
        }:
            text = "".join(rng.choices(ALPHABET, k=length))
            head, tail = text[:pos], text[pos:]
            typos = [
                head + tail[1:],
                head + "x" + tail,
                head + "y" + tail[1:],
                head + "zz" + tail,
            ]
            texts |= {
                text,
                head + tail[1:2] + tail[:1] + tail[2:],
                *rng.sample(typos, 2),
            }
    return sorted(texts)


def test_one_edit_edges_are_valid_and_match_brute_force_components(spark):
    texts = generate_texts_with_typos()
    edges = collect_sorted_rows(
        find_one_edit_edges(spark.createDataFrame(enumerate(texts), ["node", "text"]))
    )
    pairs = combinations(range(len(texts)), 2)
    expected = [
        (src, dst) for src, dst in pairs if is_one_edit_apart(texts[src], texts[dst])
    ]
    assert all(is_one_edit_apart(texts[src], texts[dst]) for src, dst in edges)
    assert find_connected_components(edges) == find_connected_components(expected)


def test_edge_count_is_linear_in_number_of_variants(spark):
    texts = [f"platform {chr(0x4E00 + offset)}" for offset in range(300)]
    edges = collect_sorted_rows(
        find_one_edit_edges(spark.createDataFrame(enumerate(texts), ["node", "text"]))
    )
    assert len(edges) == len(texts) - 1


def test_deletion_key_length_is_bounded_for_long_text(spark):
    keys_df = deletion_keys(
        spark.createDataFrame([(1, "long remark " * 400)], ["node", "text"])
    )
    assert keys_df.agg(F.max(F.length("key"))).first()[0] < 2 * BLOCK_SIZE
