import random
import re
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from tablewright.llm import jaccard_join as join
from tablewright.llm import jobs
from tablewright.llm.components import connected_components
from tablewright.llm.set_relations import (
    Relatives,
    derive_overlaps,
    is_similar,
    probe_posting_list,
)
from tests.helpers import rows, values
from tests.llm.samples import EDGE_CASE_TEXTS, apply_random_edits, generate_text


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def brute_force(pairs, width, threshold_pct):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in pairs}

    def meets_threshold(a, b):
        passes_length_filter = a and 100 * min(len(a), len(b)) >= threshold_pct * max(
            len(a), len(b)
        )
        return passes_length_filter and (100 + threshold_pct) * len(
            a & b
        ) >= threshold_pct * (len(a) + len(b))

    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if meets_threshold(shingle_sets[a], shingle_sets[b])
    ]
    roots = find_component_roots(shingle_sets, edges)
    degrees = Counter(chain.from_iterable(edges))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    )


def test_job_matches_brute_force(spark, data_dir, corpus):
    expected = [row[:3] for row in brute_force(corpus, 4, 85)]
    assert sorted(rows(jobs.near_duplicate_classes(spark, data_dir))) == expected


@pytest.mark.parametrize(
    "width, percent, loose_parts", [(4, 85, 8), (4, 85, 1), (1, 60, 8)]
)
def test_near_threshold_duplicates_with_split_clusters_and_posting_lists(
    documents, monkeypatch, many_partitions, width, percent, loose_parts
):
    monkeypatch.setattr(join, "PART_SETS", 16)
    monkeypatch.setattr(join, "LIST_ENTRIES", 8)
    monkeypatch.setattr(join, "LOOSE_PARTS", loose_parts)
    texts = [
        apply_random_edits(generate_text(seed % 3, 90), seed, seed % 7)
        for seed in range(400)
    ] + [generate_text(0, 90)] * 60
    texts += (
        [generate_text(seed, 8, vocabulary=25) for seed in range(150)]
        + EDGE_CASE_TEXTS * 2
        + ["two words", generate_text(9, 70)]
    )
    for seed in range(40):
        texts.append(apply_random_edits(texts[-1], seed, 1))
    texts += [
        generate_text(7, 60_000),
        apply_random_edits(generate_text(7, 60_000), 1, 500),
    ]
    random.Random(0).shuffle(texts)
    result = join.jaccard_join(documents(texts), width, percent / 100, count_links=True)
    assert sorted(rows(result)) == brute_force(enumerate(texts), width, percent)


def test_two_duplicate_groups_in_one_cluster_skip_pairwise_comparison(
    documents, monkeypatch
):
    captured_tiles, original_tiles = [], join._tiles

    def capture_tiles(parts, pairs):
        captured_tiles.append(original_tiles(parts, pairs))
        return captured_tiles[-1]

    monkeypatch.setattr(join, "PART_SETS", 16)
    monkeypatch.setattr(join, "_tiles", capture_tiles)
    versions = [
        f"{generate_text(1, 160)} {generate_text(suffix_seed, 40)}"
        for suffix_seed in (2, 3)
    ]
    texts = [f"{versions[doc_id % 2]} page{doc_id}" for doc_id in range(2000)]
    actual = rows(
        join.jaccard_join(documents(texts), 4, 0.85), "doc_id", "component_id"
    )
    assert sorted(actual) == [(doc_id, doc_id % 2) for doc_id in range(2000)]
    assert captured_tiles[0].count() == 0


def test_groups_with_dissimilar_representatives_connect_through_members(documents):
    def make_text(start):
        return " ".join(f"w{word_id}" for word_id in range(start, start + 100))

    texts = [make_text(0)] * 20 + [make_text(30)] * 20 + [make_text(10), make_text(20)]
    assert set(values(join.jaccard_join(documents(texts), 1, 0.8), "component_id")) == {
        0
    }


def test_edge_case_ids_and_pair_at_exact_threshold(documents):
    docs_df = documents(
        [
            (5, "a b c d"),
            (5, "a b c d"),
            (-3, "a b c d e"),
            (None, "a b c d"),
            (8, None),
            (8, None),
            (9, ""),
        ]
    )
    expected = [
        (5, 4, -3),
        (5, 4, -3),
        (-3, 5, -3),
        (None, 4, None),
        (8, 0, 8),
        (8, 0, 8),
        (9, 0, 9),
    ]
    assert Counter(rows(join.jaccard_join(docs_df, 1, 0.8))) == Counter(expected)
    link_counts = rows(
        join.jaccard_join(docs_df, 1, 0.8, count_links=True), "doc_id", "n_links"
    )
    assert Counter(link_counts) == Counter(
        [(5, 2), (5, 2), (-3, 2), (None, 0), (8, 0), (8, 0), (9, 0)]
    )
    deduplicated_df = join.drop_near_duplicates(docs_df, 1, 0.8)
    assert deduplicated_df.columns == docs_df.columns and Counter(
        values(deduplicated_df, "doc_id")
    ) == Counter([-3, None, 8, 9])


def test_empty_input(documents):
    assert rows(join.jaccard_join(documents([]), count_links=True)) == []


def test_posting_list_probe_returns_all_pairs_passing_position_filter():
    rng, threshold = random.Random(3), Fraction(4, 5)
    entries = sorted(
        (rng.randrange(40, 60), rng.randrange(10), group) for group in range(200)
    )
    expected = {
        (min(group_a, group_b), max(group_a, group_b))
        for size_a, pos_a, group_a in entries
        for size_b, pos_b, group_b in entries
        if is_similar(min(size_a - pos_a, size_b - pos_b), size_a, size_b, threshold)
    }
    assert set(probe_posting_list(entries, entries, threshold)) == expected


def test_derived_overlaps_match_intersection_sizes():
    rng = random.Random(4)
    groups = [[set(rng.sample(range(60), 40)) for _ in range(6)] for _ in range(2)]
    left, right = (
        Relatives.of(np.array(sorted(s[0])), [np.array(list(x ^ s[0]), int) for x in s])
        for s in groups
    )
    assert derive_overlaps(left, right).tolist() == [
        [len(a & b) for b in groups[1]] for a in groups[0]
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(frame):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = rows(connected_components(frame("a long, b long", edges)))
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
