"""Test posting chains, account groups and fuzzy name matching against brute-force implementations."""

import random
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

from ledgerdock.operators.chains import rank_chains
from ledgerdock.operators.components import component_roots
from ledgerdock.operators.similar_text import find_fuzzy_matches
from ledgerdock.plans import accounts, balances, conformance
from ledgerdock.schemas import ACCOUNTS
from ledgerdock.sources.frames import create_small_dataframe
from tests import brute_force
from tests.rows import assert_same_rows, table_rows


def traverse_chains(nodes: list[str], successors: dict[str, str]) -> list[list[str]]:
    """Traverse each chain from its head, then each remaining cycle from its smallest node."""
    nodes_with_predecessor = set(successors.values())
    visited = set()
    chains = []
    for node in sorted(nodes, key=lambda node: (node in nodes_with_predecessor, node)):
        chains.append([])
        while node is not None and node not in visited:
            visited.add(node)
            chains[-1].append(node)
            node = successors.get(node)
    return [chain for chain in chains if chain]


def label_connected_components(groups: list[set]) -> dict:
    """Propagate the minimum label across overlapping groups until convergence."""
    labels = {node: node for group in groups for node in group}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for group in groups:
            labels.update(dict.fromkeys(group, min(labels[node] for node in group)))
    return labels


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (x != y))
            )
    return row[-1]


def test_posting_chains(spark, data_dir):
    signs = {"CREDIT": 1, "DEBIT": -1}
    account_ids = {}
    by_closing = defaultdict(list)
    by_opening = defaultdict(list)
    for row in table_rows(data_dir, "stored_transactions"):
        if row["balance_after"] is not None and row["transaction_type"] in signs:
            txn_id, account_id, balance_after = (
                row["transaction_id"],
                row["account_id"],
                row["balance_after"],
            )
            account_ids[txn_id] = account_id
            by_closing[account_id, balance_after].append(txn_id)
            by_opening[
                account_id,
                balance_after - signs[row["transaction_type"]] * row["amount"],
            ].append(txn_id)
    successors = {
        ids[0]: by_opening[key][0]
        for key, ids in by_closing.items()
        if len(ids) == len(by_opening[key]) == 1
    }
    expected = [
        dict(
            transaction_id=txn_id,
            account_id=account_ids[txn_id],
            chain_id=chain[0],
            position=n,
            chain_length=len(chain),
        )
        for chain in traverse_chains(list(account_ids), successors)
        for n, txn_id in enumerate(chain, 1)
    ]
    assert_same_rows(balances.posting_order_chains(spark, data_dir), expected)


def test_ranks_chains_and_cycles_of_varying_lengths(spark, tmp_path):
    lengths = [*range(2, 36), 63, 64, 65, 700]
    node_ids = iter(map(str, random.Random(1).sample(range(10**6), 2 * sum(lengths))))
    successors = {}
    for length in lengths:
        path, cycle = ([next(node_ids) for _ in range(length)] for _ in range(2))
        successors |= dict(zip(path, path[1:])) | dict(
            zip(cycle, cycle[1:] + cycle[:1])
        )
    pairs = [{"previous": a, "node": b} for a, b in successors.items()]
    edges_df = create_small_dataframe(spark, pairs, "node string, previous string")
    nodes_with_predecessor = set(successors.values())
    expected = [
        {"node": node, "head": chain[0], "steps": steps}
        for chain in traverse_chains(list(successors), successors)
        for steps, node in enumerate(chain)
        if node in nodes_with_predecessor
    ]
    assert_same_rows(rank_chains(edges_df, str(tmp_path)), expected)


def test_account_groups(spark, data_dir):
    feed = [
        record
        for record in table_rows(data_dir, "account_feed")
        if brute_force.is_valid(record, ACCOUNTS)
    ]
    accounts_by_link_key = defaultdict(set)
    for row in table_rows(data_dir, "stored_accounts") + feed:
        accounts_by_link_key[row["customer_id"]].add(row["account_id"])
        accounts_by_link_key[row["bsb"], row["account_number"]].add(row["account_id"])
    labels = label_connected_components(list(accounts_by_link_key.values()))
    sizes = Counter(labels.values())
    expected = [
        {"account_id": key, "group_id": label, "group_size": sizes[label]}
        for key, label in labels.items()
    ]
    assert_same_rows(accounts.linked_account_groups(spark, data_dir), expected)


def test_connected_components_converge_quickly_on_long_paths_hubs_and_random_edges(
    spark, tmp_path
):
    rng = random.Random(1)
    shuffled = rng.sample(range(1000, 1300), 300)
    pairs = [(n, n + 1) for n in range(300)] + list(zip(shuffled, shuffled[1:]))
    pairs += [(2500, n) for n in range(2000, 2400)]
    pairs += [tuple(rng.sample(range(3000, 3400), 2)) for _ in range(250)]
    edges_df = create_small_dataframe(
        spark,
        ({"high": max(pair), "low": min(pair)} for pair in pairs),
        "high bigint, low bigint",
    )
    labels = label_connected_components([set(pair) for pair in pairs])

    roots_df = component_roots(edges_df, str(tmp_path))

    assert_same_rows(
        roots_df,
        [{"node": node, "root": root} for node, root in labels.items() if node != root],
    )
    assert len(list(tmp_path.iterdir())) < 15


def test_fuzzy_matching_finds_all_pairs_within_max_distance(spark):
    rng = random.Random(1)
    probes, entries = (
        {"".join(rng.choices("ab\U0001f600", k=rng.randrange(9))) for _ in range(150)}
        for _ in range(2)
    )
    distances = {
        (probe, entry): edit_distance(probe, entry)
        for probe in probes
        for entry in entries
    }
    matches_df = find_fuzzy_matches(
        create_small_dataframe(
            spark, ({"probe": text} for text in probes), "probe string"
        ),
        create_small_dataframe(
            spark, ({"entry": text} for text in entries), "entry string"
        ),
        max_distance=2,
    )
    assert_same_rows(
        matches_df,
        [
            {"probe": p, "entry": e, "distance": d}
            for (p, e), d in distances.items()
            if d <= 2
        ],
    )


def test_nearest_listed_merchant(spark, data_dir):
    def normalize(name: str) -> str:
        return name.strip(" ").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        )

    listed_names = {
        name
        for row in table_rows(data_dir, "category_profiles")
        for name in row["merchants"]
    } - {None}
    txn_counts = Counter(
        row["merchant_name"] for row in table_rows(data_dir, "stored_transactions")
    )
    expected = []
    for name in txn_counts.keys() - listed_names - {None}:
        candidates = [
            (edit_distance(normalize(name), normalize(entry)), entry)
            for entry in listed_names
        ]
        distance, entry = min(
            (pair for pair in candidates if pair[0] <= 2), default=(None, None)
        )
        expected.append(
            dict(
                merchant_name=name,
                suggested_name=entry,
                distance=distance,
                transactions=txn_counts[name],
            )
        )
    assert_same_rows(conformance.nearest_listed_merchant(spark, data_dir), expected)
