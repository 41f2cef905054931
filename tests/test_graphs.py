import random

from leadsieve.operators.components import connected_components
from leadsieve.operators.people import find_duplicate_contacts
from leadsieve.operators.teams import subtree_totals
from leadsieve.sources.schemas import CONTACTS
from leadsieve.sources.tables import create_local_table
from tests.support import make_raw_table, collect_sorted_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((399, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(160)]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components_df = connected_components(
        create_local_table(spark, edges, "node int, other int")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_duplicate_contacts_match_transitively_across_formats_and_ignore_placeholders(
    spark,
):
    # The email addresses and phone numbers are synthetic.
    rows = [
        ("a", "x", "p@q.example", None),
        ("b", "y", " P@Q.example", "+999 123 456"),
        ("c", None, "no email", "(999) 12-34-56"),
        ("d", "x", "no email", "12345"),
        ("e", None, None, "12345"),
    ]
    contacts = [dict(zip(("id", "account_id", "email", "phone"), row)) for row in rows]
    assert collect_sorted_rows(
        find_duplicate_contacts(make_raw_table(spark, CONTACTS, *contacts, contacts[0]))
    ) == [
        ("a", "a", 3, 2),
        ("b", "a", 3, 2),
        ("c", "a", 3, 2),
        ("d", "d", 1, 1),
        ("e", "e", 1, 0),
    ]


def test_subtree_totals_handle_deep_hierarchies_cycles_and_unknown_parents(spark):
    rng = random.Random(4)
    parents = {node: node + 1 for node in range(20)} | {20: None, 21: 21, 22: 999}
    parents |= {30 + offset: 30 + (offset + 1) % 11 for offset in range(11)} | {
        50: 51,
        51: 50,
    }
    parents |= {
        node: rng.choice([*parents, *range(100, 200)]) for node in range(100, 200)
    }
    expected_totals = dict.fromkeys(parents, 0)
    for member in parents:
        node, visited = member, set()
        while node in parents and node not in visited:
            visited.add(node)
            expected_totals[node] += member
            node = parents[node]
    nodes_df = create_local_table(
        spark,
        [(*edge, edge[0]) for edge in parents.items()],
        "id int, parent int, load bigint",
    )
    assert collect_sorted_rows(subtree_totals(nodes_df, ["load"])) == sorted(
        expected_totals.items()
    )
