"""Test connected components, name matching and reach against brute force. Names are fictional."""

import random
from collections import defaultdict
from datetime import date

import duckdb
from tallyline.operators.components import connected_components
from tallyline.operators.identities import customer_identity_groups
from tallyline.operators.namesakes import customer_name_matches
from tallyline.plans import analysis, analysis_sql
from tests.builders import make_df, make_tracker, values
from tests.task_metrics import measure_shuffle


def test_connected_components_of_paths_stars_and_cycles_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    nodes = [f"n{number}" for number in random.Random(3).sample(range(10**6), 4000)]
    path = nodes[:2000]
    star = nodes[2000:3400]
    cycle = nodes[3400:3500]
    rest = nodes[3500:]
    pairs = list(zip(rest[::2], rest[1::2]))
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star), *pairs, *pairs]
    edges += zip(cycle, cycle[1:] + cycle[:1])

    components = connected_components(
        make_df(session, edges, "node string, other string")
    )

    groups = defaultdict(list)
    for node, component_id in values(components):
        groups[component_id].append(node)
    assert sorted(groups.values()) == sorted(map(sorted, [path, star, cycle, *pairs]))


def test_customers_link_transitively_by_alt_code_ignoring_placeholders(spark):
    codes = [
        ("C", "1"),
        ("B ", "1"),
        ("B", "2"),
        ("A", " 2"),
        ("D", "0"),
        ("E", "0"),
        ("1", "A"),
    ]
    lines = make_tracker(
        spark, *({"customer_code": c, "customer_alt_code": alt} for c, alt in codes)
    )
    assert values(customer_identity_groups(lines)) == [
        ("1", "1", 1, 1),
        *((code, "A", 3, 2) for code in "ABC"),
        ("D", "D", 1, 0),
        ("E", "E", 1, 0),
    ]


def test_similar_names_match_unless_already_linked_or_in_different_zones(spark):
    customers = [
        ("A1", "Dr Renée Holt", {}),
        ("A2", 'HOLT RENEE, "Day & Night" Clinic', {}),
        ("B1", "Dr. Omar Vance\nc/o Clinic", {}),
        ("B2", "Prof Omar Vence", {}),
        ("B3", "Dr Omar Vance", {"zone_code": "ZN2"}),
        ("B4", "Omar Vance", {}),
        ("B5", "Omar Vence, MD", {}),
        ("A3", "Holt, Renee", {}),
        ("S1", "Smith, John", {}),
        ("S2", "Smith, Mary", {}),
        ("L1", "Dr Lin Park", {"customer_alt_code": "7"}),
        ("L2", "Dr Lin Park", {"customer_alt_code": "7"}),
        ("N1", None, {}),
        ("N2", "Dr", {}),
        ("0", "Dr Lin Park", {}),
    ]
    lines = (
        {"customer_code": c, "customer_name": name, **extra}
        for c, name, extra in customers
    )

    matches = customer_name_matches(make_tracker(spark, *lines))

    assert values(matches, "customer_code", "group_code", "group_size") == [
        *((code, "A1", 3) for code in ("A1", "A2", "A3")),
        *((code, "B1", 4) for code in ("B1", "B2", "B4", "B5")),
    ]


def test_name_matching_agrees_with_all_pairs_comparison(splitting_spark, tmp_path):
    rng = random.Random(5)
    names = ["".join(rng.choices("abcxyz", k=rng.randint(4, 7))) for _ in range(300)]
    customers = {
        f"C{number}": name for number, name in enumerate(names + ["common"] * 150)
    }
    lines = (
        {"customer_code": code, "customer_name": name}
        for code, name in customers.items()
    )
    make_tracker(splitting_spark, *lines).write.parquet(
        str(tmp_path / "tracker_lines.parquet")
    )
    table = f"'{tmp_path}/tracker_lines.parquet/*.parquet'"
    similar_pairs = duckdb.sql(
        f"""SELECT a.customer_code, b.customer_code FROM {table} a JOIN {table} b
        ON a.row_seq <> b.row_seq AND levenshtein(a.customer_name, b.customer_name) <= 1"""
    ).fetchall()

    matches = analysis.customer_name_matching(splitting_spark, str(tmp_path))

    labels = {code: code for code, _ in similar_pairs}
    while unconverged := [(a, b) for a, b in similar_pairs if labels[b] < labels[a]]:
        labels.update((a, min(labels[a], labels[b])) for a, b in unconverged)
    actual = values(matches, "customer_code", "group_code")
    assert actual == sorted(labels.items())
    assert 150 < len(actual) < len(customers)


def test_reach_estimates_are_close_to_exact_counts(spark, data_root):
    data_dir = data_root / "sf0.1"
    conn = duckdb.connect()
    conn.read_parquet(str(data_dir / "tracker_lines.parquet")).create_view(
        "tracker_lines"
    )
    expected = sorted(conn.sql(analysis_sql.EXACT_CUMULATIVE_REACH).fetchall())

    actual = values(analysis.cumulative_reach(spark, str(data_dir)))

    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    counts = [
        pair
        for approx, exact in zip(actual, expected)
        for pair in zip(approx[4:], exact[4:])
    ]
    assert all(abs(approx - exact) <= max(0.03 * exact, 2) for approx, exact in counts)


def test_name_matching_finds_any_single_edit_without_shuffling_a_row_per_character(
    spark,
):
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghijklmnop", k=41)) for _ in range(300)]
    substitutions = [f"{names[i][:i]}z{names[i][i + 1 :]}" for i in range(41)]
    insertions = [f"{names[41 + i][:i]}z{names[41 + i][i:]}" for i in range(42)]
    customers = list(enumerate([*names, *substitutions, *insertions]))
    lines = make_tracker(
        spark, *({"customer_code": f"C{n}", "customer_name": s} for n, s in customers)
    )

    shuffle = measure_shuffle(
        spark, lambda: values(customer_name_matches(lines), "group_size")
    )

    assert shuffle.result == [2] * 2 * (41 + 42)
    assert shuffle.rows < 41 * len(customers)
