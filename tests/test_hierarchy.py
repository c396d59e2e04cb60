"""Reporting chains with cycles, self references and unknown managers."""

from quarry.operators.hierarchy import direct_reports, organisations, reporting_chain


def brute(edges):
    ids = set(edges)
    out = {}
    for start in ids:
        seen, cur, depth = {start}, start, 0
        while True:
            nxt = edges.get(cur)
            if nxt is None or nxt not in ids or nxt in seen:
                break
            seen.add(nxt)
            cur, depth = nxt, depth + 1
        out[start] = (cur, depth)
    return out


def test_chain_matches_walk_including_cycles(spark):
    edges = {1: None, 2: 1, 3: 2, 4: 4, 5: 99, 10: 11, 11: 12, 12: 10, 13: 10, 14: 13, 20: 21, 21: 20}
    for i in range(100, 140):  # a chain of 40 below 1
        edges[i] = i - 1 if i > 100 else 1
    df = spark.createDataFrame([(k, v) for k, v in edges.items()], "id bigint, manager_id bigint")
    got = {r.id: (r.top_id, r.depth) for r in reporting_chain(df).collect()}
    assert got == brute(edges)


def test_direct_reports(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 1), (3, 1), (4, 4), (5, 77)],
                               "id bigint, manager_id bigint")
    got = {r.manager_id: (r.n_reports, r.manager_known) for r in direct_reports(df).collect()}
    assert got == {1: (2, True), 77: (1, False)}


def test_organisation_follows_all_lines_and_circles(spark):
    lines = [(1, None), (2, 1), (3, 2), (3, 1), (3, 1), (4, 4), (10, 11), (11, 12), (12, 10), (13, 12), (5, 77)]
    got = sorted(tuple(r) for r in organisations(spark.createDataFrame(lines, "id bigint, manager_id bigint")).collect())
    circle = [(m, p) for m in (10, 11, 12) for p in (10, 11, 12, 13) if m != p]
    assert got == sorted([(1, 2), (1, 3), (2, 3), (77, 5), *circle])
