"""Connected components checked against union-find over the same edges."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from opslake.operators.graph import bipartite_components
from opslake.plans import queries


def _union_find(edges):
    """(group, job) -> least job id of its component, with clusters as intermediate nodes."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, job, cluster in edges:
        a, b = find((g, "j", job)), find((g, "c", cluster))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for g, job, _ in edges:
        members[find((g, "j", job))].add(job)
    return {(g, job): min(members[find((g, "j", job))]) for g, job, _ in edges}


def test_components_match_union_find(spark, sf001):
    pairs = queries.run_cluster_pairs(spark, sf001).where(F.col("job_id").isNotNull())
    edges = [(r[0], r[1], r[2]) for r in pairs.select("_workspace_url", "job_id", "cluster_id").collect()]
    exp = _union_find(edges)
    got = queries.job_cluster_components(spark, sf001).collect()
    assert {(r["_workspace_url"], r["job_id"]): r["component"] for r in got} == exp
    sizes = Counter()
    clusters = defaultdict(set)
    for g, job, cluster in set(edges):
        clusters[(g, exp[(g, job)])].add(cluster)
    for (g, job), comp in exp.items():
        sizes[(g, comp)] += 1
    for r in got:
        key = (r["_workspace_url"], r["component"])
        assert r["n_jobs"] == sizes[key]
        assert r["n_clusters"] == len(clusters[key])


def test_long_chain_and_odd_edges(spark):
    # Made-up edges: a 300-job chain where job i and i+1 share cluster c<i>, listed from the
    # far end, a second workspace reusing the same ids, repeated edges and a NULL cluster.
    chain = [("w1", i, f"c{i}") for i in range(300, 0, -1)] + [("w1", i + 1, f"c{i}") for i in range(1, 300)]
    other = [("w2", 5, "c1"), ("w2", 7, "c1"), ("w2", 9, "x"), ("w2", 9, "x"), ("w2", 11, None)]
    df = spark.createDataFrame(chain + other, "g string, job long, cluster string")
    got = {(r["g"], r["job"]): r["component"] for r in bipartite_components(df, ["g"], "job", "cluster").collect()}
    exp = _union_find([e for e in chain + other if e[2] is not None])
    assert got == exp
    assert got[("w1", 300)] == 1 and got[("w2", 7)] == 5 and got[("w2", 9)] == 9
