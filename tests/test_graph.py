"""Connected components of the id <-> URL graph."""

import pytest

from linkmend.operators import graph


@pytest.mark.parametrize("order", ["rising", "smallest_first_then_falling"])
def test_long_chain_converges_in_few_rounds(spark, monkeypatch, order):
    n = 300
    ids = list(range(n)) if order == "rising" else [0, *range(n - 1, 0, -1)]
    edges = [(f"id{i:04d}", f"u{k}") for k, i in enumerate(ids)]
    edges += [(f"id{i:04d}", f"u{k}") for k, i in enumerate(ids[1:])]
    cuts = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or cut(df))
    df = spark.createDataFrame(edges, "id string, url string")
    labels = {r.id: r.label for r in graph.connected_components(df).collect()}
    assert set(labels.values()) == {"id0000"} and len(labels) == n
    assert len(cuts) <= 2 + 2 * 12


def test_clusters_count_ids_and_urls(spark):
    edges = [("b", "u1"), ("a", "u1"), ("a", "u2"), ("c", "u3"), ("d", "u4"), ("d", "u5")]
    df = graph.id_url_edges(spark.createDataFrame(edges + [("e", None)], "id string, url string"))
    got = {r.id: (r.cluster, r.n_ids, r.n_urls) for r in graph.identity_clusters(df).collect()}
    assert got == {"a": ("a", 2, 2), "b": ("a", 2, 2), "c": ("c", 1, 1), "d": ("d", 1, 2)}


def test_shared_handles_make_rows_in_proportion_to_their_size(spark, monkeypatch):
    from linkmend.operators import matching

    n = 10_000  # products without a handle, and links that end in a slash, of one shop
    catalog = spark.range(n).selectExpr("concat('s_', id) AS id", "'' AS producthandle", "'s' AS domain")
    links = spark.range(n).selectExpr("'s' AS domain", "concat('https://s/', id, '/') AS url", "'' AS producthandle")
    mapping = spark.createDataFrame([("t_1", "https://s/5/"), ("t_2", "https://t/x"), ("t_3", None)], "id string, url string")
    sizes = []
    cut = graph.cut_lineage

    def counted(df):
        out = cut(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(graph, "cut_lineage", counted)
    got = {r.id: (r.cluster, r.n_ids, r.n_urls) for r in graph.clusters_by_handle(catalog, links, mapping).collect()}
    assert len(got) == n + 2 and got["t_2"] == ("t_2", 1, 1)
    assert got["t_1"] == got["s_77"] == ("s_0", n + 1, n)
    assert max(sizes) <= 3 * n
    assert matching.matched_ids(catalog, links).count() == n
