"""CSV exchange files, published snapshots, run steps that survive a stop."""

from linkmend.plans import jobs
from linkmend.sources.tables import Inputs
from linkmend.schemas import URL_MAPPING
from linkmend.sources.exchange import append_matches, read_candidates, read_matches, write_candidates
from linkmend.sources.mapping_store import MappingStore
from linkmend.sources.storage import RunSteps, Workspace, storage_root
from tests.compare import TABLES, normalized


def test_candidates_csv_round_trip(spark):
    rows = [("s.example", 'https://s.example/products/a,"b"', 'a,"b"'), ("s.example", "https://s.example/products/", ""),
            ("s.example", "https://s.example/products/ü", None), ("s.example", " spaced ", "\ttab")]
    df = spark.createDataFrame(rows, "domain string, url string, producthandle string")
    path = f"{storage_root(spark)}/test-candidates-{id(rows)}"
    write_candidates(df, path)
    assert sorted(map(tuple, read_candidates(spark, path).collect()), key=str) == sorted(rows, key=str)


def test_matches_append_keeps_earlier_files(spark):
    df = spark.createDataFrame([("s_1", "https://s/a,b"), ("s_2", None)], "id string, url string")
    path = f"{storage_root(spark)}/test-matches-{id(df)}"
    append_matches(df, path)
    append_matches(df, path)
    got = sorted(map(tuple, read_matches(spark, path).collect()), key=str)
    assert got == sorted([("s_1", "https://s/a,b"), ("s_2", None)] * 2, key=str)


def test_snapshot_replaces_the_table_as_a_whole(spark):
    ws = Workspace(spark, f"{storage_root(spark)}/test-snapshots-{id(spark)}")
    store = MappingStore(spark, ws.path("mapping"), name="test_mapping")
    assert store.read_current() is None
    week1 = spark.createDataFrame([("a", "https://s/a1", "2026-11-17", "2026-11-24"),
                                   ("b", "https://s/b1", "2026-11-17", "2026-11-24")], URL_MAPPING)
    store.publish(week1)
    week2 = spark.createDataFrame([("a", "https://s/a2", "2026-11-24", "2026-12-01")], URL_MAPPING)
    table = store.publish(week2)
    assert [tuple(r) for r in table.collect()] == [("a", "https://s/a2", "2026-11-24", "2026-12-01")]
    assert dict(spark.table("test_mapping").dtypes)["startdate"] == "string"


def test_run_stopped_after_every_step_publishes_the_same_mapping(spark, sf_dir, monkeypatch):
    class Stop(Exception):
        pass

    finished, start = [], RunSteps.__init__

    def stop_after_each(self, *args):
        start(self, *args)

        def stop(step):
            finished.append(step)
            raise Stop()

        self.hooks.append(stop)

    expected = jobs.link_repair_run(spark, sf_dir, job_name="never_stopped")
    monkeypatch.setattr(RunSteps, "__init__", stop_after_each)
    for _ in range(20):
        try:
            got = jobs.link_repair_run(spark, sf_dir, run_id=f"test-{id(finished)}", job_name="often_stopped")
            break
        except Stop:
            pass
    assert len(finished) == len(set(finished))  # no finished step ran again
    assert {"catalog", "probe_verdicts", "sitemap_roots", "sitemap_children", "mapping_snapshot"} <= set(finished)
    assert normalized(got.collect()) == normalized(expected.select(*got.columns).collect())


def test_an_empty_sample_publishes_nothing(spark, sf_dir, tmp_path):
    for name in TABLES:
        table = spark.read.parquet(f"{sf_dir}/{name}.parquet")
        (table.limit(0) if name == "shop_products" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.link_repair_run(spark, str(tmp_path)).count() == 0
    assert jobs.Job(spark, str(tmp_path), "link_repair_run").mapping_store().read_current() is None


def test_link_repair_run_publishes_one_row_per_id(spark, sf_dir):
    out = jobs.link_repair_run(spark, sf_dir)
    assert out.count() == out.select("id").distinct().count()
    mapping_ids = {r.id for r in Inputs(spark, sf_dir).mapping.select("id").distinct().collect()}
    assert mapping_ids <= {r.id for r in out.select("id").collect()}
