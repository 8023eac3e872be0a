"""Table operations: typed insert by name, evolving appends, file details, SQL over views, CSV loading."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from transit_lakehouse.sources import files, tables


def test_insert_declared_fills_by_name_and_replaces(spark, tmp_path):
    path = str(tmp_path / "gold")
    # Columns arrive in a different order and with a narrower type than declared.
    df = spark.createDataFrame([("STOPPED_AT", "S1", 3)], "current_status string, stop_id string, total int")
    tables.insert_declared(df, path, "stop_id string, current_status string, total bigint")
    tables.insert_declared(df, path, "stop_id string, current_status string, total bigint")
    got = spark.read.parquet(path)
    assert got.columns == ["stop_id", "current_status", "total"]
    assert dict(got.dtypes)["total"] == "bigint"
    assert [tuple(r) for r in got.collect()] == [("S1", "STOPPED_AT", 3)]


def test_append_evolving_merges_nested_fields_and_rejects_conflicts(spark, tmp_path):
    path = str(tmp_path / "t")
    a = spark.createDataFrame([("1", (1.0, 2.0))], "id string, v struct<lat:double,lon:double>")
    b = spark.createDataFrame([("2", (3.0, "x"), 7)], "id string, v struct<lat:double,label:string>, n int")
    tables.append_evolving(a, path)
    merged = tables.append_evolving(b, path)
    # Merged field order follows whichever file is read first; every field must be there.
    assert set(merged.fieldNames()) == {"id", "v", "n"}
    assert set(merged["v"].dataType.fieldNames()) == {"lat", "lon", "label"}
    rows = {r.id: r for r in tables.read_table(spark, path, merge_schema=True).collect()}
    assert rows["1"].n is None and rows["1"].v.label is None and rows["2"].v.lon is None
    bad = spark.createDataFrame([("3", 1)], "id string, n string")
    with pytest.raises(ValueError):
        tables.append_evolving(bad, path)
    assert tables.read_table(spark, path, merge_schema=True).count() == 2


def test_an_append_reads_the_kept_schema_not_the_files(spark, tmp_path):
    path = str(tmp_path / "t")
    tables.append_evolving(spark.createDataFrame([(1, [("a",)], "x")], "n int, v array<struct<s:string>>, day string"), path, ["day"])
    for file in (tmp_path / "t").glob("day=*/*.parquet"):
        file.write_bytes(b"not a data file")
    more = spark.createDataFrame([(2, [("b", 7)], "2024-03-04")], "n int, v array<struct<s:string,k:int>>, day string")
    merged = tables.append_evolving(more, path, ["day"])
    assert merged.simpleString() == "struct<n:int,v:array<struct<s:string,k:int>>,day:string>"
    got = tables.read_table(spark, path, merge_schema=True).where("day = '2024-03-04'")
    assert got.schema.simpleString() == merged.simpleString() and [tuple(r) for r in got.collect()] == [(2, [("b", 7)], "2024-03-04")]
    with pytest.raises(ValueError, match="day"):
        tables.append_evolving(spark.createDataFrame([(1, 4)], "n int, day int"), path)


def test_table_detail_counts_rows_of_every_file(spark, tmp_path):
    path = str(tmp_path / "d")
    spark.range(1000).repartition(3).write.parquet(path)
    d = tables.table_detail(spark, path).first()
    assert d.total_rows == 1000 and d.files == 3 and d.total_bytes > 0


def test_sql_over_views(spark, tmp_path):
    path = str(tmp_path / "p")
    spark.createDataFrame([("a", 1), ("a", 2), ("b", 5)], "k string, v int").write.parquet(path)
    other = spark.createDataFrame([("a", "x")], "k string, label string")
    got = tables.sql_over_views(spark, "SELECT p.k, sum(v) s, max(label) l FROM p LEFT JOIN o USING (k) GROUP BY p.k",
                                p=path, o=other)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 3, "x"), ("b", 5, None)]


def test_csv_tables_keep_text_and_strip_marks(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up timetable lines: a byte-order mark, CRLF endings, a quoted comma, an empty field.
    (folder / "levels.txt").write_bytes("﻿level_id,level_index,level_name\r\n007,-1.0,\"Lower, east\"\r\n"
                                         "008,,Top\r\n".encode("utf-8"))
    (folder / "agency.txt").write_text("agency_id,agency_name\nA1,Rail\n")
    got = files.load_csv_tables(spark, str(folder), root=str(tmp_path / "tables"))
    assert sorted(got) == ["agency", "levels"]
    lv = got["levels"]
    assert lv.columns == ["level_id", "level_index", "level_name"]
    assert sorted(tuple(r) for r in lv.collect()) == [("007", "-1.0", "Lower, east"), ("008", None, "Top")]


def test_publish_documented_writes_passing_tables_with_comments(spark, tmp_path):
    import json

    from transit_lakehouse.plans.static_jobs import publish_documented

    config = json.dumps({"catalogs": [{"catalog_name": "spark_catalog", "schemas": [{
        "schema_name": "doc_test", "tables": [
            {"table_name": "levels", "table_comment": "Levels of the \"main\" hall's floors",
             "column_comments": {"level_id": "Id, e.g. 'L1'"},
             "table_constraints": ["CONSTRAINT levels_pk PRIMARY KEY(level_id)"]},
            {"table_name": "pathways", "table_comment": "Walkways",
             "table_constraints": ["CONSTRAINT pathway_pk PRIMARY KEY(pathway_id)"]},
        ]}]}]})
    tables_ = {
        "levels": spark.createDataFrame([("L1", "0"), ("L2", "1")], "level_id string, level_index string"),
        # A repeated key and a NULL key: three violating rows.
        "pathways": spark.createDataFrame([("P1",), ("P1",), (None,), ("P2",)], "pathway_id string"),
    }
    got = {r.constraint_name: (r.violations, r.published) for r in
           publish_documented(spark, tables_, config, "doc_test", str(tmp_path / "pub")).collect()}
    assert got == {"levels_pk": (0, True), "pathway_pk": (3, False)}
    assert spark.catalog.tableExists("doc_test.levels") and not spark.catalog.tableExists("doc_test.pathways")
    assert spark.catalog.getTable("doc_test.levels").description == "Levels of the \"main\" hall's floors"
    cols = {c.name: c.description for c in spark.catalog.listColumns("doc_test.levels")}
    assert cols["level_id"] == "Id, e.g. 'L1'"


def test_registering_a_table_never_drops_a_managed_one(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "n int")
    df.write.parquet(str(tmp_path / "t"))
    df.write.saveAsTable("managed_of_test")
    with pytest.raises(ValueError, match="not an external table"):
        tables.register_table(spark, "managed_of_test", str(tmp_path / "t"))
    assert spark.table("managed_of_test").count() == 1


def test_geojson_keeps_all_properties(spark, tmp_path):
    path = tmp_path / "stations.geojson"
    path.write_text("""{"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"objectid": 1, "generalname": "A", "lifts": 2}, "geometry": null},
        {"type": "Feature", "properties": {"objectid": 2, "operator": "B"},
         "geometry": {"type": "Point", "coordinates": [151.2, -33.9]}}]}""")
    rows = {r.objectid: r for r in files.station_attributes(files.read_geojson(spark, str(path))).collect()}
    assert (rows[1].generalname, rows[1].lifts, rows[1].operator, rows[1].geometry) == ("A", 2, None, None)
    assert rows[2].operator == "B" and "Point" in rows[2].geometry
    path.write_text('{"type": "FeatureCollection", "features": []}')
    assert files.read_geojson(spark, str(path)).count() == 0


def test_partitioned_writes_keep_files_open_instead_of_sorting(spark, tmp_path):
    setting = F.udf(lambda _: TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters"))
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
    rows = spark.range(60, numPartitions=2).select("id", (F.col("id") % 20).alias("day"), setting("id").alias("open_files"))
    tables.write_table(rows, str(tmp_path / "t"), partition_by=["day"])
    stored = tables.read_table(spark, str(tmp_path / "t")).collect()
    assert sorted((r.id, r.day) for r in stored) == [(n, n % 20) for n in range(60)]
    assert {r.open_files for r in stored} == {"8"}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) == before
