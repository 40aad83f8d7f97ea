"""Landed files into bronze: CSV and multi-line JSON read under declared
schemas, text kept exactly, NULL and empty text kept apart, appends keep
history, and a batch with different columns is refused without writing."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.functions.money import exact_sum, growth_pct, money_mean
from salesmart.functions.parsing import parse_money
from salesmart.plans.pipeline import bronze_ingest
from salesmart.schemas import FILE_SCHEMAS
from salesmart.sources.landing import bronze_from_landing, read_landed_csv
from salesmart.sources.tables import SchemaMismatch, append_table


def test_customer_csv_round_trip(spark, tmp_path):
    land = tmp_path / "landing" / "customers"
    land.mkdir(parents=True)
    # Made-up customers: a phone with a leading zero, a '+', a quoted empty
    # country and an unquoted empty (NULL) email.
    (land / "customers_1.csv").write_text(
        "customer_id,email,full_name,phone,country_code\n"
        'CUST-1," A@X.COM ","\tAnn ",098765-43210,""\n'
        "CUST-2,,Bo,+91 98,IN\n"
    )
    dest = str(tmp_path / "bronze" / "customers")
    assert bronze_ingest(spark, str(land), "csv", "customers", dest) == 2
    rows = {r.customer_id: r for r in spark.read.parquet(dest).collect()}
    assert rows["CUST-1"].phone == "098765-43210" and rows["CUST-1"].country_code == ""
    assert rows["CUST-1"].email == " A@X.COM " and rows["CUST-1"].full_name == "\tAnn "
    assert rows["CUST-2"].email is None and rows["CUST-2"].phone == "+91 98"
    assert rows["CUST-1"]._source_name == "customers"
    assert rows["CUST-1"]._source_file.endswith("customers_1.csv")
    assert rows["CUST-1"]._ingestion_timestamp is not None
    assert bronze_ingest(spark, str(land), "csv", "customers", dest) == 2
    assert spark.read.parquet(dest).count() == 4


def test_product_json_array_and_nested(spark, tmp_path):
    land = tmp_path / "landing" / "products"
    land.mkdir(parents=True)
    doc = [
        {"product_id": "PRD-1", "product_name": " Lamp ", "category": "home", "price": "1,499.00",
         "attributes": {"brand": "B", "color": None, "weight_kg": 1.5}, "tags": ["new"]},
        {"product_id": "PRD-2", "product_name": "Cable", "category": None, "price": "99.995",
         "attributes": None, "tags": None},
    ]
    (land / "products_1.json").write_text(json.dumps(doc, indent=2))
    dest = str(tmp_path / "bronze" / "products")
    assert bronze_ingest(spark, str(land), "json", "products", dest) == 2
    rows = {r.product_id: r for r in spark.read.parquet(dest).collect()}
    assert rows["PRD-1"].attributes.brand == "B" and rows["PRD-1"].attributes.color is None
    assert rows["PRD-1"].tags == ["new"] and rows["PRD-1"].price == "1,499.00"
    assert rows["PRD-2"].attributes is None and rows["PRD-2"].category is None


def test_schema_conflict_refused_and_table_unchanged(spark, tmp_path):
    dest = str(tmp_path / "t")
    base = spark.createDataFrame([("a", "1")], "k string, v string")
    append_table(base, dest)
    changed = spark.createDataFrame([("b", 2)], "k string, v int")
    with pytest.raises(SchemaMismatch):
        append_table(changed, dest)
    wider = base.withColumn("extra", F.lit("x"))
    with pytest.raises(SchemaMismatch):
        append_table(wider, dest)
    assert [tuple(r) for r in spark.read.parquet(dest).collect()] == [("a", "1")]
    narrower = spark.createDataFrame([("c",)], T.StructType([T.StructField("k", T.StringType())]))
    assert append_table(narrower, dest) == 1
    assert os.path.isdir(dest)


def test_json_lines_need_multiline_off(spark, tmp_path):
    from salesmart.schemas import PRODUCT_FILE_SCHEMA
    from salesmart.sources.landing import read_landed_json

    land = tmp_path / "jsonl"
    land.mkdir()
    # Made-up products, one JSON document per line.
    (land / "products.jsonl").write_text(
        '{"product_id": "PRD-1", "price": "1.00"}\n{"product_id": "PRD-2", "price": "2.00"}\n'
    )
    lines = read_landed_json(spark, str(land), PRODUCT_FILE_SCHEMA, multiline=False)
    assert sorted(r.product_id for r in lines.collect()) == ["PRD-1", "PRD-2"]
    assert lines.first().landed_at is not None


def test_schema_comparison_is_case_sensitive_and_ordered():
    from salesmart.sources.tables import compare_schemas, schema_accepts

    stored = T.StructType([T.StructField("Order_ID", T.StringType()), T.StructField("v", T.StringType())])
    batch = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("v", T.StringType())])
    rows = compare_schemas(stored, batch)
    assert rows == [
        ("Order_ID", "string", None, "missing"),
        ("v", "string", "string", "same"),
        ("order_id", None, "string", "new"),
    ]
    assert not schema_accepts(rows)
    assert schema_accepts(compare_schemas(stored, T.StructType(stored.fields[1:])))


def test_quotes_line_breaks_and_backslashes_stay(spark, tmp_path):
    # Made-up customers whose names hold everything that CSV has to quote.
    names = ['Ann "Bo" Lee', "two\nlines", "back\\", "a,b", ""]
    header = "customer_id,email,full_name,phone,country_code\n"
    lines = [f'C{k},e@x,"{n.replace(chr(34), chr(34) * 2)}",1,IN\n' for k, n in enumerate(names)]
    (tmp_path / "c.csv").write_text(header + "".join(lines))
    rows = read_landed_csv(spark, str(tmp_path), FILE_SCHEMAS["customers"]).orderBy("customer_id").collect()
    assert [(r.full_name, r.phone, r.country_code) for r in rows] == [(n, "1", "IN") for n in names]


def test_files_with_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "c.csv").write_text("email,customer_id,full_name,phone,country_code\ne@x,C1,n,1,IN\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_landed_csv(spark, str(tmp_path), FILE_SCHEMAS["customers"]).collect()
    table = spark.createDataFrame([("o", "p", 1.5, "x", "f", None)], "order_id string, product_id string, quantity double, more string, source_file string, landed_at timestamp")
    with pytest.raises(SchemaMismatch):
        bronze_from_landing(table, "order_items")


def test_very_large_amounts(spark):
    # Made-up amounts far beyond what a 64-bit number of cents holds.
    amounts = spark.createDataFrame([("1" + "0" * 17,), ("1" + "0" * 21,), ("3\n",), ("1.005",)], "t string")
    parsed = [r[0] for r in amounts.select(parse_money("t")).collect()]
    assert parsed == [1e17, 1e21, 3.0, 1.01]
    total = amounts.select(parse_money("t").alias("m")).agg(exact_sum("m"), money_mean("m")).first()
    assert total[0] == 1.0001e21 and abs(total[1] - 1.0001e21 / 4) < 1e6
    assert spark.range(1).select(growth_pct(F.lit(3e17), F.lit(1e17))).first()[0] == 200.0
