"""Model store, CSV source and exports."""

import pytest
from pyspark.sql import functions as F
from basketflow.sources.csv_source import CsvTable, read_csv
from basketflow.sources.model_store import ModelTypeError, load_model, read_model_folder, save_model


def test_model_round_trip_and_type_check(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, 1, 0.5)], "product_id long, neighbor_id long, rank int, sim double")
    folder = str(tmp_path / "m")
    assert load_model(spark, folder, "cosine") is None
    version = save_model(spark, folder, "cosine", {"neighbors": df}, params={"K": 20})
    got = load_model(spark, folder, "cosine")
    assert got.path == version and got.params == {"K": 20}
    assert got.roles["user"] == "client_id"
    assert [tuple(r) for r in got.tables["neighbors"].collect()] == [(1, 2, 1, 0.5)]
    with pytest.raises(ModelTypeError):
        read_model_folder(spark, version, "bm25")
    newer = save_model(spark, folder, "cosine", {"neighbors": df.withColumn("sim", F.lit(0.25))})
    assert load_model(spark, folder, "cosine").path == newer


def test_csv_source_encoding_and_rejects(spark, tmp_path):
    path = tmp_path / "products.csv"
    # Made-up rows; the third has a price that is not a number.
    text = ('id,name,category,minimal_price,usd_cost,mnx_cost_no_iva,sales_no_taxes,sales_with_taxes\n'
            '1,"Café, molido",Bebidas,10.5,1,2,3,4\n'
            '2,"Piña\nen almíbar",Frutas,3.0,,,,\n'
            '3,Bad,Frutas,not-a-number,1,1,1,1\n')
    path.write_bytes(text.encode("latin-1"))
    good, bad = read_csv(spark, "products", CsvTable(str(path), "ISO-8859-1"))
    names = {r.id: r.name for r in good.collect()}
    assert names == {1: "Café, molido", 2: "Piña\nen almíbar"}
    assert [r.table for r in bad.collect()] == ["products"]
