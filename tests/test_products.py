"""Tests for exporting and aggregating products from JSON documents."""

import json

from cabstand.products import catalogue, queries
from cabstand.sources.literals import inline_table
from tests.support.results import list_data_files, rows


def test_export_preserves_types_and_distinguishes_missing_keys_from_nulls(
    spark, tmp_path
):
    products = [
        {"tags": ["a"], "stock": 7, "unit price": None},
        {"stock": "7", "Tags": []},
    ]
    documents = inline_table(
        spark, [(json.dumps({"products": products}),)], "body string"
    )

    catalogue.export_fields(
        documents, str(tmp_path / "out"), ["tags", "stock", "unit price"]
    )

    text = "".join((tmp_path / name).read_text() for name in list_data_files(tmp_path))
    assert list(map(json.loads, text.splitlines())) == [
        {"product_index": 0, "tags": ["a"], "stock": 7, "unit price": None},
        {"product_index": 1, "tags": "N/A", "stock": "7", "unit price": "N/A"},
    ]


def test_brands_are_sorted_by_average_price_descending_with_nulls_last(spark, awkward):
    assert queries.avg_price_by_brand(spark, awkward).collect() == [
        (None, 20.0),
        ("N/A", 3.0),
        ("Café", 1.01),
        ("Refund", -0.01),
        ("", None),
    ]


def get_average_prices(spark, tmp_path, *products: str) -> list[tuple]:
    body = f'{{"products": [{", ".join(products)}]}}'
    documents = inline_table(spark, [(body,)], "body string")
    exported = catalogue.export_fields(documents, str(tmp_path / "out"))
    return rows(catalogue.average_price_by_brand(exported))


def test_duplicate_json_keys_use_last_value_without_dropping_products(spark, tmp_path):
    session = spark.newSession()
    products = (
        '{"brand": "A", "price": 1, "price": 2}',
        '{"price": 3, "stock": 1, "stock": 1}',
    )
    assert get_average_prices(session, tmp_path, *products) == [("A", 2), ("N/A", 3)]
    assert session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_average_price_handles_large_and_high_precision_values(spark, tmp_path):
    prices = [
        ("fine", "0.004999999999999999"),
        ("huge", "1e30"),
        ("mixed", "1e30"),
        ("mixed", "2"),
    ]
    prices += [("sum", "900000000000000")] * 20
    products = (f'{{"brand": "{brand}", "price": {price}}}' for brand, price in prices)
    expected = [("fine", 0), ("huge", 1e30), ("mixed", 5e29), ("sum", 9e14)]
    assert get_average_prices(spark, tmp_path, *products) == expected
