"""Readers: the purchase CSV export and the typed staging load."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from shoplake.plans.catalog import load_staging
from shoplake.sources.tables import read_purchases_csv

# A purchase export made up for the test; the third title holds a doubled quote and a comma.
CSV = (
    "Order Date,Purchase Price Per Unit,Quantity,Shipping Address State,Title,ASIN/ISBN,Category,"
    "Survey ResponseID\n"
    "2021-11-22,12.00,1,CA,Steel kettle,K1,KITCHEN,u1\n"
    "2021-11-23,,2, ny ,,K2,,\n"
    '2021-11-24,3.50,1,TX,"A ""big"", red mug",K3,HOME,u2\n'
)


def test_csv_reader_keeps_quoted_commas(spark, scratch):
    path = f"{scratch}/purchases.csv"
    with open(path, "w") as f:
        f.write(CSV)
    rows = read_purchases_csv(spark, path).collect()
    assert len(rows) == 3
    assert rows[0].order_date == dt.date(2021, 11, 22) and rows[0].unit_price == D("12.00")
    assert rows[1].unit_price is None and rows[1].state == " ny "
    assert rows[2].title == 'A "big", red mug' and rows[2].asin == "K3"


def test_failfast_csv_rejects_bad_value(spark, scratch):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write(CSV + "not-a-date,1.00,1,CA,T,K9,HOME,u9\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        load_staging(read_purchases_csv(spark, path, mode="FAILFAST"), f"{scratch}/staging")


def test_csv_columns_are_found_by_header(spark, scratch):
    path = f"{scratch}/reordered.csv"
    with open(path, "w") as f:
        f.write("Title,Note,Survey ResponseID,ASIN,Quantity,Order Date,Category,Shipping Address State,Purchase Price Per Unit\n"
                "Kettle,x,u1,K1,2,2021-11-22,HOME,CA,12.00\n")
    row = read_purchases_csv(spark, path).first()
    assert (row.title, row.customer_id, row.unit_price, row.state) == ("Kettle", "u1", D("12.00"), "CA")
    with open(f"{scratch}/short.csv", "w") as f:
        f.write("Title,ASIN\nKettle,K1\n")
    with pytest.raises(ValueError, match="order_date"):
        read_purchases_csv(spark, f"{scratch}/short.csv")
