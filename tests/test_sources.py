"""Reading raw deliveries: CSV quoting, JSON objects and money text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fraudlens.functions.values import money_value
from fraudlens.sources.tables import read_csv


def test_csv_round_trip_keeps_doubled_quotes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "cards.csv")
    # Rows made up for the test.
    with open(path, "w") as f:
        f.write('id,card_brand,note\n1,Visa,"say ""hi"", ok"\n2,Amex,plain\n')
    rows = read_csv(spark, path).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [("1", "Visa", 'say "hi", ok'), ("2", "Amex", "plain")]
    typed = read_csv(spark, path, infer_schema=True)
    assert dict(typed.dtypes)["id"] == "int"


def test_money_text_reads_signs_and_separators(spark):
    # Money texts made up for the test.
    texts = ["$-77.00", "-$5.10", "$1,234.56", "n/a", "", "USD 12.00", None, "$", "$1.2.3", " $ 3.5 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(money_value("t").cast("string")).collect()]
    assert got == ["-77.00", "-5.10", "1234.56", None, None, None, None, None, None, "3.50"]
