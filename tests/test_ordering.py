import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stocktake.functions.names import name_key
from stocktake.operators.ordering import previous_value, scan_in_order, sequence_rows


def _rows(n=3000, seed=7):
    rnd = random.Random(seed)
    names = ["apple", "Apple ", "Banana", "banana", "Café", "cafe", " b", "Zed", "éclair"]
    out = []
    for i in range(n):
        # one hot group holding a third of all rows
        name = "Banana" if rnd.random() < 0.33 else rnd.choice(names)
        value = None if rnd.random() < 0.05 else rnd.randint(-5, 50)
        out.append((name, rnd.randint(1, 6), i, value, rnd.randint(1, 20)))
    # exact copies of some rows
    out += out[:50]
    return out


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_global_previous_matches_single_window(spark, buckets):
    df = spark.createDataFrame(_rows(), "name string, g int, rid long, v int, p int")
    order = [name_key("name"), F.col("g"), F.col("rid")]
    got = previous_value(df, order, "v", "prev", row_number="rn", buckets=buckets)
    w = Window.orderBy(*order)
    exp = df.select(F.row_number().over(w).alias("rn"), "rid",
                    F.lag("v").over(w).alias("prev"))
    assert Counter(map(tuple, got.select("rn", "rid", "prev").collect())) == \
        Counter(map(tuple, exp.collect()))


@pytest.mark.parametrize("buckets", [2, 9])
def test_grouped_previous_matches_partitioned_window(spark, buckets):
    df = spark.createDataFrame(_rows(), "name string, g int, rid long, v int, p int")
    got = previous_value(df, ["p", "rid"], "v", "prev", partition_by=["p"],
                         buckets=buckets)
    exp = df.select("rid", F.lag("v").over(Window.partitionBy("p").orderBy("rid")).alias("prev"))
    assert Counter(map(tuple, got.select("rid", "prev").collect())) == \
        Counter(map(tuple, exp.collect()))


def test_row_numbers_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(1000), "name string, g int, rid long, v int, p int")
    out = sequence_rows(df, ["g", "rid"], "k", buckets=5).collect()
    assert sorted(r.k for r in out) == list(range(1, len(out) + 1))
    by_key = sorted(out, key=lambda r: r.k)
    assert [(r.g, r.rid) for r in by_key] == sorted((r.g, r.rid) for r in out)


def test_output_rows_come_in_order(spark):
    df = spark.createDataFrame(_rows(800), "name string, g int, rid long, v int, p int")
    rows = scan_in_order(df, ["g", "rid"], row_number="k", buckets=4).collect()
    assert [r.k for r in rows] == list(range(1, len(rows) + 1))


def test_empty_input(spark):
    df = spark.createDataFrame([], "g int, v int")
    assert previous_value(df, ["g"], "v", "prev", row_number="k").count() == 0


def test_hot_key_is_split_across_buckets(spark):
    from stocktake.operators.ordering import BUCKET, range_sorted
    # a third of all rows share one product
    rows = [(1 if i % 3 == 0 else i, i) for i in range(30000)]
    df = spark.createDataFrame(rows, "product long, rid long")
    sizes = [r["count"] for r in range_sorted(df, ["product", "rid"], buckets=8)
             .groupBy(BUCKET).count().collect()]
    assert sum(sizes) == 30000
    assert max(sizes) < 30000 / 4
