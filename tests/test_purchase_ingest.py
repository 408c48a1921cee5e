import os

import duckdb
from pyspark.sql import functions as F

from lojista.sources.tables import read_table
from lojista.streaming import purchases
from tests.oracle import assert_same


def test_current_table_matches_sql(spark, data_root):
    root = os.path.join(data_root, "odd")
    assert_same(purchases.run_purchase_snapshot_ingest(spark, root), purchases.PURCHASE_SNAPSHOT_INGEST_SQL, root)


def test_pieces_restart_and_history(spark, data_root, scratch):
    root = os.path.join(data_root, "sf0.001")
    table = read_table(spark, root, "purchases")
    # Split in row order into three arrival files; the last repeats the first.
    numbered = table.withColumn("_i", F.monotonically_increasing_id())
    n = numbered.count()
    src = os.path.join(scratch, "purchase-src")
    loc = os.path.join(scratch, "purchase-ingest")

    def stream():
        return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(src)

    numbered.filter(F.col("_i") < n // 2).drop("_i").coalesce(1).write.mode("append").parquet(src)
    purchases.run_purchase_ingest_stream(spark, stream(), loc).count()
    numbered.filter(F.col("_i") >= n // 2).drop("_i").coalesce(1).write.mode("append").parquet(src)
    numbered.filter(F.col("_i") < n // 4).drop("_i").coalesce(1).write.mode("append").parquet(src)
    got = purchases.run_purchase_ingest_stream(spark, stream(), loc)
    assert_same(got, purchases.PURCHASE_SNAPSHOT_INGEST_SQL, root)
    history = purchases.read_history(spark, loc)
    distinct = duckdb.sql(f"SELECT count(*) FROM (SELECT DISTINCT * FROM read_parquet('{root}/purchases.parquet'))"
                          ).fetchall()[0][0]
    assert history.count() == distinct
    assert history.select("row_key").distinct().count() == distinct
