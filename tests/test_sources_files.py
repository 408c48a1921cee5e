import os
from lojista.sources import files


def test_missing_optional_csv_is_empty(spark, scratch):
    got = files.read_csv_export(spark, os.path.join(scratch, "no-such-export"), "a string, b int", optional=True)
    assert got.count() == 0 and got.columns == ["a", "b"]


def test_published_documents_bare_or_wrapped(spark, scratch):
    folder = os.path.join(scratch, "published")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "a.js"), "w") as f:
        f.write('window.DATA = {"generated": "2026-03-31", "companies": [{"id": "c1", "orders": 3}]};\n')
    with open(os.path.join(folder, "b.json"), "w") as f:
        f.write('{"generated": "2026-04-01", "companies": []}')
    got = files.read_published(spark, folder, "generated string, companies array<struct<id: string, orders: int>>")
    docs = {os.path.basename(r.file_path): r.document for r in got.collect()}
    assert docs["a.js"].generated == "2026-03-31" and docs["a.js"].companies[0].orders == 3
    assert docs["b.json"].companies == []


def test_tenant_datasets(spark, scratch):
    root = os.path.join(scratch, "tenants")
    for tenant, n in (("t1", 3), ("t2", 2), ("t3", 1)):
        spark.range(n).write.mode("overwrite").parquet(os.path.join(root, tenant, "orders"))
    loaded = spark.createDataFrame([("t3",)], "tenant string")
    got = files.read_tenant_datasets(spark, root, "orders", exclude=["t2"], loaded=loaded)
    assert sorted((r.tenant, r.id) for r in got.collect()) == [("t1", 0), ("t1", 1), ("t1", 2)]
