import json
import os

from lojista.sources import landed


def _line(ws, tx, response):
    return json.dumps({"workspace_id": ws, "transaction_id": tx, "response": response})


def test_purchase_responses(spark, scratch):
    # Made-up provider answers for the test.
    folder = os.path.join(scratch, "purchase-responses")
    os.makedirs(folder, exist_ok=True)
    full = {"id": "p1", "status": "paid", "amount": 1000, "fee": 30, "installmentCount": 2,
            "tags": ["loja"], "created": "2026-01-01T10:00:00", "updated": "2026-01-02T10:00:00",
            "installments": [{"id": "i1", "amount": 500, "due": "2026-02-01T10:00:00", "status": "paid"},
                             {"id": "i2", "amount": 500, "fee": 15, "isProtected": True}]}
    stale = dict(full, status="created", updated="2026-01-01T11:00:00")
    lines = [
        _line("w1", "t1", {"success": True, "message": {"purchase": full}}),
        _line("w1", "t1", {"success": True, "message": {"purchase": stale}}),
        _line("w1", "t2", {"success": False, "message": None}),
        _line("w1", "t3", {"success": True, "message": {}}),
        _line("w1", "t4", {"success": True, "message": {"purchase": {"id": "p4"}}}),
        _line("w9", "t9", {"success": True, "message": {"purchase": dict(full, id="p9")}}),
    ]
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write("\n".join(lines) + "\n")
    requests = spark.createDataFrame([("w1", "t1", "o1"), ("w1", "t2", "o2"), ("w1", "t3", "o3"), ("w1", "t4", "o4")],
                                     "workspace_id string, transaction_id string, order_id string")
    got = {r.order_id: r for r in landed.read_purchase_responses(spark, folder, requests).collect()}
    assert sorted(got) == ["o1", "o4"]
    a = got["o1"]
    assert (a.purchase_id, a.status, a.amount_cents, a.fee_cents, a.installment_count) == ("p1", "paid", 1000, 30, 2)
    assert [(i.id, i.fee_cents, i.is_protected, i.status) for i in a.installments] == [
        ("i1", 0, False, "paid"), ("i2", 15, True, "")]
    assert a.installments[1].due is None and a.installments[0].due.month == 2
    b = got["o4"]
    assert (b.status, b.amount_cents, b.fee_cents, b.tags, b.installments, b.currency_code) == ("", 0, 0, [], [], "")
