import refmodel
from tillpoint.operators import sales_log as SL
from tillpoint.operators import versions as V
from tillpoint.operators import warehouse as W
from tillpoint.sources.tables import read_table


def test_store_and_supplier_dimensions_follow_their_tie_rules(spark, data_root):
    d = f"{data_root}/sf0.01"
    log = read_table(spark, d, "sale_log")
    msgs = [(int.from_bytes(r["key"], "big"), r["partition"], r["offset"], r["value"]) for r in log.collect()]
    current = refmodel.replay(msgs)
    expected_stores = {}
    for sid, (f, _, _) in current.items():
        key = (f["store_name"], f["store_location"], f["store_city"], f["store_country"])
        rank = (f["sale_date"], sid)
        if key not in expected_stores or rank > expected_stores[key][0]:
            expected_stores[key] = (rank, (f["store_state"] or "", f["store_phone"], f["store_email"]))

    cur = SL.current_sales(SL.classify_messages(log))
    store_map = W.extend_key_map(W.store_keys(cur), W.STORE_KEY, "store_id", None)
    got = {tuple(r[c] for c in W.STORE_KEY): (r["store_state"], r["store_phone"], r["store_email"])
           for r in W.store_dims(cur, store_map).collect()}
    assert got == {k: v[1] for k, v in expected_stores.items()}

    products = V.current_products(read_table(spark, d, "products"))
    rows = products.collect()
    expected_sup = {}
    for r in rows:
        if r["supplier_id"] is None:
            continue
        rank = (r["created_at"], r["_id"])
        if r["supplier_id"] not in expected_sup or rank > expected_sup[r["supplier_id"]][0]:
            det = r["details"]
            expected_sup[r["supplier_id"]] = (rank, tuple(x or "" for x in (
                r["supplier_contact"], det["supplier_city"], det["supplier_address"], det["supplier_email"],
                det["supplier_phone"], r["supplier_country"])))
    got_sup = {r["supplier_id"]: tuple(r[c] for c in ("supplier_contact", "supplier_city", "supplier_address",
                                                       "supplier_email", "supplier_phone", "supplier_country"))
               for r in W.supplier_dims(products).collect()}
    assert got_sup == {k: v[1] for k, v in expected_sup.items()}

    names = {}
    for r in rows:
        c = r["details"]["category"] if r["details"] else None
        if c:
            names[c] = names.get(c, 0) + 1
    cat_map = W.extend_key_map(W.category_names(products), ("category_name",), "category_id", None)
    got_cats = {r["category_name"]: r["products"] for r in W.categories(products, cat_map).collect()}
    assert got_cats == names


def test_key_map_redraws_taken_ids(spark):
    # Natural keys made up for the test; one known key already holds the id a new
    # key would draw first.
    new_keys = spark.createDataFrame([("a",), ("b",), ("c",)], "name string")
    first = {r["name"]: r["id"] for r in W.extend_key_map(new_keys, ("name",), "id", None).collect()}
    known = spark.createDataFrame([("zzz", first["b"])], "name string, id bigint")
    out = {r["name"]: r["id"] for r in W.extend_key_map(new_keys, ("name",), "id", known).collect()}
    assert out["zzz"] == first["b"] and out["a"] == first["a"] and out["c"] == first["c"]
    assert out["b"] != first["b"] and len(set(out.values())) == 4 and min(out.values()) > 0
    again = {r["name"]: r["id"] for r in W.extend_key_map(new_keys, ("name",), "id", known).collect()}
    assert again == out
