from ledgerloom.plans.joins import JoinLimits, lookup_join


def test_salted_join_equals_broadcast_join(spark):
    # one hot key holding most rows, a null key and keys without lookup rows
    src = spark.createDataFrame([("HOT", i) for i in range(300)] + [("K1", 1), ("K2", 2), (None, 3), ("K9", 4)],
                                "k string, v int")
    lkp = spark.createDataFrame([("HOT", "a"), ("HOT", "b"), ("K1", "c"), ("K2", "d"), ("K2", "d")],
                                "lk string, t string")
    small = JoinLimits(broadcast_rows=1, hot_key_rows=50, salt_buckets=5)
    for how in ("left", "inner", "left_anti", "left_semi"):
        a = sorted(map(tuple, lookup_join(src, lkp, [("k", "lk")], how=how).collect()), key=repr)
        b = sorted(map(tuple, lookup_join(src, lkp, [("k", "lk")], how=how, limits=small).collect()), key=repr)
        assert a == b, how


def test_salted_join_with_two_keys_and_date_condition(spark):
    import datetime as dt
    d1, d2 = dt.date(2026, 1, 31), dt.date(2026, 2, 28)
    src = spark.createDataFrame([("HOT", "O1", d1 if i % 2 else d2, i) for i in range(200)]
                                + [("K1", "O2", d1, 1), ("K1", "O3", d2, 2)],
                                "k string, o string, d date, v int")
    lkp = spark.createDataFrame([("HOT", "O1", None, "a"), ("HOT", "O1", d1, "b"), ("K1", "O2", d2, "c"),
                                 ("K1", "O3", None, "e")], "lk string, lo string, ld date, t string")

    def same_date(s, lk):
        return lk["ld"].isNull() | (lk["ld"] == s["d"])

    small = JoinLimits(broadcast_rows=1, hot_key_rows=30, salt_buckets=4)
    pairs = [("k", "lk"), ("o", "lo")]
    for how in ("left", "inner", "left_anti"):
        a = sorted(map(tuple, lookup_join(src, lkp, pairs, how=how, extra=same_date).collect()), key=repr)
        b = sorted(map(tuple, lookup_join(src, lkp, pairs, how=how, extra=same_date, limits=small).collect()),
                   key=repr)
        assert a == b, how


def test_salted_join_moves_each_side_once(spark):
    src = spark.createDataFrame([("HOT", i) for i in range(60)] + [("K1", 1)], "k string, v int")
    lkp = spark.createDataFrame([("HOT", "a"), ("K1", "c"), ("K2", "d")], "lk string, t string")
    joined = lookup_join(src, lkp, [("k", "lk")], limits=JoinLimits(broadcast_rows=1, hot_key_rows=50, salt_buckets=5))
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 1  # finding the hot keys' buckets needs no shuffle of the rows
    assert joined.where("t is not null").count() == 61
