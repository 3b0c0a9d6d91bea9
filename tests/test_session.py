from tradelake.session import large_data_conf, new_location, work_dir


def test_large_data_conf_sizes_partitions():
    conf = large_data_conf(100 * 1024**4, cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert large_data_conf(10, cores=8)["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_work_folder_comes_from_the_session(spark):
    base = work_dir(spark)
    assert base
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a != b and a.startswith(base)
