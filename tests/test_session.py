"""Session helpers: settings that apply, a checkpoint folder, shipping."""

import os

from quire import session


def test_recommended_settings_apply(spark):
    for key, value in session.recommended_conf(4).items():
        spark.conf.set(key, value)
        assert spark.conf.get(key) == value


def test_checkpoint_root_and_materialize(spark):
    root = session.checkpoint_root(spark)
    assert root
    df = session.materialize(spark.range(5), "materialize-test")
    assert df.count() == 5
    assert "materialize-test" in df.inputFiles()[0]


def test_every_module_reaches_the_workers(spark):
    session.ship_package(spark)
    here = os.path.dirname(os.path.abspath(session.__file__))
    modules = sorted(os.path.relpath(os.path.join(d, f), here)
                     for d, _, fs in os.walk(here) for f in fs if f.endswith(".py"))

    def imported(_):
        import importlib
        names = []
        for m in modules:
            name = "quire." + m[:-3].replace(os.sep, ".").removesuffix(".__init__")
            name = name.removesuffix(".__init__")
            if name.endswith("__main__"):
                continue
            importlib.import_module(name)
            names.append(name)
        return [len(names)]

    counts = spark.sparkContext.parallelize([0], 1).mapPartitions(imported).collect()
    assert counts[0] >= len(modules) - 2
