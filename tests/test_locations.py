from orelytics.operators.hierarchy import walk_tree
from orelytics.plans import locations
from tests.oracle import assert_same_rows


def test_tree_matches_sql(spark, sf001):
    assert_same_rows(locations.location_tree(spark, sf001), sf001, locations.LOCATION_TREE_SQL)


def test_orphans_and_cycles_drop_out(spark):
    # Made-up tree: a root, its child, an orphan and a two-node cycle.
    nodes = spark.createDataFrame([(1, None, "root"), (2, 1, "child"), (3, 99, "orphan"), (4, 5, "c1"), (5, 4, "c2")],
                                  "id int, parent int, name string")
    got = {r["id"]: (r["level"], r["path"]) for r in walk_tree(spark, nodes, "id", "parent", "name").collect()}
    assert got == {1: (1, "root"), 2: (2, "root → child")}
