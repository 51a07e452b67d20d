"""Small hand-built cases for the reports and the wide-column reader."""

from decimal import Decimal
from tierline.sources.cells import cells_to_rows

MONTHLY = "cust_key bigint, month int, total_price decimal(28,2), total_order bigint"


def _monthly(spark):
    # Growth, a tie, a year boundary and a gap of one month.
    rows = [(1, 199801, 100, 1), (1, 199802, 150, 2), (2, 199801, 200, 1), (2, 199802, 200, 1),
            (3, 199812, 10, 1), (3, 199901, 20, 1), (4, 199805, 10, 1), (4, 199807, 20, 1)]
    return spark.createDataFrame([(c, m, Decimal(p), n) for c, m, p, n in rows], MONTHLY)


def _customers(spark):
    return spark.createDataFrame([(1, "one"), (2, "two"), (3, "three")], "custkey bigint, name string")


def test_cells_take_the_newest_version_and_keep_text(spark):
    # Made-up cells: two versions of one name, a missing age and non-ASCII text.
    cells = spark.createDataFrame(
        [("s1", "info", "name", 1, "old".encode()), ("s1", "info", "name", 2, "Zoë 雪".encode()),
         ("s1", "info", "name", 2, "Zoë 雪".encode()), ("s2", "info", "age", 5, b"")],
        "row_key string, family string, qualifier string, ts bigint, value binary",
    )
    got = {r.row_key: (r.name, r.age) for r in cells_to_rows(cells, {"name": ("info", "name"), "age": ("info", "age")}).collect()}
    assert got == {"s1": ("Zoë 雪", None), "s2": (None, "")}
