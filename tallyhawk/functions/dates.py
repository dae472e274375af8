"""Date parsing for raw order-line exports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted raw date layouts: (shape that must match the whole value, Spark pattern).
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),     # 2023-07-17
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),   # 7/17/2023, month first
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),   # 17.07.2023
]


def parse_date(c: Column) -> Column:
    """A real calendar date in one of DATE_LAYOUTS, else null.

    The shape test rejects extra characters; the strict parser rejects
    impossible dates such as 2023-02-30.  Both stay inside generated code.
    """
    expr = None
    for shape, pattern in DATE_LAYOUTS:
        parsed = F.try_to_date(c, pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr
