"""Registry of queries by name: every public function in the query modules that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reviewmart.plans.analytics import queries as analytics
from reviewmart.plans.learning import queries as learning
from reviewmart.plans.load import queries as load
from reviewmart.plans.load import steps
from reviewmart.plans.maintenance import queries as maintenance
from reviewmart.plans.quality import queries as quality
from reviewmart.plans.reports import queries as reports
from reviewmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(name: str, value: object) -> bool:
    is_public_function = inspect.isfunction(value) and not name.startswith("_")
    return is_public_function and list(inspect.signature(value).parameters) == [
        "spark",
        "data_dir",
    ]


QUERIES: dict[str, Query] = {
    name: value
    for module in (
        load,
        steps,
        reports,
        maintenance,
        quality,
        analytics,
        learning,
        streaming,
    )
    for name, value in vars(module).items()
    if _is_query(name, value)
}
