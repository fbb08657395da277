"""Synthetic transactions for load testing the publisher and the consumer."""

from pyspark.sql import DataFrame, SparkSession

from paysieve.schema import COMPONENTS

# Amounts are log-normal with this log-scale mean and standard deviation; components are standard normal.
LOG_AMOUNT_MEAN = 8.0
LOG_AMOUNT_STDDEV = 1.2


def generate_transactions(
    spark: SparkSession,
    n_rows: int,
    start_time: float,
    per_second: float = 1.0,
    seed: int = 0,
    first_id: int = 0,
) -> DataFrame:
    """Generate unlabelled transactions at a constant rate. Values depend only on seed and id, not on partitioning."""

    def build_normal_expr(field: str) -> str:
        u1, u2 = (
            f"(shiftrightunsigned(xxhash64({seed}, '{field}', {draw}, id), 12) + 0.5D) / pow(2, 52)"
            for draw in (1, 2)
        )
        return f"sqrt(-2 * ln({u1})) * cos(2 * pi() * {u2})"

    return spark.range(first_id, first_id + n_rows).selectExpr(
        "id AS tx_id",
        f"double({start_time}) + (id - {first_id}) / double({per_second}) AS tx_time",
        *(f"{build_normal_expr(name)} AS {name}" for name in COMPONENTS),
        f"exp({LOG_AMOUNT_MEAN}D + {LOG_AMOUNT_STDDEV}D * {build_normal_expr('amount')}) AS amount",
        "bigint(NULL) AS tx_class",
    )
