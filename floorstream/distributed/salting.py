"""Salt a many-to-many join to distribute large groups across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

SALT_COLUMNS = ["salt_a", "salt_b"]


def repartition_with_salt(rows: DataFrame, side: str, *keys: str) -> DataFrame:
    """Repartition join side ``a`` or ``b`` by ``keys`` and :data:`SALT_COLUMNS`.

    The ``salts_a`` and ``salts_b`` columns give the number of salts for each side of a row's group.
    Each row is hashed to one salt on its own side and replicated for every salt on the other. The
    partition count is fixed because Spark would otherwise coalesce by size rather than by workload.
    """
    own_salt = pmod(xxhash64(*rows.columns), f"salts_{side}")
    other_side = "b" if side == "a" else "a"
    other_salts = explode(sequence(lit(0), col(f"salts_{other_side}") - 1))
    salted = rows.withColumn(f"salt_{side}", own_salt).withColumn(
        f"salt_{other_side}", other_salts
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted.drop("salts_a", "salts_b").repartition(
        num_partitions, *keys, *SALT_COLUMNS
    )
