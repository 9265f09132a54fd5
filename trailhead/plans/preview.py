"""Ad-hoc SQL: a preview of one query, and trial runs of several statements."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.operators.tables import table_names
from trailhead.session import register_tables

PREVIEW_QUERY = "SELECT owner, COUNT(*) AS n FROM yard_positions_raw GROUP BY owner ORDER BY n DESC, owner NULLS FIRST"


def query_preview(result: DataFrame, n: int = 20) -> DataFrame:
    """Preview rows of a query result, in its order, with its total size.

    The total is a scalar subquery and the preview a ``limit``, so only ``n``
    rows ever leave the executors.
    """
    total = result.select(F.count(F.lit(1))).scalar()
    names = ",".join(result.columns)
    head = result.limit(n).withColumn("_seq", F.monotonically_increasing_id())
    row_json = F.to_json(F.struct(*[F.col(c) for c in result.columns]), {"ignoreNullFields": "false"})
    return head.select(
        F.row_number().over(Window.orderBy("_seq")).cast("int").alias("preview_no"),
        total.cast("long").alias("total_rows"), F.lit(names).alias("column_names"), row_json.alias("row_json"))


def run_query_preview(spark: SparkSession, base_dir: str, query: str = PREVIEW_QUERY) -> DataFrame:
    """Preview ``query``, which may read any stored table by its name."""
    register_tables(spark, base_dir, [name for name in table_names(spark, base_dir) if name in query])
    return query_preview(spark.sql(query))


#: Statements that try a count, a join, a set difference, a missing column and a missing table.
TRIAL_STATEMENTS = [
    "SELECT queue, COUNT(*) AS n FROM case_spells GROUP BY queue",
    "SELECT DISTINCT a.country, l.account_type FROM load_summary l "
    "JOIN appointments_hourly a ON l.final_destination = a.facility_code",
    "SELECT node_code FROM facility_nodes EXCEPT SELECT facility_code FROM appointments_hourly",
    "SELECT no_such_column FROM gate_events",
    "SELECT * FROM no_such_table",
]


def _first_rows(result: DataFrame, n: int) -> tuple[int, list[str]]:
    """Number of rows and the first ``n`` as JSON, from one pass over the result.

    Each partition passes on its first ``n`` rows only.
    """
    size = Observation()
    place = F.monotonically_increasing_id()  # the lower 33 bits count within a partition
    rows = (result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("record"), place.alias("place"))
            .observe(size, F.count("*").alias("rows"))
            .where(F.col("place").bitwiseAND((1 << 33) - 1) < n).orderBy("place").limit(n).collect())
    return size.get["rows"], [r["record"] for r in rows]


def trial_run(spark: SparkSession, statements: list[str], n: int = 20) -> DataFrame:
    """One row per statement: its outcome, size, columns and first ``n`` rows, or why it failed.

    Statements may name any registered table.  Only queries run: anything that
    would change a table fails like other errors, and no failure stops the
    statements after it.
    """
    outcomes = []
    for number, statement in enumerate(statements, 1):
        try:
            result = spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
            size, records = _first_rows(result, n)
            outcomes.append((number, "FINISHED", size, result.columns, records, None))
        except PySparkException as error:
            outcomes.append((number, "FAILED", None, None, None, str(error)))
    return spark.createDataFrame(outcomes, "statement_no int, status string, row_count long, column_names array<string>, "
                                           "records array<string>, error string")


def run_trial(spark: SparkSession, base_dir: str, statements: list[str] | None = None) -> DataFrame:
    """Try ``statements`` on all stored tables."""
    register_tables(spark, base_dir, table_names(spark, base_dir))
    return trial_run(spark, TRIAL_STATEMENTS if statements is None else statements)
