"""Queries that run SQL statements and models on tables registered from a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quayhouse.domain.ticks import BY_EVENT_TIME, KEY
from quayhouse.operators.columns import drop_null_keys
from quayhouse.operators.ordered import rank_by_size
from quayhouse.plans import statements
from quayhouse.plans.models import materialize_model
from quayhouse.plans.project import Project, run_project
from quayhouse.plans.statements import register_dataset
from quayhouse.sources.datasets import read_dataset
from quayhouse.tables import MergeOnReadTable, Target

LARGE_COINS_SQL = """
SELECT ticks.id, coins.symbol, coins.category, venues.venue_name, ticks.price, ticks.market_cap
FROM {{ ref('ticks') }} AS ticks
LEFT JOIN {{ ref('coins') }} AS coins ON coins.id = ticks.id
LEFT JOIN {{ ref('venues') }} AS venues ON venues.venue_id = ticks.venue_id
WHERE ticks.market_cap >= :min_market_cap
"""


def query_tables(
    spark: SparkSession, data_dir: str, min_market_cap: int = 1_000_000
) -> DataFrame:
    """Select large-cap coins with parameterized SQL and add their category rank and share.

    Ranking happens outside the SQL because a window would process each category in one task.
    """
    tables = _register_input_tables(spark, data_dir, "coins", "venues")
    large_cap_df = statements.query_tables(
        spark, LARGE_COINS_SQL, {"min_market_cap": min_market_cap}, tables
    )
    return rank_by_size(large_cap_df, ["category"], "market_cap", ["id"]).select(
        *large_cap_df.columns,
        col("rank").alias("category_rank"),
        col("share").alias("category_share"),
    )


def materialize_post_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the author activity model, built on a view of the current posts."""
    tables = {"posts": register_dataset(spark, data_dir, "posts")}
    target = Target.scratch(spark, "models")
    for model in Project.bundled().needed_for("author_activity").in_build_order():
        tables[model.name] = materialize_model(
            spark, model, target.sibling(model.name), tables
        )
    return spark.table(tables["author_activity"])


def run_model_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bundled project and return the logged result of every build and test."""
    tables = _register_input_tables(spark, data_dir, "posts", "coins", "venues")
    target = Target.scratch(spark, "models")
    run = run_project(
        spark, Project.bundled(), target.folder, tables, prefix=f"{target.name}_"
    )
    return run.read_log(spark).select("model", "step", "status", "violations")


def _register_input_tables(
    spark: SparkSession, data_dir: str, *datasets: str
) -> dict[str, str]:
    """Register ``datasets``, plus a ``ticks`` table with the latest tick per coin."""
    ticks_table = MergeOnReadTable(spark, Target.scratch(spark, "ticks"), BY_EVENT_TIME)
    ticks_table.overwrite(
        drop_null_keys(read_dataset(spark, data_dir, "crypto_ticks"), KEY)
    )
    dataset_tables = {
        name: register_dataset(spark, data_dir, name) for name in datasets
    }
    return {"ticks": ticks_table.name, **dataset_tables}
