"""Query the lake with SQL by registering silver and gold as session-scoped temporary views."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.lake import Lake
from tradelake.operators.ordering import key_with_max_weight
from tradelake.schema import MONTH, quoted, source_name

# Amounts are summed as whole dollars and whole billionths so that the result is independent of summation order.
YEARLY_VALUE_BY_COMPANY_AND_CHAPTER_SQL = """
WITH by_product AS (
    SELECT CAST(left(ingest_month, 4) AS INT) AS year, nit_exportador, subpartida,
           count(*) AS line_count,
           sum(rint(valor_fob_usd_num)) AS dollars,
           sum(rint((valor_fob_usd_num - rint(valor_fob_usd_num)) * 1e9)) AS billionths
    FROM silver
    GROUP BY ALL
),
by_chapter AS (
    SELECT year, nit_exportador, hs2,
           sum(line_count) AS line_count,
           count(by_product.subpartida) AS product_count,
           sum(dollars) + sum(billionths) / 1e9 AS total_fob
    FROM by_product LEFT JOIN dim_producto ON by_product.subpartida <=> dim_producto.subpartida
    GROUP BY ALL
)
SELECT year, by_chapter.nit_exportador, hs2, razon_social_exportador AS company_name,
       line_count, product_count, total_fob
FROM by_chapter LEFT JOIN dim_empresa ON by_chapter.nit_exportador <=> dim_empresa.nit_exportador
"""


def register_tables(lake: Lake) -> list[str]:
    """Register silver and the six gold tables as temporary views over their current files; return the view names."""
    tables = (lake.silver, *lake.gold_tables)
    for table in tables:
        table.read().createOrReplaceTempView(table.name)
    return [table.name for table in tables]


def run_sql(lake: Lake, statement: str) -> DataFrame:
    """Register the lake's tables and run a SQL statement against them."""
    register_tables(lake)
    return lake.spark.sql(statement)


def profile_extra_columns(lake: Lake) -> DataFrame:
    """Profile each extra column of the silver view by month: line, non-null and distinct counts, and the mode."""
    register_tables(lake)
    names = lake.silver.extra_columns()
    value_map = F.create_map(
        *(
            expr
            for name in names
            for expr in (F.lit(source_name(name)), F.col(quoted(name)))
        )
    )
    unpivoted = F.explode(value_map.cast("map<string,string>")).alias(
        "column_name", "value"
    )
    counts = (
        lake.spark.table(lake.silver.name)
        .select(MONTH, unpivoted)
        .groupBy(MONTH, "column_name", "value")
        .count()
    )
    return counts.groupBy(MONTH, "column_name").agg(
        F.sum("count").alias("line_count"),
        F.sum(F.nvl2("value", "count", F.lit(0))).alias("filled_count"),
        F.count("value").alias("distinct_count"),
        key_with_max_weight("value", F.col("count")).alias("commonest_value"),
    )
