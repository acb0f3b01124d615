"""The derived movie fields as SQL functions, so SQL over named views can call them.

They are SQL-bodied temporary functions: Catalyst inlines their bodies, so no Python
worker is involved and the expressions stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_FUNCTIONS = {
    "release_year": """
        CREATE OR REPLACE TEMPORARY FUNCTION release_year(release_date STRING) RETURNS INT
        RETURN CASE WHEN substr(release_date, 1, 4) RLIKE '^[0-9]{4}$'
                    THEN CAST(substr(release_date, 1, 4) AS INT) END
    """,
    "five_year_period": """
        CREATE OR REPLACE TEMPORARY FUNCTION five_year_period(year INT) RETURNS INT
        RETURN CASE WHEN year BETWEEN 2000 AND 2019 THEN year - year % 5
                    WHEN year IS NOT NULL THEN 0 END
    """,
    "word_count": """
        CREATE OR REPLACE TEMPORARY FUNCTION word_count(summary STRING) RETURNS INT
        RETURN CASE WHEN summary IS NOT NULL THEN size(split(summary, ' ', -1)) END
    """,
    "profit_pct": """
        CREATE OR REPLACE TEMPORARY FUNCTION profit_pct(revenue BIGINT, cost BIGINT) RETURNS DOUBLE
        RETURN CASE WHEN revenue <> 0 AND cost <> 0
                    THEN CAST((CAST(revenue AS DECIMAL(20,0)) - CAST(cost AS DECIMAL(20,0))) * 100 AS DOUBLE)
                         / CAST(cost AS DOUBLE) END
    """,
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Register ``release_year``, ``five_year_period``, ``word_count`` and ``profit_pct``."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)
